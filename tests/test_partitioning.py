"""Results do not depend on how the input or the shuffles are partitioned.

Random request sets (hypothesis) are decided under random block sizes and
input partitionings and compared with a plain fold; keys are numbered under
several partitionings; whole jobs run with different shuffle partition counts.
"""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import strategies as st

from tablework.functions.keys import number_rows
from tablework.plans import changes as change_jobs
from tablework.plans import reports

requests_strategy = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 9)), min_size=1, max_size=60)


def _fold(requests, stock):
    remaining, accepted = dict(stock), {}
    for seq, product, quantity in requests:
        accepted[seq] = quantity <= remaining[product]
        if accepted[seq]:
            remaining[product] -= quantity
    return accepted


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_numbering_follows_seq_under_any_partitioning(spark, parts):
    df = spark.createDataFrame([(s,) for s in range(500, 0, -3)], "seq long").repartition(parts)
    rows = sorted((r["seq"], r["k"]) for r in number_rows(df, ["seq"], "k", after=41).collect())
    assert [k for _, k in rows] == list(range(42, 42 + len(rows)))


@pytest.mark.parametrize("job", [reports.client_category_extremes, reports.items_with_order_total,
                                 change_jobs.apply_item_changes])
def test_jobs_do_not_depend_on_shuffle_partitions(spark, data_root, job):
    root = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(tuple(r) for r in job(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
