"""A join-strategy hint changes the plan of the client report, never its rows."""

from __future__ import annotations

import pytest

from tablework.plans import reports


def _final_plan(df):
    """Rows and the adaptive plan as it finally ran (the initial plan printed after it is cut off)."""
    rows = df.collect()
    return rows, df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("hint, strategy", [("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")])
def test_hinted_joins_give_the_same_rows(spark, data_root, hint, strategy):
    root = f"{data_root}/sf0.01"
    plain = {tuple(r) for r in reports.client_category_extremes(spark, root).collect()}
    rows, plan = _final_plan(reports.client_category_extremes(spark, root, join_hint=hint))
    assert {tuple(r) for r in rows} == plain
    assert plan.count(strategy) == 3
    assert "BroadcastHashJoin" not in plan


def test_unknown_hint_is_refused(spark, data_root):
    with pytest.raises(ValueError):
        reports.client_category_extremes(spark, f"{data_root}/sf0.01", join_hint="nested")
