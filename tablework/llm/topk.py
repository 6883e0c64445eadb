"""Exact top-k inner-product search with an impact-ordered index.

Vectors are held in blocks. In each block, components are posted by quantised impact: the segment of the largest
magnitudes comes first. A block of queries takes in one segment at a time, for all its queries together. After each
segment, the Cauchy-Schwarz inequality over what is still unread bounds every score from both sides. Only when the
bounds prove which vectors can be among a query's best does the reading stop; the possible members are then scored
exactly. Where nothing can be proven earlier, all segments are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import written

#: Vectors in one block of the index, and queries that are answered together.
BLOCK, QUERIES = 8192, 1024


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and the integer vector floor(scale * x); rows with a null or non-finite component are left out."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0)).where(F.forall("v", usable))
            .select("id", F.transform("v", lambda x: F.floor(x * scale).cast("int")).alias("v")))


def _best_of_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int,
                   segments: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query's place, vector id, score) of each query's ``k`` best in the block; ids ascend, ties go to smaller ones."""
    size = np.abs(block)
    edges = np.unique(np.quantile(size, np.linspace(0, 1, segments + 1)[1:-1]).astype(int))[::-1]
    scores = np.zeros((len(queries), len(ids)), np.float64)
    length = np.sqrt((queries.astype(float) ** 2).sum(1))
    rest = size > -1
    last = min(k, len(ids))
    own = query_ids[:, None] == ids[None, :]
    for edge in [*edges, -1]:
        now = rest & (size > edge)
        scores += queries @ np.where(now, block, 0).T.astype(float)
        rest &= ~now
        slack = length[:, None] * np.sqrt(np.where(rest, block.astype(float), 0) ** 2 @ np.ones(block.shape[1]))[None, :]
        floor = np.partition(np.where(own, -np.inf, scores - slack), len(ids) - last, axis=1)[:, len(ids) - last, None]
        possible = (scores + slack >= floor - 1e-6) & ~own
        if edge == -1 or possible.sum() <= 4 * last * len(queries):
            break
    for q, members in enumerate(possible):
        at = np.flatnonzero(members)
        exact = block[at].astype(np.int64) @ queries[q].astype(np.int64)
        first = np.argsort(-exact, kind="stable")[:k]
        yield np.full(len(first), q), ids[at[first]], exact[first]


def top_k(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 64) -> DataFrame:
    """The ``k`` best other vectors for every row where the column ``is_query`` (over ``id``) holds.

    Components x become floor(scale * x); the score is the integer inner product, ties go to the smaller id.
    Vectors that are null, empty or hold null or non-finite components take no part; vectors of different length do
    not meet. Rows that repeat id and vector count once. Other vectors under a repeated id stand for themselves, also as
    queries, which then have ``k`` rows each; a query never finds its own id. Fewer than k candidates
    are all returned. Every block of vectors meets every block of queries in a task of its own; a block's size is
    fixed, so neither the hottest vector nor the number of rows makes a task larger.
    """
    rows = written(integer_vectors(vectors, id_col, vector_col, scale).distinct(), "vectors").withColumn("n", F.size("v"))
    counts = rows.agg(F.count("*").alias("all"), F.count(F.when(is_query, 1)).alias("queries")).first()
    blocks, groups = -(-counts["all"] // BLOCK) or 1, -(-counts["queries"] // QUERIES) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stored = rows.select("n", "id", "v", spread(blocks).alias("block"), every(groups).alias("part"))
    asked = rows.where(is_query).select("n", "id", "v", F.xxhash64("v").alias("query"), every(blocks).alias("block"), spread(groups).alias("part"))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "query": [], "id": [], "score": []}).astype("int64")
        stored = stored.sort_values("id", kind="stable")
        found = _best_of_block(np.stack(asked["v"]), asked["id"].to_numpy(), np.stack(stored["v"]), stored["id"].to_numpy(), k)
        at, ids, scores = map(np.concatenate, zip(*found))
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[at], "query": asked["query"].to_numpy()[at], "id": ids, "score": scores})

    keys = ["n", "block", "part"]
    near = asked.groupBy(keys).cogroup(stored.groupBy(keys)).applyInPandas(search, "query_id long, query long, id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("id")))), 1, k)
    return (near.groupBy("query_id", "query").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.minus")).alias("score")))
