"""Exact top-k search by inner product, without random access.

Vectors are searched in blocks.  A block holds, for each component, a list of its
rows sorted by that component.  All lists are read from the end that favours the
query, a step deeper at a time.  What has been read bounds each row's score from
below and above: an unread component is at most the value where reading stands,
and at least the last value of the list.  A query stops as soon as no row outside
its k best can still reach them; only the rows that remain get exact scores.  The
best of all blocks are merged.

Every query meets every block once, so work is spread evenly over tasks however
often a vector is repeated.  Ties go to the smaller id.  Vectors that are null or
hold null, NaN or infinite components take no part; vectors of different lengths
are not compared.  Scores are exact while they fit 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows searched together, and queries that search them together, about.
BLOCK_ROWS = 640
BLOCK_QUERIES = 4096
#: Shares of each list that are read, one after the other.
DEPTHS = (0.25, 0.5, 0.75, 1.0)

_HITS = "query_id bigint, vec_id bigint, score bigint"


def search_block(queries: np.ndarray, rows: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, row) that hold every query's ``k`` best rows, ties included.

    ``own[q]`` is the row that query ``q`` must not return, or -1.  Both arrays
    hold integers.
    """
    peak = float(max(np.abs(queries).max(initial=0), 1)) * float(max(np.abs(rows).max(initial=0), 1)) * max(1, rows.shape[1])
    kind = np.float64 if peak < 2**53 else np.int64
    queries, rows = queries.astype(kind), rows.astype(kind)
    upward, downward = np.maximum(queries, 0), np.minimum(queries, 0)
    order = np.sort(rows, axis=0)
    n = rows.shape[0]
    active = np.arange(queries.shape[0])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in DEPTHS:
        stands = max(0, n - int(np.ceil(depth * n)))
        high, low = order[stands], order[n - 1 - stands]  # where reading stands from the top, and from the bottom
        first, last = order[0], order[-1]
        above, below = rows >= high, rows <= low
        at_least = upward[active] @ np.where(above, rows, first).T + downward[active] @ np.where(below, rows, last).T
        at_most = upward[active] @ np.where(above, rows, high).T + downward[active] @ np.where(below, rows, low).T
        mine = np.flatnonzero(own[active] >= 0)
        lowest = -np.inf if kind is np.float64 else np.iinfo(np.int64).min
        at_least[mine, own[active][mine]] = lowest
        at_most[mine, own[active][mine]] = lowest
        bar = np.partition(at_least, n - k, axis=1)[:, n - k] if n > k else np.full(active.size, lowest)
        able = (at_most >= bar[:, None]) & (at_most > lowest)
        # Few rows are left that may belong to the best, or everything has been read.
        done = able.sum(axis=1) <= 4 * k if depth < 1 else np.ones(active.size, bool)
        query, row = np.nonzero(able & done[:, None])
        found.append((active[query], row))
        active = active[~done]
        if not active.size:
            break
    return np.concatenate([q for q, _ in found]), np.concatenate([r for _, r in found])


def _searched(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        asked, stored = np.stack(queries["vector"]), np.stack(rows["vector"])
        query_ids, row_ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        order = np.argsort(row_ids, kind="stable")
        stored, row_ids = stored[order], row_ids[order]
        at = np.minimum(np.searchsorted(row_ids, query_ids), row_ids.size - 1)
        own = np.where(row_ids[at] == query_ids, at, -1)
        query, row = search_block(asked, stored, k, own)
        hits = pd.DataFrame({"query_id": query_ids[query], "vec_id": row_ids[row], "score": np.einsum("ij,ij->i", asked[query], stored[row])})
        hits = hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return hits.groupby("query_id").head(k)

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors`` has a unique ``vec_id`` and ``vector``, an array of bigint;
    ``is_query`` tells which rows are asked.  A query does not find itself.
    """
    vectors = vectors.select("vec_id", "vector", is_query.alias("asks"), F.size("vector").alias("width"))
    sizes = vectors.agg(F.count("*").alias("n"), F.count_if("asks").alias("asked")).first()
    row_blocks, query_blocks = (1 + int(sizes[c] or 0) // m for c, m in (("n", BLOCK_ROWS), ("asked", BLOCK_QUERIES)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return df.select("vec_id", "vector", "width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own), every)

    keys = ["width", "query_block", "row_block"]
    asked = dealt(vectors.where("asks"), "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    stored = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    hits = asked.cogroup(stored).applyInPandas(_searched(k), _HITS)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down; without vectors that are not wholly finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("vec_id").isNotNull() & finite).select("vec_id", vector.alias("vector"))
