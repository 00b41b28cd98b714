"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into 1, 4, 16 ... segments.  From the mean and deviation of each
segment follows the least distance that two vectors can have, and with their lengths
the highest inner product.  Candidates are dropped from coarse to fine as soon as that
cannot reach the scores already found; exact scores decide among the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 512
ROW_BLOCK = 8192
LEVELS = (1, 4, 16)
RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``v``: floor(scale * x) of every component.  Vectors that are NULL or hold a NULL or
    non-finite component are left out, as are rows without an id."""
    parts = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & F.coalesce(whole, F.lit(False))) \
        .select(F.col(id_column).cast("long").alias("id"), parts.alias("v"))


def _statistics(v: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled by the root of their length: one row per vector."""
    parts = np.array_split(v, min(segments, v.shape[1]), axis=1)
    return np.concatenate([np.stack([p.mean(1), p.std(1)], 1) * p.shape[1] ** 0.5 for p in parts], axis=1)


def _best(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], k: int):
    """Up to ``k`` best rows of each query: positions of query and row, and their scores."""
    (query_ids, q), (ids, v) = queries, rows
    if v.shape[1] == 0:
        q, v = np.zeros((len(q), 1), np.int64), np.zeros((len(v), 1), np.int64)
    fq, fv = q.astype(np.float64), v.astype(np.float64)
    lengths = (fq ** 2).sum(1)[:, None] + (fv ** 2).sum(1)[None, :]
    open_ = query_ids[:, None] != ids[None, :]
    least = np.full(len(q), -np.inf)
    every = np.arange(len(q))
    exact = (np.abs(fq).max(initial=0) * np.abs(fv).max(initial=0) * v.shape[1]) < 2 ** 53
    for segments in LEVELS:
        sq, sv = _statistics(fq, segments), _statistics(fv, segments)
        # |q - x|^2 is at least the distance of the statistics, so <q, x> is at most this.
        apart = (sq ** 2).sum(1)[:, None] + (sv ** 2).sum(1)[None, :] - 2 * sq @ sv.T
        highest = (lengths - apart) / 2 + 1e-9 * lengths + 1e-6
        highest[~open_] = -np.inf
        if segments == LEVELS[0] or segments == LEVELS[-1]:
            # Exact scores of the most promising rows say what the others have to reach.
            first = np.argpartition(-highest, min(k, len(ids)) - 1, axis=1)[:, :k]
            some = np.einsum("qd,qkd->qk", fq, fv[first])
            some[~open_[every[:, None], first]] = -np.inf
            if first.shape[1] == k:
                least = np.maximum(least, some.min(1) - 1e-9 * np.abs(some.min(1)))
        open_ &= highest >= least[:, None]
    at_query, at_row = np.nonzero(open_)
    scores = np.empty(len(at_query), np.int64)
    for a in range(0, len(at_query), 100_000):
        i, j = at_query[a:a + 100_000], at_row[a:a + 100_000]
        scores[a:a + 100_000] = np.einsum("nd,nd->n", fq[i], fv[j]).astype(np.int64) if exact \
            else np.einsum("nd,nd->n", q[i], v[j])
    order = np.lexsort((ids[at_row], -scores, at_query))
    at_query, at_row, scores = at_query[order], at_row[order], scores[order]
    starts = np.searchsorted(at_query, every)
    keep = np.arange(len(at_query)) - starts[at_query] < k
    return at_query[keep], at_row[keep], scores[keep]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, *, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Scores are inner products of the quantised vectors; ties go to the smaller id.  A query is not
    compared with rows of its own id, nor with vectors of another length.  A query that occurs more than once is
    asked once, with the smallest of its vectors; rows that repeat are candidates each.  Blocks of queries
    meet blocks of rows, each pair in a group of its own, so no task holds more than one of each;
    only the k best of a pair travel on.
    """
    rows = quantised(vectors, id_column, vector_column, scale).checkpoint()
    asked = quantised(queries, id_column, vector_column, scale).groupBy("id").agg(F.min("v").alias("v")).checkpoint()
    row_blocks, query_blocks = (max(1, -(-f.count() // n)) for f, n in ((rows, ROW_BLOCK), (asked, QUERY_BLOCK)))

    def spread(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))) \
            .select(F.size("v").alias("d"), "row_block", "query_block", "id", "v")

    def compare(one: pa.Table, other: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table["id"].to_numpy(), flat.reshape(table.num_rows, -1 if len(flat) else 0)

        found: Iterator | list = []
        if one.num_rows and other.num_rows:
            (ids, v), queries_ = arrays(one), arrays(other)
            for a in range(0, other.num_rows, 128):
                some = queries_[0][a:a + 128], queries_[1][a:a + 128]
                i, j, scores = _best(some, (ids, v), k)
                found.append(pa.table({"query_id": some[0][i], "vec_id": ids[j], "score": scores}))
        return pa.concat_tables(found) if found else \
            pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})

    keys = ["d", "row_block", "query_block"]
    pairs = spread(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys) \
        .cogroup(spread(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)) \
        .applyInArrow(compare, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
