"""Exact top-k inner-product search by reading sorted lists with score bounds.

Each dimension of a block of vectors is one sorted list. A query reads every
list from the end that adds most to its score. After a stretch of reading, a
vector's score is at most what was seen of it plus the next unread value of
every other list, and at least what was seen plus each other list's last
value. Once only a few vectors can still reach the k-th best lower bound,
reading stops and those few are scored in full. No vector is looked up before
that, and the result is exact, ties included.

Vectors and queries are dealt into blocks of bounded size by a hash of their
ids, and every query block meets every vector block, so no task ever holds
more than one of each. The k best of every meeting are then merged per query.

The bounds are float64 matrix products: exact while scores stay below 2**53.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.text_rows import plain

QUERY_SLICE = 128
DEPTHS = (0.125, 0.25, 0.5, 1.0)


def usable(vector: str) -> Column:
    """Neither null nor holding a null, NaN or infinite component."""
    return F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf))
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of integers; shorter vectors are filled with zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def best_in_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
    """(query row, vector row, score) of each query's k best vectors of the block, and of ties with them."""
    n = len(vectors)
    place = np.empty(vectors.shape, np.int64)
    order = np.argsort(vectors, axis=0, kind="stable")
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    ordered = np.take_along_axis(vectors, order, axis=0)
    up, down = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
    # What the worst vector of every list would add: the start of all lower bounds.
    worst = up @ ordered[0] + down @ ordered[-1]
    own = ids[None, :] == query_ids[:, None]
    open_queries = np.arange(len(queries))
    found = []
    for share in DEPTHS:
        depth = max(1, math.ceil(n * share))
        # Positive weights read a list from its greatest value down, negative ones from its least up.
        top, low = place >= n - depth, place < depth
        u, d = up[open_queries], down[open_queries]
        least = (
            worst[open_queries, None]
            + u @ (np.where(top, vectors - ordered[0], 0.0)).T
            + d @ (np.where(low, vectors - ordered[-1], 0.0)).T
        )
        edge_top, edge_low = ordered[n - depth], ordered[depth - 1]
        # The unread part of a vector lies between a list's last value and the edge reached so far.
        most = (
            least
            + u @ (np.where(top, 0.0, edge_top - ordered[0])).T
            + d @ (np.where(low, 0.0, edge_low - ordered[-1])).T
        )
        least[own[open_queries]] = -np.inf
        most[own[open_queries]] = -np.inf
        bar = np.partition(least, n - k, axis=1)[:, n - k] if n > k else np.full(len(least), -np.inf)
        alive = (most >= bar[:, None]) & ~own[open_queries]
        done = (alive.sum(axis=1) <= 16 * k) | (depth == n)
        rows, columns = np.nonzero(alive & done[:, None])
        asked = open_queries[rows]
        found.append((asked, columns, np.einsum("ij,ij->i", queries[asked], vectors[columns])))
        open_queries = open_queries[~done]
        if not len(open_queries):
            break
    return tuple(np.concatenate(part) for part in zip(*found))


def exact_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, *, block_vectors: int = 8_192, block_queries: int = 1_024
) -> DataFrame:
    """The k vectors with the greatest inner product with each query, never the query's own row.

    Both frames have ``vec_id`` (long) and ``vector`` (an array of whole numbers
    without nulls). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer than k partners
    gets them all. Shorter vectors count as filled with zeros. Empty inputs give
    an empty result; other columns are ignored. Rows that repeat an id each count.
    """
    candidates = plain(vectors, vec_id=F.col("vec_id"), vector=F.col("vector").cast("array<double>"))
    asked = plain(queries, vec_id=F.col("vec_id"), vector=F.col("vector").cast("array<double>"))
    blocks = max(1, math.ceil(candidates.count() / block_vectors))
    query_blocks = max(1, math.ceil(asked.count() / block_queries))

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return rows.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
            "vec_id", "vector",
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            width = max(max((len(v) for v in t.column("vector")), default=0) for t in (left, right))
            block, ids = _matrix(left.column("vector"), width), left.column("vec_id").to_numpy()
            wanted, query_ids = _matrix(right.column("vector"), width), right.column("vec_id").to_numpy()
            for start in range(0, len(wanted), QUERY_SLICE):
                part = slice(start, start + QUERY_SLICE)
                rows, columns, scores = best_in_block(block, ids, wanted[part], query_ids[part], k)
                order = np.lexsort((ids[columns], -scores, rows))
                rows, columns, scores = rows[order], columns[order], scores[order]
                rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
                keep = rank < k
                out["query_id"].append(query_ids[part][rows[keep]])
                out["vec_id"].append(ids[columns[keep]])
                out["score"].append(scores[keep].astype(np.int64))
        return pa.table({c: np.concatenate(v) if v else np.empty(0, np.int64) for c, v in out.items()})

    met = (
        dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
        .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
