"""Comparing a set of query vectors with all vectors of a table, in blocks.

Rows are packed into chunks where they are read, so they are never shuffled. Queries are packed into
blocks of bounded size, and every chunk meets every block. The blocks are broadcast while they are small
together; beyond that Spark joins them by a shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of vectors in a block of queries.
BLOCK_BYTES = 1 << 19
#: Most bytes of query vectors that are broadcast.
MAX_BROADCAST_BYTES = 64 << 20


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor holds a null, infinite or undefined component."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(float("inf"))), F.lit(False))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    offsets = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    width = max(lengths, default=0)
    if (lengths == width).all():
        return values.reshape(len(lengths), width).astype(np.float64)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def beside_queries(chunks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every chunk once for each block of ``queries`` (id, vector and others), as the column ``queries``."""
    components = queries.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = max(1, math.ceil(8 * components / BLOCK_BYTES))
    packed = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_set(F.struct(*queries.columns)).alias("queries")
    )
    if 8 * components <= MAX_BROADCAST_BYTES:
        packed = F.broadcast(packed)
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    return chunks.select("*", F.explode(numbers).alias("block")).join(packed, "block")


def greatest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest scores of each row, ties to the smaller id.

    Scores equal to the least value of their type don't count.
    """
    none = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    n = scores.shape[1]
    if not scores.size:
        return np.zeros(0, int), np.zeros(0, int)
    edge = np.partition(scores, max(n - k, 0), axis=1)[:, max(n - k, 0)]
    row, column = np.nonzero((scores >= edge[:, None]) & (scores > none))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def ranked(scored: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows per key, with their ``rank``; repeated rows count once."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).distinct()
