"""Approximate nearest neighbours by cross-polytope hashing with multiprobe tables.

A vector, scaled to unit length, is turned by random signs and fast Hadamard transforms and assigned to the
nearest signed axis, that is its greatest coordinate with its sign. Two such turns name its bucket in one
table, and there are several tables. A query looks into every bucket that it misses by little: its loss, the
squared distance between its greatest coordinates and those on the bucket's axes. Rows found in any table
are ranked by their exact distance.

How great a loss to accept is measured on the table itself: a bounded sample of queries is compared with all
rows, and the losses at which their true neighbours turn up give the reach for the wanted recall. The same
recall therefore holds for few or many rows, spread or clustered, also where lengths vary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import staged, table
from vaultline.llm.vector_blocks import beside_queries, finite, greatest, matrix, ranked

TABLES = 12
#: Turns whose nearest axes together name a bucket.
TURNS = 2
#: Coordinates of a turned vector among which the nearest axis is sought.
AXES = 64
#: Most queries whose true neighbours are looked up to measure the reach.
SAMPLE = 100
#: Pairs whose distance is computed at a time.
PAIRS_AT_ONCE = 1 << 15


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two; lengths are kept."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), n)
        half *= 2
    return rows / np.sqrt(n, dtype=rows.dtype)


@lru_cache
def _signs(width: int) -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (TABLES, TURNS, 3, width))


def on_axes(vectors: np.ndarray) -> Iterator[list[np.ndarray]]:
    """For each table and turn, the coordinates of every vector on all signed axes."""
    width = max(AXES, 1 << (vectors.shape[1] - 1).bit_length())
    unit = np.zeros((len(vectors), width), np.float32)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    unit[:, : vectors.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    for turns in _signs(width):
        turned = []
        for signs in turns:
            rows = unit
            for sign in signs:
                rows = hadamard(rows * sign)
            turned.append(np.concatenate((rows[:, :AXES], -rows[:, :AXES]), axis=1))
        yield turned


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The bucket of every vector in each table."""
    return np.stack([a.argmax(axis=1) * 2 * AXES + b.argmax(axis=1) for a, b in on_axes(vectors)], axis=1).astype(np.uint16)


def losses(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each table, what each query loses on every axis of either turn."""
    return [tuple((t.max(axis=1, keepdims=True) - t) ** 2 for t in turns) for turns in on_axes(vectors)]


def candidates(found_in: np.ndarray, lost: list, reach: float) -> np.ndarray:
    """Whether each query (row) finds each row of the table (column) within ``reach``."""
    hits = np.zeros((len(lost[0][0]), len(found_in)), bool)
    if reach == np.inf:
        return ~hits
    for t, (first, second) in enumerate(lost):
        query, axis = np.nonzero(first <= reach)
        pair, other = np.nonzero(second[query] <= (reach - first[query, axis])[:, None])
        probed = axis[pair] * 2 * AXES + other
        order = np.argsort(found_in[:, t], kind="stable")
        inside = found_in[order, t]
        start, end = np.searchsorted(inside, probed, "left"), np.searchsorted(inside, probed, "right")
        counts = end - start
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - start, counts)
        hits[np.repeat(query[pair], counts), order[place]] = True
    return hits


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            vectors = matrix(batch["vector"])
            columns = [[batch["id"].to_pylist()], [vectors.tobytes()], [buckets(vectors).tobytes()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.list_(pa.int64()), pa.binary(), pa.binary()])],
                ["ids", "vectors", "buckets"],
            )


def _distances(queries: np.ndarray, vectors: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Euclidean distances of the pairs in ``hits``; infinite elsewhere."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (queries, vectors))
    out = np.full(hits.shape, np.inf)
    q, r = np.nonzero(hits)
    for i in range(0, len(q), PAIRS_AT_ONCE):
        part = slice(i, i + PAIRS_AT_ONCE)
        apart = queries[q[part]] - vectors[r[part]]
        out[q[part], r[part]] = np.sqrt((apart * apart).sum(axis=1))
    return out


def _search(k: int, reach: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            for i in range(batch.num_rows):
                queries, block = batch["queries"][i].values, batch["block"][i].as_py()
                wanted, query_ids = matrix(queries.field("vector")), queries.field("id").to_numpy()
                if block not in known:
                    known = {block: losses(wanted)}
                ids = batch["ids"][i].values.to_numpy()
                vectors = np.frombuffer(batch["vectors"][i].as_py()).reshape(len(ids), -1)
                found_in = np.frombuffer(batch["buckets"][i].as_py(), np.uint16).reshape(len(ids), -1)
                hits = candidates(found_in, known[block], reach) & (query_ids[:, None] != ids)
                scores = _distances(wanted, vectors, hits)
                q, r = greatest(-scores, ids, k)
                lost = np.min([a[q, found_in[r, t] // (2 * AXES)] + b[q, found_in[r, t] % (2 * AXES)] for t, (a, b) in enumerate(known[block])], axis=0)
                columns = [query_ids[q], ids[r], scores[q, r], lost.astype(np.float64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score", "loss"])

    return run


def search(index: DataFrame, queries: DataFrame, k: int, reach: float) -> DataFrame:
    """The ``k`` nearest rows that each query finds within ``reach``, and the least loss of each."""
    found = beside_queries(index, queries).mapInArrow(_search(k, reach), "query_id long, vec_id long, score double, loss double")
    return ranked(found, ["query_id"], [F.col("score"), F.col("vec_id")], k)


def nearest_neighbours(
    table: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "embedding", k: int = 10, recall: float = 0.97
) -> DataFrame:
    """For each query row, its ``k`` nearest other rows: query_id, rank from 1, vec_id, score (the distance).

    ``recall`` is the share of true neighbours to be found. Queries that find fewer than ``k`` rows are
    compared with all. Ties go to the smaller id. Rows with a null id or vector, a component that is null or
    not finite, or no component other than zero take no part. Repeated rows count once. Missing dimensions of
    shorter vectors are zero. An empty table gives no rows.
    """
    rows = table.where(finite(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    queries = rows.where("is_query").drop("is_query")
    index = rows.drop("is_query").mapInArrow(_hashed, "ids array<long>, vectors binary, buckets binary")

    sample = queries.orderBy(F.xxhash64("id")).limit(SAMPLE)
    measured = search(index, sample, k, np.inf).agg(F.percentile("loss", F.lit(recall))).first()[0]
    # Losses are kept in single precision where buckets are probed.
    found = staged(search(index, queries, k, np.inf if measured is None else measured * 1.0001 + 1e-6), "neighbours")
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    others = queries.join(enough, F.col("id") == F.col("query_id"), "left_anti")
    every = found.join(enough, "query_id", "left_semi").unionByName(search(index, others, k, np.inf))
    return every.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
