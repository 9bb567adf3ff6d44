"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are inner products of whole numbers, computed without multiplying. The components of every row are
cut into bit planes, eight dimensions to a byte. For each anchor and group of eight dimensions a table holds
the sums of all 256 subsets of the anchor's components. A plane's share of the score is then the sum of one
table entry per group, and the planes are added up from the highest to the lowest, doubling in between.
Every anchor is scored against every row: first those of its own label, which gives the positives, then all
others, of which the best within each positive's margins are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.text import staged
from vaultline.llm.vector_blocks import beside_queries, finite, greatest, matrix, ranked

#: Steps into which one unit of a component is divided.
STEPS = 256
#: Anchors whose tables are used at a time, so that they stay in the processor's cache.
ANCHORS_AT_ONCE = 64
#: Rows scored at a time.
ROWS_AT_ONCE = 4096


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """Components as whole steps, with zeros up to a full group of eight dimensions."""
    steps = np.floor(STEPS * vectors).astype(np.int64)
    return np.pad(steps, ((0, 0), (0, -steps.shape[1] % 8 or 8 * (steps.shape[1] == 0))))


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Planes of the two's complement, the sign's last: one byte per row, plane and eight dimensions."""
    low, high = int(numbers.min(initial=0)), int(numbers.max(initial=0))
    planes = max(high.bit_length(), (-low - 1).bit_length() if low < 0 else 0) + 1
    bits = [np.packbits((numbers >> p) & 1, axis=1, bitorder="little") for p in range(planes)]
    return np.stack(bits, axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions, the 256 subset sums of each anchor's components."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        size = 1 << bit
        sums[:, size : 2 * size] = sums[:, :size] + groups[:, bit, None]
    return sums


def scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner product of every anchor (rows of the result) with every row's bit planes (columns)."""
    groups = min(planes.shape[2], anchors.shape[1] // 8)
    anchors = anchors[:, : 8 * groups]
    bound = int(np.abs(anchors).sum(axis=1).max(initial=0)) << planes.shape[1]
    anchors = anchors.astype(np.int32 if bound < 1 << 31 else np.int64)
    out = np.zeros((len(anchors), len(planes)), anchors.dtype)
    for a in range(0, len(anchors), ANCHORS_AT_ONCE):
        tables = subset_sums(anchors[a : a + ANCHORS_AT_ONCE])
        for r in range(0, len(planes), ROWS_AT_ONCE):
            part = planes[r : r + ROWS_AT_ONCE]
            total = np.zeros((len(part), tables.shape[2]), anchors.dtype)
            for plane in reversed(range(planes.shape[1])):
                total *= 2
                for group in range(groups):
                    entry = tables[group][part[:, plane, group]]
                    if plane == planes.shape[1] - 1:
                        total -= entry
                    else:
                        total += entry
            out[a : a + ANCHORS_AT_ONCE, r : r + ROWS_AT_ONCE] = total.T
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            planes = bit_planes(whole_numbers(matrix(batch["vector"])))
            columns = [[batch["id"].to_pylist()], [batch["label"].to_pylist()], [planes.shape[1]], [planes.tobytes()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()])],
                ["ids", "labels", "planes", "bits"],
            )


def _score(choose: Callable, names: list[str]) -> Callable:
    """A step that scores each chunk against its block of anchors and returns what ``choose`` finds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch[c][i].values.to_numpy() for c in ("ids", "labels"))
                planes = np.frombuffer(batch["bits"][i].as_py(), np.uint8).reshape(len(ids), batch["planes"][i].as_py(), -1)
                anchors = batch["queries"][i].values
                for found in choose(ids, labels, planes, anchors, whole_numbers(matrix(anchors.field("vector")))):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names)

    return run


def _same_label(k: int) -> Callable:
    def choose(ids, labels, planes, anchors, numbers):
        anchor_ids, anchor_labels = (anchors.field(c).to_numpy() for c in ("id", "label"))
        for label in np.intersect1d(labels, anchor_labels):
            rows, own = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
            found = scores(planes[rows], numbers[own])
            found[anchor_ids[own][:, None] == ids[rows]] = np.iinfo(found.dtype).min
            a, r = greatest(found, ids[rows], k)
            yield anchor_ids[own][a], ids[rows][r], found[a, r]

    return choose


def _other_labels(k: int, low: int, high: int) -> Callable:
    def choose(ids, labels, planes, anchors, numbers):
        anchor_ids, anchor_labels = (anchors.field(c).to_numpy() for c in ("id", "label"))
        found = scores(planes, numbers)
        none = np.iinfo(found.dtype).min
        found[anchor_labels[:, None] == labels] = none
        positives = anchors.field("positives")
        counts, positives = np.diff(positives.offsets.to_numpy()), positives.flatten()
        positive_ids, positive_scores = (positives.field(c).to_numpy() for c in ("positive_id", "positive_score"))
        starts = np.cumsum(counts) - counts
        for place in range(max(counts, default=0)):
            own = np.flatnonzero(counts > place)
            at = starts[own] + place
            least, most = -(-low * positive_scores[at] // 100), high * positive_scores[at] // 100
            part = found[own]
            part[(part < least[:, None]) | (part > most[:, None])] = none
            a, r = greatest(part, ids, k)
            yield anchor_ids[own][a], positive_ids[at][a], positive_scores[at][a], ids[r], part[a, r]

    return choose


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """The best rows of other labels for every anchor and each of its positives.

    Positives are the best ``positives`` rows of the anchor's label, itself left out. Negatives score from
    ``low`` to ``high`` percent of the positive; the best ``negatives`` are returned, ``rank`` from 1. Ties go
    to the smaller id. Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a component that is null or not finite, take no part. Repeated
    rows count once; an id should not stand for several vectors. Missing dimensions of shorter vectors are
    zero. An anchor without positives, or a positive without negatives, gives no rows, and neither does an
    empty table. Ids and labels are whole numbers, and scores must fit into 64 bits.
    """
    rows = table.where(finite(F.col(vector)) & F.col(id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    anchors = rows.where("is_anchor").drop("is_anchor")
    chunks = rows.drop("is_anchor").mapInArrow(_packed, "ids array<long>, labels array<long>, planes int, bits binary")

    names = ["id", "positive_id", "positive_score"]
    scored = beside_queries(chunks, anchors).mapInArrow(_score(_same_label(positives), names), ", ".join(f"{c} long" for c in names))
    best = ranked(scored, ["id"], [F.desc("positive_score"), F.col("positive_id")], positives)
    best = staged(best.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    scored = beside_queries(chunks, anchors.join(best, "id")).mapInArrow(
        _score(_other_labels(negatives, low, high), names), ", ".join(f"{c} long" for c in names)
    )
    found = ranked(scored, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.col("negative_id")], negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
