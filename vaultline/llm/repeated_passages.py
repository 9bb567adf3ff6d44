"""Cutting out passages of 200 bytes or more that occur more than once in the corpus.

A suffix array of all texts would hold a row for every byte. Here only a difference cover is sorted:
positions chosen by the content around them (the smallest hash of each stretch), so that two equal
passages of 200 bytes always hold a chosen position at the same distance from their starts. Then

1. chosen positions are named by the 64 bytes that follow; a name that occurs once cannot lie in a
   repeated passage, which settles nearly all of an ordinary corpus;
2. for the others, the passages around them are gathered by name, equal surroundings only once, so large
   groups of copies collapse before they meet;
3. within a name, every suffix that starts up to 136 bytes before the chosen position is compared over
   200 bytes with its neighbours in sorted order: equal neighbours are repeats;
4. a name with too many places for one task is split by the longer strings that passages around it share,
   a quarter of the distances at a time, until each group is small. At a single distance a group is one passage.

Equality is decided by 64-bit hashes of the whole strings compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.llm.text import as_row, staged, table
from vaultline.operators.broadcast import checked_broadcast

#: Bytes of a repeated passage, and of the name of a chosen position.
PASSAGE, NAME = 200, 64
#: Starts of names in one passage, of which the smallest is chosen.
STRETCH = PASSAGE - NAME + 1
#: Most places of one name that are compared in one task; larger groups are split.
MOST_COMPARED = 4_000
#: Places that a task hands over at a time.
PLACES_AT_ONCE = 10_000
#: Most texts with repeated names that are broadcast by their digests.
MAX_BROADCAST_TEXTS = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position at which they fit."""
    n = len(data) - length + 1
    # Bytes as 64-bit numbers without pattern, so that short repeats do not cancel out.
    sums = np.concatenate([[np.uint64(0)], (_BYTES[data] * _powers(_BASE, len(data))[:-1]).cumsum(dtype=np.uint64)])
    return _mixed((sums[length:] - sums[:-length]) * _powers(_INVERSE, n)[:-1])


_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    n = len(values)
    filled = np.concatenate([values, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    left = np.minimum.accumulate(filled, axis=1).ravel()
    right = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def chosen_positions(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the difference cover of one text, and the hashes that name them."""
    if len(data) < PASSAGE:
        return np.array([], np.int64), np.array([], np.uint64)
    names = _string_hashes(data, NAME)
    least = _least(names, STRETCH)
    # A name is chosen if it is the least of some stretch that holds it; bounds are those stretches.
    edge = np.zeros(STRETCH - 1, np.uint64)
    most = ~_least(~np.concatenate([edge, least, edge]), STRETCH)
    at = np.flatnonzero(names == most)
    return at, names[at]


def _text_key() -> list:
    return [F.xxhash64(F.lit(seed), "text").alias(f"key{seed}") for seed in (1, 2)]


KEY = ["key1", "key2"]
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _repeated_names(texts: DataFrame) -> DataFrame:
    """Per text, the chosen positions whose name occurs at least twice.

    Of a name that repeats within 500 texts only the first place is counted with those of other texts;
    the others get keys of their own, so that the places of a frequent name are not gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [chosen_positions(np.frombuffer(t, np.uint8)) for t in part.column("text").to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                keys = [part.column(k).take(pa.array(rows)) for k in KEY]
                positions = np.concatenate([f[0] for f in found]).astype(np.int32)
                names = np.concatenate([f[1] for f in found]).view(np.int64)
                _, first, group, sizes = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
                repeat = np.arange(1, len(names) + 1, dtype=np.int32)
                repeat[first] = 0
                columns = [*keys, pa.array(positions), pa.array(names), pa.array(repeat), pa.array(sizes[group] > 1)]
                yield pa.RecordBatch.from_arrays(columns, [*KEY, "at", "name", "repeat", "known"])

    named = texts.mapInArrow(run, "key1 bigint, key2 bigint, at int, name bigint, repeat int, known boolean")
    others = F.count(F.lit(1)).over(Window.partitionBy("name", "repeat"))
    several = named.withColumn("n", others).where("known OR n > 1")
    return several.groupBy(*KEY).agg(F.collect_set("at").alias("places"))


def _surroundings(texts: DataFrame) -> DataFrame:
    """A row for every place of ``texts`` (key, text, places): its name, the bytes around it and their digest.

    Within a batch, equal surroundings carry their bytes only once.
    """

    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(arrays, [*KEY, "at", "name", "around", "before", "after"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sent = [], set()
            for key1, key2, text, places in zip(*[batch.column(c) for c in (*KEY, "text", "places")]):
                key1, key2, text = key1.as_py(), key2.as_py(), text.as_py()
                for at in places.values.to_numpy().tolist():
                    before, after = text[max(0, at - STRETCH + 1) : at], text[at : at + PASSAGE]
                    digest = hashlib.blake2b(after + before, digest_size=12, salt=len(before).to_bytes(2, "big")).digest()
                    name = int.from_bytes(hashlib.blake2b(after[:NAME], digest_size=8).digest(), "big", signed=True)
                    first = digest not in sent
                    sent.add(digest)
                    rows.append((key1, key2, at, name, digest, before if first else None, after if first else None))
                    if len(rows) == PLACES_AT_ONCE:
                        yield packed(rows)
                        rows = []
            if rows:
                yield packed(rows)

    return texts.mapInArrow(run, "key1 bigint, key2 bigint, at int, name bigint, around binary, before binary, after binary")


def repeated_starts(before: list[bytes], after: list[bytes], several: np.ndarray) -> list[list[int]]:
    """For each surrounding, how far before its position repeated passages start: ends of runs, flattened.

    ``several`` marks surroundings that occur more than once, in which every passage is repeated.
    """
    n, distance = len(before), np.arange(STRETCH)
    left, right = np.array([len(b) for b in before]), np.array([len(a) for a in after])
    texts = np.zeros((n, STRETCH - 1 + PASSAGE), np.uint8)
    for i in range(n):
        texts[i, STRETCH - 1 - left[i] : STRETCH - 1 + right[i]] = np.frombuffer(before[i] + after[i], np.uint8)
    sums = np.zeros((n, texts.shape[1] + 1), np.uint64)
    np.cumsum(_BYTES[texts] * _powers(_BASE, texts.shape[1])[:-1], axis=1, out=sums[:, 1:])
    hashes = (sums[:, PASSAGE:] - sums[:, :STRETCH])[:, ::-1]  # column d: the passage that starts d bytes before
    fits = (distance <= left[:, None]) & (PASSAGE - distance <= right[:, None])
    hashes = np.where(fits, hashes, np.arange(n, dtype=np.uint64)[:, None])
    order = np.argsort(hashes, axis=0)
    ranked, fit = np.take_along_axis(hashes, order, 0), np.take_along_axis(fits, order, 0)
    same = (ranked[1:] == ranked[:-1]) & fit[1:] & fit[:-1]
    equal = np.zeros((n, STRETCH), bool)
    equal[1:] |= same
    equal[:-1] |= same
    repeated = np.zeros((n, STRETCH + 2), np.int8)
    np.put_along_axis(repeated[:, 1:-1], order, equal, 0)
    repeated[:, 1:-1] |= fits & several[:, None]
    row, edge = np.nonzero(np.diff(repeated, axis=1))  # in pairs: first of a run, one past its last
    return [r.tolist() for r in np.split(edge, np.searchsorted(row, np.arange(1, n)))]


def _repeats(places: DataFrame, most: int) -> DataFrame:
    """``around`` and ``starts`` of the repeated passages in each distinct surrounding."""
    whole = places.select("*", F.lit(1).alias("n"), F.lit(0).alias("first"), F.lit(STRETCH - 1).alias("last"))
    return _split_repeats(staged(_distinct(whole), "distinct_surroundings"), most)


def _by_size(places: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """The places of names with at most ``most`` of them, and the others, if any."""
    sizes = places.groupBy("name").agg(F.count(F.lit(1)).alias("size"))
    names = staged(sizes.where(F.col("size") > most).select("name"), "names")
    if names.isEmpty():
        return places, None
    names = checked_broadcast(names)
    return places.join(names, "name", "left_anti"), places.join(names, "name", "left_semi")


def _distinct(places: DataFrame) -> DataFrame:
    """Equal surroundings once, with the number of their places."""
    merged = places.groupBy("name", "around", "first", "last").agg(
        F.sum("n").alias("n"), F.max(F.struct("before", "after")).alias("bytes")
    )
    return merged.select("name", "around", "first", "last", "n", "bytes.*")


def _split_repeats(places: DataFrame, most: int) -> DataFrame:
    """The repeats of distinct surroundings, of which a name may have any number."""
    few, crowded = _by_size(places, most)
    if crowded is None:
        return _compared(few)
    parts = staged(_parts(crowded), "parts")
    found = _split_repeats(staged(_distinct(parts), "distinct_parts"), most)
    joined = parts.select("around", "whole").join(found, "around").groupBy("whole")
    merged = joined.agg(F.flatten(F.collect_list("starts")).alias("starts"))  # four lists at most
    return _compared(few).unionByName(merged.withColumnRenamed("whole", "around"))


def _parts(places: DataFrame) -> DataFrame:
    """Each surrounding (``whole``) cut down to the passages of a quarter of its distances, for each quarter.

    Passages that start ``first`` to ``last`` bytes before the position all hold the bytes from ``first``
    before it to 200 - ``last`` after it. Those bytes name the part, so equal passages keep equal names.
    """

    def edge(k: int) -> Column:
        return (F.col("first") + F.floor(k * (F.col("last") - F.col("first") + 1) / 4)).cast("int")

    quarters = F.array(*[F.struct(edge(k).alias("first"), (edge(k + 1) - 1).alias("last")) for k in range(4)])

    def end(n: str) -> Column:
        return F.substring("before", F.greatest(F.length("before") - F.col(n) + 1, F.lit(1)), F.col(n))

    def start(n: str) -> Column:
        return F.substring("after", F.lit(1), PASSAGE - F.col(n))

    cut = places.select("before", "after", "n", F.col("around").alias("whole"), F.explode(quarters).alias("quarter"))
    fitting = cut.select("*", "quarter.*").where(
        (F.col("first") <= F.col("last"))
        & (F.length("before") >= F.col("first"))
        & (F.length("after") >= PASSAGE - F.col("last"))
    )
    shared = F.xxhash64("first", F.concat(end("first"), start("last")))
    trimmed = [end("last").alias("before"), start("first").alias("after")]
    parts = fitting.select("whole", "n", "first", "last", shared.alias("name"), *trimmed)
    sizes = F.concat_ws(":", "first", F.length("before"), F.lit("")).cast("binary")
    return parts.withColumn("around", F.unhex(F.sha2(F.concat(sizes, "before", "after"), 256)))


def _compared(places: DataFrame) -> DataFrame:
    """The repeats within each name, whose places all go to one task."""
    # Dealt by name once; equal surroundings have equal names, so they are counted without another shuffle.
    dealt = places.select("name", "around", "before", "after", "n").repartition("name")
    named = dealt.groupBy("name", "around").agg(F.sum("n").alias("n"), F.max(F.struct("before", "after")).alias("bytes"))
    named = named.select("name", "around", "n", "bytes.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(rows: pa.Table) -> pa.RecordBatch:
            several = rows["n"].to_numpy() > 1
            starts = repeated_starts(rows["before"].to_pylist(), rows["after"].to_pylist(), several)
            around = rows["around"].combine_chunks()
            return pa.RecordBatch.from_arrays([around, pa.array(starts, pa.list_(pa.int32()))], ["around", "starts"])

        # Rows come sorted by name; the last name of a block waits for the rest of its rows.
        waiting = None
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                block = pa.Table.from_batches([batch.slice(at, 2000)])
                waiting = pa.concat_tables([waiting, block]) if waiting is not None else block
                names = waiting["name"].to_numpy()
                whole = int(np.flatnonzero(names != names[-1])[-1]) + 1 if names[0] != names[-1] else 0
                if whole:
                    yield compared(waiting.slice(0, whole))
                    waiting = waiting.slice(whole)
        if waiting is not None and waiting.num_rows:
            yield compared(waiting)

    found = named.sortWithinPartitions("name").mapInArrow(run, "around binary, starts array<int>")
    return found.where(F.size("starts") > 0)


def _covered(at: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes inside the repeated passages of a text."""
    runs: list[tuple[int, int]] = []
    spans = {(p["at"] - last + 1, p["at"] - first + PASSAGE) for p in at for first, last in zip(p["starts"][::2], p["starts"][1::2])}
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def _spans_by_text(repeats: DataFrame) -> DataFrame:
    """The maximal ``spans`` of repeated bytes of every text, from its places and the starts around them."""
    gathered = repeats.groupBy(*KEY).agg(F.collect_set(F.struct("at", "starts")).alias("found"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"start": a, "end": b} for a, b in _covered(found.as_py())] for found in batch.column("found")]
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in KEY], pa.array(spans, SPANS)], [*KEY, "spans"])

    return gathered.mapInArrow(run, "key1 bigint, key2 bigint, spans array<struct<start:int,end:int>>")


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", most_compared: int = MOST_COMPARED) -> DataFrame:
    """Each row as ``row`` with its ``spans`` (start, end in bytes) of repeated passages and the ``kept`` bytes.

    A byte goes if any string of 200 bytes that covers it also starts anywhere else, in the same text or
    another, judged on the texts as given; all occurrences go, the first included. Null texts count as
    empty, and texts under 200 bytes are kept whole. Repeated rows count as occurrences of each other.
    ``most_compared`` bounds the memory of a task, not the result.
    """
    rows = docs.select(as_row(docs), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary").alias("text"))
    rows = rows.select("row", "text", *_text_key())
    texts = rows.select(*KEY, "text").where(F.length("text") >= PASSAGE)
    names = checked_broadcast(staged(_repeated_names(texts), "repeated_names"), MAX_BROADCAST_TEXTS)
    places = staged(_surroundings(texts.join(names, KEY)), "surroundings")
    repeats = places.select(*KEY, "at", "around").join(_repeats(places, most_compared), "around")
    found = checked_broadcast(staged(_spans_by_text(repeats), "repeated_passages"), MAX_BROADCAST_TEXTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                edges = [0, *[e for s in spans for e in (s["start"], s["end"])], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("spans"), pa.array(kept, pa.binary())], ["row", "spans", "kept"])

    none = F.array().cast("array<struct<start:int,end:int>>")
    joined = rows.join(found, KEY, "left").select("row", "text", F.coalesce("spans", none).alias("spans"))
    return joined.mapInArrow(run, T.StructType([joined.schema["row"], joined.schema["spans"], T.StructField("kept", T.BinaryType())]))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and spans removed from every document, and a digest of what is kept."""
    found = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
