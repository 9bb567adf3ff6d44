"""Finding and removing benchmark passages in training documents.

Every benchmark item is cut into windows of 13 consecutive normalised words (a shorter item is one
window). The windows form a small broadcast hash table; the windows of all documents are hashed inside
their rows and looked up in it. A hit counts only after its words have been compared with the
benchmark's, so a hash collision removes nothing. Documents are then cleaned of the words that lie in
a benchmark window, or dropped where such words make up too much of them.

All steps are DataFrame expressions. The document text is shuffled only when the hits are too many to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import LETTER_WORD, as_row, ascii_lower, sha256_hex, staged, table, words_of
from vaultline.operators.broadcast import checked_broadcast

#: Words in a benchmark window.
WINDOW = 13
#: A document is contaminated when hit words are at least one in this many.
CONTAMINATED_ONE_IN = 20
#: Most hit windows of all documents together that are broadcast (about 300 bytes each).
MAX_BROADCAST_HITS = 200_000

#: A word in its original case with what follows it up to the next word, or what precedes the first word.
_LETTERS, _OTHERS = r"[0-9A-Za-z\x{80}-\x{10FFFF}]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_PIECE = f"{_LETTERS}+{_OTHERS}*|^{_OTHERS}+"
_STARTS_WITH_WORD = f"^{_LETTERS}"


def normalised_words(text: Column) -> Column:
    return words_of(ascii_lower(text), LETTER_WORD)


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _window_hashes(hashes: Column, length: int) -> Column:
    """Hash of every run of ``length`` word hashes, in order."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (length - 1))
    hashed = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, length)))
    return F.when(F.size(hashes) >= length, hashed).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: ``words``, ``length``, ``hash`` and the ``items`` that hold them.

    Null, empty and word-free items have no window. Items without an id still mark words in documents
    but are not listed.
    """
    words = F.col("words")
    length = F.least(F.size(words), F.lit(WINDOW))
    frame = items.select(F.col(f"`{id_col}`").alias("item"), normalised_words(F.col(f"`{text_col}`")).alias("words"))
    frame = frame.where(F.size("words") > 0).select(
        "item", F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.slice(words, i, length))).alias("words")
    )
    return (
        frame.groupBy("words")
        .agg(F.collect_set("item").alias("items"))
        .select("words", "items", F.size("words").alias("length"), F.xxhash64(_hashes(F.col("words"))).alias("hash"))
    )


def _candidate_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document id, the places where a window's hash equals a benchmark window's."""
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most WINDOW values
    hashes = F.col("hashes")
    count = {k: F.greatest(F.col("n") - (k - 1), F.lit(0)) for k in lengths}
    hashed = [_window_hashes(hashes, k) for k in lengths]
    offset, before = F.lit(0), F.lit(0)
    for k in lengths:
        offset = F.when(F.col("length") == k, before).otherwise(offset)
        before = before + count[k]
    frame = (
        docs.select("id", normalised_words(F.col("text")).alias("words"))
        .select("id", _hashes(F.col("words")).alias("hashes"))
        .select("id", F.size(hashes).alias("n"), F.posexplode(F.concat(*hashed)).alias("at", "hash"))
    )
    hits = frame.join(checked_broadcast(windows), "hash").select(
        "id", F.struct((F.col("at") - offset).alias("start"), "words", "items").alias("hit")
    )
    return hits.groupBy("id").agg(F.collect_set("hit").alias("hits"))


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each row of ``docs`` as ``row`` with its benchmark hits.

    ``n_words``; ``hit_words`` (sorted positions of words inside any occurrence of a benchmark window);
    ``items`` (ids whose windows occur); ``contaminated`` (at least one word in 20 is hit). Null or
    word-free texts have no hits; repeated rows each get their own result; a missing id is a value like
    any other; with no benchmark items nothing is hit.
    """
    windows = staged(benchmark_windows(items), "benchmark_windows")
    rows = docs.select(as_row(docs), F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    if windows.isEmpty():
        hits = rows.select("id", F.lit(None).cast("array<struct<start:int,words:array<string>,items:array<bigint>>>").alias("hits")).limit(0)
    else:
        hits = staged(_candidate_hits(rows, windows), "benchmark_hits")
        total = hits.agg(F.sum(F.size("hits"))).first()[0] or 0
        if total <= MAX_BROADCAST_HITS:
            hits = F.broadcast(hits)
    hits = hits.withColumnRenamed("id", "hit_id")
    words = F.col("words")
    found = (
        rows.join(hits, F.col("id").eqNullSafe(F.col("hit_id")), "left")
        .select("row", "hits", normalised_words(F.col("text")).alias("words"))
        .select(
            "row",
            F.size(words).cast("long").alias("n_words"),
            F.filter("hits", lambda h: F.slice(words, h["start"] + 1, F.size(h["words"])) == h["words"]).alias("hits"),
        )
    )
    positions = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["words"]) - 1)))
    found = found.select(
        "row",
        "n_words",
        F.coalesce(F.sort_array(F.array_distinct(positions)), F.array().cast("array<int>")).alias("hit_words"),
        F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))).alias("items"),
    )
    n_hit = F.size("hit_words")
    return found.withColumn("contaminated", (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words")))


def without_hit_words(text: Column, hit_words: Column) -> Column:
    """The text without the words at the given positions, given in order, and the punctuation or space after each."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))
    shift = F.when(text.rlike(_STARTS_WITH_WORD), 0).otherwise(1)
    # Hits are in order, so what is kept are the pieces between neighbours.
    first = F.lit(0)
    starts = F.concat(F.array(first), F.transform(hit_words, lambda h: h + shift + 1))
    ends = F.concat(F.transform(hit_words, lambda h: h + shift), F.array(F.size(pieces)))
    kept = F.flatten(F.zip_with(starts, ends, lambda s, e: F.slice(pieces, s + 1, e - s)))
    return F.when(F.size(hit_words) > 0, F.array_join(kept, "")).otherwise(text)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark hits of every document, with a digest of the items found in it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, folder, "benchmark"))
    items = F.coalesce(F.sort_array(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        sha256_hex(F.array_join(items, ",")).alias("items_sha256"),
        "contaminated",
    )
