"""How the order of quality filters changes what each of them removes.

Each document is judged once by all filters, which gives a mask of the filters that it fails. A mask alone
settles what happens to a document at each of the five steps of all 120 orders. These 600 outcomes are laid
side by side in the fields of one large integer, and the integers of a part's documents are added up. Fields
are 64 bits wide, so that no count runs over into the next one, and the sum is cut into fields again.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import SPACED_WORD, sha256_hex, staged, table, words_of

#: A: under 100 words. B: under 80 % of them distinct. C: over 10 % capitals. D: symbols. E: a copy.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: What is counted at each step.
FIELDS = ["kept", "removed", "redundant", "unique_fails"]

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``mask`` of every document; bit 0 of the mask is filter A.

    A null text counts as empty. A document is a copy if its whole text equals that of a smaller doc_id, so
    repeated rows of one doc_id are no copies of each other, and neither are rows without one.
    """
    read = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    worded = read.withColumn("words", words_of(F.col("text"), SPACED_WORD))
    tests = [
        F.size("words") < 100,
        100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    mask = sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)), F.lit(0))
    judged = staged(worded.select("doc_id", "part", sha256_hex(F.col("text")).alias("content"), mask.alias("mask")), "failed_filters")
    # Firsts are found again by id and content, so that a text with many copies is no hot key.
    firsts = judged.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(firsts, ["content", "doc_id"], "left").select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


@lru_cache
def packed_outcomes(mask: int) -> int:
    """The outcomes of a document with this mask at all steps of all orders, one field after another."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(FIELDS)), "<u8")
    failed = {f for bit, f in enumerate(FILTERS) if mask >> bit & 1}
    for order, steps in zip(ORDERS, fields):
        gone = False
        for name, step in zip(order, steps):
            fails = name in failed
            step[:] = not (gone or fails), fails and not gone, fails and gone, failed == {name}
            gone |= fails
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, by order, step and field."""
    size = len(ORDERS) * len(FILTERS) * len(FIELDS)
    return np.frombuffer(total.to_bytes(8 * size, "little"), "<u8").astype(np.int64).reshape(len(ORDERS), len(FILTERS), -1)


def _audit(part: pd.DataFrame) -> pd.DataFrame:
    packed = [packed_outcomes(int(mask)) for mask in part["mask"]]
    every, good, toxic = (unpacked(sum(int(n) * p for n, p in zip(part[c], packed))) for c in ("documents", "good", "toxic"))
    removed = every[:, :, FIELDS.index("removed")]
    at = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])
    columns = {
        "part": part["part"].iloc[0],
        "filter_order": np.repeat(ORDERS, len(FILTERS)),
        "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
        **{f: every[:, :, i].ravel() for i, f in enumerate(FIELDS)},
        "good_lost": good[:, :, FIELDS.index("removed")].ravel(),
        "toxic_lost": toxic[:, :, FIELDS.index("removed")].ravel(),
        "shapley": np.array([removed[at == f].sum() for f in range(len(FILTERS))])[at].ravel(),
    }
    return pd.DataFrame(columns)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each language's documents at each step of every order of the filters.

    One row per part, order and step: documents ``kept`` after it and ``removed`` by it; those that fail its
    filter but are gone already (``redundant``) or fail no other (``unique_fails``); good and toxic ones
    among the removed; and the filter's removals summed over all orders (``shapley``). Documents without a
    language form the part ''. Repeated documents count as often as they occur, repeated labels once. An
    empty table has no parts and gives no rows.
    """
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counts = failed_filters(docs).join(marked, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    return counts.groupBy("part").applyInPandas(_audit, AUDIT)


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of a folder's documents with their labels."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))
