"""From raw documents to training tokens in five stages.

Each stage takes the documents that the one before it kept, written as Parquet in between, and returns
them with the same columns; the last returns tokens. Run all of them over a folder of tables with
``run(spark, folder)``, or write your own loop over ``STAGES``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import byte_pairs, decontaminate, near_duplicates, personal_data, quality_rules
from vaultline.llm.text import staged, table


def _with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source with a fair record."""
    measured = quality_rules.measure(docs)
    return quality_rules.judge(measured, F.col("row.source")).where("kept").select("row.*")


def near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, of the smallest id, of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated by benchmark items; stray benchmark passages are cut out."""
    found = decontaminate.find_benchmark_passages(docs, table(spark, sf_dir, "benchmark")).where("not contaminated")
    return found.select(*_with_text(docs, decontaminate.without_hit_words(F.col("row.text"), F.col("hit_words"))))


def private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    found = personal_data.find_personal_data(docs, personal_data.fit_detector(docs))
    return found.select(*_with_text(docs, F.col("redacted")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(docs, ranks)
    return encoded.select("row.doc_id", "row.lang", "row.source", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality_rules", quality),
    ("near_duplicates", near_duplicate),
    ("benchmark_decontamination", benchmark),
    ("personal_data", private),
    ("byte_pair_tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; what each returns is written to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
