"""Scoring documents for quality from trusted good examples and unlabelled text.

Good documents are labelled, bad ones come in more kinds than anyone labels. The classifier therefore
learns from trusted positives against the corpus as it is, a mixture of good and bad: with the share of
good documents in the corpus (the class prior), the risk on bad documents can be computed as the risk on
the mixture less that on the positives. That estimate is kept from going below zero, which is what makes
flexible models overfit (non-negative positive-unlabelled learning).

The features are measured once per document by DataFrame expressions; the model is a sum of steps on
them, fitted on a bounded sample, and scoring is an expression again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.quality_rules import measure
from vaultline.llm.text import staged, table

#: About how many trusted positives, and unlabelled documents, the model is fitted on at most.
SAMPLE = 40_000
#: Steps per feature.
STEPS = 8
#: Score from which a document is predicted to be good.
GOOD = 0.3


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by a checksum of its id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` and ``features``; a text without words has its own, all zero."""
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    features = [
        F.log1p("n_words"),
        F.col("word_chars") / words,
        F.col("n_symbols") / chars,
        F.col("n_dup_lines") / words,
        F.col("n_repeat_words") / words,
        F.regexp_count(text, F.lit("[A-Z]")) / chars,
        F.regexp_count(text, F.lit("[!?]")) / chars,
        F.regexp_count(text, F.lit("[0-9]")) / chars,
        F.regexp_count(text, F.lit("\n")) / words,
    ]
    return measure(docs, text_col).select("row", F.array(*[f.cast("double") for f in features]).alias("features"))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Thresholds and weights (features x steps) and bias that minimise the non-negative risk."""
    both = np.concatenate([positive, unlabelled])
    steps = np.quantile(both, np.linspace(0.02, 0.98, STEPS), axis=0).T
    p, u = [(x[:, :, None] > steps).reshape(len(x), -1).astype(float) for x in (positive, unlabelled)]
    weights, bias = np.zeros(p.shape[1]), float(np.log(prior / (1 - prior)))
    velocity, velocity_bias = np.zeros_like(weights), 0.0
    for _ in range(600):
        sp, su = [1 / (1 + np.exp(-(x @ weights + bias))) for x in (p, u)]
        # Logistic risk: of positives taken as good, and of the bad part of the mixture taken as bad.
        bad = -np.log1p(-np.minimum(su, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(sp, 1 - 1e-9)).mean()
        if bad >= 0:
            gp, gu = (-prior * (1 - sp) - prior * sp) / len(p), su / len(u)
        else:
            gp, gu = prior * sp / len(p), -su / len(u)
        gradient, gradient_bias = gp @ p + gu @ u + 1e-4 * weights, gp.sum() + gu.sum()
        velocity, velocity_bias = 0.9 * velocity - gradient, 0.9 * velocity_bias - gradient_bias
        weights, bias = weights + 0.5 * velocity, bias + 0.5 * velocity_bias
    return steps, weights.reshape(steps.shape), bias


def score(features: str, steps: np.ndarray, weights: np.ndarray, bias: float) -> Column:
    """The probability of a good document, as an expression on the features."""
    total = F.lit(float(bias))
    for f in range(len(steps)):
        for t, w in zip(steps[f], weights[f]):
            if w:
                total = total + F.when(F.col(features)[f] > float(t), float(w)).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def _sample(rows: DataFrame) -> np.ndarray:
    """Features of rows from the whole table, without a limit that would leave out its end."""
    share = min(1.0, SAMPLE / max(1, rows.count()))
    return np.array([r[0] for r in rows.select("features").sample(share, seed=5).collect()], float)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher is better) of every document.

    ``labels`` (doc_id, quality) gives the trusted positives and, by the share of 1 among its rows, the
    class prior; held-out documents take no part. Null and empty texts are scored like any other, by
    features of zero. Repeated rows are scored each. Without a positive label every score is 0.5.
    """
    rows = document_features(docs.select("doc_id", "text")).select(F.col("row.doc_id").alias("doc_id"), "features")
    rows = staged(rows.withColumn("held_out", held_out(F.col("doc_id"))), "quality_features")
    known = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    share = known.agg(F.avg("quality")).first()[0]
    if not share:
        return rows.select("doc_id", "held_out", F.lit(0.5).alias("score"))
    learned = rows.where("not held_out")
    positive = _sample(learned.join(known.where("quality = 1").select("doc_id"), "doc_id", "left_semi"))
    unlabelled = _sample(learned)
    if not len(positive):
        return rows.select("doc_id", "held_out", F.lit(0.5).alias("score"))
    model = fit_positive_unlabelled(positive, unlabelled, min(max(share, 0.01), 0.99))
    return rows.select("doc_id", "held_out", score("features", *model).alias("score"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document."""
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
