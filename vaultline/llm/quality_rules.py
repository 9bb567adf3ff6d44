"""Quality rules per document, backed by the record of the document's host.

A document fails outright when it has few words or repeats itself. Failures, also of rules too weak to
reject a single document (many symbols), are then counted per host (a site or source), and each host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to the hosts' own rates, so a host with three pages is not condemned for one bad
page while a large spam farm is. Documents of a host whose shrunk rate is too high are rejected even
where they pass the rules themselves.

Everything is DataFrame expressions: windows of words are hashed inside each row, so nothing but the
per-host counts is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import SPACED_WORD, as_row, staged, table, words_of
from vaultline.operators.broadcast import checked_broadcast

#: Fewest words of a document.
MIN_WORDS = 10
#: Words in a repeated window.
REPEAT_WINDOW = 5
#: Highest share of words inside repeated windows, in percent.
MAX_REPEATED_PERCENT = 20
#: Symbols for every hundred words that count against a document's host.
MAX_SYMBOLS_PERCENT = 10
#: Documents that the prior counts for at most, so that many failures of one host always tell.
STRONGEST_PRIOR = 100.0
#: Highest shrunk failure rate of a host whose documents are still accepted.
MAX_HOST_FAILURE_RATE = 0.5

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` and the rule metrics of each document.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of ``#*$%&|<>``);
    ``n_dup_lines`` (lines with a word that equal an earlier line); ``n_repeat_words`` (words inside
    five-word windows that occur at least twice in the text); ``base_failed``. Null and empty texts have
    no words, all metrics 0, and fail. Repeated rows are measured separately.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    k = REPEAT_WINDOW
    frame = docs.select(as_row(docs), text.alias("text")).select("row", "text", words_of(F.col("text"), SPACED_WORD).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(SPACED_WORD))
    frame = frame.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    hashes = F.col("hashes")
    windows = F.when(
        F.size(hashes) >= k,
        F.transform(
            F.sequence(F.lit(0), F.size(hashes) - k),
            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(k)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    frame = frame.select(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Most texts repeat no window; only the others are sorted to find where the repeats lie.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    frame = frame.select("row", *METRICS[:4], pairs.alias("pairs"))
    pair = F.col("pairs")
    starts = F.sort_array(
        F.transform(
            F.filter(
                pair,
                lambda p, n: (n > 0) & (F.get(pair, n - 1)["h"] == p["h"])
                | F.coalesce(F.get(pair, n + 1)["h"] == p["h"], F.lit(False)),
            ),
            lambda p: p["i"],
        )
    )
    frame = frame.select("row", *METRICS[:4], starts.alias("starts"))
    start = F.col("starts")
    covered = F.aggregate(
        F.transform(start, lambda s, n: F.least(F.lit(k), F.coalesce(F.get(start, n + 1) - s, F.lit(k)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    frame = frame.select("row", *METRICS[:4], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return frame.withColumn("base_failed", failed)


def host_rates(measured: DataFrame, host: Column) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk with the fitted beta prior."""
    poor = F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOLS_PERCENT * F.col("n_words"))
    counts = measured.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(poor.cast("long")).alias("n_failed")
    )
    counts = staged(counts.where(F.col("host").isNotNull()), "host_counts")
    rate = F.col("n_failed") / F.col("n_docs")
    total = counts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_samp(rate).alias("variance"), F.avg(1 / F.col("n_docs")).alias("chance")
    ).first()
    mean, variance, chance = (total[c] or 0.0 for c in ("mean", "variance", "chance"))
    # Moments of the beta-binomial distribution: rates of small hosts also differ by chance, which says
    # nothing of the prior. Hosts that really differ give a weak prior, others a strong one.
    spread = variance / (mean * (1 - mean)) if 0 < mean < 1 else 0.0
    differing = (spread - chance) / (1 - chance) if chance < 1 else 0.0
    strength = min(max(1 / differing - 1, 2.0), STRONGEST_PRIOR) if differing > 0 else STRONGEST_PRIOR
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return counts.withColumn("failure_rate", shrunk)


def judge(measured: DataFrame, host: Column) -> DataFrame:
    """``measured`` with ``kept``: false if the document fails the rules or its host's record is too bad.

    Documents without a host are judged by the rules alone. The measured frame is written once to the
    shared folder, as it is read twice: for the hosts' record and for the verdicts.
    """
    frame = staged(measured.withColumn("host", host), "rule_metrics")
    bad = host_rates(frame, F.col("host")).where(F.col("failure_rate") > MAX_HOST_FAILURE_RATE)
    bad = checked_broadcast(bad.select("host", F.lit(True).alias("bad_host")))
    return frame.join(bad, "host", "left").select(
        *measured.columns, (~F.col("base_failed") & F.col("bad_host").isNull()).alias("kept")
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule metrics and verdict of every document; the host is the document's source."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = measure(docs).select(
        F.col("row.doc_id").alias("doc_id"), F.col("row.source").alias("source"), *METRICS, "base_failed"
    )
    return judge(measured, F.col("source")).select("doc_id", *METRICS, "base_failed", "kept")
