"""Allowing and blocking pages by rules on their URLs.

A list of thousands of rules cannot be tried on every URL. Each rule is therefore indexed by one literal
token that every URL it matches must contain, the rarest of its tokens in the URLs at hand. The tokens
of a URL fetch its candidate rules through a broadcast join, and only those run their regular expression.
Every distinct URL is judged once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.text import as_row, ascii_lower, table

_TOKEN = r"[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """A pattern on host and path together, the whole tokens that it implies, and what it decides.

    Of several matching rules the one of the highest ``rank`` decides. ``name`` is reported; rules without
    a name decide silently.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    rank: int
    name: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for ``host/path``: the host and its subdomains, paths that start with the path; longest wins."""
    host, slash, path = site.partition("/")
    # The last token counts only if the rule itself ends it: "/en" also fits "/english".
    whole = re.findall(_TOKEN + r"(?=[^a-z0-9])", site.lower())
    return UrlRule(rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(whole), verdict, 1000 + len(site), site)


def word_rule(word: str, verdict: str) -> UrlRule:
    """A rule for URLs with a word of their own in host or path; site rules overrule it."""
    return UrlRule(rf"(?i)(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", (word,), verdict, len(word))


#: Sites allowed and blocked by hand.
SITE_RULES = [
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
]
#: Words that mark spam, gambling and adult sites.
BLOCKED_WORDS = ["adult", "betting", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "slots", "spam", "viagra", "warez", "xxx"]
DEFAULT_RULES = SITE_RULES + [word_rule(w, "block") for w in BLOCKED_WORDS]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = DEFAULT_RULES, url_col: str = "url") -> DataFrame:
    """Each row as ``row`` with ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; the
    path runs from there to ``?`` or ``#``. A null URL or one without ``://`` has neither. A URL that no rule
    matches is allowed. Repeated rows get the same verdict.
    """
    spark = pages.sparkSession
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    rows = pages.select(
        as_row(pages), ascii_lower(F.regexp_extract(url, parts, 1)).alias("host"), F.regexp_extract(url, parts, 2).alias("path")
    )
    places = rows.select("host", "path").distinct().select("host", "path", F.concat("host", "path").alias("place"))
    words = F.array_distinct(F.regexp_extract_all(ascii_lower(F.col("place")), F.lit(_TOKEN), F.lit(0)))
    # Every URL also has the empty token, for rules that imply none.
    tokens = places.select("host", "path", "place", F.explode(F.concat(words, F.array(F.lit("")))).alias("token"))

    columns = "id int, token string, pattern string, verdict string, rank int, name string"
    listed = [(i, t, r.pattern, r.verdict, r.rank, r.name) for i, r in enumerate(rules) for t in r.tokens or ("",)]
    implied = spark.createDataFrame(listed, columns)
    counts = tokens.join(F.broadcast(implied.select("token").distinct()), "token").groupBy("token").count()
    used = {r["token"]: r["count"] for r in counts.collect()}  # one row per token of the rules at most
    rarest = {i: min(r.tokens or ("",), key=lambda t: (used.get(t, 0), t)) for i, r in enumerate(rules)}
    index = spark.createDataFrame([row for row in listed if rarest[row[0]] == row[1]], columns)

    matched = tokens.join(F.broadcast(index), "token").where(F.expr("place rlike pattern"))
    decided = matched.groupBy("host", "path").agg(F.max(F.struct("rank", "id", "name", "verdict")).alias("best"))
    return rows.join(decided, ["host", "path"], "left").select(
        "row", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select(F.col("row.page_id").alias("page_id"), "host", "path", "rule", "verdict")
