"""Word expressions shared by the text operators, and reading their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.store import shared_folder

#: Words between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Words of digits, lower-case ASCII letters and all characters beyond ASCII. (Java matches this class
#: over thirty times faster than the equal one that lists the excluded characters.)
LETTER_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, in order; an empty array for null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case; all other characters as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def as_row(table: DataFrame) -> Column:
    """All columns of a table as one struct, safe from clashes with an operator's own columns."""
    return F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _staging_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/vaultline-corpus-{spark.sparkContext.applicationId}"


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the cluster's shared folder and read back (cuts lineage and recomputation).

    The copies must stay as long as a result that reads them; see :func:`drop_staged`.
    """
    path = f"{_staging_folder(frame.sparkSession)}/{uuid.uuid4().hex}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def drop_staged(spark: SparkSession) -> None:
    """Remove all copies that this application has staged, once its results are written elsewhere."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_staging_folder(spark))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)
