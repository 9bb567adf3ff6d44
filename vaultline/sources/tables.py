"""Reading the indexer's tables from a folder of Parquet files.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a directory of part files). Tables are
read with the explicit schemas of :mod:`vaultline.schemas`, never inferred, so column pruning and
filter push-down reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vaultline.schemas import TABLES


@dataclass(frozen=True)
class TableFolder:
    """A folder holding the indexer's input tables as ``<name>.parquet``."""

    spark: SparkSession
    folder: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}{self.suffix}"

    def exists(self, name: str) -> bool:
        """Whether the table is present, by the file system that Spark would read it from."""
        path = self.path(name)
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def raw_logs(self) -> DataFrame:
        return self.read("raw_logs")

    def blocks(self) -> DataFrame:
        return self.read("blocks")

    def contracts(self) -> DataFrame:
        return self.read("contracts")

    def contract_code(self) -> DataFrame:
        return self.read("contract_code")

    def coverage(self) -> DataFrame:
        return self.read("indexer_coverage")

    def legacy_coverage(self) -> DataFrame:
        return self.read("legacy_coverage")

    def checkpoints(self) -> DataFrame:
        return self.read("indexer_checkpoints")

    def deposits(self) -> DataFrame:
        return self.read("erc4626_deposits")

    def withdrawals(self) -> DataFrame:
        return self.read("erc4626_withdrawals")

    def transfers(self) -> DataFrame:
        return self.read("share_transfers")
