"""The event store: monthly event tables, the coverage ledger and checkpoints as Parquet folders.

The ledger and the checkpoints are append-only. Event tables are partitioned by ``yyyymm`` and each
write is range-partitioned and sorted on (yyyymm, address, block_number), so files cluster by vault and
block and Parquet statistics skip what a block-range query does not need; a busy vault is spread over
several ranges rather than one file. A store may sit on top of a read-only *snapshot* folder of
earlier tables: reads see the snapshot and the store's own appends together, writes go only to the
store, so a store can continue from existing tables without copying them.

Each write of events is a folder of its own, ``write=<time>/yyyymm=<month>``, which readers take in once
Spark has marked it as finished; a month of one write is a *part* of the table. A rewrite names the parts
that it stands for, and from the moment it is finished, readers take it instead of them. Readers
therefore see every row exactly once, also beside a running write and after one that was stopped.

Writes follow one order: events first, then ledger rows, then checkpoints, so a stop in between
leaves a gap to repair, never a false 'completed'. Duplicate checks read the store itself, so
repeating a write adds nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.schemas import TABLES
from vaultline.sources.tables import TableFolder

#: Sort order of each event table inside its monthly partitions.
EVENT_SORT = {
    "erc4626_deposits": ["yyyymm", "vault", "block_number"],
    "erc4626_withdrawals": ["yyyymm", "vault", "block_number"],
    "share_transfers": ["yyyymm", "token", "block_number"],
}


#: The part of an event table that the read-only snapshot holds.
SNAPSHOT = "snapshot"
#: File in a write's folder that names the parts it replaces.
REPLACED = "_replaced"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is read from the session. Only a local session (``local[...]`` master, as in tests) that names
    none gets a fresh local folder, registered as the checkpoint folder; on a cluster a folder that
    every executor sees is required, so its absence is an error rather than a machine-local default.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        folder = tempfile.mkdtemp(prefix="vaultline-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


class Staged:
    """A frame written once as Parquet to the shared checkpoint folder and read back from there.

    It cuts the lineage like ``checkpoint()``, but the copy is compressed and columnar (a checkpoint
    stores serialized rows, uncompressed unless the cluster says otherwise), which matters when the
    frame holds every decoded log of a run. :meth:`drop` removes the folder, which this object made,
    once nothing reads it any more.
    """

    def __init__(self, df: DataFrame, name: str):
        spark = df.sparkSession
        self.spark = spark
        self.path = f"{shared_folder(spark)}/vaultline-stage-{uuid.uuid4().hex}/{name}"
        df.write.parquet(self.path)
        self.frame = spark.read.schema(df.schema).parquet(self.path)

    def drop(self) -> None:
        _delete_folder(self.spark, self.path.rsplit("/", 1)[0])


def _delete_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class _Files:
    """Small files and listings of the file system that Spark uses for a path."""

    def __init__(self, spark: SparkSession):
        self.jvm, self.conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        at = self.jvm.org.apache.hadoop.fs.Path(path)
        return at, at.getFileSystem(self.conf)

    def matching(self, pattern: str) -> list[str]:
        at, files = self._at(pattern)
        return [f.getPath().toString() for f in files.globStatus(at) or []]

    def read(self, path: str) -> str:
        at, files = self._at(path)
        stream = files.open(at)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        at, files = self._at(path)
        stream = files.create(at)
        try:
            stream.writeBytes(text)
        finally:
            stream.close()


def _typed(name: str, rows: DataFrame) -> DataFrame:
    """The columns of a table, in its order and types."""
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])


def write_time() -> dt.datetime:
    """The time stamped on rows of one write (UTC, microseconds), also used to read them back."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class EventStore:
    """Tables of one chain under ``root``, optionally over a read-only snapshot."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshot = TableFolder(spark, snapshot) if snapshot else None
        self._own = TableFolder(spark, self.root, suffix="")
        self.files = _Files(spark)
        self._versions: dict[str, list[str]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, snapshot: str | None = None) -> "EventStore":
        """A new, empty store in the shared checkpoint folder."""
        root = f"{shared_folder(spark)}/vaultline-store-{uuid.uuid4().hex}"
        return cls(spark, root, snapshot)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has_own(self, name: str) -> bool:
        """Whether this store has written the table."""
        return self._own.exists(name)

    def read_own(self, name: str) -> DataFrame:
        """Rows this store wrote (not the snapshot's)."""
        if name in EVENT_SORT:
            return self.read_parts(name, [p for p in self.parts(name) if p != SNAPSHOT])
        if self._own.exists(name):
            return self._own.read(name)
        return self.spark.createDataFrame([], TABLES[name])

    def read(self, name: str) -> DataFrame:
        """The table as the store sees it: snapshot rows and the store's own."""
        if name in EVENT_SORT:
            return self.read_parts(name, self.parts(name))
        own = self.read_own(name)
        if self.snapshot is not None and self.snapshot.exists(name):
            return self.snapshot.read(name).unionByName(own)
        return own

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows (with the table's columns) to a table, creating it if absent."""
        if name in EVENT_SORT:
            self.rewrite(name, [], rows)
        else:
            _typed(name, rows).write.mode("append").parquet(self.path(name))

    def parts(self, name: str) -> list[str]:
        """The parts that make up an event table now, and ``SNAPSHOT`` while its rows still count."""
        path = self.path(name)
        done = {p.rsplit("/", 2)[1] for p in self.files.matching(f"{path}/write=*/_SUCCESS")}
        found = ["/".join(p.rsplit("/", 2)[1:]) for p in self.files.matching(f"{path}/write=*/yyyymm=*")]
        parts = [p for p in found if p.split("/")[0] in done]
        if self.snapshot is not None and self.snapshot.exists(name):
            parts.append(SNAPSHOT)
        gone = set()
        for p in self.files.matching(f"{path}/write=*/{REPLACED}"):
            if p.rsplit("/", 2)[1] in done:
                gone.update(self.files.read(p).split())
        return [p for p in parts if p not in gone]

    def read_parts(self, name: str, parts: list[str], named: bool = False) -> DataFrame:
        """Rows of some parts of an event table; ``named`` adds their ``part``, ``file`` and ``file_bytes``."""
        schema, path = TABLES[name], self.path(name)
        file = F.col("_metadata.file_path")
        part = F.regexp_extract(file, "(write=[^/]+/yyyymm=[^/]+)/[^/]*$", 1).alias("part")
        source = [file.alias("file"), F.col("_metadata.file_size").alias("file_bytes")] if named else []
        columns = [*schema.fieldNames(), *([part] if named else []), *source]
        own = [f"{path}/{p}" for p in parts if p != SNAPSHOT]
        out = None
        if own:
            out = self.spark.read.schema(schema).option("basePath", path).parquet(*own).select(*columns)
        if SNAPSHOT in parts:
            part = F.lit(SNAPSHOT).alias("part")
            old = self.snapshot.read(name).select(*schema.fieldNames(), *([part] if named else []), *source)
            out = old if out is None else old.unionByName(out)
        if out is None:
            out = self.spark.createDataFrame([], schema)
            named_columns = {"part": F.lit(""), "file": F.lit(""), "file_bytes": F.lit(0).cast("long")}
            out = out.withColumns(named_columns) if named else out
        return out

    def rewrite(self, name: str, parts: list[str], rows: DataFrame, files: int | None = None, label: str = "") -> None:
        """Put ``rows`` in the place of some parts of an event table, all at once for readers.

        The files of replaced parts stay, for readers that still use them. With ``files``, the rows are
        written in one file for each month, or, if they are of one month, in that many ranges; without it
        Spark decides. The write's name ends with ``label``.
        """
        order = EVENT_SORT[name]
        target = f"{self.path(name)}/write={write_time():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}{label}"
        if parts:
            self.files.write(f"{target}/{REPLACED}", "\n".join(parts))
        rows = _typed(name, rows)
        ranges = rows.repartition("yyyymm") if files == 1 else rows.repartitionByRange(*([files] if files else []), *order)
        ranges.sortWithinPartitions(*order).write.mode("append").partitionBy("yyyymm").parquet(target)

    def read_latest(self, name: str) -> DataFrame:
        """The newest version of a table kept by :meth:`replace`; no rows before the first."""
        versions = self._finished_versions(name)
        if not versions:
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(versions[-1])

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a new version of a small table that is rewritten as a whole.

        Of the versions that this object wrote, the last two stay, since the newest may still be read
        from the one before; older ones are removed.
        """
        folder = f"{self.path(name)}/{write_time():%Y%m%dT%H%M%S%f}"
        rows.select(*TABLES[name].fieldNames()).write.parquet(folder)
        written = self._versions.setdefault(name, [])
        written.append(folder)
        while len(written) > 2:
            _delete_folder(self.spark, written.pop(0))

    def _finished_versions(self, name: str) -> list[str]:
        """Folders of the versions whose write was finished, oldest first."""
        return sorted(p.rsplit("/", 1)[0] for p in self.files.matching(f"{self.path(name)}/*/_SUCCESS"))

    def appended_at(self, name: str, at: dt.datetime) -> DataFrame:
        """Rows of this store's table stamped with ``created_at == at`` (one write, read back)."""
        return self.read_own(name).where(F.col("created_at") == F.lit(at))
