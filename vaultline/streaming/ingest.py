"""Incremental, restartable ingest of raw logs read as a stream of Parquet files.

:func:`stream_ingest` appends new events per micro-batch with ``foreachBatch``. The stored tables
are the duplicate state, on the log key (address, tx_hash, log_index), which is safe whatever the
split into micro-batches: a replayed or overlapping batch finds its rows stored and adds none. The
check scans the stored keys without shuffling them, unless a micro-batch is too large to broadcast: they
are first reduced to the micro-batch's keys with a semi-join. No
watermark is used, because gap repairs and late fetches arrive arbitrarily late and must not be
dropped. Logs whose block time is not known yet are kept in a ``pending_logs`` table, which each
micro-batch rewrites: they are tried again until they are stored. Each batch saves a ``realtime``
checkpoint per vault it has records of, which never goes back to an older block, and no ledger rows: a micro-batch of files says nothing about a block range being whole.

:func:`stream_hourly_activity` maintains hourly event counts with Spark's own streaming state:
``dropDuplicates`` on the log key (kept in the state store, no watermark, so late rows still count
once) followed by a streaming aggregation in update mode. Each micro-batch appends only the groups
it changed, tagged with its batch id, and :func:`hourly_counts` reads the newest count per group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators import dedup, enrich
from vaultline.operators.broadcast import MAX_BROADCAST_KEYS, checked_broadcast
from vaultline.operators.decode import RAW_COLUMNS, parse_logs
from vaultline.plans.store import EventStore, write_time
from vaultline.schemas import EVENT_TABLES, RAW_LOGS

LOG_KEY = ["kind", "address", "tx_hash", "log_index"]


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema=RAW_LOGS) -> DataFrame:
    """Logs arriving as Parquet files under ``path`` (a folder, a file or a glob).

    The file stream source treats a plain path as a folder, so a single file is named through a
    glob that matches only itself.
    """
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(file) and files.getFileStatus(file).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


#: A lookup table, or a function that reads it anew for every micro-batch.
Lookup = DataFrame | Callable[[], DataFrame]


def current(lookup: Lookup) -> DataFrame:
    return lookup() if callable(lookup) else lookup


def ingest_batch(
    store: EventStore,
    logs: DataFrame,
    blocks: DataFrame,
    contracts: DataFrame,
    contract_code: DataFrame,
) -> None:
    """Append the new events of one batch of raw logs (plus pending ones) to the store."""
    batch = logs.select(*RAW_COLUMNS).unionByName(store.read_latest("pending_logs"))
    parsed = parse_logs(batch.withColumn("raw", F.struct(*RAW_COLUMNS)), keep=["raw"])
    outcomes = enrich.outcomes_of(parsed, blocks, contracts, contract_code)
    # only logs that wait for a block time are needed again as they came
    waits = F.col("outcome") == "missing_timestamp"
    outcomes = outcomes.withColumn("raw", F.when(waits, F.col("raw"))).persist()
    try:
        at = write_time()

        def append(kind: str, table: str) -> None:
            recs = enrich.records(outcomes, kind).dropDuplicates(
                [dedup.ADDRESS_COLUMN[kind], "tx_hash", "log_index"]
            )
            key_cols = [dedup.ADDRESS_COLUMN[kind], "tx_hash", "log_index"]
            stored = dedup.stored_log_keys(store.read(table), kind).select(
                F.col("address").alias(key_cols[0]), "tx_hash", "log_index"
            )
            # The stored keys are first cut down to the batch's keys (broadcast behind a size
            # check), so the growing store is scanned but not shuffled; the anti-join then only
            # meets those hits.
            batch_keys = checked_broadcast(recs.select(*key_cols), MAX_BROADCAST_KEYS, bounded_by=[recs])
            hits = stored.join(batch_keys, key_cols, "left_semi")
            new = recs.join(hits, key_cols, "left_anti")
            store.append(table, new.withColumn("created_at", F.lit(at)))

        # the three tables are independent: their writes run side by side, and a failed one fails
        # the micro-batch, which is then run again from its saved position
        with ThreadPoolExecutor(max_workers=len(EVENT_TABLES)) as pool:
            for f in [pool.submit(append, kind, table) for kind, table in EVENT_TABLES.items()]:
                f.result()
        store.replace("pending_logs", outcomes.where("raw IS NOT NULL").select("raw.*").distinct())
        store.append("indexer_checkpoints", _realtime_checkpoints(store, outcomes, at))
    finally:
        outcomes.unpersist()


def _realtime_checkpoints(store: EventStore, outcomes: DataFrame, at: dt.datetime) -> DataFrame:
    """Per vault of the batch's records, the highest block seen so far, in this batch or before."""
    seen = enrich.record_keys(outcomes).groupBy("address").agg(
        F.max_by(F.struct("block_number", "tx_hash"), "block_number").alias("seen")
    )
    saved = store.read("indexer_checkpoints").where("checkpoint_type = 'realtime'")
    before = saved.groupBy(bare_hex("address").alias("address")).agg(
        F.max(F.struct("last_processed_block", "last_processed_tx_hash")).alias("saved")
    )
    ahead = F.col("saved.last_processed_block") > F.col("seen.block_number")
    return seen.join(before, "address", "left").select(
        "address",
        F.lit("realtime").alias("checkpoint_type"),
        F.when(ahead, F.col("saved.last_processed_block")).otherwise(F.col("seen.block_number")).alias("last_processed_block"),
        F.when(ahead, F.col("saved.last_processed_tx_hash")).otherwise(F.col("seen.tx_hash")).alias("last_processed_tx_hash"),
        F.lit("completed").alias("processing_state"),
        F.lit(at).alias("created_at"),
        F.lit(at).alias("updated_at"),
    )


def stream_ingest(
    store: EventStore,
    logs: DataFrame,
    blocks: Lookup,
    contracts: Lookup,
    contract_code: Lookup,
    checkpoint_location: str,
    available_now: bool = True,
):
    """Start the ingest of a streaming ``logs`` frame; returns the StreamingQuery.

    Pass functions as lookups to see new block times, names and code without a restart.

    With ``available_now`` the query processes what is there and stops; otherwise it keeps running.
    Restarting with the same ``checkpoint_location`` resumes after the last committed batch.
    """

    def each(batch: DataFrame, _epoch: int) -> None:
        ingest_batch(store, batch, current(blocks), current(contracts), current(contract_code))

    writer = logs.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_events(store: EventStore) -> DataFrame:
    """Log keys of every event row the store itself appended (not its snapshot)."""
    out = None
    for kind, table in EVENT_TABLES.items():
        part = dedup.log_keys(store.read_own(table), kind)
        out = part if out is None else out.unionByName(part)
    return out


def hourly_activity(outcomes: DataFrame) -> DataFrame:
    """Distinct records per (vault, kind, UTC hour); works on a stream or a batch."""
    recs = outcomes.where(F.col("outcome") == "record").select(
        F.col("address").alias("vault"),
        "kind",
        "tx_hash",
        "log_index",
        F.timestamp_seconds(F.floor(F.col("ts_seconds") / 3600) * 3600).alias("hour"),
    )
    distinct = recs.dropDuplicates(["vault", "kind", "tx_hash", "log_index"])
    return distinct.groupBy("vault", "kind", "hour").agg(F.count(F.lit(1)).alias("events"))


#: State store that keeps streaming state in RocksDB on executor disk (checkpointed to the query's
#: checkpoint folder) instead of executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def stream_hourly_activity(
    store: EventStore,
    logs: DataFrame,
    blocks: DataFrame,
    contracts: DataFrame,
    contract_code: DataFrame,
    checkpoint_location: str,
    available_now: bool = True,
):
    """Keep the hourly counts of the store up to date from a streaming ``logs`` frame.

    Exact distinct counts with no watermark need every log key seen so far as state. It is kept in
    the RocksDB state store (chosen here unless the session names a state store), which spills to
    executor disk and is checkpointed with the query, so it grows with the data without growing
    executor memory. The aggregation runs in update mode: each micro-batch appends only the
    (vault, kind, hour) groups it changed, with their new counts and its batch id, to
    ``hourly_activity_updates``; nothing already written is rewritten. A replayed batch appends the
    same counts again, which the read in :func:`hourly_counts` absorbs.
    """
    spark = logs.sparkSession
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    counts = hourly_activity(enrich.log_outcomes(logs, blocks, contracts, contract_code))
    target = store.path("hourly_activity_updates")

    def each(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("batch_id", F.lit(epoch).cast("long")).write.mode("append").parquet(target)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


HOURLY_UPDATES_SCHEMA = "vault string, kind string, hour timestamp, events bigint, batch_id bigint"


def hourly_counts(store: EventStore) -> DataFrame:
    """Current hourly counts (vault, kind, hour, events): the newest update of each group.

    A group's count only grows from batch to batch, so the newest update is also the largest.
    """
    spark = store.spark
    if store.has_own("hourly_activity_updates"):
        updates = spark.read.schema(HOURLY_UPDATES_SCHEMA).parquet(store.path("hourly_activity_updates"))
    else:
        updates = spark.createDataFrame([], HOURLY_UPDATES_SCHEMA)
    return updates.groupBy("vault", "kind", "hour").agg(
        F.max_by("events", F.struct("batch_id", "events")).alias("events")
    )
