"""Single writes to the store: event tables, ledger rows, checkpoints, compaction, migration.

Each returns the rows it wrote, read back from the store (they carry the write's ``created_at``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators import coverage as cov
from vaultline.operators import dedup
from vaultline.operators.chunks import block_chunks, range_bounds
from vaultline.plans.indexing import ChainInputs, run_chunks, store_ledger
from vaultline.plans.store import EventStore, write_time
from vaultline.schemas import COVERAGE, CHECKPOINTS, EVENT_TABLES


def write_events(store: EventStore, batch: DataFrame, kind: str) -> DataFrame:
    """Append the batch's rows whose default key is not stored; return them read back.

    The table is created if absent, partitioned by month and sorted by address and block. An empty
    batch writes no rows and returns none.
    """
    table = EVENT_TABLES[kind]
    at = write_time()
    new = dedup.new_rows(batch, store.read(table), kind).withColumn("created_at", F.lit(at))
    store.append(table, new)
    return store.appended_at(table, at)


def record_coverage(store: EventStore, inputs: ChainInputs) -> DataFrame:
    """Backfill chunks of every vault: events first, then one ledger row per chunk; the ledger rows
    are returned read back. Earlier ledger rows stay (the ledger is append-only)."""
    chunk_rows = block_chunks(range_bounds(inputs.bounds()))
    result = run_chunks(store, inputs, chunk_rows)
    return store.appended_at("indexer_coverage", result.at).select(*COVERAGE.fieldNames())


def save_checkpoints(store: EventStore, bounds: DataFrame) -> DataFrame:
    """Append a backfill checkpoint per address at the end of its unbroken completed coverage."""
    led = store_ledger(store)
    at = write_time()
    rows = cov.checkpoint_rows(cov.completed_prefix(led, bounds), cov.open_gaps(led, bounds), F.lit(at))
    store.append("indexer_checkpoints", rows)
    return store.appended_at("indexer_checkpoints", at).select(*CHECKPOINTS.fieldNames())


def compact_checkpoints(store: EventStore) -> DataFrame:
    """Write the newest checkpoint per (address, type) to a new location and read it back.

    The source table is left as it is; callers switch to the new location once it is written.
    """
    target = store.path(f"indexer_checkpoints_compacted/{uuid.uuid4().hex}")
    cov.compact_checkpoints(store.read("indexer_checkpoints")).select(
        *CHECKPOINTS.fieldNames()
    ).write.mode("errorifexists").parquet(target)
    return store.spark.read.schema(CHECKPOINTS).parquet(target)


def migrated_coverage(coverage: DataFrame, legacy: DataFrame) -> DataFrame:
    """The ledger in the current schema: every current row, plus each legacy row as 'completed'
    with zero counters unless a current row has the same address, range and created_at.

    Addresses are compared as bare lower-case hex and kept as stored. Migrating the output again
    adds nothing, since every legacy row then has its twin.
    """
    key = ["_a", "start_block", "end_block", "created_at"]
    have = coverage.select(bare_key("address"), "start_block", "end_block", "created_at")
    old = legacy.select("*", bare_key("address")).join(have, key, "left_anti").select(
        "address",
        "start_block",
        "end_block",
        F.lit("completed").alias("status"),
        F.lit(0).cast("long").alias("events_processed"),
        F.lit(0).cast("long").alias("events_failed"),
        "created_at",
        "updated_at",
    )
    return coverage.select(*COVERAGE.fieldNames()).unionByName(old)


def bare_key(column: str):
    from vaultline.functions.hexcodec import bare_hex

    return bare_hex(column).alias("_a")


def migrate_coverage(store: EventStore, legacy: DataFrame) -> DataFrame:
    """Write the migrated ledger to a new location of the store and return it read back."""
    target = store.path(f"indexer_coverage_migrated/{uuid.uuid4().hex}")
    migrated_coverage(store.read("indexer_coverage"), legacy).write.mode("errorifexists").parquet(target)
    return store.spark.read.schema(COVERAGE).parquet(target)
