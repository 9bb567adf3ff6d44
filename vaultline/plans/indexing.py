"""Indexing pipelines: index a range, backfill, repair gaps, resume, repeat until converged.

A run takes a set of chunks (address, start_block, end_block) and does, for all of them at once:

1. every labelled log in a chunk gets its outcome (record or reject reason) and chunk, in one plan
   over the whole log table; that frame is written once as Parquet to the shared folder and read
   back, so the writes and the counts below come from one evaluation and a lost executor does not
   recompute the scan;
2. the records of each kind whose default key is not stored are appended to that kind's monthly
   table (a failing table does not stop the others);
3. one ledger row per chunk is appended, after the events, with the chunk's status.

Chunks never run one at a time: a backfill of many vaults over millions of blocks is one job per
write, and the work is spread by (address, block bucket), not by address alone.
"""

from __future__ import annotations

import datetime as dt
import itertools
import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators import chain, chunks as ch, coverage as cov, dedup, enrich
from vaultline.operators.decode import parse_logs
from vaultline.operators.node_answers import chunk_reads
from vaultline.plans.store import EventStore, Staged, shared_folder, write_time
from vaultline.schemas import EVENT_TABLES
from vaultline.sources.tables import TableFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainInputs:
    """What the chain gave: raw logs and the three lookups (block times, names, code history)."""

    logs: DataFrame
    blocks: DataFrame
    contracts: DataFrame
    contract_code: DataFrame

    @classmethod
    def from_folder(cls, tables: TableFolder) -> "ChainInputs":
        return cls(tables.raw_logs(), tables.blocks(), tables.contracts(), tables.contract_code())

    def bounds(self, addresses=None, from_block: int | None = None, to_block: int | None = None) -> DataFrame:
        """Deployment and head of every contract, or of some; given blocks replace these two."""
        b = chain.bounds(self.contract_code, self.blocks)
        if addresses is not None:
            b = b.join(_addresses(self.blocks.sparkSession, addresses), "address", "left_semi")
        if from_block is not None:
            b = b.withColumn("deployment_block", F.lit(from_block).cast("long"))
        if to_block is not None:
            b = b.withColumn("head_block", F.lit(to_block).cast("long"))
        return b


@dataclass
class RunResult:
    """What one run wrote: per-chunk totals (with status), appended event rows per address, and the
    error of each event kind that could not be written."""

    totals: DataFrame
    rows_written: DataFrame
    errors: dict[str, str]
    at: dt.datetime


def placed_outcomes(inputs: ChainInputs, chunks: DataFrame) -> DataFrame:
    """Labelled logs of the chunks' addresses placed in their chunk (range_start, range_end).

    Logs are matched to chunks first, so only those of a chunk are joined with the block times.

    The log scan is bounded by the chunks' lowest start and highest end, two numbers from the small
    chunk grid given to the Parquet scan as literal filters, so repairing a few recent gaps skips
    the row groups of the rest of the history; logs outside every chunk could not be placed anyway.
    """
    lo, hi = chunks.agg(F.min("start_block"), F.max("end_block")).first()
    if lo is None:
        logs = inputs.logs.where(F.lit(False))
    else:
        logs = inputs.logs.where(F.col("block_number").between(int(lo), int(hi)))
    placed = ch.assign_to_ranges(parse_logs(logs), chunks)
    return enrich.outcomes_of(placed, inputs.blocks, inputs.contracts, inputs.contract_code)


def _append_events(store: EventStore, placed: DataFrame, at: dt.datetime, repair: bool) -> dict[str, str]:
    """Append each kind's new records to its table; the errors of kinds whose write failed.

    The three tables are independent, so their writes are submitted together (Spark runs jobs from
    several threads side by side) and a failing table does not stop the others. A ``repair`` batch
    is usually small against a large store: when it is proven small, the duplicate check scans the
    store without shuffling it (see :func:`vaultline.operators.dedup.new_rows`).
    """

    small = repair and dedup.small_batch([placed])

    def append(kind: str, table: str) -> str | None:
        batch = enrich.records(placed, kind)
        new = dedup.new_rows(batch, store.read(table), kind, small).withColumn("created_at", F.lit(at))
        try:
            store.append(table, new)
            return None
        except Exception as error:
            # The chunk status records a failed write; the other tables still get theirs.
            log.exception("could not write %s events", kind)
            return str(error)

    with ThreadPoolExecutor(max_workers=len(EVENT_TABLES)) as pool:
        futures = {kind: pool.submit(append, kind, table) for kind, table in EVENT_TABLES.items()}
        return {kind: error for kind, f in futures.items() if (error := f.result()) is not None}


def _rows_written(store: EventStore, at: dt.datetime) -> DataFrame:
    parts = [
        store.appended_at(table, at).select(F.col(dedup.ADDRESS_COLUMN[kind]).alias("address"))
        for kind, table in EVENT_TABLES.items()
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("address").agg(F.count(F.lit(1)).alias("rows_written"))


def chunk_totals(placed: DataFrame, chunk_rows: DataFrame, failed_kinds: Iterable[str] = ()) -> DataFrame:
    """Per-chunk totals and status of placed outcomes over the chunk grid (zeros included).

    Events of a kind that could not be written don't count as processed, and chunks that had any are
    not completed.
    """
    counted = placed.where(
        F.col("outcome").isin("record", "invalid_structure", "missing_timestamp")
    ).select(
        "address",
        F.col("range_start").alias("start_block"),
        "kind",
        (F.col("outcome") == "record").alias("is_record"),
    )
    totals = ch.totals_on_grid(counted, chunk_rows)
    for kind in failed_kinds:
        unwritten = F.col(f"{kind}s")
        processed = F.col("events_processed") - unwritten
        totals = totals.withColumns({
            "status": F.when(unwritten == 0, F.col("status")).otherwise(
                ch.status_of(processed, F.col("events_failed"), F.lit(False))
            ),
            "events_processed": processed,
            f"{kind}s": F.lit(0).cast("long"),
        })
    return totals


def run_chunks(
    store: EventStore,
    inputs: ChainInputs,
    chunk_rows: DataFrame,
    repair: bool = False,
    reasons: Sequence[str] = (),
) -> RunResult:
    """Index the given chunks: append new events, then one ledger row per chunk.

    ``repair``: the chunks repair gaps of an existing store (a small batch against a large store).
    ``reasons``: values of the chunks' column ``reason``, written one after another in this order; the
    logs are still read and decoded once for all.
    """
    shared_folder(store.spark)
    columns = ["address", "start_block", "end_block", *(["reason"] if reasons else [])]
    chunk_rows = chunk_rows.select(*columns).checkpoint()
    staged = Staged(placed_outcomes(inputs, chunk_rows), "placed_outcomes")
    at, totals, errors = write_time(), None, {}
    try:
        for reason in reasons or [None]:
            part = F.lit(True) if reason is None else F.col("reason") == reason
            placed, chunks = staged.frame.where(part), chunk_rows.where(part)
            if reason is not None and chunks.isEmpty():
                continue
            failed = _append_events(store, placed, at, repair)
            done = chunk_totals(placed, chunks, failed).checkpoint()
            stamps = [F.lit(at).alias("created_at"), F.lit(at).alias("updated_at")]
            store.append("indexer_coverage", ch.chunk_status(done).select("*", *stamps))
            totals = done if totals is None else totals.unionByName(done)
            errors |= failed
        if totals is None:
            totals = chunk_totals(staged.frame, chunk_rows).checkpoint()
    finally:
        staged.drop()
    return RunResult(totals, _rows_written(store, at), errors, at)


def _addresses(spark: SparkSession, addresses) -> DataFrame:
    """Distinct bare addresses of a frame's first column or of a list."""
    if not isinstance(addresses, DataFrame):
        addresses = spark.createDataFrame([(a,) for a in addresses], "address string")
    return addresses.select(bare_hex(addresses.columns[0]).alias("address")).distinct()


def _block(value) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast("long")


def index_range(
    store: EventStore,
    inputs: ChainInputs,
    from_block: int | Column,
    to_block: int | Column,
    addresses=None,
) -> DataFrame:
    """Index one inclusive block range, without chunking, for many addresses.

    ``addresses`` defaults to every named contract. Returns one ledger row per address.
    """
    if addresses is None:
        addresses = inputs.contracts.select("address")
    ranges = _addresses(store.spark, addresses).select(
        "address",
        _block(from_block).alias("start_block"),
        _block(to_block).alias("end_block"),
    )
    result = run_chunks(store, inputs, ranges)
    return ch.chunk_status(result.totals)


def backfill(store: EventStore, inputs: ChainInputs, from_block=None, to_block=None, addresses=None) -> DataFrame:
    """Backfill every vault with code at head, or those of ``addresses``, in chunks from its deployment
    (or ``from_block``) to the head (or ``to_block``); returns per-vault totals. Writes no checkpoint."""
    bounds = inputs.bounds(addresses, from_block, to_block).where("code_at_head")
    result = run_chunks(store, inputs, ch.block_chunks(ch.range_bounds(bounds)))
    return ch.backfill_summary(result.totals)


def index_from_node(
    store: EventStore, inputs: ChainInputs, requests: DataFrame, addresses=None, from_block=None, to_block=None
) -> DataFrame:
    """Index vaults from a node's answers: ``inputs.logs`` are its logs, ``requests`` what it was asked.

    Only chunks that answered requests cover in full are indexed and recorded. The others are returned
    with their ``unread_blocks`` and no status, and stay open for a later run. Without ``addresses``, these
    are the contracts that the requests asked for.
    """
    bounds = inputs.bounds(requests.select("address") if addresses is None else addresses, from_block, to_block)
    reads = chunk_reads(requests, ch.range_bounds(bounds)).checkpoint()
    done = ch.chunk_status(run_chunks(store, inputs, reads.where("unread_blocks = 0")).totals)
    return reads.join(done.drop("end_block"), ["address", "start_block"], "left").select(*reads.columns, *done.columns[3:])


def store_ledger(store: EventStore) -> DataFrame:
    return cov.ledger(store.read("indexer_coverage"))


def fill_gaps(store: EventStore, inputs: ChainInputs, addresses=None, from_block=None, to_block=None) -> DataFrame:
    """Repair open gaps in priority order (failed, partial, missing); one ledger row per chunk.

    Each priority is written before the next (events, then ledger rows), so an interrupted repair has
    fixed the worst gaps first. Each gap is chunked from its own start.
    """
    gaps = cov.open_gaps(store_ledger(store), inputs.bounds(addresses, from_block, to_block))
    result = run_chunks(store, inputs, ch.block_chunks(gaps), repair=True, reasons=("failed", "partial", "missing"))
    return ch.chunk_status(result.totals)


def smart_backfill(
    store: EventStore, inputs: ChainInputs, addresses=None, from_block=None, to_block=None
) -> DataFrame:
    """Choose a strategy per vault, run it, then save a checkpoint at the end of unbroken coverage.

    Vaults whose strategy is 'fill_gaps' repair their open gaps; the others backfill from the
    strategy's start block to the head. The checkpoint is the end of completed coverage from the
    deployment block (none when that is empty), 'completed' when no open gap remains.
    """
    bounds = inputs.bounds(addresses, from_block, to_block).where("code_at_head").checkpoint()
    led = store_ledger(store)
    gaps = cov.coverage_gaps(led, bounds)
    summary = cov.coverage_summary(led, bounds, gaps)
    latest = cov.latest_checkpoint(store.read("indexer_checkpoints"))
    strategy = cov.resume_strategy(bounds, latest, summary).checkpoint()

    repair = strategy.where(F.col("strategy") == "fill_gaps").select("address")
    repair_ranges = cov.open_gaps(led, bounds).join(repair, "address", "left_semi").select(
        "address", "start_block", "end_block"
    )
    forward = strategy.where(F.col("strategy") != "fill_gaps").join(
        bounds.select("address", "head_block"), "address"
    ).select("address", "start_block", F.col("head_block").alias("end_block"))
    chunk_rows = ch.block_chunks(repair_ranges.unionByName(forward))
    result = run_chunks(store, inputs, chunk_rows, repair=True)

    after = store_ledger(store)
    prefix = cov.completed_prefix(after, bounds)
    still_open = cov.open_gaps(after, bounds)
    at = write_time()
    rows = cov.checkpoint_rows(prefix, still_open, F.lit(at)).checkpoint()
    store.append("indexer_checkpoints", rows)

    saved = rows.select("address", F.col("last_processed_block").alias("checkpoint_block"))
    # A vault whose first chunk failed has no checkpoint, but its state is known all the same.
    unfinished = still_open.select("address").distinct().withColumn("checkpoint_state", F.lit("partial"))
    return (
        strategy.join(saved, "address", "left")
        .join(unfinished, "address", "left")
        .join(result.rows_written, "address", "left")
        .select(
            "address",
            "strategy",
            "start_block",
            "checkpoint_block",
            F.coalesce("checkpoint_state", F.lit("completed")).alias("checkpoint_state"),
            F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"),
        )
    )


def backfill_until_converged(store: EventStore, inputs: ChainInputs) -> DataFrame:
    """Repeat gap repair until no open gap remains or a round closes none.

    A chunk with failed events stays open (the same input fails again), so the loop stops at the
    first round that completes no chunk. Per vault: rounds that closed a gap, open blocks left, and
    whether it converged. The loop runs on the driver, but each round is one distributed run and
    only the number of chunks it closed comes back.
    """
    bounds = inputs.bounds().checkpoint()
    closed_by_round = None
    for round_no in itertools.count(1):
        gaps = cov.open_gaps(store_ledger(store), bounds)
        chunk_rows = ch.block_chunks(gaps).checkpoint()
        if chunk_rows.isEmpty():
            break
        totals = run_chunks(store, inputs, chunk_rows, repair=True).totals
        closed = (
            totals.where(F.col("status") == "completed")
            .select("address")
            .distinct()
            .withColumn("round", F.lit(round_no))
            .checkpoint()
        )
        if closed.isEmpty():
            break
        closed_by_round = closed if closed_by_round is None else closed_by_round.unionByName(closed)
    final_gaps = cov.open_gaps(store_ledger(store), bounds)
    open_blocks = final_gaps.groupBy("address").agg(
        F.sum(F.col("end_block") - F.col("start_block") + 1).alias("open_blocks")
    )
    if closed_by_round is None:
        closed_by_round = store.spark.createDataFrame([], "address string, round int")
    rounds = closed_by_round.groupBy("address").agg(F.count(F.lit(1)).alias("rounds"))
    out = bounds.select("address").join(rounds, "address", "left").join(open_blocks, "address", "left")
    ob = F.coalesce("open_blocks", F.lit(0)).cast("long")
    return out.select(
        "address",
        F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"),
        ob.alias("open_blocks"),
        (ob == 0).alias("converged"),
    )
