"""Block chunks, event assignment to chunks, and per-chunk status.

A backfill cuts each vault's range into inclusive chunks of ``chunk_blocks`` counted from the
range's start. A single-process indexer fetches one chunk at a time; here every chunk of every vault
is one plan. Events are put into chunks *arithmetically*, ``start + ((block - start) div n) * n``, against
the per-vault bounds, which hold one row per vault and are broadcast behind a size check. No range
join and no shuffle by address is needed, so a vault holding a third of all logs is no hot key. For
arbitrary ranges (gaps, ledger rows) :func:`assign_to_ranges` joins on (address, bucket), where the
bucket is a block window that suits the range's length, which spreads a busy vault over many keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.broadcast import MAX_BROADCAST_KEYS, checked_broadcast
from vaultline.operators.decode import KINDS

#: Default chunk size in blocks.
CHUNK_BLOCKS = 5000
#: By how much the windows of longer ranges are wider; a range touches at most one window more than this.
WINDOW_STEP = 16


def block_chunks(ranges: DataFrame, chunk_blocks: int = CHUNK_BLOCKS) -> DataFrame:
    """Inclusive chunks of each (address, start_block, end_block) range, counted from its start.

    The last chunk is clipped to the range's end; a range with start > end gives no chunk.
    Columns: address, chunk_no (0-based), start_block, end_block, and any others of ``ranges``.
    """
    others = [c for c in ranges.columns if c not in ("address", "start_block", "end_block")]
    r = ranges.where(F.col("start_block") <= F.col("end_block"))
    starts = r.select(
        "address",
        "end_block",
        *others,
        F.posexplode(F.sequence("start_block", "end_block", F.lit(chunk_blocks).cast("long"))).alias(
            "chunk_no", "chunk_start"
        ),
    )
    return starts.select(
        "address",
        F.col("chunk_no").cast("long").alias("chunk_no"),
        F.col("chunk_start").alias("start_block"),
        F.least(F.col("chunk_start") + (chunk_blocks - 1), F.col("end_block")).alias("end_block"),
        *others,
    )


def range_bounds(bounds: DataFrame) -> DataFrame:
    """The vault bounds as ranges: address, start_block (deployment), end_block (head)."""
    return bounds.select(
        "address",
        F.col("deployment_block").alias("start_block"),
        F.col("head_block").alias("end_block"),
    )


def assign_chunks(
    events: DataFrame,
    ranges: DataFrame,
    chunk_blocks: int = CHUNK_BLOCKS,
    ranges_bounded_by: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Events of addresses with a range, placed in the chunk of that range that holds their block.

    ``ranges`` has one row per address (address, start_block, end_block). Events outside their
    address's range, or of addresses without a range, are dropped. Adds chunk_start, chunk_end.
    The ranges are broadcast behind a size check (on ``ranges_bounded_by`` when given, such as the
    code history the bounds come from), so events are never shuffled by address.
    """
    r = checked_broadcast(
        ranges.where(F.col("start_block") <= F.col("end_block")).select(
            "address", F.col("start_block").alias("_lo"), F.col("end_block").alias("_hi")
        ),
        bounded_by=ranges_bounded_by,
    )
    b = F.col("block_number")
    placed = events.join(r, "address", "inner").where(b.between(F.col("_lo"), F.col("_hi")))
    chunk_start = F.col("_lo") + F.floor((b - F.col("_lo")) / chunk_blocks).cast("long") * chunk_blocks
    return placed.select(
        *events.columns,
        chunk_start.alias("chunk_start"),
        F.least(chunk_start + (chunk_blocks - 1), F.col("_hi")).alias("chunk_end"),
    ).select(*events.columns, "chunk_start", "chunk_end")


def assign_to_ranges(
    events: DataFrame, ranges: DataFrame, bucket_blocks: int = CHUNK_BLOCKS
) -> DataFrame:
    """Events joined to every (address, start_block, end_block) range that holds their block.

    A range join stated as an equi-join: each range is listed once per window of blocks it touches, each
    event looks up its own window, and the exact bounds are checked after the join. Windows have
    ``bucket_blocks`` blocks, or that times a power of ``WINDOW_STEP`` for longer ranges, so that a range
    over a whole chain is listed a few times, not once per ``bucket_blocks``; each event looks up one
    window of every width in use. Ranges may overlap; an event then meets each of them. Adds
    range_start, range_end and any other columns of ``ranges``.

    The listed ranges are counted first (which also tells the widths) and broadcast if they are few. Spark
    takes the size of a listing for that of the ranges, so for many it is told not to broadcast them;
    the key (address, window) then spreads a busy address over its windows.
    """
    extra = [c for c in ranges.columns if c not in ("address", "start_block", "end_block")]
    valid = ranges.where(F.col("start_block") <= F.col("end_block"))
    steps = F.ceil(F.log(float(WINDOW_STEP), (F.col("end_block") - F.col("start_block") + 1) / bucket_blocks)) - 1
    width = (F.lit(bucket_blocks) * F.pow(F.lit(WINDOW_STEP), F.greatest(steps, F.lit(0)))).cast("long")
    first, last = (F.floor(F.col(c) / F.col("_width")).cast("long") for c in ("start_block", "end_block"))
    sized = valid.withColumn("_width", width)
    listed = {r["_width"]: r["n"] for r in sized.groupBy("_width").agg(F.sum(last - first + 1).alias("n")).collect()}
    r = sized.select(
        "address",
        F.col("start_block").alias("range_start"),
        F.col("end_block").alias("range_end"),
        *extra,
        "_width",
        F.explode(F.sequence(first, last)).alias("_bucket"),
    )
    r = F.broadcast(r) if sum(listed.values()) <= MAX_BROADCAST_KEYS else r.hint("merge")
    widths = F.array(*[F.lit(w).cast("long") for w in sorted(listed) or [bucket_blocks]])
    e = events.withColumn("_width", F.explode(widths) if len(listed) > 1 else widths[0])
    e = e.withColumn("_bucket", F.floor(F.col("block_number") / F.col("_width")).cast("long"))
    joined = e.join(r, ["address", "_width", "_bucket"], "inner")
    return joined.where(
        F.col("block_number").between(F.col("range_start"), F.col("range_end"))
    ).drop("_width", "_bucket")


def _counted(outcomes: DataFrame) -> DataFrame:
    """Outcomes reduced to what chunk statistics count: records and failures (not malformed)."""
    return outcomes.where(
        F.col("outcome").isin("record", "invalid_structure", "missing_timestamp")
        & F.col("block_number").isNotNull()
    ).select(
        "address",
        "kind",
        "block_number",
        (F.col("outcome") == "record").alias("is_record"),
    )


def chunk_event_stats(
    outcomes: DataFrame,
    chunks: DataFrame,
    ranges: DataFrame,
    chunk_blocks: int = CHUNK_BLOCKS,
    ranges_bounded_by: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Processed and failed events per chunk and kind, zeros included.

    Events are counted before duplicate removal. The per-chunk counts are aggregated map-side
    before the shuffle, then laid over the full chunk grid so empty chunks get zeros.
    """
    placed = assign_chunks(_counted(outcomes), ranges, chunk_blocks, ranges_bounded_by)
    counts = placed.groupBy(
        "address", F.col("chunk_start").alias("start_block"), "kind"
    ).agg(
        F.count_if("is_record").alias("processed"),
        F.count_if(~F.col("is_record")).alias("failed"),
    )
    kinds = F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind")
    grid = chunks.select("address", "start_block", "end_block", kinds)
    return grid.join(counts, ["address", "start_block", "kind"], "left").select(
        "address",
        "start_block",
        "end_block",
        "kind",
        F.coalesce("processed", F.lit(0)).cast("long").alias("processed"),
        F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
    )


def status_of(processed, failed, writes_ok=None):
    """Ledger status: 'completed' when every write succeeded and nothing failed (an empty chunk is
    completed); else 'partial' when anything was processed; else 'failed'."""
    ok = F.lit(True) if writes_ok is None else writes_ok
    return (
        F.when(ok & (failed == 0), "completed")
        .when(processed > 0, "partial")
        .otherwise("failed")
    )


def totals_on_grid(counted: DataFrame, chunks: DataFrame, writes_ok=None) -> DataFrame:
    """One row per chunk of ``chunks`` with per-kind processed counts, totals and status.

    ``counted``: address, start_block (of the event's chunk), kind, is_record, one row per counted
    event. Events are counted per chunk, one column per kind (combined map-side), and laid over the
    chunk grid once, so empty chunks get zeros.
    """
    rec = F.col("is_record")
    counts = counted.groupBy("address", "start_block").agg(
        *[F.count_if(rec & (F.col("kind") == k)).alias(f"{k}s") for k in KINDS],
        F.count_if(rec).alias("events_processed"),
        F.count_if(~rec).alias("events_failed"),
    )
    totals = chunks.select("address", "start_block", "end_block").join(
        counts, ["address", "start_block"], "left"
    )
    cols = [f"{k}s" for k in KINDS] + ["events_processed", "events_failed"]
    filled = totals.select(
        "address", "start_block", "end_block", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]
    )
    return filled.select(
        "*",
        status_of(F.col("events_processed"), F.col("events_failed"), writes_ok).alias("status"),
    )


def chunk_totals_of(
    outcomes: DataFrame,
    chunks: DataFrame,
    ranges: DataFrame,
    chunk_blocks: int = CHUNK_BLOCKS,
    ranges_bounded_by: Sequence[DataFrame] | None = None,
    writes_ok=None,
) -> DataFrame:
    """Totals and status of every chunk of the grid from the logs' outcomes (see :func:`totals_on_grid`)."""
    placed = assign_chunks(_counted(outcomes), ranges, chunk_blocks, ranges_bounded_by)
    counted = placed.select("address", F.col("chunk_start").alias("start_block"), "kind", "is_record")
    return totals_on_grid(counted, chunks, writes_ok)


def chunk_status(totals: DataFrame) -> DataFrame:
    return totals.select(
        "address", "start_block", "end_block", "status", "events_processed", "events_failed"
    )


def backfill_summary(totals: DataFrame) -> DataFrame:
    """Per address: blocks, chunks by status, events per kind, failures, success rate, clean."""
    agg = totals.groupBy("address").agg(
        (F.max("end_block") - F.min("start_block") + 1).alias("blocks"),
        F.count(F.lit(1)).alias("chunks"),
        F.count_if(F.col("status") == "completed").alias("completed_chunks"),
        F.count_if(F.col("status") == "partial").alias("partial_chunks"),
        F.count_if(F.col("status") == "failed").alias("failed_chunks"),
        F.sum("deposits").cast("long").alias("deposits"),
        F.sum("withdrawals").cast("long").alias("withdrawals"),
        F.sum("transfers").cast("long").alias("transfers"),
        F.sum("events_failed").cast("long").alias("failed_events"),
    )
    return agg.select(
        "*",
        (F.col("completed_chunks") * 100.0 / F.col("chunks")).cast("double").alias("success_rate"),
        ((F.col("completed_chunks") == F.col("chunks")) & (F.col("failed_events") == 0)).alias(
            "clean"
        ),
    )


def backfill_progress(totals: DataFrame) -> DataFrame:
    """Running progress through each address's chunks in block order.

    A window per address over chunk rows: one row per ``chunk_blocks`` blocks, so even the busiest
    vault has few rows here.
    """
    ordered = Window.partitionBy("address").orderBy("start_block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("address")
    return totals.select(
        "address",
        "start_block",
        F.count(F.lit(1)).over(ordered).alias("chunks_done"),
        (F.count(F.lit(1)).over(ordered) * 100.0 / F.count(F.lit(1)).over(whole))
        .cast("double")
        .alias("percent_done"),
        F.sum("events_processed").over(ordered).cast("long").alias("events_so_far"),
        F.sum("events_failed").over(ordered).cast("long").alias("failed_so_far"),
    )
