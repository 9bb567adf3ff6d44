"""The coverage ledger: gaps, summaries, resume decisions and checkpoints.

The ledger is append-only, one row per attempt at a block range of one contract. Everything here
works on ledger rows, gap rows or checkpoint rows, which number one per chunk of blocks, so windows
partitioned by address are safe even for the busiest vault: its event rows never reach them.

Two gap finders are offered. :func:`coverage_gaps` walks each address's rows in start order exactly
as the original resume logic does (its quirks included: old failed rows stay gaps after a successful
retry, a nested range opens a false gap, gaps are not clipped to the bounds). :func:`open_gaps` is
the interval difference it was meant to compute: blocks in bounds that no completed row covers, as
maximal ranges labelled by what does cover them; repairing these converges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators.chunks import assign_to_ranges

STATUSES = ("completed", "failed", "partial")
CHECKPOINT_TYPES = ("backfill", "realtime")


def ledger(coverage: DataFrame) -> DataFrame:
    """Usable ledger rows: bare address, a known status (case-sensitive) and end >= start."""
    return coverage.where(
        F.col("status").isin(*STATUSES) & (F.col("end_block") >= F.col("start_block"))
    ).select(
        bare_hex("address").alias("address"),
        "start_block",
        "end_block",
        "status",
        "events_processed",
        "events_failed",
    )


def coverage_ranges(coverage: DataFrame) -> DataFrame:
    """Every ledger row (as stored, repeats kept) with total_events, in address and block order."""
    return coverage.select(
        bare_hex("address").alias("address"),
        "start_block",
        "end_block",
        "status",
        "events_processed",
        "events_failed",
        (F.col("events_processed") + F.col("events_failed")).alias("total_events"),
    ).orderBy("address", "start_block", "end_block")


def _with_bounds(rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Ledger-sized rows with their address's bounds (lo, hi).

    Both sides hold a few rows per address (ledger rows are one per chunk of blocks), so a plain
    equi-join on address is used; Spark broadcasts the bounds when its size estimate allows.
    """
    b = bounds.select("address", F.col("deployment_block").alias("lo"), F.col("head_block").alias("hi"))
    return rows.join(b, "address", "inner")


def coverage_gaps(ledger_rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Gaps per address as the original walk finds them: address, gap_no, start_block, end_block, reason.

    Rows are walked by (start_block, end_block, status) with ``prev = lo - 1``: a row starting past
    ``prev + 1`` opens a 'missing' gap before it; a failed or partial row is itself a gap; ``prev``
    becomes the row's end (not the running maximum); after the last row, blocks up to ``hi`` are
    'missing'. An address with no rows has one gap, its whole bounds.
    """
    rows = _with_bounds(ledger_rows, bounds)
    w = Window.partitionBy("address").orderBy("start_block", "end_block", "status")
    walked = rows.select(
        "address",
        "lo",
        "hi",
        "start_block",
        "end_block",
        "status",
        F.row_number().over(w).alias("rn"),
        F.coalesce(F.lag("end_block").over(w), F.col("lo") - 1).alias("prev"),
        F.lead("start_block").over(w).isNull().alias("is_last"),
    )
    before = walked.where(F.col("start_block") > F.col("prev") + 1).select(
        "address",
        (F.col("rn") * 3).alias("ord"),
        (F.col("prev") + 1).alias("start_block"),
        (F.col("start_block") - 1).alias("end_block"),
        F.lit("missing").alias("reason"),
    )
    own = walked.where(F.col("status").isin("failed", "partial")).select(
        "address",
        (F.col("rn") * 3 + 1).alias("ord"),
        "start_block",
        "end_block",
        F.col("status").alias("reason"),
    )
    trailing = walked.where(F.col("is_last") & (F.col("end_block") < F.col("hi"))).select(
        "address",
        (F.col("rn") * 3 + 2).alias("ord"),
        (F.col("end_block") + 1).alias("start_block"),
        F.col("hi").alias("end_block"),
        F.lit("missing").alias("reason"),
    )
    empty = (
        bounds.join(ledger_rows.select("address").distinct(), "address", "left_anti")
        .select(
            "address",
            F.lit(0).cast("int").alias("ord"),
            F.col("deployment_block").alias("start_block"),
            F.col("head_block").alias("end_block"),
            F.lit("missing").alias("reason"),
        )
    )
    gaps = before.unionByName(own).unionByName(trailing).unionByName(empty)
    numbered = Window.partitionBy("address").orderBy("ord")
    return gaps.select(
        "address",
        F.row_number().over(numbered).cast("long").alias("gap_no"),
        "start_block",
        "end_block",
        "reason",
    )


def open_gaps(ledger_rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """Blocks in bounds that no completed row covers, as maximal runs with one label.

    A block's label is 'failed' if a failed row covers it, else 'partial' if a partial row does,
    else 'missing'. Computed as an interval sweep: rows clipped to the bounds become +1/-1 edges per
    status, running sums over the sorted edge points give each segment's cover, and neighbouring
    open segments with the same label are merged.
    """
    b = bounds.where(F.col("deployment_block") <= F.col("head_block"))
    rows = _with_bounds(ledger_rows, b).select(
        "address",
        "status",
        F.greatest("start_block", "lo").alias("s"),
        F.least("end_block", "hi").alias("e"),
    ).where(F.col("s") <= F.col("e"))

    def delta(status: str, sign: int):
        return F.when(F.col("status") == status, F.lit(sign)).otherwise(F.lit(0))

    edges = rows.select(
        "address",
        F.inline(
            F.array(
                F.struct(
                    F.col("s").alias("point"),
                    delta("completed", 1).alias("dc"),
                    delta("failed", 1).alias("df"),
                    delta("partial", 1).alias("dp"),
                ),
                F.struct(
                    (F.col("e") + 1).alias("point"),
                    delta("completed", -1).alias("dc"),
                    delta("failed", -1).alias("df"),
                    delta("partial", -1).alias("dp"),
                ),
            )
        ),
    )
    zero = F.lit(0)
    fences = b.select(
        "address",
        F.inline(
            F.array(
                F.struct(F.col("deployment_block").alias("point"), zero.alias("dc"), zero.alias("df"), zero.alias("dp")),
                F.struct((F.col("head_block") + 1).alias("point"), zero.alias("dc"), zero.alias("df"), zero.alias("dp")),
            )
        ),
    )
    points = (
        edges.unionByName(fences)
        .groupBy("address", "point")
        .agg(F.sum("dc").alias("dc"), F.sum("df").alias("df"), F.sum("dp").alias("dp"))
    )
    w = Window.partitionBy("address").orderBy("point")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segments = points.select(
        "address",
        F.col("point").alias("start_block"),
        (F.lead("point").over(w) - 1).alias("end_block"),
        F.sum("dc").over(run).alias("c"),
        F.sum("df").over(run).alias("f"),
        F.sum("dp").over(run).alias("p"),
    ).where(F.col("end_block").isNotNull())
    labelled = _with_bounds(segments, b).where(
        (F.col("c") == 0) & (F.col("start_block") >= F.col("lo")) & (F.col("end_block") <= F.col("hi"))
    ).select(
        "address",
        "start_block",
        "end_block",
        F.when(F.col("f") > 0, "failed").when(F.col("p") > 0, "partial").otherwise("missing").alias("reason"),
    )
    ws = Window.partitionBy("address").orderBy("start_block")
    starts_run = (
        F.lag("reason").over(ws).isNull()
        | (F.lag("reason").over(ws) != F.col("reason"))
        | (F.lag("end_block").over(ws) + 1 != F.col("start_block"))
    )
    flagged = labelled.select("*", starts_run.cast("int").alias("new_run"))
    grouped = flagged.select(
        "*", F.sum("new_run").over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run_id")
    )
    return grouped.groupBy("address", "run_id", "reason").agg(
        F.min("start_block").alias("start_block"), F.max("end_block").alias("end_block")
    ).select("address", "start_block", "end_block", "reason")


def coverage_summary(ledger_rows: DataFrame, bounds: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per address with bounds: highest completed block, gaps and the recommended restart block."""
    highest = ledger_rows.where(F.col("status") == "completed").groupBy("address").agg(
        F.max("end_block").alias("highest_completed")
    )
    gap_stats = gaps.groupBy("address").agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.sum(F.col("end_block") - F.col("start_block") + 1).alias("gap_blocks"),
        F.min_by("start_block", "gap_no").alias("recommended_start"),
    )
    out = bounds.select("address").join(highest, "address", "left").join(gap_stats, "address", "left")
    return out.select(
        "address",
        "highest_completed",
        (F.coalesce("gap_count", F.lit(0)) > 0).alias("has_gaps"),
        F.coalesce("gap_count", F.lit(0)).cast("long").alias("gap_count"),
        F.coalesce("gap_blocks", F.lit(0)).cast("long").alias("gap_blocks"),
        "recommended_start",
    )


def latest_checkpoint(checkpoints: DataFrame, checkpoint_type: str = "backfill") -> DataFrame:
    """Newest checkpoint of a type per address: latest updated_at, then largest block.

    A ``row_number() == 1`` filter, which Spark plans as a per-partition group limit before the
    shuffle, so only a few rows per address move.
    """
    rows = checkpoints.where(F.col("checkpoint_type") == checkpoint_type).select(
        bare_hex("address").alias("address"),
        "checkpoint_type",
        "last_processed_block",
        "last_processed_tx_hash",
        "processing_state",
        "updated_at",
    )
    w = Window.partitionBy("address").orderBy(
        F.col("updated_at").desc(), F.col("last_processed_block").desc()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def compact_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Newest row per (address, checkpoint_type), all stored columns, address as bare hex."""
    rows = checkpoints.withColumn("address", bare_hex("address"))
    w = Window.partitionBy("address", "checkpoint_type").orderBy(
        F.col("updated_at").desc(), F.col("last_processed_block").desc()
    )
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def resume_strategy(bounds: DataFrame, checkpoint: DataFrame, summary: DataFrame) -> DataFrame:
    """How and where each address resumes; the first matching rule wins.

    no checkpoint and nothing completed -> fresh_start at deployment (should_resume false);
    checkpoint c and no gaps -> resume_from_checkpoint at min(c + 1, head);
    gaps -> fill_gaps at the first gap's start;
    otherwise -> resume_from_checkpoint at highest completed + 1, or deployment.
    """
    c = checkpoint.select("address", F.col("last_processed_block").alias("c"))
    j = bounds.join(c, "address", "left").join(summary, "address", "left")
    lo, hi, cp = F.col("deployment_block"), F.col("head_block"), F.col("c")
    strategy = (
        F.when(cp.isNull() & F.col("highest_completed").isNull(), "fresh_start")
        .when(cp.isNotNull() & ~F.col("has_gaps"), "resume_from_checkpoint")
        .when(F.col("has_gaps"), "fill_gaps")
        .otherwise("resume_from_checkpoint")
    )
    start = (
        F.when(cp.isNull() & F.col("highest_completed").isNull(), lo)
        .when(cp.isNotNull() & ~F.col("has_gaps"), F.least(cp + 1, hi))
        .when(F.col("has_gaps"), F.col("recommended_start"))
        .otherwise(F.coalesce(F.col("highest_completed") + 1, lo))
    )
    return j.select(
        "address",
        strategy.alias("strategy"),
        start.alias("start_block"),
        (strategy != "fresh_start").alias("should_resume"),
    )


def gap_fill_plan(gaps: DataFrame) -> DataFrame:
    """Gaps in repair order per address (failed, partial, missing; then gap order), with labels."""
    priority = (
        F.when(F.col("reason") == "failed", 1).when(F.col("reason") == "partial", 2).otherwise(3)
    )
    g = gaps.withColumn("priority", priority.cast("int"))
    w = Window.partitionBy("address").orderBy("priority", "gap_no")
    return g.select(
        "address",
        F.row_number().over(w).cast("long").alias("plan_rank"),
        "gap_no",
        "start_block",
        "end_block",
        "reason",
        "priority",
        F.format_string(
            "Gap %d: %s (%d blocks)",
            F.col("gap_no"),
            F.col("reason"),
            F.col("end_block") - F.col("start_block") + 1,
        ).alias("label"),
    )


def indexer_status(
    deployments: DataFrame, head: DataFrame, checkpoint: DataFrame, summary: DataFrame
) -> DataFrame:
    """One line per contract: head, deployment, latest backfill checkpoint and coverage figures."""
    head_block = head.select("head_block").scalar()
    c = checkpoint.select("address", F.col("last_processed_block").alias("checkpoint_block"))
    s = summary.select("address", "highest_completed", "gap_count", "gap_blocks")
    j = deployments.join(c, "address", "left").join(s, "address", "left")
    return j.select(
        "address",
        head_block.alias("head_block"),
        "deployment_block",
        "code_at_head",
        "checkpoint_block",
        "highest_completed",
        "gap_count",
        "gap_blocks",
    )


def completed_prefix(ledger_rows: DataFrame, bounds: DataFrame) -> DataFrame:
    """address, prefix_end: the largest block p such that every block from deployment to p is
    covered by a completed row. Addresses whose deployment block is not covered have no row.

    Completed rows are merged into islands of contiguous coverage (start past the running maximum
    end + 1 opens an island); the island holding the deployment block gives p.
    """
    done = ledger_rows.where(F.col("status") == "completed").select(
        "address", "start_block", "end_block"
    )
    w = Window.partitionBy("address").orderBy("start_block", "end_block")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = done.select(
        "*",
        F.when(
            F.max("end_block").over(before).isNull()
            | (F.col("start_block") > F.max("end_block").over(before) + 1),
            1,
        ).otherwise(0).alias("new_island"),
    )
    islands = (
        flagged.select(
            "*",
            F.sum("new_island").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("island"),
        )
        .groupBy("address", "island")
        .agg(F.min("start_block").alias("i_start"), F.max("end_block").alias("i_end"))
    )
    holding = _with_bounds(islands, bounds).where(
        (F.col("i_start") <= F.col("lo")) & (F.col("i_end") >= F.col("lo"))
    )
    return holding.select("address", F.col("i_end").alias("prefix_end"))


def checkpoint_rows(prefix: DataFrame, open_gap_rows: DataFrame, now) -> DataFrame:
    """Backfill checkpoints to append: one per address with a completed prefix."""
    has_open = open_gap_rows.select("address").distinct().withColumn("_open", F.lit(True))
    j = prefix.join(has_open, "address", "left")
    return j.select(
        "address",
        F.lit("backfill").alias("checkpoint_type"),
        F.col("prefix_end").alias("last_processed_block"),
        F.lit("").alias("last_processed_tx_hash"),
        F.when(F.col("_open"), "partial").otherwise("completed").alias("processing_state"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )


def coverage_event_reconciliation(coverage: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per completed ledger row: events claimed, records found and failures in its range.

    Outcomes are first counted per (address, block), which shrinks them to at most one row per block,
    then matched to the distinct ledger ranges with the bucketed range join, and the sums are joined
    back to the ledger rows (repeats stay repeated).
    """
    rows = coverage.where(F.col("status") == "completed").select(
        bare_hex("address").alias("address"),
        "start_block",
        "end_block",
        F.col("events_processed").alias("claimed"),
    )
    per_block = outcomes.where(F.col("block_number").isNotNull()).groupBy("address", "block_number").agg(
        F.count_if(F.col("outcome") == "record").alias("n_found"),
        F.count_if(F.col("outcome").isin("invalid_structure", "missing_timestamp")).alias("n_rejected"),
    )
    ranges = rows.select("address", "start_block", "end_block").distinct()
    matched = assign_to_ranges(per_block, ranges)
    sums = matched.groupBy(
        "address", F.col("range_start").alias("start_block"), F.col("range_end").alias("end_block")
    ).agg(F.sum("n_found").alias("found"), F.sum("n_rejected").alias("rejected"))
    j = rows.join(sums, ["address", "start_block", "end_block"], "left")
    found = F.coalesce("found", F.lit(0)).cast("long")
    rejected = F.coalesce("rejected", F.lit(0)).cast("long")
    return j.select(
        "address",
        "start_block",
        "end_block",
        "claimed",
        found.alias("found"),
        rejected.alias("rejected"),
        ((F.col("claimed") == found) & (rejected == 0)).alias("matches"),
    )
