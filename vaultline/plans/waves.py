"""Backfilling in waves, each committed by itself, so that a stopped run keeps what it finished."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators import chunks as ch
from vaultline.plans.indexing import ChainInputs, run_chunks
from vaultline.plans.store import EventStore


def wave_starts(logs: DataFrame, waves: int) -> list[int]:
    """Blocks at which waves after the first begin, so that about equally many logs fall to each.

    Logs are counted per 5,000 blocks, so the length of the chain bounds what reaches the driver.
    """
    step = F.floor(F.col("block_number") / ch.CHUNK_BLOCKS).alias("step")
    counts = sorted(logs.where("block_number IS NOT NULL").groupBy(step).count().collect())
    total, so_far, starts = sum(r["count"] for r in counts), 0, []
    for r in counts:
        if so_far * waves >= total * (len(starts) + 1):
            starts.append(int(r["step"]) * ch.CHUNK_BLOCKS)
        so_far += r["count"]
    return starts


def backfill_in_waves(store: EventStore, inputs: ChainInputs, waves: int, most: int | None = None) -> None:
    """Backfill every vault with code at head, one wave of chunks after another in block order.

    A wave's events are stored before its ledger rows. Chunks that the store's own ledger holds are not
    done again, whatever their status, so a run that was stopped goes on where it was, and one stopped
    inside a wave repeats that wave without storing an event twice. ``most`` ends this run after so many
    waves. Every wave scans only the logs of its blocks.
    """
    grid = ch.block_chunks(ch.range_bounds(inputs.bounds().where("code_at_head")))
    begun = F.filter(F.lit(wave_starts(inputs.logs, waves)).cast("array<long>"), lambda b: b <= F.col("start_block"))
    key = ["address", "start_block", "end_block"]
    open_chunks = grid.join(store.read_own("indexer_coverage"), key, "left_anti").withColumn("wave", F.size(begun)).checkpoint()
    left = sorted(r["wave"] for r in open_chunks.select("wave").distinct().collect())
    for wave in left[:most]:
        run_chunks(store, inputs, open_chunks.where(F.col("wave") == wave))
