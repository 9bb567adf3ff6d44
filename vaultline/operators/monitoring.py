"""Monitoring of the fetching itself: how late logs reached the tables after their block.

A log is identified by (address, block_number, log_index); a log fetched several times (overlapping
windows, repairs) counts once, at its first fetch. Every figure is an exact count, sum or maximum,
so the aggregates combine map-side and a busy address is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators.enrich import block_times, utc_date

#: Delays, in seconds, past which a first fetch counts as late: one hour and one day.
LATE_AFTER_SECONDS = (3_600, 86_400)


def fetch_lag_daily(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per emitting address and UTC day of the block: logs, refetched logs and first-fetch delays.

    ``delay_s`` of a log is its first ``fetched_at`` minus its block time, in seconds. Logs without a
    block number or whose block time is unknown are left out. Columns: address, day, logs,
    refetched (logs fetched more than once), mean_delay_s, max_delay_s, over_1h, over_1d.
    """
    first = (
        logs.where(F.col("block_number").isNotNull())
        .groupBy(bare_hex("address").alias("address"), "block_number", "log_index")
        .agg(F.min("fetched_at").alias("first_fetch"), F.count(F.lit(1)).alias("fetches"))
    )
    timed = first.join(block_times(blocks), "block_number")
    delay = (F.unix_micros("first_fetch") - F.col("ts_seconds") * 1_000_000) / 1e6
    hour, day = LATE_AFTER_SECONDS
    per_day = timed.groupBy("address", utc_date("ts_seconds").alias("day")).agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("fetches") > 1).alias("refetched"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count_if(delay > hour).alias("over_1h"),
        F.count_if(delay > day).alias("over_1d"),
    )
    return per_day
