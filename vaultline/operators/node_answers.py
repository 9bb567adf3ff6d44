"""What a chain node answered: the logs that stand, and the blocks that no answered request read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators.broadcast import checked_broadcast
from vaultline.operators.chunks import CHUNK_BLOCKS, block_chunks


def standing_logs(node_logs: DataFrame) -> DataFrame:
    """Each log (block hash and log index) once, in the shape of raw logs, unless the chain dropped it.

    The answer with the greatest ``request_id`` says whether a log still stands.
    """
    columns = ["address", "block_number", "log_index", "tx_hash", "topics", "data"]
    newest = node_logs.groupBy(bare_hex("block_hash").alias("block"), F.col("log_index").alias("position")).agg(
        F.max_by(F.struct(*columns, "removed"), "request_id").alias("log")
    )
    return newest.where("NOT log.removed").select("log.*").drop("removed").withColumn(
        "fetched_at", F.lit(None).cast("timestamp")
    )


def chunk_reads(requests: DataFrame, ranges: DataFrame, chunk_blocks: int = CHUNK_BLOCKS) -> DataFrame:
    """The chunks of each range with ``unread_blocks``, the blocks that no answered request covers.

    ``ranges`` has one row per address. Requests are cut at the chunks' edges, so overlaps are resolved
    among the few requests of a chunk, and equal pieces count once.
    """
    chunks = block_chunks(ranges, chunk_blocks).select("address", "start_block", "end_block")
    bounds = checked_broadcast(
        ranges.select("address", F.col("start_block").alias("lo"), F.col("end_block").alias("hi"))
    )
    answered = requests.where("error IS NULL").select(bare_hex("address").alias("address"), "from_block", "to_block")
    clipped = answered.join(bounds, "address").select(
        "address", "lo", F.greatest("from_block", "lo").alias("s"), F.least("to_block", "hi").alias("e")
    ).where("s <= e")
    first, last = [F.floor((F.col(c) - F.col("lo")) / chunk_blocks) for c in ("s", "e")]
    cut = clipped.select("*", F.explode(F.sequence(first, last)).alias("n")).select(
        "address",
        (F.col("lo") + F.col("n") * chunk_blocks).alias("start_block"),
        "s",
        "e",
    )
    pieces = cut.select(
        "address",
        "start_block",
        F.greatest("s", "start_block").alias("s"),
        F.least("e", F.col("start_block") + chunk_blocks - 1).alias("e"),
    ).distinct()
    before = Window.partitionBy("address", "start_block").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    new_blocks = F.col("e") - F.greatest(F.col("s") - 1, F.max("e").over(before))
    read = (
        pieces.withColumn("new_blocks", F.greatest(new_blocks, F.lit(0)))
        .groupBy("address", "start_block")
        .agg(F.sum("new_blocks").alias("read"))
    )
    unread = F.col("end_block") - F.col("start_block") + 1 - F.coalesce("read", F.lit(0))
    return chunks.join(read, ["address", "start_block"], "left").select(
        "address", "start_block", "end_block", unread.alias("unread_blocks")
    )
