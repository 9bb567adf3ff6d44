"""Chain-level lookups stated as aggregates and as-of joins over tables.

A node answers "what is the head", "when was this contract deployed" and "what code did it have at
block b" one call at a time. Over tables they become a global max, a per-address aggregate and an
as-of join, each computed for all contracts in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators.broadcast import checked_broadcast
from vaultline.operators.enrich import utc_ts

#: Blocks subtracted from the first block with code, so the deployment block itself is covered.
DEPLOYMENT_MARGIN = 5


def chain_head(blocks: DataFrame) -> DataFrame:
    """One row: head_block (largest known block) and head_ts (its time, UTC)."""
    return blocks.agg(
        F.max("block_number").alias("head_block"),
        utc_ts(F.max_by("timestamp", "block_number")).alias("head_ts"),
    )


def _has_code():
    return F.col("code").isNotNull() & (F.lower("code") != "0x")


def deployment_blocks(contract_code: DataFrame) -> DataFrame:
    """Per contract: first block with code, the block to index from, and whether it has code at head.

    ``deployment_block = max(first_code_block - 5, 0)``; null when the contract never had code. An
    address with no code at head is reported (``code_at_head`` false), not dropped.
    """
    code = contract_code.select(
        bare_hex("address").alias("address"), "block_number", _has_code().alias("has_code")
    )
    agg = code.groupBy("address").agg(
        F.min(F.when(F.col("has_code"), F.col("block_number"))).alias("first_code_block"),
        F.max_by("has_code", F.struct("block_number", "has_code")).alias("code_at_head"),
    )
    return agg.select(
        "address",
        "first_code_block",
        F.when(
            F.col("first_code_block").isNotNull(),
            F.greatest(F.col("first_code_block") - DEPLOYMENT_MARGIN, F.lit(0)),
        ).alias("deployment_block"),
        "code_at_head",
    )


def bounds(contract_code: DataFrame, blocks: DataFrame) -> DataFrame:
    """address, deployment_block, head_block for every contract with a deployment block.

    The head is a one-row aggregate, attached as a scalar subquery (no join).
    """
    head = chain_head(blocks).select("head_block").scalar()
    d = deployment_blocks(contract_code).where(F.col("deployment_block").isNotNull())
    return d.select("address", "deployment_block", head.alias("head_block"), "code_at_head")


def code_intervals(contract_code: DataFrame) -> DataFrame:
    """The code history as intervals: address, valid_from, valid_to (null for the current code), code.

    The history has a handful of rows per contract, so ordering it per address is cheap.
    """
    changes = contract_code.select(bare_hex("address").alias("address"), "block_number", "code")
    w = Window.partitionBy("address").orderBy("block_number")
    return changes.select(
        "address",
        F.col("block_number").alias("valid_from"),
        (F.lead("block_number").over(w) - 1).alias("valid_to"),
        "code",
    )


def code_as_of(probes: DataFrame, contract_code: DataFrame) -> DataFrame:
    """Code of each (address, block_number) probe as of that block, null before the first change.

    An as-of join: the probes are matched against the code intervals of their address. The
    intervals are few (one per code change) and broadcast behind a size check, so the probes, which
    grow with the logs and may be dominated by one busy vault, are never shuffled by address.
    """
    intervals = checked_broadcast(code_intervals(contract_code), bounded_by=[contract_code])
    p = probes.alias("p")
    i = intervals.alias("i")
    cond = (
        (F.col("p.address") == F.col("i.address"))
        & (F.col("p.block_number") >= F.col("i.valid_from"))
        & (F.col("i.valid_to").isNull() | (F.col("p.block_number") <= F.col("i.valid_to")))
    )
    return p.join(i, cond, "left").select("p.address", "p.block_number", "i.code")


def log_blocks(logs: DataFrame) -> DataFrame:
    """Distinct (address, block_number) of logs with a block, address as bare hex."""
    return (
        logs.where(F.col("block_number").isNotNull())
        .select(bare_hex("address").alias("address"), "block_number")
        .distinct()
    )
