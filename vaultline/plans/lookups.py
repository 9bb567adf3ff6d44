"""Fetching what indexing needs to know from a node: block times, contract names and deployment blocks.

A *node* is a function ``node(lookup, requests)``. ``requests`` has the columns address, block_number and
attempt; the function returns address and block_number with ``value`` (text, null when the node knows no
answer) and ``refused``. Lookups are 'time' of a block, 'name' of a contract and 'code' of a contract at a
block. :func:`vaultline.sources.chain.node_lookups` asks a real node.

Answers are appended to the table ``node_answers`` as they come, and what it holds is never asked again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.functions.signatures import UNKNOWN_CONTRACT
from vaultline.operators.chain import DEPLOYMENT_MARGIN
from vaultline.operators.decode import validate_events
from vaultline.plans.indexing import ChainInputs
from vaultline.plans.store import EventStore, Staged

Node = Callable[[str, DataFrame], DataFrame]

#: Times that a refused request is asked before the run gives up.
MOST_ATTEMPTS = 20


def _answers(store: EventStore, lookup: str) -> DataFrame:
    return store.read("node_answers").where(F.col("lookup") == lookup).drop("lookup")


def _keep(store: EventStore, lookup: str, replies: DataFrame) -> None:
    store.append("node_answers", replies.where("NOT refused").withColumn("lookup", F.lit(lookup)))


def fetch_missing(store: EventStore, node: Node, lookup: str, keys: DataFrame) -> None:
    """Ask for every key (address, block_number; one of them null) without an answer, until all have one."""
    known = _answers(store, lookup).alias("known")
    same = F.col("k.address").eqNullSafe(F.col("known.address")) & F.col("k.block_number").eqNullSafe(F.col("known.block_number"))
    left = keys.distinct().alias("k").join(known, same, "left_anti")
    for attempt in range(1, MOST_ATTEMPTS + 1):
        if left.isEmpty():
            return
        replies = Staged(node(lookup, left.withColumn("attempt", F.lit(attempt))), "replies").frame
        _keep(store, lookup, replies)
        left = replies.where("refused").select("address", "block_number")
    raise RuntimeError(f"the node refused some requests for {lookup!r} {MOST_ATTEMPTS} times")


def fetch_deployments(store: EventStore, node: Node, contracts: DataFrame, head: int) -> None:
    """Find each contract's deployment by bisection, all contracts at once, and keep it as a 'deployment'.

    Every round asks for the code of each unfinished contract at the middle of its range, so the number of
    rounds is the number of halvings from the head down to one block, and a few more for refusals. A stopped
    search goes through the same middles again, whose answers it then has.
    """
    address = contracts.select(bare_hex("address").alias("address")).distinct()
    address = address.join(_answers(store, "deployment"), "address", "left_anti")
    fetch_missing(store, node, "code", address.withColumn("block_number", F.lit(head).cast("long")))
    has_code = F.coalesce(F.lower("value") != "0x", F.lit(False))
    at_head = address.join(_answers(store, "code").where(F.col("block_number") == head), "address")
    ranges = at_head.select(
        "address", F.lit(0).cast("long").alias("lo"), F.when(has_code, head).otherwise(-1).cast("long").alias("hi"), F.lit(1).alias("attempt")
    )
    open_ranges = Staged(ranges, "ranges").frame
    done = open_ranges.where("lo >= hi")
    while not (open_ranges := open_ranges.where("lo < hi")).isEmpty():
        if open_ranges.agg(F.max("attempt")).first()[0] > MOST_ATTEMPTS:
            raise RuntimeError(f"the node refused some requests for code {MOST_ATTEMPTS} times")
        asked = open_ranges.withColumn("block_number", F.floor((F.col("lo") + F.col("hi")) / 2))
        known = asked.join(_answers(store, "code"), ["address", "block_number"]).select("address", "block_number", "value", F.lit(False).alias("refused"))
        new = asked.join(known, "address", "left_anti").select("address", "block_number", "attempt")
        replies = Staged(node("code", new).select(*known.columns).withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False))), "codes").frame
        _keep(store, "code", replies.where("new"))
        middle, refused = F.col("block_number"), F.col("refused")
        moved = asked.join(replies, ["address", "block_number"]).select(
            "address",
            F.when(refused | has_code, F.col("lo")).otherwise(middle + 1).alias("lo"),
            F.when(refused | ~has_code, F.col("hi")).otherwise(middle).alias("hi"),
            F.when(refused, F.col("attempt") + 1).otherwise(1).alias("attempt"),
        )
        open_ranges = Staged(moved, "ranges").frame
        done = done.unionByName(open_ranges.where("lo >= hi"))
    block = F.when(F.col("hi") >= 0, F.greatest(F.col("lo") - DEPLOYMENT_MARGIN, F.lit(0)))
    found = done.select("address", F.lit(None).cast("long").alias("block_number"), block.cast("string").alias("value"), F.lit(False).alias("refused"))
    _keep(store, "deployment", found)


def fetch_lookups(store: EventStore, node: Node, logs: DataFrame, contracts: DataFrame, head: int) -> DataFrame:
    """Fetch the times and names of all valid events of ``logs``, and the deployment blocks of ``contracts``.

    Returns one row per lookup: lookup, address, block_number, value.
    """
    events = validate_events(logs)
    no_address, no_block = F.lit(None).cast("string").alias("address"), F.lit(None).cast("long").alias("block_number")
    wanted = {
        "time": events.select(no_address, "block_number").distinct(),
        "name": events.select("address", no_block).distinct(),
        "deployment": contracts.select(bare_hex("address").alias("address"), no_block).distinct(),
    }
    fetch_missing(store, node, "time", wanted["time"])
    fetch_missing(store, node, "name", wanted["name"])
    fetch_deployments(store, node, contracts, head)
    out = None
    for lookup, keys in wanted.items():
        by = "block_number" if lookup == "time" else "address"
        found = keys.select(by).join(_answers(store, lookup), by).select(F.lit(lookup).alias("lookup"), "address", "block_number", "value")
        if lookup == "name":
            found = found.withColumn("value", F.coalesce("value", F.lit(UNKNOWN_CONTRACT)))
        out = found if out is None else out.unionByName(found)
    return out


def fetched_inputs(store: EventStore, logs: DataFrame) -> ChainInputs:
    """Logs with the lookup tables made of a node's answers, ready for indexing."""
    times = _answers(store, "time").where("value IS NOT NULL")
    return ChainInputs(
        logs,
        times.select("block_number", F.col("value").cast("long").alias("timestamp")),
        _answers(store, "name").select("address", F.col("value").alias("name")),
        _answers(store, "code").select("address", "block_number", F.col("value").alias("code")),
    )
