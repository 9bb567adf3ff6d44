"""Keeping stored events right while the chain drops and replaces blocks.

A node returns a log again whenever someone asks for its block, and marks it as removed once the chain has
dropped the block. The answer with the greatest request id says whether a log stands. All answers seen are
kept in ``followed_logs``, so what stands can be worked out anew for the events of each micro-batch, in
whatever order answers arrive and however often a batch is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators import enrich
from vaultline.operators.broadcast import MAX_BROADCAST_KEYS, checked_broadcast
from vaultline.operators.decode import is_valid, parse_logs
from vaultline.operators.dedup import ADDRESS_COLUMN
from vaultline.plans.store import EventStore, Staged, write_time
from vaultline.schemas import EVENT_TABLES, FOLLOWED_LOGS
from vaultline.streaming.ingest import LOG_KEY, Lookup, current

#: File in the store that names the parts of the event tables from before the stream began.
BEFORE = "_before_following"


def _followed(node_logs: DataFrame) -> DataFrame:
    """Valid logs of a node's answers, decoded; block times and contracts are looked up later."""
    logs = node_logs.withColumn("fetched_at", F.lit(None).cast("timestamp"))
    answer = ["block_hash", "request_id", "removed"]
    return parse_logs(logs, keep=answer).where(F.col("well_formed") & is_valid()).select(*FOLLOWED_LOGS.fieldNames())


def _events(answers: DataFrame, blocks: DataFrame, contracts: DataFrame, contract_code: DataFrame) -> DataFrame:
    """Each event of the answers once: whether it ``stands``, and the columns of its standing log.

    An event stands while any of its logs does. Of several, the one from the greatest request counts, then
    the one in the higher block. ``waits`` tells that a log's block time is unknown; such a log is no event
    yet, and an event with no other log has ``stands`` null.
    """
    columns = [f for f in FOLLOWED_LOGS.fieldNames() if f not in ("block_hash", "log_index")]
    newest = answers.groupBy(bare_hex("block_hash").alias("block_hash"), "log_index").agg(
        F.max_by(F.struct(*columns), "request_id").alias("log")
    )
    logs = newest.select("log_index", "log.*").withColumns({"well_formed": F.lit(True), "tx_hash_raw": F.col("tx_hash")})
    outcomes = enrich.outcomes_of(logs, blocks, contracts, contract_code).where("kind != 'transfer' OR is_vault")
    record, stands = F.col("outcome") == "record", ~F.col("removed")
    content = ["party_1", "party_2", "party_3", "amount_1_hex", "amount_2_hex", "ts_seconds", "contract_name"]
    return outcomes.groupBy(*LOG_KEY).agg(
        F.max(F.when(record, stands)).alias("stands"),
        F.max(F.col("outcome") == "missing_timestamp").alias("waits"),
        F.max(F.when(record & stands, F.struct("request_id", "block_number", *content))).alias("log"),
    ).select(*LOG_KEY, "stands", "waits", "log.*")


def _apply(store: EventStore, events: DataFrame, kind: str) -> None:
    """Store the standing events of one kind that are missing, and delete rows of those that don't stand.

    A row of another block than the standing log's is replaced. Rows without a log index are left alone.
    """
    table, address = EVENT_TABLES[kind], ADDRESS_COLUMN[kind]
    key = ["address", "tx_hash", "log_index"]
    mine = events.where((F.col("kind") == kind) & F.col("stands").isNotNull())
    wanted = mine.select(*key, F.col("block_number").alias("standing_block"))
    wanted = checked_broadcast(wanted, MAX_BROADCAST_KEYS, bounded_by=[mine])

    def stored(parts: list[str]) -> DataFrame:
        rows = store.read_parts(table, parts, named=True)
        keys = {"address": bare_hex(address), "_tx": bare_hex("tx_hash"), "_log": F.col("log_index")}
        same = (F.col("s.address") == F.col("w.address")) & (F.col("_tx") == F.col("w.tx_hash")) & (F.col("_log") == F.col("w.log_index"))
        joined = rows.withColumns(keys).alias("s").join(wanted.alias("w"), same, "left")
        right = F.col("w.log_index").isNull() | F.coalesce(F.col("standing_block") == F.col("s.block_number"), F.lit(False))
        return joined.select("s.*", F.col("w.log_index").isNotNull().alias("followed"), right.alias("right"))

    rows = stored(store.parts(table))
    parts = [r["part"] for r in rows.where("NOT right").select("part").distinct().collect()]
    present = rows.where("followed AND right").select("address", F.col("_tx").alias("tx_hash"), F.col("_log").alias("log_index"))
    missing = mine.where("stands").withColumn("outcome", F.lit("record")).join(present, key, "left_anti")
    new = enrich.records(missing, kind).withColumn("created_at", F.lit(write_time()))
    if parts:
        new = stored(parts).where("right").select(*new.columns).unionByName(new)
    if parts or not new.isEmpty():
        store.rewrite(table, parts, new)


def follow_batch(store: EventStore, node_logs: DataFrame, blocks: DataFrame, contracts: DataFrame, contract_code: DataFrame) -> None:
    """Take in one batch of answers, and bring the stored rows of its events and of waiting ones up to date."""
    staged = Staged(_followed(node_logs), "answers")
    waiting = store.read_latest("waiting_events")
    store.append("followed_logs", staged.frame)
    touched = staged.frame.select(*LOG_KEY).unionByName(waiting).distinct()
    answers = store.read("followed_logs").join(checked_broadcast(touched, MAX_BROADCAST_KEYS), LOG_KEY, "left_semi")
    events = Staged(_events(answers, blocks, contracts, contract_code), "followed_events")
    for kind in EVENT_TABLES:
        _apply(store, events.frame, kind)
    store.replace("waiting_events", events.frame.where("waits").select(*LOG_KEY))
    staged.drop()
    events.drop()


def follow_chain(
    store: EventStore,
    node_logs: DataFrame,
    blocks: Lookup,
    contracts: Lookup,
    contract_code: Lookup,
    checkpoint_location: str,
    available_now: bool = True,
):
    """Start following a stream of a node's logs; returns the StreamingQuery.

    Restarting with the same ``checkpoint_location`` goes on after the last finished batch; a repeated batch
    changes nothing. Events whose block time is unknown are tried again with every batch: pass functions as
    lookups to see new times without a restart.
    """
    if not store.files.matching(store.path(BEFORE)):
        parts = [f"{table} {part}" for table in EVENT_TABLES.values() for part in store.parts(table)]
        store.files.write(store.path(BEFORE), "\n".join(parts))

    def each(batch: DataFrame, _epoch: int) -> None:
        follow_batch(store, batch, current(blocks), current(contracts), current(contract_code))

    writer = node_logs.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def followed_events(store: EventStore, blocks: DataFrame, contracts: DataFrame, contract_code: DataFrame) -> DataFrame:
    """Every event seen so far, dropped ones included.

    Columns: the log key, ``stands``, ``block_number`` of the standing log, and ``was_stored``: whether the
    event tables held that log before the stream began.
    """
    before = [line.split(" ") for line in store.files.read(store.path(BEFORE)).splitlines()]
    stored = None
    for kind, table in EVENT_TABLES.items():
        rows = store.read_parts(table, [part for t, part in before if t == table]).where("log_index IS NOT NULL")
        keys = rows.select(
            F.lit(kind).alias("kind"), bare_hex(ADDRESS_COLUMN[kind]).alias("address"), bare_hex("tx_hash").alias("tx_hash"), "log_index"
        )
        stored = keys if stored is None else stored.unionByName(keys)
    events = _events(store.read("followed_logs"), blocks, contracts, contract_code).where("stands IS NOT NULL")
    marked = events.join(stored.distinct().withColumn("was_stored", F.lit(True)), LOG_KEY, "left")
    return marked.select(*LOG_KEY, "stands", "block_number", F.coalesce("was_stored", F.lit(False)).alias("was_stored"))
