"""Bringing the stored event tables in line with the logs.

Stored rows go wrong when a node first returned other blocks or cut-off answers, and rows from before the
log index was kept can't say which log they came from. Events and stored rows are laid side by side,
grouped by transaction once, and each finds its counterparts there by window functions; no pairs are formed.
Only parts of a table that hold a wrong or repeated row are written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators import enrich
from vaultline.operators.dedup import ADDRESS_COLUMN
from vaultline.plans.indexing import ChainInputs
from vaultline.plans.store import EventStore, Staged, write_time
from vaultline.schemas import EVENT_TABLES

#: What stored rows and events of one kind share: parties and amounts by their column in its table.
STORED_COLUMNS = {
    "deposit": {"party_1": "sender", "party_2": "owner", "amount_1_hex": "assets_hex", "amount_2_hex": "shares_hex"},
    "withdrawal": {
        "party_1": "sender", "party_2": "receiver", "party_3": "owner", "amount_1_hex": "assets_hex", "amount_2_hex": "shares_hex",
    },
    "transfer": {"party_1": "from_addr", "party_2": "to_addr", "amount_1_hex": "value_hex"},
}
LOG = ["kind", "address", "tx_hash", "log_index"]
PARTIES = ["party_1", "party_2", "party_3"]
CONTENT = ["block_number", "amount_1_hex", "amount_2_hex"]


def distinct_events(outcomes: DataFrame) -> DataFrame:
    """Every valid event once, also those whose block time is unknown; transfers only of vaults.

    Of copies of a log that differ, the least is taken, so that every run takes the same one.
    """
    valid = outcomes.where("outcome IN ('record', 'missing_timestamp') AND (kind != 'transfer' OR is_vault)")
    rest = [*PARTIES, *CONTENT, "ts_seconds", "contract_name"]
    return valid.groupBy(*LOG).agg(F.min(F.struct(*rest)).alias("event")).select(*LOG, "event.*")


def stored_events(store: EventStore) -> DataFrame:
    """All stored rows in one layout, with the part that holds them; ``copies`` counts equal ones."""
    out = None
    for kind, table in EVENT_TABLES.items():
        columns = STORED_COLUMNS[kind]
        rows = store.read_parts(table, store.parts(table), named=True).select(
            F.lit(kind).alias("kind"),
            bare_hex(ADDRESS_COLUMN[kind]).alias("address"),
            bare_hex("tx_hash").alias("tx_hash"),
            "log_index",
            "block_number",
            *[(bare_hex(columns[c]) if c in columns else F.lit(None).cast("string")).alias(c) for c in [*PARTIES, *CONTENT[1:]]],
            "contract_name",
            "ts",
            "created_at",
            "part",
        )
        out = rows if out is None else out.unionByName(rows)
    return out.groupBy(*out.columns).agg(F.count(F.lit(1)).alias("copies"))


def compared(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Events and stored rows with their ``change``.

    Events: 'kept' (stored as they are), 'corrected' (stored with other values or without a log index),
    'waiting' (not stored, and the block time is unknown) or 'added'. Stored rows: 'removed' when no event
    backs them, else null. ``old`` is the stored row that a kept or corrected event takes its write time from.
    """
    both = events.withColumn("copies", F.lit(None).cast("long")).unionByName(stored, allowMissingColumns=True)
    rows = both.withColumn("is_event", F.col("copies").isNull()).repartition("address", "tx_hash")
    transaction = ["kind", "address", "tx_hash", *PARTIES]
    alike, log, same = (Window.partitionBy(*transaction, *more) for more in ([], ["log_index"], ["log_index", *CONTENT]))
    no_index = F.col("log_index").isNull()
    old = F.struct("created_at", "part", "ts", "contract_name")

    def first_stored(window, condition=F.lit(True)):
        return F.min(F.when(~F.col("is_event") & condition, old)).over(window)

    found = rows.select(
        "*",
        first_stored(same).alias("equal"),
        F.coalesce(first_stored(log), first_stored(alike, no_index)).alias("other"),
        F.when(no_index, F.max("is_event").over(alike)).otherwise(F.max("is_event").over(log)).alias("backed"),
    )
    change = (
        F.when(~F.col("is_event"), F.when(~F.col("backed"), "removed"))
        .when(F.col("equal").isNotNull(), "kept")
        .when(F.col("other").isNotNull(), "corrected")
        .when(F.col("ts_seconds").isNull(), "waiting")
        .otherwise("added")
    )
    return found.withColumn("change", change).withColumn("old", F.coalesce("equal", "other")).drop("equal", "other", "backed")


def _wrong_parts(rows: DataFrame) -> dict[str, list[str]]:
    """Parts with a row that is not the one stored row of a kept event, per kind."""
    held = rows.where("NOT is_event").groupBy("kind", "part").agg(F.sum("copies").alias("rows"))
    right = rows.where("change = 'kept'").groupBy("kind", F.col("old.part").alias("part")).agg(F.count(F.lit(1)).alias("right"))
    wrong = held.join(right, ["kind", "part"], "left").where("right IS NULL OR right != rows").collect()
    return {kind: [r["part"] for r in wrong if r["kind"] == kind] for kind in EVENT_TABLES}


def repair_event_tables(store: EventStore, inputs: ChainInputs) -> DataFrame:
    """Correct wrong rows, add missing ones and set aside those that no log backs.

    One row per event and per removed row: kind, address, tx_hash, log_index, block_number, change (see
    :func:`compared`). Afterwards the tables hold each kept, corrected and added event once and nothing
    else, so a second run changes nothing. Removed rows are first copied to ``quarantined_events``; a run
    that is stopped right after that copies them again when it is repeated, and never loses one.

    A corrected event whose block time is unknown keeps the time of its stored row.
    """
    outcomes = enrich.log_outcomes(inputs.logs, inputs.blocks, inputs.contracts, inputs.contract_code)
    rows = Staged(compared(distinct_events(outcomes), stored_events(store)), "repairs").frame
    at = F.lit(write_time())
    one_by_one = F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("copies", F.lit(1))))
    removed = rows.where("change = 'removed'").select("*", one_by_one.alias("copy"))
    if not removed.isEmpty():
        store.append("quarantined_events", removed.withColumn("removed_at", at))

    kept = F.col("change") == "kept"
    final = rows.where("change IN ('kept', 'corrected', 'added')").withColumns({
        "outcome": F.lit("record"),
        "created_at": F.coalesce("old.created_at", at),
        "contract_name": F.when(kept, F.col("old.contract_name")).otherwise(F.col("contract_name")),
        "ts_seconds": F.when(kept | F.col("ts_seconds").isNull(), F.unix_seconds("old.ts")).otherwise(F.col("ts_seconds")),
    })
    for kind, parts in _wrong_parts(rows).items():
        due = enrich.records(final.where(~kept | F.col("old.part").isin(parts)), kind, keep=["created_at"])
        if parts or not due.isEmpty():
            store.rewrite(EVENT_TABLES[kind], parts, due)
    events = rows.where("is_event").select(*LOG, "block_number", "change")
    return events.unionByName(removed.select(*LOG, "block_number", "change"))
