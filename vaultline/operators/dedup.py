"""Duplicate keys between a batch of records and the stored event tables.

Two keys are in use. The *default key* leaves out the log index and the amounts:
deposits (vault, tx_hash, sender, owner), withdrawals (vault, tx_hash, sender, receiver, owner),
transfers (token, tx_hash, from_addr, to_addr). It is checked only against stored rows, so two
same-key rows of one batch are both kept, and both dropped once the key is stored. The *log key*
(address, tx_hash, log_index) identifies one log; it also removes repeats inside a batch and is the
one a stream must use, since a micro-batch can split a transaction.

All of these are anti- or semi-joins on keys that include the transaction hash, so no key is hot.
Stored keys are compared as bare lower-case hex.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators.broadcast import MAX_BROADCAST_KEYS, row_bound

#: Default duplicate key of each event kind, in stored column names.
DEFAULT_KEYS: dict[str, list[str]] = {
    "deposit": ["vault", "tx_hash", "sender", "owner"],
    "withdrawal": ["vault", "tx_hash", "sender", "receiver", "owner"],
    "transfer": ["token", "tx_hash", "from_addr", "to_addr"],
}

#: Column that holds the emitting address in each kind's table.
ADDRESS_COLUMN = {"deposit": "vault", "withdrawal": "vault", "transfer": "token"}


def stored_keys(stored: DataFrame, kind: str) -> DataFrame:
    """Default keys of a stored table, as bare lower-case hex, one per stored row.

    Not de-duplicated: as the right side of a semi- or anti-join, repeats change nothing, and a
    ``distinct`` there would shuffle the whole stored table once more.
    """
    cols = DEFAULT_KEYS[kind]
    return stored.select(*[bare_hex(c).alias(c) for c in cols])


def stored_default_keys(stored: dict[str, DataFrame]) -> DataFrame:
    """Rows of the three stored tables with their default keys in one layout.

    Columns: kind, address, tx_hash, party_1, party_2, party_3 (as bare lower-case hex; party_3 only
    for withdrawals), block_number, log_index. One row per stored row: repeats stay repeated.
    """
    out = None
    for kind, cols in DEFAULT_KEYS.items():
        parties = cols[2:] + [None] * (5 - len(cols))
        part = stored[kind].select(
            F.lit(kind).alias("kind"),
            bare_hex(cols[0]).alias("address"),
            bare_hex("tx_hash").alias("tx_hash"),
            *[
                (bare_hex(c) if c else F.lit(None).cast("string")).alias(f"party_{i + 1}")
                for i, c in enumerate(parties)
            ],
            "block_number",
            "log_index",
        )
        out = part if out is None else out.unionByName(part)
    return out


#: Columns of a default key in the one layout of all kinds (party_3 compared as '' when null).
KEY_LAYOUT = ["kind", "address", "tx_hash", "party_1", "party_2", "party_3"]


def _joinable(keys: DataFrame) -> DataFrame:
    return keys.withColumn("_party_3", F.coalesce("party_3", F.lit("")))


_JOIN = ["kind", "address", "tx_hash", "party_1", "party_2", "_party_3"]


def existing_keys_of(batch_keys: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Distinct stored default keys that the batch also has, all kinds at once.

    ``batch_keys`` and ``stored_rows`` are in the one layout (see
    :func:`vaultline.operators.enrich.record_default_keys` and :func:`stored_default_keys`).
    """
    # The join first reduces the stored side to the batch's keys; only those are de-duplicated. An
    # inner join on the distinct batch keys, not a semi-join: the optimizer pushes semi-joins into
    # each branch of the stored tables' union, which would decode the logs once per branch.
    stored = _joinable(stored_rows.select(*KEY_LAYOUT))
    hits = stored.join(_joinable(batch_keys).select(*_JOIN).distinct(), _JOIN, "inner")
    return hits.select(*KEY_LAYOUT).distinct()


def orphans_of(stored_rows: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Stored rows whose default key no batch record has: kind, address, tx_hash, block_number,
    log_index (repeats stay repeated), all kinds at once."""
    # A left join on the distinct batch keys, not an anti-join: the optimizer pushes anti-joins into
    # each branch of the stored tables' union, which would decode the logs once per branch.
    produced = _joinable(batch_keys).select(*_JOIN).distinct().withColumn("_produced", F.lit(True))
    joined = _joinable(stored_rows).join(produced, _JOIN, "left")
    return joined.where(F.col("_produced").isNull()).select(
        "kind", "address", "tx_hash", "block_number", "log_index"
    )


def small_batch(bounded_by: Sequence[DataFrame]) -> bool:
    """Whether frames with at least as many rows as a batch hold at most the broadcast limit."""
    return row_bound(bounded_by) <= MAX_BROADCAST_KEYS


def new_rows(batch: DataFrame, stored: DataFrame, kind: str, broadcast_batch: bool = False) -> DataFrame:
    """Batch rows whose default key is not stored; repeats inside the batch are kept.

    With ``broadcast_batch`` (for a batch proven small, see :func:`small_batch`) the batch's keys are
    broadcast and the stored keys are first cut down to them with a semi-join: the stored table is
    scanned but not shuffled, which is what a gap repair into a large store needs. Otherwise it is
    one shuffled anti-join.
    """
    cols = DEFAULT_KEYS[kind]
    kcols = [f"_k_{c}" for c in cols]
    keyed = batch.select("*", *[bare_hex(c).alias(f"_k_{c}") for c in cols])
    known = stored_keys(stored, kind).select(*[F.col(c).alias(f"_k_{c}") for c in cols])
    if broadcast_batch:
        known = known.join(F.broadcast(keyed.select(*kcols)), kcols, "left_semi")
    return keyed.join(known, kcols, "left_anti").select(*batch.columns)


def log_keys(batch: DataFrame, kind: str) -> DataFrame:
    """kind, address, tx_hash, log_index, block_number of a batch of records of one kind."""
    return batch.select(
        F.lit(kind).alias("kind"),
        F.col(ADDRESS_COLUMN[kind]).alias("address"),
        "tx_hash",
        "log_index",
        "block_number",
    )


def stored_log_keys(stored: DataFrame, kind: str) -> DataFrame:
    """Log keys of a stored table; rows without a log index identify no log and are left out."""
    return stored.where(F.col("log_index").isNotNull()).select(
        F.lit(kind).alias("kind"),
        bare_hex(ADDRESS_COLUMN[kind]).alias("address"),
        bare_hex("tx_hash").alias("tx_hash"),
        "log_index",
    )


def new_by_log_key(batch_keys: DataFrame, stored_keys_: DataFrame) -> DataFrame:
    """Distinct log keys of the batch that are not stored (kind, address, tx_hash, log_index, block)."""
    key = ["kind", "address", "tx_hash", "log_index"]
    distinct = batch_keys.groupBy(*key).agg(F.min("block_number").alias("block_number"))
    return distinct.join(stored_keys_, key, "left_anti")


def stored_amount_conflicts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Pairs of a stored deposit and a batch deposit with the same default key, other amounts."""
    cols = DEFAULT_KEYS["deposit"]
    s = stored.select(
        *[bare_hex(c).alias(c) for c in cols],
        F.lower("assets_hex").alias("stored_assets_hex"),
        F.lower("shares_hex").alias("stored_shares_hex"),
    )
    b = batch.select(
        *cols,
        F.col("assets_hex").alias("batch_assets_hex"),
        F.col("shares_hex").alias("batch_shares_hex"),
    )
    differs = ~F.col("stored_assets_hex").eqNullSafe(F.col("batch_assets_hex")) | ~F.col(
        "stored_shares_hex"
    ).eqNullSafe(F.col("batch_shares_hex"))
    return s.join(b, cols, "inner").where(differs).select(
        *cols,
        "stored_assets_hex",
        "batch_assets_hex",
        "stored_shares_hex",
        "batch_shares_hex",
    )


def duplicate_raw_logs(logs: DataFrame) -> DataFrame:
    """Logs fetched more than once: identity (address, block, log index, tx hash), with copies.

    ``differing`` compares the copies' topics and data without case; it is exact (the least and the
    greatest content are compared), not a hash.
    """
    content = F.concat_ws(
        "|", F.array_join(F.transform("topics", lambda t: F.lower(t)), ","), F.lower("data")
    )
    ident = logs.where(F.col("block_number").isNotNull() & F.col("tx_hash").isNotNull()).select(
        bare_hex("address").alias("address"),
        "block_number",
        "log_index",
        bare_hex("tx_hash").alias("tx_hash"),
        content.alias("content"),
    )
    grouped = ident.groupBy("address", "block_number", "log_index", "tx_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min("content") != F.max("content")).alias("differing"),
    )
    return grouped.where(F.col("copies") > 1)
