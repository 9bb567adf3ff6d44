"""Scanning, classifying and decoding raw logs.

All of this is narrow: each log is looked at on its own, with built-in expressions, so a scan of any
size streams through whole-stage generated code with no shuffle. A log is labelled by its first topic;
a labelled log is *well formed* when its topics and data have the layout its event needs:

=============  ======================  ===============================================
kind           topics                  data
=============  ======================  ===============================================
deposit        >= 3, 0x + 64 hex each  0x + at least 128 hex digits (two words)
withdrawal     >= 4, 0x + 64 hex each  0x + at least 128 hex digits (two words)
transfer       >= 3, 0x + 64 hex each  0x + exactly 64 hex digits (one word)
=============  ======================  ===============================================

Data past the words an event needs is ignored. Logs with no topic or an unknown signature get no
kind and are skipped everywhere, never counted as failures.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import (
    ADDRESS_WIDTH,
    HASH_WIDTH,
    bare_hex,
    data_word,
    hex_bad,
    normalize_hex,
    topic_address,
)
from vaultline.functions.signatures import DEPOSIT_TOPIC, TRANSFER_TOPIC, WITHDRAW_TOPIC
from vaultline.functions.uint256 import word_is_wide, word_to_decimal, word_to_text

KINDS = ("deposit", "withdrawal", "transfer")

_TOPIC = r"^0[xX][0-9a-fA-F]{64}$"
_TWO_WORDS = r"^0[xX][0-9a-fA-F]{128,}$"
_ONE_WORD = r"^0[xX][0-9a-fA-F]{64}$"

RAW_COLUMNS = ["address", "block_number", "log_index", "tx_hash", "topics", "data", "fetched_at"]


def _addresses_frame(addresses: Iterable[str] | DataFrame) -> DataFrame | list[str]:
    if isinstance(addresses, DataFrame):
        return addresses.select(bare_hex(addresses.columns[0]).alias("_scan_address")).distinct()
    return sorted({a.lower().removeprefix("0x") for a in addresses})


def scan_logs(
    logs: DataFrame,
    addresses: Iterable[str] | DataFrame,
    from_block: int | Column,
    to_block: int | Column,
) -> DataFrame:
    """Raw logs of the given addresses whose block lies in ``[from_block, to_block]``.

    Addresses compare without case or ``0x`` on both sides. Rows keep their raw values; repeated
    rows stay repeated. The block range is a plain column predicate, so it is pushed to the Parquet
    scan. ``addresses`` may be a list (an ``IN`` set) or a one-column DataFrame (a semi-join).
    """
    in_range = F.col("block_number").between(from_block, to_block)
    wanted = _addresses_frame(addresses)
    if isinstance(wanted, list):
        return logs.where(in_range & bare_hex("address").isin(wanted)).select(*RAW_COLUMNS)
    from vaultline.operators.broadcast import checked_broadcast

    keyed = logs.where(in_range).withColumn("_scan_address", bare_hex("address"))
    return keyed.join(checked_broadcast(wanted), "_scan_address", "left_semi").select(*RAW_COLUMNS)


def scan_logs_by_event(
    logs: DataFrame,
    addresses: Iterable[str] | DataFrame,
    from_block: int | Column,
    to_block: int | Column,
    signature: str,
) -> DataFrame:
    """:func:`scan_logs` limited to logs whose first topic is ``signature`` (compared without case)."""
    scanned = scan_logs(logs, addresses, from_block, to_block)
    return scanned.where(F.lower(F.get("topics", 0)) == F.lit(signature.lower()))


def normalize_logs(logs: DataFrame) -> DataFrame:
    """Address and transaction hash of every log as bare lower-case hex, with bad values flagged.

    A value longer than its width (40 or 64 digits) or holding a non-hex character becomes null and
    sets its ``*_bad`` flag; nothing is ever cut short.
    """
    return logs.select(
        normalize_hex("address", ADDRESS_WIDTH).alias("address"),
        normalize_hex("tx_hash", HASH_WIDTH).alias("tx_hash"),
        hex_bad("address", ADDRESS_WIDTH).alias("address_bad"),
        hex_bad("tx_hash", HASH_WIDTH).alias("tx_hash_bad"),
        "block_number",
        "log_index",
    )


def event_kind() -> Column:
    """'deposit', 'withdrawal' or 'transfer' from the first topic; null for anything else."""
    t0 = F.lower(F.get("topics", 0))
    return (
        F.when(t0 == DEPOSIT_TOPIC, "deposit")
        .when(t0 == WITHDRAW_TOPIC, "withdrawal")
        .when(t0 == TRANSFER_TOPIC, "transfer")
    )


def classify_logs(logs: DataFrame) -> DataFrame:
    """Every raw log with its event kind (null when it is not one of the three)."""
    return logs.select(
        bare_hex("address").alias("address"),
        "block_number",
        "log_index",
        "tx_hash",
        event_kind().alias("kind"),
    )


def _topics_ok(n: int) -> Column:
    first = F.slice("topics", 1, n)
    return (F.coalesce(F.size("topics"), F.lit(0)) >= n) & F.coalesce(
        F.forall(first, lambda t: t.rlike(_TOPIC)), F.lit(False)
    )


def well_formed(kind: Column | None = None) -> Column:
    """Whether a raw log has the topic and data layout of its kind (false when it has no kind)."""
    kind = event_kind() if kind is None else kind
    two = F.coalesce(F.col("data").rlike(_TWO_WORDS), F.lit(False))
    one = F.coalesce(F.col("data").rlike(_ONE_WORD), F.lit(False))
    return (
        F.when(kind == "deposit", _topics_ok(3) & two)
        .when(kind == "withdrawal", _topics_ok(4) & two)
        .when(kind == "transfer", _topics_ok(3) & one)
        .otherwise(F.lit(False))
    )


def parse_logs(logs: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Logs of the three kinds, decoded into one wide frame.

    Columns: kind, address, block_number, log_index, tx_hash (normalized, null when bad), tx_hash_raw,
    well_formed, party_1..party_3 (caller/owner, caller/receiver/owner, from/to), amount_1_hex,
    amount_2_hex, and the columns ``keep`` of the logs. Logs of no kind are dropped here.
    """
    kind = F.col("kind")
    is_withdrawal = kind == "withdrawal"
    return (
        logs.select(event_kind().alias("kind"), *RAW_COLUMNS, *keep)
        .where(kind.isNotNull())
        .select(
            "kind",
            bare_hex("address").alias("address"),
            "block_number",
            "log_index",
            normalize_hex("tx_hash", HASH_WIDTH).alias("tx_hash"),
            F.col("tx_hash").alias("tx_hash_raw"),
            well_formed(kind).alias("well_formed"),
            topic_address("topics", 1).alias("party_1"),
            topic_address("topics", 2).alias("party_2"),
            F.when(is_withdrawal, topic_address("topics", 3)).alias("party_3"),
            data_word("data", 0).alias("amount_1_hex"),
            F.when(kind != "transfer", data_word("data", 1)).alias("amount_2_hex"),
            *keep,
        )
    )


def decoded_events(logs: DataFrame) -> DataFrame:
    """Well-formed logs of the three kinds (the rows of the three decode operators together)."""
    return parse_logs(logs).where("well_formed")


def decode_deposits(logs: DataFrame) -> DataFrame:
    """Deposit(caller, owner, assets, shares) logs with exact amounts; malformed logs are absent."""
    d = decoded_events(logs).where(F.col("kind") == "deposit")
    return d.select(
        F.col("address").alias("vault"),
        F.col("party_1").alias("sender"),
        F.col("party_2").alias("owner"),
        word_to_decimal("amount_1_hex").alias("assets"),
        F.col("amount_1_hex").alias("assets_hex"),
        word_to_decimal("amount_2_hex").alias("shares"),
        F.col("amount_2_hex").alias("shares_hex"),
        "block_number",
        "log_index",
        "tx_hash",
    )


def decode_withdrawals(logs: DataFrame) -> DataFrame:
    """Withdraw(caller, receiver, owner, assets, shares) logs with exact amounts."""
    d = decoded_events(logs).where(F.col("kind") == "withdrawal")
    return d.select(
        F.col("address").alias("vault"),
        F.col("party_1").alias("sender"),
        F.col("party_2").alias("receiver"),
        F.col("party_3").alias("owner"),
        word_to_decimal("amount_1_hex").alias("assets"),
        F.col("amount_1_hex").alias("assets_hex"),
        word_to_decimal("amount_2_hex").alias("shares"),
        F.col("amount_2_hex").alias("shares_hex"),
        "block_number",
        "log_index",
        "tx_hash",
    )


def decode_transfers(logs: DataFrame) -> DataFrame:
    """Transfer(from, to, value) logs of any emitter; mints and burns (zero address) included."""
    d = decoded_events(logs).where(F.col("kind") == "transfer")
    return d.select(
        F.col("address").alias("token"),
        F.col("party_1").alias("from_addr"),
        F.col("party_2").alias("to_addr"),
        word_to_decimal("amount_1_hex").alias("value"),
        F.col("amount_1_hex").alias("value_hex"),
        "block_number",
        "log_index",
        "tx_hash",
    )


def is_valid() -> Column:
    """A decoded event is valid when it has a block number (0 included) and a good transaction hash."""
    return F.col("block_number").isNotNull() & F.col("tx_hash").isNotNull()


def validate_events(logs: DataFrame) -> DataFrame:
    """Decoded events that carry a block number and a valid transaction hash."""
    return (
        decoded_events(logs)
        .where(is_valid())
        .select("kind", "address", "block_number", "log_index", "tx_hash")
    )


def uint256_amounts(logs: DataFrame) -> DataFrame:
    """Every amount word of the decoded events: exact text, decimal and overflow flag.

    Deposits and withdrawals give two rows (assets, shares), transfers one (value).
    """
    d = decoded_events(logs)
    amounts = F.when(
        F.col("kind") == "transfer",
        F.array(F.struct(F.lit("value").alias("field"), F.col("amount_1_hex").alias("hex"))),
    ).otherwise(
        F.array(
            F.struct(F.lit("assets").alias("field"), F.col("amount_1_hex").alias("hex")),
            F.struct(F.lit("shares").alias("field"), F.col("amount_2_hex").alias("hex")),
        )
    )
    words = d.select("tx_hash", "log_index", F.inline(amounts))
    return words.select(
        "tx_hash",
        "log_index",
        "field",
        F.col("hex").alias("amount_hex"),
        word_to_text("hex").alias("amount_text"),
        word_to_decimal("hex").alias("amount"),
        word_is_wide("hex").alias("wide"),
    )
