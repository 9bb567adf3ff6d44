"""Block times, contract names, finished records and rejects.

The decoded logs meet two lookups. Block times come from ``blocks``, one row per block, which grows
with the chain, so it is joined on ``block_number`` with no broadcast hint: Spark's adaptive execution
broadcasts it when it turns out small and otherwise shuffles both sides by block, a key that is never
hot (a block holds a bounded number of logs). Names and the set of vaults form a *vault directory*
with one row per contract; it is broadcast behind a row-count check, which also keeps the join off
the address key, where one vault may own a third of all rows.

:func:`log_outcomes` gives every labelled log exactly one outcome, and the records, rejects and
counts below are all filters or aggregates of that one frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.hexcodec import bare_hex
from vaultline.functions.signatures import UNKNOWN_CONTRACT, ZERO_ADDRESS
from vaultline.functions.uint256 import word_to_decimal
from vaultline.operators.broadcast import checked_broadcast
from vaultline.operators.decode import (
    event_kind,
    is_valid,
    parse_logs,
    validate_events,
    well_formed,
)


def block_times(blocks: DataFrame) -> DataFrame:
    """One row per block: block_number, ts_seconds. Repeated rows of a block count once."""
    return blocks.groupBy("block_number").agg(F.max("timestamp").alias("ts_seconds"))


def utc_ts(seconds: Column | str) -> Column:
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)


def utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / 86400).cast("int"))


def utc_yyyymm(seconds: Column | str) -> Column:
    d = utc_date(seconds)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def vault_addresses(contract_code: DataFrame) -> DataFrame:
    """Distinct addresses of the code history (the vaults), bare lower-case hex."""
    return contract_code.select(bare_hex("address").alias("address")).distinct()


def contract_names(contracts: DataFrame) -> DataFrame:
    """One row per contract address (bare hex) with its looked-up name, as stored."""
    return contracts.groupBy(bare_hex("address").alias("address")).agg(
        F.max("name").alias("name")
    )


def vault_directory(contracts: DataFrame, contract_code: DataFrame | None = None) -> DataFrame:
    """address, contract_name, is_vault: one row per contract named or holding code.

    ``contract_name`` falls back to 'Unknown Contract' when there is no name; ``is_vault`` is true
    for addresses of the code history (all addresses when no code history is given).
    """
    names = contract_names(contracts)
    if contract_code is None:
        merged = names.withColumn("is_vault", F.lit(True))
    else:
        code = vault_addresses(contract_code).withColumn("in_code", F.lit(True))
        merged = names.join(code, "address", "full").select(
            "address", "name", F.coalesce("in_code", F.lit(False)).alias("is_vault")
        )
    return merged.select(
        "address",
        F.coalesce("name", F.lit(UNKNOWN_CONTRACT)).alias("contract_name"),
        "is_vault",
    )


def with_block_time(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Adds ``ts`` (UTC) and ``has_time``; events whose block has no time keep a null ``ts``."""
    joined = events.join(block_times(blocks), "block_number", "left")
    return joined.select(
        *events.columns,
        utc_ts("ts_seconds").alias("ts"),
        F.col("ts_seconds").isNotNull().alias("has_time"),
    )


def with_contract_name(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Adds ``contract_name`` by the event's address; never drops a row."""
    names = checked_broadcast(contract_names(contracts), bounded_by=[contracts])
    joined = events.join(names, "address", "left")
    return joined.select(
        *events.columns, F.coalesce("name", F.lit(UNKNOWN_CONTRACT)).alias("contract_name")
    )


def _time_key() -> Column:
    """The block number; logs without one get many keys that no block has, so they don't share a task."""
    return F.coalesce("block_number", -1 - F.pmod(F.xxhash64("tx_hash_raw", "log_index"), F.lit(10_000)))


def log_outcomes(
    logs: DataFrame,
    blocks: DataFrame,
    contracts: DataFrame,
    contract_code: DataFrame | None = None,
    records_only: bool = False,
) -> DataFrame:
    """Every log of a known kind with its outcome (see :func:`outcomes_of`)."""
    return outcomes_of(parse_logs(logs), blocks, contracts, contract_code, records_only)


def outcomes_of(
    parsed: DataFrame,
    blocks: DataFrame,
    contracts: DataFrame,
    contract_code: DataFrame | None = None,
    records_only: bool = False,
) -> DataFrame:
    """Parsed logs with their outcome.

    ``outcome`` is 'record', or the first reason it is not one: 'malformed' (layout), then
    'invalid_structure' (no block number or bad hash), then 'missing_timestamp' (block time unknown),
    then 'not_a_vault' (a transfer of a contract outside the code history, so not of vault shares).
    Adds ts_seconds, contract_name and is_vault; further columns
    of ``parsed`` stay. With ``records_only``, logs that cannot become records are dropped before they
    are joined with the block times.
    """
    sources = [contracts] if contract_code is None else [contracts, contract_code]
    directory = checked_broadcast(vault_directory(contracts, contract_code), bounded_by=sources)
    named = parsed.join(directory, "address", "left")
    kept = (F.col("kind") != "transfer") | F.coalesce("is_vault", F.lit(contract_code is None))
    times = block_times(blocks)
    if records_only:
        timed = named.where(F.col("well_formed") & is_valid() & kept).join(times, "block_number")
    else:
        times = times.withColumnRenamed("block_number", "_block")
        timed = named.join(times, _time_key() == F.col("_block"), "left")
    outcome = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~is_valid(), "invalid_structure")
        .when(F.col("ts_seconds").isNull(), "missing_timestamp")
        .when(kept, "record")
        .otherwise("not_a_vault")
    )
    return timed.select(
        *[c for c in parsed.columns if c != "well_formed"],
        "ts_seconds",
        F.coalesce("contract_name", F.lit(UNKNOWN_CONTRACT)).alias("contract_name"),
        F.coalesce("is_vault", F.lit(False)).alias("is_vault"),
        outcome.alias("outcome"),
    )


def records(outcomes: DataFrame, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """Finished rows of one kind, with the stored tables' columns (without ``created_at``) and ``keep``."""
    r = outcomes.where((F.col("outcome") == "record") & (F.col("kind") == kind))
    ts = utc_ts("ts_seconds").alias("ts")
    yyyymm = utc_yyyymm("ts_seconds").alias("yyyymm")
    tail = ["block_number", "log_index", "tx_hash", ts, yyyymm, *keep]
    if kind == "transfer":
        return r.select(
            F.col("address").alias("token"),
            "contract_name",
            F.col("party_1").alias("from_addr"),
            F.col("party_2").alias("to_addr"),
            word_to_decimal("amount_1_hex").alias("value"),
            F.col("amount_1_hex").alias("value_hex"),
            *tail,
        )
    parties = (
        [F.col("party_1").alias("sender"), F.col("party_2").alias("owner")]
        if kind == "deposit"
        else [
            F.col("party_1").alias("sender"),
            F.col("party_2").alias("receiver"),
            F.col("party_3").alias("owner"),
        ]
    )
    return r.select(
        F.col("address").alias("vault"),
        "contract_name",
        *parties,
        word_to_decimal("amount_1_hex").alias("assets"),
        F.col("amount_1_hex").alias("assets_hex"),
        word_to_decimal("amount_2_hex").alias("shares"),
        F.col("amount_2_hex").alias("shares_hex"),
        *tail,
    )


def record_keys(outcomes: DataFrame) -> DataFrame:
    """kind, address, tx_hash, log_index, block_number of the records of every kind, in one pass."""
    return outcomes.where(F.col("outcome") == "record").select(
        "kind", "address", "tx_hash", "log_index", "block_number"
    )


def record_default_keys(outcomes: DataFrame) -> DataFrame:
    """Default duplicate keys of the records of every kind, in one pass.

    Columns: kind, address, tx_hash, party_1, party_2, party_3: the parties of the kind's key in
    order (sender, owner; sender, receiver, owner; from, to), party_3 null unless a withdrawal.
    """
    return outcomes.where(F.col("outcome") == "record").select(
        "kind",
        "address",
        "tx_hash",
        "party_1",
        "party_2",
        F.when(F.col("kind") == "withdrawal", F.col("party_3")).alias("party_3"),
    )


def vault_flows(outcomes: DataFrame) -> DataFrame:
    """Deposit and withdrawal records in one pass, as flows of a vault.

    Columns: vault, dir (1 for a deposit, -1 for a withdrawal), owner, assets, shares, block_number,
    log_index, tx_hash, ts, yyyymm. One filter over the outcomes instead of a union of two record
    frames, so the logs are scanned and joined with block times once.
    """
    r = outcomes.where((F.col("outcome") == "record") & F.col("kind").isin("deposit", "withdrawal"))
    deposit = F.col("kind") == "deposit"
    return r.select(
        F.col("address").alias("vault"),
        F.when(deposit, 1).otherwise(-1).alias("dir"),
        F.when(deposit, F.col("party_2")).otherwise(F.col("party_3")).alias("owner"),
        word_to_decimal("amount_1_hex").alias("assets"),
        word_to_decimal("amount_2_hex").alias("shares"),
        "block_number",
        "log_index",
        "tx_hash",
        utc_ts("ts_seconds").alias("ts"),
        utc_yyyymm("ts_seconds").alias("yyyymm"),
    )


def vault_moves(outcomes: DataFrame) -> DataFrame:
    """Records of every kind in one pass, by who gives and who takes.

    Columns: vault, kind, giver (a withdrawal's owner, a transfer's sender), taker (a deposit's owner, a
    transfer's receiver), assets (null for transfers), shares, block_number, log_index, tx_hash.
    """
    kind, transfer = F.col("kind"), F.col("kind") == "transfer"
    return outcomes.where(F.col("outcome") == "record").select(
        F.col("address").alias("vault"),
        "kind",
        F.when(transfer, F.col("party_1")).when(kind == "withdrawal", F.col("party_3")).alias("giver"),
        F.when(kind != "withdrawal", F.col("party_2")).alias("taker"),
        word_to_decimal(F.when(~transfer, F.col("amount_1_hex"))).alias("assets"),
        word_to_decimal(F.when(transfer, F.col("amount_1_hex")).otherwise(F.col("amount_2_hex"))).alias("shares"),
        "block_number",
        "log_index",
        "tx_hash",
    )


def deposits_and_mints(outcomes: DataFrame) -> DataFrame:
    """Deposit records and mint records (transfers from the zero address) in one pass.

    Columns: vault, tx_hash, log_index, owner (the deposit's owner or the mint's receiver),
    shares_hex (deposits), mint_hex (mints), is_deposit.
    """
    deposit = F.col("kind") == "deposit"
    mint = (F.col("kind") == "transfer") & (F.col("party_1") == ZERO_ADDRESS)
    r = outcomes.where((F.col("outcome") == "record") & (deposit | mint))
    return r.select(
        F.col("address").alias("vault"),
        "tx_hash",
        "log_index",
        F.col("party_2").alias("owner"),
        F.when(deposit, F.col("amount_2_hex")).alias("shares_hex"),
        F.when(~deposit, F.col("amount_1_hex")).alias("mint_hex"),
        deposit.alias("is_deposit"),
    )


def share_moves(outcomes: DataFrame) -> DataFrame:
    """Records that change a vault's share supply, in one pass.

    Deposits and withdrawals (their ``shares``) and share transfers from or to the zero address
    (mints and burns, their ``value``). Columns: vault, kind, tx_hash, log_index, ts, shares,
    is_mint, is_burn (both false for deposits and withdrawals).
    """
    transfer = F.col("kind") == "transfer"
    is_mint = transfer & (F.col("party_1") == ZERO_ADDRESS)
    is_burn = transfer & (F.col("party_2") == ZERO_ADDRESS)
    r = outcomes.where(
        (F.col("outcome") == "record") & (F.col("kind").isin("deposit", "withdrawal") | is_mint | is_burn)
    )
    return r.select(
        F.col("address").alias("vault"),
        "kind",
        "tx_hash",
        "log_index",
        utc_ts("ts_seconds").alias("ts"),
        word_to_decimal(F.when(transfer, F.col("amount_1_hex")).otherwise(F.col("amount_2_hex"))).alias(
            "shares"
        ),
        is_mint.alias("is_mint"),
        is_burn.alias("is_burn"),
    )


def deposit_records(logs, blocks, contracts, contract_code=None) -> DataFrame:
    """Decoded, valid deposits with block time and contract name, ready to store."""
    return records(log_outcomes(logs, blocks, contracts, contract_code, records_only=True), "deposit")


def withdrawal_records(logs, blocks, contracts, contract_code=None) -> DataFrame:
    """Decoded, valid withdrawals with block time and contract name, ready to store."""
    return records(log_outcomes(logs, blocks, contracts, contract_code, records_only=True), "withdrawal")


def transfer_records(logs, blocks, contracts, contract_code) -> DataFrame:
    """Decoded, valid share transfers emitted by vaults, with block time and contract name."""
    return records(log_outcomes(logs, blocks, contracts, contract_code, records_only=True), "transfer")


def rejected_logs(logs, blocks, contracts=None, contract_code=None) -> DataFrame:
    """Every labelled log that did not become a record, with its first reason.

    ``counts_as_failed`` is false for malformed logs and for transfers of other contracts (a retry cannot
    help) and true otherwise; missing-timestamp rejects are the ones a later run can retry once the block
    time is known.
    """
    if contracts is None:
        contracts = logs.sparkSession.createDataFrame([], "address string, name string")
    o = log_outcomes(logs, blocks, contracts, contract_code)
    return o.where("outcome != 'record'").select(
        "address",
        "kind",
        "block_number",
        "log_index",
        F.col("tx_hash_raw").alias("tx_hash"),
        F.col("outcome").alias("reason"),
        (~F.col("outcome").isin("malformed", "not_a_vault")).alias("counts_as_failed"),
    )


def event_kind_counts(logs: DataFrame) -> DataFrame:
    """Per emitting address: raw logs, and decoded deposits, withdrawals and transfers."""
    labelled = logs.select(
        bare_hex("address").alias("address"),
        F.when(well_formed(), event_kind()).alias("kind"),
    )
    return labelled.groupBy("address").agg(
        F.count(F.lit(1)).alias("logs"),
        F.count_if(F.col("kind") == "deposit").alias("deposits"),
        F.count_if(F.col("kind") == "withdrawal").alias("withdrawals"),
        F.count_if(F.col("kind") == "transfer").alias("transfers"),
    )


def blocks_to_fetch(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct blocks of valid events with no known time, so each is fetched once."""
    wanted = validate_events(logs).select("block_number").distinct()
    return wanted.join(blocks.select("block_number"), "block_number", "left_anti")


def validated_with_time(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Validated events with ``ts`` and ``has_time``."""
    return with_block_time(validate_events(logs), blocks)


def validated_with_name(logs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Validated events with their contract name."""
    return with_contract_name(validate_events(logs), contracts)
