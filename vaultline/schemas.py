"""Explicit Spark schemas of the input and stored tables.

Inputs are read with these schemas so that nothing is inferred. Hex text in raw inputs carries a
``0x`` prefix in any case; stored tables hold bare lower-case hex (40 digits for addresses, 64 for
hashes and amounts). Amounts are kept twice: exact as 64-digit hex, and as ``decimal(38,0)`` that is
null when the value has more than 38 digits.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _TS = T.StringType(), T.LongType(), T.TimestampType()
_AMOUNT = T.DecimalType(38, 0)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_LOGS = _struct(
    ("address", _S),
    ("block_number", _L),
    ("log_index", _L),
    ("tx_hash", _S),
    ("topics", T.ArrayType(_S, True)),
    ("data", _S),
    ("fetched_at", _TS),
)

BLOCKS = _struct(("block_number", _L), ("timestamp", _L))

CONTRACTS = _struct(("address", _S), ("name", _S))

CONTRACT_CODE = _struct(("address", _S), ("block_number", _L), ("code", _S))

COVERAGE = _struct(
    ("address", _S),
    ("start_block", _L),
    ("end_block", _L),
    ("status", _S),
    ("events_processed", _L),
    ("events_failed", _L),
    ("created_at", _TS),
    ("updated_at", _TS),
)

LEGACY_COVERAGE = _struct(
    ("address", _S),
    ("start_block", _L),
    ("end_block", _L),
    ("created_at", _TS),
    ("updated_at", _TS),
)

CHECKPOINTS = _struct(
    ("address", _S),
    ("checkpoint_type", _S),
    ("last_processed_block", _L),
    ("last_processed_tx_hash", _S),
    ("processing_state", _S),
    ("created_at", _TS),
    ("updated_at", _TS),
)

DEPOSITS = _struct(
    ("vault", _S),
    ("contract_name", _S),
    ("sender", _S),
    ("owner", _S),
    ("assets", _AMOUNT),
    ("assets_hex", _S),
    ("shares", _AMOUNT),
    ("shares_hex", _S),
    ("block_number", _L),
    ("log_index", _L),
    ("tx_hash", _S),
    ("ts", _TS),
    ("created_at", _TS),
    ("yyyymm", T.IntegerType()),
)

WITHDRAWALS = _struct(
    ("vault", _S),
    ("contract_name", _S),
    ("sender", _S),
    ("receiver", _S),
    ("owner", _S),
    ("assets", _AMOUNT),
    ("assets_hex", _S),
    ("shares", _AMOUNT),
    ("shares_hex", _S),
    ("block_number", _L),
    ("log_index", _L),
    ("tx_hash", _S),
    ("ts", _TS),
    ("created_at", _TS),
    ("yyyymm", T.IntegerType()),
)

TRANSFERS = _struct(
    ("token", _S),
    ("contract_name", _S),
    ("from_addr", _S),
    ("to_addr", _S),
    ("value", _AMOUNT),
    ("value_hex", _S),
    ("block_number", _L),
    ("log_index", _L),
    ("tx_hash", _S),
    ("ts", _TS),
    ("created_at", _TS),
    ("yyyymm", T.IntegerType()),
)

NODE_REQUESTS = _struct(
    ("request_id", _L),
    ("address", _S),
    ("from_block", _L),
    ("to_block", _L),
    ("error", _S),
    ("answered_at", _TS),
)

NODE_LOGS = _struct(
    ("request_id", _L),
    ("address", _S),
    ("block_number", _L),
    ("block_hash", _S),
    ("log_index", _L),
    ("tx_hash", _S),
    ("topics", T.ArrayType(_S)),
    ("data", _S),
    ("removed", T.BooleanType()),
)

#: Answers of a node about one log, decoded.
FOLLOWED_LOGS = _struct(
    ("kind", _S),
    ("address", _S),
    ("tx_hash", _S),
    ("log_index", _L),
    ("block_hash", _S),
    ("block_number", _L),
    ("request_id", _L),
    ("removed", T.BooleanType()),
    *[(c, _S) for c in ("party_1", "party_2", "party_3", "amount_1_hex", "amount_2_hex")],
)

#: What a node answered to lookups; a null value means that it knows no answer.
NODE_ANSWERS = _struct(("lookup", _S), ("address", _S), ("block_number", _L), ("value", _S))

#: Log keys of events that wait for a block time.
WAITING_EVENTS = _struct(("kind", _S), ("address", _S), ("tx_hash", _S), ("log_index", _L))

QUARANTINED_EVENTS = _struct(
    *[(c, _S) for c in ("kind", "address", "contract_name", "party_1", "party_2", "party_3", "amount_1_hex", "amount_2_hex")],
    ("block_number", _L),
    ("log_index", _L),
    ("tx_hash", _S),
    ("ts", _TS),
    ("created_at", _TS),
    ("removed_at", _TS),
)

#: Every table the library reads or keeps, by its name in a table folder.
TABLES: dict[str, T.StructType] = {
    "raw_logs": RAW_LOGS,
    "blocks": BLOCKS,
    "contracts": CONTRACTS,
    "contract_code": CONTRACT_CODE,
    "indexer_coverage": COVERAGE,
    "legacy_coverage": LEGACY_COVERAGE,
    "indexer_checkpoints": CHECKPOINTS,
    "erc4626_deposits": DEPOSITS,
    "erc4626_withdrawals": WITHDRAWALS,
    "share_transfers": TRANSFERS,
    "pending_logs": RAW_LOGS,
    "node_answers": NODE_ANSWERS,
    "followed_logs": FOLLOWED_LOGS,
    "waiting_events": WAITING_EVENTS,
    "quarantined_events": QUARANTINED_EVENTS,
    "node_requests": NODE_REQUESTS,
    "node_logs": NODE_LOGS,
}

#: Stored event table of each event kind.
EVENT_TABLES: dict[str, str] = {
    "deposit": "erc4626_deposits",
    "withdrawal": "erc4626_withdrawals",
    "transfer": "share_transfers",
}
