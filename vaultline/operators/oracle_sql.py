"""Reference SQL of the queries, for DuckDB over the same tables registered as views.

Each constant states, independently of the Spark code, what one query returns. The tests run both
and compare. The views have the tables' names: raw_logs, blocks, contracts, contract_code,
indexer_coverage, legacy_coverage, indexer_checkpoints, erc4626_deposits, erc4626_withdrawals,
share_transfers. Timestamps come out as UTC without a zone.

Shared pieces are common table expressions written once and put in front of each statement.
"""

from __future__ import annotations

from vaultline.functions.signatures import DEPOSIT_TOPIC, TRANSFER_TOPIC, WITHDRAW_TOPIC


def _bare(col: str) -> str:
    return f"lower(regexp_replace({col}, '^0[xX]', ''))"


def _dec(word: str) -> str:
    """decimal(38,0) of a 64-digit lower-case hex word, null above 10**38 - 1."""
    return (
        f"CAST(CASE WHEN substr({word}, 1, 32) = '{'0' * 32}' "
        f"AND substr({word}, 33, 32) <= '4b3b4ca85a86c47a098a223fffffffff' "
        f"THEN CAST(CAST('0x' || substr({word}, 33, 16) AS UBIGINT) AS HUGEINT) "
        f"* CAST('18446744073709551616' AS HUGEINT) "
        f"+ CAST('0x' || substr({word}, 49, 16) AS UBIGINT) END AS DECIMAL(38,0))"
    )


def _ts(seconds: str) -> str:
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def _utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


_TOPIC_RE = "0[xX][0-9a-fA-F]{64}"


def _topics_ok(n: int) -> str:
    return (
        f"(coalesce(len(topics), 0) >= {n} AND coalesce(list_bool_and(list_transform("
        f"topics[1:{n}], lambda t: regexp_full_match(t, '{_TOPIC_RE}'))), false))"
    )


_TX_STRIPPED = "regexp_replace(tx_hash, '^0[xX]', '')"

PARSED = f"""
parsed AS (
    SELECT
        kind,
        {_bare('address')} AS address,
        block_number,
        log_index,
        CASE WHEN tx_hash IS NULL THEN NULL
             WHEN length({_TX_STRIPPED}) > 64
                  OR NOT regexp_full_match({_TX_STRIPPED}, '[0-9a-fA-F]*') THEN NULL
             ELSE lpad(lower({_TX_STRIPPED}), 64, '0') END AS tx_hash,
        tx_hash AS tx_hash_raw,
        CASE kind
            WHEN 'deposit' THEN {_topics_ok(3)}
                AND coalesce(regexp_full_match(data, '0[xX][0-9a-fA-F]{{128,}}'), false)
            WHEN 'withdrawal' THEN {_topics_ok(4)}
                AND coalesce(regexp_full_match(data, '0[xX][0-9a-fA-F]{{128,}}'), false)
            ELSE {_topics_ok(3)} AND coalesce(regexp_full_match(data, '0[xX][0-9a-fA-F]{{64}}'), false)
        END AS well_formed,
        lower(substr(topics[2], 27, 40)) AS party_1,
        lower(substr(topics[3], 27, 40)) AS party_2,
        CASE WHEN kind = 'withdrawal' THEN lower(substr(topics[4], 27, 40)) END AS party_3,
        lower(substr(data, 3, 64)) AS w1,
        CASE WHEN kind <> 'transfer' THEN lower(substr(data, 67, 64)) END AS w2
    FROM (
        SELECT *,
            CASE lower(topics[1])
                WHEN '{DEPOSIT_TOPIC}' THEN 'deposit'
                WHEN '{WITHDRAW_TOPIC}' THEN 'withdrawal'
                WHEN '{TRANSFER_TOPIC}' THEN 'transfer'
            END AS kind
        FROM raw_logs
    ) WHERE kind IS NOT NULL
)"""

DECODED = PARSED + """,
decoded AS (SELECT * FROM parsed WHERE well_formed)"""

LOOKUPS = f"""
bt AS (SELECT block_number, max(timestamp) AS ts_seconds FROM blocks GROUP BY block_number),
names AS (SELECT {_bare('address')} AS address, max(name) AS name FROM contracts GROUP BY 1),
vaults AS (SELECT DISTINCT {_bare('address')} AS address FROM contract_code)"""

OUTCOMES = PARSED + "," + LOOKUPS + """,
outcomes AS (
    SELECT p.*, bt.ts_seconds,
        coalesce(n.name, 'Unknown Contract') AS contract_name,
        v.address IS NOT NULL AS is_vault,
        CASE WHEN NOT p.well_formed THEN 'malformed'
             WHEN p.block_number IS NULL OR p.tx_hash IS NULL THEN 'invalid_structure'
             WHEN bt.ts_seconds IS NULL THEN 'missing_timestamp'
             WHEN p.kind <> 'transfer' OR v.address IS NOT NULL THEN 'record'
             ELSE 'not_a_vault'
        END AS outcome
    FROM parsed p
    LEFT JOIN bt ON bt.block_number = p.block_number
    LEFT JOIN names n ON n.address = p.address
    LEFT JOIN vaults v ON v.address = p.address
)"""

_YYYYMM = f"CAST(year({_ts('ts_seconds')}) * 100 + month({_ts('ts_seconds')}) AS INTEGER)"

RECORDS = OUTCOMES + f""",
deposit_records AS (
    SELECT address AS vault, contract_name, party_1 AS sender, party_2 AS owner,
        {_dec('w1')} AS assets, w1 AS assets_hex, {_dec('w2')} AS shares, w2 AS shares_hex,
        block_number, log_index, tx_hash, {_ts('ts_seconds')} AS ts, {_YYYYMM} AS yyyymm
    FROM outcomes WHERE outcome = 'record' AND kind = 'deposit'
),
withdrawal_records AS (
    SELECT address AS vault, contract_name, party_1 AS sender, party_2 AS receiver, party_3 AS owner,
        {_dec('w1')} AS assets, w1 AS assets_hex, {_dec('w2')} AS shares, w2 AS shares_hex,
        block_number, log_index, tx_hash, {_ts('ts_seconds')} AS ts, {_YYYYMM} AS yyyymm
    FROM outcomes WHERE outcome = 'record' AND kind = 'withdrawal'
),
transfer_records AS (
    SELECT address AS token, contract_name, party_1 AS from_addr, party_2 AS to_addr,
        {_dec('w1')} AS value, w1 AS value_hex,
        block_number, log_index, tx_hash, {_ts('ts_seconds')} AS ts, {_YYYYMM} AS yyyymm
    FROM outcomes WHERE outcome = 'record' AND kind = 'transfer'
)"""

HEAD = """
head AS (SELECT max(block_number) AS head_block, arg_max(timestamp, block_number) AS head_ts FROM blocks)"""

DEPLOYMENTS = f"""
code AS (
    SELECT {_bare('address')} AS address, block_number,
        code IS NOT NULL AND lower(code) <> '0x' AS has_code
    FROM contract_code
),
deployments AS (
    SELECT address,
        min(CASE WHEN has_code THEN block_number END) AS first_code_block,
        CASE WHEN min(CASE WHEN has_code THEN block_number END) IS NOT NULL
             THEN greatest(min(CASE WHEN has_code THEN block_number END) - 5, 0) END AS deployment_block,
        arg_max(has_code, (block_number, has_code)) AS code_at_head
    FROM code GROUP BY address
)"""

BOUNDS = HEAD + "," + DEPLOYMENTS + """,
bounds AS (
    SELECT address, deployment_block AS lo, (SELECT head_block FROM head) AS hi
    FROM deployments WHERE deployment_block IS NOT NULL
)"""

LEDGER = f"""
ledger AS (
    SELECT {_bare('address')} AS address, start_block, end_block, status, events_processed, events_failed
    FROM indexer_coverage
    WHERE status IN ('completed', 'failed', 'partial') AND end_block >= start_block
)"""

CHUNKS = BOUNDS + """,
chunks AS (
    SELECT address, CAST(i AS BIGINT) AS chunk_no, lo + i * 5000 AS start_block,
        least(lo + i * 5000 + 4999, hi) AS end_block
    FROM bounds, LATERAL (SELECT unnest(range(0, (hi - lo) // 5000 + 1)) AS i)
    WHERE lo <= hi
)"""

GAPS = BOUNDS + "," + LEDGER + """,
walk AS (
    SELECT l.address, b.lo, b.hi, l.start_block, l.end_block, l.status,
        row_number() OVER w AS rn,
        coalesce(lag(l.end_block) OVER w, b.lo - 1) AS prev,
        lead(l.start_block) OVER w IS NULL AS is_last
    FROM ledger l JOIN bounds b USING (address)
    WINDOW w AS (PARTITION BY l.address ORDER BY l.start_block, l.end_block, l.status)
),
gap_rows AS (
    SELECT address, rn * 3 AS ord, prev + 1 AS start_block, start_block - 1 AS end_block, 'missing' AS reason
    FROM walk WHERE start_block > prev + 1
    UNION ALL
    SELECT address, rn * 3 + 1, start_block, end_block, status FROM walk WHERE status IN ('failed', 'partial')
    UNION ALL
    SELECT address, rn * 3 + 2, end_block + 1, hi, 'missing' FROM walk WHERE is_last AND end_block < hi
    UNION ALL
    SELECT address, 0, lo, hi, 'missing' FROM bounds
    WHERE address NOT IN (SELECT address FROM ledger)
),
gaps AS (
    SELECT address, CAST(row_number() OVER (PARTITION BY address ORDER BY ord) AS BIGINT) AS gap_no,
        start_block, end_block, reason
    FROM gap_rows
)"""

SUMMARY = GAPS + """,
summary AS (
    SELECT b.address,
        (SELECT max(end_block) FROM ledger l WHERE l.address = b.address AND l.status = 'completed')
            AS highest_completed,
        coalesce(g.gap_count, 0) > 0 AS has_gaps,
        CAST(coalesce(g.gap_count, 0) AS BIGINT) AS gap_count,
        CAST(coalesce(g.gap_blocks, 0) AS BIGINT) AS gap_blocks,
        g.recommended_start
    FROM bounds b LEFT JOIN (
        SELECT address, count(*) AS gap_count, sum(end_block - start_block + 1) AS gap_blocks,
            arg_min(start_block, gap_no) AS recommended_start
        FROM gaps GROUP BY address
    ) g USING (address)
)"""

CHECKPOINT = f"""
latest AS (
    SELECT address, checkpoint_type, last_processed_block, last_processed_tx_hash, processing_state,
        updated_at
    FROM (
        SELECT {_bare('address')} AS address, checkpoint_type, last_processed_block,
            last_processed_tx_hash, processing_state, {_utc('updated_at')} AS updated_at,
            row_number() OVER (PARTITION BY {_bare('address')}
                ORDER BY updated_at DESC, last_processed_block DESC) AS rn
        FROM indexer_checkpoints WHERE checkpoint_type = 'backfill'
    ) WHERE rn = 1
)"""



def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip() for c in ctes)


SCAN_LOGS = _with(HEAD, DEPLOYMENTS) + f"""
SELECT address, block_number, log_index, tx_hash, topics, data, {_utc('fetched_at')} AS fetched_at
FROM raw_logs
WHERE block_number BETWEEN 0 AND (SELECT head_block FROM head)
  AND {_bare('address')} IN (SELECT address FROM code)
"""

SCAN_LOGS_BY_EVENT = SCAN_LOGS + f"  AND lower(topics[1]) = '{DEPOSIT_TOPIC}'\n"

NORMALIZE_HEX = f"""
SELECT
    CASE WHEN a_bad THEN NULL ELSE lpad(lower(a), 40, '0') END AS address,
    CASE WHEN t_bad THEN NULL ELSE lpad(lower(t), 64, '0') END AS tx_hash,
    coalesce(a_bad, false) AS address_bad,
    coalesce(t_bad, false) AS tx_hash_bad,
    block_number, log_index
FROM (
    SELECT *,
        length(a) > 40 OR NOT regexp_full_match(a, '[0-9a-fA-F]*') AS a_bad,
        length(t) > 64 OR NOT regexp_full_match(t, '[0-9a-fA-F]*') AS t_bad
    FROM (
        SELECT regexp_replace(address, '^0[xX]', '') AS a, regexp_replace(tx_hash, '^0[xX]', '') AS t,
            block_number, log_index
        FROM raw_logs
    )
)
"""

CLASSIFY_LOGS = f"""
SELECT {_bare('address')} AS address, block_number, log_index, tx_hash,
    CASE lower(topics[1])
        WHEN '{DEPOSIT_TOPIC}' THEN 'deposit'
        WHEN '{WITHDRAW_TOPIC}' THEN 'withdrawal'
        WHEN '{TRANSFER_TOPIC}' THEN 'transfer'
    END AS kind
FROM raw_logs
"""

DECODE_DEPOSITS = _with(DECODED) + f"""
SELECT address AS vault, party_1 AS sender, party_2 AS owner,
    {_dec('w1')} AS assets, w1 AS assets_hex, {_dec('w2')} AS shares, w2 AS shares_hex,
    block_number, log_index, tx_hash
FROM decoded WHERE kind = 'deposit'
"""

DECODE_WITHDRAWALS = _with(DECODED) + f"""
SELECT address AS vault, party_1 AS sender, party_2 AS receiver, party_3 AS owner,
    {_dec('w1')} AS assets, w1 AS assets_hex, {_dec('w2')} AS shares, w2 AS shares_hex,
    block_number, log_index, tx_hash
FROM decoded WHERE kind = 'withdrawal'
"""

DECODE_TRANSFERS = _with(DECODED) + f"""
SELECT address AS token, party_1 AS from_addr, party_2 AS to_addr,
    {_dec('w1')} AS value, w1 AS value_hex, block_number, log_index, tx_hash
FROM decoded WHERE kind = 'transfer'
"""

_BITS = (
    "list_reduce(list_transform(range(0, 256), lambda i: CAST(((CAST('0x' || substr(h, i // 4 + 1, 1) "
    "AS INTEGER) >> (3 - i % 4)) & 1) AS BIGNUM)), lambda a, b: a + a + b)"
)

UINT256_AMOUNTS = _with(DECODED) + f""",
words AS (
    SELECT tx_hash, log_index, 'value' AS field, w1 AS h FROM decoded WHERE kind = 'transfer'
    UNION ALL
    SELECT tx_hash, log_index, 'assets', w1 FROM decoded WHERE kind <> 'transfer'
    UNION ALL
    SELECT tx_hash, log_index, 'shares', w2 FROM decoded WHERE kind <> 'transfer'
)
SELECT tx_hash, log_index, field, h AS amount_hex, CAST({_BITS} AS VARCHAR) AS amount_text,
    {_dec('h')} AS amount, {_dec('h')} IS NULL AS wide
FROM words
"""

VALIDATE_EVENTS = _with(DECODED) + """
SELECT kind, address, block_number, log_index, tx_hash
FROM decoded WHERE block_number IS NOT NULL AND tx_hash IS NOT NULL
"""

REJECTED_LOGS = _with(OUTCOMES) + """
SELECT address, kind, block_number, log_index, tx_hash_raw AS tx_hash, outcome AS reason,
    outcome NOT IN ('malformed', 'not_a_vault') AS counts_as_failed
FROM outcomes WHERE outcome <> 'record'
"""

DEPOSIT_RECORDS = _with(RECORDS) + "SELECT * FROM deposit_records\n"
WITHDRAWAL_RECORDS = _with(RECORDS) + "SELECT * FROM withdrawal_records\n"
TRANSFER_RECORDS = _with(RECORDS) + "SELECT * FROM transfer_records\n"

WITH_BLOCK_TIME = _with(DECODED, LOOKUPS) + f"""
SELECT d.kind, d.address, d.block_number, d.log_index, d.tx_hash,
    {_ts('bt.ts_seconds')} AS ts, bt.ts_seconds IS NOT NULL AS has_time
FROM decoded d LEFT JOIN bt ON bt.block_number = d.block_number
WHERE d.block_number IS NOT NULL AND d.tx_hash IS NOT NULL
"""

WITH_CONTRACT_NAME = _with(DECODED, LOOKUPS) + """
SELECT d.kind, d.address, d.block_number, d.log_index, d.tx_hash,
    coalesce(n.name, 'Unknown Contract') AS contract_name
FROM decoded d LEFT JOIN names n ON n.address = d.address
WHERE d.block_number IS NOT NULL AND d.tx_hash IS NOT NULL
"""

EVENT_KIND_COUNTS = _with(DECODED) + f"""
SELECT r.address, r.logs,
    CAST(count(*) FILTER (WHERE d.kind = 'deposit') AS BIGINT) AS deposits,
    CAST(count(*) FILTER (WHERE d.kind = 'withdrawal') AS BIGINT) AS withdrawals,
    CAST(count(*) FILTER (WHERE d.kind = 'transfer') AS BIGINT) AS transfers
FROM (SELECT {_bare('address')} AS address, CAST(count(*) AS BIGINT) AS logs FROM raw_logs GROUP BY 1) r
LEFT JOIN decoded d USING (address)
GROUP BY r.address, r.logs
"""

BLOCKS_TO_FETCH = _with(DECODED) + """
SELECT DISTINCT block_number FROM decoded
WHERE block_number IS NOT NULL AND tx_hash IS NOT NULL
  AND block_number NOT IN (SELECT block_number FROM blocks)
"""

CHAIN_HEAD = _with(HEAD) + f"SELECT head_block, {_ts('head_ts')} AS head_ts FROM head\n"

DEPLOYMENT_BLOCKS = _with(DEPLOYMENTS) + "SELECT * FROM deployments\n"

CODE_AS_OF = f"""
WITH probes AS (
    SELECT DISTINCT {_bare('address')} AS address, block_number FROM raw_logs WHERE block_number IS NOT NULL
),
changes AS (SELECT {_bare('address')} AS address, block_number, code FROM contract_code)
SELECT p.address, p.block_number,
    (SELECT arg_max(c.code, c.block_number) FROM changes c
     WHERE c.address = p.address AND c.block_number <= p.block_number) AS code
FROM probes p
"""

_STORED_KEYS = {
    "deposit": ("erc4626_deposits", "vault", ["sender", "owner"]),
    "withdrawal": ("erc4626_withdrawals", "vault", ["sender", "receiver", "owner"]),
    "transfer": ("share_transfers", "token", ["from_addr", "to_addr"]),
}


def _existing(kind: str) -> str:
    table, addr, parties = _STORED_KEYS[kind]
    cols = [addr, "tx_hash", *parties]
    sel = ", ".join(f"{_bare(c)} AS {c}" for c in cols)
    match = " AND ".join(f"r.{c} = s.{c}" for c in cols)
    p = [f"s.{x}" for x in parties] + ["NULL"] * (3 - len(parties))
    return (
        f"SELECT DISTINCT '{kind}' AS kind, s.{addr} AS address, s.tx_hash, "
        f"{p[0]} AS party_1, {p[1]} AS party_2, CAST({p[2]} AS VARCHAR) AS party_3 "
        f"FROM (SELECT {sel} FROM {table}) s "
        f"WHERE EXISTS (SELECT 1 FROM {kind}_records r WHERE {match})"
    )


EXISTING_KEYS = _with(RECORDS) + "\n" + "\nUNION ALL\n".join(_existing(k) for k in _STORED_KEYS) + "\n"


def _new_rows(kind: str) -> str:
    table, addr, parties = _STORED_KEYS[kind]
    cols = [addr, "tx_hash", *parties]
    match = " AND ".join(f"{_bare('s.' + c)} = r.{c}" for c in cols)
    return (
        _with(RECORDS)
        + f"\nSELECT r.* FROM {kind}_records r WHERE NOT EXISTS (SELECT 1 FROM {table} s WHERE {match})\n"
    )


NEW_DEPOSITS = _new_rows("deposit")
NEW_WITHDRAWALS = _new_rows("withdrawal")
NEW_TRANSFERS = _new_rows("transfer")


def _log_keys() -> str:
    batch = "\nUNION ALL\n".join(
        f"SELECT '{k}' AS kind, {addr} AS address, tx_hash, log_index, block_number FROM {k}_records"
        for k, (_, addr, _p) in _STORED_KEYS.items()
    )
    stored = "\nUNION ALL\n".join(
        f"SELECT '{k}' AS kind, {_bare(addr)} AS address, {_bare('tx_hash')} AS tx_hash, log_index "
        f"FROM {t} WHERE log_index IS NOT NULL"
        for k, (t, addr, _p) in _STORED_KEYS.items()
    )
    return (
        _with(RECORDS)
        + f""",
batch AS ({batch}),
stored AS ({stored})
SELECT kind, address, tx_hash, log_index, min(block_number) AS block_number
FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.kind = b.kind AND s.address = b.address
                  AND s.tx_hash = b.tx_hash AND s.log_index = b.log_index)
GROUP BY kind, address, tx_hash, log_index
"""
    )


NEW_EVENTS_BY_LOG_KEY = _log_keys()


def _orphans(kind: str) -> str:
    table, addr, parties = _STORED_KEYS[kind]
    cols = [addr, "tx_hash", *parties]
    match = " AND ".join(f"r.{c} = {_bare('s.' + c)}" for c in cols)
    return (
        f"SELECT '{kind}' AS kind, {_bare('s.' + addr)} AS address, {_bare('s.tx_hash')} AS tx_hash, "
        f"s.block_number, s.log_index FROM {table} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {kind}_records r WHERE {match})"
    )


STORED_ORPHANS = _with(RECORDS) + "\n" + "\nUNION ALL\n".join(_orphans(k) for k in _STORED_KEYS) + "\n"

STORED_AMOUNT_CONFLICTS = _with(RECORDS) + f"""
SELECT r.vault, r.tx_hash, r.sender, r.owner,
    lower(s.assets_hex) AS stored_assets_hex, r.assets_hex AS batch_assets_hex,
    lower(s.shares_hex) AS stored_shares_hex, r.shares_hex AS batch_shares_hex
FROM erc4626_deposits s JOIN deposit_records r
  ON {_bare('s.vault')} = r.vault AND {_bare('s.tx_hash')} = r.tx_hash
 AND {_bare('s.sender')} = r.sender AND {_bare('s.owner')} = r.owner
WHERE lower(s.assets_hex) IS DISTINCT FROM r.assets_hex OR lower(s.shares_hex) IS DISTINCT FROM r.shares_hex
"""

DUPLICATE_RAW_LOGS = f"""
SELECT {_bare('address')} AS address, block_number, log_index, {_bare('tx_hash')} AS tx_hash,
    CAST(count(*) AS BIGINT) AS copies,
    count(DISTINCT (list_transform(topics, lambda t: lower(t)), lower(data))) > 1 AS differing
FROM raw_logs
WHERE block_number IS NOT NULL AND tx_hash IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
"""

BLOCK_CHUNKS = _with(CHUNKS) + "SELECT address, chunk_no, start_block, end_block FROM chunks\n"

ASSIGN_CHUNKS = _with(DECODED, BOUNDS) + """
SELECT d.kind, d.address, d.block_number, d.log_index, d.tx_hash,
    b.lo + ((d.block_number - b.lo) // 5000) * 5000 AS chunk_start,
    least(b.lo + ((d.block_number - b.lo) // 5000) * 5000 + 4999, b.hi) AS chunk_end
FROM decoded d JOIN bounds b ON b.address = d.address
WHERE d.block_number IS NOT NULL AND d.tx_hash IS NOT NULL AND d.block_number BETWEEN b.lo AND b.hi
"""

_EVENT_STATS = """,
counted AS (
    SELECT o.address, o.kind, c.start_block, o.outcome = 'record' AS is_record
    FROM outcomes o JOIN chunks c
      ON c.address = o.address AND o.block_number BETWEEN c.start_block AND c.end_block
    WHERE o.outcome IN ('record', 'invalid_structure', 'missing_timestamp')
),
stats AS (
    SELECT c.address, c.start_block, c.end_block, k.kind,
        CAST(count(n.is_record) FILTER (WHERE n.is_record) AS BIGINT) AS processed,
        CAST(count(n.is_record) FILTER (WHERE NOT n.is_record) AS BIGINT) AS failed
    FROM chunks c
    CROSS JOIN (VALUES ('deposit'), ('withdrawal'), ('transfer')) k(kind)
    LEFT JOIN counted n ON n.address = c.address AND n.start_block = c.start_block AND n.kind = k.kind
    GROUP BY c.address, c.start_block, c.end_block, k.kind
),
totals AS (
    SELECT address, start_block, end_block,
        CAST(sum(processed) FILTER (WHERE kind = 'deposit') AS BIGINT) AS deposits,
        CAST(sum(processed) FILTER (WHERE kind = 'withdrawal') AS BIGINT) AS withdrawals,
        CAST(sum(processed) FILTER (WHERE kind = 'transfer') AS BIGINT) AS transfers,
        CAST(sum(processed) AS BIGINT) AS events_processed,
        CAST(sum(failed) AS BIGINT) AS events_failed,
        CASE WHEN sum(failed) = 0 THEN 'completed' WHEN sum(processed) > 0 THEN 'partial'
             ELSE 'failed' END AS status
    FROM stats GROUP BY address, start_block, end_block
)"""

_STATS_BASE = _with(CHUNKS, OUTCOMES) + _EVENT_STATS

CHUNK_EVENT_STATS = _STATS_BASE + "\nSELECT * FROM stats\n"

CHUNK_STATUS = _STATS_BASE + """
SELECT address, start_block, end_block, status, events_processed, events_failed FROM totals
"""

BACKFILL_SUMMARY = _STATS_BASE + """
SELECT address,
    max(end_block) - min(start_block) + 1 AS blocks,
    CAST(count(*) AS BIGINT) AS chunks,
    CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_chunks,
    CAST(count(*) FILTER (WHERE status = 'partial') AS BIGINT) AS partial_chunks,
    CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_chunks,
    CAST(sum(deposits) AS BIGINT) AS deposits,
    CAST(sum(withdrawals) AS BIGINT) AS withdrawals,
    CAST(sum(transfers) AS BIGINT) AS transfers,
    CAST(sum(events_failed) AS BIGINT) AS failed_events,
    100.0 * count(*) FILTER (WHERE status = 'completed') / count(*) AS success_rate,
    count(*) FILTER (WHERE status = 'completed') = count(*) AND sum(events_failed) = 0 AS clean
FROM totals GROUP BY address
"""

BACKFILL_PROGRESS = _STATS_BASE + """
SELECT address, start_block,
    CAST(count(*) OVER w AS BIGINT) AS chunks_done,
    100.0 * count(*) OVER w / count(*) OVER (PARTITION BY address) AS percent_done,
    CAST(sum(events_processed) OVER w AS BIGINT) AS events_so_far,
    CAST(sum(events_failed) OVER w AS BIGINT) AS failed_so_far
FROM totals
WINDOW w AS (PARTITION BY address ORDER BY start_block ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COVERAGE_RANGES = f"""
SELECT {_bare('address')} AS address, start_block, end_block, status, events_processed, events_failed,
    events_processed + events_failed AS total_events
FROM indexer_coverage
ORDER BY address, start_block, end_block
"""

COVERAGE_GAPS = _with(GAPS) + "SELECT * FROM gaps\n"

COVERAGE_SUMMARY = _with(SUMMARY) + "SELECT * FROM summary\n"

LATEST_CHECKPOINT = _with(CHECKPOINT) + "SELECT * FROM latest\n"

RESUME_STRATEGY = _with(SUMMARY, CHECKPOINT) + """,
joined AS (
    SELECT b.address, b.lo, b.hi, c.last_processed_block AS c, s.highest_completed, s.has_gaps,
        s.recommended_start
    FROM bounds b LEFT JOIN latest c USING (address) LEFT JOIN summary s USING (address)
),
decided AS (
    SELECT address,
        CASE WHEN c IS NULL AND highest_completed IS NULL THEN 'fresh_start'
             WHEN c IS NOT NULL AND NOT has_gaps THEN 'resume_from_checkpoint'
             WHEN has_gaps THEN 'fill_gaps'
             ELSE 'resume_from_checkpoint' END AS strategy,
        CASE WHEN c IS NULL AND highest_completed IS NULL THEN lo
             WHEN c IS NOT NULL AND NOT has_gaps THEN least(c + 1, hi)
             WHEN has_gaps THEN recommended_start
             ELSE coalesce(highest_completed + 1, lo) END AS start_block
    FROM joined
)
SELECT address, strategy, start_block, strategy <> 'fresh_start' AS should_resume FROM decided
"""

GAP_FILL_PLAN = _with(GAPS) + """
SELECT address,
    CAST(row_number() OVER (PARTITION BY address ORDER BY priority, gap_no) AS BIGINT) AS plan_rank,
    gap_no, start_block, end_block, reason, priority,
    format('Gap {}: {} ({} blocks)', gap_no, reason, end_block - start_block + 1) AS label
FROM (
    SELECT *, CAST(CASE reason WHEN 'failed' THEN 1 WHEN 'partial' THEN 2 ELSE 3 END AS INTEGER) AS priority
    FROM gaps
)
"""

INDEXER_STATUS = _with(SUMMARY, CHECKPOINT) + """
SELECT d.address, (SELECT head_block FROM head) AS head_block, d.deployment_block, d.code_at_head,
    c.last_processed_block AS checkpoint_block, s.highest_completed, s.gap_count, s.gap_blocks
FROM deployments d LEFT JOIN latest c USING (address) LEFT JOIN summary s USING (address)
"""

COVERAGE_EVENT_RECONCILIATION = _with(OUTCOMES) + f""",
rows AS (
    SELECT {_bare('address')} AS address, start_block, end_block, events_processed AS claimed
    FROM indexer_coverage WHERE status = 'completed'
)
SELECT *, claimed = found AND rejected = 0 AS matches FROM (
    SELECT r.address, r.start_block, r.end_block, r.claimed,
        CAST((SELECT count(*) FROM outcomes o WHERE o.address = r.address AND o.outcome = 'record'
              AND o.block_number BETWEEN r.start_block AND r.end_block) AS BIGINT) AS found,
        CAST((SELECT count(*) FROM outcomes o WHERE o.address = r.address
              AND o.outcome IN ('invalid_structure', 'missing_timestamp')
              AND o.block_number BETWEEN r.start_block AND r.end_block) AS BIGINT) AS rejected
    FROM rows r
)
"""

_DEDUP_D = "(SELECT DISTINCT ON (vault, tx_hash, log_index) * FROM deposit_records)"
_DEDUP_W = "(SELECT DISTINCT ON (vault, tx_hash, log_index) * FROM withdrawal_records)"
_DEDUP_T = "(SELECT DISTINCT ON (token, tx_hash, log_index) * FROM transfer_records)"

_BALANCES = f""",
legs AS (
    SELECT token, to_addr AS holder, value AS amount, false AS self_debit FROM {_DEDUP_T}
    UNION ALL
    SELECT token, from_addr, -value, from_addr = to_addr FROM {_DEDUP_T}
),
balances AS (
    SELECT token, holder,
        CASE WHEN count(*) FILTER (WHERE amount IS NULL) = 0
             THEN CAST(sum(CAST(amount AS HUGEINT)) AS DECIMAL(38,0)) END AS balance,
        count(*) FILTER (WHERE amount IS NULL) > 0 AS wide,
        CAST(count(*) FILTER (WHERE NOT self_debit) AS BIGINT) AS transfers
    FROM legs WHERE holder <> '{'0' * 40}'
    GROUP BY token, holder
)"""

SHARE_BALANCES = _with(RECORDS) + _BALANCES + "\nSELECT * FROM balances\n"

HOLDER_COUNTS = _with(RECORDS) + _BALANCES + """
SELECT token,
    CAST(count(*) FILTER (WHERE balance > 0) AS BIGINT) AS holders,
    CAST(count(*) FILTER (WHERE wide) AS BIGINT) AS wide_holders,
    CAST(coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS DECIMAL(38,0)) AS supply,
    CASE WHEN coalesce(sum(balance) FILTER (WHERE balance > 0), 0) > 0
         THEN CAST(max(balance) FILTER (WHERE balance > 0) AS DOUBLE)
              / CAST(sum(balance) FILTER (WHERE balance > 0) AS DOUBLE) END AS top_share
FROM balances GROUP BY token
"""

VAULT_MONTHLY_FLOWS = _with(RECORDS) + f""",
flows AS (
    SELECT vault, yyyymm, assets, 1 AS dir FROM {_DEDUP_D}
    UNION ALL
    SELECT vault, yyyymm, assets, -1 FROM {_DEDUP_W}
)
SELECT vault, yyyymm,
    CAST(count(*) FILTER (WHERE dir = 1) AS BIGINT) AS deposits,
    CAST(count(*) FILTER (WHERE dir = -1) AS BIGINT) AS withdrawals,
    CAST(coalesce(sum(assets) FILTER (WHERE dir = 1), 0) AS DECIMAL(38,0)) AS assets_in,
    CAST(coalesce(sum(assets) FILTER (WHERE dir = -1), 0) AS DECIMAL(38,0)) AS assets_out,
    CAST(coalesce(sum(assets) FILTER (WHERE dir = 1), 0) - coalesce(sum(assets) FILTER (WHERE dir = -1), 0)
         AS DECIMAL(38,0)) AS net,
    CAST(count(*) FILTER (WHERE assets IS NULL) AS BIGINT) AS wide_rows
FROM flows GROUP BY vault, yyyymm
"""

SHARE_PRICE_DAILY = _with(RECORDS) + f""",
ev AS (
    SELECT vault, assets, shares, block_number, log_index, ts FROM {_DEDUP_D}
    UNION ALL
    SELECT vault, assets, shares, block_number, log_index, ts FROM {_DEDUP_W}
)
SELECT vault, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
    sum(CAST(assets AS DOUBLE)) / sum(CAST(shares AS DOUBLE)) AS price,
    arg_max(CAST(assets AS DOUBLE) / CAST(shares AS DOUBLE), (block_number, log_index)) AS last_price
FROM ev WHERE assets IS NOT NULL AND shares IS NOT NULL AND shares > 0
GROUP BY vault, CAST(ts AS DATE)
"""

VAULT_YIELDS = SHARE_PRICE_DAILY.replace("SELECT vault, CAST(ts AS DATE)", ", prices AS (SELECT vault, CAST(ts AS DATE)", 1) + """),
bases AS (
    SELECT p.vault, p.day, max(b.day) AS base_day FROM prices p JOIN prices b
    ON p.vault = b.vault AND b.day <= p.day - 30 GROUP BY ALL
)
SELECT p.vault, p.day, base_day, CASE WHEN b.last_price <> 0 THEN p.last_price / b.last_price END AS growth,
    CASE WHEN b.last_price <> 0 THEN pow(p.last_price / b.last_price, 365.0 / (p.day - base_day)) END AS yearly_growth
FROM bases JOIN prices p USING (vault, day) JOIN prices b ON b.vault = p.vault AND b.day = base_day
"""

REWARD_SHARES = _with(RECORDS, HEAD) + _BALANCES + f""",
changes AS (
    SELECT token, holder, ts, sum(amount) AS change FROM (
        SELECT token, to_addr AS holder, ts, value AS amount FROM {_DEDUP_T}
        UNION ALL SELECT token, from_addr, ts, -value FROM {_DEDUP_T}
    ) JOIN balances USING (token, holder) WHERE NOT wide GROUP BY ALL
),
held AS (
    SELECT token, holder, sum(change) OVER w AS balance, epoch(ts) AS since,
        least(epoch(lead(ts) OVER w), (SELECT head_ts FROM head)) AS until
    FROM changes WINDOW w AS (PARTITION BY token, holder ORDER BY ts)
),
months AS (
    SELECT epoch(m) AS first, epoch(m + INTERVAL 1 MONTH) AS after, CAST(year(m) * 100 + month(m) AS INTEGER) AS yyyymm
    FROM (SELECT unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2035-01-01', INTERVAL 1 MONTH)) AS m)
),
monthly AS (
    SELECT token, holder, yyyymm,
        sum(CAST(balance AS DOUBLE) * (least(until, after) - greatest(since, first))) AS share_seconds
    FROM held JOIN months ON since < after AND until > first WHERE balance > 0 AND since < until GROUP BY ALL
)
SELECT *, share_seconds / sum(share_seconds) OVER (PARTITION BY token, yyyymm) AS part FROM monthly
"""

TOP_DEPOSITORS = _with(RECORDS) + f"""
SELECT vault, CAST(rank AS INTEGER) AS rank, owner, total, deposits FROM (
    SELECT vault, owner, total, deposits,
        row_number() OVER (PARTITION BY vault ORDER BY total DESC, owner) AS rank
    FROM (
        SELECT vault, owner, CAST(sum(assets) AS DECIMAL(38,0)) AS total, CAST(count(*) AS BIGINT) AS deposits
        FROM {_DEDUP_D} WHERE assets IS NOT NULL GROUP BY vault, owner
    )
) WHERE rank <= 10
"""

DEPOSIT_MINT_CONSISTENCY = _with(RECORDS) + f""",
dep AS (SELECT * FROM {_DEDUP_D}),
mints AS (SELECT * FROM {_DEDUP_T} WHERE from_addr = '{'0' * 40}')
SELECT *, coalesce(minted_hex = shares_hex, false) AS matches FROM (
    SELECT d.vault, d.tx_hash, d.log_index, d.owner, d.shares_hex,
        coalesce(
            (SELECT arg_max(m.value_hex, m.log_index) FROM mints m
             WHERE m.token = d.vault AND m.tx_hash = d.tx_hash AND m.to_addr = d.owner
               AND m.log_index < d.log_index),
            (SELECT arg_min(m.value_hex, m.log_index) FROM mints m
             WHERE m.token = d.vault AND m.tx_hash = d.tx_hash AND m.to_addr = d.owner
               AND m.log_index > d.log_index)) AS minted_hex
    FROM dep d
)
"""

TX_EVENT_BUNDLES = _with(RECORDS) + f""",
ev AS (
    SELECT vault AS address, tx_hash, block_number, 'deposit' AS kind FROM {_DEDUP_D}
    UNION ALL
    SELECT vault, tx_hash, block_number, 'withdrawal' FROM {_DEDUP_W}
    UNION ALL
    SELECT token, tx_hash, block_number, 'transfer' FROM {_DEDUP_T}
)
SELECT address, tx_hash, min(block_number) AS block_number,
    CAST(count(*) FILTER (WHERE kind = 'deposit') AS BIGINT) AS deposits,
    CAST(count(*) FILTER (WHERE kind = 'withdrawal') AS BIGINT) AS withdrawals,
    CAST(count(*) FILTER (WHERE kind = 'transfer') AS BIGINT) AS transfers,
    list_sort(list_distinct(list(kind))) AS kinds
FROM ev GROUP BY address, tx_hash
"""

_DEC38_MAX = "CAST('99999999999999999999999999999999999999' AS HUGEINT)"


def _fits(h: str) -> str:
    """decimal(38,0) of a HUGEINT expression, null when it does not fit."""
    return f"CASE WHEN {h} BETWEEN -{_DEC38_MAX} AND {_DEC38_MAX} THEN CAST({h} AS DECIMAL(38,0)) END"


VAULT_TVL_DAILY = _with(RECORDS, HEAD) + f""",
flows AS (
    SELECT vault, CAST(ts AS DATE) AS day, assets, shares, 1 AS dir FROM {_DEDUP_D}
    UNION ALL
    SELECT vault, CAST(ts AS DATE), assets, shares, -1 FROM {_DEDUP_W}
),
daily AS (
    SELECT vault, day,
        count(*) FILTER (WHERE dir = 1) AS deposits,
        count(*) FILTER (WHERE dir = -1) AS withdrawals,
        coalesce(sum(CAST(assets AS HUGEINT) * dir), 0) AS net_assets,
        coalesce(sum(CAST(shares AS HUGEINT) * dir), 0) AS net_shares,
        count(*) FILTER (WHERE assets IS NULL OR shares IS NULL) AS wide
    FROM flows GROUP BY vault, day
),
grid AS (
    SELECT vault, CAST(unnest(generate_series(min(day),
        greatest(max(day), (SELECT CAST({_ts('head_ts')} AS DATE) FROM head)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY vault
),
dense AS (
    SELECT g.vault, g.day, coalesce(d.deposits, 0) AS deposits, coalesce(d.withdrawals, 0) AS withdrawals,
        coalesce(d.net_assets, 0) AS net_assets, coalesce(d.net_shares, 0) AS net_shares,
        coalesce(d.wide, 0) AS wide
    FROM grid g LEFT JOIN daily d ON d.vault = g.vault AND d.day = g.day
),
running AS (
    SELECT *,
        sum(net_assets) OVER upto AS tvl_h,
        sum(net_shares) OVER upto AS supply_h,
        sum(wide) OVER upto AS wide_rows
    FROM dense
    WINDOW upto AS (PARTITION BY vault ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT vault, day, CAST(deposits AS BIGINT) AS deposits, CAST(withdrawals AS BIGINT) AS withdrawals,
    {_fits('net_assets')} AS net_assets, {_fits('net_shares')} AS net_shares,
    {_fits('tvl_h')} AS tvl_assets, {_fits('supply_h')} AS share_supply,
    CASE WHEN supply_h > 0 THEN CAST(tvl_h AS DOUBLE) / CAST(supply_h AS DOUBLE) END AS price,
    CAST(wide_rows AS BIGINT) AS wide_rows
FROM running
"""

DEPOSITOR_COHORTS = _with(RECORDS) + f""",
act AS (SELECT DISTINCT vault, owner, yyyymm FROM {_DEDUP_D}),
firsts AS (SELECT vault, owner, min(yyyymm) AS cohort FROM act GROUP BY vault, owner),
counts AS (
    SELECT a.vault, f.cohort AS cohort_yyyymm, a.yyyymm, count(*) AS active_owners
    FROM act a JOIN firsts f ON f.vault = a.vault AND f.owner = a.owner
    GROUP BY a.vault, f.cohort, a.yyyymm
)
SELECT c.vault, c.cohort_yyyymm, c.yyyymm,
    CAST((c.yyyymm // 100 - c.cohort_yyyymm // 100) * 12 + (c.yyyymm % 100 - c.cohort_yyyymm % 100) AS INTEGER)
        AS months_since,
    CAST(s.active_owners AS BIGINT) AS cohort_size,
    CAST(c.active_owners AS BIGINT) AS active_owners,
    c.active_owners / s.active_owners AS retention
FROM counts c JOIN counts s
    ON s.vault = c.vault AND s.cohort_yyyymm = c.cohort_yyyymm AND s.yyyymm = s.cohort_yyyymm
"""

SHARE_SUPPLY_RECONCILIATION = _with(RECORDS) + f""",
moves AS (
    SELECT vault, CAST(ts AS DATE) AS day, 'deposit' AS kind, shares FROM {_DEDUP_D}
    UNION ALL
    SELECT vault, CAST(ts AS DATE), 'withdrawal', shares FROM {_DEDUP_W}
    UNION ALL
    SELECT token, CAST(ts AS DATE), 'mint', value FROM {_DEDUP_T} WHERE from_addr = '{'0' * 40}'
    UNION ALL
    SELECT token, CAST(ts AS DATE), 'burn', value FROM {_DEDUP_T} WHERE to_addr = '{'0' * 40}'
),
daily AS (
    SELECT vault, day,
        count(*) FILTER (WHERE kind = 'deposit') AS deposits,
        count(*) FILTER (WHERE kind = 'withdrawal') AS withdrawals,
        count(*) FILTER (WHERE kind = 'mint') AS mints,
        count(*) FILTER (WHERE kind = 'burn') AS burns,
        coalesce(sum(CAST(shares AS HUGEINT)) FILTER (WHERE kind = 'deposit'), 0) AS dep,
        coalesce(sum(CAST(shares AS HUGEINT)) FILTER (WHERE kind = 'mint'), 0) AS mnt,
        coalesce(sum(CAST(shares AS HUGEINT)) FILTER (WHERE kind = 'withdrawal'), 0) AS wd,
        coalesce(sum(CAST(shares AS HUGEINT)) FILTER (WHERE kind = 'burn'), 0) AS brn,
        count(*) FILTER (WHERE shares IS NULL) AS wide_rows
    FROM moves GROUP BY vault, day
)
SELECT vault, day,
    CAST(deposits AS BIGINT) AS deposits, CAST(withdrawals AS BIGINT) AS withdrawals,
    CAST(mints AS BIGINT) AS mints, CAST(burns AS BIGINT) AS burns,
    {_fits('dep')} AS deposited_shares, {_fits('mnt')} AS minted_shares,
    {_fits('wd')} AS withdrawn_shares, {_fits('brn')} AS burned_shares,
    {_fits('mnt - dep')} AS mint_gap, {_fits('brn - wd')} AS burn_gap,
    CAST(wide_rows AS BIGINT) AS wide_rows,
    coalesce(mnt = dep AND brn = wd AND wide_rows = 0, false) AS balanced
FROM daily
"""

HOLDER_BALANCE_HISTORY = _with(RECORDS) + f""",
legs AS (
    SELECT token, CAST(ts AS DATE) AS day, to_addr AS holder, value AS amount, false AS self_debit
    FROM {_DEDUP_T}
    UNION ALL
    SELECT token, CAST(ts AS DATE), from_addr, -value, from_addr = to_addr FROM {_DEDUP_T}
),
daily AS (
    SELECT token, holder, day,
        count(*) FILTER (WHERE NOT self_debit) AS transfers,
        coalesce(sum(CAST(amount AS HUGEINT)), 0) AS net,
        count(*) FILTER (WHERE amount IS NULL) AS wide_rows
    FROM legs WHERE holder <> '{'0' * 40}'
    GROUP BY token, holder, day
),
running AS (
    SELECT *,
        sum(net) OVER upto AS bal,
        sum(wide_rows) OVER upto AS wide_so_far
    FROM daily
    WINDOW upto AS (PARTITION BY token, holder ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT token, holder, day, CAST(transfers AS BIGINT) AS transfers, {_fits('net')} AS net_change,
    CASE WHEN wide_so_far = 0 THEN {_fits('bal')} END AS balance, wide_so_far > 0 AS wide
FROM running
"""

FETCH_LAG_DAILY = f"""
WITH first AS (
    SELECT {_bare('address')} AS address, block_number, log_index,
        min(fetched_at) AS first_fetch, count(*) AS fetches
    FROM raw_logs WHERE block_number IS NOT NULL
    GROUP BY {_bare('address')}, block_number, log_index
),
bt AS (SELECT block_number, max(timestamp) AS ts_seconds FROM blocks GROUP BY block_number),
timed AS (
    SELECT f.address, CAST({_ts('b.ts_seconds')} AS DATE) AS day, f.fetches,
        (epoch_us(f.first_fetch) - b.ts_seconds * 1000000) / 1e6 AS delay
    FROM first f JOIN bt b ON b.block_number = f.block_number
)
SELECT address, day, count(*) AS logs, count(*) FILTER (WHERE fetches > 1) AS refetched,
    avg(delay) AS mean_delay_s, max(delay) AS max_delay_s,
    count(*) FILTER (WHERE delay > 3600) AS over_1h, count(*) FILTER (WHERE delay > 86400) AS over_1d
FROM timed GROUP BY address, day
"""

MIGRATE_COVERAGE = f"""
SELECT address, start_block, end_block, status, events_processed, events_failed,
    {_utc('created_at')} AS created_at, {_utc('updated_at')} AS updated_at
FROM indexer_coverage
UNION ALL
SELECT address, start_block, end_block, 'completed', 0, 0, {_utc('created_at')}, {_utc('updated_at')}
FROM legacy_coverage l
WHERE NOT EXISTS (
    SELECT 1 FROM indexer_coverage c
    WHERE {_bare('c.address')} = {_bare('l.address')} AND c.start_block = l.start_block
      AND c.end_block = l.end_block AND c.created_at = l.created_at
)
"""

#: Reference SQL per query name.
ORACLES: dict[str, str] = {
    "scan_logs": SCAN_LOGS,
    "scan_logs_by_event": SCAN_LOGS_BY_EVENT,
    "normalize_hex": NORMALIZE_HEX,
    "classify_logs": CLASSIFY_LOGS,
    "decode_deposits": DECODE_DEPOSITS,
    "decode_withdrawals": DECODE_WITHDRAWALS,
    "decode_transfers": DECODE_TRANSFERS,
    "uint256_amounts": UINT256_AMOUNTS,
    "validate_events": VALIDATE_EVENTS,
    "rejected_logs": REJECTED_LOGS,
    "deposit_records": DEPOSIT_RECORDS,
    "withdrawal_records": WITHDRAWAL_RECORDS,
    "transfer_records": TRANSFER_RECORDS,
    "with_block_time": WITH_BLOCK_TIME,
    "with_contract_name": WITH_CONTRACT_NAME,
    "event_kind_counts": EVENT_KIND_COUNTS,
    "blocks_to_fetch": BLOCKS_TO_FETCH,
    "chain_head": CHAIN_HEAD,
    "deployment_blocks": DEPLOYMENT_BLOCKS,
    "code_as_of": CODE_AS_OF,
    "existing_keys": EXISTING_KEYS,
    "new_deposits": NEW_DEPOSITS,
    "new_withdrawals": NEW_WITHDRAWALS,
    "new_transfers": NEW_TRANSFERS,
    "new_events_by_log_key": NEW_EVENTS_BY_LOG_KEY,
    "stored_orphans": STORED_ORPHANS,
    "stored_amount_conflicts": STORED_AMOUNT_CONFLICTS,
    "duplicate_raw_logs": DUPLICATE_RAW_LOGS,
    "block_chunks": BLOCK_CHUNKS,
    "assign_chunks": ASSIGN_CHUNKS,
    "chunk_event_stats": CHUNK_EVENT_STATS,
    "chunk_status": CHUNK_STATUS,
    "backfill_summary": BACKFILL_SUMMARY,
    "backfill_progress": BACKFILL_PROGRESS,
    "coverage_ranges": COVERAGE_RANGES,
    "coverage_gaps": COVERAGE_GAPS,
    "coverage_summary": COVERAGE_SUMMARY,
    "latest_checkpoint": LATEST_CHECKPOINT,
    "resume_strategy": RESUME_STRATEGY,
    "gap_fill_plan": GAP_FILL_PLAN,
    "indexer_status": INDEXER_STATUS,
    "coverage_event_reconciliation": COVERAGE_EVENT_RECONCILIATION,
    "share_balances": SHARE_BALANCES,
    "holder_counts": HOLDER_COUNTS,
    "vault_monthly_flows": VAULT_MONTHLY_FLOWS,
    "share_price_daily": SHARE_PRICE_DAILY,
    "vault_yields": VAULT_YIELDS,
    "reward_shares": REWARD_SHARES,
    "top_depositors": TOP_DEPOSITORS,
    "deposit_mint_consistency": DEPOSIT_MINT_CONSISTENCY,
    "tx_event_bundles": TX_EVENT_BUNDLES,
    "vault_tvl_daily": VAULT_TVL_DAILY,
    "depositor_cohorts": DEPOSITOR_COHORTS,
    "fetch_lag_daily": FETCH_LAG_DAILY,
    "share_supply_reconciliation": SHARE_SUPPLY_RECONCILIATION,
    "holder_balance_history": HOLDER_BALANCE_HISTORY,
    "migrate_coverage": MIGRATE_COVERAGE,
}
