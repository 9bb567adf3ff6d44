"""One job per named query: ``job(spark, folder) -> DataFrame``.

Each job reads the indexer's tables from ``folder`` (see :class:`vaultline.sources.TableFolder`) and
runs one operator over the whole tables. Jobs that write (sinks and pipelines) write into a fresh
store under the session's shared checkpoint folder (``spark.checkpoint.dir``), layered over the
folder's stored tables, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.signatures import DEPOSIT_TOPIC
from vaultline.operators import decode, enrich
from vaultline.sources.tables import TableFolder


def _t(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# ---------------------------------------------------------------- scans and decoding


def scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Logs of every vault (address of the code history) from block 0 to the chain head."""
    t = _t(spark, folder)
    from vaultline.operators.chain import chain_head

    head = chain_head(t.blocks()).select("head_block").scalar()
    return decode.scan_logs(t.raw_logs(), t.contract_code().select("address"), 0, head)


def scan_logs_by_event(spark: SparkSession, folder: str) -> DataFrame:
    """Deposit logs of every vault from block 0 to the chain head."""
    t = _t(spark, folder)
    from vaultline.operators.chain import chain_head

    head = chain_head(t.blocks()).select("head_block").scalar()
    return decode.scan_logs_by_event(
        t.raw_logs(), t.contract_code().select("address"), 0, head, DEPOSIT_TOPIC
    )


def normalize_hex(spark: SparkSession, folder: str) -> DataFrame:
    return decode.normalize_logs(_t(spark, folder).raw_logs())


def classify_logs(spark: SparkSession, folder: str) -> DataFrame:
    return decode.classify_logs(_t(spark, folder).raw_logs())


def decode_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_deposits(_t(spark, folder).raw_logs())


def decode_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_withdrawals(_t(spark, folder).raw_logs())


def decode_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_transfers(_t(spark, folder).raw_logs())


def uint256_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return decode.uint256_amounts(_t(spark, folder).raw_logs())


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    return decode.validate_events(_t(spark, folder).raw_logs())


def read_chain(spark: SparkSession, folder: str) -> DataFrame:
    """All archived logs of every vault from the first deployment to the head, as a node would return them."""
    from vaultline.sources.chain import archived_logs

    t = _t(spark, folder)
    return archived_logs(t.raw_logs(), _bounds(t))


# ---------------------------------------------------------------- enrichment and records


def rejected_logs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.rejected_logs(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())


def deposit_records(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.deposit_records(t.raw_logs(), t.blocks(), t.contracts())


def withdrawal_records(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.withdrawal_records(t.raw_logs(), t.blocks(), t.contracts())


def transfer_records(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.transfer_records(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())


def with_block_time(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.validated_with_time(t.raw_logs(), t.blocks())


def with_contract_name(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.validated_with_name(t.raw_logs(), t.contracts())


def event_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.event_kind_counts(_t(spark, folder).raw_logs())


def blocks_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return enrich.blocks_to_fetch(t.raw_logs(), t.blocks())


# ---------------------------------------------------------------- chain lookups


def chain_head(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chain

    return chain.chain_head(_t(spark, folder).blocks())


def deployment_blocks(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chain

    return chain.deployment_blocks(_t(spark, folder).contract_code())


def code_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each contract as of every block in which it emitted logs."""
    from vaultline.operators import chain

    t = _t(spark, folder)
    return chain.code_as_of(chain.log_blocks(t.raw_logs()), t.contract_code())


# ---------------------------------------------------------------- duplicates


def _stored(t: TableFolder) -> dict[str, DataFrame]:
    return {"deposit": t.deposits(), "withdrawal": t.withdrawals(), "transfer": t.transfers()}


def existing_keys(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    t = _t(spark, folder)
    keys = enrich.record_default_keys(_record_outcomes(t))
    return dedup.existing_keys_of(keys, dedup.stored_default_keys(_stored(t)))


def new_deposits(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    t = _t(spark, folder)
    return dedup.new_rows(deposit_records(spark, folder), t.deposits(), "deposit")


def new_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    t = _t(spark, folder)
    return dedup.new_rows(withdrawal_records(spark, folder), t.withdrawals(), "withdrawal")


def new_transfers(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    t = _t(spark, folder)
    return dedup.new_rows(transfer_records(spark, folder), t.transfers(), "transfer")


def new_events_by_log_key(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    t = _t(spark, folder)
    stored = _stored(t)
    stored_keys = None
    for kind in ("deposit", "withdrawal", "transfer"):
        s = dedup.stored_log_keys(stored[kind], kind)
        stored_keys = s if stored_keys is None else stored_keys.unionByName(s)
    return dedup.new_by_log_key(enrich.record_keys(_record_outcomes(t)), stored_keys)


def stored_orphans(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    t = _t(spark, folder)
    keys = enrich.record_default_keys(_record_outcomes(t))
    return dedup.orphans_of(dedup.stored_default_keys(_stored(t)), keys)


def stored_amount_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    t = _t(spark, folder)
    return dedup.stored_amount_conflicts(t.deposits(), deposit_records(spark, folder))


def duplicate_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import dedup

    return dedup.duplicate_raw_logs(_t(spark, folder).raw_logs())


# ---------------------------------------------------------------- chunks


def _outcomes(t: TableFolder) -> DataFrame:
    return enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())


def _record_outcomes(t: TableFolder) -> DataFrame:
    return enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code(), records_only=True)


def _bounds(t: TableFolder) -> DataFrame:
    from vaultline.operators import chain

    return chain.bounds(t.contract_code(), t.blocks())


def _chunk_grid(t: TableFolder):
    from vaultline.operators import chunks

    ranges = chunks.range_bounds(_bounds(t))
    return ranges, chunks.block_chunks(ranges)


def block_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of 5,000 blocks of every vault from its deployment block to the chain head."""
    return _chunk_grid(_t(spark, folder))[1]


def assign_chunks(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chunks

    t = _t(spark, folder)
    ranges, _ = _chunk_grid(t)
    return chunks.assign_chunks(
        decode.validate_events(t.raw_logs()), ranges, ranges_bounded_by=[t.contract_code()]
    )


def chunk_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chunks

    t = _t(spark, folder)
    ranges, grid = _chunk_grid(t)
    return chunks.chunk_event_stats(
        _outcomes(t), grid, ranges, ranges_bounded_by=[t.contract_code()]
    )


def _totals(t: TableFolder) -> DataFrame:
    from vaultline.operators import chunks

    ranges, grid = _chunk_grid(t)
    return chunks.chunk_totals_of(_outcomes(t), grid, ranges, ranges_bounded_by=[t.contract_code()])


def chunk_status(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chunks

    return chunks.chunk_status(_totals(_t(spark, folder)))


def backfill_summary(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chunks

    return chunks.backfill_summary(_totals(_t(spark, folder)))


def backfill_progress(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chunks

    return chunks.backfill_progress(_totals(_t(spark, folder)))


# ---------------------------------------------------------------- coverage and resume


def _ledger(t: TableFolder) -> DataFrame:
    from vaultline.operators import coverage

    return coverage.ledger(t.coverage())


def coverage_ranges(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import coverage

    return coverage.coverage_ranges(_t(spark, folder).coverage())


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import coverage

    t = _t(spark, folder)
    return coverage.coverage_gaps(_ledger(t), _bounds(t))


def open_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import coverage

    t = _t(spark, folder)
    return coverage.open_gaps(_ledger(t), _bounds(t))


def _summary(t: TableFolder) -> DataFrame:
    from vaultline.operators import coverage

    led, b = _ledger(t), _bounds(t)
    return coverage.coverage_summary(led, b, coverage.coverage_gaps(led, b))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(_t(spark, folder))


def latest_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import coverage

    return coverage.latest_checkpoint(_t(spark, folder).checkpoints(), "backfill")


def resume_strategy(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import coverage

    t = _t(spark, folder)
    return coverage.resume_strategy(
        _bounds(t), coverage.latest_checkpoint(t.checkpoints()), _summary(t)
    )


def gap_fill_plan(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import coverage

    return coverage.gap_fill_plan(coverage_gaps(spark, folder))


def indexer_status(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import chain, coverage

    t = _t(spark, folder)
    return coverage.indexer_status(
        chain.deployment_blocks(t.contract_code()),
        chain.chain_head(t.blocks()),
        coverage.latest_checkpoint(t.checkpoints()),
        _summary(t),
    )


def coverage_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import coverage

    t = _t(spark, folder)
    return coverage.coverage_event_reconciliation(t.coverage(), _outcomes(t))


# ---------------------------------------------------------------- analytics


def _records(t: TableFolder, kind: str) -> DataFrame:
    return enrich.records(_record_outcomes(t), kind)


def share_balances(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.share_balances(_records(_t(spark, folder), "transfer"))


def holder_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each holder's share balance at the end of every day a transfer touches it."""
    from vaultline.operators import analytics

    return analytics.holder_balance_history(_records(_t(spark, folder), "transfer"))


def holder_counts(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.holder_counts(share_balances(spark, folder))


def vault_monthly_flows(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.vault_monthly_flows(enrich.vault_flows(_record_outcomes(_t(spark, folder))))


def share_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.share_price_daily(enrich.vault_flows(_record_outcomes(_t(spark, folder))))


def vault_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly growth of each vault's share price, measured over the last 30 days."""
    from vaultline.operators import returns

    return returns.vault_yields(share_price_daily(spark, folder))


def withdrawal_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, proceeds and holding time of each withdrawal, from the owner's oldest deposits."""
    from vaultline.operators import returns

    return returns.withdrawal_gains(enrich.vault_flows(_record_outcomes(_t(spark, folder))))


def reward_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each holder's part of a vault's monthly rewards, by shares held and time."""
    from vaultline.operators import chain, returns

    t = _t(spark, folder)
    head_ts = chain.chain_head(t.blocks()).select("head_ts").scalar()
    return returns.reward_shares(_records(t, "transfer"), head_ts)


def holder_positions(spark: SparkSession, folder: str) -> DataFrame:
    """What each holder's position in each vault is worth, beside what the holder paid in and took out."""
    from vaultline.operators import positions

    return positions.holder_positions(enrich.vault_moves(_record_outcomes(_t(spark, folder))))


def deposit_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """Shares each deposit got against the share price just before it, to find robbed depositors."""
    from vaultline.operators import positions

    return positions.deposit_shortfalls(enrich.vault_flows(_record_outcomes(_t(spark, folder))))


def withdrawal_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most that was withdrawn from each vault within any day, week and 30 days."""
    from vaultline.operators import positions

    return positions.withdrawal_peaks(enrich.vault_flows(_record_outcomes(_t(spark, folder))))


def top_depositors(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.top_depositors(_records(_t(spark, folder), "deposit"))


def distinct_depositors_approx(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.distinct_depositors_approx(_records(_t(spark, folder), "deposit"))


def deposit_size_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.deposit_size_quantiles_approx(_records(_t(spark, folder), "deposit"))


def deposit_mint_consistency(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.deposit_mint_consistency(enrich.deposits_and_mints(_record_outcomes(_t(spark, folder))))


def tx_event_bundles(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import analytics

    return analytics.tx_event_bundles(enrich.record_keys(_record_outcomes(_t(spark, folder))))


def vault_tvl_daily(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day assets and share supply of every vault through the chain head's day."""
    from vaultline.operators import analytics, chain

    t = _t(spark, folder)
    head_ts = chain.chain_head(t.blocks()).select("head_ts").scalar()
    return analytics.vault_tvl_daily(enrich.vault_flows(_record_outcomes(t)), head_ts)


def depositor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Depositor retention by the month of each owner's first deposit into a vault."""
    from vaultline.operators import analytics

    return analytics.depositor_cohorts(_records(_t(spark, folder), "deposit"))


def share_supply_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per vault and day: shares minted and burned by transfers against deposit and withdrawal shares."""
    from vaultline.operators import analytics

    return analytics.share_supply_reconciliation(enrich.share_moves(_record_outcomes(_t(spark, folder))))


# ---------------------------------------------------------------- monitoring


def fetch_lag_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How late each address's logs were first fetched after their block, per UTC day."""
    from vaultline.operators import monitoring

    t = _t(spark, folder)
    return monitoring.fetch_lag_daily(t.raw_logs(), t.blocks())


# ---------------------------------------------------------------- table checks


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.operators import audit

    return audit.audit_tables(_t(spark, folder))


# ---------------------------------------------------------------- sinks and pipelines


def _store(spark: SparkSession, folder: str):
    """A fresh store in the shared checkpoint folder, continuing from the folder's tables."""
    from vaultline.plans.store import EventStore

    return EventStore.fresh(spark, snapshot=folder)


def _inputs(t: TableFolder):
    from vaultline.plans.indexing import ChainInputs

    return ChainInputs.from_folder(t)


def write_deposits(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import sinks

    return sinks.write_events(_store(spark, folder), deposit_records(spark, folder), "deposit")


def write_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import sinks

    return sinks.write_events(_store(spark, folder), withdrawal_records(spark, folder), "withdrawal")


def write_transfers(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import sinks

    return sinks.write_events(_store(spark, folder), transfer_records(spark, folder), "transfer")


def record_coverage(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import sinks

    t = _t(spark, folder)
    return sinks.record_coverage(_store(spark, folder), _inputs(t))


def save_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import sinks

    t = _t(spark, folder)
    return sinks.save_checkpoints(_store(spark, folder), _bounds(t))


def compact_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import sinks

    return sinks.compact_checkpoints(_store(spark, folder))


def migrate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import sinks

    t = _t(spark, folder)
    return sinks.migrate_coverage(_store(spark, folder), t.legacy_coverage())


def index_range(spark: SparkSession, folder: str) -> DataFrame:
    """Index every named contract over the whole chain, block 0 to the head, as one range."""
    from vaultline.operators import chain
    from vaultline.plans import indexing

    t = _t(spark, folder)
    head = chain.chain_head(t.blocks()).select("head_block").scalar()
    return indexing.index_range(_store(spark, folder), _inputs(t), 0, head)


def index_from_node(spark: SparkSession, folder: str) -> DataFrame:
    """Index every vault that a node was asked for, as far as it answered."""
    from vaultline.operators.node_answers import standing_logs
    from vaultline.plans import indexing

    t = _t(spark, folder)
    logs = standing_logs(t.read("node_logs"))
    inputs = indexing.ChainInputs(logs, t.blocks(), t.contracts(), t.contract_code())
    return indexing.index_from_node(_store(spark, folder), inputs, t.read("node_requests"))


def backfill_vaults(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import indexing

    t = _t(spark, folder)
    return indexing.backfill(_store(spark, folder), _inputs(t))


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import indexing

    t = _t(spark, folder)
    return indexing.fill_gaps(_store(spark, folder), _inputs(t))


def smart_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import indexing

    t = _t(spark, folder)
    return indexing.smart_backfill(_store(spark, folder), _inputs(t))


def backfill_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    from vaultline.plans import indexing

    t = _t(spark, folder)
    return indexing.backfill_until_converged(_store(spark, folder), _inputs(t))


def backfill_in_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every vault in five waves, two in a first run and the others in a second.

    The ledger's rows, and whether the second run did the chunk.
    """
    from vaultline.plans.store import write_time
    from vaultline.plans.waves import backfill_in_waves as run

    store, inputs = _store(spark, folder), _inputs(_t(spark, folder))
    run(store, inputs, waves=5, most=2)
    again = write_time()
    run(store, inputs, waves=5)
    return store.read_own("indexer_coverage").select(
        "address",
        "start_block",
        "end_block",
        "status",
        "events_processed",
        "events_failed",
        (F.col("created_at") >= F.lit(again)).alias("resumed"),
    )


def repair_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored event tables in line with the raw logs."""
    from vaultline.plans import repair

    return repair.repair_event_tables(_store(spark, folder), _inputs(_t(spark, folder)))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw log files as a stream into a fresh store; the appended events' log keys."""
    from vaultline import streaming
    from vaultline.streaming.ingest import ingested_events, log_stream

    t = _t(spark, folder)
    store = _store(spark, folder)
    query = streaming.stream_ingest(
        store,
        log_stream(spark, t.path("raw_logs")),
        t.blocks,
        t.contracts,
        t.contract_code,
        store.path("_streams/ingest"),
    )
    query.awaitTermination()
    return ingested_events(store)


def follow_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Follow a node's answers as a stream; every event seen, and whether it stands."""
    from vaultline.schemas import NODE_LOGS
    from vaultline.streaming import follow
    from vaultline.streaming.ingest import log_stream

    t = _t(spark, folder)
    store = _store(spark, folder)
    answers = log_stream(spark, t.path("node_logs"), schema=NODE_LOGS)
    follow.follow_chain(store, answers, t.blocks, t.contracts, t.contract_code, store.path("_streams/follow")).awaitTermination()
    return follow.followed_events(store, t.blocks(), t.contracts(), t.contract_code())


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event counts kept by a streaming query over the raw log files."""
    from vaultline import streaming
    from vaultline.streaming.ingest import hourly_counts, log_stream

    t = _t(spark, folder)
    store = _store(spark, folder)
    query = streaming.stream_hourly_activity(
        store,
        log_stream(spark, t.path("raw_logs")),
        t.blocks(),
        t.contracts(),
        t.contract_code(),
        store.path("_streams/hourly"),
    )
    query.awaitTermination()
    return hourly_counts(store)
