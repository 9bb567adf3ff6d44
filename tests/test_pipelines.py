"""Pipelines write events, then ledger rows, then checkpoints; repeats and restarts add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultline.operators import coverage as cov
from vaultline.plans import indexing, sinks
from vaultline.plans.store import EventStore
from vaultline.schemas import EVENT_TABLES
from vaultline.sources.tables import TableFolder


def _setup(spark, data_dir, tmp_path, name="store"):
    folder = str(data_dir / "sf0.001")
    store = EventStore(spark, str(tmp_path / name), snapshot=folder)
    return store, indexing.ChainInputs.from_folder(TableFolder(spark, folder))


def _own_events(store):
    out = {}
    for kind, table in EVENT_TABLES.items():
        df = store.read_own(table).drop("created_at")
        out[kind] = sorted(map(tuple, df.collect()), key=repr)
    return out


def test_backfill_twice_adds_no_events_and_keeps_ledger_append_only(spark, data_dir, tmp_path):
    store, inputs = _setup(spark, data_dir, tmp_path)
    summary = indexing.backfill(store, inputs).collect()
    first = _own_events(store)
    ledger_rows = store.read_own("indexer_coverage").count()
    assert summary and ledger_rows == sum(r["chunks"] for r in summary)
    indexing.backfill(store, inputs).collect()
    assert _own_events(store) == first
    assert store.read_own("indexer_coverage").count() == 2 * ledger_rows
    assert store.read_own("indexer_checkpoints").count() == 0


def test_interrupted_run_resumed_equals_clean_run(spark, data_dir, tmp_path):
    clean, inputs = _setup(spark, data_dir, tmp_path, "clean")
    indexing.backfill(clean, inputs).collect()
    broken, _ = _setup(spark, data_dir, tmp_path, "broken")
    head = inputs.bounds().agg(F.max("head_block")).first()[0]
    indexing.index_range(broken, inputs, 0, head - 400_000).collect()
    indexing.index_range(broken, inputs, head - 500_000, head - 450_000).collect()
    indexing.backfill(broken, inputs).collect()
    assert _own_events(broken) == _own_events(clean)


def _blocks(df):
    return {(r[0], blk) for r in df.collect() for blk in range(r[1], r[2] + 1)}


def test_fill_gaps_leaves_only_failing_chunks_open(spark, data_dir, tmp_path):
    store, inputs = _setup(spark, data_dir, tmp_path)
    repaired = indexing.fill_gaps(store, inputs)
    not_done = repaired.where(F.col("status") != "completed").select("address", "start_block", "end_block")
    still_open = cov.open_gaps(indexing.store_ledger(store), inputs.bounds())
    assert _blocks(still_open) == _blocks(not_done)


def test_smart_backfill_second_run_writes_nothing(spark, data_dir, tmp_path):
    store, inputs = _setup(spark, data_dir, tmp_path)
    first = {r["address"]: r for r in indexing.smart_backfill(store, inputs).collect()}
    second = {r["address"]: r for r in indexing.smart_backfill(store, inputs).collect()}
    assert set(first) == set(second)
    assert all(r["rows_written"] == 0 for r in second.values())
    saved = store.read_own("indexer_checkpoints").where("checkpoint_type = 'backfill'").count()
    expected = sum(1 for r in first.values() if r["checkpoint_block"] is not None) + sum(
        1 for r in second.values() if r["checkpoint_block"] is not None
    )
    assert saved == expected


def test_migration_is_repeatable(spark, data_dir):
    t = TableFolder(spark, str(data_dir / "sf0.001"))
    once = sinks.migrated_coverage(t.coverage(), t.legacy_coverage())
    twice = sinks.migrated_coverage(once, t.legacy_coverage())
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() >= t.coverage().count()


def test_event_sink_appends_new_rows_once_in_monthly_sorted_files(spark, data_dir, tmp_path):
    import pyarrow.parquet as pq

    from vaultline.operators import enrich

    folder = str(data_dir / "sf0.001")
    t = TableFolder(spark, folder)
    store = EventStore(spark, str(tmp_path / "store"), snapshot=folder)
    batch = enrich.deposit_records(t.raw_logs(), t.blocks(), t.contracts())
    stored = t.deposits()
    written = sinks.write_events(store, batch, "deposit")
    # what was written: the batch rows whose default key was not stored, repeats in the batch kept
    key = ["vault", "tx_hash", "sender", "owner"]
    want = batch.join(stored.select(*key).distinct(), key, "left_anti")
    cols = batch.columns
    assert sorted(map(tuple, written.select(*cols).collect()), key=repr) == sorted(
        map(tuple, want.select(*cols).collect()), key=repr
    )
    assert sinks.write_events(store, batch, "deposit").count() == 0
    # one folder per month, and inside each file the rows are ordered by vault, then block
    parts = sorted((tmp_path / "store" / "erc4626_deposits").glob("write=*/yyyymm=*"))
    assert parts and {p.name for p in parts} == {
        f"yyyymm={r.yyyymm}" for r in written.select("yyyymm").distinct().collect()
    }
    for f in (tmp_path / "store" / "erc4626_deposits").glob("write=*/yyyymm=*/*.parquet"):
        rows = pq.read_table(f, columns=["vault", "block_number"]).to_pylist()
        keys = [(r["vault"], r["block_number"]) for r in rows]
        assert keys == sorted(keys)


def test_staged_batches_are_removed_after_the_run(spark, data_dir, tmp_path):
    from pathlib import Path

    from vaultline.plans.store import shared_folder

    folder = Path(shared_folder(spark).removeprefix("file:"))
    before = set(folder.glob("vaultline-stage-*/*"))  # of other sessions on the same machine
    store, inputs = _setup(spark, data_dir, tmp_path)
    indexing.backfill(store, inputs).collect()
    assert set(folder.glob("vaultline-stage-*/*")) <= before


def test_recorded_coverage_is_one_row_per_chunk(spark, data_dir, tmp_path):
    store, inputs = _setup(spark, data_dir, tmp_path)
    key = ["address", "start_block", "end_block", "events_processed", "events_failed", "status"]
    written = sorted(map(tuple, sinks.record_coverage(store, inputs).select(*key).collect()))
    assert written == sorted(map(tuple, store.read_own("indexer_coverage").select(*key).collect()))
    expected = set()
    for b in inputs.bounds().collect():
        for start in range(b["deployment_block"], b["head_block"] + 1, 5000):
            expected.add((b["address"], start, min(start + 4999, b["head_block"])))
    assert len(written) == len(expected) and {r[:3] for r in written} == expected
    rule = {(True, True): "completed", (False, True): "completed", (True, False): "partial", (False, False): "failed"}
    assert all(r[5] == rule[r[3] > 0, r[4] == 0] for r in written)
