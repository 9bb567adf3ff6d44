"""Stream ingest equals the batch answer for any split into micro-batches, and restarts add nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import rows_of
from vaultline.operators import dedup, enrich
from vaultline.plans.store import EventStore
from vaultline.sources.tables import TableFolder
from vaultline.streaming import ingest


def _batch_answer(t: TableFolder):
    outcomes = enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())
    keys = stored = None
    for kind, read in (("deposit", t.deposits), ("withdrawal", t.withdrawals), ("transfer", t.transfers)):
        k = dedup.log_keys(enrich.records(outcomes, kind), kind)
        s = dedup.stored_log_keys(read(), kind)
        keys = k if keys is None else keys.unionByName(k)
        stored = s if stored is None else stored.unionByName(s)
    return dedup.new_by_log_key(keys, stored)


def test_a_single_file_is_read_under_any_form_of_its_path(spark, data_dir):
    path = str(data_dir / "sf0.001" / "raw_logs.parquet")
    for form in (path, f"file:{path}", f"file://{path}"):
        query = ingest.log_stream(spark, form).writeStream.format("memory").queryName("logs_read").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table("logs_read").count() == spark.read.parquet(path).count()


def test_stream_equals_batch_and_restart_adds_nothing(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    t = TableFolder(spark, folder)
    incoming = tmp_path / "incoming"
    t.raw_logs().repartition(4).write.parquet(str(incoming))
    store = EventStore(spark, str(tmp_path / "store"), snapshot=folder)
    checkpoint = str(tmp_path / "stream-checkpoint")

    def run():
        q = ingest.stream_ingest(
            store,
            ingest.log_stream(spark, str(incoming), max_files_per_trigger=1),
            t.blocks(),
            t.contracts(),
            t.contract_code(),
            checkpoint,
        )
        q.awaitTermination()
        return q

    q = run()
    assert len([p for p in q.recentProgress if p.numInputRows > 0]) >= 2
    got = rows_of(ingest.ingested_events(store).collect())
    assert got == rows_of(_batch_answer(t).collect())

    run()
    assert rows_of(ingest.ingested_events(store).collect()) == got

    t.raw_logs().limit(50).write.mode("append").parquet(str(incoming))
    run()
    assert rows_of(ingest.ingested_events(store).collect()) == got
    realtime = store.read_own("indexer_checkpoints").where(F.col("checkpoint_type") == "realtime")
    assert realtime.count() > 0
    assert store.read_own("indexer_coverage").count() == 0


def test_a_log_waits_for_its_block_time_and_checkpoints_never_go_back(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    names, code = b.contracts(spark), b.code(spark)

    def ingest_logs(rows, known):
        ingest.ingest_batch(store, b.logs(spark, rows), b.blocks(spark, known), names, code)
        saved = store.read_own("indexer_checkpoints").orderBy(F.desc("created_at")).first()
        return store.read_latest("pending_logs").count(), saved and saved["last_processed_block"]

    late = b.deposit(150, 0, "0x5")  # made-up log with a short hash, whose block time comes late
    assert ingest_logs([late, late, b.deposit(200, 0, b.tx(2))], [200]) == (1, 200)
    assert ingest_logs([], [200]) == (1, 200)
    assert ingest_logs([b.deposit(120, 0, b.tx(3))], [120, 150, 200]) == (0, 200)
    assert store.read_own("erc4626_deposits").count() == 3
    # a vault whose events are all stored still gets a checkpoint
    before = store.read_own("indexer_checkpoints").count()
    assert ingest_logs([b.deposit(120, 0, b.tx(3))], [120]) == (0, 200)
    assert store.read_own("indexer_checkpoints").count() == before + 1


def test_new_block_times_are_seen_without_a_restart(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    incoming = tmp_path / "incoming"
    for n in (1, 2):
        b.logs(spark, [b.deposit(100 + n, 0, b.tx(n))]).coalesce(1).write.mode("append").parquet(str(incoming))
    reads = iter([[], [101, 102]])  # made-up block times: none at the first batch
    query = ingest.stream_ingest(
        store, ingest.log_stream(spark, str(incoming), max_files_per_trigger=1), lambda: b.blocks(spark, next(reads)),
        b.contracts(spark), b.code(spark), str(tmp_path / "position"),
    )
    query.awaitTermination()
    assert ingest.ingested_events(store).count() == 2


def test_hourly_activity_stream_equals_batch_and_restart_counts_once(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.001")
    t = TableFolder(spark, folder)
    incoming = tmp_path / "incoming"
    t.raw_logs().repartition(3).write.parquet(str(incoming))
    store = EventStore(spark, str(tmp_path / "store"))
    assert ingest.hourly_counts(store).count() == 0

    def run():
        q = ingest.stream_hourly_activity(
            store,
            ingest.log_stream(spark, str(incoming), max_files_per_trigger=1),
            t.blocks(),
            t.contracts(),
            t.contract_code(),
            str(tmp_path / "cp"),
        )
        q.awaitTermination()
        return q

    q = run()
    assert len([p for p in q.recentProgress if p.numInputRows > 0]) >= 2
    batch = ingest.hourly_activity(
        enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())
    )
    cols = ["vault", "kind", "hour", "events"]
    want = rows_of(batch.select(*cols).collect())
    assert rows_of(ingest.hourly_counts(store).select(*cols).collect()) == want

    # a restart resumes after the saved position; logs fetched again later count once
    t.raw_logs().limit(200).write.mode("append").parquet(str(incoming))
    run()
    assert rows_of(ingest.hourly_counts(store).select(*cols).collect()) == want
    # each batch appended only the groups it changed
    updates = spark.read.parquet(store.path("hourly_activity_updates"))
    assert updates.select("batch_id").distinct().count() >= 2
