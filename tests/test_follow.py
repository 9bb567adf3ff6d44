"""Following the chain: any order, split and restart of a node's answers gives what the newest answers say."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from vaultline import schemas
from vaultline.functions.hexcodec import bare_hex
from vaultline.operators import broadcast, enrich
from vaultline.operators.decode import parse_logs
from vaultline.plans.store import EventStore
from vaultline.schemas import EVENT_TABLES
from vaultline.sources.tables import TableFolder
from vaultline.streaming import follow
from vaultline.streaming.ingest import ingest_batch, log_stream

ADDRESS = {"deposit": "vault", "withdrawal": "vault", "transfer": "token"}


def _run(spark, store, t, answers, checkpoint, files=1, blocks=None):
    stream = log_stream(spark, str(answers), files, schemas.NODE_LOGS)
    follow.follow_chain(store, stream, blocks or t.blocks, t.contracts, t.contract_code, str(checkpoint)).awaitTermination()
    return {tuple(r) for r in follow.followed_events(store, (blocks or t.blocks)(), t.contracts(), t.contract_code()).collect()}


def _held(store):
    """Stored rows with a log index, by key and block."""
    out = []
    for kind, table in EVENT_TABLES.items():
        rows = store.read(table).where("log_index IS NOT NULL")
        out += [(kind, *r) for r in rows.select(bare_hex(ADDRESS[kind]), bare_hex("tx_hash"), "log_index", "block_number").collect()]
    return out


def _expected(t):
    """Newest answer per log, then events, from the logs' records one by one."""
    logs = t.read("node_logs").withColumn("fetched_at", F.lit(None).cast("timestamp"))
    newest = {}
    keep = ["block_hash", "request_id", "removed"]
    for r in enrich.outcomes_of(parse_logs(logs, keep), t.blocks(), t.contracts(), t.contract_code()).where("outcome = 'record'").collect():
        log = (r.block_hash, r.log_index)
        if log not in newest or r.request_id > newest[log].request_id:
            newest[log] = r
    events = defaultdict(list)
    for r in newest.values():
        events[r.kind, r.address, r.tx_hash, r.log_index].append((not r.removed, r.request_id, r.block_number))
    stored = {k[:4] for k in _held(EventStore.fresh(t.spark, t.folder))}
    return {(*k, max(v)[0], max(v)[2] if max(v)[0] else None, k in stored) for k, v in events.items()}


def test_any_split_and_restart_give_the_newest_answers(spark, data_dir, tmp_path):
    t = TableFolder(spark, str(data_dir / "sf0.001"))
    answers = t.read("node_logs")
    expected = _expected(t)
    assert len({r[4] for r in expected}) == 2
    whole = EventStore.fresh(spark, t.folder)
    before = {k[:4] for k in _held(whole)}
    assert _run(spark, whole, t, t.path("node_logs"), tmp_path / "c1") == expected

    # newest answers first, a restart in between, and some answers twice
    answers.orderBy(F.desc("request_id")).limit(answers.count() // 2).repartition(2).write.parquet(str(tmp_path / "in"))
    store = EventStore.fresh(spark, t.folder)
    _run(spark, store, t, tmp_path / "in", tmp_path / "c2")
    answers.orderBy("request_id").limit(answers.count() * 2 // 3).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    assert _run(spark, store, t, tmp_path / "in", tmp_path / "c2") == expected

    standing, gone = ({r[:4] for r in expected if r[4] is s} for s in (True, False))
    for s in (whole, store):
        held = _held(s)
        assert {k[:4] for k in held} == (before | standing) - gone
        assert {r[:4] + (r[5],) for r in expected if r[4]} <= set(held)


@pytest.mark.parametrize("late", [False, True])
def test_events_without_a_block_time_are_kept_for_later(spark, tmp_path, late):
    """Made-up answers: one event moves to another block, one is dropped, and one's time comes late."""

    def answer(request, block, hash_, log, removed=False):
        address, _, index, txn, topics, data, _ = log
        return (request, address, block, hash_, index, txn, topics, data, removed)

    moved, dropped, slow = b.deposit(0, 0, b.tx(1)), b.deposit(0, 1, b.tx(2)), b.transfer(0, 2, b.tx(3))
    rows = [
        answer(1, 200, "0xa", moved), answer(2, 200, "0xa", moved, True), answer(2, 201, "0xb", moved),
        answer(1, 200, "0xa", dropped), answer(2, 200, "0xa", dropped, True), answer(1, 202, "0xc", slow),
    ]
    tables = {"node_logs": rows, "blocks": [(200, b.BASE_TS), (201, b.BASE_TS)], "contracts": [], "contract_code": [(b.VAULT, 1, "0x60")]}
    for name, data in tables.items():
        spark.createDataFrame(data, schemas.TABLES[name]).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    t = TableFolder(spark, str(tmp_path))
    store = EventStore(spark, str(tmp_path / "store"))
    first = _run(spark, store, t, t.path("node_logs"), tmp_path / "c")
    vault = b.VAULT[2:]
    expected = {("deposit", vault, b.tx(1)[2:], 0, True, 201, False), ("deposit", vault, b.tx(2)[2:], 1, False, None, False)}
    assert first == expected and _held(store) == [("deposit", vault, b.tx(1)[2:], 0, 201)]
    if late:
        spark.createDataFrame(rows[:1], schemas.NODE_LOGS).write.mode("append").parquet(t.path("node_logs"))
        times = spark.createDataFrame([(n, b.BASE_TS) for n in (200, 201, 202)], schemas.BLOCKS)
        again = _run(spark, store, t, t.path("node_logs"), tmp_path / "c", blocks=lambda: times)
        assert again == expected | {("transfer", vault, b.tx(3)[2:], 2, True, 202, False)}
        assert len(_held(store)) == 2


def test_keys_of_large_batches_are_not_broadcast(spark, data_dir, tmp_path, monkeypatch):
    t = TableFolder(spark, str(data_dir / "sf0.001"))
    expected, plain, sent = _expected(t), F.broadcast, []
    monkeypatch.setattr(broadcast, "row_bound", lambda frames: 200_000)  # as if every batch had so many rows
    monkeypatch.setattr(F, "broadcast", lambda df: sent.append(df.columns) or plain(df))
    assert _run(spark, EventStore.fresh(spark, t.folder), t, t.path("node_logs"), tmp_path / "position") == expected
    ingest_batch(EventStore.fresh(spark, t.folder), t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())
    assert sent and not [columns for columns in sent if "tx_hash" in columns]
