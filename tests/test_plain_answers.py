"""Jobs over whole tables against plain Python loops over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of
from vaultline import jobs
from vaultline.functions.signatures import DEPOSIT_TOPIC, TRANSFER_TOPIC, UNKNOWN_CONTRACT, WITHDRAW_TOPIC

#: Kind, topics and data words of each event.
EVENTS = {DEPOSIT_TOPIC: ("deposit", 3, 2), WITHDRAW_TOPIC: ("withdrawal", 4, 2), TRANSFER_TOPIC: ("transfer", 3, 1)}
KINDS = ("deposit", "withdrawal", "transfer")
CHUNK = 5000


def bare(text):
    return text.lower().removeprefix("0x")


def utc(seconds):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def _decoded(log):
    """(kind, address, block, log index, hash or None, parties) of a well-formed log, else None."""
    kind, topics, words = EVENTS.get(log["topics"][0].lower() if log["topics"] else None, (None, 0, 0))
    if not kind or len(log["topics"]) != topics or not re.match(f"(0x)?[0-9a-f]{{{64 * words}}}", log["data"].lower()):
        return None
    tx = bare(log["tx_hash"] or "")
    parties = tuple(bare(t)[-40:] for t in log["topics"][1:])
    return kind, bare(log["address"]), log["block_number"], log["log_index"], tx if len(tx) == 64 else None, parties


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_dir):
    folder = data_dir / request.param

    def read(name):
        return pq.read_table(folder / f"{name}.parquet").to_pylist()

    d = SimpleNamespace(folder=str(folder), read=read, logs=read("raw_logs"), code=read("contract_code"))
    d.times = {r["block_number"]: r["timestamp"] for r in read("blocks")}
    d.head = max(d.times)
    d.decoded = [e for e in map(_decoded, d.logs) if e]
    d.valid = [e for e in d.decoded if e[2] is not None and e[4]]
    d.vaults = {bare(r["address"]) for r in d.code}
    return d


def _chunks(data):
    """(start, end, processed per kind, failed) of every chunk, per address and in block order."""
    first = {}
    for r in data.code:
        if r["code"] not in (None, "0x"):
            address = bare(r["address"])
            first[address] = min(r["block_number"], first.get(address, r["block_number"]))
    chunks, place = {}, {}
    for address, block in first.items():
        start = max(block - 5, 0)
        chunks[address] = [(s, min(s + CHUNK - 1, data.head), Counter(), Counter()) for s in range(start, data.head + 1, CHUNK)]
        place[address] = start
    for kind, address, block, _, tx, _ in data.decoded:
        if address not in place or block is None or not place[address] <= block <= data.head:
            continue
        _, _, processed, failed = chunks[address][(block - place[address]) // CHUNK]
        (processed if tx and block in data.times else failed)[kind] += 1
    return {address: c for address, c in chunks.items() if c}


def test_scan_by_event_keeps_deposits_of_known_contracts(spark, data):
    want = Counter(
        (log["address"], log["block_number"], log["log_index"], log["tx_hash"], log["data"])
        for log in data.logs
        if log["topics"] and log["topics"][0].lower() == DEPOSIT_TOPIC and bare(log["address"]) in data.vaults
        and log["block_number"] is not None and 0 <= log["block_number"] <= data.head
    )
    got = jobs.scan_logs_by_event(spark, data.folder).select("address", "block_number", "log_index", "tx_hash", "data")
    assert want and Counter(tuple(r) for r in got.collect()) == want


def test_times_and_names_of_events(spark, data):
    names = {bare(r["address"]): r["name"] for r in data.read("contracts")}
    timed, named = [], []
    for e in data.valid:
        seconds, name = data.times.get(e[2]), names.get(e[1])
        timed.append((*e[:5], None if seconds is None else utc(seconds), seconds is not None))
        named.append((*e[:5], UNKNOWN_CONTRACT if name is None else name))
    assert timed and rows_of(jobs.with_block_time(spark, data.folder).collect()) == rows_of(timed)
    assert rows_of(jobs.with_contract_name(spark, data.folder).collect()) == rows_of(named)


def test_blocks_to_fetch_are_those_without_a_time(spark, data):
    got = sorted(r[0] for r in jobs.blocks_to_fetch(spark, data.folder).collect())
    assert got == sorted({e[2] for e in data.valid} - data.times.keys())


def test_counts_of_logs_and_kinds(spark, data):
    logs, kinds = Counter(bare(log["address"]) for log in data.logs), Counter(e[1::-1] for e in data.decoded)
    want = [(a, n, *[kinds[a, k] for k in KINDS]) for a, n in logs.items()]
    assert rows_of(jobs.event_kind_counts(spark, data.folder).collect()) == rows_of(want)


def test_existing_keys_are_in_the_batch_and_in_the_store(spark, data):
    batch = {(e[0], e[1], e[4], *e[5]) for e in data.valid if e[2] in data.times and (e[0] != "transfer" or e[1] in data.vaults)}
    stored = set()
    for kind, table, columns in (
        ("deposit", "erc4626_deposits", ("vault", "tx_hash", "sender", "owner")),
        ("withdrawal", "erc4626_withdrawals", ("vault", "tx_hash", "sender", "receiver", "owner")),
        ("transfer", "share_transfers", ("token", "tx_hash", "from_addr", "to_addr")),
    ):
        stored.update((kind, *[bare(r[c]) for c in columns]) for r in data.read(table))
    want = [(*key, None)[:6] for key in batch & stored]
    assert want and rows_of(jobs.existing_keys(spark, data.folder).collect()) == rows_of(want)


def test_summary_and_progress_of_a_backfill(spark, data):
    summary, progress = [], []
    for address, chunks in _chunks(data).items():
        states, processed, failed = Counter(), Counter(), 0
        for n, (start, _, done, lost) in enumerate(chunks, 1):
            states["completed" if not lost else "partial" if done else "failed"] += 1
            processed, failed = processed + done, failed + lost.total()
            progress.append((address, start, n, 100 * n / len(chunks), processed.total(), failed))
        completed = states["completed"]
        summary.append((
            address, chunks[-1][1] - chunks[0][0] + 1, len(chunks), completed, states["partial"], states["failed"],
            *[processed[k] for k in KINDS], failed, 100 * completed / len(chunks), completed == len(chunks) and not failed,
        ))
    assert summary and rows_of(jobs.backfill_summary(spark, data.folder).collect()) == rows_of(summary)
    assert rows_of(jobs.backfill_progress(spark, data.folder).collect()) == rows_of(progress)


def test_ledger_rows_in_order(spark, data):
    want = [
        (bare(r["address"]), r["start_block"], r["end_block"], r["status"], r["events_processed"], r["events_failed"],
         r["events_processed"] + r["events_failed"])
        for r in data.read("indexer_coverage")
    ]
    got = [tuple(r) for r in jobs.coverage_ranges(spark, data.folder).collect()]
    assert rows_of(got) == rows_of(want)
    assert [r[:3] for r in got] == sorted(r[:3] for r in want)


def test_status_line_of_every_contract(spark, data):
    first, last, saved, done = {}, {}, {}, defaultdict(list)
    for r in data.code:
        address, has_code = bare(r["address"]), r["code"] not in (None, "0x")
        last[address] = max(last.get(address, (-1, False)), (r["block_number"], has_code))
        if has_code:
            first[address] = min(r["block_number"], first.get(address, r["block_number"]))
    for r in data.read("indexer_checkpoints"):
        if r["checkpoint_type"] == "backfill":
            at = (r["updated_at"], r["last_processed_block"])
            saved[bare(r["address"])] = max(at, saved.get(bare(r["address"]), at))
    for r in data.read("indexer_coverage"):
        if r["status"] == "completed" and r["end_block"] >= r["start_block"]:
            done[bare(r["address"])].append(r["end_block"])
    want = [
        (a, data.head, max(first[a] - 5, 0) if a in first else None, code, saved[a][1] if a in saved else None,
         max(done[a], default=None) if a in first else None)
        for a, (_, code) in last.items()
    ]
    got = jobs.indexer_status(spark, data.folder).drop("gap_count", "gap_blocks")
    assert want and rows_of(got.collect()) == rows_of(want)
