"""The chain data source, through a transport that replays recorded node replies."""

from __future__ import annotations

import json

from vaultline import jobs
from vaultline.functions.hexcodec import bare_hex
from vaultline.operators import chain
from vaultline.sources.chain import NAME_CALL_DATA, decode_name, node_lookups, paced, read_chain_logs, request_key
from vaultline.sources.tables import TableFolder

VAULT = "0x" + "a1" * 20  # made-up address


def _log(block: int, idx: int) -> dict:
    # A made-up log as a node would return it.
    return {
        "address": VAULT,
        "blockNumber": hex(block),
        "logIndex": hex(idx),
        "transactionHash": "0x" + format(block * 10 + idx, "064x"),
        "topics": ["0x" + "dd" * 32],
        "data": "0x" + "00" * 32,
    }


def _get_logs(s: int, e: int) -> str:
    return request_key("eth_getLogs", [{"address": [VAULT], "fromBlock": hex(s), "toBlock": hex(e)}])


def test_refused_window_is_halved_and_nothing_is_lost(spark, tmp_path):
    replies = {
        _get_logs(1, 1000): {"error": "query returned more than 10000 results"},
        _get_logs(1, 500): [_log(10, 0), _log(400, 1)],
        _get_logs(501, 1000): [_log(900, 0)],
        _get_logs(1001, 1700): {"error": "query returned more than 10000 results"},
        _get_logs(1001, 1350): [_log(1200, 3)],
        _get_logs(1351, 1700): {"error": "rate limited"},
    }
    path = tmp_path / "replies.json"
    path.write_text(json.dumps(replies))
    df = read_chain_logs(
        spark, f"replay:{path}", [VAULT], 1, 1700, max_range=1000, min_range=500, retries=2, pause_seconds=0
    )
    rows = df.collect()
    got = sorted((r["block_number"], r["log_index"]) for r in rows if r["window_ok"])
    assert got == [(10, 0), (400, 1), (900, 0), (1200, 3)]
    failed = [(r["window_start"], r["window_end"]) for r in rows if not r["window_ok"]]
    assert failed == [(1351, 1700)]


def test_refusals_are_halved_down_to_one_block():
    from vaultline.sources.chain import NodeError, fetch_window

    held = {1: 2, 2: 2, 3: 2, 700: 1}  # made-up numbers of logs by block

    def strict(method, params):
        s, e = int(params[0]["fromBlock"], 16), int(params[0]["toBlock"], 16)
        logs = [_log(b, i) for b, n in held.items() if s <= b <= e for i in range(n)]
        if len(logs) > 2:
            raise NodeError("query returned more than 2 results")
        return logs

    rows = list(fetch_window(strict, [VAULT], 1, 1000, pause=0))
    assert all(r[9] for r in rows) and len(rows) == 7

    asked = []

    def closed(method, params):
        asked.append(params)
        raise NodeError("HTTP 401: no such key")

    rows = list(fetch_window(closed, [VAULT], 1, 1000, pause=0, retries=2))
    assert len(asked) < 20
    # every block is reported, none twice
    assert sorted(b for r in rows for b in range(r[7], r[8] + 1)) == list(range(1, 1001))


def test_http_refusals_count_as_refusals(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    import pytest

    from vaultline.sources.chain import NodeError, http_transport

    def refuse(req, timeout):
        raise urllib.error.HTTPError(req.full_url, 413, "too large", {}, io.BytesIO(b"range too wide"))

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    with pytest.raises(NodeError, match="413: range too wide"):
        http_transport("http://node.invalid")("eth_getLogs", [{}])


def _abi_string(text: str) -> str:
    data = text.encode()
    padded = data + b"\x00" * (-len(data) % 32)
    return "0x" + (32).to_bytes(32, "big").hex() + len(data).to_bytes(32, "big").hex() + padded.hex()


def test_network_errors_are_retried_on_the_same_window_then_reported():
    from vaultline.sources.chain import fetch_window

    calls = []

    def flaky(method, params):
        # a made-up transport: the connection drops twice, then the node answers
        calls.append((params[0]["fromBlock"], params[0]["toBlock"]))
        if len(calls) <= 2:
            raise ConnectionResetError("connection reset")
        return [_log(5, 0)]

    rows = list(fetch_window(flaky, [VAULT], 1, 1000, min_range=100, retries=3, pause=0))
    assert [(r[1], r[9]) for r in rows] == [(5, True)]
    assert set(calls) == {(hex(1), hex(1000))}  # never halved for a network error

    def down(method, params):
        raise TimeoutError("timed out")

    rows = list(fetch_window(down, [VAULT], 1, 1000, min_range=100, retries=2, pause=0))
    assert [(r[7], r[8], r[9]) for r in rows] == [(1, 1000, False)]


def test_lookups_of_a_node(spark, tmp_path):
    other, third = "0x" + "b2" * 20, "0x" + "c3" * 20  # made-up addresses and names
    name = lambda a: request_key("eth_call", [{"to": a, "data": NAME_CALL_DATA}, "latest"])
    replies = {
        request_key("eth_getBlockByNumber", [hex(10), False]): {"timestamp": hex(1704067200)},
        request_key("eth_getBlockByNumber", [hex(11), False]): None,
        request_key("eth_getBlockByNumber", [hex(12), False]): {"error": "too many requests"},
        name(VAULT): _abi_string("Made-up Vault ü"),
        name(other): "0x" + b"OLD".hex() + "00" * 29,
        name(third): {"error": "execution reverted"},
        request_key("eth_getCode", [VAULT, hex(7)]): "0x60",
    }
    (tmp_path / "replies.json").write_text(json.dumps(replies))
    node = node_lookups(f"replay:{tmp_path}/replies.json", requests_per_second=1000)

    def ask(lookup, rows):
        found = node(lookup, spark.createDataFrame(rows, "address string, block_number bigint")).collect()
        return {(r["address"], r["block_number"]): (r["value"], r["refused"]) for r in found}

    assert ask("time", [(None, 10), (None, 11), (None, 12)]) == {
        (None, 10): ("1704067200", False), (None, 11): (None, False), (None, 12): (None, True)
    }
    names = {VAULT: "Made-up Vault ü", other: "OLD", third: None}
    assert ask("name", [(a[2:], None) for a in names]) == {(a[2:], None): (n, False) for a, n in names.items()}
    assert ask("code", [(VAULT[2:], 7)]) == {(VAULT[2:], 7): ("0x60", False)}
    assert decode_name("0x") is None
    assert decode_name(_abi_string("x")[:-64]) is None


def test_all_tasks_together_keep_to_one_rate(spark, tmp_path):
    import time

    began = time.monotonic()
    call = paced(lambda method, params: time.monotonic() - began, 0.05)
    at = [call("m", []) for _ in range(5)]
    assert all(b - a >= 0.049 for a, b in zip(at, at[1:]))

    replies = {_get_logs(s, s + 9): [_log(s, 0)] for s in range(1, 400, 10)}
    (tmp_path / "replies.json").write_text(json.dumps(replies))
    for tasks in (2, 8):
        read = read_chain_logs(spark, f"replay:{tmp_path}/replies.json", [VAULT], 1, 400, max_range=10, requests_per_second=20, max_partitions=tasks)
        times = sorted(r["fetched_at"] for r in read.collect())
        assert len(times) == 40
        # each task may begin with one request at once
        assert (times[-1] - times[0]).total_seconds() >= (40 - tasks) / 20 * 0.9


def test_archived_logs_are_those_of_all_vaults(spark, data_dir):
    t = TableFolder(spark, str(data_dir / "odd"))
    found = jobs.read_chain(spark, t.folder).collect()
    bounds = chain.bounds(t.contract_code(), t.blocks()).collect()
    lo, hi, vaults = min(r["deployment_block"] for r in bounds), bounds[0]["head_block"], {r["address"] for r in bounds}
    key = [bare_hex("address").alias("address"), "block_number", "log_index", "tx_hash"]
    wanted = {tuple(r) for r in t.raw_logs().select(*key).collect() if r["address"] in vaults and r["block_number"] and lo <= r["block_number"] <= hi}
    assert len(found) == len(wanted) and {(r["address"][2:], *r[1:4]) for r in found} == wanted
    assert all(r["window_start"] <= r["block_number"] <= r["window_end"] <= hi for r in found)
