"""Reading logs, block times and code from a chain node, spread over Spark tasks.

``spark.read.format("chain_logs")`` is a Python data source. Its input partitions are block windows
(``max_range`` blocks each) over the requested addresses, and each task fetches its windows with
``eth_getLogs``. When the node refuses a window (too many results, or rate limiting) the window is
halved and *both* halves are fetched, down to single blocks; a refused block is retried a bounded
number of times. A window that still fails is not dropped silently: it comes out as one
row with ``window_ok = false`` and the error, so a pipeline can leave those blocks uncovered
and repair them later while every other window commits.

Block times, contract names and code are looked up with :func:`node_lookups`, from the executors.

The endpoint is a URL. ``http://`` and ``https://`` speak JSON-RPC. ``replay:<file>`` answers from a
JSON file of recorded replies keyed by method and parameters, so reads can be repeated without a
node. Archived logs need no node: :func:`archived_logs` gives them in the same shape.

A request rate is shared by dividing it among the tasks of a read, so all of them together keep to it,
however many run at the same time.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators.decode import scan_logs

LOG_WINDOW_SCHEMA = (
    "address string, block_number bigint, log_index bigint, tx_hash string, topics array<string>, "
    "data string, fetched_at timestamp, window_start bigint, window_end bigint, window_ok boolean, "
    "window_error string"
)

Transport = Callable[[str, list], object]

#: Tasks that ask one node at the same time, unless another number is given.
CONNECTIONS = 8


class NodeError(RuntimeError):
    """An error answer of the node (the request reached it and was refused)."""


def request_key(method: str, params: list) -> str:
    """Key of a request in a replay file: method and parameters as compact JSON."""
    return json.dumps([method, params], sort_keys=True, separators=(",", ":"))


def http_transport(url: str, timeout: float = 30.0) -> Transport:
    def call(method: str, params: list):
        body = json.dumps({"jsonrpc": "2.0", "id": 1, "method": method, "params": params}).encode()
        req = urllib.request.Request(url, body, {"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                answer = json.loads(resp.read())
        except urllib.error.HTTPError as err:
            # nodes also refuse wide ranges and frequent requests by HTTP status
            raise NodeError(f"HTTP {err.code}: {err.read(500).decode(errors='replace')}") from err
        if answer.get("error"):
            raise NodeError(str(answer["error"].get("message", answer["error"])))
        return answer.get("result")

    return call


def replay_transport(path: str) -> Transport:
    with open(path) as f:
        replies = json.load(f)

    def call(method: str, params: list):
        key = request_key(method, params)
        if key not in replies:
            raise NodeError(f"no recorded reply for {key}")
        reply = replies[key]
        if isinstance(reply, dict) and "error" in reply:
            raise NodeError(str(reply["error"]))
        return reply

    return call


def paced(call: Transport, seconds: float) -> Transport:
    """``call`` with its requests at least so many seconds apart."""
    due = time.monotonic()

    def wait_and_call(method: str, params: list):
        nonlocal due
        time.sleep(max(0.0, due - time.monotonic()))
        due = time.monotonic() + seconds
        return call(method, params)

    return wait_and_call


def make_transport(endpoint: str) -> Transport:
    if endpoint.startswith("replay:"):
        return replay_transport(endpoint.removeprefix("replay:"))
    if endpoint.startswith(("http://", "https://")):
        return http_transport(endpoint)
    raise ValueError(f"unsupported endpoint {endpoint!r}")


def _int(v) -> int | None:
    if v is None:
        return None
    return int(v, 16) if isinstance(v, str) else int(v)


def log_row(log: dict, fetched_at: dt.datetime, start: int, end: int) -> tuple:
    return (
        log.get("address"),
        _int(log.get("blockNumber")),
        _int(log.get("logIndex")),
        log.get("transactionHash"),
        list(log.get("topics") or []),
        log.get("data"),
        fetched_at,
        start,
        end,
        True,
        None,
    )


def fetch_window(
    call: Transport,
    addresses: list[str],
    start: int,
    end: int,
    min_range: int = 1,
    retries: int = 3,
    pause: float = 0.5,
    topics: list[str] | None = None,
) -> Iterator[tuple]:
    """Rows of all logs of ``addresses`` in ``[start, end]``, of the event signatures ``topics`` if given.

    Refused windows are halved and both halves fetched. A window that fails at the smallest size after
    ``retries`` tries becomes one ``window_ok = false`` row. When that happens to ``retries`` windows in a
    row, the node refuses more than sizes, and what is left is reported the same way without asking. A
    network error (no answer at all) is retried on the same window, since a smaller one would not help.
    """
    pending, failed_in_a_row = [(start, end)], 0
    asked = {"address": addresses} | ({"topics": [topics]} if topics else {})
    while pending:
        s, e = pending.pop()
        logs, error = None, None
        for attempt in range(1, retries + 1):
            try:
                logs, error = call("eth_getLogs", [asked | {"fromBlock": hex(s), "toBlock": hex(e)}]), None
                break
            except (NodeError, OSError) as err:
                error = err
                if isinstance(err, NodeError) and e - s + 1 > min_range:
                    break
                if attempt < retries:
                    time.sleep(pause * attempt)
        if error is None:
            failed_in_a_row = 0
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            for log in logs or []:
                yield log_row(log, now, s, e)
        elif isinstance(error, NodeError) and e - s + 1 > min_range:
            mid = s + (e - s + 1) // 2
            pending += [(mid, e), (s, mid - 1)]
        else:
            yield (None, None, None, None, None, None, None, s, e, False, str(error))
            failed_in_a_row += 1
            if failed_in_a_row >= retries:
                for left_start, left_end in reversed(pending):
                    yield (None, None, None, None, None, None, None, left_start, left_end, False, str(error))
                return


class ChainLogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.addresses = [a.strip() for a in options["addresses"].split(",") if a.strip()]
        self.from_block = int(options["from_block"])
        self.to_block = int(options["to_block"])
        self.max_range = int(options.get("max_range", 5000))
        self.min_range = int(options.get("min_range", 1))
        self.topics = [t.strip().lower() for t in options.get("topics", "").split(",") if t.strip()]
        self.max_addresses = int(options.get("max_addresses", 100))
        self.retries = int(options.get("retries", 3))
        self.pause = float(options.get("pause_seconds", 0.5))
        self.rate = float(options.get("requests_per_second", 0))
        self.max_partitions = int(options.get("max_partitions", CONNECTIONS if self.rate else 0))

    def windows(self) -> list[tuple[int, int]]:
        out, s = [], self.from_block
        while s <= self.to_block:
            e = min(s + self.max_range - 1, self.to_block)
            out.append((s, e))
            s = e + 1
        return out

    def partitions(self):
        """One partition per window and group of addresses; with max_partitions, runs of windows."""
        windows, n = self.windows(), self.max_addresses
        groups = [self.addresses[i : i + n] for i in range(0, len(self.addresses), n)]
        per = 1
        if self.max_partitions and groups:
            per = max(1, -(-len(windows) * len(groups) // self.max_partitions))
        parts = [(g, windows[i : i + per]) for g in groups for i in range(0, len(windows), per)]
        return [InputPartition((*part, len(parts) / self.rate if self.rate else 0)) for part in parts]

    def read(self, partition):
        addresses, windows, apart = partition.value
        call = paced(make_transport(self.endpoint), apart)
        for s, e in windows:
            yield from fetch_window(call, addresses, s, e, self.min_range, self.retries, self.pause, self.topics)


class ChainLogSource(DataSource):
    """``spark.read.format("chain_logs")`` with options endpoint, addresses (comma-separated),
    from_block, to_block (inclusive), and optionally topics (comma-separated event signatures),
    max_range, min_range, max_addresses (contracts per request), retries, pause_seconds,
    requests_per_second (of all tasks together) and max_partitions (about this many tasks, each
    fetching a run of consecutive windows: it bounds the requests in flight against one node)."""

    @classmethod
    def name(cls) -> str:
        return "chain_logs"

    def schema(self) -> str:
        return LOG_WINDOW_SCHEMA

    def reader(self, schema):
        return ChainLogReader(self.options)


def read_chain_logs(spark, endpoint: str, addresses: list[str], from_block: int, to_block: int, **options) -> DataFrame:
    """Logs of ``addresses`` in ``[from_block, to_block]`` read from a node, with window status."""
    spark.dataSource.register(ChainLogSource)
    reader = spark.read.format("chain_logs").option("endpoint", endpoint)
    reader = reader.option("addresses", ",".join(addresses))
    reader = reader.option("from_block", str(from_block)).option("to_block", str(to_block))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


#: Call data of the ERC-20 ``name()`` function: its 4-byte selector, with no arguments.
NAME_CALL_DATA = "0x06fdde03"


def decode_name(result: str | None) -> str | None:
    """The text returned by ``name()``: an ABI-encoded dynamic string, or a ``bytes32`` (older
    tokens) padded with zero bytes. None for an empty or undecodable answer."""
    if not result or result == "0x":
        return None
    raw = bytes.fromhex(result.removeprefix("0x"))
    try:
        if len(raw) == 32:
            return raw.rstrip(b"\x00").decode("utf-8")
        offset = int.from_bytes(raw[:32], "big")
        length = int.from_bytes(raw[offset : offset + 32], "big")
        text = raw[offset + 32 : offset + 32 + length]
        if len(text) != length:
            return None
        return text.decode("utf-8")
    except (UnicodeDecodeError, ValueError):
        return None


def node_lookups(endpoint: str, requests_per_second: float, connections: int = CONNECTIONS):
    """A node, as :mod:`vaultline.plans.lookups` asks it, behind an endpoint.

    ``connections`` tasks ask at the same time, and together keep to ``requests_per_second``. A request that
    gets no answer or an error counts as refused, except that a contract whose ``name()`` fails has no name.
    """
    requests = {
        "time": lambda address, block: ("eth_getBlockByNumber", [hex(block), False]),
        "name": lambda address, block: ("eth_call", [{"to": address, "data": NAME_CALL_DATA}, "latest"]),
        "code": lambda address, block: ("eth_getCode", [address, hex(block)]),
    }
    values = {"time": lambda block: block and str(_int(block["timestamp"])), "name": decode_name, "code": lambda code: code}

    def node(lookup: str, keys: DataFrame) -> DataFrame:
        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            call = paced(make_transport(endpoint), connections / requests_per_second)
            for batch in batches:
                rows = []
                for address, block in zip(batch["address"], batch["block_number"]):
                    address, block = address or None, None if pd.isna(block) else int(block)
                    value, refused = None, False
                    try:
                        value = values[lookup](call(*requests[lookup](f"0x{address}", block)))
                    except (NodeError, OSError) as error:
                        refused = "execution reverted" not in str(error)
                    rows.append((address, block, value, refused))
                frame = pd.DataFrame(rows, columns=["address", "block_number", "value", "refused"])
                yield frame.astype({"block_number": "Int64"})

        spread = keys.select("address", "block_number").repartition(connections)
        return spread.mapInPandas(ask, "address string, block_number bigint, value string, refused boolean")

    return node


def archived_logs(logs: DataFrame, bounds: DataFrame, max_range: int = 5000) -> DataFrame:
    """Archived logs of contracts in the shape of a node's: each once, in windows of ``max_range`` blocks.

    ``bounds`` has one row per contract: address, deployment_block, head_block. Windows count from the first
    deployment.
    """
    first, head = bounds.agg(F.min("deployment_block"), F.max("head_block")).first()
    start = F.lit(first) + F.floor((F.col("block_number") - F.lit(first)) / max_range) * max_range
    once = scan_logs(logs, bounds.select("address"), F.lit(first), F.lit(head)).withColumn("address", F.concat(F.lit("0x"), bare_hex("address")))
    return once.dropDuplicates(["address", "block_number", "log_index", "tx_hash"]).select(
        "*",
        start.alias("window_start"),
        F.least(start + max_range - 1, F.lit(head)).alias("window_end"),
        F.lit(True).alias("window_ok"),
        F.lit(None).cast("string").alias("window_error"),
    )
