"""Merged event tables hold the same rows in fewer, sorted files, at any moment."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vaultline.plans.merging import merge_months, stored_files
from vaultline.plans.store import EventStore
from vaultline.sources.tables import TableFolder

NAME = "erc4626_deposits"


def _rows(store):
    return Counter(map(tuple, store.read(NAME).collect()))


def _files(store):
    rows = store.read_parts(NAME, store.parts(NAME), named=True)
    return {r["yyyymm"]: r["n"] for r in rows.groupBy("yyyymm").agg(F.count_distinct("file").alias("n")).collect()}


@pytest.fixture
def store(spark, data_dir, tmp_path):
    """The stored deposits of a folder with repeated rows and nulls, in five appends."""
    store = EventStore(spark, str(tmp_path / "store"))
    rows = TableFolder(spark, str(data_dir / "odd")).deposits()
    for i in range(5):
        store.append(NAME, rows.where(F.pmod(F.xxhash64("tx_hash"), F.lit(5)) == i))
    return store


def test_merging_keeps_rows_and_is_done_once(spark, store):
    rows, before, reader = _rows(store), _files(store), store.read(NAME)
    months = merge_months(store, NAME)
    after = _files(store)
    assert _rows(store) == rows == Counter(map(tuple, reader.collect()))
    assert months == sorted(m for m, n in before.items() if n > 1) and months
    assert set(after.values()) == {1}
    merged = [r for r in stored_files(store).collect() if r["table_name"] == NAME]
    assert sum(r["rows"] for r in merged) == sum(rows.values()) and {r["files"] for r in merged} == {1}
    for file in spark.read.parquet(store.path(NAME) + f"/{store.parts(NAME)[0]}").inputFiles():
        order = [tuple(r) for r in spark.read.parquet(file).select("vault", "block_number").collect()]
        assert order == sorted(order)

    parts = store.parts(NAME)
    assert merge_months(store, NAME) == [] and store.parts(NAME) == parts
    store.append(NAME, store.read(NAME).where(F.col("yyyymm") == months[0]).limit(1))
    assert merge_months(store, NAME) == [months[0]]
    assert sum(_rows(store).values()) == sum(rows.values()) + 1


def test_large_months_are_written_in_ranges(store):
    rows, before = _rows(store), _files(store)
    large = merge_months(store, NAME, file_bytes=10_000)
    after = _files(store)
    assert _rows(store) == rows and any(n > 1 for n in after.values())
    assert all(after[m] < before[m] for m in large)
    assert merge_months(store, NAME, file_bytes=10_000) == []


def test_an_unfinished_merge_is_not_seen(store):
    rows, parts = _rows(store), store.parts(NAME)
    # what a write leaves that stopped before its end
    store.files.write(f"{store.path(NAME)}/write=stopped-merged/_replaced", "\n".join(parts))
    store.read_parts(NAME, parts).drop("yyyymm").limit(3).write.parquet(f"{store.path(NAME)}/write=stopped-merged/yyyymm=202401")
    assert _rows(store) == rows
    merge_months(store, NAME)
    assert _rows(store) == rows
