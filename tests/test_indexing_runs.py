"""Indexing some vaults only, and runs in which a table cannot be written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from vaultline.plans import indexing
from vaultline.plans.store import EventStore


@pytest.fixture
def inputs(spark):
    # made-up logs of two vaults, 100 to 12,000
    other = b.OTHER_VAULT
    logs = [
        b.deposit(200, 0, b.tx(1)), b.transfer(200, 1, b.tx(1)), b.withdrawal(6000, 0, b.tx(2)),
        b.transfer(11000, 0, b.tx(3)), b.deposit(300, 0, b.tx(4), address=other),
    ]
    code = [(a, n, c) for a in (b.VAULT, other) for n, c in ((0, "0x"), (100, "0x60"))]
    return indexing.ChainInputs(
        b.logs(spark, logs), b.blocks(spark, [200, 300, 6000, 11000, 12000]), b.contracts(spark), b.code(spark, code)
    )


def _ledger(store):
    return {(r[0][:2], r[1]): (r[2], r[3]) for r in store.read_own("indexer_coverage").select(
        "address", "start_block", "status", "events_processed").collect()}


def test_one_vault_is_backfilled_within_given_blocks(spark, inputs, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    indexing.backfill(store, inputs, addresses=[b.VAULT.upper().replace("X", "x")], from_block=150, to_block=9000)
    assert _ledger(store) == {("a1", 150): ("completed", 2), ("a1", 5150): ("completed", 1)}
    assert store.read_own("share_transfers").count() == 1


def test_a_table_that_cannot_be_written_marks_only_chunks_with_its_events(spark, inputs, tmp_path, monkeypatch):
    store = EventStore(spark, str(tmp_path / "store"))
    append = EventStore.append

    def broken(self, name, rows):
        if name == "share_transfers":
            raise OSError("made-up full disk")
        append(self, name, rows)

    monkeypatch.setattr(EventStore, "append", broken)
    chunks = indexing.ch.block_chunks(indexing.ch.range_bounds(inputs.bounds()))
    result = indexing.run_chunks(store, inputs, chunks)
    assert result.errors == {"transfer": "made-up full disk"}
    assert _ledger(store) == {
        ("a1", 95): ("partial", 1), ("a1", 5095): ("completed", 1), ("a1", 10095): ("failed", 0),
        ("b2", 95): ("completed", 1), ("b2", 5095): ("completed", 0), ("b2", 10095): ("completed", 0),
    }
    assert store.read_own("erc4626_deposits").count() == 2 and store.read_own("erc4626_withdrawals").count() == 1
    monkeypatch.undo()
    repaired = indexing.fill_gaps(store, inputs)
    assert repaired.where(F.col("status") == "completed").count() == repaired.count() > 0
    assert store.read_own("share_transfers").count() == 2
    assert store.read_own("erc4626_deposits").count() == 2


def test_logs_meet_their_chunk_before_the_block_times(spark, inputs):
    chunks = spark.createDataFrame([(b.VAULT[2:], 100, 5000)], "address string, start_block long, end_block long")
    plan = indexing.placed_outcomes(inputs, chunks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_block") < plan.index("_bucket")
    assert "SinglePartition" not in plan
