"""Indexing from a node's answers: only ranges read in full are recorded as done."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import rows_of
from vaultline import schemas
from vaultline.operators import node_answers
from vaultline.plans import indexing
from vaultline.plans.store import EventStore
from vaultline.sources.tables import TableFolder

RANGES = "address string, start_block long, end_block long"


def _requests(spark, rows):
    # made-up requests of one contract: (from, to, error)
    return spark.createDataFrame([(i, "0xA1", s, e, err, None) for i, (s, e, err) in enumerate(rows)], schemas.NODE_REQUESTS)


def test_unread_blocks_count_each_block_once(spark):
    asked = [(0, 12, None), (3, 5, None), (3, 5, None), (15, 19, "timeout"), (18, 40, None), (30, 29, None)]
    ranges = spark.createDataFrame([("a1", 5, 34), ("b2", 0, 3)], RANGES)
    got = rows_of(node_answers.chunk_reads(_requests(spark, asked), ranges, 10).collect())
    covered = {b for s, e, err in asked if err is None for b in range(s, e + 1)}
    want = [("a1", s, s + 9, sum(b not in covered for b in range(s, s + 10))) for s in (5, 15, 25)] + [("b2", 0, 3, 4)]
    assert got == rows_of(want)


def test_the_newest_answer_says_whether_a_log_stands(spark):
    def log(request, block_hash, removed):
        return (request, "0xa1", 7, block_hash, 0, "0x1", [], "0x", removed)

    rows = [log(1, "0xaa", False), log(2, "0xAA", True), log(1, "0xbb", True), log(3, "0xbb", False), log(3, "0xbb", False)]
    got = node_answers.standing_logs(spark.createDataFrame(rows, schemas.NODE_LOGS))
    assert got.count() == 1 and got.columns == [*schemas.RAW_LOGS.fieldNames()]


def test_only_full_chunks_are_recorded_and_a_second_run_adds_no_events(spark, data_dir, tmp_path):
    folder = str(data_dir / "sf0.01")
    t = TableFolder(spark, folder)
    store = EventStore(spark, str(tmp_path / "store"), snapshot=folder)
    logs = node_answers.standing_logs(t.read("node_logs"))
    inputs = indexing.ChainInputs(logs, t.blocks(), t.contracts(), t.contract_code())
    got = indexing.index_from_node(store, inputs, t.read("node_requests")).checkpoint()
    full, unread = got.where("unread_blocks = 0"), got.where("unread_blocks > 0")
    assert full.count() and unread.count() and full.where("status IS NULL").count() == 0
    assert unread.where("status IS NOT NULL OR events_processed IS NOT NULL").count() == 0
    key = ["address", "start_block", "end_block", "status", "events_processed", "events_failed"]
    assert rows_of(store.read_own("indexer_coverage").select(*key).collect()) == rows_of(full.select(*key).collect())
    stored = [store.read_own(n).count() for n in schemas.EVENT_TABLES.values()]
    assert sum(stored) > 0

    # splitting answered requests changes nothing
    half = F.floor((F.col("from_block") + F.col("to_block")) / 2)
    asked = t.read("node_requests")
    split = asked.withColumn("to_block", half).unionByName(asked.withColumn("from_block", half + 1))
    again = indexing.index_from_node(store, inputs, split)
    assert rows_of(again.collect()) == rows_of(got.collect())
    assert [store.read_own(n).count() for n in schemas.EVENT_TABLES.values()] == stored
