"""Chunking, chunk assignment, chunk status and the bucketed range join."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaultline.operators import chain, chunks as ch
from vaultline import schemas
from tests import builders as b


def _ranges(spark, rows):
    return spark.createDataFrame(rows, "address string, start_block bigint, end_block bigint")


def test_chunk_cases(spark):
    got = ch.block_chunks(_ranges(spark, [("a", 7, 20), ("b", 7, 7), ("c", 8, 7)]), 5).orderBy("address", "chunk_no")
    assert [(r[0], r[1], r[2], r[3]) for r in got.collect()] == [
        ("a", 0, 7, 11), ("a", 1, 12, 16), ("a", 2, 17, 20), ("b", 0, 7, 7)
    ]


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 10_000), st.integers(-10, 30_000), st.integers(1, 7000))
def test_chunks_tile_their_range(spark, start, length, size):
    end = start + length
    got = ch.block_chunks(_ranges(spark, [("a", start, end)]), size).orderBy("start_block").collect()
    if end < start:
        assert got == []
        return
    assert got[0]["start_block"] == start and got[-1]["end_block"] == end
    for prev, nxt in zip(got, got[1:]):
        assert nxt["start_block"] == prev["end_block"] + 1
    assert all(r["end_block"] - r["start_block"] + 1 <= size for r in got)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 40_000), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(0, 40_000), st.integers(0, 12_000)), min_size=1, max_size=5))
def test_bucketed_range_join_equals_brute_force(spark, blocks, ranges):
    events = spark.createDataFrame([("a", x) for x in blocks], "address string, block_number bigint")
    rng = [(s, s + n) for s, n in ranges]
    got = ch.assign_to_ranges(events, _ranges(spark, [("a", s, e) for s, e in rng]), 5000)
    want = sorted((x, s, e) for x in blocks for s, e in rng if s <= x <= e)
    assert sorted((r["block_number"], r["range_start"], r["range_end"]) for r in got.collect()) == want


def test_ranges_of_very_different_lengths_in_one_join(spark, monkeypatch):
    rng = [("a", 0, 20_600_000), ("a", 4_999, 5_000), ("a", 100, 80_099), ("a", 100, 80_100), ("b", 7, 2_000_000), ("b", 9, 8)]
    events = [(x, n) for x in "abc" for n in (0, 7, 100, 4_999, 5_000, 5_001, 80_099, 80_100, 2_000_001, 20_600_000)]
    want = sorted((x, n, s, e) for x, n in events for y, s, e in rng if x == y and s <= n <= e)
    for most in (ch.MAX_BROADCAST_KEYS, 0):
        monkeypatch.setattr(ch, "MAX_BROADCAST_KEYS", most)
        got = ch.assign_to_ranges(spark.createDataFrame(events, "address string, block_number bigint"), _ranges(spark, rng))
        assert got.columns == ["address", "block_number", "range_start", "range_end"]
        assert sorted(tuple(r) for r in got.collect()) == want


def test_status_rule(spark):
    cases = [(True, 0, 0, "completed"), (True, 5, 0, "completed"), (True, 5, 1, "partial"),
             (True, 0, 1, "failed"), (False, 5, 0, "partial"), (False, 0, 0, "failed")]
    df = spark.createDataFrame([c[:3] for c in cases], "ok boolean, p long, f long")
    got = df.select(ch.status_of(F.col("p"), F.col("f"), F.col("ok"))).collect()
    assert [r[0] for r in got] == [c[3] for c in cases]


def test_empty_chunk_is_completed_and_events_land_in_their_chunk(spark):
    raw = b.logs(spark, [b.deposit(112, 0, b.tx(1)), b.deposit(300, 0, b.tx(2)), b.deposit(301, 0, None)])
    code = b.code(spark, [(b.VAULT, 0, "0x"), (b.VAULT, 105, "0x60")])
    blks = b.blocks(spark, [112, 300, 301, 350])
    from vaultline.operators import enrich

    ranges = ch.range_bounds(chain.bounds(code, blks))
    grid = ch.block_chunks(ranges, 100)
    found = ch.chunk_totals_of(enrich.log_outcomes(raw, blks, b.contracts(spark), code), grid, ranges, 100)
    totals = {r["start_block"]: r for r in found.collect()}
    assert sorted(totals) == [100, 200, 300]
    assert totals[100]["status"] == "completed" and totals[100]["events_processed"] == 1
    assert totals[200]["status"] == "completed" and totals[200]["events_processed"] == 0
    assert totals[300]["status"] == "partial" and totals[300]["events_failed"] == 1
    assert totals[300]["end_block"] == 350


def test_deployment_cases(spark):
    rows = [("0xAA", 0, "0x"), ("0xaa", 100, "0x60"), ("0xbb", 5, "0x60"), ("0xcc", 3, "0x60"),
            ("0xdd", 10, "0x60"), ("0xdd", 20, None), ("0xee", 0, None)]
    got = {r["address"]: r for r in chain.deployment_blocks(spark.createDataFrame(rows, schemas.CONTRACT_CODE)).collect()}
    assert got["aa"]["deployment_block"] == 95 and got["aa"]["code_at_head"]
    assert got["bb"]["deployment_block"] == 0 and got["cc"]["deployment_block"] == 0
    assert got["dd"]["code_at_head"] is False
    assert got["ee"]["deployment_block"] is None


def test_code_as_of(spark):
    code = spark.createDataFrame(
        [("0xAA", 0, "0x"), ("0xaa", 100, "0x60"), ("0xaa", 200, None), ("0xaa", 300, "0x61")], schemas.CONTRACT_CODE
    )
    probes = spark.createDataFrame([("aa", b) for b in (0, 99, 100, 250, 300, 999)] + [("bb", 5)],
                                   "address string, block_number bigint")
    got = {(r[0], r[1]): r[2] for r in chain.code_as_of(probes, code).collect()}
    assert got == {("aa", 0): "0x", ("aa", 99): "0x", ("aa", 100): "0x60", ("aa", 250): None,
                   ("aa", 300): "0x61", ("aa", 999): "0x61", ("bb", 5): None}
