"""Gaps, open gaps, strategy, plan and checkpoints on hand-written ledgers, and against brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultline.operators import coverage as cov
from vaultline import schemas

ADDR = "a1" * 20
T0 = dt.datetime(2025, 1, 1)


def ledger(spark, rows, addr=ADDR):
    data = [(addr, s, e, status, 0, 0, T0, T0) for s, e, status in rows]
    return cov.ledger(spark.createDataFrame(data, schemas.COVERAGE))


def bounds(spark, lo=100, hi=199, addr=ADDR):
    return spark.createDataFrame([(addr, lo, hi, True)], "address string, deployment_block bigint, head_block bigint, code_at_head boolean")


def walk_gaps(rows, lo, hi):
    """The original walk, written as a plain loop."""
    usable = sorted(
        [r for r in rows if r[2] in ("completed", "failed", "partial") and r[1] >= r[0]],
        key=lambda r: (r[0], r[1], r[2]),
    )
    if not usable:
        return [(lo, hi, "missing")]
    out, prev = [], lo - 1
    for s, e, status in usable:
        if s > prev + 1:
            out.append((prev + 1, s - 1, "missing"))
        if status in ("failed", "partial"):
            out.append((s, e, status))
        prev = e
    if prev < hi:
        out.append((prev + 1, hi, "missing"))
    return out


def block_by_block(rows, lo, hi):
    """Open blocks labelled one by one, then merged into runs."""
    label = {}
    for blk in range(lo, hi + 1):
        cover = {st_ for s, e, st_ in rows if e >= s and s <= blk <= e}
        if "completed" in cover:
            continue
        label[blk] = "failed" if "failed" in cover else "partial" if "partial" in cover else "missing"
    runs = []
    for blk in sorted(label):
        if runs and runs[-1][1] == blk - 1 and runs[-1][2] == label[blk]:
            runs[-1] = (runs[-1][0], blk, label[blk])
        else:
            runs.append((blk, blk, label[blk]))
    return runs


CASES = [
    ([], [(100, 199, "missing")], [(100, 199, "missing")]),
    ([(100, 199, "completed")], [], []),
    ([(100, 149, "completed")], [(150, 199, "missing")], [(150, 199, "missing")]),
    ([(120, 139, "completed"), (160, 199, "completed")], [(100, 119, "missing"), (140, 159, "missing")],
     [(100, 119, "missing"), (140, 159, "missing")]),
    ([(100, 119, "partial"), (140, 159, "failed"), (160, 199, "completed")],
     [(100, 119, "partial"), (120, 139, "missing"), (140, 159, "failed")],
     [(100, 119, "partial"), (120, 139, "missing"), (140, 159, "failed")]),
    ([(100, 149, "failed"), (100, 149, "completed"), (150, 199, "completed")], [(100, 149, "failed")], []),
    ([(100, 199, "completed"), (120, 129, "completed")], [(130, 199, "missing")], []),
    ([(50, 59, "completed"), (300, 309, "completed")], [(60, 299, "missing")], [(100, 199, "missing")]),
]


def _gaps(spark, rows):
    g = cov.coverage_gaps(ledger(spark, rows), bounds(spark)).orderBy("gap_no").collect()
    return [(r["start_block"], r["end_block"], r["reason"]) for r in g]


def _open(spark, rows):
    g = cov.open_gaps(ledger(spark, rows), bounds(spark)).orderBy("start_block").collect()
    return [(r["start_block"], r["end_block"], r["reason"]) for r in g]


def test_gap_cases(spark):
    for rows, walk, open_ in CASES:
        assert _gaps(spark, rows) == walk, rows
        assert _open(spark, rows) == open_, rows


def test_gap_fill_plan_labels(spark):
    g = cov.coverage_gaps(ledger(spark, CASES[4][0]), bounds(spark))
    labels = [r["label"] for r in cov.gap_fill_plan(g).orderBy("plan_rank").collect()]
    assert labels == ["Gap 3: failed (20 blocks)", "Gap 1: partial (20 blocks)", "Gap 2: missing (20 blocks)"]


_range = st.tuples(
    st.integers(40, 240), st.integers(0, 60), st.sampled_from(["completed", "failed", "partial", "COMPLETED"])
).map(lambda t: (t[0], t[0] + t[1] - 5, t[2]))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_range, max_size=6))
def test_gaps_match_loop_and_brute_force(spark, rows):
    assert _gaps(spark, rows) == walk_gaps(rows, 100, 199)
    usable = [r for r in rows if r[2] in ("completed", "failed", "partial")]
    assert _open(spark, rows) == block_by_block(usable, 100, 199)


STRATEGY_CASES = [
    (None, [], "fresh_start", 100),
    (None, [(100, 149, "failed")], "fresh_start", 100),
    (149, [], "fill_gaps", 100),
    (149, [(100, 149, "completed")], "fill_gaps", 150),
    (149, [(100, 199, "completed")], "resume_from_checkpoint", 150),
    (199, [(100, 199, "completed")], "resume_from_checkpoint", 199),
    (None, [(100, 199, "completed")], "resume_from_checkpoint", 200),
]


def test_resume_strategy_cases(spark):
    for cp, rows, strategy, start in STRATEGY_CASES:
        led, bnd = ledger(spark, rows), bounds(spark)
        summary = cov.coverage_summary(led, bnd, cov.coverage_gaps(led, bnd))
        cps = spark.createDataFrame(
            [] if cp is None else [("0x" + ADDR.upper(), "backfill", cp, "", "", T0, T0)], schemas.CHECKPOINTS
        )
        got = cov.resume_strategy(bnd, cov.latest_checkpoint(cps), summary).collect()[0]
        assert (got["strategy"], got["start_block"]) == (strategy, start), (cp, rows)
        assert got["should_resume"] == (strategy != "fresh_start")


def test_latest_checkpoint_newest_then_largest_block(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    rows = [
        (ADDR, "backfill", 10, "", "", t1, t1),
        ("0x" + ADDR, "backfill", 30, "", "completed", t2, t2),
        (ADDR.upper(), "backfill", 20, "", "", t2, t2),
        (ADDR, "realtime", 99, "", "", t2, t2),
    ]
    got = cov.latest_checkpoint(spark.createDataFrame(rows, schemas.CHECKPOINTS)).collect()
    assert len(got) == 1 and got[0]["last_processed_block"] == 30 and got[0]["address"] == ADDR
    compacted = cov.compact_checkpoints(spark.createDataFrame(rows, schemas.CHECKPOINTS))
    assert sorted(r["last_processed_block"] for r in compacted.collect()) == [30, 99]
    assert cov.compact_checkpoints(compacted).collect() == compacted.collect()


def test_completed_prefix(spark):
    rows = [(100, 120, "completed"), (121, 150, "completed"), (140, 160, "failed"), (170, 199, "completed")]
    got = cov.completed_prefix(ledger(spark, rows), bounds(spark)).collect()
    assert [(r["address"], r["prefix_end"]) for r in got] == [(ADDR, 150)]
    assert cov.completed_prefix(ledger(spark, [(101, 199, "completed")]), bounds(spark)).count() == 0
    nested = [(90, 130, "completed"), (100, 110, "completed"), (131, 140, "completed")]
    assert cov.completed_prefix(ledger(spark, nested), bounds(spark)).collect()[0]["prefix_end"] == 140
