"""Table checks, checkpoint compaction and the approximate aggregates, against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
import re

from pyspark.sql import functions as F

from vaultline import jobs, schemas
from vaultline.operators import coverage

T0 = dt.datetime(2024, 1, 1)
GOOD = "ab" * 20  # made-up addresses
UPPER = "AB" * 20
SHORT = "ab" * 19


def _ledger_rows():
    # made-up ledger rows, some of them deliberately broken
    return [
        (GOOD, 0, 4999, "completed", 10, 0, T0, T0),
        (UPPER, 5000, 9999, "COMPLETED", 1, 0, T0, T0),
        (SHORT, 10000, 9000, "done", -1, 0, T0, T0),
        (GOOD, -5, 100, "partial", 0, -2, T0, T0),
        (None, 1, 2, None, 0, 0, T0, None),
    ]


def _checkpoint_rows():
    # made-up checkpoints: a tie on updated_at, mixed case, a bad type
    return [
        (GOOD, "backfill", 100, "", "completed", T0, T0),
        (UPPER, "backfill", 300, "", "partial", T0, T0 + dt.timedelta(hours=1)),
        (GOOD, "backfill", 200, "", "completed", T0, T0 + dt.timedelta(hours=1)),
        (GOOD, "realtime", 50, "", "", T0, T0),
        (GOOD, "live", 60, "", "", T0, T0),
    ]


def test_compaction_keeps_the_newest_row_per_address_and_type(spark):
    rows = _checkpoint_rows()
    got = sorted(
        (r.address, r.checkpoint_type, r.last_processed_block)
        for r in coverage.compact_checkpoints(spark.createDataFrame(rows, schemas.CHECKPOINTS)).collect()
    )
    newest = {}
    for r in rows:
        key = (r[0].lower(), r[1])
        rank = (r[6], r[2])  # latest updated_at, then the largest block
        if key not in newest or rank > newest[key][0]:
            newest[key] = (rank, r[2])
    assert got == sorted((a, t, v[1]) for (a, t), v in newest.items())
    assert (GOOD, "backfill", 300) in got


def test_approximate_aggregates_stay_within_their_error(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    deposits = jobs.deposit_records(spark, folder).dropDuplicates(["vault", "tx_hash", "log_index"])
    exact = {
        (r.vault, r.yyyymm): r.n
        for r in deposits.groupBy("vault", "yyyymm").agg(F.countDistinct("owner").alias("n")).collect()
    }
    approx = {(r.vault, r.yyyymm): r.owners for r in jobs.distinct_depositors_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    # rsd 0.01: four standard deviations, and never more than one off on tiny counts
    assert all(abs(approx[k] - n) <= max(1, 0.04 * n) for k, n in exact.items())

    amounts = {}
    for r in deposits.where("assets IS NOT NULL").select("vault", "assets").collect():
        amounts.setdefault(r.vault, []).append(float(r.assets))
    for r in jobs.deposit_size_quantiles_approx(spark, folder).collect():
        values = sorted(amounts[r.vault])
        n = len(values)
        assert r.deposits == n
        slack = math.ceil(n / 10000) + 1
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            assert got in values
            rank = values.index(got)
            assert abs(rank - q * n) <= slack + values.count(got)


def test_store_is_found_under_every_form_of_its_path(spark, tmp_path):
    from vaultline.plans.store import EventStore
    from vaultline.schemas import TABLES

    for root in (f"file:{tmp_path}/a", f"file://{tmp_path}/b", f"{tmp_path}/c"):
        store = EventStore(spark, root)
        assert not store.has_own("indexer_checkpoints")
        store.append("indexer_checkpoints", spark.createDataFrame([], TABLES["indexer_checkpoints"]))
        assert store.has_own("indexer_checkpoints"), root
