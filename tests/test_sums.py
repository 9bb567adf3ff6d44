"""Totals near the limit of decimal(38,0): exact where they fit, null and never 0 where they do not."""

from __future__ import annotations

from decimal import Decimal
from vaultline.operators.analytics import holder_counts, top_depositors

BIG = 9 * 10**37


def test_supply_that_does_not_fit_is_unknown(spark):
    rows = [("t", "a", Decimal(BIG), False), ("t", "b", Decimal(BIG), False), ("u", "a", None, True)]
    balances = spark.createDataFrame(rows, "token string, holder string, balance decimal(38,0), wide boolean")
    assert {r["token"]: (r["holders"], r["supply"]) for r in holder_counts(balances).collect()} == {"t": (2, None), "u": (0, Decimal(0))}


def test_largest_depositor_ranks_first(spark):
    rows = [("v", "whale", Decimal(BIG), str(i), i) for i in range(2)] + [("v", "other", Decimal(BIG), "9", 9)]
    deposits = spark.createDataFrame(rows, "vault string, owner string, assets decimal(38,0), tx_hash string, log_index bigint")
    assert [(r["owner"], r["total"]) for r in top_depositors(deposits).orderBy("rank").collect()] == [("whale", None), ("other", Decimal(BIG))]
