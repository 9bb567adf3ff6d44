"""Daily value locked and depositor cohorts, against brute-force sums over small made-up records."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from vaultline.operators import analytics

A = "a1" * 20  # made-up vault addresses and owners
B = "b2" * 20
OWNERS = ["c3" * 20, "d4" * 20, "e5" * 20]
DAY0 = dt.datetime(2024, 1, 1, 10)
BIG = 10**38 - 1

RECORD_SCHEMA = (
    "vault string, owner string, tx_hash string, log_index bigint, assets decimal(38,0), "
    "shares decimal(38,0), ts timestamp, yyyymm int, block_number bigint"
)


def _rec(vault, owner, n, idx, assets, shares, days):
    ts = DAY0 + dt.timedelta(days=days)
    a = None if assets is None else Decimal(assets)
    s = None if shares is None else Decimal(shares)
    return (vault, owner, format(n, "064x"), idx, a, s, ts, ts.year * 100 + ts.month, 18_000_000 + days * 7200)


def _frames(spark):
    deposits = [
        _rec(A, OWNERS[0], 1, 0, 100, 90, 0),
        _rec(A, OWNERS[0], 1, 0, 100, 90, 0),  # the same log fetched twice
        _rec(A, OWNERS[1], 2, 3, 50, 40, 0),
        _rec(A, OWNERS[1], 3, 1, None, 7, 2),  # assets too wide for decimal(38,0)
        _rec(A, OWNERS[0], 4, 0, 30, 30, 40),
        _rec(A, OWNERS[2], 5, 0, 10, 10, 70),
        _rec(A, OWNERS[1], 6, 0, 5, 5, 71),
        _rec(B, OWNERS[0], 7, 0, BIG, 1, 1),
        _rec(B, OWNERS[0], 8, 0, BIG, 1, 3),  # the running total no longer fits
    ]
    withdrawals = [
        _rec(A, OWNERS[0], 9, 2, 60, 50, 2),
        _rec(A, OWNERS[1], 10, 0, 200, 150, 5),  # more out than in: negative value locked
        _rec(B, OWNERS[0], 11, 0, BIG, 1, 5),
    ]
    return (
        spark.createDataFrame(deposits, RECORD_SCHEMA),
        spark.createDataFrame(withdrawals, RECORD_SCHEMA),
        deposits,
        withdrawals,
    )


def _fit(v):
    return v if v is not None and abs(v) <= BIG else None


def _brute_tvl(deposits, withdrawals, head_day):
    events = {}
    for sign, rows in ((1, deposits), (-1, withdrawals)):
        for r in rows:
            events[(r[0], r[2], r[3], sign)] = (sign, r)
    by_day = defaultdict(list)
    for sign, r in events.values():
        by_day[(r[0], r[6].date())].append((sign, r))
    out = []
    for vault in sorted({k[0] for k in by_day}):
        days = sorted(d for v, d in by_day if v == vault)
        day, last = days[0], max(days[-1], head_day)
        tvl = supply = 0
        wide = 0
        while day <= last:
            evs = by_day.get((vault, day), [])
            na = sum(s * int(r[4]) for s, r in evs if r[4] is not None)
            ns = sum(s * int(r[5]) for s, r in evs if r[5] is not None)
            tvl, supply = tvl + na, supply + ns
            wide += sum(1 for _, r in evs if r[4] is None or r[5] is None)
            t, sp = _fit(tvl), _fit(supply)
            price = t / sp if t is not None and sp is not None and sp > 0 else None
            out.append((
                vault, day,
                sum(1 for s, _ in evs if s == 1), sum(1 for s, _ in evs if s == -1),
                _fit(na), _fit(ns), t, sp, price, wide,
            ))
            day += dt.timedelta(days=1)
    return out


def test_vault_tvl_daily_equals_brute_force(spark):
    d, w, drows, wrows = _frames(spark)
    head = DAY0 + dt.timedelta(days=75)
    got = analytics.vault_tvl_daily(analytics.flows(d, w), F.lit(head)).collect()
    rows = sorted(
        (
            r.vault, r.day, r.deposits, r.withdrawals,
            None if r.net_assets is None else int(r.net_assets),
            None if r.net_shares is None else int(r.net_shares),
            None if r.tvl_assets is None else int(r.tvl_assets),
            None if r.share_supply is None else int(r.share_supply),
            r.price, r.wide_rows,
        )
        for r in got
    )
    want = sorted(_brute_tvl(drows, wrows, head.date()))
    assert [r[:8] + r[9:] for r in rows] == [r[:8] + r[9:] for r in want]
    for g, x in zip(rows, want):
        assert (g[8] is None) == (x[8] is None) and (g[8] is None or abs(g[8] - x[8]) < 1e-12)
    # vault A: first event day to the head's day, quiet days included, one row per day
    assert sum(1 for r in rows if r[0] == A) == 76
    # vault B: a total above 38 digits is null, and a later total that fits again is exact
    b = {r[1]: r for r in rows if r[0] == B}
    assert b[dt.date(2024, 1, 4)][6] is None
    assert b[dt.date(2024, 1, 6)][6] == BIG


def test_vault_tvl_daily_on_a_day_that_overflows_stays_null(spark):
    d = spark.createDataFrame(
        [_rec(A, OWNERS[0], 1, 0, BIG, 1, 0), _rec(A, OWNERS[0], 2, 0, BIG, 1, 0)], RECORD_SCHEMA
    )
    w = spark.createDataFrame([_rec(A, OWNERS[0], 3, 0, BIG, 1, 1)], RECORD_SCHEMA)
    rows = sorted(analytics.vault_tvl_daily(analytics.flows(d, w), F.lit(DAY0)).collect(), key=lambda r: r.day)
    assert [r.net_assets for r in rows] == [None, Decimal(-BIG)]
    # the first day's net is unknown, so no later total can be known either
    assert [r.tvl_assets for r in rows] == [None, None]
    assert [int(r.share_supply) for r in rows] == [2, 1]


def _brute_cohorts(deposits):
    seen = {(r[0], r[2], r[3]): r for r in deposits}
    months = defaultdict(set)
    for r in seen.values():
        months[(r[0], r[1])].add(r[7])
    counts = defaultdict(int)
    for (vault, _), ms in months.items():
        for m in ms:
            counts[(vault, min(ms), m)] += 1
    out = []
    for (vault, c, m), n in counts.items():
        size = counts[(vault, c, c)]
        since = (m // 100 - c // 100) * 12 + m % 100 - c % 100
        out.append((vault, c, m, since, size, n, n / size))
    return sorted(out)


def test_depositor_cohorts_equals_brute_force(spark):
    d, _, drows, _ = _frames(spark)
    got = sorted(tuple(r) for r in analytics.depositor_cohorts(d).collect())
    assert got == _brute_cohorts(drows)
    # owner 1 of vault A first deposited in January and came back in March
    assert (A, 202401, 202403, 2, 2, 1, 0.5) in got


def test_share_balances_take_amounts_of_38_digits(spark):
    rows = [
        (A, "0" * 40, OWNERS[0], Decimal(BIG), format(1, "064x"), 0),  # mint of the largest amount that fits
        (A, OWNERS[0], OWNERS[1], Decimal(BIG - 5), format(2, "064x"), 0),
    ]
    t = spark.createDataFrame(
        rows, "token string, from_addr string, to_addr string, value decimal(38,0), tx_hash string, log_index bigint"
    )
    got = {r.holder: int(r.balance) for r in analytics.share_balances(t).collect()}
    assert got == {OWNERS[0]: 5, OWNERS[1]: BIG - 5}


MOVE_SCHEMA = (
    "vault string, kind string, tx_hash string, log_index bigint, ts timestamp, shares decimal(38,0), "
    "is_mint boolean, is_burn boolean"
)


def _move(vault, kind, n, idx, shares, days, mint=False, burn=False):
    return (vault, kind, format(n, "064x"), idx, DAY0 + dt.timedelta(days=days),
            None if shares is None else Decimal(shares), mint, burn)


def _brute_reconciliation(moves):
    seen = {(m[0], m[1], m[2], m[3]): m for m in moves}
    days = defaultdict(list)
    for m in seen.values():
        days[(m[0], m[4].date())].append(m)
    out = []
    for (vault, day), ms in days.items():
        def total(pick):
            return sum(int(m[5]) for m in ms if pick(m) and m[5] is not None)
        dep = total(lambda m: m[1] == "deposit")
        mint = total(lambda m: m[6])
        wd = total(lambda m: m[1] == "withdrawal")
        burn = total(lambda m: m[7])
        wide = sum(1 for m in ms if m[5] is None)
        out.append((
            vault, day,
            sum(1 for m in ms if m[1] == "deposit"), sum(1 for m in ms if m[1] == "withdrawal"),
            sum(1 for m in ms if m[6]), sum(1 for m in ms if m[7]),
            dep, mint, wd, burn, mint - dep, burn - wd, wide,
            mint == dep and burn == wd and wide == 0,
        ))
    return sorted(out)


def test_share_supply_reconciliation_equals_brute_force(spark):
    moves = [
        _move(A, "deposit", 1, 0, 90, 0),
        _move(A, "transfer", 1, 1, 90, 0, mint=True),
        _move(A, "transfer", 1, 1, 90, 0, mint=True),  # the same mint fetched twice
        _move(A, "withdrawal", 2, 0, 40, 1),
        _move(A, "transfer", 2, 1, 30, 1, burn=True),  # burns fall short of the withdrawal
        _move(A, "transfer", 3, 0, 5, 2, mint=True, burn=True),  # from zero to zero: both
        _move(B, "deposit", 4, 0, None, 0),  # shares too wide for decimal(38,0)
        _move(B, "transfer", 4, 1, 7, 0, mint=True),
    ]
    df = spark.createDataFrame(moves, MOVE_SCHEMA)
    got = sorted(
        tuple(int(v) if isinstance(v, Decimal) else v for v in r)
        for r in analytics.share_supply_reconciliation(df).collect()
    )
    assert got == _brute_reconciliation(moves)
    balanced = {(r[0], r[1]): r[-1] for r in got}
    assert balanced == {
        (A, dt.date(2024, 1, 1)): True,
        (A, dt.date(2024, 1, 2)): False,
        (A, dt.date(2024, 1, 3)): False,  # 5 minted and 5 burned, with no deposit or withdrawal
        (B, dt.date(2024, 1, 1)): False,
    }


def test_last_balance_of_each_holder_equals_share_balances(spark, data_dir):
    from pyspark.sql import Window

    from vaultline import jobs

    folder = str(data_dir / "sf0.001")
    history = jobs.holder_balance_history(spark, folder)
    last = Window.partitionBy("token", "holder").orderBy(F.col("day").desc())
    final = history.withColumn("n", F.row_number().over(last)).where("n = 1")
    got = sorted((r.token, r.holder, r.balance, r.wide) for r in final.collect())
    balances = jobs.share_balances(spark, folder)
    want = sorted((r.token, r.holder, r.balance, r.wide) for r in balances.collect())
    assert got == want and got
    # each holder's transfers add up over its days
    totals = history.groupBy("token", "holder").agg(F.sum("transfers").alias("transfers"))
    assert sorted(map(tuple, totals.collect())) == sorted(
        (r.token, r.holder, r.transfers) for r in balances.collect()
    )


def test_flows_from_record_tables_equal_the_single_pass_flows(spark, data_dir):
    from vaultline.operators import enrich
    from vaultline.sources.tables import TableFolder

    t = TableFolder(spark, str(data_dir / "sf0.001"))
    outcomes = enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())
    one_pass = enrich.vault_flows(outcomes)
    from_tables = analytics.flows(enrich.records(outcomes, "deposit"), enrich.records(outcomes, "withdrawal"))
    cols = analytics.FLOW_COLUMNS
    rows = sorted(map(tuple, one_pass.select(*cols).collect()), key=repr)
    assert rows and rows == sorted(map(tuple, from_tables.select(*cols).collect()), key=repr)


def test_a_deposit_takes_the_last_mint_before_it_or_the_first_after(spark):
    rows = [("a", 5, None), ("b", 1, 2), ("b", 4, 3), ("b", 5, None), ("b", 7, 9), ("c", 5, None), ("c", 8, 1), ("c", 9, 2)]
    events = [("v", t, i, "o", None if m else "1", m and str(m), m is None) for t, i, m in rows]
    schema = "vault string, tx_hash string, log_index bigint, owner string, shares_hex string, mint_hex string, is_deposit boolean"
    found = analytics.deposit_mint_consistency(spark.createDataFrame(events, schema)).collect()
    assert {r["tx_hash"]: (r["minted_hex"], r["matches"]) for r in found} == {"a": (None, False), "b": ("3", False), "c": ("1", True)}


def test_deposits_and_mints_from_record_tables_equal_the_single_pass_frame(spark, data_dir):
    from vaultline.operators import enrich
    from vaultline.sources.tables import TableFolder

    t = TableFolder(spark, str(data_dir / "sf0.001"))
    outcomes = enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())
    one_pass = enrich.deposits_and_mints(outcomes)
    from_tables = analytics.deposits_and_mints(
        enrich.records(outcomes, "deposit"), enrich.records(outcomes, "transfer")
    )
    cols = ["vault", "tx_hash", "log_index", "owner", "shares_hex", "mint_hex", "is_deposit"]
    rows = sorted(map(tuple, one_pass.select(*cols).collect()), key=repr)
    assert rows and rows == sorted(map(tuple, from_tables.select(*cols).collect()), key=repr)
