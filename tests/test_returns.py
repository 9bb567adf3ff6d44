"""Gains of withdrawals against a plain queue of deposits, and laws of the other returns."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import rows_of
from vaultline import jobs
from vaultline.operators import enrich, returns
from vaultline.sources.tables import TableFolder


def _expected(flows):
    """Withdrawals taken one by one from a queue of open deposits."""
    once = {(f.vault, f.dir, f.tx_hash, f.log_index): f for f in flows if f.assets is not None and f.shares}
    open_lots, rows = defaultdict(deque), []
    for f in sorted(once.values(), key=lambda f: (f.block_number, f.log_index, f.tx_hash)):
        lots = open_lots[f.vault, f.owner]
        if f.dir == 1:
            lots.append([f, int(f.shares)])
            continue
        left = int(f.shares)
        while left:
            lot = lots[0] if lots else [None, left]
            n = min(left, lot[1])
            left, lot[1], d = left - n, lot[1] - n, lot[0]
            if lots and not lot[1]:
                lots.popleft()
            rows.append((
                f.vault, f.owner, f.tx_hash, f.log_index, d and d.tx_hash, d and d.log_index, n,
                float(f.assets) * n / float(f.shares), d and float(d.assets) * n / float(d.shares),
                d and int((f.ts - d.ts).total_seconds()),
            ))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawals_take_the_oldest_deposits(spark, data_dir, folder):
    t = TableFolder(spark, str(data_dir / folder))
    flows = enrich.vault_flows(enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code()))
    want = _expected(flows.collect())
    assert rows_of(jobs.withdrawal_gains(spark, t.folder).collect()) == rows_of(want)


def test_an_excess_never_draws_on_later_deposits(spark):
    logs = b.logs(spark, [  # made-up: 10 in, 25 out, 30 in, 5 + 5 + 30 out
        b.deposit(200, 0, b.tx(1), shares=10), b.withdrawal(201, 0, b.tx(2), shares=25),
        b.deposit(202, 0, b.tx(3), shares=20), b.deposit(202, 1, b.tx(3), shares=10),
        b.withdrawal(203, 0, b.tx(4), shares=5), b.withdrawal(203, 1, b.tx(4), shares=5),
        b.withdrawal(204, 0, b.tx(5), shares=30),
    ])
    flows = enrich.vault_flows(enrich.log_outcomes(logs, b.blocks(spark, range(200, 205)), b.contracts(spark)))
    got = returns.withdrawal_gains(flows).collect()
    assert rows_of(got) == rows_of(_expected(flows.collect()))
    assert sorted(int(r.shares) for r in got) == [5, 5, 10, 10, 10, 10, 15]


def test_totals_beyond_38_digits(spark):
    big = 6 * 10**37
    logs = b.logs(spark, [  # made-up: three large deposits, taken out in two halves
        *[b.deposit(200 + i, 0, b.tx(1 + i), shares=big) for i in range(3)],
        *[b.withdrawal(203 + i, 0, b.tx(4 + i), shares=big + big // 2) for i in range(3)],
        *[b.transfer(200 + i, 1, b.tx(1 + i), value=big) for i in range(3)],
    ])
    blocks = b.blocks(spark, range(200, 207))
    flows = enrich.vault_flows(enrich.log_outcomes(logs, blocks, b.contracts(spark)))
    got = returns.withdrawal_gains(flows).collect()
    assert rows_of(got) == rows_of(_expected(flows.collect())) and len(got) == 5
    moves = enrich.transfer_records(logs, blocks, b.contracts(spark), b.code(spark))
    shares = returns.reward_shares(moves, F.timestamp_seconds(F.lit(b.BASE_TS + 12 * 203))).collect()
    assert [(r["holder"], r["share_seconds"], r["part"]) for r in shares] == [(b.BOB, pytest.approx(12 * 6 * big), 1.0)]


def test_parts_of_a_month_add_up_to_one(spark, data_dir):
    rows = jobs.reward_shares(spark, str(data_dir / "sf0.01")).groupBy("token", "yyyymm").sum("part").collect()
    assert rows and all(abs(r[2] - 1) < 1e-9 for r in rows)
