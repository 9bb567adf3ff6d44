"""Fetch delays per address and day, against a brute-force count over small made-up logs."""

from __future__ import annotations

import datetime as dt

from tests import builders as b
from vaultline.operators import monitoring


def _log(address, block, idx, fetched):
    return (address, block, idx, b.tx(block * 10 + idx), [b.DEPOSIT_TOPIC], "0x", fetched)


def test_fetch_lag_daily_counts_first_fetches(spark):
    t0 = dt.datetime(2024, 1, 1)  # block time of block b is BASE_TS + 12 * b
    rows = [
        _log(b.VAULT, 1, 0, t0 + dt.timedelta(seconds=60)),
        _log(b.VAULT, 1, 0, t0 + dt.timedelta(days=3)),  # fetched again later: counts once, first fetch
        _log(b.VAULT.upper().replace("0X", "0x"), 2, 1, t0 + dt.timedelta(hours=2)),  # same address, other case
        _log(b.VAULT, 3, 0, t0 + dt.timedelta(days=2)),  # a late fetch
        _log(b.VAULT, 14400, 0, t0 + dt.timedelta(days=2, seconds=30)),  # a block two days later
        _log(b.OTHER_VAULT, 4, 0, t0 + dt.timedelta(seconds=48)),
        _log(b.VAULT, 5, 0, t0),  # its block has no time: left out
        (b.VAULT, None, 9, None, [], "0x", t0),  # no block number: left out
    ]
    logs = b.logs(spark, rows)
    blocks = b.blocks(spark, [1, 2, 3, 4, 14400])
    got = {(r.address, r.day): r for r in monitoring.fetch_lag_daily(logs, blocks).collect()}

    vault, other = b.VAULT[2:], b.OTHER_VAULT[2:]
    day1, day3 = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    assert set(got) == {(vault, day1), (vault, day3), (other, day1)}
    delays = [60 - 12, 7200 - 24, 2 * 86400 - 36]
    r = got[(vault, day1)]
    assert (r.logs, r.refetched, r.over_1h, r.over_1d) == (3, 1, 2, 1)
    assert abs(r.mean_delay_s - sum(delays) / 3) < 1e-9 and r.max_delay_s == max(delays)
    r = got[(vault, day3)]
    assert (r.logs, r.refetched, r.max_delay_s, r.over_1h) == (1, 0, 30.0, 0)
    assert got[(other, day1)].max_delay_s == 0.0
