"""Positions, shortfalls and withdrawal peaks against plain loops over the same records."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from vaultline import jobs
from vaultline.functions.signatures import ZERO_ADDRESS
from vaultline.operators import enrich
from vaultline.sources.tables import TableFolder


def _outcomes(spark, folder):
    t = TableFolder(spark, str(folder))
    return enrich.log_outcomes(t.raw_logs(), t.blocks(), t.contracts(), t.contract_code())


def _in_order(rows, *kind):
    once = {(r.vault, *[r[k] for k in kind], r.tx_hash, r.log_index): r for r in rows}
    return sorted(once.values(), key=lambda r: (r.block_number, r.log_index, r.tx_hash))


def _expected_positions(moves):
    moves = _in_order(moves, "kind")
    first, last = {}, {}
    for m in moves:
        if m.kind != "transfer" and m.assets and m.shares:
            first.setdefault(m.vault, float(m.assets) / float(m.shares))
    held, wide = defaultdict(lambda: [0, 0.0, 0.0]), set()
    for m in moves:
        amounts = [m.shares] if m.kind == "transfer" else [m.assets, m.shares]
        if None in amounts:
            wide.update((m.vault, who) for who in (m.giver, m.taker))
            continue
        if m.kind != "transfer":
            if m.assets and m.shares:
                last[m.vault] = float(m.assets) / float(m.shares)
            who, side = (m.taker, 1) if m.kind == "deposit" else (m.giver, 2)
            held[m.vault, who][side] += float(m.assets)
            continue
        held[m.vault, m.taker][0] += int(m.shares)
        held[m.vault, m.giver][0] -= int(m.shares)
        if ZERO_ADDRESS not in (m.giver, m.taker) and m.giver != m.taker:
            price = last.get(m.vault, first.get(m.vault))
            for who, side in ((m.taker, 1), (m.giver, 2)):
                known = price is not None and held[m.vault, who][side] is not None
                held[m.vault, who][side] = held[m.vault, who][side] + float(m.shares) * price if known else None
    return {
        (vault, who): (shares, float(shares) * last[vault] if vault in last else None, paid_in, paid_out)
        for (vault, who), (shares, paid_in, paid_out) in held.items()
        if who != ZERO_ADDRESS and (vault, who) not in wide
    }


def _same(got, want):
    assert got.keys() == want.keys() and got
    for key, values in want.items():
        assert list(got[key]) == [v if v is None else pytest.approx(v, rel=1e-9) for v in values], key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_positions_follow_every_event(spark, data_dir, folder):
    want = _expected_positions(enrich.vault_moves(_outcomes(spark, data_dir / folder)).collect())
    got = jobs.holder_positions(spark, str(data_dir / folder)).collect()
    _same({(r.vault, r.holder): (None if r.shares is None else int(r.shares), *r[3:]) for r in got}, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shortfalls_use_the_price_just_before(spark, data_dir, folder):
    flows = enrich.vault_flows(_outcomes(spark, data_dir / folder)).where("assets IS NOT NULL AND shares IS NOT NULL")
    price, want = {}, {}
    for f in _in_order(flows.collect(), "dir"):
        if f.dir == 1 and f.assets and f.vault in price:
            expected = float(f.assets) / price[f.vault]
            want[f.vault, f.tx_hash, f.log_index] = (expected, float(f.shares) / expected)
        if f.assets and f.shares:
            price[f.vault] = float(f.assets) / float(f.shares)
    got = jobs.deposit_shortfalls(spark, str(data_dir / folder)).collect()
    _same({(r.vault, r.tx_hash, r.log_index): (r.expected_shares, r.obtained) for r in got}, want)
