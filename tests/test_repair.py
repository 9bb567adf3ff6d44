"""Repaired tables hold what the logs say, against a plain comparison of every event with every stored row."""

from __future__ import annotations

from collections import Counter

import pytest

from vaultline.functions.hexcodec import bare_hex
from vaultline.operators import enrich
from vaultline.plans.indexing import ChainInputs
from vaultline.plans.repair import LOG, STORED_COLUMNS, repair_event_tables
from vaultline.plans.store import EventStore
from vaultline.schemas import EVENT_TABLES
from vaultline.sources.tables import TableFolder

ADDRESS = {"deposit": "vault", "withdrawal": "vault", "transfer": "token"}


def _bare(value):
    return value and value.lower().removeprefix("0x")


def _expected(events, stored):
    """Rows by kind; each event is looked up among all stored rows of its transaction."""
    out, backed = Counter(), set()
    for e in events:
        alike = [
            (i, s) for i, s in stored.get((e.kind, e.tx_hash), [])
            if (s["address"], *s["parties"]) == (e.address, e.party_1, e.party_2, e.party_3) and s["log_index"] in (e.log_index, None)
        ]
        backed |= {i for i, _ in alike}
        content = (e.log_index, e.block_number, e.amount_1_hex, e.amount_2_hex)
        change = "waiting" if e.ts_seconds is None else "added"
        if alike:
            change = "kept" if any((s["log_index"], *s["content"]) == content for _, s in alike) else "corrected"
        out[e.kind, e.address, e.tx_hash, e.log_index, e.block_number, change] += 1
    for (kind, tx_hash), rows in stored.items():
        for i, s in rows:
            if i not in backed:
                out[kind, s["address"], tx_hash, s["log_index"], s["content"][0], "removed"] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repairs_equal_a_plain_comparison_and_are_final(spark, data_dir, folder):
    tables = TableFolder(spark, str(data_dir / folder))
    inputs = ChainInputs.from_folder(tables)
    store = EventStore.fresh(spark, snapshot=tables.folder)
    outcomes = enrich.log_outcomes(inputs.logs, inputs.blocks, inputs.contracts, inputs.contract_code).where(
        "outcome IN ('record', 'missing_timestamp') AND (kind != 'transfer' OR is_vault)"
    )
    events = {(e.kind, e.address, e.tx_hash, e.log_index): e for e in outcomes.collect()}.values()
    stored, number = {}, 0
    for kind, table in EVENT_TABLES.items():
        columns = STORED_COLUMNS[kind]
        for r in store.read(table).collect():
            number += 1
            stored.setdefault((kind, _bare(r.tx_hash)), []).append((number, {
                "address": _bare(r[ADDRESS[kind]]),
                "log_index": r.log_index,
                "parties": [_bare(r[columns[c]]) if c in columns else None for c in ("party_1", "party_2", "party_3")],
                "content": [r.block_number, *[_bare(r[columns[c]]) if c in columns else None for c in ("amount_1_hex", "amount_2_hex")]],
            }))

    found = Counter(map(tuple, repair_event_tables(store, inputs).collect()))
    assert found == _expected(events, stored)
    assert len({r[-1] for r in found}) == 5

    held = Counter()
    for kind, table in EVENT_TABLES.items():
        held.update((kind, *r) for r in store.read(table).select(bare_hex(ADDRESS[kind]), "tx_hash", "log_index", "block_number").collect())
    assert held == Counter(r[:-1] for r in found if r[-1] in ("kept", "corrected", "added"))
    removed = sum(n for r, n in found.items() if r[-1] == "removed")
    assert store.read("quarantined_events").select(*LOG).count() == removed

    parts = {table: store.parts(table) for table in EVENT_TABLES.values()}
    again = Counter(r[-1] for r in repair_event_tables(store, inputs).collect())
    assert again == {"kept": sum(held.values()), "waiting": sum(n for r, n in found.items() if r[-1] == "waiting")}
    assert parts == {table: store.parts(table) for table in EVENT_TABLES.values()}
