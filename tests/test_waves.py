"""A backfill in waves: wherever it stops, the next run goes on, and the end is that of an unstopped run."""

from __future__ import annotations

import pytest

from tests.compare import rows_of
from vaultline import jobs
from vaultline.plans.indexing import ChainInputs
from vaultline.plans.store import EventStore
from vaultline.plans.waves import backfill_in_waves, wave_starts
from vaultline.schemas import EVENT_TABLES
from vaultline.sources.tables import TableFolder

LEDGER = ["address", "start_block", "end_block", "status", "events_processed", "events_failed"]


def _stored(store):
    events = {t: rows_of(store.read_own(t).drop("created_at").collect()) for t in EVENT_TABLES.values()}
    return rows_of(store.read_own("indexer_coverage").select(*LEDGER).collect()), events


class Stopped(EventStore):
    """A store whose process ends at the given write."""

    def __init__(self, *args, last):
        super().__init__(*args)
        self.last, self.writes = last, []

    def append(self, name, rows):
        self.writes.append(name)
        if self.writes.count(name) > self.last.get(name, 99):
            raise KeyboardInterrupt(name)
        super().append(name, rows)


def test_any_stop_ends_like_an_unstopped_run(spark, data_dir, tmp_path):
    tables = TableFolder(spark, str(data_dir / "sf0.001"))
    inputs = ChainInputs.from_folder(tables)
    whole = EventStore(spark, str(tmp_path / "whole"), tables.folder)
    backfill_in_waves(whole, inputs, waves=3)
    expected = _stored(whole)
    assert expected[0] == rows_of(jobs.chunk_status(spark, tables.folder).select(*LEDGER).collect())

    # stopped after a finished wave and the next wave's events, before its ledger rows
    root = str(tmp_path / "stopped")
    with pytest.raises(KeyboardInterrupt):
        backfill_in_waves(Stopped(spark, root, tables.folder, last={"indexer_coverage": 1}), inputs, waves=3)
    resumed = EventStore(spark, root, tables.folder)
    finished = resumed.read_own("indexer_coverage").count()
    assert 0 < finished < len(expected[0])
    backfill_in_waves(resumed, inputs, waves=3, most=1)
    assert finished < resumed.read_own("indexer_coverage").count() < len(expected[0])
    backfill_in_waves(resumed, inputs, waves=3)
    assert _stored(resumed) == expected
    parts = [resumed.parts(t) for t in EVENT_TABLES.values()]
    backfill_in_waves(resumed, inputs, waves=3)
    assert _stored(resumed) == expected and parts == [resumed.parts(t) for t in EVENT_TABLES.values()]


def test_waves_hold_about_equally_many_logs(spark):
    blocks = [None] + [b for b in range(0, 100_000, 100)] + [42] * 500
    starts = wave_starts(spark.createDataFrame([(b,) for b in blocks], "block_number bigint"), 3)
    assert starts == [5_000, 50_000]
    assert wave_starts(spark.createDataFrame([], "block_number bigint"), 3) == []
