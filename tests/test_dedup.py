"""Duplicate keys: the default key against stored rows, and the log key."""

from __future__ import annotations

from tests import builders as b
from vaultline import schemas
from vaultline.operators import dedup, enrich


def _records(spark, rows):
    return enrich.deposit_records(b.logs(spark, rows), b.blocks(spark, [1, 2]), b.contracts(spark))


def _stored(spark, records_df):
    from pyspark.sql import functions as F

    return records_df.withColumn("created_at", F.current_timestamp())


def X():
    return b.deposit(1, 0, b.tx(1), assets=100)


def Y():
    """Same default key as X, other amount and log index."""
    return b.deposit(1, 1, b.tx(1), assets=200)



def _keys(rows):
    return sorted((r["log_index"], int(r["assets"])) for r in rows)


def test_duplicate_cases(spark):
    x, y = X(), Y()
    cases = [
        ([], [x, y], [(0, 100), (1, 200)], [(0, 100), (1, 200)]),
        ([x, y], [x, y], [], []),
        ([x], [x, y], [], [(1, 200)]),
        ([], [x, x], [(0, 100), (0, 100)], [(0, 100)]),
    ]
    for stored_rows, batch_rows, by_default, by_log in cases:
        batch = _records(spark, batch_rows)
        stored = _stored(spark, _records(spark, stored_rows)) if stored_rows else _stored(spark, batch.limit(0))
        assert _keys(dedup.new_rows(batch, stored, "deposit").collect()) == by_default
        # a batch proven small takes the broadcast semi-join path: same rows
        assert dedup.small_batch([batch])
        small = dedup.new_rows(batch, stored, "deposit", broadcast_batch=True)
        assert _keys(small.collect()) == by_default
        new_keys = dedup.new_by_log_key(dedup.log_keys(batch, "deposit"), dedup.stored_log_keys(stored, "deposit"))
        got = sorted(r["log_index"] for r in new_keys.collect())
        assert got == [k for k, _ in by_log]


def test_a_batch_of_many_keys_is_not_small(spark):
    assert not dedup.small_batch([spark.range(200_000)])


def test_rerun_after_append_returns_nothing(spark):
    batch = _records(spark, [X(), Y(), b.deposit(2, 0, b.tx(2))])
    first = dedup.new_rows(batch, _stored(spark, batch.limit(0)), "deposit")
    stored = _stored(spark, first)
    assert dedup.new_rows(batch, stored, "deposit").count() == 0


def _default_keys(deposits):
    """Keys of deposits in the layout of all kinds."""
    others = {kind: deposits.sparkSession.createDataFrame([], schemas.TABLES[t]) for kind, t in schemas.EVENT_TABLES.items()}
    return dedup.stored_default_keys(others | {"deposit": deposits})


def test_stored_keys_compare_without_case(spark):
    batch = _records(spark, [X()])
    from pyspark.sql import functions as F

    upper = _stored(spark, batch).withColumn("vault", F.upper("vault")).withColumn("tx_hash", F.concat(F.lit("0x"), "tx_hash"))
    assert dedup.new_rows(batch, upper, "deposit").count() == 0
    assert dedup.existing_keys_of(_default_keys(batch), _default_keys(upper)).count() == 1


def test_amount_conflicts_and_orphans(spark):
    batch = _records(spark, [X()])
    from pyspark.sql import functions as F

    stored = _stored(spark, batch).withColumn("assets_hex", F.lit("0" * 63 + "1"))
    conflicts = dedup.stored_amount_conflicts(stored, batch).collect()
    assert len(conflicts) == 1 and conflicts[0]["batch_assets_hex"] == b.word(100)
    gone = _stored(spark, _records(spark, [b.deposit(2, 0, b.tx(9))]))
    orphans = dedup.orphans_of(_default_keys(gone), _default_keys(batch)).collect()
    assert [r["tx_hash"] for r in orphans] == [b.tx(9)[2:]]


def test_duplicate_raw_logs_differing(spark):
    same = b.deposit(1, 0, b.tx(1))
    changed = b.deposit(1, 0, b.tx(1), assets=5)
    raw = b.logs(spark, [same, same, b.deposit(2, 0, b.tx(2)), (changed[0].upper().replace("0X", "0x"),) + changed[1:]])
    got = {r["block_number"]: r for r in dedup.duplicate_raw_logs(raw).collect()}
    assert list(got) == [1] and got[1]["copies"] == 3 and got[1]["differing"]
