"""Decoding, validation and enrichment on hand-written logs, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests import builders as b
from vaultline.functions.signatures import DEPOSIT_TOPIC
from vaultline.operators import decode, enrich


def _outcomes(spark, rows, block_numbers=(1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0)):
    return enrich.log_outcomes(
        b.logs(spark, rows), b.blocks(spark, block_numbers), b.contracts(spark), b.code(spark)
    )


def test_decoding_cases(spark):
    max_word = (1 << 256) - 1
    rows = [
        b.deposit(1, 0, b.tx(1)),                                    # plain record
        b.deposit(2, 0, b.tx(2), extra=b.word(7)),                    # third word ignored
        b.deposit(3, 0, b.tx(3), assets=max_word),                    # exact in hex, decimal null
        (b.VAULT, 4, 0, b.tx(4), [DEPOSIT_TOPIC, b.topic(b.ALICE)], "0x" + b.word(1) + b.word(2), b.FETCHED),
        (b.VAULT, 4, 1, b.tx(5), b.deposit(4, 1, "")[4], "0x" + b.word(1), b.FETCHED),  # one word
        (b.VAULT, 4, 2, b.tx(6), b.deposit(4, 2, "")[4], "0x" + b.word(1) + b.word(2)[:32], b.FETCHED),
        (b.VAULT, 5, 0, b.tx(7), b.transfer(5, 0, "")[4] + [b.topic("ff")], "0x", b.FETCHED),  # NFT
        b.transfer(5, 1, b.tx(8), frm=b.ZERO),                        # mint kept
        (b.VAULT, 6, 0, b.tx(9), [], "0x", b.FETCHED),                # no topic
        (b.VAULT, 6, 1, b.tx(10), [b.topic("1")], "0x", b.FETCHED),   # unknown signature
        b.deposit(None, 0, b.tx(11)),                                 # no block number
        b.deposit(7, 0, None),                                        # no hash
        b.deposit(0, 0, b.tx(12)),                                    # block 0 is a block
        b.deposit(99, 0, b.tx(13)),                                   # block time unknown
        b.deposit(8, 0, b.tx(14), address="0x" + "EE" * 20),          # no name: Unknown Contract
    ]
    out = {
        (r["block_number"], r["log_index"]): r
        for r in _outcomes(spark, rows).collect()
    }
    assert out[(1, 0)]["outcome"] == "record"
    assert out[(2, 0)]["outcome"] == "record"
    assert out[(3, 0)]["outcome"] == "record"
    assert out[(4, 0)]["outcome"] == "malformed"
    assert out[(4, 1)]["outcome"] == "malformed"
    assert out[(4, 2)]["outcome"] == "malformed"
    assert out[(5, 0)]["outcome"] == "malformed"
    assert out[(5, 1)]["outcome"] == "record"
    assert (6, 0) not in out and (6, 1) not in out
    assert out[(None, 0)]["outcome"] == "invalid_structure"
    assert out[(7, 0)]["outcome"] == "invalid_structure"
    assert out[(0, 0)]["outcome"] == "record"
    assert out[(99, 0)]["outcome"] == "missing_timestamp"
    assert out[(8, 0)]["contract_name"] == "Unknown Contract"
    assert out[(1, 0)]["contract_name"] == "Made-up Vault"

    deposits = {r["block_number"]: r for r in enrich.records(_outcomes(spark, rows), "deposit").collect()}
    assert deposits[3]["assets"] is None and deposits[3]["assets_hex"] == "f" * 64
    assert int(deposits[1]["assets"]) == 100 and int(deposits[1]["shares"]) == 90
    assert deposits[1]["sender"] == b.ALICE and deposits[1]["owner"] == b.BOB
    assert deposits[1]["vault"] == "a1" * 20 and deposits[1]["tx_hash"] == b.tx(1)[2:]
    assert deposits[1]["yyyymm"] == 202401


def test_rejects_law_records_plus_failed_rejects_equal_decoded(spark):
    rows = [b.deposit(1, 0, b.tx(1)), b.withdrawal(2, 0, b.tx(2)), b.transfer(3, 0, b.tx(3)),
            b.deposit(None, 1, b.tx(4)), b.transfer(99, 0, b.tx(5)), b.withdrawal(4, 1, None)]
    raw = b.logs(spark, rows)
    blocks = b.blocks(spark, [1, 2, 3, 4])
    decoded = decode.decoded_events(raw).count()
    records = sum(
        f(raw, blocks, b.contracts(spark)).count()
        for f in (enrich.deposit_records, enrich.withdrawal_records)
    ) + enrich.transfer_records(raw, blocks, b.contracts(spark), b.code(spark)).count()
    failed = enrich.rejected_logs(raw, blocks, b.contracts(spark), b.code(spark)).where(
        "counts_as_failed"
    ).count()
    assert decoded == records + failed == 6


def test_transfers_of_other_contracts_are_rejected_without_a_failure(spark):
    raw = b.logs(spark, [b.transfer(1, 0, b.tx(1), address=b.OTHER_VAULT), b.transfer(1, 1, b.tx(1)), b.deposit(1, 2, b.tx(1), address=b.OTHER_VAULT)])
    found = enrich.rejected_logs(raw, b.blocks(spark, [1]), b.contracts(spark), b.code(spark)).collect()
    assert [(r["log_index"], r["reason"], r["counts_as_failed"]) for r in found] == [(0, "not_a_vault", False)]


def test_repeated_block_rows_do_not_multiply_records(spark):
    raw = b.logs(spark, [b.deposit(1, 0, b.tx(1)), b.deposit(1, 0, b.tx(1))])
    blocks = b.blocks(spark, [1, 1, 1])
    assert enrich.deposit_records(raw, blocks, b.contracts(spark)).count() == 2


def test_hex_case_and_prefix_do_not_change_records(spark):
    upper = b.deposit(1, 0, b.tx(171).upper().replace("0X", "0x"), address=b.VAULT.upper().replace("0X", "0x"))
    plain = b.deposit(1, 0, b.tx(171))
    blocks = b.blocks(spark, [1])
    got = [
        enrich.deposit_records(b.logs(spark, [r]), blocks, b.contracts(spark)).drop("ts").collect()
        for r in (upper, plain)
    ]
    assert got[0] == got[1]


def test_normalize_flags_but_never_cuts(spark):
    rows = [("0x" + "a" * 41, 1, 0, "0X" + "B" * 62, [], "0x", b.FETCHED),
            ("0x" + "zz" * 20, 1, 1, None, [], "0x", b.FETCHED)]
    out = decode.normalize_logs(b.logs(spark, rows)).orderBy("log_index").collect()
    assert out[0]["address"] is None and out[0]["address_bad"]
    assert out[0]["tx_hash"] == "00" + "b" * 62 and not out[0]["tx_hash_bad"]
    assert out[1]["address"] is None and out[1]["address_bad"]
    assert out[1]["tx_hash"] is None and not out[1]["tx_hash_bad"]


def test_scan_law_adjacent_ranges_union(spark):
    rows = [b.deposit(n, 0, b.tx(n)) for n in range(1, 30)] + [b.deposit(5, 1, b.tx(99), address=b.OTHER_VAULT)]
    raw = b.logs(spark, rows)
    whole = decode.scan_logs(raw, [b.VAULT.upper()], 3, 20).collect()
    parts = decode.scan_logs(raw, ["a1" * 20], 3, 10).collect() + decode.scan_logs(raw, [b.VAULT], 11, 20).collect()
    assert sorted(whole) == sorted(parts) and len(whole) == 18


def test_scan_pushes_block_range_to_parquet(spark, tmp_path):
    path = str(tmp_path / "raw_logs.parquet")
    b.logs(spark, [b.deposit(1, 0, b.tx(1))]).write.parquet(path)
    raw = spark.read.schema(b.schemas.RAW_LOGS).parquet(path)
    plan = decode.scan_logs(raw, [b.VAULT], 1, 5)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "block_number" in plan.split("PushedFilters")[1][:200]
