"""Small input tables built in tests. All addresses, hashes and amounts here are made up."""

from __future__ import annotations

import datetime as dt

from vaultline import schemas
from vaultline.functions.signatures import DEPOSIT_TOPIC, TRANSFER_TOPIC, WITHDRAW_TOPIC

VAULT = "0x" + "a1" * 20
OTHER_VAULT = "0x" + "b2" * 20
ALICE = "c3" * 20
BOB = "d4" * 20
ZERO = "0" * 40
FETCHED = dt.datetime(2024, 1, 1)
BASE_TS = 1704067200  # 2024-01-01T00:00:00Z


def topic(address_hex: str) -> str:
    return "0x" + address_hex.rjust(64, "0")


def word(value: int) -> str:
    return format(value, "064x")


def tx(n: int) -> str:
    return "0x" + format(n, "064x")


def deposit(block, idx, txn, sender=ALICE, owner=BOB, assets=100, shares=90, address=VAULT, extra=""):
    return (address, block, idx, txn, [DEPOSIT_TOPIC, topic(sender), topic(owner)],
            "0x" + word(assets) + word(shares) + extra, FETCHED)


def withdrawal(block, idx, txn, sender=ALICE, receiver=ALICE, owner=BOB, assets=50, shares=45, address=VAULT):
    return (address, block, idx, txn, [WITHDRAW_TOPIC, topic(sender), topic(receiver), topic(owner)],
            "0x" + word(assets) + word(shares), FETCHED)


def transfer(block, idx, txn, frm=ALICE, to=BOB, value=10, address=VAULT):
    return (address, block, idx, txn, [TRANSFER_TOPIC, topic(frm), topic(to)], "0x" + word(value), FETCHED)


def logs(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_LOGS)


def blocks(spark, numbers):
    return spark.createDataFrame([(b, BASE_TS + 12 * (b % 100000)) for b in numbers], schemas.BLOCKS)


def contracts(spark, rows=((VAULT, "Made-up Vault"),)):
    return spark.createDataFrame(list(rows), schemas.CONTRACTS)


def code(spark, rows=((VAULT, 0, "0x"), (VAULT, 100, "0x60"))):
    return spark.createDataFrame(list(rows), schemas.CONTRACT_CODE)
