"""Merging the small files that many appends leave in the event tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.dedup import ADDRESS_COLUMN
from vaultline.plans.store import SNAPSHOT, EventStore
from vaultline.schemas import EVENT_TABLES

#: Size that merged files are meant to have.
FILE_BYTES = 256 << 20
#: Ending of the writes that merging makes.
MERGED = "merged"


def merge_months(store: EventStore, name: str, file_bytes: int = FILE_BYTES) -> list[int]:
    """Write each month of an event table anew in few files, sorted by address and block.

    Months in one file, and those that were merged and not appended to since, are left alone. Small months
    are written together, one file each; larger ones by themselves. Readers take in each of these writes at
    once, so they see every row once, and a merge that is stopped keeps what it finished. The files of a
    read-only snapshot below the store stay as they are. Returns the months.
    """
    parts = [p for p in store.parts(name) if p != SNAPSHOT]
    files = store.read_parts(name, parts, named=True).select("yyyymm", "part", "file", "file_bytes").distinct()
    months = files.groupBy("yyyymm").agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_bytes").alias("bytes"), F.collect_set("part").alias("parts")
    ).collect()
    due = [m for m in months if m["files"] > 1 and not (len(m["parts"]) == 1 and m["parts"][0].split("/")[0].endswith(MERGED))]
    small = [m for m in due if m["bytes"] <= file_bytes]
    for group in [small, *[[m] for m in due if m not in small]]:
        if group:
            replaced = [p for m in group for p in m["parts"]]
            files_each = 1 if group is small else min(math.ceil(group[0]["bytes"] / file_bytes), group[0]["files"] - 1)
            store.rewrite(name, replaced, store.read_parts(name, replaced), files_each, MERGED)
    return sorted(m["yyyymm"] for m in due)


def stored_files(store: EventStore) -> DataFrame:
    """Rows, block range and number of files of each address and month of the event tables."""
    out = None
    for kind, name in EVENT_TABLES.items():
        rows = store.read_parts(name, store.parts(name), named=True)
        held = rows.groupBy(F.lit(name).alias("table_name"), "yyyymm", F.col(ADDRESS_COLUMN[kind]).alias("address")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.count_distinct("file").alias("files"),
        )
        out = held if out is None else out.unionByName(held)
    return out
