"""Broadcasting a join side only behind a check of its size.

A broadcast copies one side of a join to every executor, which is only safe when that side is known
to be small. The dimensions broadcast here (vault directories, bounds, code intervals: one row per
contract or per code change) grow with the number of contracts, not with the number of logs, but the
bound is still checked by counting rows before the hint is given. The count is taken on the
dimension's *inputs* when they bound it (a directory of contracts has at most as many rows as the
tables it is built from), which is a cheap metadata-backed scan with no shuffle. Beyond the bound
the plain join is returned, and Spark's adaptive execution (shuffled join, with skew splitting of
hot keys) takes over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rows of a dimension that is broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000
#: Most rows that are broadcast when they hold addresses or transaction hashes and grow with the logs: about
#: 150 bytes each, all of which pass through Spark's driver.
MAX_BROADCAST_KEYS = 100_000


def row_bound(frames: Sequence[DataFrame]) -> int:
    """Rows of the given frames together; each task sends its count, not its rows."""
    return sum(f.count() for f in frames)


def checked_broadcast(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    bounded_by: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``bounded_by``: frames whose rows together are at least the rows of ``df``; counting them is the
    check (for example the input tables of an aggregate or a join that never adds rows).
    """
    n = row_bound(bounded_by if bounded_by else [df])
    return F.broadcast(df) if n <= max_rows else df
