"""Hex text as column expressions.

Raw logs carry ``0x``-prefixed hex in any case; stored rows hold bare lower-case hex. Everything
here is a built-in Spark expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_WIDTH = 40
HASH_WIDTH = 64

_PREFIX = r"^0[xX]"
_ONLY_HEX = r"^[0-9a-fA-F]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bare_hex(c: Column | str) -> Column:
    """Lower-case text without its ``0x``/``0X`` prefix; the key form used to compare addresses."""
    return F.lower(F.regexp_replace(_col(c), _PREFIX, ""))


def hex_bad(c: Column | str, width: int) -> Column:
    """True when a non-null value is longer than ``width`` digits or holds a non-hex character."""
    stripped = F.regexp_replace(_col(c), _PREFIX, "")
    return F.coalesce(
        (F.length(stripped) > width) | ~stripped.rlike(_ONLY_HEX),
        F.lit(False),
    )


def normalize_hex(c: Column | str, width: int) -> Column:
    """Bare lower-case hex left-padded with zeros to ``width``; null when the value is bad.

    ``lpad`` would silently cut an over-long value, so the length is checked first and such values
    become null instead of being shortened.
    """
    stripped = F.regexp_replace(_col(c), _PREFIX, "")
    return F.when(~hex_bad(c, width), F.lpad(F.lower(stripped), width, "0"))


def topic_address(topics: Column | str, i: int) -> Column:
    """Address held in indexed topic ``i``: its last 40 hex digits, lower-case."""
    return F.lower(F.substring(F.get(_col(topics), i), 27, ADDRESS_WIDTH))


def data_word(data: Column | str, i: int) -> Column:
    """Word ``i`` (0-based) of a log's data: 64 hex digits after the ``0x``, lower-case."""
    return F.lower(F.substring(_col(data), 3 + HASH_WIDTH * i, HASH_WIDTH))
