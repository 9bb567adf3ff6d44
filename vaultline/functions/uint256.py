"""256-bit unsigned words as exact text and as ``decimal(38,0)``.

Spark decimals stop at 38 digits, while a word can hold 78. A word is kept exact as its 64-digit hex
text; its decimal value is computed with built-in expressions when it fits and is null otherwise.
Exact base-10 text of a wide word needs arbitrary-precision integers, which only Python has, so that
one conversion runs as an Arrow-batched pandas UDF and only where the text is asked for.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 10**38 - 1, the largest decimal(38,0), as 32 lower-case hex digits.
_MAX_DECIMAL_LOW_HEX = "4b3b4ca85a86c47a098a223fffffffff"
_ZEROS_32 = "0" * 32
_TWO_POW_64 = "18446744073709551616"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_is_wide(word: Column | str) -> Column:
    """True when a 64-digit lower-case hex word is above 10**38 - 1 (does not fit decimal(38,0))."""
    w = _col(word)
    fits = (F.substring(w, 1, 32) == F.lit(_ZEROS_32)) & (
        F.substring(w, 33, 32) <= F.lit(_MAX_DECIMAL_LOW_HEX)
    )
    return ~fits


def word_to_decimal(word: Column | str) -> Column:
    """Value of a 64-digit lower-case hex word as decimal(38,0); null when it has over 38 digits.

    The low 128 bits are split into two 64-bit halves converted with ``conv``; the value is then
    ``hi * 2**64 + lo``, evaluated only for words that fit.
    """
    w = _col(word)
    hi = F.conv(F.substring(w, 33, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(w, 49, 16), 16, 10).cast("decimal(20,0)")
    value = F.try_add(F.try_multiply(hi, F.lit(_TWO_POW_64).cast("decimal(20,0)")), lo)
    return F.when(~word_is_wide(w), value.cast("decimal(38,0)"))


@F.pandas_udf(T.StringType())
def _hex_to_text(words: pd.Series) -> pd.Series:
    return words.map(lambda h: None if h is None else str(int(h, 16)))


def word_to_text(word: Column | str) -> Column:
    """Exact unsigned base-10 text of a hex word: no leading zeros, '0' for zero, up to 78 digits."""
    return _hex_to_text(_col(word))
