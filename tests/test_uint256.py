"""256-bit words: decimal, overflow flag and exact text equal Python's integers."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultline.functions.uint256 import word_is_wide, word_to_decimal, word_to_text

EDGES = [0, 1, 10**38 - 1, 10**38, 2**64 - 1, 2**64, 2**128 - 1, 2**255, 2**256 - 1]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 2**256 - 1), min_size=1, max_size=200))
def test_words_match_python_integers(spark, values):
    values = values + EDGES
    df = spark.createDataFrame([(format(v, "064x"),) for v in values], "w string")
    got = df.select(word_to_decimal("w"), word_is_wide("w"), word_to_text("w")).collect()
    for v, (dec, wide, text) in zip(values, got):
        assert text == str(v)
        assert wide == (v >= 10**38)
        assert (dec is None) if wide else int(dec) == v
