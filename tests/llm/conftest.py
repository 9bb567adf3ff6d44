"""Rows made up for the tests: ordinary words, and the odd cases that every operator must take."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, row string, id string"


def prose(seed: int, words: int) -> str:
    """Invented words with a long tail."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sa"]) for _ in range(rng.randint(1, 5))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table, with further columns that clash with the operators' own."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, None, None, None, "x", "y", "z") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, repeated and very long texts, and characters beyond the basic plane."""
    return [None, "", " \n\t ", "word", "word", "a" * 20_000, prose(1, 30_000), "\U0001f600 é\x00 ß", "a\n\na\n", prose(2, 60), prose(2, 60)]
