"""The filter audit against a plain walk of every document through every order of the filters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from tests.llm.conftest import prose
from vaultline.llm.filter_audit import filter_interactions, packed_outcomes, unpacked

LABELS = "doc_id bigint, quality int, toxic int"
DOCS = "doc_id bigint, text string, lang string, mask string, part string"


def failures(texts):
    firsts, out = {}, []
    for i, text in texts:
        firsts[text or ""] = min(i, firsts.get(text or "", i))
    for i, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i > firsts[text],
        }
        out.append({f for f, fails in tests.items() if fails})
    return out


def test_every_order_equals_a_walk_through_the_filters(spark, odd_texts):
    distinct = " ".join(f"w{i}" for i in range(150))
    texts = odd_texts + [distinct, distinct, distinct + " #", distinct.upper(), prose(3, 200), prose(3, 200) + " | NO", "#" * 9, "ABC"]
    ids = list(range(len(texts)))
    texts, ids, langs = texts + [distinct], ids + [11], ["en", None, "", "de"]
    rows = [(i, t, langs[i % 4], "x", "y") for i, t in zip(ids, texts)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in ids if i % 5] + [(1, 1, 0), (None, 1, 1), (6, None, None), (99, 1, 1)]
    good, toxic = ({r[0] for r in labels if r[c] == 1} for c in (1, 2))

    expected, shapley = defaultdict(Counter), Counter()
    for (i, _, lang, _, _), failed in zip(rows, failures(list(zip(ids, texts)))):
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, name in enumerate(order, 1):
                counts, removed = expected[lang or "", order, step], name in failed and not gone
                counts["redundant"] += name in failed and gone
                counts["unique_fails"] += failed == {name}
                gone |= name in failed
                counts["removed"] += removed
                counts["kept"] += not gone
                counts["good_lost"] += removed and i in good
                counts["toxic_lost"] += removed and i in toxic
                shapley[lang or "", name] += removed

    found = filter_interactions(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == 3 * 600
    for r in found:
        counts = expected[r["part"], r["filter_order"], r["step"]]
        assert {c: r[c] for c in counts} == counts
        assert r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]]


def test_large_counts_stay_in_their_fields():
    many = 2**62
    fields = unpacked(many * packed_outcomes(0b11111) + 5 * packed_outcomes(0))
    assert (fields[:, 0] == [5, many, 0, 0]).all() and (fields[:, 1:] == [5, 0, many, 0]).all()


def test_no_documents(spark):
    assert filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
