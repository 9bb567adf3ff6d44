"""Near duplicates and repeated passages against brute force over all pairs and all substrings."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from tests.llm.conftest import prose
from vaultline.llm import near_duplicates
from vaultline.llm.components import connected_components
from vaultline.llm.near_duplicates import near_duplicate_components, one_of_each_group
from vaultline.llm.repeated_passages import remove_repeated_passages
from vaultline.llm.text import drop_staged, staged


def altered(text, seed, changes):
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes, linked):
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 0)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 400])
def test_near_duplicates_equal_all_pairs(documents, odd_texts, monkeypatch, block_shingles):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)  # the second splits the clusters
    base = [prose(s, 80) for s in range(20, 24)]
    texts = odd_texts + base + [altered(b, s, s % 6) for b in base for s in range(12)] + ["one two three", "One two THREE", "one two"]
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in near_duplicate_components(documents(texts)).collect()}
    sets = [shingles(t) for t in texts]
    linked = [
        (i, j)
        for i in range(len(texts))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    best = components(range(len(texts)), linked)
    assert found == {i: (len(s), best[i]) for i, s in enumerate(sets)}


def test_a_chain_of_similar_sets_is_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    # made-up sets of 20 along a line: each is similar to its two neighbours on either side only
    chain = [(i, 20, list(range(i, i + 20))) for i in range(0, 120)] + [(500 + i, 20, list(range(1000, 1019)) + [2000 + i]) for i in range(60)]
    sets = spark.createDataFrame(chain, "id bigint, size int, hashes array<bigint>")
    members = sets.selectExpr("id", "size AS shingles", "if(id < 500, 0L, 500L) AS cluster")
    found = connected_components(near_duplicates._verified_links(sets, members)).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 if i < 500 else 500 for i, _, _ in chain}


def test_one_document_of_each_group_stays(documents):
    text = prose(30, 50)
    docs = documents([text, text, altered(text, 1, 1), prose(31, 50), text, None, prose(32, 9), prose(32, 9)], [4, 2, 9, 5, None, None, 7, 7])
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1 for r in kept.collect())) == [-1, -1, 2, 5, 7]
    assert one_of_each_group(documents([])).count() == 0


def test_repeated_passages_equal_all_substrings(documents, odd_texts):
    shared, line = prose(40, 60), "é" * 99 + "x"
    texts = [t for t in odd_texts if len(t or "") < 30_000] + [
        prose(41, 50) + shared + prose(42, 50),
        shared + prose(43, 10),
        shared[:199],
        shared[5:206],
        line + line + prose(44, 20) + line,
        "abcdefg" * 100,
        *[prose(50 + i, 30) + shared[100 : 305 + i] + prose(70 + i, 30) for i in range(8)],
    ]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    want = {}
    for k, t in enumerate(data):
        gone = {j for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        want[k] = (bytes(b for j, b in enumerate(t) if j not in gone), sum(j - 1 not in gone for j in gone))
    for most_compared in (10_000, 3):  # the second splits nearly every group, down to single passages
        found = remove_repeated_passages(documents(texts), most_compared=most_compared).collect()
        assert {r["row"]["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in found} == want
    assert remove_repeated_passages(documents([])).count() == 0


def test_staged_copies_last_until_they_are_dropped(spark):
    copy = staged(spark.range(5).toDF("n"), "numbers")
    path = copy.inputFiles()[0].removeprefix("file://")
    assert copy.count() == 5 and os.path.exists(path)
    drop_staged(spark)
    assert not os.path.exists(path)
