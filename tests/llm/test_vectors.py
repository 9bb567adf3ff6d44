"""Hard negatives and nearest neighbours against brute force over all pairs of small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm.hard_negatives import bit_planes, mine_hard_negatives, scores
from vaultline.llm.nearest_neighbours import hadamard, nearest_neighbours

#: The last two columns clash with names that the operators use.
SCHEMA = "vec_id bigint, embedding array<double>, label int, id string, vector string"


def vectors(seed, n, dims=20, copies=0):
    """Random vectors of any length, the first of them repeated under ids of its own."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(size=(n, dims)) * rng.uniform(0.2, 2, size=(n, 1))
    rows[1 : 1 + copies] = rows[0]
    return [(i, row.tolist(), int(rng.integers(3)), "x", "y") for i, row in enumerate(rows)]


def odd_rows(dims=20):
    nan, inf = float("nan"), float("inf")
    bad = [None, [None] + [1.0] * (dims - 1), [nan] * dims, [inf] + [0.0] * (dims - 1)]
    return [(1000 + i, v, 1, None, None) for i, v in enumerate(bad)]


def expected_negatives(rows, every):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    numbers = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = numbers @ numbers[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(ids[a], ids[p], k + 1, ids[i], score[p], score[i]) for k, i in enumerate(fit[:3])}
    return out


def test_scores_equal_inner_products():
    rng = np.random.default_rng(1)
    for low, high in [(-200, 200), (0, 1), (-1, 0), (-128, 128), (-(2**24), 2**24)]:
        rows, anchors = rng.integers(low, high, (50, 24)), rng.integers(low, high, (70, 16))
        assert (scores(bit_planes(rows), anchors) == anchors @ rows[:, :16].T).all()


def test_hard_negatives_equal_all_pairs(spark):
    rows = vectors(2, 300, copies=90)
    table = spark.createDataFrame(rows + rows[:40] + odd_rows() + [(2000, [1.0] * 20, None, None, None)], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert {tuple(r) for r in found} == expected_negatives(rows, 10)


def test_hard_negatives_of_few_rows(spark):
    def mined(rows):
        return mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()

    assert mined([]) == [] and mined(vectors(3, 1)) == []
    # the second has fewer dimensions; the third scores 75 % of it
    rows = [(0, [1.0, 0.0], 1, "", ""), (1, [1.0], 1, "", ""), (2, [0.75, 5.0], 2, "", ""), (3, [], 2, "", "")]
    assert [tuple(r) for r in mined(rows)] == [(0, 1, 1, 2, 65536, 49152)]


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(4).normal(size=(5, 64))
    assert np.allclose(np.linalg.norm(hadamard(rows), axis=1), np.linalg.norm(rows, axis=1))
    assert np.allclose(hadamard(hadamard(rows)), rows)


@pytest.mark.parametrize("copies, dims", [(0, 20), (700, 20), (0, 100)])
def test_neighbours_of_all_rows(spark, copies, dims):
    rows = vectors(5, 2000, dims, copies)
    zero = [(3000, [0.0] * dims, 1, None, None)]
    table = spark.createDataFrame(rows + rows[:9] + odd_rows(dims) + zero, SCHEMA).repartition(3)
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    points, by_query = np.array([r[1] for r in rows]), {}
    for r in found:
        by_query.setdefault(r["query_id"], []).append(r)
    assert set(by_query) == set(range(0, 2000, 20))
    right = 0
    for query, near in by_query.items():
        near.sort(key=lambda r: r["rank"])
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert [r["rank"] for r in near] == list(range(1, 11))
        assert [(r["score"], r["vec_id"]) for r in near] == sorted((r["score"], r["vec_id"]) for r in near)
        assert np.allclose([r["score"] for r in near], distance[[r["vec_id"] for r in near]], rtol=1e-12, atol=0)
        right += len({r["vec_id"] for r in near} & set(np.lexsort((np.arange(len(points)), distance))[:10].tolist()))
    assert right >= 0.93 * 10 * len(by_query)


def test_neighbours_of_few_rows(spark):
    def near(rows):
        found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
        return [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()]

    assert near([]) == [] and near(vectors(6, 1)) == []
    rows = [(0, [3.0, 4.0], 1, "", ""), (5, [3.0], 1, "", ""), (2, [3.0, 0.0], 2, "", ""), (7, [3.0, 4.0], 2, "", "")]
    assert near(rows) == [(1, 7, 0.0), (2, 2, 4.0), (3, 5, 4.0)]
