"""Top inner products against a full sort of all scores."""

from __future__ import annotations

import numpy as np
import pytest

from batchlens.llm.topk import SortedLists, top_inner_products

SCHEMA = "id long, vector array<long>"


def top_by_hand(vectors, queries, k):
    width = max(len(v) for _, v in [*vectors, *queries])
    filled = {i: np.r_[v, np.zeros(width - len(v), int)] for i, v in queries}
    best = []
    for i, query in filled.items():
        scores = sorted((-int(query[: len(v)] @ np.array(v, int)), other) for other, v in vectors if other != i)
        best += [(i, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:k])]
    return sorted(best)


def found(spark, vectors, queries, k):
    tables = (spark.createDataFrame(rows, SCHEMA).repartition(3) for rows in (vectors, queries))
    return sorted(map(tuple, top_inner_products(*tables, k=k).collect()))


@pytest.mark.parametrize(("spread", "k"), [(1000, 10), (2, 10), (1000, 1), (3, 500)])
def test_random_vectors(spark, spread, k):
    """Small spreads give many equal scores."""
    rng = np.random.default_rng(k + spread)
    vectors = [(i, rng.integers(-spread, spread + 1, 12).tolist()) for i in range(400)]
    assert found(spark, vectors, vectors[::40], k) == top_by_hand(vectors, vectors[::40], k)


def test_odd_vectors(spark):
    vectors = [(1, [1, 2]), (2, [1, 2]), (2, [1, 2]), (3, []), (4, [0, 0, 5]), (5, [-1, -1]), (6, [10**6, 0, 1])]
    odd = [(None, [9, 9]), (7, None), (8, [1, None])]
    queries = [(1, [1, 2]), (4, [0, 0, 5]), (9, [0, 0])]
    assert found(spark, vectors + odd, queries + odd, 4) == top_by_hand(vectors, queries, 4)
    assert found(spark, odd, queries, 4) == found(spark, vectors, odd, 4) == []


def test_reading_stops_early():
    """A query that a few vectors answer far better than the rest leaves the rest unresolved."""
    rng = np.random.default_rng(1)
    matrix = rng.integers(0, 50, (4000, 8))
    matrix[:5] = 1000
    lists = SortedLists(np.arange(4000), matrix)
    assert len(lists.in_question(np.ones(8, np.int64), 5, -np.inf)) < 4000 / 16
