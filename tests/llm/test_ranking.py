"""Ranked search against scores of every document, worked out term by term."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from batchlens.llm.ranking import build_index, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(word.translate(LOWER) for word in TERM.findall(text or ""))


def ranked_by_hand(docs, queries, k):
    held = [(i, terms(text)) for i, text in docs if terms(text)]
    words = sum(sum(own.values()) for _, own in held)
    spread = Counter(term for _, own in held for term in own)
    best = []
    for query, text in queries:
        scores = []
        for i, own in held:
            damping = 25 + 75 * sum(own.values()) * len(held) // words
            score = 0
            for term, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * spread[term] + 1)))
                score += times * weight * (10**9 * own[term] // (1000 * own[term] + 8 * damping))
            scores += [(-score, i)] if score else []
        best += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(best)


def found(spark, docs, queries, k=10, **settings):
    index = build_index(spark.createDataFrame(docs, "id long, text string").repartition(3), **settings)
    return sorted(map(tuple, rank_documents(index, spark.createDataFrame(queries, "query long, text string"), k).collect()))


def sentence(rng, length):
    """Words as uneven as in real text: low numbers are common."""
    return " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(length))


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_random_texts(spark, shard_bytes):
    rng = random.Random(7)
    docs = [(i, sentence(rng, rng.randint(0, 60))) for i in range(900)] + [(1000, "w1 " * 70_000 + "w2")]
    queries = [(i, sentence(rng, rng.randint(1, 12))) for i in range(30)]
    assert found(spark, docs, queries, shard_bytes=shard_bytes) == ranked_by_hand(docs, queries, 10)


def test_odd_rows(spark):
    docs = [(1, "Straße, ÉTÉ été x-ray"), (2, None), (3, ""), (4, " .,; "), (5, "x ray"), (5, "x ray"), (6, "X RAY\x00ray"), (7, "é" * 100_000)]
    queries = [(1, "X-Ray?"), (2, None), (3, "..."), (4, "unheard of"), (5, "été straße"), (6, "É" * 2)]
    assert found(spark, [*docs, (None, "x ray ray")], queries) == ranked_by_hand(docs, queries, 10)
    assert found(spark, [(1, None)], queries) == []
    assert found(spark, docs[:1], [(1, None)]) == []


def test_equal_scores_come_by_id(spark):
    docs = [(i, "same words here") for i in range(200, 0, -1)] + [(0, "other")]
    assert [row[2] for row in found(spark, docs, [(9, "same")], 5)] == [1, 2, 3, 4, 5]
