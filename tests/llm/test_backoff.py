"""Backoff scores against a model kept in dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from batchlens.llm import backoff


class Direct:
    """The same model, written down per context."""

    def __init__(self, texts, order):
        self.single, self.runs = Counter(), [defaultdict(Counter) for _ in range(order - 1)]
        for words in texts:
            self.single.update(words)
            for context, word in contexts(words, order):
                for size, runs in enumerate(self.runs, 1):
                    runs[context[-size:]][word] += 1
        self.factors = []
        for runs in self.runs:
            counts = [c for followers in runs.values() for c in followers.values()]
            self.factors.append(backoff.discounts(np.array([0, *(counts.count(r) for r in range(1, 7))])))
        self.words = backoff.Words(self.single.total(), len(self.single), (0, *(list(self.single.values()).count(r) for r in range(1, 7))))

    def chance(self, context, word):
        if not context:
            return float(self.words.probability(np.array([self.single[word]]))[0])
        followers, factors = self.runs[len(context) - 1].get(context), self.factors[len(context) - 1]
        if not followers:
            return self.chance(context[1:], word)
        total = followers.total()
        left = 1 - sum(factors[min(c, 6)] * c for c in followers.values()) / total
        kept = 1.0
        if left < 1e-12:
            kept, left = total / (total + 1), 1 / (total + 1)
        if word in followers:
            return kept * factors[min(followers[word], 6)] * followers[word] / total
        return left * self.chance(context[1:], word) / (1 - sum(self.chance(context[1:], w) for w in followers))


def contexts(words, order):
    """Each word with the ``order`` - 1 before it."""
    padded = ["<begin>"] * (order - 1) + words
    return [(tuple(padded[i : i + order - 1]), word) for i, word in enumerate(words)]


@pytest.mark.parametrize(("bucket_tokens", "order"), [(1 << 22, 2), (150, 2), (1 << 22, 3), (150, 3), (150, 4)])
def test_scores_equal_the_direct_model(spark, monkeypatch, bucket_tokens, order):
    # Small buckets split the contexts of common words.
    monkeypatch.setattr(backoff, "BUCKET_TOKENS", bucket_tokens)
    choose = random.Random(1)
    texts = [" ".join(choose.choices(["The", "of", *map(str, range(40))], [30, 20, *[1] * 40], k=choose.randrange(30))) for _ in range(120)]
    docs = spark.createDataFrame([(i, t, i % 4 > 0) for i, t in enumerate(texts)], "id long, text string, train boolean").repartition(3)
    words = [[*text.lower().split(), "<end>"] for text in texts]
    model = Direct([w for i, w in enumerate(words) if i % 4 > 0], order)
    assert sum(model.chance(("of", "the", "of")[1 - order :], w) for w in [*model.single, "unknown"]) == pytest.approx(1)
    rows = backoff.backoff_scores(docs, order).collect()
    assert len(rows) == 120
    for row in rows:
        own = words[row.id]
        assert row.score == pytest.approx(sum(math.log10(model.chance(*pair)) for pair in contexts(own, order)))
        assert (row.n_tokens, row.n_known) == (len(own), sum(model.single[w] > 0 for w in own))
        total = model.single.total()
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(sum(math.log10((model.single[w] + 1) / (total + len(model.single) + 1)) for w in own))


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.selectExpr("doc_id AS id", "text", "doc_id != 5 AS train")
    rows = backoff.backoff_scores(docs).collect()
    assert len(rows) == 9 and all(math.isfinite(r.score) for r in rows)
    untrained = backoff.backoff_scores(docs.selectExpr("id", "text", "false AS train")).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score == 0 for r in untrained)
    assert backoff.backoff_scores(no_docs.selectExpr("doc_id AS id", "text", "true AS train")).count() == 0
