"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random
import re

from batchlens.llm.runs import add_runs


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return sorted(runs, key=lambda run: (run[0], run[2])), " ".join(w for i, w in enumerate(words) if i not in repeats)


def check(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    rows = {row.id: row.periodic for row in add_runs(table).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert ([tuple(run) for run in rows[i].runs], rows[i].collapsed) == runs_by_hand(words), text


def test_stretches_of_random_periods(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(600):
        words = []
        while len(words) < rng.randint(0, 80):
            period = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(1, 8))]
            words += (period * rng.randint(1, 8))[: rng.randint(1, 50)]
        texts.append(" ".join(words))
    check(spark, texts)


def test_small_cases(spark):
    check(spark, [
        "a a a a a", "a a a a a a", "x a b a b a b a b y", "a b a b a b a",
        # Two runs that share words, and a run inside a longer one.
        "b a b a b a b a b a b a a b a a b a a b a a b a a", " ".join(["a a a a a a b"] * 5),
        None, "", " \n\t ", "a\x0ba\x1fa a a a a a", "Ünï ünï " * 4,
    ])


def test_no_run_crosses_texts(spark):
    check(spark, ["a a a a", "a a a a"] * 20)


def test_odd_rows_and_other_columns(spark, odd_docs, no_docs):
    found = add_runs(odd_docs.withColumn("periodic", odd_docs.size))
    assert found.columns == [*odd_docs.columns, "periodic"]
    by_id = {row.doc_id: row.periodic for row in found.collect()}
    assert [tuple(run) for run in by_id[6].runs] == [(0, 60_000, 1)] and by_id[6].collapsed == "word"
    assert by_id[2].runs == [] and by_id[2].collapsed == ""
    assert add_runs(no_docs).count() == 0
