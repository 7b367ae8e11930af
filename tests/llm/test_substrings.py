"""Repeated passages against a table of all byte strings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from batchlens.llm import substrings
from batchlens.llm.packed import pack
from batchlens.llm.substrings import CHUNK, LENGTH, remove_repeated_passages


def _expected(rows):
    first = {}
    texts = [(i, (text or "").encode()) for i, text in rows]
    for i, text in texts:
        for at in range(len(text) - LENGTH + 1) if i is not None else ():
            first[text[at : at + LENGTH]] = min(i, first.get(text[at : at + LENGTH], i))
    result = []
    for i, text in texts:
        gone = set()
        for at in range(len(text) - LENGTH + 1) if i is not None else ():
            if first[text[at : at + LENGTH]] < i:
                gone |= set(range(at, at + LENGTH))
        spans = sum(at - 1 not in gone for at in gone)
        result.append((str(i), len(text), len(gone), spans, bytes(b for at, b in enumerate(text) if at not in gone)))
    return sorted(result)


def _found(docs):
    return sorted((str(r.id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_passages(docs, keep_text=True).collect())


@pytest.mark.parametrize(("bucket_bytes", "frequent"), [(1 << 24, 1 << 12), (4000, 1 << 12), (4000, 8), (4000, 0)])
def test_passages_equal_brute_force(spark, monkeypatch, bucket_bytes, frequent):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(substrings, "FREQUENT", frequent)
    choose = random.Random(2)
    pool = ["".join(choose.choices("ab ü", k=choose.randrange(20, 200))) for _ in range(12)] + ["ab" * 60, "x" * 70]
    rows = []
    for i in range(80):
        parts = [choose.choice(pool)[choose.randrange(15) :] if choose.random() < 0.5 else "".join(choose.choices("abcdefgh ", k=40)) for _ in range(6)]
        rows.append((i, "".join(parts)))
    rows += [(i + 100, text) for i, text in rows[:10]]
    assert _found(spark.createDataFrame(rows, "id long, text string").repartition(4)) == _expected(rows)


def _gathered(monkeypatch):
    """The rows that texts send to be compared, as a list that each run adds to."""
    sent = []
    for name in ("_shared_anchors", "_surroundings"):
        make = getattr(substrings, name)
        monkeypatch.setattr(substrings, name, lambda *given, make=make: sent.append(make(*given)) or sent[-1])
    return sent


def test_surroundings_of_a_common_phrase_are_spread(spark, monkeypatch):
    sent = _gathered(monkeypatch)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(substrings, "FREQUENT", 50)
    choose = random.Random(3)
    around = ["".join(choose.choices("abcdefgh ", k=40)) for _ in range(400)]
    rows = [(i, f"{a}all of this stands in every document{b}") for i, (a, b) in enumerate(zip(around[::2], around[1::2]))]
    assert _found(spark.createDataFrame(rows, "id long, text string")) == _expected(rows)
    strings = [row["count"] for row in sent[-1].groupBy("bucket").count().collect()]
    assert max(strings) < 0.2 * sum(strings)


def test_rows_sent_grow_with_the_text(spark, monkeypatch):
    sent = _gathered(monkeypatch)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 4000)
    choose = random.Random(4)
    counts = []
    for n in (40, 400):
        half = ["".join(choose.choices("abcdefgh ", k=300)) for _ in range(n // 2)]
        rows = [(i, text + str(i)) for i, text in enumerate(half + half)]
        sent.clear()
        assert _found(spark.createDataFrame(rows, "id long, text string").coalesce(1)) == _expected(rows)
        counts.append(sum(df.count() for df in sent))
    assert 0 < counts[1] <= 12 * counts[0]


def test_anchors_are_sent_in_few_bytes():
    text = np.frombuffer(random.Random(5).randbytes(200_000), np.uint8)
    columns = [pack(np.array(c, np.int64)) for c in ([1], [len(text)], [0, 0])] + [pack(text)]
    chunk = pa.table([[0], *[[c] for c in columns]], names=list(CHUNK))
    no_facts = pa.table({c: pa.array([], pa.int64()) for c in ("kind", "number", "starts")})
    sent = substrings._distinct_anchors(20)(chunk, no_facts)
    distinct = len(np.unique(substrings.anchors(text, np.array([len(text)]))[1]))
    assert sum(map(len, sent["numbers"].to_pylist())) == distinct > 10_000
    assert sent.num_rows == 20
    assert sent.nbytes < 9 * distinct


def test_odd_rows(spark, odd_docs, no_docs):
    rows = [(1, "q" * 60), (1, "q" * 60), (2, None), (3, ""), (None, "q" * 60), (4, "q" * 49), (5, "q" * 200_000)]
    found = _found(spark.createDataFrame(rows, "id long, text string"))
    removed = {(i, size): gone for i, size, gone, _, _ in found}
    assert removed == {("1", 60): 0, ("2", 0): 0, ("3", 0): 0, ("None", 60): 0, ("4", 49): 0, ("5", 200_000): 200_000}
    assert remove_repeated_passages(odd_docs.selectExpr("doc_id AS id", "text", "size")).count() == 9
    assert remove_repeated_passages(no_docs.selectExpr("doc_id AS id", "text")).count() == 0
