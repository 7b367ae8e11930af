"""Multi-pattern search against direct comparison of all windows."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm.contamination import add_contamination, build_patterns, search

WORDS = st.lists(st.sampled_from("abc"), max_size=60).map(" ".join)


def _expected(text, items, window):
    words, hit, found = text.split(), set(), set()
    for name, item in items:
        item = item.split()
        length = min(window, len(item))
        parts = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if length else set()
        for i in range(len(words)):
            if tuple(words[i : i + length]) in parts:
                hit |= set(range(i, i + length))
                found.add(name)
    return {"n_words": len(words), "hits": sorted(hit), "items": sorted(found)}


@settings(max_examples=200, deadline=None)
@given(st.lists(WORDS, min_size=1, max_size=4), st.lists(WORDS, max_size=4), st.integers(1, 6))
def test_search_equals_direct_comparison(texts, items, window):
    items = [(str(i), item) for i, item in enumerate(items)]
    found = search(pa.array(texts, pa.large_string()), build_patterns(items, window)).to_pylist()
    assert found == [_expected(text, items, window) for text in texts]


def test_blocks_of_the_benchmark_add_up(spark):
    choose = random.Random(3)
    texts = [" ".join(choose.choices("abcdefgh", k=choose.randrange(40))) for _ in range(50)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
    items = spark.createDataFrame([(i, texts[i]) for i in range(0, 50, 3)], "item_id int, text string")
    whole = add_contamination(docs, items, window=4).select("doc_id", "contamination.*").collect()
    parts = add_contamination(docs, items, window=4, block_bytes=100).select("doc_id", "contamination.*").collect()
    assert whole == parts and sum(r.n_hit for r in whole) > 0


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "The QUICK, brown fox!"), (None, "müden hund"), (3, "lazy dog")], "item_id int, text string")
    rows = add_contamination(odd_docs, items).select("doc_id", "score", "contamination.*").collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 9 and found[1]["items"] == ["3"] and found[1].n_hit == 18
    assert found[7].n_hit == 2 and found[7]["items"] == [] and found[2].n_words == 0
    assert add_contamination(no_docs, items).count() == 0
    assert add_contamination(odd_docs, items.where("false")).where("contamination.n_hit > 0").count() == 0
