"""Repetition rules against a brute-force count of repeated windows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from batchlens.llm.repetition import add_repetition_verdict, longest_repeats


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_longest_repeats_equal_brute_force(symbols):
    def common(i, j):
        n = 0
        while max(i, j) + n < len(symbols) and symbols[i + n] == symbols[j + n]:
            n += 1
        return n

    places = range(len(symbols))
    expected = [max((common(i, j) for j in places if j != i), default=0) for i in places]
    assert longest_repeats(np.array(symbols, np.int64)).tolist() == expected


def test_measures_and_verdict(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    other = " ".join(f"v{i}" for i in range(60))
    texts = [f"{passage} {other}", f"{passage}\n{other}\n{passage}\n{passage}", "a b c a b c", "Ünï #c* x\n\n x\nx"]
    rows = add_repetition_verdict(spark.createDataFrame(enumerate(texts), "doc_id int, text string")).select("doc_id", "repetition.*")
    found = {row.doc_id: row for row in rows.collect()}
    for i, text in enumerate(texts):
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert found[i].n_repeat_words == len(repeated)
    assert found[0].kept and not found[0].base_failed
    assert found[1].base_failed and found[1].longest_repeat == 30 and found[1].n_dup_lines == 2
    assert found[3].n_symbols == 2 and found[3].n_dup_lines == 0 and not found[3].kept


def test_long_repeat_is_rejected_though_its_share_is_small(spark):
    passage = " ".join(f"w{i}" for i in range(120))
    text = f"{passage} {' '.join(f'v{i}' for i in range(900))} {passage}"
    row = add_repetition_verdict(spark.createDataFrame([(text,)], "text string")).select("repetition.*").first()
    assert not row.base_failed and row.longest_repeat == 120 and not row.kept


def test_odd_rows(odd_docs, no_docs):
    rows = add_repetition_verdict(odd_docs).select("doc_id", "size", "repetition.*").collect()
    assert len(rows) == 9 and all(row["size"] == "kept" for row in rows)
    assert {row.doc_id: row.kept for row in rows}[2] is False
    assert {row.doc_id: row.longest_repeat for row in rows}[6] == 59_999
    assert add_repetition_verdict(no_docs).count() == 0
