"""Quality rules on repetition inside a text, measured with a suffix array over its words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text import filled, per_text, slices, split_words

#: Words a repeated passage must have to count towards the covered share.
MIN_REPEAT_WORDS = 8
#: Largest share of a text's words that repeated passages may cover.
MAX_COVERED_SHARE = 0.45
#: Longest repeated passage allowed, in words.
MAX_REPEAT_WORDS = 100

MEASURES = ("n_words", "word_chars", "n_repeat_words", "n_covered_words", "longest_repeat")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest passage starting there that occurs elsewhere too.

    Suffixes are ordered by prefix doubling: after round k, ``rank`` orders them by their first 2**k
    symbols, and only those that still share a rank are sorted again.  The kept ranks then give the
    longest common prefix of neighbours in suffix order; the deeper of a suffix's two neighbouring
    common-prefix intervals is the longest repeat starting there.
    """
    n = len(symbols)
    longest = np.zeros(n + 1, np.int64)
    rounds: list[np.ndarray] = []
    active, key, group = np.arange(n), symbols, np.zeros(n, np.int64)
    rank = np.zeros(n, np.int64)
    width = 1
    while len(active):
        order = np.lexsort((key, group)) if rounds else np.argsort(key, kind="stable")
        active, key, group = active[order], key[order], group[order]
        at = np.arange(len(active))
        outer = np.r_[True, group[1:] != group[:-1]]
        inner = outer | np.r_[True, key[1:] != key[:-1]]
        first = np.maximum.accumulate(np.where(inner, at, 0))
        rank = rank.copy()
        rank[active] = group + first - np.maximum.accumulate(np.where(outer, at, 0))
        rounds.append(rank)
        shared = ~inner | np.r_[~inner[1:], False]
        active = active[shared]
        group = rank[active]
        after = active + width
        key = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        width *= 2
    if len(rounds) < 2:
        return longest[:n]
    candidates = np.flatnonzero(np.bincount(rounds[0], minlength=n)[rounds[0]] > 1)
    candidates = candidates[np.argsort(rank[candidates])]
    a, b = candidates[:-1], candidates[1:]
    common = np.zeros(len(a), np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        i, j = a + common, b + common
        inside = np.maximum(i, j) < n
        same = inside & (rounds[k][np.minimum(i, n - 1)] == rounds[k][np.minimum(j, n - 1)])
        common[same] += 1 << k
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest[:n]


def _covered(lengths: np.ndarray) -> np.ndarray:
    """Which positions lie in the union of the spans [i, i + lengths[i])."""
    starts = np.flatnonzero(lengths)
    edges = np.bincount(starts, minlength=len(lengths) + 1).astype(np.int64)
    edges -= np.bincount(starts + lengths[starts], minlength=len(lengths) + 1)
    return np.cumsum(edges)[:-1] > 0


def _measure(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    words, owner = split_words(texts)
    n = len(texts)
    codes = words.dictionary_encode()
    # A symbol names its text as well, so no repeated passage can reach from one text into the next.
    symbols = owner * (len(codes.dictionary) + 1) + codes.indices.to_numpy(zero_copy_only=False)
    longest = longest_repeats(symbols)
    windows = _covered(np.where(longest >= 3, 3, 0))
    covered = _covered(np.where(longest >= min_repeat_words, longest, 0))
    top = np.zeros(n, np.int64)
    np.maximum.at(top, owner, longest)
    columns = [
        per_text(owner, None, n),
        per_text(owner, pc.utf8_length(words).to_numpy(zero_copy_only=False), n),
        per_text(owner, windows, n),
        per_text(owner, covered, n),
        top,
    ]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def repetition_measures(text: Column, min_repeat_words: int = MIN_REPEAT_WORDS) -> Column:
    """Struct of word and repetition counts of a text column (fields of ``MEASURES``)."""

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure(part, min_repeat_words) for part in slices(filled(texts))]
        return pa.concat_arrays(parts) if parts else _measure(filled(texts), min_repeat_words)

    return measure(text)


def add_repetition_verdict(
    docs: DataFrame,
    text: str = "text",
    column: str = "repetition",
    min_repeat_words: int = MIN_REPEAT_WORDS,
    max_covered_share: float = MAX_COVERED_SHARE,
    max_repeat_words: int = MAX_REPEAT_WORDS,
    min_words: int = 50,
) -> DataFrame:
    """Add one struct column with quality measures of each text and the verdict ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or when more than half of its
    words lie in three-word windows that occur twice.  It fails the repetition rule when passages of
    at least ``min_repeat_words`` words that occur twice cover more than ``max_covered_share`` of its
    words, or when one of them is longer than ``max_repeat_words``.

    Every row is kept in the table, repeated rows included, and judged alone.  A null text counts as
    an empty one; both have zero words and fail.  An existing column named ``column`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)
    m = F.col(column)
    base_failed = (m.n_words < min_words) | (100 * m.n_repeat_words > 50 * m.n_words)
    repetitive = (m.n_covered_words > max_covered_share * m.n_words) | (m.longest_repeat > max_repeat_words)
    return (
        docs.withColumn(column, repetition_measures(F.col(text), min_repeat_words))
        .withColumn(column, m.withField("n_symbols", F.length(body).cast("long") - F.length(F.translate(body, "#*$%&|<>", ""))))
        .withColumn(column, m.withField("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")))
        .withColumn(column, m.withField("base_failed", base_failed))
        .withColumn(column, m.withField("kept", ~base_failed & ~repetitive))
    )
