"""Periodic runs: stretches of words that repeat themselves over and over, found as maximal pairs.

A maximal pair is two occurrences of a passage that differ in the word before and in the word after it.  Where
the two lie closer together than a third of the passage, they overlap so far that the whole stretch repeats with
their distance as its period, and neither end can be moved: the pair is a run.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text import filled, slices, split_words

#: A run holds its period this many times, and this many words, at least.
MIN_PERIODS = 4
MIN_WORDS = 6
#: Any two occurrences that form such a run share this many words.
SHARED_WORDS = MIN_WORDS - 1
#: Word windows are told apart by this many bits of a hash before they are compared exactly.
HASH_BITS = 20


def _repeating(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that may belong to a run, segment by segment, and the number of each one's segment.

    Every word of a run is inside a window of ``SHARED_WORDS`` words that the run holds twice.  So windows
    found once are dropped, and what is left falls into segments.  A run lies within one segment; windows
    must therefore repeat within their segment, which is checked until nothing more is dropped.
    """
    width = SHARED_WORDS
    starts = np.flatnonzero(owner[width - 1 :] == owner[: len(owner) - width + 1]) if len(owner) >= width else np.zeros(0, np.int64)
    mixed = owner[starts].astype(np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    slot = (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    starts, mixed = (x[np.bincount(slot)[slot] > 1] for x in (starts, mixed)) if len(starts) else (starts, mixed)
    while True:
        segment = np.cumsum(np.r_[True, (np.diff(starts) > 1) | (np.diff(owner[starts]) > 0)])[: len(starts)]
        order = np.lexsort((mixed, segment))
        same = (np.diff(mixed[order]) == 0) & (np.diff(segment[order]) == 0)
        again = np.zeros(len(starts), bool)
        again[order] = np.r_[same, False] | np.r_[False, same] if len(starts) else False
        if again.all():
            break
        starts, mixed = starts[again], mixed[again]
    first, last = (np.searchsorted(segment, np.unique(segment), side=side) for side in ("left", "right"))
    # Neighbouring segments may share words, so each lists its own.
    size = starts[last - 1] + width - starts[first] if len(starts) else first
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(starts[first], size) + place, np.repeat(np.arange(len(size)), size)


def _suffix_order(symbols: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, each ending with its segment, and the common prefix of each with the next.

    Prefix doubling: the names of round k order the suffixes by their first 2**k symbols.  Suffixes of
    different segments never share a name.
    """
    n = len(symbols)
    end = np.searchsorted(segment, segment, side="right")
    names = np.unique(segment * (symbols.max(initial=0) + 1) + symbols, return_inverse=True)[1]
    rounds = [names]
    while names.max(initial=-1) + 1 < n:
        after = np.arange(n) + (1 << len(rounds) - 1)
        key = names * (n + 1) + np.where(after < end, names[np.minimum(after, n - 1)] + 1, 0)
        names = np.unique(key, return_inverse=True)[1]
        rounds.append(names)
    order = np.argsort(names)
    a, b = order[:-1], order[1:]
    common = np.zeros(n, np.int64)
    for k in range(len(rounds) - 1, -1, -1):
        i, j = a + common[:-1], b + common[:-1]
        same = (i < end[a]) & (j < end[b]) & (rounds[k][np.minimum(i, n - 1)] == rounds[k][np.minimum(j, n - 1)])
        common[:-1][same] += 1 << k
    return order, common


def _close_pairs(order: list[int], common: list[int], before: list[int]) -> list[tuple[int, int, int]]:
    """Maximal pairs that form runs, as (first position, run length, distance).

    One pass over the suffix order visits the tree of common-prefix intervals from the bottom up.  Each
    interval holds its positions in text order, and the word before each as its class.  When two intervals
    meet, the smaller one's positions are looked up in the larger one: positions from both sides differ in
    the word that follows their common prefix, and only pairs of unlike class are maximal.  Only the nearest
    position on either side can be a period away.
    """
    pairs = []
    open_intervals: list[tuple[int, list[int]]] = []
    for position, next_common in zip(order, common):
        held = [position]
        while open_intervals and open_intervals[-1][0] >= max(next_common, SHARED_WORDS):
            depth, other = open_intervals.pop()
            if len(other) < len(held):
                held, other = other, held
            farthest = depth // (MIN_PERIODS - 1)
            for x in held:
                at = bisect(other, x)
                for first, second in ((other[at - 1], x) if at else (x, x), (x, other[at]) if at < len(other) else (x, x)):
                    if 0 < second - first <= farthest and before[first] != before[second]:
                        pairs.append((first, depth + second - first, second - first))
            for x in held:
                insort(other, x)
            held = other
        if next_common < SHARED_WORDS:
            open_intervals.clear()
        else:
            open_intervals.append((next_common, held))
    return pairs


def word_runs(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in the word numbers of several texts, by start, then period.

    ``owner`` is the index of each word's text; no run crosses from one text into the next.
    """
    positions, segment = _repeating(codes, owner)
    if not len(positions):
        return (np.zeros(0, np.int64),) * 3
    symbols = np.unique(codes[positions], return_inverse=True)[1]
    order, common = _suffix_order(symbols, segment)
    before = np.where(np.r_[True, np.diff(segment) > 0], -1, np.r_[-1, symbols[:-1]])
    pairs = np.array(_close_pairs(order.tolist(), common.tolist(), before.tolist()), np.int64).reshape(-1, 3)
    # Twice the period is a maximal pair of the same stretch; the shortest distance is the period.
    pairs = pairs[np.lexsort(pairs.T[::-1])]
    pairs = pairs[np.r_[True, (np.diff(pairs[:, :2], axis=0) != 0).any(axis=1)][: len(pairs)]]
    pairs = pairs[np.lexsort((pairs[:, 2], pairs[:, 0]))]
    return positions[pairs[:, 0]], pairs[:, 1], pairs[:, 2]


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_runs(texts: pa.Array) -> pa.StructArray:
    """Per text: its runs, and its words without those that repeat a run's first period."""
    words, owner = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    start, length, period = word_runs(codes, owner)
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges)[:-1] == 0
    bounds = np.arange(len(texts) + 1)
    first_word = np.searchsorted(owner, bounds)
    run_owner = owner[start]
    fields = [pa.array(x, pa.int64()) for x in (start - first_word[run_owner], length, period)]
    runs = _lists(np.searchsorted(run_owner, bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    collapsed = pc.binary_join(_lists(np.searchsorted(owner[kept], bounds), words.filter(pa.array(kept))), pa.scalar(" ", words.type))
    return pa.StructArray.from_arrays([runs, collapsed.cast(pa.string())], ["runs", "collapsed"])


def add_runs(docs: DataFrame, text: str = "text", column: str = "periodic") -> DataFrame:
    """Add a struct with each text's periodic ``runs`` and its ``collapsed`` words.

    Words are cut at ASCII white space.  A run is a stretch of words with smallest period q (words q apart are
    the same), of ``MIN_PERIODS`` times q and ``MIN_WORDS`` words at least, that no word beside it continues.
    ``runs`` lists (``start``, ``length``, ``period``), in words from 0, by start, then period.  ``collapsed``
    has the words joined by one space, without those that any run contains after its first q words.

    A null, empty or blank text has no run and an empty ``collapsed``.  Repeated rows get the same result
    each.  A text is read whole, however long.  An existing column named ``column`` is replaced.
    """

    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        texts = filled(texts)
        return pa.concat_arrays([find_runs(part) for part in slices(texts)] or [find_runs(texts)])

    return docs.withColumn(column, found(F.col(text)))
