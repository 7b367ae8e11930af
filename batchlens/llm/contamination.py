"""Benchmark decontamination: Wu-Manber search for word windows of many test items at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text import slices, split_words, translated

WINDOW = 10
#: Benchmark text searched for at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8 << 20
#: Words that one cursor scans; all cursors of a slice advance together.
STRETCH = 128

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _plain(texts: pa.Array) -> pa.Array:
    """The texts with only lower-case words and spaces left."""
    return translated(texts, _WORD_BYTES)


@dataclass
class Windows:
    """The distinct windows of one length, ordered by their last two words, and the tables to find them."""

    length: int
    starts: np.ndarray  # per window, a place in the benchmark's words where it stands
    offsets: np.ndarray  # per window, where its items begin
    items: np.ndarray  # the items that hold each window, by number
    blocks: np.ndarray  # sorted codes of the word pairs in the windows
    shift: np.ndarray  # per code, how far the search may advance
    first: np.ndarray  # per code, the first window that ends with it
    last: np.ndarray  # per code, the end of those windows


@dataclass
class Patterns:
    vocabulary: pa.Array
    words: np.ndarray  # numbers of the benchmark's words, item after item
    names: list[str]
    windows: list[Windows]


def _alike(words: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` words from each place, the same for equal words."""
    number, done = words.astype(np.int64), 1
    while done < length:
        step = min(done, length - done)
        pairs = number[:-step] * (number.max() + 1) + number[step:]
        number, done = np.unique(pairs, return_inverse=True)[1].ravel(), done + step
    return number


def build_patterns(items: list[tuple[str, str]], window: int = WINDOW) -> Patterns:
    """Search tables for all windows of ``window`` words of the (item id, text) pairs.

    A text with fewer words, but at least one, is a single shorter window.  The tables are arrays that take
    about ten times the room of the text.
    """
    words, owner = split_words(_plain(pa.array([text for _, text in items], pa.large_string())))
    coded = words.dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32) + 1
    names = sorted({name for name, _ in items if name is not None})
    number = {name: i for i, name in enumerate(names)}
    named = np.array([number.get(name, -1) for name, _ in items], np.int64)
    sizes = np.bincount(owner, minlength=len(items))
    begins, ends = (np.cumsum(sizes) - sizes)[owner], np.cumsum(sizes)[owner]
    place = np.arange(len(numbers))
    tables = []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        fits = place + length <= ends if length == window else (place == begins) & (sizes[owner] == length)
        starts = np.flatnonzero(fits)
        tables.append(_windows(numbers, starts, named[owner[starts]], length, len(coded.dictionary), len(names)))
    return Patterns(coded.dictionary, numbers, names, tables)


def _windows(words: np.ndarray, starts: np.ndarray, item: np.ndarray, length: int, vocabulary: int, items: int) -> Windows:
    codes = words.astype(np.int64)
    if length > 1:
        codes[1:] += codes[:-1] * (vocabulary + 1)
    blocks, place = np.unique(codes, return_inverse=True)
    farthest = length - min(length, 2) + 1
    shift = np.full(len(blocks), farthest, np.int32)
    for left in range(farthest - 1, -1, -1):
        shift[place[starts + length - 1 - left]] = left
    blocks, shift = blocks[shift < farthest], shift[shift < farthest]

    _, one, which = np.unique(_alike(words, length)[starts], return_index=True, return_inverse=True)
    distinct = starts[one]
    order = np.argsort(codes[distinct + length - 1], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    distinct = distinct[order]
    first, last = (np.searchsorted(codes[distinct + length - 1], blocks, side=side) for side in ("left", "right"))
    holders = np.unique((rank[which] * items + item)[item >= 0])
    offsets = np.searchsorted(holders, np.arange(len(order) + 1) * items)
    return Windows(length, distinct, offsets, holders % max(items, 1), blocks, shift, first, last)


def _occurrences(numbers: np.ndarray, owner: np.ndarray, table: Windows, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Last positions and window indexes of all occurrences, found by cursors that skip by the shift table."""
    length, vocabulary = table.length, len(patterns.vocabulary)
    farthest = length - min(length, 2) + 1
    at = np.arange(length - 1, len(numbers), STRETCH)
    stop = np.minimum(at + STRETCH, len(numbers))
    ends, found = [], []
    while len(at):
        code = numbers[at] if length == 1 else numbers[at - 1] * (vocabulary + 1) + numbers[at]
        place = np.minimum(np.searchsorted(table.blocks, code), len(table.blocks) - 1)
        known = table.blocks[place] == code
        step = np.where(known, table.shift[place], farthest)
        here, bucket = at[step == 0], place[step == 0]
        candidate, end = table.first[bucket], table.last[bucket]
        while len(here):
            wanted = patterns.words[table.starts[candidate, None] + np.arange(length)]
            same = (numbers[here[:, None] + np.arange(1 - length, 1)] == wanted).all(axis=1)
            same &= owner[here - length + 1] == owner[here]
            ends.append(here[same])
            found.append(candidate[same])
            more = (candidate + 1 < end) & ~same
            here, candidate, end = here[more], candidate[more] + 1, end[more]
        at = at + np.maximum(step, 1)
        at, stop = at[at < stop], stop[at < stop]
    none = np.zeros(0, np.int64)
    return np.concatenate(ends or [none]), np.concatenate(found or [none])


def search(texts: pa.Array, patterns: Patterns) -> pa.StructArray:
    """Per plain text: its number of words, the places of words inside any occurrence, and the items that occur."""
    words, owner = split_words(texts)
    numbers = pc.fill_null(pc.index_in(words, patterns.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    edges = np.zeros(len(numbers) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for table in patterns.windows:
        ends, found = _occurrences(numbers, owner, table, patterns)
        np.add.at(edges, ends - table.length + 1, 1)
        np.add.at(edges, ends + 1, -1)
        for text, start, stop in zip(owner[ends].tolist(), table.offsets[found].tolist(), table.offsets[found + 1].tolist()):
            items[text].update(patterns.names[item] for item in table.items[start:stop].tolist())
    hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
    n_words = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(n_words) - n_words
    offsets = np.searchsorted(owner[hit], np.arange(len(texts) + 1))
    hits = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hit - starts[owner[hit]], pa.int64()))
    found = [pa.array(n_words, pa.int64()), hits, pa.array(map(sorted, items), pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(found, ["n_words", "hits", "items"])


def _finder(patterns: Broadcast):
    @F.arrow_udf("n_words long, hits array<long>, items array<string>")
    def find(texts: pa.Array) -> pa.Array:
        parts = [search(part, patterns.value) for part in slices(_plain(texts))]
        return pa.concat_arrays(parts) if parts else search(_plain(texts), patterns.value)

    return find


def add_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    column: str = "contamination",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a struct with ``n_words``, ``n_hit`` and ``items`` (sorted ids of test items that occur).

    Words are runs of a-z, digits and characters beyond ASCII, after lower-casing A-Z.  An item occurs
    where ``window`` of its consecutive words do (all its words, if it has fewer); a document's word is
    hit when it lies inside any occurrence.  ``benchmark`` has columns ``item_id`` and ``text``.  It is
    sent to the tasks in blocks of about ``block_bytes``, each searched for in every document, so its
    size has no limit.  Null and empty texts, on either side, have no words; an item without an id counts
    for hits but is not listed.  An existing column named ``column`` is replaced.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(build_patterns([tuple(row) for row in own.toLocalIterator()], window))
        found.append(_finder(shared)(F.col(text)))
    docs = docs.withColumn(column, F.array(*found))
    hits = F.array_distinct(F.flatten(F.col(f"{column}.hits")))
    items = F.array_sort(F.array_distinct(F.flatten(F.col(f"{column}.items"))))
    merged = F.struct(F.col(column)[0]["n_words"].alias("n_words"), F.size(hits).cast("long").alias("n_hit"), items.alias("items"))
    return docs.withColumn(column, merged)
