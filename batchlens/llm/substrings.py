"""Removal of passages that an earlier document has too, found with a suffix order built column by column.

Every match of ``LENGTH`` bytes holds an anchor: a stretch of ``GRAM`` bytes whose hash is the smallest
among its neighbours, which depends on the match alone.  Each chunk of text lists its anchors once, and those
that stand in one text only are dropped.  For the others the bytes around them are gathered, one short string
of fixed length per row, and dealt to buckets by anchor.  Around a frequent anchor each match is a string of its
own and goes to the bucket of its own hash, so that no bucket gets all that surrounds a common phrase.  The
strings' suffixes are put in order one column at a time, from the last to the first, each round inserting
one symbol of every string and updating the common prefixes of neighbours.

Texts that copy an earlier one as a whole take no part: what they hold, the first of them holds too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.llm.packed import bucket_of, pack, unpack
from batchlens.llm.stored import stored, stored_by
from batchlens.llm.text import filled, slices

LENGTH = 50
GRAM = 24
#: Anchors whose matches may start at this many places before them, and the bytes gathered around one.
STARTS = LENGTH - GRAM + 1
CONTEXT = 2 * LENGTH - GRAM
#: Text per chunk, and text whose strings share a bucket.
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 6 << 20
ANCHOR_BYTES = 1 << 18
#: Anchors that stand in more places than this are frequent.
FREQUENT = 1 << 12
#: Id that stands for a null one: no document comes before or after it.
NO_ID = np.iinfo(np.int64).max
#: What a row tells a chunk about one of its texts, anchors or strings.
COPY, SHARED, OFTEN, EARLIER = range(4)
#: Strings that are hashed or handed over at once.
BLOCK = 1 << 15

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position, from hashes of 8 and 16 bytes."""
    value, width = (data.astype(np.uint64) + np.uint64(1)) * _ODD, 1
    while width < 16:
        eight = value
        value = value[:-width] * (_ODD + np.uint64(2 * width)) + (value[width:] ^ value[width:] >> np.uint64(31))
        width *= 2
    mixed = value[: len(data) - GRAM + 1] * np.uint64(0xD6E8FEB86659FD93) + eight[16:]
    return (mixed ^ mixed >> np.uint64(29)) * _ODD


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def anchors(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of texts that lie one after another in ``data``.

    An anchor has the smallest hash of at least one match that it lies in; ties are all anchors.  The texts
    are gone through a few at a time, which keeps the arrays small.
    """
    ends = np.cumsum(lengths)
    found, first = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while first < len(lengths):
        start = int(ends[first] - lengths[first])
        last = max(first + 1, int(np.searchsorted(ends, start + ANCHOR_BYTES, side="right")))
        positions, hashes = _anchors(data[start : int(ends[last - 1])], lengths[first:last])
        found.append((positions + start, hashes))
        first = last
    return tuple(np.concatenate(part) for part in zip(*found))


def _anchors(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _gram_hashes(data)
    smallest = _sliding(hashes, STARTS, np.minimum)
    inside = np.ones(len(smallest), bool)
    for end in np.cumsum(lengths)[:-1].tolist():
        inside[max(end - LENGTH + 1, 0) : end] = False
    smallest = np.where(inside, smallest, np.uint64(0))
    edge = np.zeros(STARTS - 1, np.uint64)
    found = np.flatnonzero(_sliding(np.r_[edge, smallest, edge], STARTS, np.maximum) == hashes)
    return found, hashes[found]


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Even hashes from those of anchors, which are small and would crowd the first buckets."""
    return (hashes ^ hashes >> np.uint64(32)) * _ODD


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        start = 0
        for part in slices(filled(batch["text"]), CHUNK_BYTES):
            ids = pc.fill_null(batch["id"].slice(start, len(part)), NO_ID)
            start += len(part)
            lengths = pc.binary_length(part).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = part.cast(pa.large_binary()).to_pylist()
            digests = np.frombuffer(b"".join(hashlib.blake2b(text, digest_size=16).digest() for text in texts), np.int64)
            data = [ids.to_numpy(zero_copy_only=False), lengths, digests, np.frombuffer(b"".join(texts), np.uint8)]
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), *[pa.array([pack(d)]) for d in data]], list(CHUNK))
            chunk += 1


CHUNK = {"chunk": "long", "ids": "binary", "lengths": "binary", "digests": "binary", "text": "binary"}


@dataclass
class Chunk:
    number: int
    ids: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    digests: np.ndarray  # two numbers that stand for each whole text
    data: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Chunk:
        lengths = unpack(table["lengths"][0], np.int64)
        ids, digests = unpack(table["ids"][0], np.int64), unpack(table["digests"][0], np.int64).reshape(-1, 2)
        return cls(table["chunk"][0].as_py(), ids, lengths, np.cumsum(lengths) - lengths, digests, unpack(table["text"][0], np.uint8))

    def copies(self, facts: Facts) -> np.ndarray:
        """Which texts copy an earlier one as a whole, in this chunk or elsewhere."""
        _, text = np.unique(self.digests, axis=0, return_inverse=True)
        text = text.ravel()
        first = np.full(len(text), NO_ID)
        np.minimum.at(first, text, self.ids)
        first[text[facts.about(COPY)]] = np.iinfo(np.int64).min
        return (first[text] < self.ids) & (self.ids != NO_ID)


FACTS = "chunk long, kind int, number long, starts int"


@dataclass
class Facts:
    """What other chunks' texts say about one chunk."""

    kind: np.ndarray
    number: np.ndarray
    starts: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Facts:
        return cls(*(table[c].to_numpy() for c in ("kind", "number", "starts")))

    def about(self, kind: int) -> np.ndarray:
        return self.number[self.kind == kind]


def _distinct_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct text of a chunk: its digest, one place where it stands, and its smallest id."""
    for batch in batches:
        for chunk, packed_ids, packed in zip(batch["chunk"].to_pylist(), batch["ids"], batch["digests"]):
            ids, digests = unpack(packed_ids, np.int64), unpack(packed, np.int64).reshape(-1, 2)
            order = np.lexsort((ids, *digests.T))
            own = order[np.r_[True, (np.diff(digests[order], axis=0) != 0).any(axis=1)]]
            columns = [*digests[own].T, np.full(len(own), chunk), own, ids[own]]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["high", "low", "chunk", "number", "id"])


def _whole_copies(chunks: DataFrame) -> DataFrame:
    """The texts of each chunk that an earlier document in another chunk has too."""
    texts = chunks.select("chunk", "ids", "digests").mapInArrow(_distinct_texts, "high long, low long, chunk long, number long, id long")
    first = F.min("id").over(W.partitionBy("high", "low"))
    return texts.withColumn("first", first).where("first < id").select("chunk", F.lit(COPY).alias("kind"), "number", F.lit(0).alias("starts"))


def _anchor_numbers(gram: np.ndarray, buckets: int) -> np.ndarray:
    """An anchor's bucket and, below it, 32 bits of its hash.

    Anchors that happen to get the same number count as one, which costs a few needless strings and no match.
    """
    mixed = _spread(gram)
    return bucket_of(mixed, buckets) << 32 | (mixed & np.uint64(0xFFFFFFFF)).astype(np.int64)


ANCHORS = {"bucket": pa.int64(), "chunk": pa.int64(), "numbers": pa.list_(pa.int32()), "uses": pa.list_(pa.int32())}


def _distinct_anchors(buckets: int):
    def distinct(text: pa.Table, facts: pa.Table) -> pa.Table:
        """The distinct anchors of a chunk, one row per bucket, with their numbers of places: below 0 if several texts have one."""
        chunk = Chunk.read(text)
        position, gram = anchors(chunk.data, chunk.lengths)
        owner = np.searchsorted(chunk.starts, position, side="right") - 1
        wanted = ~chunk.copies(Facts.read(facts))[owner]
        number, owner = _anchor_numbers(gram[wanted], buckets), owner[wanted]
        order = np.argsort(number, kind="stable")
        number, owner = number[order], owner[order]
        first = _run_starts(number)
        uses = np.diff(np.r_[first, len(number)])
        uses = np.where(owner[first] != owner[first + uses - 1], -uses, uses)
        number = number[first]
        row = _run_starts(number >> 32)
        ends = pa.array(np.r_[row, len(number)].astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (number, uses)]
        return pa.table([pa.array(number[row] >> 32), pa.array(np.full(len(row), chunk.number)), *lists], schema=pa.schema(ANCHORS))

    return distinct


def _shared(frequent: int):
    def shared(table: pa.Table) -> pa.Table:
        """The anchors of one bucket that stand in several texts, once for each chunk that has them."""
        number, uses = (pc.list_flatten(table[c]).to_numpy() for c in ("numbers", "uses"))
        chunk = np.repeat(table["chunk"].to_numpy(), pc.list_value_length(table["numbers"]).to_numpy())
        order = np.argsort(number, kind="stable")
        number, uses, chunk = number[order], uses[order].astype(np.int64), chunk[order]
        first = _run_starts(number)
        chunks = np.diff(np.r_[first, len(number)])
        kind = np.where(np.add.reduceat(np.abs(uses), first) > frequent, OFTEN, SHARED)
        several = np.repeat((chunks > 1) | (uses[first] < 0), chunks)
        number = table["bucket"][0].as_py() << 32 | number.view(np.uint32).astype(np.int64)
        columns = [chunk[several], np.repeat(kind, chunks)[several].astype(np.int32), number[several], np.zeros(several.sum(), np.int32)]
        return pa.table(columns, names=["chunk", "kind", "number", "starts"])

    return shared


def _shared_anchors(chunks: DataFrame, copies: DataFrame, buckets: int) -> DataFrame:
    """The anchors of each chunk that stand in several texts, and whether they are frequent.

    However common an anchor is, each chunk names it once.  What a chunk has for one bucket is one row, so there
    are never more rows than anchors, and few bytes besides the anchors' own.
    """
    schema = "bucket long, chunk long, numbers array<int>, uses array<int>"
    found = chunks.groupBy("chunk").cogroup(copies.groupBy("chunk")).applyInArrow(_distinct_anchors(buckets), schema)
    return found.groupBy("bucket").applyInArrow(_shared(FREQUENT), FACTS)


@dataclass
class Strings:
    """The bytes around a chunk's shared anchors, each distinct string once."""

    key: np.ndarray  # equal for strings that may have a match in common
    symbols: np.ndarray  # one row per string, 0 beyond the text
    low: np.ndarray  # first and last start of a match that lies in the text
    high: np.ndarray
    id: np.ndarray  # smallest id of a document that has the string
    position: np.ndarray  # per anchor: its place in the chunk,
    owner: np.ndarray  # its document,
    place: np.ndarray  # and its string


def _strings(chunk: Chunk, facts: Facts, buckets: int) -> Strings:
    position, gram = anchors(chunk.data, chunk.lengths)
    owner = np.searchsorted(chunk.starts, position, side="right") - 1
    before, after = position - chunk.starts[owner], chunk.starts[owner] + chunk.lengths[owner] - position
    low, high = np.maximum(STARTS - 1 - before, 0), np.minimum(STARTS - 1, after + STARTS - 1 - LENGTH)
    usable = ~chunk.copies(facts)[owner] & (low <= high)
    number = _anchor_numbers(gram, buckets)
    whole = usable & np.isin(number, facts.about(SHARED))
    often = usable & np.isin(number, facts.about(OFTEN))

    first, last = (position[often] - (STARTS - 1) + side[often] for side in (low, high))
    edges = np.bincount(first, minlength=len(chunk.data) + 1) - np.bincount(last + 1, minlength=len(chunk.data) + 1)
    matches = np.flatnonzero(np.cumsum(edges) > 0)
    position, key, owner, low, high = (values[whole] for values in (position, gram, owner, low, high))
    # The string of a single match starts with it and has no other.
    singles = len(position)
    position = np.r_[position, matches + STARTS - 1]
    owner = np.r_[owner, np.searchsorted(chunk.starts, matches, side="right") - 1]
    low, high = (np.r_[values, np.zeros(len(matches), np.int64)] for values in (low, high))

    padded = np.r_[np.zeros(STARTS, np.uint8), chunk.data, np.zeros(LENGTH, np.uint8)]
    windows = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)

    def symbols(some: np.ndarray) -> np.ndarray:
        # Bytes beyond the text are other documents' or 0; matches that reach them are not valid and never compared.
        cut = windows[position[some] + 1]
        cut[some >= singles, LENGTH:] = 0
        return cut

    digest = (low * STARTS + high).astype(np.uint64)
    digest[singles:] = STARTS * STARTS
    for start in range(0, len(position), BLOCK):
        part = digest[start : start + BLOCK]
        for word in symbols(np.arange(start, start + len(part))).view(np.uint32).T:
            part[:] = (part ^ word) * _ODD
            part ^= part >> np.uint64(29)
    key = np.r_[key, digest[singles:]]
    _, one, place = np.unique(digest, return_index=True, return_inverse=True)
    smallest = np.full(len(one), NO_ID)
    np.minimum.at(smallest, place, chunk.ids[owner])
    return Strings(key[one], symbols(one), low[one], high[one], smallest, position, owner, place)


STRINGS = {
    "bucket": pa.int64(),
    "chunk": pa.int64(),
    "number": pa.int32(),
    "symbols": pa.binary(),
    "low": pa.int8(),
    "high": pa.int8(),
    "id": pa.int64(),
}


def _gather(buckets: int):
    def gather(text: pa.Table, facts: pa.Table) -> pa.Table:
        chunk = Chunk.read(text)
        found = _strings(chunk, Facts.read(facts), buckets)
        bucket = bucket_of(_spread(found.key), buckets)
        n = len(bucket)
        ends = pa.py_buffer(np.arange(0, (n + 1) * CONTEXT, CONTEXT, dtype=np.int32))
        symbols = pa.Array.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(found.symbols)])
        numbers = [bucket, np.full(n, chunk.number), np.arange(n, dtype=np.int32), found.low.astype(np.int8), found.high.astype(np.int8), found.id]
        columns = [pa.array(c) for c in numbers]
        table = pa.table([*columns[:3], symbols, *columns[3:]], schema=pa.schema(STRINGS))
        return pa.Table.from_batches(table.to_batches(max_chunksize=BLOCK), table.schema)

    return gather


def _surroundings(chunks: DataFrame, facts: DataFrame, buckets: int) -> DataFrame:
    """One row for each distinct string around the shared anchors of each chunk."""
    schema = "bucket long, chunk long, number int, symbols binary, low byte, high byte, id long"
    return chunks.groupBy("chunk").cogroup(facts.groupBy("chunk")).applyInArrow(_gather(buckets), schema)


def held_earlier(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string, the starts of matches that a string with a smaller id has at the same place, as bits.

    Suffixes of all strings are kept in order while columns are inserted from the last to the first.
    ``differ`` holds the column where each suffix first differs from the one before it.
    """
    n = len(symbols)
    order, differ = np.arange(n), np.full(n, CONTEXT)
    result = np.zeros(n, np.int32)
    for column in range(CONTEXT - 1, -1, -1):
        inserted = symbols[order, column]
        moved = np.argsort(inserted, kind="stable")
        inserted = inserted[moved]
        same = np.flatnonzero(inserted[1:] == inserted[:-1]) + 1
        # Neighbours by this symbol differ where any suffix that stood between them did.
        spans = np.c_[moved[same - 1] + 1, moved[same] + 1].ravel()
        between = np.minimum.reduceat(np.r_[differ, CONTEXT], spans)[::2] if len(spans) else spans
        order, differ = order[moved], np.full(n, column)
        differ[same] = between
        if column < STARTS:
            first = np.flatnonzero(differ < column + LENGTH)
            valid = (low[order] <= column) & (column <= high[order])
            smallest = np.minimum.reduceat(np.where(valid, ids[order], NO_ID), first)
            earlier = valid & (np.repeat(smallest, np.diff(np.r_[first, n])) < ids[order])
            result[order[earlier]] |= 1 << column
    return result


def _compare(table: pa.Table) -> pa.Table:
    symbols = np.frombuffer(b"".join(table["symbols"].to_pylist()), np.uint8).reshape(-1, CONTEXT)
    starts = held_earlier(symbols, *(table[c].to_numpy() for c in ("low", "high", "id")))
    some = np.flatnonzero(starts)
    chunk, number = (table[c].to_numpy()[some] for c in ("chunk", "number"))
    return pa.table({"chunk": chunk, "kind": np.full(len(some), EARLIER, np.int32), "number": number.astype(np.int64), "starts": starts[some]})


RESULT = {"id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}


def _removed(chunk: Chunk, facts: Facts, buckets: int) -> np.ndarray:
    """Which bytes of the chunk lie in a match that an earlier document has too."""
    found = _strings(chunk, facts, buckets)
    starts = np.zeros(len(found.id), np.int32)
    starts[facts.about(EARLIER)] = facts.starts[facts.kind == EARLIER]
    # Documents of this chunk that share a string lose it to the first of them.
    ids = chunk.ids[found.owner]
    later, real = found.id[found.place] < ids, ids != NO_ID
    begins = np.zeros(len(chunk.data) + 1, np.int32)
    for start in range(STARTS):
        lost = later | (starts >> start & 1).astype(bool)[found.place]
        lost &= real & ((found.low <= start) & (start <= found.high))[found.place]
        begins[found.position[lost] - (STARTS - 1) + start] = 1
    edges = begins.copy()
    edges[LENGTH:] -= begins[:-LENGTH]
    return np.cumsum(edges)[:-1] > 0


def _remove(keep_text: bool, buckets: int):
    def remove(text: pa.Table, table: pa.Table) -> pa.Table:
        chunk, facts = Chunk.read(text), Facts.read(table)
        removed, copied = _removed(chunk, facts, buckets), chunk.copies(facts)
        rows = []
        for i, (start, size) in enumerate(zip(chunk.starts.tolist(), chunk.lengths.tolist())):
            gone = removed[start : start + size]
            if copied[i] and size >= LENGTH:
                gone = np.ones(size, bool)
            kept = chunk.data[start : start + size][~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((size, int(gone.sum()), spans, kept if keep_text else hashlib.sha256(kept).hexdigest().encode()))
        ids = pa.array(chunk.ids, mask=chunk.ids == NO_ID)
        return pa.table([ids, *[pa.array(c, kind) for c, kind in zip(zip(*rows), list(RESULT.values())[1:])]], schema=pa.schema(RESULT))

    return remove


def remove_repeated_passages(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """What is left of each text without the passages that a document with a smaller id has too.

    ``docs`` has ``id`` (long) and ``text``.  A byte goes if it lies in any ``LENGTH`` bytes of UTF-8 that
    also start in a document with a smaller id; texts are judged as they came, and matches never reach
    from one text into the next.  The result has one row per row of ``docs``: ``id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``: the bytes left if ``keep_text``, else
    the hexadecimal SHA-256 of them.  A null text counts as an empty one.  Rows with equal ids never
    take from each other, and a row with a null id neither gives nor loses anything.
    """
    texts = docs.select(F.col("id").cast("long"), "text")
    chunks = stored_by(texts.mapInArrow(_chunks, ", ".join(map(" ".join, CHUNK.items()))), "passage_chunks", "chunk")
    buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    copies = stored(_whole_copies(chunks), "passage_copies")
    facts = copies.unionByName(stored(_shared_anchors(chunks, copies, buckets), "passage_anchors"))
    strings = _surroundings(chunks, facts, buckets)
    facts = facts.unionByName(stored(strings.groupBy("bucket").applyInArrow(_compare, FACTS), "passage_matches"))
    result = "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return chunks.groupBy("chunk").cogroup(facts.groupBy("chunk")).applyInArrow(_remove(keep_text, buckets), result)
