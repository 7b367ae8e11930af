"""Ranked lexical search over a stored index, by Block-Max MaxScore.

The index is a table.  Documents are cut into shards, and each shard has one row per term with the term's
postings, packed in blocks.  A block's header tells the most that it can add to any score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.llm.stored import stored
from batchlens.llm.text import slices, split_words, translated

#: Text bytes of one index shard (one text at least), and postings of one block.
SHARD_BYTES = 8 << 20
BLOCK = 128
#: Queries that are searched for together in a shard.
QUERY_GROUP = 1024
#: How much a document's length counts, in percent, and how fast repeats of a term lose weight.
LENGTH_SHARE = 75
SATURATION = 8
SCALE = 1_000_000_000

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Stands for the shard itself in the index; no term is empty.
_SHARD = ""
_HEADER = np.dtype([("first", "<u4"), ("last", "<u4"), ("count", "<u4"), ("most", "<u4"), ("shortest", "<i8"), ("at", "<i8"), ("wide", "u1", 2)])
_INDEX = "shard long, term string, docs long, words long, header binary, postings binary"


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, and the index of each term's text."""
    return split_words(translated(texts, _TERM_BYTES))


def _width(largest: np.ndarray) -> np.ndarray:
    """Bytes that numbers up to ``largest`` need: 1, 2 or 4."""
    return 1 + (largest > 0xFF) + 2 * (largest > 0xFFFF)


def _binary(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def index_shard(shard: int, ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    """The index rows of some documents: the first for the shard with ids and lengths, then one per term.

    A block holds its documents as distances from its first one and then the terms' frequencies, both in as
    few bytes as its largest number needs.
    """
    words, owner = split_terms(texts)
    coded = words.dictionary_encode()
    lengths = np.bincount(owner, minlength=len(ids))
    key, frequency = np.unique(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(ids) + owner, return_counts=True)
    term, doc = np.divmod(key, len(ids))
    first = np.searchsorted(term, np.arange(len(coded.dictionary) + 1))
    place = np.arange(len(term)) - first[term]
    starts = np.flatnonzero(place % BLOCK == 0)
    block = np.cumsum(place % BLOCK == 0) - 1
    head = np.zeros(len(starts), _HEADER)
    distance = doc - doc[starts][block]
    if len(starts):
        head["first"], head["last"] = doc[starts], doc[np.r_[starts[1:], len(doc)] - 1]
        head["count"] = np.diff(np.r_[starts, len(doc)])
        head["most"] = np.maximum.reduceat(frequency, starts)
        head["shortest"] = np.minimum.reduceat(lengths[doc], starts)
        head["wide"] = np.stack([_width(head["last"] - head["first"]), _width(head["most"])], axis=1)
    size = head["count"] * head["wide"].sum(axis=1, dtype=np.int64)
    offset = np.r_[0, np.cumsum(size)]
    data = np.zeros(offset[-1], np.uint8)
    within = np.arange(len(doc)) - starts[block]
    before = 0
    for field, values in enumerate((distance, frequency)):
        width = head["wide"][:, field].astype(np.int64)
        at = offset[block] + before + within * width[block]
        for byte in range(4):
            wide = width[block] > byte
            data[at[wide] + byte] = values[wide] >> 8 * byte & 0xFF
        before = (head["count"] * width)[block]
    term_blocks = np.searchsorted(starts, first)
    head["at"] = offset[:-1] - offset[term_blocks[term[starts]]]
    columns = [
        pa.array(np.full(len(first), shard)),
        pa.concat_arrays([pa.array([_SHARD], pa.string()), coded.dictionary.cast(pa.string())]),
        pa.array(np.r_[np.count_nonzero(lengths), np.diff(first)]),
        pa.array(np.r_[len(owner), np.add.reduceat(frequency, first[:-1]) if len(doc) else []].astype(np.int64)),
        pa.concat_arrays([pa.array([ids.tobytes()], pa.large_binary()), _binary(head.tobytes(), term_blocks * _HEADER.itemsize)]),
        pa.concat_arrays([pa.array([lengths.tobytes()], pa.large_binary()), _binary(data.tobytes(), offset[term_blocks])]),
    ]
    columns[4:] = [c.cast(pa.binary()) for c in columns[4:]]
    return pa.RecordBatch.from_arrays(columns, ["shard", "term", "docs", "words", "header", "postings"])


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Store the index of a table with a long ``id`` and a ``text``; documents without an id are left out.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in slices(pc.fill_null(batch["text"].cast(pa.large_string()), ""), shard_bytes):
                yield index_shard(shard, batch["id"].slice(at, len(texts)).to_numpy(), texts)
                at, shard = at + len(texts), shard + 1

    return stored(docs.where("id IS NOT NULL").select("id", "text").mapInArrow(index, _INDEX), "term_index")


class Postings:
    """One term's postings in a shard; a block is unpacked when a search first needs it."""

    def __init__(self, weight: int, header: bytes, data: bytes, damping: Damping):
        self.weight, self.data, self.damping = weight, data, damping
        self.head = np.frombuffer(header, _HEADER)
        self.bounds = self._gains(self.head["most"], damping.of_length(self.head["shortest"]))
        self.bound = int(self.bounds.max())
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _gains(self, frequency: np.ndarray, damping: np.ndarray) -> np.ndarray:
        frequency = frequency.astype(np.int64)
        return self.weight * (SCALE * frequency // (1000 * frequency + damping))

    def _block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.unpacked:
            head = self.head[number]
            count, at, (wide, wide_frequency) = int(head["count"]), int(head["at"]), head["wide"].tolist()
            doc = np.frombuffer(self.data, f"<u{wide}", count, at).astype(np.int64) + head["first"]
            frequency = np.frombuffer(self.data, f"<u{wide_frequency}", count, at + count * wide)
            self.unpacked[number] = doc, self._gains(frequency, self.damping.of_doc[doc])
        return self.unpacked[number]

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents in order, and what the term adds to their scores, of some blocks or of all."""
        parts = [self._block(n) for n in (range(len(self.head)) if blocks is None else blocks.tolist())]
        return tuple(np.concatenate(x) for x in zip(*parts))


class Damping:
    """What the lengths of a shard's documents take from their scores."""

    def __init__(self, lengths: np.ndarray, all_docs: int, all_words: int):
        self.per_word = LENGTH_SHARE * all_docs, all_words
        self.of_doc = self.of_length(lengths)

    def of_length(self, lengths: np.ndarray) -> np.ndarray:
        factor, divisor = self.per_word
        return SATURATION * (100 - LENGTH_SHARE + factor * lengths // divisor)


def _add(scores: np.ndarray, docs: np.ndarray, postings: Postings, times: int, others: int, floor: int) -> np.ndarray:
    """Add a term to the scores of ``docs``; return those that can still reach ``floor``.

    ``others`` is the most that the terms still to come can add.
    """
    block = np.minimum(np.searchsorted(postings.head["last"], docs), len(postings.head) - 1)
    inside = (postings.head["first"][block] <= docs) & (docs <= postings.head["last"][block])
    alive = scores[docs] + np.where(inside, times * postings.bounds[block], 0) + others >= floor
    docs, block = docs[alive], block[alive & inside]
    if len(block):
        held, gains = postings.read(np.unique(block))
        at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
        scores[docs] += np.where(held[at] == docs, times * gains[at], 0)
    return docs


def best_in_shard(terms: list[tuple[Postings, int]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a shard's ``k`` best documents for a query's terms, each with its number of repeats.

    The documents of the strongest term are scored first, which sets a floor.  Terms that cannot reach it
    even together are not essential: a document with no other term is never looked at, and what they add to
    the rest is only unpacked where the blocks' bounds leave the matter open.
    """
    terms = sorted(terms, key=lambda term: term[0].bound * term[1])
    reach = np.cumsum([postings.bound * times for postings, times in terms]).tolist()
    scores = np.zeros(len(ids), np.int64)

    def floor_of(docs: np.ndarray) -> int:
        return max(1, int(np.partition(scores[docs], -k)[-k])) if len(docs) >= k else 1

    first = terms[-1][0].read()[0]
    for postings, times in terms:
        _add(scores, first, postings, times, 0, 0)
    floor = floor_of(first)
    scores[:] = 0
    essential = next(n for n, most in enumerate(reach) if most >= floor or n == len(reach) - 1)
    for postings, times in terms[essential:]:
        docs, gains = postings.read()
        scores[docs] += times * gains
    docs = np.flatnonzero(scores)
    for n in range(essential - 1, -1, -1):
        docs = _add(scores, docs, *terms[n], reach[n - 1] if n else 0, floor)
        floor = max(floor, floor_of(docs))
    docs = docs[scores[docs] >= floor]
    docs = docs[np.lexsort((ids[docs], -scores[docs]))[:k]]
    return ids[docs], scores[docs]


def rank_documents(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for each query: (``query``, ``rank``, ``id``, ``score``).

    ``queries`` has a long ``query``, unique, and a ``text``.  A document's score sums, over the query's terms
    with their repeats, a weight that falls with the number of documents holding the term, times a share that
    grows with the term's frequency and falls with the document's length.  Only scores above 0 are listed.
    Ranks start at 1; of equal scores the smaller id comes first.  All arithmetic is on whole numbers.

    Each shard is searched for groups of ``QUERY_GROUP`` queries or so, from the postings of their terms
    alone, and hands on ``k`` documents for each query.  A query whose text is null or has no term, or whose
    terms no document holds, gets no rows.  Repeated documents are ranked one by one.
    """
    spark = index.sparkSession
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    groups = queries.count() // QUERY_GROUP + 1
    asked = queries.select("query", F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group"), F.explode(split).alias("term"))
    asked = stored(asked.groupBy("query", "group", "term").agg(F.count("*").alias("times")), "query_terms")
    all_docs, all_words = index.where(F.col("term") == _SHARD).agg(F.sum("docs"), F.sum("words")).first()
    if not all_words:
        return spark.createDataFrame([], "query long, rank int, id long, score long")

    held = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("docs").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * all_docs + 2) / (2 * F.col("held") + 1)))
    uses = asked.groupBy("group", "term").agg(F.collect_list(F.struct("query", "times")).alias("uses"))
    uses = uses.join(held, "term").select("group", "term", weight.alias("weight"), "uses")
    shards = asked.select("group").distinct().withColumns({"term": F.lit(_SHARD), "weight": F.lit(0).cast("long"), "uses": F.array()})
    wanted = stored(uses.unionByName(shards), "wanted_terms")

    def search(rows: pa.Table) -> pa.Table:
        shard = rows.filter(pc.equal(rows["term"], _SHARD))
        ids, lengths = (np.frombuffer(shard[name][0].as_py(), np.int64) for name in ("header", "postings"))
        damping = Damping(lengths, all_docs, all_words)
        terms: dict[int, list[tuple[Postings, int]]] = {}
        for weight, uses, header, data in zip(*(rows.filter(pc.greater(rows["weight"], 0))[n] for n in ("weight", "uses", "header", "postings"))):
            postings = Postings(weight.as_py(), header.as_py(), data.as_py(), damping)
            for use in uses.as_py():
                terms.setdefault(use["query"], []).append((postings, use["times"]))
        found = [best_in_shard(own, ids, k) for own in terms.values()]
        owner = np.repeat(np.array(list(terms), np.int64), [len(docs) for docs, _ in found])
        columns = [owner, *(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found))] if found else [owner] * 3
        return pa.table(columns, ["query", "id", "score"])

    found = index.join(wanted, "term").select("shard", "group", "term", "weight", "uses", "header", "postings")
    found = found.groupBy("shard", "group").applyInArrow(search, "query long, id long, score long")
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")
