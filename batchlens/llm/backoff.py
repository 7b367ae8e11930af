"""Katz backoff scores of texts: discounted runs of words, then ever shorter ones, then the unknown word.

The corpus is cut into chunks of a few megabytes, whose words are numbered once.  A chunk asks for the
corpus counts of its words, then of its word pairs, and so on, in requests that are dealt to buckets by hash.
Each bucket adds up the counts of all chunks and answers every chunk in the order of its request.  So a
run of words travels once per chunk, not once per occurrence, and no task or driver holds the vocabulary.
What follows a context that stands in one chunk only is counted there and does not travel at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.packed import bucket_of, pack, unpack
from batchlens.llm.stored import stored, stored_by
from batchlens.llm.text import slices, split_words, translated, word_hashes

#: Text per chunk, and tokens per bucket of counts.
CHUNK_BYTES = 6 << 20
BUCKET_TOKENS = 2 << 20
#: Words in the longest runs that are counted; three take about half as much disk again as two.
ORDER = 2
#: Counts up to this one are discounted; larger ones are taken as reliable.
RELIABLE = 5
#: Chunk number of the rows that hold a bucket's totals.
TOTALS = -1

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Hashes of the marks before the first word and after the last.
BEGIN, END = np.uint64(0x51ED270B27A4B5C9), np.uint64(0xC2B2AE3D27D4EB4F)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing discount factors for counts 0 to ``RELIABLE`` and one for all above (1).

    ``counts_of_counts[r]`` is the number of types seen r times, for r up to ``RELIABLE`` + 1.  Where they
    are too few or too uneven for a factor between 0 and 1, the factor is r / (r + 1).
    """
    n = counts_of_counts.astype(float)
    factors = np.ones(RELIABLE + 2)
    for r in range(1, RELIABLE + 1):
        tail = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else r / (r + 1)
    return factors


@dataclass(frozen=True)
class Words:
    """The unigram model; ``counts_of_counts`` starts at 0 and ends at ``RELIABLE`` + 1."""

    tokens: int
    types: int
    counts_of_counts: tuple[int, ...]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these training counts; all unknown words are one word.

        The unknown word gets what the discounts take from the rare ones, and at least one count.
        """
        factors = discounts(np.array(self.counts_of_counts))
        reliable = np.arange(RELIABLE + 1)
        taken = float((reliable * np.array(self.counts_of_counts[:-1]) * (1 - factors[:-1])).sum())
        unknown = max(taken, 1.0)
        total = self.tokens - taken + unknown
        return np.where(counts > 0, factors[np.minimum(counts, RELIABLE + 1)] * counts, unknown) / total


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        start = 0
        for part in slices(translated(batch["text"], _LOWER), CHUNK_BYTES):
            ids, train = (batch[c].slice(start, len(part)) for c in ("id", "train"))
            start += len(part)
            words, owner = split_words(part)
            coded = words.dictionary_encode()
            names = np.r_[word_hashes(coded.dictionary), END]
            order = np.argsort(names)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            lengths = np.bincount(owner, minlength=len(part)) + 1
            tokens = np.full(lengths.sum(), place[-1], np.int32)
            tokens[np.arange(len(owner)) + owner] = place[coded.indices.to_numpy(zero_copy_only=False)]
            learned = np.repeat(train.to_numpy(zero_copy_only=False), lengths)
            counts = np.bincount(tokens[learned], minlength=len(names)).astype(np.int32)
            packed = [pack(tokens), pack(names[order]), pack(counts)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([chunk]),
                    pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                    pa.array([train.to_pylist()], pa.list_(pa.bool_())),
                    pa.array([lengths.tolist()], pa.list_(pa.int64())),
                    *[pa.array([data], pa.binary()) for data in packed],
                ],
                ["chunk", "ids", "train", "lengths", "tokens", "words", "counts"],
            )
            chunk += 1


def _totals(counts: np.ndarray) -> np.ndarray:
    """Number of tokens and types, and of types by count up to ``RELIABLE`` + 1."""
    by_count = np.bincount(counts[counts <= RELIABLE + 1], minlength=RELIABLE + 2)
    by_count[0] = 0
    return np.r_[counts.sum(), (counts > 0).sum(), by_count].astype(np.int64)


def _add_up(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of counts per distinct hash, the first row with it, and the place of each row's hash."""
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    return np.bincount(place, counts, len(first)).astype(np.int64), first, place


def _pack_alone(place: np.ndarray, requests: list[np.ndarray]) -> list[bytes]:
    """For each request, which of its entries no other request has."""
    alone = np.bincount(place)[place] == 1 if len(place) else np.zeros(0, bool)
    return [pack(np.packbits(part)) for part in np.split(alone, np.cumsum([len(r) for r in requests])[:-1])]


def _counts(answers: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Counts in the order of the buckets, and which entries stand in this chunk only."""
    order = [int(i) for i in np.argsort(answers["bucket"].to_numpy())]
    counts = [unpack(answers["counts"][i], kind) for i in order]
    alone = [np.unpackbits(unpack(answers["alone"][i], np.uint8), count=len(c)) for i, c in zip(order, counts)]
    return np.concatenate(counts).astype(np.int64), np.concatenate(alone).astype(bool)


def _ask_words(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words, counts = unpack(batch["words"][row], np.uint64), unpack(batch["counts"][row], np.int32)
                edges = np.searchsorted(bucket_of(words, buckets), np.arange(buckets + 1))
                asked = [(b, pack(words[i:j]), pack(counts[i:j])) for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
                names, data, numbers = zip(*asked)
                chunk = pa.array([batch["chunk"][row].as_py()] * len(asked))
                columns = [pa.array(names), chunk, pa.array(data), pa.array(numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "chunk", "words", "counts"])

    return ask


def _count_words(table: pa.Table) -> pa.Table:
    words = [unpack(data, np.uint64) for data in table["words"]]
    totals, _, place = _add_up(np.concatenate(words), np.concatenate([unpack(data, np.int32) for data in table["counts"]]))
    answers = np.split(totals[place], np.cumsum([len(w) for w in words])[:-1])
    return pa.table(
        {
            "chunk": [*table["chunk"].to_pylist(), TOTALS],
            "bucket": [table["bucket"][0].as_py()] * (len(words) + 1),
            "counts": [pack(data) for data in [*answers, _totals(totals)]],
            "alone": [*_pack_alone(place, words), None],
        }
    )


@dataclass
class Runs:
    """The runs of so many words in a chunk; marks stand for the words before a text."""

    occurrence: np.ndarray  # per token, the run that ends with it
    hashes: np.ndarray  # per run
    counts: np.ndarray  # per run, its count in all training texts
    alone: np.ndarray  # per run, whether no other chunk needs what follows it
    chance: np.ndarray  # per run, the probability of its last word after the others


@dataclass
class Request:
    """The runs of a chunk that are one word longer, in the order in which they are asked for."""

    bucket: np.ndarray  # per run; those that need no answer have none and come last
    context: np.ndarray  # per run, all but its last word
    word: np.ndarray  # per run, its last word
    train: np.ndarray  # per run, its count in the chunk's training texts
    shorter: np.ndarray  # per run, the probability of its last word after a context shorter by one
    occurrence: np.ndarray  # per token, the run that ends with it
    part_bucket: np.ndarray  # per part of a context: its bucket
    part_context: np.ndarray  # and the context
    words: np.ndarray  # hashes of all words
    hashes: np.ndarray  # of all contexts, the mark before the first word last
    counts: np.ndarray  # corpus counts of all contexts, likewise
    asked: int  # number of runs that are asked for


def _single_words(chunk: pa.Table, answers: pa.Table, model: Words) -> Runs:
    counts, alone = _counts(answers, np.int64)
    token = unpack(chunk["tokens"][0], np.int32).astype(np.int64)
    return Runs(token, unpack(chunk["words"][0], np.uint64), counts, alone, model.probability(counts))


def _lengthen(chunk: pa.Table, single: Runs, runs: Runs, buckets: int, tokens: int) -> Request:
    """Put each token after the run that ends before it.

    A context goes to the bucket of its hash.  One with more than its share of all tokens is split into
    parts by its next word, in neighbouring buckets, so no bucket holds all that follows a common word.
    """
    lengths = np.array(chunk["lengths"][0].as_py())
    words, begin = single.hashes, len(runs.hashes)
    counts = np.r_[runs.counts, single.counts[np.searchsorted(words, END)]]
    hashes = np.r_[runs.hashes, BEGIN]
    before = np.r_[begin, runs.occurrence[:-1]]
    before[np.cumsum(lengths)[:-1]] = begin
    code, first, occurrence = np.unique(before * len(words) + single.occurrence, return_index=True, return_inverse=True)
    context, word = code // len(words), code % len(words)
    learned = np.repeat(np.array(chunk["train"][0].as_py(), bool), lengths)
    train = np.bincount(occurrence[learned], minlength=len(code)).astype(np.int32)
    elsewhere = ~np.r_[runs.alone, False] & (counts > 0)

    parts = 1 + counts * buckets // max(tokens, 1)
    base = bucket_of(hashes * _ODD, buckets)
    bucket = (base[context] + (words[word] >> np.uint64(20)).astype(np.int64) % parts[context]) % buckets
    bucket[~elsewhere[context]] = buckets
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    own = np.unique(context[elsewhere[context]])
    part_context = np.repeat(own, np.minimum(parts[own], buckets))
    nth = np.arange(len(part_context)) - np.searchsorted(part_context, part_context)
    part_bucket = (base[part_context] + nth) % buckets
    by_bucket = np.lexsort((part_context, part_bucket))
    return Request(
        *(values[order] for values in (bucket, context, word, train, runs.chance[runs.occurrence[first]])),
        rank[occurrence],
        part_bucket[by_bucket],
        part_context[by_bucket],
        words,
        hashes,
        counts,
        int((bucket < buckets).sum()),
    )


def _weigh(request: Request, answers: pa.Table, factors: np.ndarray) -> Runs:
    """The requested runs with their counts and probabilities."""
    order = np.argsort(answers["bucket"].to_numpy())
    n, context = len(request.hashes), request.context
    # A context that was split got an answer from each part.
    rare = np.concatenate([unpack(answers["rare"][int(i)], np.int32).reshape(RELIABLE, -1) for i in order], axis=1)
    rare = np.array([np.bincount(request.part_context, own, n) for own in rare])
    followers = np.concatenate([unpack(answers["followers"][int(i)], float) for i in order])
    followers = np.bincount(request.part_context, followers, n)
    own, train = context[request.asked :], request.train[request.asked :]
    rare += [np.bincount(own[train == r], minlength=n) for r in range(1, RELIABLE + 1)]
    followers += np.bincount(own[train > 0], request.shorter[request.asked :][train > 0], n)
    seen, alone = _counts(answers, np.int32)
    seen, alone = np.r_[seen, train], np.r_[alone, np.ones(len(train), bool)]

    # What the discounts leave is shared by the words that never followed, in proportion to their probability
    # after the shorter context.
    count = np.maximum(request.counts, 1).astype(float)
    left = (np.arange(1, RELIABLE + 1) * (1 - factors[1:-1])) @ rare / count
    without = left <= 0
    kept = np.where(without, count / (count + 1), 1.0)
    left = np.where(without, 1 / (count + 1), left)
    known = request.counts > 0
    backoff = np.where(known, left / np.where(known, 1 - followers, 1.0), 1.0)
    found = kept[context] * factors[np.minimum(seen, RELIABLE + 1)] * seen / count[context]
    chance = np.where(seen > 0, found, backoff[context] * request.shorter)
    hashes = (request.hashes[context] * _ODD ^ request.words[request.word]) * _ODD
    return Runs(request.occurrence, hashes, seen, alone, chance)


def _counted(chunk: pa.Table, answers: pa.Table, model: Words, factors: list[np.ndarray], buckets: int) -> tuple[Runs, Runs]:
    """The chunk's single words and its longest runs that have been counted."""
    lengths = answers["length"].to_numpy()
    single = runs = _single_words(chunk, answers.filter(pa.array(lengths == 1)), model)
    for length, own in enumerate(factors, 2):
        request = _lengthen(chunk, single, runs, buckets, model.tokens)
        runs = _weigh(request, answers.filter(pa.array(lengths == length)), own)
    return single, runs


RUN_DATA = ("contexts", "sizes", "high", "low", "train", "shorter", "settled")


def _ask_runs(model: Words, factors: list[np.ndarray], buckets: int):
    schema = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), *[(c, pa.binary()) for c in RUN_DATA]])

    def ask(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(chunk):
            return schema.empty_table()
        single, shorter = _counted(chunk, answers, model, factors, buckets)
        runs = _lengthen(chunk, single, shorter, buckets, model.tokens)
        # The probability of a single word follows from its count, which takes far less room.
        weights = runs.shorter if factors else single.counts[runs.word]
        rows = []
        edges = np.searchsorted(runs.bucket, np.arange(buckets + 1))
        part_edges = np.searchsorted(runs.part_bucket, np.arange(buckets + 1))
        for b in range(buckets):
            own, parts = slice(edges[b], edges[b + 1]), runs.part_context[part_edges[b] : part_edges[b + 1]]
            # The first bucket also gets the totals of the runs that nobody is asked for.
            if len(parts) or b == 0:
                sizes = np.diff(np.searchsorted(runs.context[own], np.r_[parts, len(runs.hashes)])).astype(np.int32)
                word = runs.words[runs.word[own]]
                high, low = (word >> np.uint64(32)).astype(np.uint32), (word >> np.uint64(16)).astype(np.uint16)
                settled = _totals(runs.train[runs.asked :]) if b == 0 else np.zeros(0, np.int64)
                data = [runs.hashes[parts], sizes, high, low, runs.train[own], weights[own], settled]
                rows.append([b, chunk["chunk"][0].as_py(), *map(pack, data)])
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    return ask


def _count_runs(model: Words, pairs: bool):
    kinds = (np.uint64, np.int32, np.uint32, np.uint16, np.int32, np.int64 if pairs else float, np.int64)

    def count(table: pa.Table) -> pa.Table:
        parts = {c: [unpack(data, kind) for data in table[c]] for c, kind in zip(RUN_DATA, kinds)}
        contexts, sizes, high, low, train, shorter, settled = (np.concatenate(parts[c]) for c in RUN_DATA)
        if pairs:
            shorter = model.probability(shorter)
        names, place = np.unique(contexts, return_inverse=True)
        word = high.astype(np.uint64) << np.uint64(16) | low
        hashes = (np.repeat(contexts, sizes) * _ODD ^ word) * _ODD
        totals, first, run = _add_up(hashes, train)
        context = np.repeat(place, sizes)[first]
        n = len(names)
        rare = np.array([np.bincount(context[totals == r], minlength=n) for r in range(1, RELIABLE + 1)], np.int32)
        seen = totals > 0
        followers = np.bincount(context[seen], shorter[first[seen]], n)
        answers = np.split(totals[run].astype(np.int32), np.cumsum([len(t) for t in parts["train"]])[:-1])
        edges = np.cumsum([len(c) for c in parts["contexts"]])[:-1]
        rare, followers = np.split(rare[:, place], edges, axis=1), np.split(followers[place], edges)
        totals = _totals(totals)
        return pa.table(
            {
                "chunk": [*table["chunk"].to_pylist(), TOTALS],
                "bucket": [table["bucket"][0].as_py()] * (len(answers) + 1),
                "counts": [pack(data) for data in [*answers, totals + settled.reshape(-1, len(totals)).sum(axis=0)]],
                "alone": [*_pack_alone(run, parts["train"]), None],
                "rare": [pack(data) for data in [*rare, np.zeros(0, np.int32)]],
                "followers": [pack(data) for data in [*followers, np.zeros(0)]],
            }
        )

    return count


SCORES = "id long, train boolean, n_tokens long, n_known long, base_score double, score double"


def _score(model: Words, factors: list[np.ndarray], buckets: int):
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(chunk):
            return pa.schema(_SCORE_FIELDS).empty_table()
        single, runs = _counted(chunk, answers, model, factors, buckets)
        lengths = np.array(chunk["lengths"][0].as_py())
        starts = np.cumsum(lengths) - lengths
        counts = single.counts[single.occurrence]
        base = np.log10((counts + 1) / (model.tokens + model.types + 1))
        chance = np.log10(runs.chance)[runs.occurrence]
        columns = [np.add.reduceat(values, starts) for values in ((counts > 0).astype(np.int64), base, chance)]
        columns = [chunk["ids"][0].values, chunk["train"][0].values, pa.array(lengths), *map(pa.array, columns)]
        return pa.table(columns, schema=pa.schema(_SCORE_FIELDS))

    return score


_SCORE_FIELDS = {
    "id": pa.int64(),
    "train": pa.bool_(),
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base_score": pa.float64(),
    "score": pa.float64(),
}


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text under a Katz backoff model learned from the rows marked ``train``.

    ``docs`` has ``id`` (long), ``text`` and ``train`` (boolean); the result has one row for each of its
    rows, with ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (from
    single words with one count added) and ``score``.  Tokens are words cut at ASCII white space after
    lower-casing A-Z, and an end mark.  Each is judged by the ``order`` - 1 tokens before it.  For every context
    the probabilities of all words, the unknown word among them, add up to one.  A null text counts as an
    empty one, and a null ``train`` as false.  Without training rows every token is unknown.
    """
    rows = docs.select(F.col("id").cast("long"), "text", F.coalesce("train", F.lit(False)).alias("train"))
    chunk_schema = "chunk long, ids array<long>, train array<boolean>, lengths array<long>, tokens binary, words binary, counts binary"
    chunks = stored_by(rows.mapInArrow(_tokenise, chunk_schema), "backoff_chunks", "chunk")
    tokens = chunks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = 1 + tokens // BUCKET_TOKENS

    request = "bucket long, chunk long, words binary, counts binary"
    asked = chunks.select("chunk", "words", "counts").mapInArrow(_ask_words(buckets), request)
    answer = "chunk long, bucket long, counts binary, alone binary"
    words = stored(asked.groupBy("bucket").applyInArrow(_count_words, answer), "backoff_words")
    totals = _sum_totals(words)
    model = Words(int(totals[0]), int(totals[1]), tuple(totals[2:].tolist()))

    texts = chunks.drop("counts", "ids").groupBy("chunk")
    request = "bucket long, chunk long, " + ", ".join(f"{c} binary" for c in RUN_DATA)
    answers, factors = words.withColumn("length", F.lit(1)), []
    for length in range(2, order + 1):
        asked = texts.cogroup(answers.groupBy("chunk")).applyInArrow(_ask_runs(model, list(factors), buckets), request)
        counted = asked.groupBy("bucket").applyInArrow(_count_runs(model, length == 2), answer + ", rare binary, followers binary")
        counted = stored(counted, f"backoff_runs_{length}")
        factors.append(discounts(_sum_totals(counted)[2:]))
        answers = answers.unionByName(counted.withColumn("length", F.lit(length)), allowMissingColumns=True)

    scored = chunks.drop("counts").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(_score(model, factors, buckets), SCORES)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def _sum_totals(answers: DataFrame) -> np.ndarray:
    """Totals over all buckets; each bucket sends a few numbers."""
    totals = np.zeros(RELIABLE + 4, np.int64)
    for row in answers.where(F.col("chunk") == TOTALS).select("counts").toLocalIterator():
        totals += unpack(bytes(row[0]), np.int64)
    return totals
