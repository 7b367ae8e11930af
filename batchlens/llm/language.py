"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.stored import stored
from batchlens.llm.text import filled, slices

#: N-grams of one to three characters, each hashed into 2**15 buckets of its own.
ORDERS = (1, 2, 3)
BUCKET_BITS = 15
SMOOTHING = 0.1
#: Labels whose counts or log-probabilities are held at once, at most 0.8 MB each; more are done in several blocks.
BLOCK_LABELS = 256
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram, the text it belongs to, and the number of letters of each text.

    Runs of characters other than letters count as one word boundary each; n-grams stay in their text.
    """
    lowered = [f" {text.lower()} " for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(lowered)), lengths)
    letter = _letters()[points]
    symbols = np.where(letter, points, 0).astype(np.uint64)
    keep = letter | np.r_[True, letter[:-1]]
    symbols, owner = symbols[keep], owner[keep]
    found, owners = [], []
    for place, order in enumerate(ORDERS):
        n = max(len(symbols) - order + 1, 0)
        mixed = np.zeros(n, np.uint64)
        for i in range(order):
            mixed = (mixed + symbols[i : i + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        bucket = (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) + (place << BUCKET_BITS)
        inside = owner[:n] == owner[order - 1 : order - 1 + n]
        found.append(bucket[inside])
        owners.append(owner[:n][inside])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, symbols[: len(owner)] > 0, len(lowered))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by label and bucket of one partition's labelled texts, and the number of texts as bucket -1."""
    size = len(ORDERS) << BUCKET_BITS
    counts: dict[str, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        while counts:
            label, own = counts.popitem()
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(some), pa.string()), pa.array(some - 1), pa.array(own[some])], ["label", "bucket", "n"])

    for batch in batches:
        start = 0
        for part in slices(filled(batch["text"])):
            labels = batch["label"].slice(start, len(part)).dictionary_encode()
            start += len(part)
            codes = labels.indices.to_numpy(zero_copy_only=False)
            bucket, owner, _ = _buckets(part)
            for code, label in enumerate(labels.dictionary.to_pylist()):
                if label not in counts and len(counts) == BLOCK_LABELS:
                    yield from counted()
                own = np.bincount(bucket[codes[owner] == code] + 1, minlength=size + 1)
                own[0] = (codes == code).sum()
                counts[label] = counts[label] + own if label in counts else own
    yield from counted()


def _weigh(table: pa.Table) -> pa.Table:
    """Log-probabilities of all buckets for one label, and the log of its number of texts."""
    counts = np.zeros((len(ORDERS) << BUCKET_BITS) + 1)
    counts[table["bucket"].to_numpy() + 1] = table["n"].to_numpy()
    grams = counts[1:].reshape(len(ORDERS), -1) + SMOOTHING
    weights = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
    return pa.table({"label": table["label"][:1], "prior": [float(np.log(counts[0]))], "weights": pa.array([weights.tobytes()], pa.binary())})


def train_language_model(labelled: DataFrame) -> DataFrame:
    """A stored table of log-probabilities from all rows of ``labelled`` (``text``, ``label``, neither null).

    It has one row per label: ``label``, ``prior`` and ``weights``, the packed log-probabilities of all buckets.
    """
    counts = labelled.select("text", "label").mapInArrow(_count, "label string, bucket long, n long")
    found = counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    return stored(found.groupBy("label").applyInArrow(_weigh, "label string, prior double, weights binary"), "language_model")


def _scorer(block: Broadcast):
    """For each text the likeliest of a block's labels, its log-likelihood, and the sum of all relative to it."""

    def score(texts: pa.Array) -> pa.StructArray:
        labels, priors, weights = block.value
        bucket, owner, letters = _buckets(texts)
        scores = np.zeros((len(labels), len(texts)))
        for i, row in enumerate(weights):
            scores[i] = np.bincount(owner, row[bucket], len(texts)) + priors[i]
        names = np.where(letters > 0, np.array(labels, object)[scores.argmax(axis=0)], None)
        best = scores.max(axis=0)
        found = [pa.array(names, pa.string()), pa.array(best), pa.array(np.exp(scores - best).sum(axis=0))]
        return pa.StructArray.from_arrays(found, ["lang", "best", "total"])

    @F.arrow_udf("lang string, best double, total double")
    def likeliest(texts: pa.Array) -> pa.Array:
        parts = [score(part) for part in slices(filled(texts))]
        return pa.concat_arrays(parts) if parts else score(filled(texts))

    return likeliest


def add_language(docs: DataFrame, model: DataFrame, text: str = "text", column: str = "language") -> DataFrame:
    """Add a struct of the likeliest label (``lang``) and its posterior probability (``score``).

    Texts that are null or have no letter get ``und`` with score 0, and so does every text when the
    model has no labels.  Equal likelihoods go to the first label.  The model is sent to the tasks in blocks
    of ``BLOCK_LABELS`` labels, so their number has no limit.  An existing column named ``column`` is replaced.
    """
    rows, found = model.orderBy("label").toLocalIterator(), []
    while block := list(islice(rows, BLOCK_LABELS)):
        weights = np.stack([np.frombuffer(row.weights, np.float32) for row in block])
        shared = docs.sparkSession.sparkContext.broadcast(([row.label for row in block], [row.prior for row in block], weights))
        found.append(_scorer(shared)(F.col(text)))
    if not found:
        return docs.withColumn(column, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
    docs = docs.withColumn(column, F.array(*found))
    best = F.array_max(F.col(f"{column}.best"))
    lang = F.filter(column, lambda x: x.best == best)[0].lang
    total = F.aggregate(column, F.lit(0.0), lambda sum_, x: sum_ + x.total * F.exp(x.best - best))
    score = F.when(lang.isNull(), 0.0).otherwise(1 / total)
    return docs.withColumn(column, F.struct(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), score.alias("score")))
