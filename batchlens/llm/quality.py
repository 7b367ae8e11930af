"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.text import filled, slices, split_words, word_hashes

FEATURE_BITS = 18
#: The last two weights: a word triple that the text has had before, and the constant term.
REPEATED = 1 << FEATURE_BITS
CONSTANT = REPEATED + 1
#: Expected number of labelled rows the model is fitted on; scoring covers every row.
TRAINING_ROWS = 8000


@dataclass(frozen=True)
class Ftrl:
    """Settings of the per-coordinate follow-the-regularised-leader updates."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 10


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of the texts: owner, feature and value of each entry, every row of length one.

    Tokens are runs of letters and digits, and runs of other characters.  Single tokens and pairs are
    hashed and counted; triples only tell how much of the text repeats what came before.
    """
    spaced = pc.replace_substring_regex(texts, r"([^\pL\pN\s]+)", r" \1 ")
    words, owner = split_words(spaced)
    coded = words.dictionary_encode()
    single = word_hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
    odd = np.uint64(0x9E3779B97F4A7C15)
    pair = (single[:-1] * odd + single[1:]) * odd
    triple = (pair[:-1] + single[2:]) * odd
    in_pair, in_triple = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
    seen = pd.DataFrame({"owner": owner[:-2][in_triple], "triple": triple[in_triple]}).duplicated().to_numpy()
    shift = np.uint64(64 - FEATURE_BITS)
    feature = np.concatenate([single * odd >> shift, pair[in_pair] >> shift, np.full(int(seen.sum()), REPEATED, np.uint64)])
    owners = np.concatenate([owner, owner[:-1][in_pair], owner[:-2][in_triple][seen]])
    entries, counts = np.unique(owners << (FEATURE_BITS + 1) | feature.astype(np.int64), return_counts=True)
    owners = entries >> (FEATURE_BITS + 1)
    norm = np.sqrt(np.bincount(owners, counts.astype(float) ** 2, len(texts)))
    return owners, entries & ((1 << FEATURE_BITS + 1) - 1), counts / norm[owners]


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], settings: Ftrl) -> np.ndarray:
    """Weights after passing over the rows (features, values, label) in their order."""
    z, n = np.zeros(CONSTANT + 1), np.zeros(CONSTANT + 1)

    def weights(z, n):
        shrunk = np.sign(z) * settings.l1 - z
        return np.where(np.abs(z) <= settings.l1, 0.0, shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2))

    for _ in range(settings.epochs):
        for feature, value, label in rows:
            own_z, own_n = z[feature], n[feature]
            w = weights(own_z, own_n)
            gradient = (_sigmoid(w @ value) - label) * value
            squares = own_n + gradient**2
            z[feature] = own_z + gradient - (np.sqrt(squares) - np.sqrt(own_n)) / settings.alpha * w
            n[feature] = squares
    return weights(z, n)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train_quality_model(labelled: DataFrame, rows: int = TRAINING_ROWS, settings: Ftrl = Ftrl()) -> np.ndarray:
    """Weights fitted on about ``rows`` rows of ``labelled`` (``order``, ``text``, ``label`` 0 or 1).

    ``order`` is a 64-bit hash that fixes the order of the updates; the caller bounds the number of rows,
    since they meet in one task.  Without rows all weights are 0.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = []
        for batch in batches:
            labels, start = batch["label"].to_numpy(zero_copy_only=False), 0
            for part in slices(filled(batch["text"])):
                owner, feature, value = features(part)
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    data.append((np.r_[feature[a:b], CONSTANT], np.r_[value[a:b], 1.0], int(labels[start + i])))
                start += len(part)
        weights = fit(data, settings)
        some = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(weights[some])], ["feature", "weight"])

    ordered = labelled.select("order", "text", "label").repartition(1).sortWithinPartitions("order")
    table = ordered.mapInArrow(train, "feature long, weight double").toPandas()
    weights = np.zeros(CONSTANT + 1)
    weights[table["feature"].to_numpy(int)] = table["weight"]
    return weights


def sample_labels(labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` rows of a label table (``doc_id``, ``label``), chosen by a hash, with that hash as ``order``."""
    labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    share = min(1.0, rows / max(labels.count(), 1))
    order = F.xxhash64("doc_id", F.lit("order"))
    return labels.withColumn("order", order).where(F.pmod("order", F.lit(1 << 30)) < share * (1 << 30))


def add_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", column: str = "quality_score") -> DataFrame:
    """Add the probability of label 1 for each text: the sparse dot product with the weights, squashed.

    A null text counts as an empty one, whose score rests on the constant term alone.  An existing column
    named ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for part in slices(filled(texts)):
            owner, feature, value = features(part)
            parts.append(np.bincount(owner, shared.value[feature] * value, len(part)) + shared.value[CONSTANT])
        return pa.array(_sigmoid(np.concatenate(parts or [np.zeros(0)])))

    return docs.withColumn(column, score(text))
