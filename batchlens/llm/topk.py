"""Exact top-k search by inner product, reading sorted lists of components without random access.

The vectors are cut into blocks.  A block keeps one list per component, its vectors sorted by that
component.  A query reads all lists from the end that adds most to its score, a stretch at a time.  What a
vector has shown so far, and what its other components can add at least and at most, bound its score from
both sides.  Reading stops when few vectors can still reach the query's floor, and only these are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.llm.packed import pack, unpack
from batchlens.llm.stored import stored

#: Vectors of one block, and components of all its vectors together.
BLOCK_ROWS = 8192
BLOCK_NUMBERS = 1 << 20
#: Blocks that one task reads, where there are many; later ones gain by what a query has found before.
TASK_BLOCKS = 32
#: A query reads this share of every list before it checks its bounds again.
STRETCH = 1 / 8
#: Reading stops once no more than this share of a block's vectors (or k) is in question.
OPEN_SHARE = 1 / 32
#: Slack of the bounds, which are floating-point sums; final scores are exact.
SLACK = 1e-9


def _packed(rows: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``vector`` packed into blocks: ids, and a matrix with shorter vectors filled up by zeros."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            start = 0
            while start < len(lengths):
                widest = np.maximum.accumulate(lengths[start : start + BLOCK_ROWS])
                fits = np.searchsorted(widest * np.arange(1, len(widest) + 1), BLOCK_NUMBERS, side="right")
                stop = start + max(1, int(fits))
                own = lengths[start:stop]
                matrix = np.zeros((len(own), own.max()), np.int64)
                matrix[np.arange(own.max()) < own[:, None]] = pc.list_flatten(batch["vector"].slice(start, len(own)))
                ids = batch["id"].slice(start, len(own)).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([pack(ids)]), pa.array([pack(matrix)])], ["ids", "matrix"])
                start = stop

    return rows.select("id", "vector").mapInArrow(blocks, "ids binary, matrix binary")


def _unpacked(ids: pa.Scalar, matrix: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = unpack(ids, np.int64)
    return ids, unpack(matrix, np.int64).reshape(len(ids), -1)


class SortedLists:
    """The vectors of one block, sorted by each of their components."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        order = np.argsort(matrix, axis=0, kind="stable").T
        values = np.take_along_axis(matrix.T, order, axis=1).astype(float)
        # Each list can be read from its smallest component (0) or from its largest one (1).
        self.order = np.stack([order, order[:, ::-1]])
        self.values = np.stack([values, values[:, ::-1]])
        self.largest = np.abs(values).max(axis=1, initial=0)

    def in_question(self, query: np.ndarray, k: int, floor: float) -> np.ndarray:
        """Rows that may belong to the query's ``k`` best scores, given that these are not below ``floor``."""
        used, n = np.flatnonzero(query), len(self.ids)
        weight = query[used].astype(float)[:, None]
        side = (weight[:, 0] > 0).astype(int)
        least_left = self.values[side, used, -1:] * weight
        slack = SLACK * float(np.abs(weight[:, 0]) @ self.largest[used])
        shown, least, unseen = np.zeros(n), np.full(n, least_left.sum()), np.ones((n, len(used)))
        rows, step = np.arange(n), max(k, int(n * STRETCH))
        for start in range(0, n, step) if len(used) else ():
            if len(rows) <= max(k, n * OPEN_SHARE):
                break
            here = self.order[side, used, start : start + step]
            gains = self.values[side, used, start : start + step] * weight
            shown += np.bincount(here.ravel(), gains.ravel(), n)
            least += np.bincount(here.ravel(), (gains - least_left).ravel(), n)
            unseen[here, np.arange(len(used))[:, None]] = 0
            if n > k:
                floor = max(floor, np.partition(least, -k)[-k] - slack)
            rows = np.flatnonzero(shown + unseen @ gains[:, -1] >= floor - slack)
        return rows

    def best(self, own_id: int, query: np.ndarray, k: int, found: np.ndarray) -> np.ndarray:
        """The ``k`` best of ``found`` and this block, as columns of negated score and id, without the query's own id."""
        width = min(len(query), self.matrix.shape[1])
        query = np.r_[query[:width], np.zeros(self.matrix.shape[1] - width, np.int64)]
        own = np.count_nonzero(self.ids == own_id)
        rows = self.in_question(query, k + own, -float(found[0, -1]) if found.shape[1] == k else -np.inf)
        rows = rows[self.ids[rows] != own_id]
        found = np.concatenate([found, [-(self.matrix[rows] @ query), self.ids[rows]]], axis=1)
        return found[:, np.lexsort(found[::-1])[:k]]


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query in the pairs of blocks that a task reads."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists, best = None, None, {}
        for batch in batches:
            for ids, matrix, query_ids, queries in zip(*batch.columns):
                if lists is None or ids != last:
                    last, lists = ids, SortedLists(*_unpacked(ids, matrix))
                numbers, vectors = _unpacked(query_ids, queries)
                found = best.get(query_ids.as_py()) or [np.zeros((2, 0), np.int64)] * len(numbers)
                best[query_ids.as_py()] = [lists.best(*query, k, so_far) for *query, so_far in zip(numbers, vectors, found)]
        for query_ids, found in best.items():
            owner = np.repeat(unpack(query_ids, np.int64), [part.shape[1] for part in found])
            scores, ids = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (owner, ids, -scores)], ["query_id", "id", "score"])

    return pairs.select("ids", "matrix", "query_ids", "query_matrix").mapInArrow(search, "query_id long, id long, score long")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: (``query_id``, ``rank``, ``id``, ``score``).

    Both tables have a long ``id`` and an array of longs ``vector``.  Every query is held against every vector
    but those with its own id.  Ranks start at 1; of equal scores the smaller id comes first.  The result is
    exact as long as the scores fit into 64 bits.

    Vectors travel in packed blocks, and each block of queries meets each block of vectors.  Spark sends the
    blocks of queries to all tasks if they are small, and else pairs partitions.  Each task hands on no more
    than ``k`` rows for each query.

    Rows with a null id, a null vector or a null component take no part.  A shorter vector counts as filled up
    by zeros.  Repeated vectors are ranked one by one; a query id that repeats is answered once, for its
    smallest vector.  Without vectors or queries the result is empty.
    """
    usable = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    asked = queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = stored(_packed(asked), "query_blocks").select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    blocks = stored(_packed(vectors.where(usable)), "vector_blocks")
    count, tasks = blocks.count(), 2 * vectors.sparkSession.sparkContext.defaultParallelism
    blocks = blocks.repartition(max(1, min(count, max(tasks, count // TASK_BLOCKS))))
    found = _search(blocks.crossJoin(asked), k)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
