"""Source mixes: targets by water-filling, whole documents, near the targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchlens.llm.mixing import mix_sources, source_targets


def _targets(sizes: dict, weights: dict, share: float, repeats: int) -> dict:
    """Targets by handing out the rest again until no source is above its cap."""
    left, capped = share * sum(sizes.values()), {}
    while True:
        open_ = {s: w for s, w in weights.items() if s not in capped}
        level = left / sum(open_.values()) if open_ else 0
        full = [s for s, w in open_.items() if level * w > repeats * sizes[s]]
        if not full:
            return capped | {s: level * w for s, w in open_.items()}
        for s in full:
            capped[s] = repeats * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_targets_equal_repeated_sharing(spark, share):
    sizes, weights = {"a": 100, "b": 1000, "c": 50, "d": 400}, {"a": 3, "b": 1, "c": 2, "d": 3}
    table = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "source string, source_size long, weight double")
    found = {r.source: r.target for r in source_targets(table, share, 2).collect()}
    assert found == pytest.approx(_targets(sizes, weights, share, 2))


def test_sources_come_near_their_targets(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 5))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), source.alias("source"), (F.col("id") % 50 + 1).alias("words"))
    weights = docs.select("source").distinct().withColumn("weight", F.when(F.col("source") == "hot", 1).otherwise(2))

    def mix(rows):
        mixed = mix_sources(rows, weights, F.col("words"), F.xxhash64("doc_id"), budget_share=0.8)
        return {r.doc_id: r.mix for r in mixed.select("doc_id", "source", "mix").collect()}, mixed

    taken, mixed = mix(docs)
    by_source = mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("t"), F.first("mix.target").alias("target"))
    assert all(abs(r.t - r.target) <= 100 for r in by_source.collect())
    assert {m.copies for m in taken.values()} <= {0, 1, 2}
    assert mix(docs.repartition(7))[0] == taken


def test_odd_rows(odd_docs, no_docs):
    weights = odd_docs.select("source").distinct().withColumn("weight", F.lit(1))
    words = F.coalesce(F.length("text"), F.lit(0))
    rows = mix_sources(odd_docs, weights, words, F.xxhash64("doc_id", "text")).select("doc_id", "mix.*").collect()
    assert len(rows) == 9
    assert all(r.copies in (0, 1, 2) for r in rows)
    assert mix_sources(no_docs, weights, words, F.xxhash64("doc_id")).count() == 0
