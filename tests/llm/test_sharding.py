"""Byte shards: near equal sizes, slots without gaps, equal texts together."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchlens.llm.sharding import shard_by_bytes


def _shards(docs, n=8):
    placed = shard_by_bytes(docs, n).select("text", "sharding.*")
    return placed.groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("slots")
    ), placed


def test_shards_are_even_and_slots_have_no_gaps(spark):
    # A third of the rows are copies of one text.
    text = F.when(F.col("id") % 3 == 0, "copy " * 8).otherwise(F.repeat(F.col("id").cast("string"), (F.col("id") % 20 + 1).cast("int")))
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    shards, placed = _shards(docs)
    rows = shards.collect()
    mean = sum(r.bytes for r in rows) / 8
    assert len(rows) == 8 and all(abs(r.bytes - mean) < 0.02 * mean for r in rows)
    assert all((r.low, r.high, r.slots) == (0, r.rows - 1, r.rows) for r in rows)
    split = placed.where("text NOT LIKE 'copy%'").groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1")
    assert split.count() == 0


def test_equal_texts_share_a_shard(spark):
    """Texts with copies of up to half a shard, between texts that are all different."""
    copies = F.when(F.col("id") % 4 == 0, F.concat(F.lit("copy "), F.log2(F.col("id") + 1).cast("int").cast("string")))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.coalesce(copies, F.col("id").cast("string")).alias("text"))
    shards, placed = _shards(docs, 5)
    rows = shards.collect()
    assert len(rows) == 5 and all((r.low, r.high, r.slots) == (0, r.rows - 1, r.rows) for r in rows)
    assert placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0


def test_columns_named_like_working_columns_stay(spark):
    names = ["_size", "_row", "_first", "_range", "_start_bytes", "_document", "a.b"]
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), *[F.lit(n).alias(n) for n in names])
    placed = shard_by_bytes(docs.withColumn("sharding", F.lit(1)), 3)
    assert placed.columns == [*docs.columns, "sharding"]
    assert all(row[2:-1] == tuple(names) for row in placed.collect())


def test_odd_rows(odd_docs, no_docs):
    shards, placed = _shards(odd_docs, 3)
    assert placed.count() == 9
    assert all((r.low, r.high, r.slots) == (0, r.rows - 1, r.rows) for r in shards.collect())
    assert "range" in shard_by_bytes(odd_docs, 3).columns
    assert shard_by_bytes(no_docs, 3).count() == 0
