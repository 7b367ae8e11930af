"""The document pipeline on made-up rows, each stage with its decisions in effect."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, tmp_path):
    choose = random.Random(4)

    def text(n=80):
        return " ".join("".join(choose.choices("abcdefghij", k=6)) for _ in range(n))

    item = text(20)
    rows = [(i, text(), "en", f"s{i % 2}") for i in range(40)]
    rows += [(40, rows[0][1], "en", "s0"), (41, "buy now " * 60, "en", "s0"), (42, f"{text()} {item} {text()}", "en", "s1"), (43, None, None, None)]
    rows.append(rows[5])
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} <= set(range(40))
    assert len(result) > 40 and max(sum(r.doc_id == i for r in result) for i in range(40)) == 2

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    # The spam and the empty text go, then one copy and one repeated row, then the benchmark passage.
    for (_, stage), expected in zip(corpus_pipeline.STAGES, [43, 41, 40]):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        assert docs.count() == expected


def test_odd_tables(spark, tmp_path, odd_docs, no_docs):
    clashing = ("_repetition", "_fingerprint", "_near", "_group", "_found", "_mix", "_copy", "_place", "key", "words")
    for name, docs, texts in (("odd", odd_docs, 2), ("none", no_docs, 0)):
        for column in clashing:
            docs = docs.withColumn(column, F.lit("kept"))
        folder = f"{tmp_path}/{name}"
        long = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(400)), lambda i: F.sha1((i * F.col("doc_id")).cast("string"))))
        docs.withColumn("text", F.when(F.col("doc_id").isin(1, 7), long).otherwise(F.col("text"))).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert set(result.columns) == {*docs.columns, "slot"}
        rows = result.collect()
        assert len({r.doc_id for r in rows}) == texts and all(r[column] == "kept" for r in rows for column in clashing)
