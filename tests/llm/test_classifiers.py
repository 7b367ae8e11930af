"""Language and quality models: accuracy on texts they have not seen, and defined results for odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from batchlens.llm import language
from batchlens.llm.language import add_language, train_language_model
from batchlens.llm.quality import add_quality, sample_labels, train_quality_model

SYLLABLES = {"en": ["th", "ing", "er", "wh", "ough"], "de": ["sch", "ung", "ü", "keit", "ei"], "es": ["ción", "ñ", "rr", "ado", "ll"]}


def _language_docs(spark, seed, n=300):
    choose = random.Random(seed)
    rows = []
    for i in range(n):
        lang = choose.choice(list(SYLLABLES))
        words = ["".join(choose.choices(SYLLABLES[lang], k=choose.randrange(1, 4))) for _ in range(choose.randrange(3, 40))]
        rows.append((i, " ".join(words), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_accuracy(spark):
    model = train_language_model(_language_docs(spark, 1).withColumnRenamed("lang", "label"))
    scored = add_language(_language_docs(spark, 2), model)
    assert scored.where("language.lang = lang").count() > 290
    assert scored.where("language.score < 0.33 OR language.score > 1").count() == 0


def test_blocks_of_labels_add_up(spark, monkeypatch):
    labelled, docs = _language_docs(spark, 1).withColumnRenamed("lang", "label"), _language_docs(spark, 2).drop("lang")
    whole = add_language(docs, train_language_model(labelled)).select("doc_id", "language.*").orderBy("doc_id").collect()
    monkeypatch.setattr(language, "BLOCK_LABELS", 1)
    parts = add_language(docs, train_language_model(labelled)).select("doc_id", "language.*").orderBy("doc_id").collect()
    assert [r.lang for r in parts] == [r.lang for r in whole]
    assert [r.score for r in parts] == pytest.approx([r.score for r in whole])


def test_language_of_odd_rows(odd_docs, no_docs):
    labelled = odd_docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").alias("label"))
    rows = add_language(odd_docs, train_language_model(labelled)).select("doc_id", "score", "language.lang").collect()
    found = {r.doc_id: r.lang for r in rows}
    assert found[2] == found[3] == found[4] == "und" and found[None] == found[7] == "de"
    empty = train_language_model(labelled.where("false"))
    assert {r.lang for r in add_language(odd_docs, empty).select("language.lang").collect()} == {"und"}
    assert add_language(no_docs, empty).count() == 0


def _quality_docs(spark, seed, n=400):
    choose = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(choose.choices("abcdefgh", k=5)) for _ in range(choose.randrange(20, 60))]
        good = choose.random() < 0.8
        rows.append((i, " ".join(words if good else [w + choose.choice(["###", "!!", " |"]) for w in words]), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_quality_accuracy(spark):
    train = _quality_docs(spark, 1)
    weights = train_quality_model(train.drop("label").join(sample_labels(train.select("doc_id", "label")), "doc_id"))
    scored = add_quality(_quality_docs(spark, 2), weights)
    assert scored.where("(quality_score >= 0.3) = (label = 1)").count() > 390


def test_label_sample_is_bounded(spark):
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("label"))
    assert 800 < sample_labels(labels, 1000).count() < 1200
    assert sample_labels(labels.limit(500), 1000).count() == 500


def test_quality_of_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    weights = train_quality_model(odd_docs.drop("label").join(sample_labels(labels), "doc_id"))
    rows = add_quality(odd_docs, weights).select("doc_id", "score", "quality_score").collect()
    assert len(rows) == 9 and all(0 <= r.quality_score <= 1 for r in rows)
    untrained = train_quality_model(odd_docs.drop("label").join(sample_labels(labels.where("false")), "doc_id"))
    assert {r.quality_score for r in add_quality(odd_docs, untrained).collect()} == {0.5}
    assert add_quality(no_docs, weights).count() == 0
