"""Corpus jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.llm.backoff import backoff_scores
from batchlens.llm.contamination import add_contamination
from batchlens.llm.language import add_language, train_language_model
from batchlens.llm.mixing import mix_sources
from batchlens.llm.quality import add_quality, sample_labels, train_quality_model
from batchlens.llm.ranking import build_index, rank_documents
from batchlens.llm.repetition import add_repetition_verdict
from batchlens.llm.sharding import shard_by_bytes
from batchlens.llm.simhash import add_fingerprint, near_duplicate_groups
from batchlens.llm.stored import stored
from batchlens.llm.substrings import remove_repeated_passages
from batchlens.llm.topk import top_inner_products
from batchlens.llm.wrapper import add_main_text

#: Relative weights handed to the sources in name order, again and again.
SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix relative to all words, and how often a document may be taken.
MIX_SHARE = 1.5
MIX_REPEATS = 2
SHARDS = 16
#: Steps that a vector's components are rounded down to, for exact scores.
VECTOR_STEPS = 1024
#: Lowest quality score that counts as good.
QUALITY_CUT = 0.3


def _fold(folds: int) -> Column:
    """Fixed fold of a document, from its id; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(-1))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, with the verdict whether to keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return add_repetition_verdict(docs).select("doc_id", "repetition.*")


def mixed(docs: DataFrame, text: str = "text", column: str = "mix") -> DataFrame:
    """The documents with their share in the mix, sources weighted by ``SOURCE_WEIGHTS`` in name order."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    weights = docs.select("source").distinct().withColumn("weight", weight)
    words = F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    key = F.xxhash64("doc_id", text)
    return mix_sources(docs, weights, words, key, column=column, budget_share=MIX_SHARE, max_repeats=MIX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document, beside its source's target."""
    mix = mixed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    )
    return shard_by_bytes(docs, SHARDS).select(
        "doc_id",
        "sharding.size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "sharding.shard",
        "sharding.slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0)
    chosen = sample_labels(labels.select("doc_id", F.col("quality").alias("label")))
    weights = train_quality_model(docs.join(F.broadcast(chosen), "doc_id"))
    return add_quality(docs, weights, column="score").select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(_fold(4) != 2)
    model = train_language_model(labelled.select("text", F.col("lang").alias("label")))
    return add_language(docs.drop("lang"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, and which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = F.col("contamination")
    return add_contamination(docs, benchmark).select(
        "doc_id",
        found.n_words.alias("n_words"),
        found.n_hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", found["items"]), 256).alias("items_sha256"),
        (found.n_hit > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    prints = stored(add_fingerprint(docs).select("doc_id", "fingerprint"), "fingerprints")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "near.component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backoff language-model score of every document, learned from those outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scores = backoff_scores(docs.select(F.col("doc_id").alias("id"), "text", (_fold(7) != 2).alias("train")))
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select(F.col("id").alias("doc_id"), (~F.col("train")).alias("held_out"), *columns)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return add_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that an earlier document has too, and a digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    left = remove_repeated_passages(docs)
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.col("kept").cast("string").alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, in whole steps."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    steps = F.transform("vector", lambda x: F.floor(x * VECTOR_STEPS))
    rows = rows.where(finite).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    best = top_inner_products(rows, rows.where("id % 100 = 0"))
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text").distinct()
    items = stored(items.withColumn("query", F.monotonically_increasing_id()), "search_items")
    found = rank_documents(build_index(docs), items)
    return found.join(items, "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score")
