"""Prepares the documents of a data folder for training, stage by stage.

Documents have ``doc_id``, ``text`` and ``source``.  All other columns pass through, whatever their names;
only the last stage replaces a ``shard`` or ``slot`` that is there already.

Odd documents have these results in every stage: a null text counts as an empty one, which the quality rules
drop as too short.  Long texts are judged whole.  Of repeated rows and equal texts one row stays, the one with
the smallest id; a null id comes last.  A null source is a source of its own.  Empty tables give empty results
with the same columns, and an empty benchmark drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.contamination import add_contamination
from batchlens.llm.jobs import SHARDS, mixed
from batchlens.llm.repetition import add_repetition_verdict
from batchlens.llm.sharding import shard_by_bytes
from batchlens.llm.simhash import add_fingerprint, near_duplicate_groups
from batchlens.llm.stored import stored
from batchlens.workspace import new_work_dir


def _unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` does not have."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short or mostly repetition."""
    verdict = _unused(docs, "_repetition")
    return add_repetition_verdict(docs, column=verdict).where(f"{verdict}.kept").drop(verdict)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    fingerprint, near, group = (_unused(docs, name) for name in ("_fingerprint", "_near", "_group"))
    marked = stored(add_fingerprint(docs, column=fingerprint), "pipeline_fingerprints")
    grouped = near_duplicate_groups(marked, fingerprint=fingerprint, column=near)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col(f"{near}.component_id")))
    # Repeated rows share the smallest id, so one row is taken per group.
    return first.withColumn(group, F.col(f"{near}.group")).dropDuplicates([group]).drop(fingerprint, near, group)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = _unused(docs, "_found")
    return add_contamination(docs, benchmark, column=found).where(f"{found}.n_hit = 0").drop(found)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its share of words."""
    mix, copy = _unused(docs, "_mix"), _unused(docs, "_copy")
    taken = mixed(docs, column=mix).where(f"{mix}.copies > 0")
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), f"{mix}.copies"))).drop(mix, copy)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its slot within the shard."""
    place = _unused(docs, "_place")
    placed = shard_by_bytes(docs, SHARDS, column=place)
    return placed.withColumn("shard", F.col(f"{place}.shard")).withColumn("slot", F.col(f"{place}.slot")).drop(place)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents; each writes Parquet that the next one reads."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
