"""Intermediate tables kept in the session's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from batchlens.workspace import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    Later jobs then start from files that every executor can read, whichever executors were lost, and
    Spark knows the table's real size when it picks join strategies.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, but dealt into buckets by ``key``, so that grouping by it later shuffles nothing.

    Spark keeps such buckets only for named tables.  The name lives just long enough to read the table.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", new_work_dir(spark, name)).format("parquet").saveAsTable(table)
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows
