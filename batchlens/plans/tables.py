"""Names and readers of the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.sources.trips import read_trips


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip deliveries with the delivery schema."""
    return read_trips(spark, table_path(data_dir, "trip_records"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as stored in the data folder."""
    return spark.read.parquet(table_path(data_dir, "zone_lookup"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other table of the data folder, with its own schema."""
    return spark.read.parquet(table_path(data_dir, name))
