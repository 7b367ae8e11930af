"""The trip delivery table: its schema and a multi-file reader that tolerates integer width drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 20 delivery columns of a monthly trip file, in delivery order, with the types every reader returns.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)

TRIP_COLUMNS = tuple(f.name for f in TRIP_SCHEMA.fields)

# The five columns of the prepared copy used by the file-layout experiments.
PREPARED_COLUMNS = ("tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "total_amount")


def read_trips(spark: SparkSession, *paths: str, schema: T.StructType | None = TRIP_SCHEMA) -> DataFrame:
    """Read every trip file matched by ``paths`` (files, folders or globs) as one table.

    With an explicit schema the Parquet reader widens integer columns stored narrower in some files
    (int32 read as bigint) and matches column names case-insensitively, so monthly files whose
    writers disagree on widths still read together.  Pass ``schema=None`` to use the files' own
    footer schema instead.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def read_trip_years(spark: SparkSession, *paths: str) -> tuple[DataFrame, DataFrame]:
    """Trip files of several years: the rows in the delivery schema, and the rows that do not fit it.

    Whole numbers are read at their widest, which takes files of either width.  Columns match by name in any
    letter case, and one that a file lacks is NULL.  A row with a whole number beyond its delivery type
    keeps its stored values in the second table.
    """
    narrow = [f.name for f in TRIP_SCHEMA.fields if f.dataType == T.IntegerType()]
    wide = T.StructType([T.StructField(f.name, T.LongType() if f.name in narrow else f.dataType) for f in TRIP_SCHEMA.fields])
    rows = read_trips(spark, *paths, schema=wide)
    fits = F.lit(True)
    for name in narrow:
        fits = fits & F.coalesce(F.col(name).between(-(1 << 31), (1 << 31) - 1), F.lit(True))
    return rows.where(fits).select(*[F.col(f.name).cast(f.dataType) for f in TRIP_SCHEMA.fields]), rows.where(~fits)
