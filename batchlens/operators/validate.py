"""Validation of the zone lookup dimension before it is joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_ISSUES = ("repeated_id", "missing_name", "padded_name", "shared_name")


def _blank(c):
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))


def _padded(c):
    return F.coalesce(F.regexp_like(c, F.lit(r"^\s|\s$")), F.lit(False))


def zone_lookup_issues(zones: DataFrame, key: str = "LocationID") -> DataFrame:
    """One row per (id, issue) where that id's rows break a rule, with the id's row count.

    * ``repeated_id``: the id is on more than one row.
    * ``missing_name``: a row has Borough or Zone NULL, empty or white space only.
    * ``padded_name``: a row has Borough or Zone starting or ending with white space.
    * ``shared_name``: another id has a row with the same non-NULL Borough and Zone (exact text).

    Texts such as ``N/A`` or ``Unknown`` are values, not missing names.
    """
    b, z = F.col("Borough"), F.col("Zone")
    per_id = zones.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((_blank(b) | _blank(z)).cast("int")).alias("_missing"),
        F.max((_padded(b) | _padded(z)).cast("int")).alias("_padded"),
    )
    named = zones.where(b.isNotNull() & z.isNotNull()).select(key, "Borough", "Zone")
    shared_names = (
        named.groupBy("Borough", "Zone").agg(F.count_distinct(key).alias("_ids")).where(F.col("_ids") > 1)
    )
    shared_ids = (
        named.join(shared_names, ["Borough", "Zone"], "left_semi").select(key).distinct().withColumn("_shared", F.lit(1))
    )
    flags = per_id.join(shared_ids, key, "left")
    issue = F.explode(
        F.filter(
            F.array(
                F.when(F.col("rows") > 1, F.lit("repeated_id")),
                F.when(F.col("_missing") == 1, F.lit("missing_name")),
                F.when(F.col("_padded") == 1, F.lit("padded_name")),
                F.when(F.col("_shared") == 1, F.lit("shared_name")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return flags.select(key, issue.alias("issue"), "rows")
