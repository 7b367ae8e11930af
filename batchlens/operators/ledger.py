"""Timed-run ledger reports: per-series summaries, warm-run variant comparison, validation.

The ledger is read from CSV, so every column is text.  A series is the runs of one (experiment,
variant) on one UTC date; its earliest run is the cold run, the others are warm repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.stats import lower_median, ratio

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An ISO-8601 date and time with a UTC offset ('Z' or +hh:mm).
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"

LEDGER_ISSUES = ("header_row", "repeated_row", "missing_elapsed", "bad_number", "bad_timestamp")
SERIES = ("experiment", "variant", "run_date")


def _is_decimal(c):
    return F.coalesce(F.regexp_like(c, F.lit(DECIMAL_PATTERN)), F.lit(False))


def _instant(c):
    return c.try_cast("timestamp")


def utc_date(ts):
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def timed_runs(ledger: DataFrame) -> DataFrame:
    """Distinct valid runs: header rows and rows without a decimal elapsed time are left out.

    Adds ``elapsed`` (double), ``run_ts`` (instant), ``run_date`` (its UTC date), ``files`` (the
    output file count as a number, NULL when not numeric) and ``_row``, the full row as a struct.
    """
    valid = ledger.where((F.col("experiment") != "experiment") & _is_decimal(F.col("elapsed_sec"))).distinct()
    ts = _instant(F.col("run_ts_utc"))
    return valid.select(
        "experiment",
        "variant",
        utc_date(ts).alias("run_date"),
        ts.alias("run_ts"),
        F.col("elapsed_sec").try_cast("double").alias("elapsed"),
        F.when(
            _is_decimal(F.col("output_files")), F.col("output_files").try_cast("decimal(38,6)").try_cast("long")
        ).alias("files"),
        F.struct(*[F.col(c) for c in ledger.columns]).alias("_row"),
    )


def _join_series(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two per-series tables on the series key, NULL-safe: a series with no parsable date still matches."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in SERIES else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in SERIES]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in SERIES])


def _split_first(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per series: the first run (earliest, then smallest elapsed) and the remaining warm runs.

    The first run is found by an aggregate, and the warm runs by joining that one row per series
    back (NULL-safe, so a series whose date could not be parsed keeps its runs) and dropping the
    matching row; no series is ever sorted inside one task.
    """
    order = F.struct("run_ts", "elapsed", "_row")
    firsts = runs.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min(order).alias("_first"),
        F.max_by("files", F.struct("run_ts", "elapsed", "_row")).alias("last_output_files"),
    )
    later = _join_series(runs, firsts.select(*SERIES, "_first")).where(~order.eqNullSafe(F.col("_first")))
    return firsts, later.drop("_first")


def run_summary(ledger: DataFrame) -> DataFrame:
    """Per series: runs, cold first run, and count, lower median, min and max of the warm runs."""
    runs = timed_runs(ledger)
    firsts, later = _split_first(runs)
    warm = later.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("later_runs"),
        lower_median("elapsed").alias("later_median_sec"),
        F.min("elapsed").alias("later_min_sec"),
        F.max("elapsed").alias("later_max_sec"),
    )
    out = _join_series(firsts, warm, "left")
    return out.select(
        *SERIES,
        "runs",
        F.col("_first.elapsed").alias("first_run_sec"),
        F.coalesce(F.col("later_runs"), F.lit(0)).cast("long").alias("later_runs"),
        F.col("later_median_sec").cast("double").alias("later_median_sec"),
        "later_min_sec",
        "later_max_sec",
        "last_output_files",
    )


def warm_runs(ledger: DataFrame) -> DataFrame:
    """Every valid run but the first of its series."""
    return _split_first(timed_runs(ledger))[1]


def variant_comparison(ledger: DataFrame) -> DataFrame:
    """Per (experiment, variant) with warm runs: their count, lower median and ratio to the fastest variant."""
    per_variant = warm_runs(ledger).groupBy("experiment", "variant").agg(
        F.count(F.lit(1)).alias("warm_runs"), lower_median("elapsed").cast("double").alias("median_sec")
    )
    fastest = F.min("median_sec").over(Window.partitionBy("experiment"))
    return per_variant.select(
        "experiment", "variant", "warm_runs", "median_sec", ratio(F.col("median_sec"), fastest).alias("ratio_to_fastest")
    )


def row_issues(ledger: DataFrame) -> dict:
    """Per-row issue predicates other than repetition."""
    is_header = F.coalesce(F.col("experiment") == "experiment", F.lit(False))
    elapsed, files, ts = F.col("elapsed_sec"), F.col("output_files"), F.col("run_ts_utc")
    bad_number = (elapsed.isNotNull() & ~_is_decimal(elapsed)) | (files.isNotNull() & ~_is_decimal(files))
    bad_ts = ~(F.coalesce(F.regexp_like(ts, F.lit(ISO_INSTANT_PATTERN)), F.lit(False)) & _instant(ts).isNotNull())
    return {
        "header_row": is_header,
        "missing_elapsed": ~is_header & elapsed.isNull(),
        "bad_number": ~is_header & bad_number,
        "bad_timestamp": ~is_header & bad_ts,
    }


def ledger_validation(ledger: DataFrame) -> DataFrame:
    """Five rows, one per issue, counting the ledger rows that have it.

    Rows are grouped once on all columns with their copy count; every issue is a function of the
    row's values, so all five totals come from that grouped table.
    """
    issues = row_issues(ledger)
    grouped = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")
    totals = grouped.agg(
        F.sum(F.when(issues["header_row"], n).otherwise(0)).alias("header_row"),
        F.sum(F.when(~issues["header_row"], n - 1).otherwise(0)).alias("repeated_row"),
        F.sum(F.when(issues["missing_elapsed"], n).otherwise(0)).alias("missing_elapsed"),
        F.sum(F.when(issues["bad_number"], n).otherwise(0)).alias("bad_number"),
        F.sum(F.when(issues["bad_timestamp"], n).otherwise(0)).alias("bad_timestamp"),
    )
    stack = ", ".join(f"'{i}', coalesce(`{i}`, 0)" for i in LEDGER_ISSUES)
    return totals.selectExpr(f"stack({len(LEDGER_ISSUES)}, {stack}) AS (issue, rows)").select(
        "issue", F.col("rows").cast("long").alias("rows")
    )


def ledger_quarantine(ledger: DataFrame) -> DataFrame:
    """The ledger rows with any issue except repetition, each with the list of its issues."""
    issues = row_issues(ledger)
    tags = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in issues.items()]), lambda x: x.isNotNull())
    return ledger.withColumn("issues", tags).where(F.size("issues") > 0)
