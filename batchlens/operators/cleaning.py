"""Trip cleaning: the kept rows with their calendar labels, the rejected rows, and a per-rule audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.calendar import month_label, trip_date
from batchlens.functions.cleaning import RULE_ORDER, fails, first_failure, passes_all, rule_checks


def clean_trips(trips: DataFrame, pickup_ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Keep the trips that pass every cleaning rule and append ``trip_date`` and ``trip_month``.

    All input columns are kept unchanged and repeated rows stay repeated.  The rules are plain
    comparisons, so Catalyst pushes them to the scan.
    """
    return (
        trips.where(passes_all(rule_checks(pickup_ts=pickup_ts)))
        .withColumn("trip_date", trip_date(pickup_ts))
        .withColumn("trip_month", month_label("trip_date"))
    )


def trip_rejects(trips: DataFrame) -> DataFrame:
    """The trips that break at least one rule, each tagged with ``reject_reason``, the first rule broken."""
    reason = first_failure()
    return trips.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def rejects_by_rule(trips: DataFrame) -> DataFrame:
    """Per rule: rows failing it regardless of the others, and rows whose first failure it is.

    One pass over the table computes all eight counts as a single global aggregate; the result
    always has one row per rule.
    """
    checks = rule_checks()
    first = first_failure(checks)
    aggs = []
    for name in RULE_ORDER:
        aggs.append(F.count_if(fails(checks[name])).alias(f"{name}__failing"))
        aggs.append(F.count_if(F.coalesce(first == F.lit(name), F.lit(False))).alias(f"{name}__first"))
    totals = trips.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__failing`, `{n}__first`" for n in RULE_ORDER)
    return totals.selectExpr(f"stack({len(RULE_ORDER)}, {stack}) AS (rule, failing_rows, first_failure_rows)")
