"""The trip cleaning rules as column predicates.

A trip is kept when its pickup time and pickup zone are present, its distance is above 0 and its
total is at least 0.  A NULL fails its test.  Spark orders NaN above every number, so a NaN
distance or total passes.  Fares, tips and other amounts are not checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names in the order they are tested; a rejected row is tagged with the first one it breaks.
RULE_ORDER = ("null_pickup_time", "null_pickup_zone", "bad_distance", "bad_total")


def rule_checks(
    pickup_ts: str = "tpep_pickup_datetime",
    pickup_zone: str = "PULocationID",
    distance: str = "trip_distance",
    total: str = "total_amount",
) -> dict[str, Column]:
    """Map each rule name to its predicate.

    The predicates are the plain comparisons, so that a filter on them reaches the Parquet scan as
    pushed filters; a NULL input makes a comparison NULL, which a filter treats as failing.
    """
    return {
        "null_pickup_time": F.col(pickup_ts).isNotNull(),
        "null_pickup_zone": F.col(pickup_zone).isNotNull(),
        "bad_distance": F.col(distance) > 0,
        "bad_total": F.col(total) >= 0,
    }


def passes_all(checks: dict[str, Column] | None = None) -> Column:
    """Filter condition that keeps a row only when it passes every rule."""
    checks = checks or rule_checks()
    cond = None
    for name in RULE_ORDER:
        cond = checks[name] if cond is None else cond & checks[name]
    return cond


def fails(check: Column) -> Column:
    """Never-NULL boolean: true when the row fails ``check`` (a NULL comparison fails)."""
    return ~F.coalesce(check, F.lit(False))


def first_failure(checks: dict[str, Column] | None = None) -> Column:
    """Name of the first rule a row breaks, in ``RULE_ORDER``; NULL when it passes them all."""
    checks = checks or rule_checks()
    expr = None
    for name in RULE_ORDER:
        bad = fails(checks[name])
        expr = F.when(bad, F.lit(name)) if expr is None else expr.when(bad, F.lit(name))
    return expr
