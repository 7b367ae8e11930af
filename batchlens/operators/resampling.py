"""How sure a comparison of run times is: the range of a ratio of medians under resampling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.operators.ledger import warm_runs

#: Resampled medians drawn for each variant, and the quantiles of their ratio that make the range.
DRAWS = 100_000
RANGE = (0.025, 0.975)


def resampled_medians(values: list[float], ranks: list[int], n: int, rng: np.random.Generator) -> np.ndarray:
    """Lower medians of ``DRAWS`` samples of n runs, drawn with replacement from n runs.

    ``values`` are the runs' times in order, and ``ranks`` the number of runs up to each.  A sample is never
    drawn in full: its median is the run at a rank that follows a beta distribution, as the middle one of n
    uniform numbers does.  So only runs near the middle are needed, however many there are.
    """
    middle = (n + 1) // 2
    drawn = np.ceil(n * rng.beta(middle, n - middle + 1, DRAWS))
    return np.array(values)[np.minimum(np.searchsorted(ranks, drawn), len(values) - 1)]


def _ranges(*columns: pa.Array) -> pa.Array:
    found = []
    for runs_a, n_a, runs_b, n_b in zip(*(c.to_pylist() for c in columns)):
        rng = np.random.default_rng(0)
        a, b = (resampled_medians([r["elapsed"] for r in runs], [r["rank"] for r in runs], n, rng) for runs, n in ((runs_a, n_a), (runs_b, n_b)))
        found.append(dict(zip(("low", "high"), np.quantile(b / a, RANGE, method="inverted_cdf").tolist())))
    return pa.array(found, pa.struct([("low", pa.float64()), ("high", pa.float64())]))


def variant_time_confidence(ledger: DataFrame) -> DataFrame:
    """Per experiment and pair of variants: the ratio of their median warm run times, and its 95% range.

    The range is that of the ratio when as many runs as each variant has are drawn from them again, with
    replacement.  It is the same every time.  Runs that took no time are left out.

    Equal times are counted before they are put in order, so one task holds a variant's different times, not
    its runs; and only times within eight standard errors of the median go on to be drawn from.
    """
    key = ["experiment", "variant"]
    times = warm_runs(ledger).where("elapsed > 0").groupBy(*key, "elapsed").agg(F.count("*").alias("same"))
    own = W.partitionBy(*key)
    times = times.withColumn("runs", F.sum("same").over(own))
    times = times.withColumn("rank", F.sum("same").over(own.orderBy("elapsed").rowsBetween(W.unboundedPreceding, 0)))
    middle, reach = F.ceil(F.col("runs") / 2), 4 * F.sqrt("runs") + 1
    near = times.where((F.col("rank") >= middle - reach) & (F.col("rank") - F.col("same") < middle + reach))
    median = F.min(F.when(F.col("rank") >= middle, F.col("elapsed")))
    variants = near.groupBy(*key, "runs").agg(F.array_sort(F.collect_list(F.struct("rank", "elapsed"))).alias("times"), median.alias("median"))

    a, b = variants.alias("a"), variants.alias("b")
    pairs = a.join(b, (F.col("a.experiment") == F.col("b.experiment")) & (F.col("a.variant") < F.col("b.variant")))
    interval = F.arrow_udf(_ranges, "low double, high double")("a.times", "a.runs", "b.times", "b.runs")
    return pairs.select(
        "a.experiment",
        F.col("a.variant").alias("variant_a"),
        F.col("b.variant").alias("variant_b"),
        F.col("a.runs").alias("runs_a"),
        F.col("b.runs").alias("runs_b"),
        (F.col("b.median") / F.col("a.median")).alias("ratio"),
        interval.alias("range"),
    ).select("*", "range.low", "range.high").drop("range")
