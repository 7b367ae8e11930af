"""The range of a ratio of medians against its exact distribution."""

from __future__ import annotations

import math
import random

from batchlens.operators.resampling import variant_time_confidence
from batchlens.plans import tables

COLUMNS = "run_ts_utc string, experiment string, variant string, elapsed_sec string, output_files string, notes string"


def median_chances(times):
    """Each time with the chance that it is the lower median of as many runs drawn with replacement."""
    times, n = sorted(times), len(times)

    def reached(k):
        return sum(math.comb(n, i) * (k / n) ** i * (1 - k / n) ** (n - i) for i in range((n + 1) // 2, n + 1))

    return [(t, reached(k + 1) - reached(k)) for k, t in enumerate(times)]


def quantile(a, b, q):
    total = 0.0
    for ratio, chance in sorted((y / x, p * r) for x, p in median_chances(a) for y, r in median_chances(b)):
        total += chance
        if total >= q - 1e-12:
            return ratio
    return ratio


def warm_times(rows):
    """Times of all runs but the first of each variant; the tests keep a variant's runs on one day."""
    series = {}
    for when, experiment, variant, elapsed, *_ in sorted(rows):
        series.setdefault((experiment, variant), []).append(float(elapsed))
    return {key: [t for t in times[1:] if t > 0] for key, times in series.items()}


def test_range_lies_near_the_exact_quantiles(spark):
    rng = random.Random(2)
    rows = []
    for experiment in ("write", "join"):
        for variant, runs in (("a", 2), ("b", 5), ("c", 60), ("B", 9)):
            for second in range(runs):
                elapsed = f"{rng.choice([rng.uniform(1, 9), 3, 0]) if runs > 2 else 4:.3f}"
                rows.append((f"2025-03-01T10:00:{second:02d}+00:00", experiment, variant, elapsed, "1", None))
    found = variant_time_confidence(spark.createDataFrame(rows, COLUMNS)).collect()
    times = warm_times(rows)
    assert {(r.variant_a, r.variant_b) for r in found} == {("B", "a"), ("B", "b"), ("B", "c"), ("a", "b"), ("a", "c"), ("b", "c")}
    for r in found:
        a, b = times[r.experiment, r.variant_a], times[r.experiment, r.variant_b]
        assert (r.runs_a, r.runs_b) == (len(a), len(b))
        assert r.ratio == sorted(b)[(len(b) - 1) // 2] / sorted(a)[(len(a) - 1) // 2]
        assert quantile(a, b, 0.015) <= r.low <= quantile(a, b, 0.035)
        assert quantile(a, b, 0.965) <= r.high <= quantile(a, b, 0.985)


def test_one_run_each_leaves_no_doubt(spark):
    rows = [(f"2025-03-01T10:00:0{i}+00:00", "e", v, t, "1", None) for v, t in (("x", "2"), ("y", "3")) for i in range(2)]
    r = variant_time_confidence(spark.createDataFrame(rows, COLUMNS)).first()
    assert r.low == r.high == r.ratio == 1.5


def test_same_input_same_range(spark, sf01):
    ledger = tables.table(spark, sf01, "run_ledger")
    first, again = (sorted(map(str, variant_time_confidence(x).collect())) for x in (ledger, ledger.repartition(5)))
    assert first == again and first
