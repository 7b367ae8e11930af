"""Sizes of the broadcasts in logged SQL plans, beside their estimates and limits."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.plan_text import JOIN_OPERATORS
from batchlens.sources.eventlog import mentions_any, parse_lines

THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
#: Spark's own limit where none is logged.
DEFAULT_LIMIT = 10_485_760

_SIZE = re.compile(r"Statistics\(sizeInBytes=([\d.]+(?:E[+-]?\d+)?) ([KMGTPE]i)?B")
_TREE = re.compile(r"^[\s:|+\-]*")


def _bytes(line: str) -> float | None:
    found = _SIZE.search(line)
    return float(found[1]) * 1024 ** " KMGTPE".index((found[2] or " ")[0]) if found else None


def _join_children(description: str) -> list[list[float | None]]:
    """For each join of the optimized logical plan, top down, the size estimates of its two children."""
    text = description.partition("== Optimized Logical Plan ==")[2].partition("\n==")[0]
    lines = [(len(_TREE.match(line)[0]), line) for line in text.split("\n") if line.strip()]
    joins = []
    for at, (depth, line) in enumerate(lines):
        if line[depth:].split(" ", 1)[0] == "Join":
            below = lines[at + 1 :]
            end = next((i for i, (inner, _) in enumerate(below) if inner <= depth), len(below))
            first = below[0][0] if end else 0
            joins.append([_bytes(child) for inner, child in below[:end] if inner == first])
    return joins


def _broadcasts(plan: dict, above: tuple[int, bool] | None, joins: Iterator[int]) -> Iterator[tuple[int | None, tuple[int, bool] | None]]:
    """Each broadcast's size metric with the nearest join above: its number and whether it builds on the left."""
    if plan["nodeName"] == "ReusedExchange":
        return
    if plan["nodeName"].split(" ")[0] in JOIN_OPERATORS:
        above = next(joins), "BuildLeft" in plan["simpleString"]
    if plan["nodeName"] == "BroadcastExchange":
        yield next((m["accumulatorId"] for m in plan["metrics"] if m["name"] == "data size"), None), above
    for child in plan["children"]:
        yield from _broadcasts(child, above, joins)


def plan_broadcasts(line: str) -> list[dict]:
    """The broadcasts of one logged plan event, with the estimated size of what each sends; none without a plan."""
    event = json.loads(line)
    if not event.get("sparkPlanInfo"):
        return []
    sizes = _join_children(event.get("physicalPlanDescription") or "")
    found = []
    for metric, above in _broadcasts(event["sparkPlanInfo"], None, iter(range(1 << 30))):
        children = sizes[above[0]] if above and above[0] < len(sizes) else []
        side = 0 if above and above[1] else 1
        found.append({"accumulator_id": metric, "estimated_bytes": children[side] if side < len(children) else None})
    return found


def _plan_broadcasts(lines: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("accumulator_id", pa.int64()), ("estimated_bytes", pa.float64())]))
    return pa.array([plan_broadcasts(line) for line in lines.to_pylist()], kind)


def broadcast_sizes(lines: DataFrame) -> DataFrame:
    """Per broadcast of each SQL execution's last plan: estimate, actual size, limit, and whether it went over.

    The plans are trees of any depth, so the last plan of an execution is read in Python; everything else
    is grouped and joined by Spark.  A broadcast that never finished has no actual size.
    """
    start, update = "SparkListenerSQLExecutionStart", "SparkListenerSQLAdaptiveExecutionUpdate"
    sizes, settings = "SparkListenerDriverAccumUpdates", "SparkListenerEnvironmentUpdate"
    names = (start, update, sizes, settings)
    fields = ("executionId", "modifiedConfigs", "accumUpdates", "Spark Properties")
    events = parse_lines(lines.where(mentions_any(names)), fields).where(F.col("event").isin(*names))
    order = F.struct("roll_index", "line_no", "log_path")
    read_plan = F.arrow_udf(_plan_broadcasts, "array<struct<accumulator_id: bigint, estimated_bytes: double>>")
    plans = events.where(F.col("event").isin(start, update)).groupBy("app_id", F.col("e.executionId").alias("execution_id")).agg(
        F.count_if(F.col("event") == start).alias("_starts"),
        F.max(F.when(F.col("event") == start, F.col("e.modifiedConfigs")[THRESHOLD])).alias("own_limit"),
        F.max_by("line", order).alias("plan"),
    )
    found = plans.where("_starts > 0").withColumn("found", F.explode(read_plan("plan")))
    actual = (
        events.where(F.col("event") == sizes)
        .select("app_id", F.col("e.executionId").alias("execution_id"), F.explode("e.accumUpdates").alias("pair"))
        .groupBy("app_id", "execution_id", F.col("pair")[0].alias("accumulator_id"))
        .agg(F.max(F.col("pair")[1]).alias("actual_bytes"))
    )
    app_limit = events.where(F.col("event") == settings).groupBy("app_id").agg(
        F.max_by(F.col("e.Spark Properties")[THRESHOLD], order).alias("app_limit")
    )
    limit = F.coalesce(F.col("own_limit").try_cast("long"), F.col("app_limit").try_cast("long"), F.lit(DEFAULT_LIMIT))
    return (
        found.select("app_id", "execution_id", "own_limit", "found.*")
        .join(actual, ["app_id", "execution_id", "accumulator_id"], "left")
        .join(app_limit, "app_id", "left")
        .withColumn("limit_bytes", limit.cast("long"))
        .select(
            *("app_id", "execution_id", "accumulator_id", "estimated_bytes", "actual_bytes", "limit_bytes"),
            (F.col("actual_bytes") > F.col("limit_bytes")).alias("over_limit"),
        )
    )
