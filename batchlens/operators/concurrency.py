"""How many tasks of an application ran at once, and for how long none did."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from batchlens.sources.eventlog import distinct_events

#: Starts and ends of tasks are put in order in stretches of this many milliseconds.
STRETCH_MS = 600_000


def application_concurrency(lines: DataFrame, stretch_ms: int = STRETCH_MS) -> DataFrame:
    """Per complete application: its peak number of running tasks, its idle time and its longest idle stretch.

    A task runs from its launch up to, not including, its finish.  An application without tasks is idle
    for its whole duration.

    Starts and ends are first summed per millisecond, and these sums are run through in stretches, each
    with the number of tasks running when it begins.  So no task sees all of a long application.
    """
    field = F.col("e").getField
    events = distinct_events(
        lines,
        ["SparkListenerApplicationStart", "SparkListenerApplicationEnd", "SparkListenerTaskEnd"],
        {
            "app_name": field("App Name"),
            "at": field("Timestamp"),
            "launch": field("Task Info")["Launch Time"],
            "finish": field("Task Info")["Finish Time"],
        },
        ("App Name", "Timestamp", "Task Info"),
    )
    started, ended = (F.when(F.col("event") == f"SparkListenerApplication{kind}", F.col("at")) for kind in ("Start", "End"))
    apps = events.where("event <> 'SparkListenerTaskEnd'").groupBy("app_id")
    apps = apps.agg(F.min_by("app_name", started).alias("app_name"), F.min(started).alias("start"), F.max(ended).alias("end"))
    apps = apps.where("start IS NOT NULL AND end IS NOT NULL")

    changes = F.explode(F.array(F.struct(F.col("launch").alias("at"), F.lit(1).alias("more")), F.struct(F.col("finish").alias("at"), F.lit(-1).alias("more"))))
    changes = events.where("event = 'SparkListenerTaskEnd' AND finish > launch").select("app_id", changes.alias("change")).select("app_id", "change.*")
    begun = apps.select("app_id", F.col("start").alias("at"), F.lit(0).alias("more"))
    # Where as many tasks start as end nothing changes; only the application's own start stays without a change.
    changes = changes.groupBy("app_id", "at").agg(F.sum("more").alias("more")).where("more <> 0").unionByName(begun)
    changes = changes.groupBy("app_id", "at").agg(F.sum("more").alias("more")).withColumn("stretch", F.floor(F.col("at") / stretch_ms))

    in_order = W.partitionBy("app_id").orderBy("stretch")
    stretches = changes.groupBy("app_id", "stretch").agg(F.sum("more").alias("more"), F.min("at").alias("first"))
    stretches = stretches.select(
        "app_id",
        "stretch",
        (F.sum("more").over(in_order) - F.col("more")).alias("before"),
        F.lead("first").over(in_order).alias("after"),
    )
    within = W.partitionBy("app_id", "stretch").orderBy("at")
    changes = changes.join(stretches, ["app_id", "stretch"]).join(apps, "app_id")
    running = F.col("before") + F.sum("more").over(within)
    until = F.least(F.coalesce(F.lead("at").over(within), "after", "end"), "end")
    changes = changes.withColumn("running", running).withColumn("lasted", until - F.greatest("at", "start"))
    idle = F.when((F.col("running") == 0) & (F.col("lasted") > 0), F.col("lasted")).otherwise(0)
    return changes.groupBy("app_id", "app_name", (F.col("end") - F.col("start")).alias("duration_ms")).agg(
        F.max("running").alias("peak_tasks"), F.sum(idle).alias("idle_ms"), F.max(idle).alias("longest_idle_ms")
    )
