"""Spark event logs: the explicit event schema, line parsing, and a reader for rolled, compressed log files.

A log table has one row per log line: ``log_path`` (``eventlog_v2_<app id>/events_<n>_<app id>[.zstd]``),
``line_no`` (1-based) and ``line`` (one JSON event).  Task events carry no application id, so it
is taken from the path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The fields of the listener events the jobs read; everything else in a line is ignored.
EVENT_SCHEMA = _struct(
    ("Event", _S),
    ("App Name", _S),
    ("App ID", _S),
    ("Timestamp", _L),
    ("Job ID", _I),
    ("Submission Time", _L),
    ("Completion Time", _L),
    ("Job Result", _struct(("Result", _S))),
    ("Stage IDs", T.ArrayType(_I)),
    ("Properties", T.MapType(_S, _S)),
    ("Spark Properties", T.MapType(_S, _S)),
    ("Executor ID", _S),
    ("Executor Info", _struct(("Host", _S), ("Total Cores", _I))),
    ("Stage ID", _I),
    ("Stage Attempt ID", _I),
    (
        "Stage Info",
        _struct(
            ("Stage ID", _I),
            ("Stage Attempt ID", _I),
            ("Number of Tasks", _I),
            ("Submission Time", _L),
            ("Completion Time", _L),
            ("Failure Reason", _S),
        ),
    ),
    (
        "Task Info",
        _struct(
            ("Task ID", _L),
            ("Index", _I),
            ("Attempt", _I),
            ("Launch Time", _L),
            ("Finish Time", _L),
            ("Executor ID", _S),
            ("Host", _S),
            ("Failed", _B),
        ),
    ),
    ("Task End Reason", _struct(("Reason", _S), ("Description", _S))),
    (
        "Task Metrics",
        _struct(
            ("Memory Bytes Spilled", _L),
            ("Disk Bytes Spilled", _L),
            ("Shuffle Read Metrics", _struct(("Local Bytes Read", _L), ("Remote Bytes Read", _L))),
            ("Shuffle Write Metrics", _struct(("Shuffle Bytes Written", _L))),
            ("Input Metrics", _struct(("Bytes Read", _L))),
        ),
    ),
    ("executionId", _L),
    ("description", _S),
    ("physicalPlanDescription", _S),
    ("time", _L),
    ("modifiedConfigs", T.MapType(_S, _S)),
    ("accumUpdates", T.ArrayType(T.ArrayType(_L))),
)

_LINE_END = "end of the log line"

LOG_LINE_SCHEMA = _struct(("log_path", _S), ("line_no", _L), ("line", _S))


def app_id(log_path: Column | str = "log_path") -> Column:
    """The text between ``eventlog_v2_`` and the next ``/`` of a log path."""
    c = F.col(log_path) if isinstance(log_path, str) else log_path
    return F.regexp_extract(c, r"eventlog_v2_([^/]*)", 1)


def roll_index(log_path: Column | str = "log_path") -> Column:
    """The roll number n of ``events_<n>_`` in a log path."""
    c = F.col(log_path) if isinstance(log_path, str) else log_path
    return F.regexp_extract(c, r"events_(\d+)_", 1).try_cast("int")


def mentions_any(names: Iterable[str]) -> Column:
    """Cheap pre-filter on the raw line: true when it contains one of the event names.

    Every line of event ``X`` contains the text ``X``, so this keeps all wanted events and drops
    most other lines before any JSON is parsed; the exact check on the parsed name follows.
    """
    cond = None
    for n in sorted(set(names)):
        c = F.col("line").contains(n)
        cond = c if cond is None else cond | c
    return cond


def event_schema(fields: Iterable[str] | None = None) -> T.StructType:
    """``EVENT_SCHEMA`` cut down to ``Event`` and the given top-level fields (all fields when None)."""
    if fields is None:
        return EVENT_SCHEMA
    keep = {"Event", *fields}
    unknown = keep - set(EVENT_SCHEMA.fieldNames())
    if unknown:
        raise ValueError(f"unknown event fields: {sorted(unknown)}")
    return T.StructType([f for f in EVENT_SCHEMA.fields if f.name in keep])


def parse_lines(lines: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Parse each log line with the explicit event schema, cut down to ``fields`` when given.

    Adds ``app_id``, ``roll_index``, ``e`` (the parsed event; all fields NULL for a line that is not
    valid JSON), ``event`` (the event name after its last ``.``, NULL when the line is not a JSON
    object with an ``Event`` field) and ``is_event``.  Parsing only the top-level fields a job reads
    keeps long values, such as plan texts, from being materialized for every line.
    """
    # Spark's parser ignores what follows a complete value.  So the line is put into an array before an end
    # mark: the mark comes second only if the line is one whole object and nothing else.
    marked = F.concat(F.lit("["), "line", F.lit(f',{{"Event":"{_LINE_END}"}}]'))
    parsed = F.from_json(marked, T.ArrayType(event_schema(fields)), {"mode": "PERMISSIVE"})
    whole = F.filter(F.array(parsed), lambda found: (F.size(found) == 2) & (F.get(found, F.lit(1))["Event"] == _LINE_END))
    e = F.get(F.get(whole, F.lit(0)), F.lit(0))
    return (
        lines.withColumn("e", e)
        .withColumn("event", F.substring_index(F.col("e.Event"), ".", -1))
        .withColumn("is_event", F.col("e.Event").isNotNull())
        .withColumn("app_id", app_id())
        .withColumn("roll_index", roll_index())
    )


def distinct_events(
    lines: DataFrame, names: Iterable[str], columns: dict[str, Column], fields: Iterable[str] | None = None
) -> DataFrame:
    """Events named in ``names``, one row per (log_path, line_no), with the given derived ``columns``.

    Lines are pre-filtered by text, parsed once, and reduced to the derived values; copies of a
    line are then merged by a hash aggregate grouped on (log_path, line_no) and those values, with
    the event kind carried as an integer code.  The exact event-name filter runs on the aggregate's
    output, so Catalyst cannot push it back below the parse and evaluate the parse twice, and the
    shuffle carries only the small derived values, never whole lines.  On a streaming input the
    copies are dropped by the streaming de-duplication operator instead, whose state keeps one
    entry per (log_path, line_no) seen, so a file delivered again after a restart counts once.
    """
    wanted = sorted(set(names))
    kinds = F.array(*[F.lit(n) for n in wanted])
    parsed = parse_lines(lines.where(mentions_any(wanted)), fields)
    code = F.array_position(kinds, F.col("event")).cast("int")
    projected = parsed.select("log_path", "line_no", code.alias("_kind"), *[c.alias(n) for n, c in columns.items()])
    if lines.isStreaming:
        merged = projected.dropDuplicates(["log_path", "line_no"])
    else:
        merged = projected.groupBy("log_path", "line_no", *columns.keys()).agg(F.max("_kind").alias("_kind"))
    return merged.where(F.col("_kind") > 0).select(
        "log_path",
        "line_no",
        app_id().alias("app_id"),
        roll_index().alias("roll_index"),
        F.element_at(kinds, F.col("_kind")).alias("event"),
        *columns.keys(),
    )


def read_log_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read event-log files (plain, or zstd-compressed rolled files) into the log-line table shape.

    Spark's text reader decompresses each file by its extension.  A file is read whole by one task, so that
    its lines keep their 1-based numbers; the writer's roll size bounds it.  ``log_path`` keeps the last
    two path segments, ``eventlog_v2_<app id>/events_<n>_<app id>``.
    """
    return file_lines(spark.read.option("recursiveFileLookup", True).text(list(paths), wholetext=True))


def file_lines(files: DataFrame) -> DataFrame:
    """Turn whole log files read as text, batch or streaming, into the log-line table."""
    path = F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1)
    lines = F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n"))
    numbered = files.where("value != ''").select(path.alias("log_path"), lines.alias("_place", "line"))
    return numbered.select("log_path", (F.col("_place") + 1).cast("long").alias("line_no"), "line")
