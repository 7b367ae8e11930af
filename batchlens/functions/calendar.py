"""Calendar labels of a pickup time, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_date(ts: Column | str) -> Column:
    """Calendar date of a zone-less timestamp as written (no session zone shift)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def month_label(date: Column | str) -> Column:
    """Zero-padded ``yyyy-MM`` label of a date, built from its year and month numbers.

    Formatting with ``date_format`` would pass the value through the session time zone; composing
    the label from ``year`` and ``month`` keeps it equal to the month of the date itself.
    """
    d = F.col(date) if isinstance(date, str) else date
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def trip_month(ts: Column | str) -> Column:
    """``yyyy-MM`` label of the calendar date of a zone-less timestamp; NULL for a NULL time."""
    return month_label(trip_date(ts))


def in_months(ts: Column | str, months) -> Column:
    """True when a zone-less timestamp falls in one of the ``yyyy-MM`` months, as pushable range tests.

    Each month becomes ``start <= ts < next month start``, so the predicate reaches the Parquet scan as
    pushed filters and row groups outside the months are skipped by their statistics.  A NULL time
    matches no month.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(False)
    for m in sorted(set(months)):
        year, month = int(m[:4]), int(m[5:7])
        nxt = f"{year + (month == 12):04d}-{month % 12 + 1:02d}-01 00:00:00"
        start = F.lit(f"{year:04d}-{month:02d}-01 00:00:00").cast("timestamp_ntz")
        cond = cond | ((c >= start) & (c < F.lit(nxt).cast("timestamp_ntz")))
    return cond
