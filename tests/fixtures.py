"""Small hand-built tables for edge-case tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from batchlens.sources.trips import TRIP_SCHEMA

NAN = float("nan")


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def trip_row(ts, zone, distance, fare, tip, total, dropoff_zone=None):
    """A delivery row with the columns the jobs read set, the others NULL (VendorID and payment_type 1)."""
    values = dict.fromkeys(TRIP_SCHEMA.fieldNames())
    values.update(
        VendorID=1,
        payment_type=1,
        tpep_pickup_datetime=_ts(ts),
        PULocationID=zone,
        DOLocationID=dropoff_zone,
        trip_distance=None if distance is None else float(distance),
        fare_amount=None if fare is None else float(fare),
        tip_amount=None if tip is None else float(tip),
        total_amount=None if total is None else float(total),
    )
    return tuple(values[n] for n in TRIP_SCHEMA.fieldNames())


# Cleaning boundaries: the first seven rows are kept, the last six each break one rule.
EDGE_TRIPS = [
    trip_row("2025-01-31 23:59:59", 1, 2, 10, 2, 12),
    trip_row("2025-01-31 08:00:00", 1, 4, 20, None, 20),
    trip_row("2025-01-31 09:00:00", 2, 3, -3, 0, 0),
    trip_row("2025-02-01 00:00:00", 3, 1, 5, None, 5),
    trip_row("2025-02-01 01:00:00", 98, 1, 6, 1, 7),
    trip_row("2025-02-01 02:00:00", 99, 3, 8, 3, 11),
    trip_row("2009-01-01 00:10:00", 3, 1, 4, 0, 4),
    trip_row(None, 1, 1, 1, 1, 2),
    trip_row("2025-01-31 10:00:00", None, 1, 1, 1, 2),
    trip_row("2025-01-31 10:00:00", 1, 0, 1, 1, 2),
    trip_row("2025-01-31 10:00:00", 1, None, 1, 1, 2),
    trip_row("2025-01-31 10:00:00", 1, 1, 1, 1, -0.01),
    trip_row("2025-01-31 10:00:00", 1, 1, 1, 1, None),
]

# Zones 1 and 2 share names (their groups merge); zone 4 has no trips.
EDGE_ZONES = [
    (1, "North", "Alpha", "Core"),
    (2, "North", "Alpha", "Core"),
    (3, "South", "Beta", "Outer"),
    (4, "South", "Gamma", "Outer"),
]
ZONE_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"

EXPECTED_DAILY = [
    (dt.date(2009, 1, 1), "South", "Beta", 1, 4.0, 4.0, 0.0, 1.0),
    (dt.date(2025, 1, 31), "North", "Alpha", 3, 32.0, 9.0, 1.0, 3.0),
    (dt.date(2025, 2, 1), "South", "Beta", 1, 5.0, 5.0, None, 1.0),
    (dt.date(2025, 2, 1), None, None, 2, 18.0, 7.0, 2.0, 2.0),
]


def trips_df(spark, rows=None):
    return spark.createDataFrame(EDGE_TRIPS if rows is None else rows, TRIP_SCHEMA)


def zones_df(spark, rows=None):
    return spark.createDataFrame(EDGE_ZONES if rows is None else rows, ZONE_SCHEMA)
