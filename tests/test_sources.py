"""Readers: integer width drift across trip files, case-insensitive names, the zone CSV round trip."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from batchlens.sources.trips import TRIP_COLUMNS, read_trips
from tests.helpers import assert_same_rows, rows_of_spark


def test_files_with_narrower_integers_read_together(spark, sf01, tmp_path):
    raw = pq.read_table(f"{sf01}/trip_records.parquet")
    first, second = raw.slice(0, 1000), raw.slice(1000, 1000)
    narrow = {"passenger_count": pa.int32(), "RatecodeID": pa.int32(), "payment_type": pa.int32()}
    fields = [pa.field(f.name, narrow.get(f.name, f.type)) for f in second.schema]
    second = second.cast(pa.schema(fields))
    renamed = second.rename_columns([c.lower() if c == "VendorID" else c for c in second.column_names])
    folder = tmp_path / "trips"
    folder.mkdir()
    pq.write_table(first, folder / "yellow_tripdata_2025-01.parquet")
    pq.write_table(renamed, folder / "yellow_tripdata_2025-02.parquet")
    (folder / "notes.txt").write_text("not a delivery")
    df = read_trips(spark, str(folder / "yellow_tripdata_*.parquet"))
    assert tuple(df.columns) == TRIP_COLUMNS
    assert dict(df.dtypes)["passenger_count"] == "bigint"
    got = rows_of_spark(df)
    want = [tuple(r.values()) for r in raw.slice(0, 2000).to_pylist()]
    assert_same_rows(got, want, "width drift")
