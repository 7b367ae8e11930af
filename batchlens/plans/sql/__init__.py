"""DuckDB reference SQL for the jobs, one ``<job name>.sql`` file per job.

Each file states in plain SQL what its job returns, over views named after the data folder's tables
(``trip_records``, ``zone_lookup``, ``spark_event_log``, ``storage_files``, ``run_ledger``).  The
test suite runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map job name to its reference SQL text."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
