"""Every job with reference SQL returns the same columns and rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from batchlens.plans import eventlog, layout, ledger, profiles, trips
from batchlens.plans.sql import reference_sql
from tests.helpers import assert_matches_sql, duck

MODULES = (trips, profiles, layout, eventlog, ledger)
SQL = reference_sql()


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(name)(spark, data_dir), duck(data_dir), SQL[name], f"{name}@{folder}")
