"""Every report equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from ledgerlens.plans import jobs, reference_sql

NAMES = reference_sql.names()


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def duck(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("invoice", "line_item", "csv_upload"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference(spark, duck, name):
    folder, con = duck
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(reference_sql.reference_sql(name)).fetchall()), key=repr)
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    assert got == expected
