"""Each job equals its reference SQL (DuckDB over the same landing).

Checked at sf0.01 and on the odd landing, whose tables hold nulls, repeated
lines and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import data_dir, normalised_rows
from tubelens import jobs
from tubelens.oracle import reference_sql
from tubelens.sources.landing import TABLES

NAMES = sorted(reference_sql.all_queries())


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("landing", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, landing):
    folder = os.path.join(data_dir(), landing)
    result = getattr(jobs, name)(spark, folder)
    expected, columns = duckdb_rows(folder, reference_sql.query(name))
    assert result.columns == columns
    got = normalised_rows(result.collect())
    want = normalised_rows(expected)
    assert len(got) == len(want)
    assert got == want
