"""Queries whose result SQL states exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from folhaflow import queries as Q
from folhaflow.plans.requests import ARCHIVE_NAMES_SQL, REFERENCE_MONTH_SQL, REQUEST_VALIDATION_SQL
from folhaflow.sources.deliveries import CURRENT_DELIVERIES_SQL, LANDED_DUPLICATES_SQL
from folhaflow.sources.tables import SCHEMAS, table_path

CASES = {
    "current_deliveries": (Q.current_deliveries, CURRENT_DELIVERIES_SQL),
    "landed_duplicates": (Q.landed_duplicates, LANDED_DUPLICATES_SQL),
    "reference_month": (Q.reference_month, REFERENCE_MONTH_SQL),
    "request_validation": (Q.request_validation, REQUEST_VALIDATION_SQL),
    "archive_names": (Q.archive_names, ARCHIVE_NAMES_SQL),
}


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    fn, sql = CASES[name]
    cols, want = _duck(d, sql)
    df = fn(spark, d)
    assert df.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
