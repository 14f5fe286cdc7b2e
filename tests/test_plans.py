"""How often the plans of the main queries read the sheet rows, and what they join."""

from __future__ import annotations

import re

import pytest

from folhaflow import queries as Q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [Q.clean_records, Q.contract_monthly_totals, Q.employee_monthly_history])
def test_sheet_rows_are_read_twice_and_their_cells_once(spark, tiny, query):
    scans = [line for line in plan_of(query(spark, tiny)).splitlines() if "FileScan" in line and "va_sheet_rows" in line]
    assert len(scans) == 2
    assert sum("cells" in line for line in scans) == 1
