"""Report queries on a small made-up world; every expected row was worked out by hand."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folhaflow import queries as Q
from folhaflow.plans import render as RN
from folhaflow.plans import upsert as U
from folhaflow.plans.monthly import run_monthly_archives
from folhaflow.sources import tables as T
from folhaflow.sources import xlsx
from tests.small_world import write_world

ANA, BIA = "00000000001", "00000000002"


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    return write_world(spark, str(tmp_path_factory.mktemp("world")))


def plain(row) -> tuple:
    return tuple(round(float(v), 9) if isinstance(v, (int, float, Decimal)) else v for v in row)


def test_every_request_and_contract_has_an_outcome(spark, world):
    archive = "/RELATORIO VA POR CONTRATO 07-2026.zip"
    got = {(r.request_id, r.contract): (r.outcome, r.n_records, r.archive) for r in Q.export_run(spark, world, max_lines=3).collect()}
    assert got == {
        (101, "ALFA"): ("TOO_MANY_ROWS", 2, None), (101, "alfa"): ("EXPORTED", 1, "R1/101" + archive), (102, "ALFA"): ("EXPORTED", 1, "R2/102" + archive),
        (103, None): ("BAD_HEADER", 0, None), (104, None): ("UNKNOWN_REPORT", 0, None), (105, None): ("BAD_MAPPING", 0, None)}


def test_archives_hold_the_workbooks(spark, world):
    written = {r.request_id: r for r in Q.export_archives(spark, world).collect()}
    assert set(written) == {101, 102, 105}
    with open(written[101].path, "rb") as file, zipfile.ZipFile(io.BytesIO(file.read())) as archive:
        assert archive.namelist() == ["ALFA      07-2026.xlsx", "alfa (2)      07-2026.xlsx"]
        cells = [row for *_, row in xlsx.read_workbook(archive.read("ALFA      07-2026.xlsx"))]
    assert cells == [["NOME", "CPF", "VALOR"], ["Ana", ANA, "10"], ["Ana", ANA, "5"], [None, "TOTAL", "15"]]


def test_months_have_one_archive_each(spark, world, scratch):
    got = sorted(map(tuple, run_monthly_archives(spark, world, scratch, max_lines=3).collect()))
    assert got == [("R1", 1, "2026-06", "ALFA", 1, 2), ("R1", 2, "2026-06", "alfa", 1, 2), ("R1", 3, "2026-06", "ALFA", 2, 2),
                   ("R2", 1, "2026-07", "ALFA", 1, 2), ("R2", 2, "2026-07", "SEM_CONTRATO", 1, 2)]
    with zipfile.ZipFile(f"{scratch}/archives/RELATORIO VA POR CONTRATO 06-2026.zip") as archive:
        assert archive.namelist() == ["ALFA      06-2026.xlsx", "alfa (2)      06-2026.xlsx"]
        rows = [(sheet, cells) for sheet, _, _, cells in xlsx.read_workbook(archive.read("ALFA      06-2026.xlsx"))]
    head = ["NOME", "CPF", "VALOR"]
    assert rows == [(0, head), (0, ["Ana", ANA, "10"]), (1, head), (1, ["Ana", ANA, "5"]), (1, [None, "TOTAL", "15"])]
    with pytest.raises(ValueError):
        run_monthly_archives(spark, world, scratch, max_lines=2)


def test_archives_go_to_a_uri(tmp_path):
    with RN.new_file(f"file://{tmp_path}/new/a.zip") as stream:
        stream.write(b"x")
    assert (tmp_path / "new/a.zip").read_bytes() == b"x" and len(list((tmp_path / "new").iterdir())) == 1


def test_files_may_arrive_in_pieces(spark, world, scratch):
    rows = T.sheet_rows(spark, world)
    records = lambda target: sorted(map(tuple, U.target_records(spark, target).drop("file_id").collect()))
    want = sorted(map(tuple, Q.clean_records(spark, world).collect()))
    for batch in (rows.filter("row_idx % 2 = 1"), rows.filter("row_idx % 2 = 0"), rows.filter("row_idx = 1")):
        U.apply_batch(spark, batch, f"{scratch}/t")
    assert records(f"{scratch}/t") == want

    def stop(_):
        raise InterruptedError

    with pytest.raises(InterruptedError):  # a stop before the batch is complete
        U.apply_batch(spark, rows.filter("report_id = 'R1'").withColumn("file_id", F.lit(99).cast("long")), f"{scratch}/t", {"x": stop})
    assert records(f"{scratch}/t") == want
