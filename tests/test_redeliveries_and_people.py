"""Re-deliveries, people and missing posts in a small made-up world; every expected row was worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from folhaflow.operators import summaries as S
from tests.small_world import HEAD, START, write_world
from tests.workbook_fixtures import xlsx_workbook

ANA, BIA, CAIO, EVA, GIL = (f"0000000000{i}" for i in (1, 2, 3, 5, 6))
PERIOD = ["Período: 06/2026"]
FIRST = [HEAD, ["Ana", "1", "Sul", "L1", "10,00"], ["Bia", "2", "Norte", "L1", "20,00"], ["Caio", "3", "Sul", "L1", "7,00"], [None], ["Bia", "2", "Sul", "L1", "1,00"], PERIOD]
SECOND = [HEAD, ["Ana", "1", "Sul", "L1", "12,00"], ["Bia", "2", "Norte", "L1", "20,00"], [None], ["Ana", "1", "norte", "L1", "5,00"], ["Bia", "3", "Sul", "L1", "1,00"], PERIOD]
JULY = [
    HEAD,
    ["Eva", "5", None, "L1", "2,00"],  # no block names a post yet
    ["  ána ", "1", "Sul", "L1", "30,00"],
    ["Beatriz", "2", "Sul", "L1", "40,00"],
    ["Posto de Trabalho: Norte"],
    ["Eva", "5", None, "L1", "3,00"],
    ["Posto de Trabalho:  Leão "],
    ["Gil", "6", " ", "L1", "4,00"],
    ["Período: 07/2026"],
]
# The later delivery of report A has the lower file number.
FILES = [(22, "A", "C1", FIRST, 1), (21, "A", "C1", SECOND, 5), (23, "B", "C1", JULY, 31)]


def book(report: str, number: int, *sheets: tuple[str, list[list[str]]]) -> tuple:
    cells = [(title, [(i, j, "label", text) for i, row in enumerate(rows) for j, text in enumerate(row)]) for title, rows in sheets]
    return number, report, "C1", f"{report}.xlsx", START, 0, bytearray(xlsx_workbook(cells))


UPLOADS = [
    book("MAPA-1", 31, ("Notes", [["Nome_EasyApp", "CONTRATO"], ["Sul", "WRONG SHEET"]]),
         ("POSTOS", [["x", " contrato", "NOME_EASYAPP "], ["", "ALFA", "São  José"], ["", "BETA", "sao jose"], ["", "N/A", "Norte"], ["", "BETA", "Leste"]])),
    book("MAPA-2", 32, ("Plan1", [["Nome_EasyApp", "CONTRATO"], ["Sul", "NO SUCH SHEET"]])),
    book("MAPA-3", 33, ("POSTOS", [["Nome_EasyApp", "other"], ["Sul", "NO SUCH COLUMN"]])),
    book("C", 34, ("POSTOS", [["Nome_EasyApp", "CONTRATO"], ["Sul", "A REPORT"]])),
]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    return write_world(spark, str(tmp_path_factory.mktemp("world")), FILES, UPLOADS)


def test_top_contracts_break_ties_by_name_and_leave_out_the_unmapped(spark):
    rows = [("2026-06", name, Decimal(5)) for name in "lkjihgfedcba"] + [("2026-06", "SEM_CONTRATO", Decimal(99)), (None, "a", Decimal(99)), ("2026-06", "z", Decimal(6))]
    monthly = spark.createDataFrame(rows, "month string, contract string, total_amount decimal(38,6)")
    assert [(r["rank"], r.contract) for r in S.top_contracts_by_amount(monthly).orderBy("rank").collect()] == list(enumerate("zabcdefghi", 1))
