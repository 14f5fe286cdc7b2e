"""One small invented report and mapping, checked at every stage.

All names, tax IDs and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from folhaflow.context import ReportContext
from folhaflow.operators import summaries as S
from folhaflow.sources.tables import MAPPING_ROWS_SCHEMA, SHEET_ROWS_SCHEMA

REPORT = [
    ["Relatório de VA"],
    [],
    [" Nome ", "cpf", "Posto de Trabalho", "Lote", "Valor", "Obs"],
    ["Posto de Trabalho: Estação Sul"],
    ["Pessoa A", "000.000.001-11", "Estação Sul", "L1", "R$ 1.234,50"],
    [" Pessoa B ", "222", "ESTACAO  SUL", "L1", "100.25"],
    [None, None, None, "Subtotal:", "1334.75"],
    [None, None, None, None, None, "nota"],
    ["Posto de Trabalho: Portaria"],
    ["Pessoa C", None, "portaria", "L2", "abc"],
    [None, "333", "Galpão 9", "L2", "50,00"],
    ["Pessoa A", "000.000.001-11", None, "L2", "-10,00"],
    ["Pessoa D", "444", "Recepção", None, "20"],
    ["Bloco 2", None, None, "SUBTOTAL", "60"],
    [None, None, None, "Total/Geral:", "1394.75"],
    ["Período: 01/06/2026 a 30/06/2026"],
    ["Código/Mapa: 77:B"],
    ["Pessoa Z", "999", "Portaria", "L3", "999"],
    ["Periodo: 07/2026"],
    ["Data/Hora: 30/06/2026 10:15"],
]
MAPPING = [
    [" nome_easyapp ", "Contrato", "Extra"],
    ["Estação Sul", " ALFA "],
    ["estacao sul", "BETA"],
    ["Portaria", None],
    ["PORTARIA", "B/C"],
    ["Recepção", "N/A"],
    [None, "GAMA"],
    ["–", "GAMA"],
    ["Almoxarifado", "DELTA"],
]


@pytest.fixture(scope="module")
def ctx(spark):
    at = dt.datetime(2026, 6, 30, 12, 0)
    rows = [(1, "R1", "C1", "r.xlsx", at, 0, "Plan1", i, cells) for i, cells in enumerate(REPORT)]
    # A copy of every row landed twice, and an older delivery that must not count.
    rows += rows[:5]
    rows += [(0, "R1", "C1", "r.xlsx", at - dt.timedelta(days=3), 0, "Plan1", 0, ["old"])]
    sheet = spark.createDataFrame(rows, SHEET_ROWS_SCHEMA)
    maps = spark.createDataFrame(
        [(1, at, i, cells) for i, cells in enumerate(MAPPING)], MAPPING_ROWS_SCHEMA
    )
    return ReportContext(spark, None, 1, sheet_rows=sheet, mapping_rows=maps)


def test_layout(ctx):
    row = ctx.layout.collect()[0]
    assert (row.header_idx, row.name_pos, row.tax_id_pos, row.post_pos, row.batch_pos, row.amount_pos) == (2, 0, 1, 2, 3, 4)


def test_row_kinds(ctx):
    kinds = {r.row_idx: r.row_kind for r in ctx.classified.collect()}
    assert [kinds[i] for i in range(len(REPORT))] == (
        ["preamble"] * 2 + ["header", "separator", "record", "record", "subtotal", "blank", "separator"]
        + ["record"] * 4 + ["subtotal"] + ["footer"] * 6
    )


def test_records_and_contracts(ctx):
    got = [(r.row_idx, r.name, r.tax_id, r.post, r.amount, r.contract)
           for r in ctx.assigned.orderBy("row_idx").collect()]
    d = Decimal
    assert got == [
        (4, "Pessoa A", "00000000111", "Estação Sul", d("1234.500000"), "ALFA"),
        (5, "Pessoa B", "00000000222", "ESTACAO  SUL", d("100.250000"), "ALFA"),
        (9, "Pessoa C", "", "portaria", d("0E-6"), "B/C"),
        (10, "", "00000000333", "Galpão 9", d("50.000000"), "SEM_CONTRATO"),
        (11, "Pessoa A", "00000000111", "", d("-10.000000"), "SEM_CONTRATO"),
        (12, "Pessoa D", "00000000444", "Recepção", d("20.000000"), "SEM_CONTRATO"),
    ]


def test_meta(ctx):
    m = ctx.meta.collect()[0]
    assert (m.period, m.map_code) == ("07/2026", "77:B")


def test_summary_and_kpis(ctx):
    summary = [(r.contract, r.n_records, r.total_amount, r.total_brl, r.position)
               for r in S.contract_summary(ctx.assigned).orderBy("position").collect()]
    assert summary == [
        ("ALFA", 2, Decimal("1334.75"), "R$ 1.334,75", 1),
        ("B/C", 1, Decimal("0"), "R$ 0,00", 2),
        ("SEM_CONTRATO", 3, Decimal("60"), "R$ 60,00", 3),
    ]
    n_keys = ctx.lookup.agg({"*": "count"}).withColumnRenamed("count(1)", "n_mapping_keys")
    k = S.report_kpis(ctx.assigned, n_keys).collect()[0]
    assert (k.n_records, k.total_amount, k.n_contracts, k.n_unmapped, k.n_unmapped_posts, k.n_mapping_keys) == (
        6, Decimal("1394.75"), 2, 3, 3, 3)
    posts = [r.post for r in S.unmapped_posts(ctx.unmapped).orderBy("position").collect()]
    assert posts == ["", "Galpão 9", "Recepção"]
