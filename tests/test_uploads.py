"""Uploaded workbooks: empty deliveries, mapping reviews and a folder that is exported as files arrive; all made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from folhaflow.sources import tables as T
from folhaflow.streaming import folder_exports as FE
from tests.workbook_fixtures import xlsx_workbook

START = dt.datetime(2026, 11, 30, 23, 30)
HEAD = ["NOME", "CPF", "POSTO", "VALOR"]
SHEET = [HEAD, ["Ana", "1", "Sul", "5,00"], ["Bia", "2", "Norte", "6,50"], ["Caio", "3", "sul", "1,00"]]


def book(rows, title="Plan1") -> bytes:
    return xlsx_workbook([(title, [(i, j, "label", text) for i, row in enumerate(rows) for j, text in enumerate(row)])])


def test_dropped_files_are_exported_once(spark, scratch, monkeypatch):
    def drop(file_id, report, content):
        folder = f"{scratch}/in/{report}/{file_id}/{int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)}"
        os.makedirs(folder)
        with open(f"{folder}/x.xlsx", "wb") as file:
            file.write(content)

    lookup = spark.createDataFrame([("SUL", "ALFA")], "post_key string, contract string")
    stream = lambda: FE.start_folder_exports(FE.dropped_workbooks(spark, f"{scratch}/in"), lookup, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    outcomes = lambda: sorted(tuple(r) for r in FE.landed_table(spark, f"{scratch}/out", "outcomes").collect())
    name = "RELATORIO VA POR CONTRATO 12-2026.zip"
    first = [(1, "ALFA", "R1", "EXPORTED", 2, 6, name), (1, "SEM_CONTRATO", "R1", "EXPORTED", 1, Decimal("6.5"), name),
             (2, None, "R1", "UNREADABLE", 0, 0, None), (3, None, "R2", "BAD_HEADER", 0, 0, None), (4, None, "R3", "NO_RECORDS", 0, 0, None)]
    drop(1, "R1", book(SHEET))
    drop(2, "R1", b"junk")
    drop(3, "R2", book([["notes"]]))
    drop(4, "R3", book([HEAD]))
    drop(5, "MAPA-1", book([["Nome_EasyApp", "CONTRATO"]], "POSTOS"))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(Exception):  # a stop before the batch is complete
        patch.setattr(FE, "file_outcomes", stop)
        stream()
    stream()
    assert outcomes() == first
    drop(6, "R1", book(SHEET[:2]))
    stream()
    stream()
    assert outcomes() == first + [(6, "ALFA", "R1", "EXPORTED", 1, 5, name)]
    assert len([d for d in os.listdir(f"{scratch}/out/decoded") if d.startswith("run=")]) == 2
    assert sorted(os.listdir(f"{scratch}/out/archive_files")) == ["1", "6"]
    assert FE.landed_table(spark, f"{scratch}/out", "sheet_rows").count() == 4 + 1 + 1 + 1 + 2


def test_many_small_files_go_in_one_batch(spark, scratch):
    for file_id in range(150):
        os.makedirs(f"{scratch}/in/R{file_id}/{file_id}/0")
        with open(f"{scratch}/in/R{file_id}/{file_id}/0/x.xlsx", "wb") as file:
            file.write(b"made-up junk")
    lookup = spark.createDataFrame([("SUL", "ALFA")], "post_key string, contract string")
    FE.start_folder_exports(FE.dropped_workbooks(spark, f"{scratch}/in"), lookup, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    assert FE.landed_table(spark, f"{scratch}/out", "outcomes").filter("outcome = 'UNREADABLE'").count() == 150
    assert len([d for d in os.listdir(f"{scratch}/out/files") if d.startswith("run=")]) == 1
