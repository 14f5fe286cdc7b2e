"""A folder of small tables, made up for the tests, whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from folhaflow.sources import tables as T

HEAD = ["NOME", "CPF", "POSTO", "LOTE", "VALOR"]
JUNE = [
    HEAD,
    ["Ana", "1", "Sul", "L1", "10,00"],
    ["Bia", "2", "Norte", "L1", "20,00"],
    ["Ana", "1", "sul", "L1", "5,00"],
    [None, None, None, "Subtotal", "35,00"],
    [None, None, None, "Total/Geral", "35,00"],
    ["Período: 01/06/2026 a 30/06/2026"],
    ["Eva", "5", "Sul", "L1", "9,00"],
]
JULY = [HEAD, ["Ana", "1", "Sul", "L1", "30,00"], ["Caio", None, "Oeste", "L1", "abc"], ["Período: 07/2026"]]
ODD_MONTH = [HEAD, ["Dora", "4", "Norte", "L1", "1,00"], ["Período: 13/2024"]]
NO_HEADER = [["only", "notes"]]
FILES = [(11, "R1", "C1", JUNE, 1), (12, "R2", "C1", JULY, 31), (13, "R3", "C2", ODD_MONTH, 40), (14, "R4", "C2", NO_HEADER, 41)]
MAPPINGS = {
    1: [["Nome_EasyApp", "CONTRATO"], ["Sul", "ALFA"], ["Norte", "BETA"]],
    2: [["Nome_EasyApp", "CONTRATO"], ["Sul", "ALFA"], ["Norte", "alfa"], ["Leste", "GAMA"], ["Leste", "DELTA"]],
    3: [["nothing", "useful"]],
}
START = dt.datetime(2026, 6, 30, 12)
REQUESTS = [(101, "R1", 2, True), (102, "R2", 2, False), (103, "R4", 2, True), (104, "R9", 2, True), (105, "R1", 3, True)]


def sheet_rows(files: list[tuple] = FILES) -> list[tuple]:
    return [(file, report, company, f"{report}.xlsx", START + dt.timedelta(days=day), 0, "Plan1", i, cells)
            for file, report, company, rows, day in files for i, cells in enumerate(rows)]


def write_world(spark: SparkSession, folder: str, files: list[tuple] = FILES, uploads: list[tuple] = ()) -> str:
    """Write the four input tables to ``folder``."""
    maps = [(m, START - dt.timedelta(days=10 - m if m < 3 else 30), i, cells) for m, rows in MAPPINGS.items() for i, cells in enumerate(rows)]
    requests = [(i, r, m, START, START.date(), None, None, keep) for i, r, m, keep in REQUESTS]
    for name, rows in (("va_sheet_rows", sheet_rows(files)), ("post_mapping_rows", maps), ("export_requests", requests), ("va_workbooks", list(uploads))):
        spark.createDataFrame(rows, T.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder
