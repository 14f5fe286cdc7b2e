"""Scalar cases of the column functions, and an exhaustive check of the key fold."""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folhaflow.functions.names import reference_month, safe_file_name, sheet_title, month_suffix
from folhaflow.functions.text import match_key
from folhaflow.functions.values import amount, brl, tax_id

KEY_CASES = [
    (None, ""),
    ("\t São   João ", "SAO JOAO"),
    ("a b", "A B"),
    ("São", "SAO"),
    ("1º andar", "1O ANDAR"),
    ("1° andar", "1 ANDAR"),
    ("A – B", "A B"),
    ("A - B", "A - B"),
    ("– A", " A"),
    ("Straße", "STRAE"),
    ("ﬁm ½", "FIM 12"),
    ("\x1cX\x1f", "X"),
    ("a\x1c\x1db", "A B"),
]

TAX_CASES = [
    (None, ""),
    ("n/d", ""),
    ("000.000.001-11", "00000000111"),
    ("222", "00000000222"),
    ("123456789012", "123456789012"),
    (" 490.117.255-71 ", "49011725571"),
]

AMOUNT_CASES = [
    (None, "0"),
    ("R$", "0"),
    ("R$ 1.234,50", "1234.5"),
    ("-R$ 5,00", "-5"),
    ("R$ 12,50", "12.5"),
    ("100.25", "100.25"),
    ("1.234", "1.234"),
    ("1,234.56", "1.23456"),
    ("(10,00)", "0"),
    ("1.234.567", "0"),
    ("r$ 5", "0"),
    ("1e3", "1000"),
    ("75\x85", "75"),
    ("\u3000R$\xa05,00 ", "5"),
    ("1d", "0"),
    ("inf", "0"),
    ("1_000", "0"),
    ("abc", "0"),
    ("1e400", "0"),
]

FILE_CASES = [
    ("A/\\:B", "A_B"),
    (" Ação \t Sul ", "Ação Sul"),
    ("  ", "SEM_NOME"),
    ("???", "_"),
]

BRL_CASES = [
    ("1234567.891", "R$ 1.234.567,89"),
    ("-1234.5", "R$ -1.234,50"),
    ("0.125", "R$ 0,12"),
    ("2.675", "R$ 2,67"),
    ("0", "R$ 0,00"),
]


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


def test_match_key_cases(spark):
    got = _apply(spark, match_key, [c for c, _ in KEY_CASES])
    assert got == [e for _, e in KEY_CASES]


def test_match_key_folds_every_code_point_like_nfkd(spark):
    # Every non-ASCII code point, in chunks, compared with Python's NFKD.
    chars = [chr(c) for c in range(0x80, 0x30000) if not 0xD800 <= c <= 0xDFFF]
    texts = ["x" + "".join(chars[i:i + 64]) + "y" for i in range(0, len(chars), 64)]

    def expected(s):
        s = unicodedata.normalize("NFKD", s.strip()).encode("ASCII", "ignore").decode("ASCII")
        return re.sub(r"\s+", " ", s).upper()

    got = _apply(spark, match_key, texts)
    assert got == [expected(t) for t in texts]


def test_tax_id_cases(spark):
    assert _apply(spark, tax_id, [c for c, _ in TAX_CASES]) == [e for _, e in TAX_CASES]


def test_amount_cases(spark):
    got = _apply(spark, amount, [c for c, _ in AMOUNT_CASES])
    assert got == [Decimal(e).quantize(Decimal("0.000001")) for _, e in AMOUNT_CASES]


def test_safe_file_name_cases(spark):
    assert _apply(spark, safe_file_name, [c for c, _ in FILE_CASES]) == [e for _, e in FILE_CASES]


def test_sheet_title_is_cut_and_has_no_brackets(spark):
    got = _apply(spark, lambda c: sheet_title(safe_file_name(c)), ["[A]" + "x" * 40])
    assert got == ["_A_" + "x" * 28]


def test_brl_cases(spark):
    got = _apply(spark, brl, [Decimal(c) for c, _ in BRL_CASES], "decimal(38,6)")
    assert got == [e for _, e in BRL_CASES]


@pytest.mark.parametrize(
    "run_date,month,year,expected",
    [
        ("2026-06-30", None, None, "07-2026"),
        ("2026-12-31", None, None, "01-2027"),
        ("2026-06-30", 3, None, "03-2026"),
        ("2026-06-30", None, 2030, "07-2030"),
        ("2026-06-30", 13, None, None),
        ("2026-06-30", 0, 2026, None),
        ("2026-06-30", 5, 2100, None),
    ],
)
def test_reference_month(spark, run_date, month, year, expected):
    df = spark.createDataFrame([(run_date, month, year)], "d string, m int, y int")
    rm = reference_month(F.to_date("d"), F.col("m"), F.col("y"))
    got = df.select(rm.alias("r")).select(month_suffix(F.col("r.month"), F.col("r.year"))).first()[0]
    assert got == expected
