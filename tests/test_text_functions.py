"""Text, code and number expressions against plain-Python versions, on hand-made rows and real tables."""

import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from comarca.functions import codes, text
from comarca.plans import text_jobs


def py_strip_accents(s):
    return "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))


WS = re.compile(r"\s+")


def py_clean_name(s):
    if s is None:
        return None
    s = re.sub(r"[\r\n]", "", s).replace("'", "").replace('"', "")
    s = py_strip_accents(s)
    return WS.sub(" ", s).strip(" ").upper()


def py_excel_safe(s):
    s = "" if s is None else s
    s = re.sub(r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "", s)
    return WS.sub(" ", py_strip_accents(s)).strip(" ")


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# Made-up cell values for the test: accents, quotes, line breaks, control characters.
ODD_TEXT = ["Ñandú  \"x\"\n", "José", "N/A", None, "  ", "a  b", "ä́b", "x\x07y\tz", "┴RBOL", "Ångström ǅ"]


def test_clean_name_matches_python(spark):
    got = one_col(spark, ODD_TEXT, text.clean_name)
    assert got == [py_clean_name(v) for v in ODD_TEXT]


def test_excel_safe_matches_python(spark):
    got = one_col(spark, ODD_TEXT, text.excel_safe)
    assert got == [py_excel_safe(v) for v in ODD_TEXT]


def test_clean_names_on_table(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        for r in text_jobs.clean_customer_names(spark, d).collect():
            assert r.name_clean == py_clean_name(r.customer_name)
            if r.name_clean is not None:
                assert "  " not in r.name_clean and r.name_clean == r.name_clean.strip(" ")
                assert r.name_clean == py_clean_name(r.name_clean)


def test_excel_safe_on_table(spark, odd_dir, sf_small):
    for d in (sf_small, odd_dir):
        rows = text_jobs.excel_safe_text(spark, d).collect()
        addresses = {
            r.sheet_row: r.address
            for r in spark.read.parquet(f"{d}/customer_master.parquet").select("sheet_row", "address").collect()
        }
        for r in rows:
            assert r.safe_address == py_excel_safe(addresses[r.sheet_row])


CODES = ["123.0", "123", " ab ", "", None, "12.5", " 123 ", "nan", "N/A", "x.0.0"]


def test_norm_code(spark):
    assert one_col(spark, CODES, codes.norm_code) == ["123", "123", "AB", None, None, "12.5", "123", "NAN", "N/A", "X.0"]
    strict = one_col(spark, CODES, codes.norm_code_strict)
    assert strict[7] is None and strict[8] is None
    # Only one trailing ".0" goes per pass, so a code ending ".0.0" changes again on a second pass.
    single = [c for c in CODES if c is None or not c.strip().endswith(".0.0")]
    twice = one_col(spark, single, lambda c: codes.norm_code(codes.norm_code(c)))
    assert twice == one_col(spark, single, codes.norm_code)


# Made-up money cells in the portal's formats.
MONEY = ["1.234,56", "1,234.56", "1,234,567", "1234,5", "$ 1.200", "-", "", None, "abc", "1 200", " -45,5 ", "None", "nan"]


def test_split_code_name(spark):
    df = spark.createDataFrame([(v,) for v in ["P01-Pan tajado", "P02", "A1-Ana Ruiz 0315", "A2-Luis", "A-3-x", None]], "v string")
    code, rest = text.split_first_dash("v")
    name, contact = text.split_contact(rest)
    got = [tuple(r) for r in df.select(code, rest, name, contact).collect()]
    assert got == [
        ("P01", "Pan tajado", "Pan tajado", None),
        ("P02", "", "", None),
        ("A1", "Ana Ruiz 0315", "Ana Ruiz", "0315"),
        ("A2", "Luis", "Luis", None),
        ("A", "3-x", "3-x", None),
        ("", "", "", None),
    ]


@pytest.mark.parametrize("value,expected", [
    ("ventas_b00_2025_02.csv", (2025, 2)), ("sales-2025-02.csv", (2025, 2)),
    ("x202513", (None, None)), ("report-2024-11.html", (2024, 11)), ("nothing.csv", (None, None)),
])
def test_period_from_name(spark, value, expected):
    from comarca.functions.dates import period_from_name

    df = spark.createDataFrame([(value,)], "source_file string")
    p = period_from_name("source_file")
    r = df.select(p["year"], p["month"]).first()
    assert (r[0], r[1]) == expected


def test_replacements_apply_in_order_whatever_their_number(spark):
    """Pairs and texts are made up for the test."""
    pairs = text.order_replacements([(f"<{i}>", f"{i}") for i in range(20_000)] + [("77", "é\"\\"), ("a", "")])
    values = ["<77> <19999> <x>", "banana", "", None, "<<7>7>"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.v for r in rows.select("i", text.apply_replacements("v", pairs).alias("v")).orderBy("i").collect()]

    def replaced(value):
        for bad, good in pairs:
            value = value.replace(bad, good)
        return value

    assert got == [None if v is None else replaced(v) for v in values]
    assert [r.v for r in rows.select("i", text.apply_replacements("v", []).alias("v")).orderBy("i").collect()] == values
