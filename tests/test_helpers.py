"""Date, shaping, preview and stored-statement helpers on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.functions import dates
from comarca.plans import reports


def col_values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_layouts(spark):
    got = col_values(spark, ["2024-01-31", "2024/01/31", "31/01/2024", "2024-01-31 10:00:00", "0000-00-00", "x", None],
                     dates.parse_date_any)
    assert got == [dt.date(2024, 1, 31)] * 4 + [None, None, None]
    assert col_values(spark, ["5/2/2024", "05-02-2024"], dates.parse_date_dayfirst) == [dt.date(2024, 2, 5)] * 2


def test_time_span_and_hms(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 2, 9, 30, 5)),
                                (dt.datetime(2024, 1, 1, 8), None)], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(dates.time_span("a", "b")).collect()] == ["25:30:05", "-"]
    assert col_values(spark, [-65], dates.hms, "int") == ["-00:01:05"]


def test_report_windows_and_periods(spark):
    today = dt.date(2025, 3, 15)
    assert dates.report_window("day", today) == (dt.date(2025, 3, 14),) * 2
    assert dates.report_window("month_to_date", today) == (dt.date(2025, 3, 1), today)
    assert dates.report_window("previous_month", today) == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    with pytest.raises(ValueError):
        dates.report_window("week", today)
    got = spark.createDataFrame([(today,)], "d date").select(dates.recent_periods("d")).first()[0]
    assert got == ["202501", "202502", "202503"]


def test_preview_and_stored_statement(spark, sf_small):
    extract = reports.sales_report_extract(spark, sf_small)
    p = reports.preview(extract, ["line_id"], 10)
    assert p.count() == 10 and all(t == "string" for _, t in p.dtypes)
    stmt = ("SELECT trim(doc_type) AS t, count(*) AS n FROM invoice_lines "
            "WHERE sale_date BETWEEN :fi AND :ff GROUP BY 1")
    out = reports.run_stored_statement(spark, sf_small, stmt, ["invoice_lines"], fi=dt.date(2024, 1, 1), ff=dt.date(2024, 12, 31))
    total = sum(r.n for r in out.collect())
    assert total == spark.read.parquet(f"{sf_small}/invoice_lines.parquet").where(
        "sale_date BETWEEN '2024-01-01' AND '2024-12-31'").count()
    with pytest.raises(ValueError):
        reports.run_stored_statement(spark, sf_small, "DROP TABLE invoice_lines", ["invoice_lines"])
