"""Publishing, upsert, window replacement, extraction runs and sheet exports."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from comarca.plans import extracts, reports


def fresh_dir():
    return tempfile.mkdtemp(prefix="comarca-publish-")


def test_extract_spec_run_query(spark, sf_small):
    out = extracts.extract_spec_run(spark, sf_small).collect()
    assert {r.table for r in out} == {"invoice_lines_fact", "invoice_lines_dev", "daily_sales"}
    assert all(r.status == "OK" for r in out)
    dry = extracts.extract_spec_run(spark, sf_small, dry_run=True).collect()
    assert all(r.status == "DRY_RUN" and r.version is None for r in dry)


def test_flat_file_round_trip(spark, sf_small):
    lines = reports.flat_file_export(spark, sf_small, profile=1)
    assert lines.where("is_header").count() == 1
    body = lines.where("NOT is_header").count()
    assert body == reports.sales_report_extract(spark, sf_small).count()
    p2 = reports.flat_file_export(spark, sf_small, profile=2)
    assert p2.where("is_header").count() == 0 and p2.count() == body


def test_accounting_rows_balance(spark, sf_small):
    from pyspark.sql import functions as F

    mov = reports.accounting_interface_export(spark, sf_small).where("sheet = 'movimientos'")
    per_doc = mov.groupBy("invoice_no", "doc_type", "customer_code").agg(
        F.sum(F.col("debit").cast("decimal(20,2)")).alias("d"), F.sum(F.col("credit").cast("decimal(20,2)")).alias("c"),
        F.count(F.lit(1)).alias("n"))
    assert per_doc.where("d <> c OR n <> 3").count() == 0
    assert per_doc.count() > 0


def test_extract_permissions_as_list_or_table(spark, sf_small):
    suppliers = [r.supplier for r in reports.sales_report_extract(spark, sf_small).select("supplier").distinct()
                 .where("supplier IS NOT NULL").orderBy("supplier").limit(2).collect()]
    by_list = reports.sales_report_extract(spark, sf_small, suppliers=suppliers, zones=[1, 2])
    table = spark.createDataFrame([(s,) for s in suppliers], "supplier string")
    zones = spark.createDataFrame([(1,), (2,)], "zone_code int")
    by_table = reports.sales_report_extract(spark, sf_small, suppliers=table, zones=zones)
    assert by_list.count() > 0
    assert by_list.exceptAll(by_table).count() == 0 and by_table.exceptAll(by_list).count() == 0
    assert by_list.where(~F.col("supplier").isin(*suppliers) | ~F.col("zone_code").isin(1, 2)).count() == 0
