"""Controls around the loads: does what was loaded agree with the ledger, the catalog and the published tables?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import doc_type, norm_code
from comarca.operators.cost import RETURNS, SALES
from comarca.plans.sales_load import sales_staging
from comarca.plans.staging import is_resend, merge_duplicates, validate_resends
from comarca.session import new_run_folder
from comarca.sources.tables import read_table

MONEY = "decimal(18,2)"


# ---------------------------------------------------------- sales and ledger

def reconciled_units(staging: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units invoiced and units that left the warehouse, per month, warehouse and product.

    Both sides are stacked and summed, so a null code meets a null code.
    """
    nothing = F.lit(0.0)
    quantity = F.coalesce(F.col("quantity"), nothing)
    place = lambda day, warehouse: (
        F.trunc(day, "month").alias("month"), norm_code(F.col(warehouse).cast("string")).alias("warehouse_code"), norm_code("product_code").alias("product_code"))
    sold = staging.where(F.col("doc_type").isin("0", "1")).select(
        *place("sale_date", "warehouse_code"), F.when(F.col("doc_type") == "0", quantity).otherwise(-quantity).alias("invoiced"), nothing.alias("moved"))
    moved = ledger.where(F.col("move_class").isin(*SALES, *RETURNS)).select(
        *place("posted_at", "warehouse_id"), nothing.alias("invoiced"), (-quantity).alias("moved"))
    sums = sold.unionByName(moved).groupBy("month", "warehouse_code", "product_code").agg(
        F.sum("invoiced").alias("invoiced_units"), F.sum("moved").alias("moved_units"))
    return sums.withColumn("difference", F.col("invoiced_units") - F.col("moved_units"))


def sales_ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units invoiced against units that left the warehouse, to find sales without movements and the reverse."""
    staging = sales_staging(read_table(spark, base_dir, "invoice_lines"), ["warehouse_code"])
    return reconciled_units(staging, read_table(spark, base_dir, "stock_moves"))


# ------------------------------------------------------------ supplier names

NO_SUPPLIER = ["", "nan", "none", "null", "n/a", "#n/a"]


def supplier_name(c: Column | str) -> Column:
    """A name without white space at its ends; null for ``0`` and words that mean no value."""
    name = F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")
    return F.when(~F.lower(name).isin(*NO_SUPPLIER) & (name != "0"), name)


def checked_suppliers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every supplier name as stored, its clean form, its sales lines, and whether the catalog knows it."""
    sold = lines.groupBy(F.col("supplier").alias("raw_name")).agg(F.count("*").alias("sales_lines"))
    listed = products.select(F.explode(F.array("supplier", "supplier_2")).alias("raw_name")).distinct()
    names = sold.unionByName(listed.withColumn("sales_lines", F.lit(0).cast("long"))).where("raw_name is not null")
    names = names.groupBy("raw_name").agg(F.sum("sales_lines").alias("sales_lines")).withColumn("supplier", supplier_name("raw_name"))
    catalog = listed.select(supplier_name("raw_name").alias("supplier"), F.lit(True).alias("known")).where("supplier is not null").distinct()
    return names.join(catalog, "supplier", "left").select(
        "raw_name", "supplier", "sales_lines", F.coalesce("known", F.lit(False)).alias("in_catalog"))


def supplier_name_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplier names of catalog and sales, and which sales suppliers the catalog does not know."""
    return checked_suppliers(read_table(spark, base_dir, "invoice_lines"), read_table(spark, base_dir, "product_master"))


# -------------------------------------------------- evidence of a validation

MATCH = ["sale_date", "customer_code", "seller_code", "product_code", "invoice_no", "doc_type"]


def published_again(lines: DataFrame) -> DataFrame:
    """Re-exported invoice and return lines whose key is already published, with the table that holds it."""
    typed = lines.withColumn("doc_type", doc_type("doc_type")).where(F.col("doc_type").isin("0", "1"))
    found = typed.where(is_resend()).join(typed.where(~is_resend()).select(*MATCH), MATCH, "left_semi")
    destination = F.when(F.col("doc_type") == "0", "fact").otherwise("dev")
    return found.select("line_id", "source_file", *MATCH, "net_value", destination.alias("destination"))


def validation_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every re-exported sales line that is already published: the evidence behind the pre-sync validation."""
    return published_again(read_table(spark, base_dir, "invoice_lines"))


def audit_rows(lines: DataFrame, control_date: dt.date) -> DataFrame:
    """One row per re-exported file with the totals, the decision and a sentence on it."""
    checked = validate_resends(lines)
    day = F.coalesce("window_start", F.lit(control_date))
    message = F.when(F.col("proceed"), F.format_string("difference of %s within tolerance, %d lines already published", F.col("difference").cast("string"), "duplicates"))
    stopped = F.format_string("difference of %s needs a manual review", F.col("difference").cast("string"))
    return checked.select(
        "source_file", F.lit(control_date).alias("control_date"), F.month(day).alias("month"), F.year(day).alias("year"),
        "staging_rows", "staging_net", "fact_rows", "fact_net", "dev_rows", "dev_net",
        F.when(F.col("proceed"), "OK").otherwise("ERROR").alias("status"), F.coalesce(message, stopped).alias("message"),
        "duplicates", "action")


def validation_audit_log(spark: SparkSession, base_dir: str, control_date: dt.date | None = None, log_dir: str | None = None) -> DataFrame:
    """Validate every re-exported file and append its audit row to ``log_dir`` (by default a new folder).

    Returns the rows of this run; the log keeps those of earlier runs, told apart by ``run``.
    """
    log_dir = log_dir or new_run_folder(spark, "validation-log")
    rows = audit_rows(read_table(spark, base_dir, "invoice_lines"), control_date or dt.date.today())
    run = dt.datetime.now(dt.UTC).isoformat()
    rows.withColumn("run", F.lit(run)).write.mode("append").parquet(log_dir)
    return spark.read.schema(rows.withColumn("run", F.lit(run)).schema).parquet(log_dir).where(F.col("run") == run).drop("run")


# ------------------------------------------------------------ control totals

def control_totals(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.coalesce(F.sum("net_value"), F.lit(0)).cast(MONEY).alias("amount"), F.count("*").alias("lines"),
        F.count_distinct("sale_date").alias("days"), F.count_distinct("supplier").alias("suppliers"))


def merged_staging_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount, lines, sale days and suppliers of staging after the duplicate merge, to compare with the source system."""
    return control_totals(merge_duplicates(read_table(spark, base_dir, "invoice_lines"), extra=["supplier"]))


# ------------------------------------------------------- company of a report

def company_in_name(path: Column | str) -> Column:
    """Third part of a file's name, between underscores; ``default`` for a shorter name."""
    parts = F.split(F.substring_index(path, "/", -1), "_")
    return F.coalesce(F.get(parts, F.lit(2)), F.lit("default"))


def checked_report_files(reports: DataFrame) -> DataFrame:
    """Per portal file the company in its name, and whether all its rows belong to that company."""
    own = F.col("source_id").cast("string").eqNullSafe(company_in_name("source_file"))
    files = reports.groupBy("source_file").agg(F.count("*").alias("report_rows"), F.bool_and(own).alias("accepted"))
    return files.select("source_file", company_in_name("source_file").alias("name_id"), "report_rows", "accepted")


def accepted_reports(reports: DataFrame) -> DataFrame:
    """Report rows without those of rejected files."""
    accepted = checked_report_files(reports).where("accepted").select("source_file")
    return reports.join(accepted, "source_file", "left_semi").select(*reports.columns)


def report_file_company_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which supplier portal files belong to the company that they are loaded for, by the id in their name."""
    return checked_report_files(read_table(spark, base_dir, "product_reports"))
