"""Job runners: compute a plan, publish its tables and return what an operator reads after the run.

Every runner takes the raw-table folder and a target folder (shared storage),
publishes through :mod:`comarca.plans.publish` (a new committed version per
run, so a failed run leaves the previous version and a rerun gives the same
rows) and returns small report DataFrames or dicts. Nothing is collected
except counts and the few example values the reports show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.operators.shape import match_headers
from comarca.plans import masters, product_reports, sales_load, staging, text_jobs
from comarca.plans.publish import publish, read_published
from comarca.sources.tables import SCHEMAS, read_table


def _dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# ---------------------------------------------------------------- sales load

def run_sales_file_load(spark: SparkSession, base_dir: str, target_root: str) -> dict:
    """Publish the staging table and the per-file classification summary."""
    lines = read_table(spark, base_dir, "invoice_lines")
    v = publish(sales_load.sales_staging(lines).select(*sales_load.OUTPUT), _dir(target_root, "staging"))
    publish(sales_load.load_summary(lines), _dir(target_root, "staging_load_summary"))
    summary = read_published(spark, _dir(target_root, "staging_load_summary"))
    totals = summary.agg(*[F.sum(c).alias(c) for c in ("rows_read", "dropped", "new", "updated", "preserved", "identical")]).first()
    return {"version": v, **totals.asDict()}


# ------------------------------------------------------------------- routing

def run_routing(spark: SparkSession, base_dir: str, target_root: str, purge_up_to: int | None = None) -> dict:
    """Route staging lines into yearly invoice/return tables, check the union view, purge routed years.

    The routed table is partitioned by (year, destination); the union view is
    the table read whole, and its count must equal the sum of the partition
    counts. Staging keeps lines of years after ``purge_up_to`` (default: the
    current year) and lines without a sale date, whatever their type; the
    unrouted lines are published as a side output.
    """
    lines = read_table(spark, base_dir, "invoice_lines")
    routed, unrouted = staging.route_lines(lines)
    v = publish(routed, _dir(target_root, "sales_routed"), partition_by=["year", "destination"])
    view = read_published(spark, _dir(target_root, "sales_routed"))
    parts = view.groupBy("year", "destination").count()
    view_rows = view.count()
    parts_rows = parts.agg(F.sum("count")).first()[0] or 0
    publish(unrouted.drop("destination"), _dir(target_root, "sales_unrouted"))
    cut = purge_up_to if purge_up_to is not None else dt.date.today().year
    remaining = lines.where(F.col("sale_date").isNull() | (F.year("sale_date") > cut))
    publish(remaining, _dir(target_root, "staging_lines"))
    return {"version": v, "view_rows": view_rows, "parts_rows": parts_rows, "consistent": view_rows == parts_rows,
            "unrouted": unrouted.count(), "staging_left": remaining.count()}


# ------------------------------------------------------------------- masters

CUSTOMER_TARGET = {f.name: f.dataType for f in SCHEMAS["customer_master"].fields}


def run_customer_master_load(spark: SparkSession, sheet: DataFrame, target_root: str) -> dict:
    """Match the sheet's headers, load the customer dimension, report keys and truncation, replace atomically."""
    raw = match_headers(sheet, CUSTOMER_TARGET)
    report = masters.customer_load_report(raw)
    v = publish(masters.customer_dimension(raw), _dir(target_root, "dim_customers"))
    keys = report["keys"].first().asDict()
    truncated = {r.column_name: r.over_width for r in report["truncated"].collect()}
    return {"version": v, **keys, "truncated": truncated}


def run_erp_customer_load(spark: SparkSession, base_dir: str, target_root: str) -> int:
    """Replace the customer staging table with the ERP export; returns its version."""
    return publish(text_jobs.erp_customer_load(spark, base_dir), _dir(target_root, "staging_customers"))


def run_quota_load(spark: SparkSession, base_dir: str, target_root: str) -> dict:
    """Replace the quota table; report discarded sellers and warn on an empty structure."""
    quota_sheet = read_table(spark, base_dir, "quota_sheet")
    sellers = read_table(spark, base_dir, "seller_master")
    warnings = []
    if sellers.isEmpty():
        warnings.append("commercial structure is empty: no quota row is kept")
    v = publish(masters.quota_table(quota_sheet, sellers), _dir(target_root, "fact_quotas"))
    discarded = [r.seller_code for r in masters.discarded_quota_sellers(quota_sheet, sellers).collect()]
    return {"version": v, "discarded": discarded, "warnings": warnings}


# ------------------------------------------------------------ product reports

def run_product_report_migration(spark: SparkSession, base_dir: str, target_root: str, dry_run: bool = True) -> dict:
    """Move the product-report fact to its four-part unique key.

    Backs up every older duplicate, keeps the highest id per key, verifies
    that no duplicate key remains and profiles the result. A dry run computes
    the same figures and writes nothing.
    """
    parsed = product_reports.fact_rows(read_table(spark, base_dir, "product_reports"))
    backup = product_reports.migration_backup(parsed)
    fact = product_reports.migrated_fact(parsed)
    remaining_dups = fact.groupBy(*product_reports.MIGRATION_KEY).count().where("count > 1").count()
    result = {"backup_rows": backup.count(), "kept_rows": fact.count(), "duplicates_left": remaining_dups,
              "dry_run": dry_run}
    if not dry_run:
        if remaining_dups:
            raise RuntimeError(f"{remaining_dups} keys still repeated; nothing published")
        publish(backup, _dir(target_root, "product_reports_backup"))
        result["version"] = publish(fact, _dir(target_root, "fact_product_reports"))
    result["profile"] = {r.metric: r.value for r in product_reports.integrity(fact).collect()}
    return result


# ---------------------------------------------------------------- validation

def run_sales_load_validation(spark: SparkSession, base_dir: str, target_root: str) -> DataFrame:
    """Validate every re-export and append one audit row per validation to the log table."""
    decisions = staging.validate_resends(read_table(spark, base_dir, "invoice_lines"))
    audit = decisions.select(
        F.current_timestamp().cast("timestamp_ntz").alias("validated_at"),
        "source_file", "window_start", "window_end",
        F.month("window_start").alias("month"), F.year("window_start").alias("year"),
        "staging_rows", "staging_net", "fact_rows", "fact_net", "dev_rows", "dev_net",
        "difference", "duplicates", "action", "proceed",
    )
    audit.write.mode("append").parquet(_dir(target_root, "validation_log"))
    return spark.read.parquet(_dir(target_root, "validation_log"))


def run_duplicate_merge(spark: SparkSession, base_dir: str, target_root: str, max_share: float = 1.0) -> DataFrame:
    """Merge small-share duplicates per file, log every decision, and publish the kept lines."""
    lines = read_table(spark, base_dir, "invoice_lines")
    decisions = staging.duplicate_merge_decisions(lines, max_share)
    publish(decisions.withColumn("paused", ~F.col("merge")), _dir(target_root, "duplicate_merge_log"))
    publish(staging.merge_duplicates(lines, max_share), _dir(target_root, "staging_lines"))
    return read_published(spark, _dir(target_root, "duplicate_merge_log"))
