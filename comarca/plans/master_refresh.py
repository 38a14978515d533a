"""Refreshing all master tables in one run, each on its own.

A table is replaced as a whole once its new version is written completely. A
sheet that is missing, empty or broken leaves its stored table as it is and
does not keep the others from being refreshed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import norm_code
from comarca.operators.dedup import stored_order
from comarca.plans import masters
from comarca.plans.publish import publish, read_published
from comarca.session import new_run_folder
from comarca.sources.tables import read_table

LOADED, WARNED, FAILED = "exitoso", "advertencia", "error"
REPORT = "table_name string, rows_read long, rows_written long, status string, message string"


def sheet_of(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A master sheet; one without rows is an error."""
    sheet = read_table(spark, base_dir, name)
    if sheet.isEmpty():
        raise ValueError(f"the sheet {name} is empty")
    return sheet


def builders(spark: SparkSession, base_dir: str) -> dict[str, tuple[str, list[str], Callable[[DataFrame], DataFrame]]]:
    """For each master table its sheet, its code columns and how it is built from the sheet."""
    quotas = lambda sheet: masters.quota_table(sheet, sheet_of(spark, base_dir, "seller_master"))
    return {
        "customers": ("customer_master", ["customer_code"], masters.customer_dimension),
        "products": ("product_master", ["product_code"], masters.product_dimension),
        "sellers": ("seller_master", ["seller_code"], lambda sheet: masters.seller_dimension(stored_order(sheet))),
        "routes": ("route_plan", ["seller_code", "customer_code"], lambda sheet: masters.route_dimension(sheet).select(*masters.ROUTE_COLUMNS)),
        "quotas": ("quota_sheet", ["seller_code"], quotas),
    }


def refresh_masters(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Rebuild every master table below ``root`` and report on each: rows read and written, status and message.

    A table is loaded with a warning if sheet rows without a code were left out.
    """
    report = []
    for table, (sheet_name, codes, build) in builders(spark, base_dir).items():
        read = 0
        try:
            sheet = sheet_of(spark, base_dir, sheet_name)
            no_code = F.count_if(F.greatest(*[norm_code(c).isNull() for c in codes], F.lit(False)))
            read, without = sheet.agg(F.count("*"), no_code).first()
            publish(build(sheet), f"{root}/{table}")
            written = read_published(spark, f"{root}/{table}").count()
            message = f"{without} rows without a code were left out" if without else None
            report.append((table, read, written, WARNED if without else LOADED, message))
        except Exception as problem:  # reported for this table; the others still run
            report.append((table, read, 0, FAILED, f"{type(problem).__name__}: {problem}"))
    return spark.createDataFrame(report, REPORT)


def master_data_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh all master tables below ``root`` (by default a new folder); rows read, rows written and status of each."""
    return refresh_masters(spark, base_dir, root or new_run_folder(spark, "masters")).drop("message")
