"""Configured extractions run for a date window (the incremental extraction job).

Each :class:`~comarca.plans.publish.ExtractSpec` names a target table, the
rows of the window to delete and the statement that extracts fresh rows.
The sales configuration below keeps three tables current from the sales
lines: the invoice and return line tables (window replaced by its lines as
they stand after all re-exports) and the daily summary (an aggregate statement upserted
by key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import doc_type
from comarca.plans.publish import ExtractSpec, publish, run_extract_specs
from comarca.plans.staging import daily_aggregate, is_resend
from comarca.session import new_run_folder
from comarca.sources.tables import read_table

WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
LINE_COLUMNS = ["line_id", "source_file", "sale_date", "customer_code", "seller_code", "product_code",
                "invoice_no", "doc_type", "quantity", "net_value", "cost"]


SALES_KEY = ["customer_code", "seller_code", "product_code", "invoice_no", "doc_type"]


def current_lines(lines: DataFrame) -> DataFrame:
    """Sales lines as they stand: a re-export replaces the lines of the keys it carries, all others stay."""
    resent = lines.where(is_resend()).select(*LINE_COLUMNS)
    first = lines.where(~is_resend()).select(*LINE_COLUMNS)
    return first.join(resent.select(*SALES_KEY), SALES_KEY, "left_anti").select(*LINE_COLUMNS).unionByName(resent)


def sales_specs(lines: DataFrame) -> list[ExtractSpec]:
    fresh = current_lines(lines)

    def by_type(t: str):
        return lambda fi, ff: fresh.where(F.col("sale_date").between(F.lit(fi), F.lit(ff)) & (doc_type("doc_type") == t))

    def window(fi, ff):
        return F.col("sale_date").between(F.lit(fi), F.lit(ff))

    return [
        ExtractSpec("invoice_lines_fact", ("line_id",), window, by_type("0")),
        ExtractSpec("invoice_lines_dev", ("line_id",), window, by_type("1")),
        ExtractSpec("daily_sales", ("sale_date", "seller_code", "product_code"), window,
                    lambda fi, ff: daily_aggregate(fresh, fi, ff), mode="upsert"),
    ]


def seed_targets(lines: DataFrame, target_root: str) -> None:
    """Publish the first deliveries as the starting state of each target table."""
    first = lines.where(~is_resend()).select(*LINE_COLUMNS)
    publish(first.where(doc_type("doc_type") == "0"), f"{target_root}/invoice_lines_fact")
    publish(first.where(doc_type("doc_type") == "1"), f"{target_root}/invoice_lines_dev")
    publish(daily_aggregate(lines.where(~is_resend()), dt.date(1900, 1, 1), dt.date(2999, 12, 31)),
            f"{target_root}/daily_sales")


def extract_spec_run(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1],
                     dry_run: bool = False) -> DataFrame:
    """Run the sales extraction specs for a window and report per table.

    The run fills a new folder with the first deliveries and publishes into it.
    A dry run only computes and counts each extraction.
    """
    lines = read_table(spark, base_dir, "invoice_lines")
    target = None
    if not dry_run:
        target = new_run_folder(spark, "extracts")
        seed_targets(lines, target)
    return run_extract_specs(spark, sales_specs(lines), fi, ff, target)
