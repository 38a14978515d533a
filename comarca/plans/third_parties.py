"""The typed third-party sheet of the accounting import."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import doc_type, norm_code
from comarca.functions.text import CONTROL_CHARS, collapse_spaces
from comarca.plans.masters import customer_dimension
from comarca.plans.publish import export_sheets
from comarca.sources.tables import read_table

WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
#: The import takes the neighbourhood and the street from one cell, at fixed places.
ADDRESS_GAP = " " * 42


def decomposed(text: Column) -> Column:
    """Compatibility decomposition (NFKD) without control characters; Spark has no function for it."""

    @F.pandas_udf("string")
    def nfkd(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKD")

    return nfkd(F.regexp_replace(text, CONTROL_CHARS, ""))


def whole_number(text: Column) -> Column:
    """A number of 1 to 18 digits; null for anything else."""
    return F.when(F.trim(text).rlike(r"^[0-9]{1,18}\z"), F.trim(text)).cast("long")


def third_parties(lines: DataFrame, customers: DataFrame, fi: dt.date, ff: dt.date) -> DataFrame:
    """Every customer invoiced or credited in the window; one that ``customers`` lacks has nulls."""
    sold = lines.where(F.col("sale_date").between(F.lit(fi), F.lit(ff)) & doc_type("doc_type").isin("0", "1"))
    codes = sold.select(norm_code("customer_code").alias("customer_code")).where("customer_code is not null").distinct()
    dash = F.instr("tax_id", "-")
    part = lambda name: F.coalesce(F.col(name), F.lit(""))
    known = customers.select(
        "customer_code",
        whole_number(F.substring_index("tax_id", "-", 1)).alias("nit"),
        F.when(dash > 0, whole_number(F.col("tax_id").substr(dash + 1, F.length("tax_id")))).alias("check_digit"),
        collapse_spaces(decomposed(F.col("customer_name"))).alias("name"),
        decomposed(F.concat(part("neighborhood"), F.lit(ADDRESS_GAP), part("address"))).alias("address"),
        whole_number(F.col("phone")).alias("phone"),
    )
    return codes.join(known, "customer_code", "left")


def accounting_third_parties(
    spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1], out_dir: str | None = None,
) -> DataFrame:
    """Third parties of a window with numeric ids and the prescribed address layout; written to ``out_dir`` if given."""
    customers = customer_dimension(read_table(spark, base_dir, "customer_master"))
    sheet = third_parties(read_table(spark, base_dir, "invoice_lines"), customers, fi, ff)
    if out_dir:
        # Blanks at the ends of an address are part of its layout.
        export_sheets({"TERCEROS": sheet}, out_dir, options={
            "header": "true", "sep": ";", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return sheet
