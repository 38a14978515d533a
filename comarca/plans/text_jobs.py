"""Text and code hygiene jobs: name cleaning, spreadsheet-safe text, character
repair from the maintained replacement table, code normalisation across
sources, periods from file names, and the ERP line append load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import norm_code_strict
from comarca.functions.dates import period_from_name
from comarca.functions.text import apply_replacements, clean_name, collect_char_fixes, excel_safe
from comarca.operators.dedup import keep_first
from comarca.operators.ordering import number_within_groups
from comarca.plans.sales_load import file_order
from comarca.sources.tables import read_table


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_master").dropDuplicates(["sheet_row"])


def clean_customer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names as the ERP loaders write them: single-spaced, upper case, no quotes or accents."""
    return _customers(spark, base_dir).select("sheet_row", "customer_name", clean_name("customer_name").alias("name_clean"))


def excel_safe_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer addresses safe for spreadsheet export."""
    return _customers(spark, base_dir).select("sheet_row", excel_safe("address").alias("safe_address"))


def char_map_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer name and address with every damaged sequence replaced from the replacement table."""
    pairs = collect_char_fixes(read_table(spark, base_dir, "char_fixes"))
    return _customers(spark, base_dir).select(
        "sheet_row",
        apply_replacements("customer_name", pairs).alias("customer_name"),
        apply_replacements("address", pairs).alias("address"),
    )


ERP_CUSTOMER_WIDTHS = {"customer_name": 150, "address": 150, "neighborhood": 30, "phone": 30}
#: Joining date of customers that have none.
FIRST_JOINED = "2020-01-01"


def erp_customers(export: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Customer staging rows of an ERP export: repaired, cleaned and cut texts without nulls, the first row of each code."""
    filled = lambda c: F.when(c != "NAN", c).otherwise("")
    repaired = export.withColumns({c: apply_replacements(c, pairs) for c in ("customer_name", "address")})
    rows = repaired.select(
        "sheet_row",
        filled(F.trim(F.substring(clean_name("customer_code"), 1, 30))).alias("customer_code"),
        F.coalesce("joined_on", F.lit(FIRST_JOINED).cast("date")).alias("joined_on"),
        *[filled(clean_name(F.substring(c, 1, width))).alias(c) for c, width in ERP_CUSTOMER_WIDTHS.items()],
    )
    first = keep_first(rows.where(F.col("customer_code") != ""), ["customer_code"], ["sheet_row"])
    return first.select("customer_code", "customer_name", "joined_on", "address", "neighborhood", "phone")


def erp_customer_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer staging table as the ERP customer export fills it."""
    pairs = collect_char_fixes(read_table(spark, base_dir, "char_fixes"))
    return erp_customers(read_table(spark, base_dir, "customer_master"), pairs)


CODE_SOURCES = ["invoice_lines", "customer_master", "route_plan", "presale_orders"]


def code_map(tables: dict[str, DataFrame]) -> DataFrame:
    """raw customer code -> normalised code, with the sorted list of tables holding the raw value."""
    raw = None
    for name, df in tables.items():
        part = df.select(F.col("customer_code").alias("raw_code")).where(F.col("raw_code").isNotNull()).distinct() \
            .withColumn("source", F.lit(name))
        raw = part if raw is None else raw.unionByName(part)
    return raw.groupBy("raw_code").agg(
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources")
    ).select("raw_code", norm_code_strict("raw_code").alias("code"), "sources")


def normalize_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw customer code seen in the sources mapped to its normalised form."""
    return code_map({t: read_table(spark, base_dir, t) for t in CODE_SOURCES})


def file_periods(names: DataFrame) -> DataFrame:
    p = period_from_name(F.col("source_file"))
    return names.select("source_file", *[v.alias(k) for k, v in p.items()])


def period_from_filename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting month of every loaded file, from its name."""
    names = (
        read_table(spark, base_dir, "invoice_lines").select("source_file")
        .unionByName(read_table(spark, base_dir, "product_reports").select("source_file"))
        .where(F.col("source_file").isNotNull()).distinct()
    )
    return file_periods(names)


ERP_COLUMNS = ["invoice_no", "doc_type", "line_no", "product_code", "customer_code", "customer_name",
               "product_desc", "sale_date", "quantity", "net_value", "line_id", "source_file"]


def erp_lines(lines: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Cleaned, numbered lines of every file (before the append decision).

    Lines are numbered per (file, invoice, type) by product, quantity and
    line id with a range partitioning, so a large document is not sorted in
    a single task.
    """
    kept = lines.drop("line_no").where(F.col("invoice_no").isNotNull() & F.col("doc_type").isNotNull())
    order = ["product_code", "quantity", "line_id"]
    numbered = number_within_groups(kept, ["source_file", "invoice_no", "doc_type"], order, "line_no")
    return numbered.withColumns({
        "customer_name": clean_name(apply_replacements("customer_name", pairs)),
        "product_desc": clean_name(apply_replacements("product_desc", pairs)),
        "quantity": F.bround("quantity", 2),
        "net_value": F.bround("net_value", 2).cast("decimal(18,2)"),
    })


def append_lines(lines: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """The line table after appending every file in load order, skipping stored keys.

    A key (invoice_no, doc_type, line_no) is kept from the earliest file that
    carries it, which is what sequential appends with a skip produce.
    """
    numbered = erp_lines(lines, pairs).join(file_order(lines).select("source_file", "file_loaded_at"), "source_file")
    key = ["invoice_no", "doc_type", "line_no"]
    payload = F.struct(*[c for c in ERP_COLUMNS if c not in key])
    kept = numbered.groupBy(*key).agg(F.min_by(payload, F.struct("file_loaded_at", "source_file")).alias("r"))
    return kept.select(*key, "r.*").select(*ERP_COLUMNS)


def erp_export_append_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """ERP invoice exports appended to the line table in load order."""
    pairs = collect_char_fixes(read_table(spark, base_dir, "char_fixes"))
    return append_lines(read_table(spark, base_dir, "invoice_lines"), pairs)


def corrected_characters(lines: DataFrame, pairs: list[tuple[str, str]], columns=("customer_name", "product_desc")) -> DataFrame:
    """Per text column: cells changed by the replacement table (the load's correction count)."""
    aggs = [F.count_if(F.col(c) != apply_replacements(c, pairs)).alias(c) for c in columns]
    wide = lines.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("corrected")) for c in columns]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
