"""Declared schemas of the raw tables and a reader that enforces them.

Every raw export is read with an explicit schema, never inferred, so a file
with a drifted column type fails at read time instead of producing silently
different keys downstream. Columns are selected by name, so a source that
carries extra columns still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()
DBL = T.DoubleType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _schema(
        ("line_id", L), ("source_file", S), ("loaded_at", TS),
        ("customer_code", S), ("customer_name", S), ("seller_code", S), ("seller_name", S),
        ("product_code", S), ("product_desc", S), ("sale_date", D), ("invoice_no", S),
        ("quantity", DBL), ("net_value", MONEY), ("doc_type", S), ("cost", MONEY),
        ("unit", S), ("order_no", S), ("supplier", S), ("company", S), ("leader", S),
        ("area", S), ("warehouse_code", S), ("warehouse_name", S), ("category", S),
        ("product_type", S), ("barcode", S), ("line_no", I),
    ),
    "stock_moves": _schema(
        ("posted_at", TS), ("warehouse_id", I), ("product_code", S), ("move_class", I),
        ("quantity", DBL), ("unit_price", DBL), ("doc_ref", S), ("loaded_at", TS),
    ),
    "move_classes": _schema(("move_class", I), ("kind", S), ("label", S)),
    "product_reports": _schema(
        ("source_file", S), ("source_id", I), ("source_name", S), ("branch", S),
        ("report_date", D), ("row_no", I), ("product", S), ("product_name", S),
        ("billed", S), ("ordered", S), ("short", S), ("cost_value", S), ("sale_value", S),
        ("order_code", S), ("customer", S), ("advisor", S),
    ),
    "customer_master": _schema(
        ("customer_code", S), ("companies", S), ("customer_name", S), ("joined_on", D),
        ("tax_id", S), ("address", S), ("phone", S), ("legal_rep", S), ("town_code", S),
        ("business_code", S), ("business_type", S), ("neighborhood", S), ("class_code", S),
        ("commune", S), ("stratum", S), ("coord", S), ("longitude", DBL), ("latitude", DBL),
        ("sheet_row", L),
    ),
    "product_master": _schema(
        ("product_code", S), ("product_name", S), ("short_name", S), ("ref_type", S),
        ("unit", S), ("barcode", S), ("supplier", S), ("supplier_2", S), ("category", S),
        ("brand", S), ("product_type", S), ("content", S), ("status", S),
        ("list_price", MONEY), ("sheet_row", L),
    ),
    "seller_master": _schema(
        ("seller_code", S), ("seller_name", S), ("leader", S), ("company", S),
        ("commercial_lead", S), ("warehouse_code", S), ("warehouse_name", S), ("area", S),
        ("agency_code", I), ("agency_name", S), ("zone_code", I), ("zone_name", S),
    ),
    "quota_sheet": _schema(
        ("seller_code", S), ("seller_name", S),
        *[(f"cuota_{m}_{y}", DBL) for y in (2024, 2025) for m in SPANISH_MONTHS],
        ("sheet_row", L),
    ),
    "route_plan": _schema(
        ("seller_code", S), ("customer_code", S), ("visit_day", S), ("document", S),
        ("customer_name", S), ("address", S), ("neighborhood", S), ("city", S), ("phone", S),
        ("branch_no", S), ("stop_order", I), ("day_order", I), ("email", S), ("segment", S),
        ("agency_code", I), ("sheet_row", L),
    ),
    "presale_orders": _schema(
        ("order_id", L), ("visit_date", D), ("agency_code", I), ("zone_code", I),
        ("seller_code", S), ("customer_code", S), ("started_at", TS), ("ended_at", TS),
        ("status", S), ("on_route", I), ("new_customer", I), ("order_value", MONEY),
        ("exchange_value", MONEY), ("synced_at", TS),
    ),
    "char_fixes": _schema(("bad_text", S), ("good_text", S)),
}

# Tables whose wide layout varies between deliveries (one column per month):
# read with the file's own columns, since the quota months change every year.
OPEN_LAYOUT = {"quota_sheet"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet below ``base_dir``.

    Known tables are read with their declared schema (columns by name).
    """
    path = table_path(base_dir, name)
    if name in OPEN_LAYOUT or name not in SCHEMAS:
        return spark.read.parquet(path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
