"""Master-sheet loads: customers, products, sellers, visit plan and sales quotas.

Each load is a full refresh of a dimension: null tokens out, codes
normalised, one row per key (lowest sheet row wins, decided by an
aggregation so a repeated key never lands whole in one task), text cut to the
dimension's widths. The ``*_report`` functions give the counts a data steward
reads after a load (null keys, repeated keys with examples, truncated cells).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import norm_code
from comarca.operators.dedup import drop_all_null_rows, keep_first, stored_order
from comarca.operators.shape import apply_null_tokens, cut_to_width, width_report
from comarca.sources.tables import SPANISH_MONTHS, read_table

CUSTOMER_WIDTHS = {
    "customer_code": 30, "tax_id": 50, "phone": 50, "legal_rep": 200, "town_code": 20,
    "business_code": 20, "business_type": 50, "stratum": 10, "neighborhood": 100,
    "class_code": 100, "commune": 50, "coord": 100,
}
CUSTOMER_COLUMNS = [
    "customer_code", "companies", "customer_name", "joined_on", "tax_id", "address", "phone",
    "legal_rep", "town_code", "business_code", "business_type", "neighborhood", "class_code",
    "commune", "stratum", "coord", "longitude", "latitude",
]
PRODUCT_WIDTHS = {
    "product_code": 50, "ref_type": 10, "unit": 20, "barcode": 50, "supplier": 100,
    "supplier_2": 100, "category": 100, "product_type": 100, "content": 100,
}
PRODUCT_COLUMNS = [
    "product_code", "product_name", "ref_type", "unit", "barcode", "supplier", "supplier_2",
    "category", "product_type", "content",
]
SELLER_WIDTHS = {
    "seller_code": 30, "seller_name": 200, "leader": 200, "company": 100,
    "commercial_lead": 200, "warehouse_code": 20, "warehouse_name": 100, "area": 100,
}
SELLER_COLUMNS = list(SELLER_WIDTHS)
ROUTE_KEY = ["seller_code", "customer_code", "visit_day"]
ROUTE_COLUMNS = [*ROUTE_KEY, "customer_name", "address", "city", "stop_order", "day_order", "agency_code"]


# ---------------------------------------------------------------- customers

def prepare_customers(raw: DataFrame) -> DataFrame:
    """Customer sheet rows after null tokens and code normalisation (before de-duplication)."""
    df = drop_all_null_rows(raw, ignore=["sheet_row"])
    df = apply_null_tokens(df)
    return df.withColumn("customer_code", norm_code("customer_code"))


def customer_dimension(raw: DataFrame) -> DataFrame:
    df = prepare_customers(raw).where(F.col("customer_code").isNotNull())
    df = keep_first(df, ["customer_code"], ["sheet_row"])
    return cut_to_width(df, CUSTOMER_WIDTHS).select(*CUSTOMER_COLUMNS)


def customer_master_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer dimension: one row per normalised code, lowest sheet row, widths applied."""
    return customer_dimension(read_table(spark, base_dir, "customer_master"))


def customer_load_report(raw: DataFrame) -> dict[str, DataFrame]:
    prepared = prepare_customers(raw)
    return {
        "keys": key_quality(prepared, ["customer_code"], "customer_master"),
        "truncated": width_report(keep_first(prepared.where(F.col("customer_code").isNotNull()),
                                             ["customer_code"], ["sheet_row"]), CUSTOMER_WIDTHS),
    }


# ----------------------------------------------------------------- products

def prepare_products(raw: DataFrame) -> DataFrame:
    df = drop_all_null_rows(raw, ignore=["sheet_row"])
    df = apply_null_tokens(df)
    return df.withColumns({
        "product_code": norm_code("product_code"),
        "supplier_2": F.coalesce("supplier_2", "supplier"),
    })


def product_dimension(raw: DataFrame) -> DataFrame:
    df = prepare_products(raw).where(F.col("product_code").isNotNull())
    df = keep_first(df, ["product_code"], ["sheet_row"])
    return cut_to_width(df, PRODUCT_WIDTHS).select(*PRODUCT_COLUMNS)


def product_master_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension with normalised codes, supplier fallback and widths."""
    return product_dimension(read_table(spark, base_dir, "product_master"))


def product_catalog(raw: DataFrame) -> DataFrame:
    """Catalog rows keyed by normalised code (lowest sheet row), raw text columns kept."""
    df = raw.withColumn("product_code", norm_code("product_code")).where(F.col("product_code").isNotNull())
    return keep_first(df, ["product_code"], ["sheet_row"])


# ------------------------------------------------------------------ sellers

def seller_dimension(raw: DataFrame) -> DataFrame:
    """``raw`` carries ``_file``/``_row`` from :func:`stored_order` (first stored row wins)."""
    df = apply_null_tokens(raw, exclude=("_file",))
    df = df.withColumn("seller_code", norm_code("seller_code")).where(F.col("seller_code").isNotNull())
    df = keep_first(df, ["seller_code"], ["_file", "_row"])
    return cut_to_width(df, SELLER_WIDTHS).select(*SELLER_COLUMNS)


def seller_master_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seller dimension: normalised codes, first row as stored per code, widths applied."""
    return seller_dimension(stored_order(read_table(spark, base_dir, "seller_master")))


def seller_zones(seller_master: DataFrame) -> DataFrame:
    """(seller_code, zone_code, agency_code) by normalised seller code; one row per code."""
    return (
        seller_master.select(norm_code("seller_code").alias("seller_code"), "zone_code", "agency_code")
        .where(F.col("seller_code").isNotNull())
        .groupBy("seller_code")
        .agg(F.min("zone_code").alias("zone_code"), F.min("agency_code").alias("agency_code"))
    )


# -------------------------------------------------------------------- routes

def prepare_routes(raw: DataFrame) -> DataFrame:
    """Visit-plan rows with null tokens and the seller code normalised.

    Only the first column whose name contains ``cod`` is normalised; customer
    code and visit day stay as stored.
    """
    df = apply_null_tokens(raw)
    code_col = next(c for c in df.columns if "cod" in c.lower())
    return df.withColumn(code_col, norm_code(code_col))


def route_dimension(raw: DataFrame) -> DataFrame:
    """One row per (seller, customer, visit day), lowest sheet row, all stored columns."""
    df = prepare_routes(raw).dropna(how="any", subset=ROUTE_KEY)
    return keep_first(df, ROUTE_KEY, ["sheet_row"])


def route_master_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route dimension keyed by seller, customer and visit day."""
    return route_dimension(read_table(spark, base_dir, "route_plan")).select(*ROUTE_COLUMNS)


def route_master_report(spark: SparkSession, base_dir: str, agency_code: int = 1) -> DataFrame:
    """Visit plan of one agency from the route dimension, in day and stop order."""
    dim = route_dimension(read_table(spark, base_dir, "route_plan"))
    return (
        dim.where(F.col("agency_code") == agency_code)
        .select("seller_code", "customer_code", "visit_day", "day_order", "stop_order",
                "customer_name", "address", "neighborhood", "city", "phone")
        .orderBy("day_order", "stop_order", "seller_code", "customer_code")
    )


# -------------------------------------------------------------------- quotas

QUOTA_HEADER = re.compile(r"^cuota[\s_]+([a-z]+)[\s_]+(\d{4})$", re.IGNORECASE)


def quota_columns(columns: list[str]) -> list[tuple[str, int, int]]:
    """(column, year, month) of the wide quota columns, read from the header names."""
    found = []
    for c in columns:
        m = QUOTA_HEADER.match(c.strip())
        if m and m.group(1).lower() in SPANISH_MONTHS:
            found.append((c, int(m.group(2)), SPANISH_MONTHS.index(m.group(1).lower()) + 1))
    return found


def quota_rows(quota_sheet: DataFrame) -> DataFrame:
    """Long quota rows (seller_code, year, month, quota, sheet_row) from the wide sheet."""
    cols = quota_columns(quota_sheet.columns)
    if not cols:
        raise ValueError("no quota columns found in the sheet")
    cells = F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"), F.col(c).cast("double").alias("quota"))
        for c, y, m in cols
    ])).alias("cell")
    return (
        quota_sheet.select(norm_code("seller_code").alias("seller_code"), "sheet_row", cells)
        .select("seller_code", "sheet_row", "cell.*")
        .where(F.col("seller_code").isNotNull() & F.col("quota").isNotNull() & (F.col("quota") != 0))
    )


def quota_table(quota_sheet: DataFrame, seller_master: DataFrame) -> DataFrame:
    valid = seller_master.select(norm_code("seller_code").alias("seller_code")).where(F.col("seller_code").isNotNull())
    rows = quota_rows(quota_sheet).join(valid.distinct(), "seller_code", "left_semi")
    rows = keep_first(rows, ["seller_code", "year", "month"], ["sheet_row"])
    names = F.array(*[F.lit(m.upper()) for m in SPANISH_MONTHS])
    return rows.select(
        "seller_code",
        F.format_string("%04d%02d", "year", "month").alias("period"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.element_at(names, F.col("month")).alias("month_name"),
        "quota",
    )


def quota_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly quota rows per seller of the commercial structure."""
    return quota_table(read_table(spark, base_dir, "quota_sheet"), read_table(spark, base_dir, "seller_master"))


def discarded_quota_sellers(quota_sheet: DataFrame, seller_master: DataFrame, limit: int = 10) -> DataFrame:
    """Up to ``limit`` sorted seller codes of the quota sheet that the structure does not know."""
    valid = seller_master.select(norm_code("seller_code").alias("seller_code"))
    return (
        quota_rows(quota_sheet).select("seller_code").distinct()
        .join(valid, "seller_code", "left_anti").orderBy("seller_code").limit(limit)
    )


# ------------------------------------------------------------- key quality

def key_quality(df: DataFrame, key: list[str], sheet: str, examples: int = 10) -> DataFrame:
    """(sheet, total_rows, null_key_rows, duplicate_key_rows, examples) for one sheet.

    duplicate_key_rows counts rows with a complete key that are not the first
    of their key. Examples are the smallest repeated keys (parts joined by
    ``|``, keys by ``,``), picked with a distributed top-k. Both figures come
    from one aggregation per key; the one-row results are combined by a union
    and a final aggregate, not a join.
    """
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).withColumn("complete", complete)
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(~F.col("complete"), F.col("n"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(F.col("complete"), F.col("n") - 1)), F.lit(0)).alias("duplicate_key_rows"),
    ).withColumn("k", F.lit(None).cast("string"))
    key_text = F.concat_ws("|", *[F.col(k) for k in key])
    top = per_key.where(F.col("complete") & (F.col("n") > 1)).select(key_text.alias("k")).orderBy("k").limit(examples)
    nothing = F.lit(None).cast("bigint")
    both = stats.unionByName(top.select(nothing.alias("total_rows"), nothing.alias("null_key_rows"),
                                        nothing.alias("duplicate_key_rows"), "k"))
    return both.agg(
        F.max("total_rows").cast("bigint").alias("total_rows"),
        F.max("null_key_rows").cast("bigint").alias("null_key_rows"),
        F.max("duplicate_key_rows").cast("bigint").alias("duplicate_key_rows"),
        F.coalesce(F.array_join(F.array_sort(F.collect_list("k")), ","), F.lit("")).alias("examples"),
    ).select(F.lit(sheet).alias("sheet"), "total_rows", "null_key_rows", "duplicate_key_rows", "examples")


def pk_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null-key and repeated-key counts with examples for the four master sheets."""
    cust = apply_null_tokens(read_table(spark, base_dir, "customer_master")).withColumn(
        "customer_code", norm_code("customer_code"))
    prod = apply_null_tokens(read_table(spark, base_dir, "product_master")).withColumn(
        "product_code", norm_code("product_code"))
    route = prepare_routes(read_table(spark, base_dir, "route_plan"))
    quota = read_table(spark, base_dir, "quota_sheet").withColumn("seller_code", norm_code("seller_code"))
    return (
        key_quality(cust, ["customer_code"], "customer_master")
        .unionByName(key_quality(prod, ["product_code"], "product_master"))
        .unionByName(key_quality(route, ROUTE_KEY, "route_plan"))
        .unionByName(key_quality(quota, ["seller_code"], "quota_sheet"))
    )


# --------------------------------------------------------------- catalogs

CATALOG_LIMIT = 300


def _top(df: DataFrame, catalog: str, limit: int) -> DataFrame:
    return df.select(F.lit(catalog).alias("catalog"), "id", "label").orderBy("label", "id").limit(limit)


def catalog_lists(seller_master: DataFrame, product_master: DataFrame, limit: int = CATALOG_LIMIT) -> DataFrame:
    """Pick lists (agency, supplier, category, brand, product), each its first ``limit`` by label."""
    agency = seller_master.where(F.col("agency_code").isNotNull()).groupBy(
        F.col("agency_code").cast("string").alias("id")
    ).agg(F.min("agency_name").alias("name")).select(
        "id", F.concat_ws(" - ", "id", "name").alias("label"))
    parts = [_top(agency, "agency", limit)]
    for catalog, column in (("supplier", "supplier"), ("category", "category"), ("brand", "brand")):
        values = product_master.select(F.trim(column).alias("id")).where(F.col("id") != "").distinct()
        parts.append(_top(values.select("id", F.col("id").alias("label")), catalog, limit))
    active = product_master.where(
        F.upper(F.trim("status")).isin("ACTIVO", "DISPONIBLE")
        & F.col("product_code").isNotNull() & (F.trim("product_code") != "")
    ).select(
        norm_code("product_code").alias("id"),
        F.trim("short_name").alias("short"),
        "sheet_row",
    ).where(F.col("id").isNotNull())
    first = keep_first(active, ["id"], ["sheet_row"])
    products = first.select("id", F.when(F.col("short") != "", F.col("short")).otherwise(F.col("id")).alias("label"))
    parts.append(_top(products, "product", limit))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter pick lists for the report screens, 300 entries each."""
    return catalog_lists(read_table(spark, base_dir, "seller_master"), read_table(spark, base_dir, "product_master"))


def quota_discarded_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten seller codes of the quota sheet missing from the commercial structure."""
    return discarded_quota_sellers(read_table(spark, base_dir, "quota_sheet"), read_table(spark, base_dir, "seller_master"))
