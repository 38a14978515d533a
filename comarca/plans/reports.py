"""Parameterised sales reports over the raw sales lines.

* :func:`sales_extract` — the base extract: a date window, document types 0
  and 1, and the user's row-level restrictions (allowed suppliers and zones)
  applied as DataFrame predicates, never spliced into SQL text.
* :func:`preview_page` — free-text search and paging with the true match
  count; the page is a distributed top-k (``orderBy().offset().limit()``), so
  no global row numbering is needed.
* :func:`flat_lines` — the extract as delimited text in two fixed layouts.
* :func:`customer_month_matrix`, :func:`zero_sales`, :func:`accounting_sheets`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comarca.functions.codes import doc_type, norm_code
from comarca.plans.masters import seller_zones
from comarca.sources.tables import read_table

MONEY = "decimal(18,2)"
WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
EXTRACT_COLUMNS = [
    "line_id", "sale_date", "doc_type", "invoice_no", "customer_code", "customer_name", "seller_code",
    "zone_code", "product_code", "product_desc", "supplier", "category", "quantity", "net_value", "cost",
]


Allowed = Sequence | DataFrame


def _restrict(rows: DataFrame, column: str, allowed: Allowed) -> DataFrame:
    """Keep rows whose ``column`` is allowed; an empty list allows everything.

    A list compiles to an ``IN`` predicate (pushed to the scan when the column
    is stored); a DataFrame of allowed values (one column named ``column``),
    as a user's permission table of any size, is applied with a ``left_semi``
    join, which AQE broadcasts only when it turns out small.
    """
    if isinstance(allowed, DataFrame):
        return rows.join(allowed.select(column).distinct(), column, "left_semi")
    if allowed:
        return rows.where(F.col(column).isin(*allowed))
    return rows


def sales_extract(lines: DataFrame, seller_master: DataFrame, fi: dt.date, ff: dt.date,
                  suppliers: Allowed = (), zones: Allowed = ()) -> DataFrame:
    """Invoice and return lines of [fi, ff] with the zone of their seller, restricted by the user's permissions.

    ``suppliers`` and ``zones`` are lists or DataFrames of allowed values;
    empty lists restrict nothing.
    """
    rows = lines.where(F.col("sale_date").between(F.lit(fi), F.lit(ff))).withColumn("doc_type", doc_type("doc_type"))
    rows = rows.where(F.col("doc_type").isin("0", "1"))
    rows = _restrict(rows, "supplier", suppliers)
    z = seller_zones(seller_master).select(F.col("seller_code").alias("zone_seller"), "zone_code")
    rows = rows.join(z, norm_code(rows["seller_code"]) == z["zone_seller"], "left")
    rows = _restrict(rows, "zone_code", zones)
    return rows.select(*EXTRACT_COLUMNS)


def sales_report_extract(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1],
                         suppliers: Allowed = (), zones: Allowed = ()) -> DataFrame:
    """Sales extract for a date window restricted by allowed suppliers and zones."""
    return sales_extract(read_table(spark, base_dir, "invoice_lines"), read_table(spark, base_dir, "seller_master"),
                         fi, ff, suppliers, zones)


# ------------------------------------------------------------------ search

PREVIEW_ORDER = ["invoice_no", "product_code", "seller_code", "customer_code", "line_id"]
PREVIEW_COLUMNS = ["line_id", "invoice_no", "product_code", "seller_code", "customer_code", "customer_name", "net_value"]


def search_filter(df: DataFrame, search: str) -> Column:
    """Every blank-separated term occurs, ignoring case, in the text of at least one column."""
    terms = [t for t in (search or "").split() if t]
    cond = F.lit(True)
    texts = [F.lower(F.col(c).cast("string")) for c in df.columns]
    for t in terms:
        any_col = F.lit(False)
        for txt in texts:
            any_col = any_col | F.coalesce(F.instr(txt, t.lower()) > 0, F.lit(False))
        cond = cond & any_col
    return cond


def preview_page(extract: DataFrame, search: str, start: int, size: int) -> DataFrame:
    if start < 0 or size <= 0:
        raise ValueError("start must be >= 0 and size > 0")
    matches = extract.where(search_filter(extract, search))
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    page = matches.orderBy(*PREVIEW_ORDER).offset(start).limit(size)
    numbered = page.withColumn("rn", (F.row_number().over(Window.orderBy(*PREVIEW_ORDER)) + start).cast("bigint"))
    one = F.lit(1).alias("_one")
    return numbered.select("*", one).join(total.select("*", one), "_one").select(
        "rn", *PREVIEW_COLUMNS, "total",
        F.lit(start // size + 1).cast("int").alias("page"),
        F.ceil(F.col("total") / size).cast("int").alias("pages"),
        (F.lit(start + size) < F.col("total")).alias("has_more"),
    )


def report_preview_search(spark: SparkSession, base_dir: str, search: str = "tienda la", start: int = 20, size: int = 25,
                          fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """One page of the sales extract filtered by free-text terms, with the true match count."""
    return preview_page(sales_report_extract(spark, base_dir, fi, ff), search, start, size)


# --------------------------------------------------------------- flat files

FLAT_PROFILES = {1: {"sep": "|", "decimals": 2, "header": True}, 2: {"sep": ",", "decimals": 0, "header": False}}
FLAT_MEASURES = ("quantity", "net_value", "cost")


def _field(c: Column, sep: str) -> Column:
    needs_quotes = c.contains(sep) | c.contains('"') | c.contains("\n") | c.contains("\r")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(c), F.lit(""))


def flat_lines(extract: DataFrame, profile: int = 1) -> DataFrame:
    """One text line per extract row in the chosen layout; profile 1 adds one header line."""
    p = FLAT_PROFILES[profile]
    fields = []
    for f in extract.schema.fields:
        c = F.col(f.name)
        if f.name in FLAT_MEASURES:
            text = F.bround(c.cast(T.DecimalType(38, 6)), p["decimals"]).cast(T.DecimalType(38, p["decimals"])).cast("string")
        elif isinstance(f.dataType, T.DateType):
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        fields.append(_field(text, p["sep"]))
    body = extract.select(F.concat_ws(p["sep"], *fields).alias("line"), F.lit(False).alias("is_header"))
    if not p["header"]:
        return body
    spark = extract.sparkSession
    header = spark.createDataFrame([(p["sep"].join(extract.columns), True)], "line string, is_header boolean")
    return header.unionByName(body)


def flat_file_export(spark: SparkSession, base_dir: str, profile: int = 1,
                     fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """The sales extract as delimited text lines for downstream systems."""
    return flat_lines(sales_report_extract(spark, base_dir, fi, ff), profile)


# ------------------------------------------------------------------- matrix

def customer_month_matrix(lines: DataFrame, year: int) -> DataFrame:
    t = doc_type("doc_type")
    rows = lines.where(F.col("sale_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))) & t.isin("0", "1")).select(
        norm_code("customer_code").alias("customer_code"), F.month("sale_date").alias("m"),
        F.when(t == "0", F.coalesce(F.col("net_value"), F.lit(0))).otherwise(-F.coalesce(F.col("net_value"), F.lit(0))).alias("v"),
    ).where(F.col("customer_code").isNotNull())
    months = [F.coalesce(F.sum(F.when(F.col("m") == i, F.col("v"))), F.lit(0)).cast(MONEY).alias(f"m{i:02d}") for i in range(1, 13)]
    out = rows.groupBy("customer_code").agg(*months, F.sum("v").cast(MONEY).alias("total"))
    return out


def sales_matrix_report(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """Customer-by-month net sales of one year with a yearly total."""
    return customer_month_matrix(read_table(spark, base_dir, "invoice_lines"), year)


# ---------------------------------------------------------------- zero sales

SCOPES = {"product": "product_code", "supplier": "supplier", "category": "category", "brand": "product_type"}


def scope_predicate(scope_type: str, scope_value: str) -> Column:
    if scope_type not in SCOPES:
        raise ValueError(f"scope_type must be one of {sorted(SCOPES)}, not {scope_type!r}")
    col = F.col(SCOPES[scope_type])
    if scope_type == "product":
        return norm_code(col) == norm_code(F.lit(scope_value))
    return F.upper(F.trim(col)) == F.lit(scope_value.strip().upper())


def zero_sales(route_plan: DataFrame, lines: DataFrame, agency_code: int, scope_type: str, scope_value: str,
               fi: dt.date, ff: dt.date) -> DataFrame:
    route = route_plan.where(F.col("agency_code") == agency_code).select(
        norm_code("customer_code").alias("customer_code"), "customer_name", "seller_code", "sheet_row",
    ).where(F.col("customer_code").isNotNull())
    customers = route.groupBy("customer_code").agg(
        F.min_by(F.struct("customer_name", "seller_code"), "sheet_row").alias("r")
    ).select("customer_code", "r.customer_name", "r.seller_code")
    t = doc_type("doc_type")
    net = F.coalesce(F.col("net_value"), F.lit(0))
    buyers = (
        lines.where(scope_predicate(scope_type, scope_value) & F.col("sale_date").between(F.lit(fi), F.lit(ff)))
        .groupBy(norm_code("customer_code").alias("customer_code"))
        .agg(F.sum(F.when(t == "0", net).when(t == "1", -net).otherwise(0)).alias("net"))
        .where(F.col("net") > 0)
    )
    return customers.join(buyers, "customer_code", "left_anti")


def zero_sales_customers(spark: SparkSession, base_dir: str, agency_code: int = 1, scope_type: str = "category",
                         scope_value: str = "GALLETAS", fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """Route customers of an agency with no net purchase of a scope in a window."""
    return zero_sales(read_table(spark, base_dir, "route_plan"), read_table(spark, base_dir, "invoice_lines"),
                      agency_code, scope_type, scope_value, fi, ff)


# --------------------------------------------------------------- accounting

VAT_RATE = 0.19


def accounting_sheets(lines: DataFrame, customers: DataFrame, fi: dt.date, ff: dt.date,
                      vat_rate: float = VAT_RATE) -> dict[str, DataFrame]:
    """Accounting import sheets: ``terceros`` (third parties) and ``movimientos`` (journal rows).

    Per invoice (or return) and tax rate: receivable at gross value, revenue at
    net value and tax payable; returns reverse the sides. Every column is text,
    as the import expects. Journal rows are generated with ``explode`` from one
    aggregated row per document, so no join fans out.
    """
    t = doc_type("doc_type")
    docs = (
        lines.where(F.col("sale_date").between(F.lit(fi), F.lit(ff)) & t.isin("0", "1") & F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", t.alias("doc_type"), norm_code("customer_code").alias("customer_code"),
                 F.lit(vat_rate).alias("tax_rate"))
        .agg(F.min("sale_date").alias("doc_date"), F.sum(F.coalesce(F.col("net_value"), F.lit(0))).cast(MONEY).alias("net"))
    )
    tax = (F.col("net") * F.col("tax_rate")).cast(MONEY)
    gross = (F.col("net") + tax).cast(MONEY)
    invoice = F.col("doc_type") == "0"
    zero = F.lit(0).cast(MONEY)

    def entry(account: str, debit_when_invoice: bool, amount: Column) -> Column:
        debit = F.when(invoice == F.lit(debit_when_invoice), amount).otherwise(zero)
        credit = F.when(invoice != F.lit(debit_when_invoice), amount).otherwise(zero)
        return F.struct(F.lit(account).alias("account"), debit.alias("debit"), credit.alias("credit"))

    moves = docs.select(
        "invoice_no", "doc_type", "customer_code", "tax_rate", "doc_date",
        F.explode(F.array(entry("RECEIVABLE", True, gross), entry("REVENUE", False, F.col("net")),
                          entry("VAT_PAYABLE", False, tax))).alias("e"),
    ).select(
        "doc_date", "invoice_no", "doc_type", "customer_code", "tax_rate", "e.account", "e.debit", "e.credit")
    movimientos = moves.select(*[F.col(c).cast("string").alias(c) for c in moves.columns])
    third = customers.select(norm_code("customer_code").alias("customer_code"), "customer_name", "tax_id", "address",
                             "phone", "sheet_row").where(F.col("customer_code").isNotNull())
    third = third.groupBy("customer_code").agg(F.min_by(F.struct("customer_name", "tax_id", "address", "phone"), "sheet_row").alias("r"))
    used = docs.select("customer_code").distinct()
    terceros = third.join(used, "customer_code", "left_semi").select(
        "customer_code", "r.customer_name", "r.tax_id", "r.address", "r.phone")
    return {"terceros": terceros, "movimientos": movimientos}


def accounting_interface_export(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """Both sheets of the accounting interface, told apart by ``sheet``: the third parties, and their journal
    with debit and credit rows per document and tax rate. A sheet's own columns are null in the other's rows."""
    sheets = accounting_sheets(read_table(spark, base_dir, "invoice_lines"), read_table(spark, base_dir, "customer_master"), fi, ff)
    rows = [rows.select(F.lit(name).alias("sheet"), "*") for name, rows in sheets.items()]
    return rows[0].unionByName(rows[1], allowMissingColumns=True)


# ------------------------------------------------------------------ preview

def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` with every value as text (what a report screen shows first).

    A distributed top-k: each partition keeps its first ``n`` rows before one
    task merges them.
    """
    return df.orderBy(*order).limit(n).select(*[F.col(c).cast("string").alias(c) for c in df.columns])


# --------------------------------------------------------- stored statements

READ_ONLY_START = ("select", "with")


def run_stored_statement(spark: SparkSession, base_dir: str, statement: str, tables: list[str],
                         **params) -> DataFrame:
    """Run a stored report statement with named parameters over the raw tables.

    The tables are registered as temporary views under their names and the
    statement runs with ``spark.sql(statement, args=params)``, so values are
    bound as typed parameters (``:fi``, ``:ff``, …), never spliced into the text.
    Only a single read-only query is accepted.
    """
    head = statement.lstrip().lower()
    if not head.startswith(READ_ONLY_START) or ";" in statement.strip().rstrip(";"):
        raise ValueError("stored statements must be a single SELECT query")
    for t in tables:
        read_table(spark, base_dir, t).createOrReplaceTempView(t)
    return spark.sql(statement, args=params)
