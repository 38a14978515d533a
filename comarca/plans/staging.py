"""Jobs over the raw sales lines (``invoice_lines``): merges of re-exports,
insert-ignore loads, routing into yearly invoice/return tables, window
refresh, reconciliation and duplicate checks.

Re-exported months arrive in files whose name ends ``_r2.csv``; every other
file is the first delivery.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import doc_type, norm_code, norm_code_or_empty
from comarca.functions.text import MOJIBAKE_PAIRS, MOJIBAKE_REMOVED, repair_mojibake
from comarca.operators.merge import apply_policy, side_values
from comarca.operators.ordering import number_within_groups
from comarca.operators.shape import width_report
from comarca.plans.sales_load import file_order, first_by_line
from comarca.sources.tables import read_table

SALES_KEY = ["customer_code", "seller_code", "product_code", "invoice_no", "doc_type"]
MEASURES = ["quantity", "net_value", "cost"]
DUP_KEY = ["sale_date", "customer_code", "seller_code", "product_code", "invoice_no", "doc_type"]
RESEND_SUFFIX = "_r2.csv"
MONEY = "decimal(18,2)"
WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines")


def is_resend(c: Column | str = "source_file") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.endswith(RESEND_SUFFIX)


# ------------------------------------------------------------ re-export merges

def resend_sides(lines: DataFrame) -> DataFrame:
    """Target (first deliveries) and source (re-exports) grouped per cleaned key, side by side."""
    clean = lines.withColumns({
        "customer_code": norm_code_or_empty("customer_code"),
        "seller_code": norm_code_or_empty("seller_code"),
        "product_code": norm_code_or_empty("product_code"),
        "doc_type": F.coalesce(doc_type("doc_type"), F.lit("")),
    })
    return side_values(clean, SALES_KEY, is_resend(), MEASURES, ["sale_date", "source_file"])


RESEND_COLUMNS = ["sale_date", "quantity", "net_value", "cost", "source_file"]


def resend_merge(lines: DataFrame, policy: str) -> DataFrame:
    merged = apply_policy(resend_sides(lines), SALES_KEY, RESEND_COLUMNS, policy, update=MEASURES)
    return merged.select(
        *SALES_KEY, "sale_date", F.col("quantity").cast("double"),
        F.col("net_value").cast(MONEY).alias("net_value"), F.col("cost").cast(MONEY).alias("cost"), "source_file",
    )


def resend_merge_insert_ignore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge re-exports so stored rows always win and only unseen keys are added."""
    return resend_merge(_lines(spark, base_dir), "insert_ignore")


def resend_merge_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge re-exports so they replace whole rows of the keys they carry."""
    return resend_merge(_lines(spark, base_dir), "upsert")


def resend_merge_update_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge re-exports so matched keys update only quantity, net value and cost."""
    return resend_merge(_lines(spark, base_dir), "update_columns")


# ------------------------------------------------------ insert-ignore load

def insert_ignore_load(lines: DataFrame) -> DataFrame:
    """Supplier files in load order, raw keys (null is a value), first file's group wins per key."""
    files = file_order(lines)
    dated = lines.where(F.col("sale_date").isNotNull())
    groups = dated.groupBy("source_file", *SALES_KEY).agg(
        *[F.sum(m).alias(m) for m in MEASURES],
        first_by_line("sale_date").alias("sale_date"),
    )
    ordered = groups.join(files, "source_file")
    payload = F.struct("sale_date", "quantity", "net_value", "cost", "source_file")
    winners = ordered.groupBy(*SALES_KEY).agg(
        F.min_by(payload, F.struct("file_loaded_at", "source_file")).alias("w"))
    return winners.select(
        *SALES_KEY, "w.sale_date", F.col("w.quantity").cast("double").alias("quantity"),
        F.col("w.net_value").cast(MONEY).alias("net_value"), F.col("w.cost").cast(MONEY).alias("cost"),
        "w.source_file",
    )


def supplier_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert-ignore load of supplier sales files; stored rows never change."""
    return insert_ignore_load(_lines(spark, base_dir))


def insert_ignore_counts(lines: DataFrame) -> DataFrame:
    """Per file: groups inserted and groups ignored (key already stored by an earlier file)."""
    files = file_order(lines)
    groups = lines.where(F.col("sale_date").isNotNull()).select("source_file", *SALES_KEY).distinct().join(files, "source_file")
    firsts = groups.groupBy(*SALES_KEY).agg(F.min(F.struct("file_loaded_at", "source_file")).alias("f"))
    tagged = groups.join(firsts, [groups[k].eqNullSafe(firsts[k]) for k in SALES_KEY]).select(
        groups["source_file"], (groups["source_file"] == F.col("f.source_file")).alias("inserted"))
    return tagged.groupBy("source_file").agg(
        F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("ignored"))


# ------------------------------------------------------------------ routing

ROUTE_KEY = ["year", "destination", "customer_code", "seller_code", "product_code", "invoice_no", "doc_type", "line_no"]


def route_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(routed, unrouted): doc type 0 -> ``fact``, 1 -> ``dev`` per year of sale.

    Per (year, destination, key) the first line (by line_id) sets every
    column; the last line's quantity, net value and cost replace them.
    """
    clean = lines.withColumns({
        "customer_code": norm_code_or_empty("customer_code"),
        "seller_code": norm_code_or_empty("seller_code"),
        "product_code": norm_code_or_empty("product_code"),
        "doc_type": doc_type("doc_type"),
    }).withColumns({
        "destination": F.when(F.col("doc_type") == "0", "fact").when(F.col("doc_type") == "1", "dev"),
        "year": F.year("sale_date"),
    })
    routable = F.col("destination").isNotNull() & F.col("sale_date").isNotNull()
    routed = (
        clean.where(routable)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.min_by(F.struct("sale_date", "line_id"), "line_id").alias("first"),
            F.max_by(F.struct(*MEASURES), "line_id").alias("last"),
        )
        .select(
            *ROUTE_KEY, "first.sale_date",
            F.col("last.quantity").alias("quantity"), F.col("last.net_value").alias("net_value"),
            F.col("last.cost").alias("cost"), F.col("first.line_id").alias("first_line_id"),
        )
    )
    unrouted = clean.where(~routable)
    return routed, unrouted


def sales_year_type_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows routed into yearly invoice (``fact``) and return (``dev``) tables."""
    return route_lines(_lines(spark, base_dir))[0]


def invoice_return_summary(routed: DataFrame) -> DataFrame:
    fact = F.col("destination") == "fact"
    dev = F.col("destination") == "dev"
    net = F.coalesce(F.col("net_value"), F.lit(0))
    out = routed.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count_if(fact).alias("invoice_rows"),
        F.sum(F.when(fact, net).otherwise(0)).cast(MONEY).alias("invoice_amount"),
        F.count_if(dev).alias("return_rows"),
        F.sum(F.when(dev, net).otherwise(0)).cast(MONEY).alias("return_amount"),
    )
    return out.withColumn("difference", (F.col("invoice_amount") - F.col("return_amount")).cast(MONEY))


def monthly_invoice_return_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rows and amounts of invoices against returns, with the difference."""
    return invoice_return_summary(sales_year_type_routing(spark, base_dir))


def row_stats(routed: DataFrame, lines: DataFrame) -> DataFrame:
    tables = routed.groupBy("year", "destination").agg(F.count(F.lit(1)).alias("row_count"))
    kinds = tables.groupBy("destination").agg(F.sum("row_count").cast("bigint").alias("row_count"))
    staging = lines.agg(F.count(F.lit(1)).alias("row_count"))
    return (
        tables.select(F.lit("table").alias("level"), "year", "destination", "row_count")
        .unionByName(kinds.select(F.lit("kind").alias("level"), F.lit(None).cast("int").alias("year"), "destination", "row_count"))
        .unionByName(staging.select(F.lit("staging").alias("level"), F.lit(None).cast("int").alias("year"),
                                    F.lit(None).cast("string").alias("destination"), "row_count"))
    )


def table_row_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the routed yearly tables, totals per kind and the staging count."""
    lines = _lines(spark, base_dir)
    return row_stats(route_lines(lines)[0], lines)


# ---------------------------------------------------------- duplicate checks

def dup_groups(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*DUP_KEY).agg(
        F.count(F.lit(1)).alias("repetitions"),
        F.sum(F.coalesce(F.col("net_value"), F.lit(0))).cast(MONEY).alias("amount"),
    )


def duplicate_groups(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Most repeated keys first; line ids are gathered only for the ``top_n`` groups kept."""
    top = dup_groups(lines).where("repetitions > 1").orderBy(
        F.col("repetitions").desc(), *[F.col(k).asc_nulls_first() for k in DUP_KEY]).limit(top_n)
    ids = lines.select(*DUP_KEY, "line_id").join(
        top.select(*DUP_KEY), [lines[k].eqNullSafe(top[k]) for k in DUP_KEY], "left_semi")
    lists = ids.groupBy(*DUP_KEY).agg(
        F.array_join(F.array_sort(F.collect_list(F.col("line_id"))).cast("array<string>"), ",").alias("line_ids"))
    joined = top.join(lists, [top[k].eqNullSafe(lists[k]) for k in DUP_KEY]).select(
        *[top[k] for k in DUP_KEY], "repetitions", "amount", "line_ids")
    return joined.orderBy(F.col("repetitions").desc(), *[F.col(k).asc_nulls_first() for k in DUP_KEY])


def duplicate_groups_report(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """Most repeated sales keys in staging with their repetitions, amount and line ids."""
    return duplicate_groups(_lines(spark, base_dir), top_n)


def duplicate_share_of(lines: DataFrame) -> DataFrame:
    g = lines.groupBy(*DUP_KEY).agg(F.count(F.lit(1)).alias("n"))
    out = g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicated_rows"),
    )
    return out.withColumn(
        "share",
        F.when(F.col("total_rows") > 0, F.col("duplicate_groups") / F.col("total_rows") * 100).otherwise(0.0),
    )


def duplicate_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of duplicated sales keys in staging (decides whether an automatic merge may run)."""
    return duplicate_share_of(_lines(spark, base_dir))


def distinct_keys_per_year(lines: DataFrame) -> DataFrame:
    key = F.struct("customer_code", "seller_code", "product_code", "invoice_no", "doc_type", "line_no")
    out = lines.groupBy(F.year("sale_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_rows"), F.countDistinct(key).alias("distinct_keys"))
    return out.withColumn("extra_rows", F.col("total_rows") - F.col("distinct_keys"))


def distinct_key_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sales keys versus total lines per year, to spot reloaded periods."""
    return distinct_keys_per_year(_lines(spark, base_dir))


def date_supplier_duplicates(lines: DataFrame, year: int) -> DataFrame:
    return (
        lines.where(F.col("sale_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
        .groupBy("sale_date", "supplier")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce(F.col("net_value"), F.lit(0))).cast(MONEY).alias("amount"),
            F.min("line_id").alias("min_line_id"),
            F.max("line_id").alias("max_line_id"),
        )
        .where("lines > 1")
    )


def duplicates_by_date_supplier(spark: SparkSession, base_dir: str, year: int = 2024) -> DataFrame:
    """For one year, (day, supplier) pairs on more than one staging line."""
    return date_supplier_duplicates(_lines(spark, base_dir), year)


def checksums(lines: DataFrame) -> DataFrame:
    """Per file: line count and MD5 of its ascending line ids joined by commas.

    MD5 is sequential, so a file's ids run through one task; they are fed to
    the digest as they come and never held together.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for source_file, ids in groupby(rows, itemgetter(0)):
            md5, n = hashlib.md5(usedforsecurity=False), 0
            for n, (_, line_id) in enumerate(ids, 1):
                md5.update(f"{',' if n > 1 else ''}{line_id}".encode())
            yield pa.RecordBatch.from_pydict({"source_file": pa.array([source_file], pa.string()), "lines": [n], "checksum": [md5.hexdigest()]})

    ids = lines.select("source_file", "line_id").repartition("source_file").sortWithinPartitions("source_file", "line_id")
    return ids.mapInArrow(digest, "source_file string, lines long, checksum string")


def table_checksum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-free fingerprint of each loaded sales file."""
    return checksums(_lines(spark, base_dir))


def totals_by_type(lines: DataFrame, fi: dt.date, ff: dt.date) -> DataFrame:
    w = lines.where(F.col("sale_date").between(F.lit(fi), F.lit(ff))).withColumn("t", doc_type("doc_type"))
    net = F.coalesce(F.col("net_value"), F.lit(0))
    aggs = []
    for scope, cond in (("all", F.lit(True)), ("0", F.col("t") == "0"), ("1", F.col("t") == "1")):
        aggs += [
            F.count_if(cond).alias(f"r{scope}"),
            F.coalesce(F.sum(F.when(cond, net)), F.lit(0)).cast(MONEY).alias(f"n{scope}"),
            F.min(F.when(cond, F.col("sale_date"))).alias(f"f{scope}"),
            F.max(F.when(cond, F.col("sale_date"))).alias(f"l{scope}"),
        ]
    wide = w.agg(*aggs)
    rows = [
        F.struct(F.lit(s).alias("scope"), F.col(f"r{s}").cast("bigint").alias("rows"), F.col(f"n{s}").alias("net"),
                 F.col(f"f{s}").alias("first_date"), F.col(f"l{s}").alias("last_date"))
        for s in ("all", "0", "1")
    ]
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def staging_totals_by_type(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """Staging totals for a date window: all lines and per document type."""
    return totals_by_type(_lines(spark, base_dir), fi, ff)


MERGE_COLUMNS = ["line_id", "source_file", "customer_code", "seller_code", "product_code", "invoice_no",
                 "doc_type", "sale_date", "quantity", "net_value", "cost"]


def duplicate_merge_decisions(lines: DataFrame, max_share: float = 1.0) -> DataFrame:
    """Per file: rows, duplicated keys, share (%) and whether the automatic merge runs."""
    g = lines.groupBy("source_file", *DUP_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_file = g.groupBy("source_file").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("duplicate_groups"))
    share = F.col("duplicate_groups") / F.col("rows") * 100
    return per_file.withColumn("share", share).withColumn("merge", share < F.lit(max_share))


def merge_duplicates(lines: DataFrame, max_share: float = 1.0, extra: list[str] = ()) -> DataFrame:
    """Kept rows: one per key (largest net value, then highest line id) in files whose share is small.

    ``extra`` names further columns to carry along.
    """
    decisions = duplicate_merge_decisions(lines, max_share).select("source_file", "merge")
    columns = [*MERGE_COLUMNS, *extra]
    rows = lines.select(*columns).join(decisions, "source_file")
    others = [c for c in columns if c not in ("net_value", "line_id")]
    best = (
        rows.where("merge")
        .groupBy("source_file", *DUP_KEY)
        .agg(F.max(F.struct("net_value", "line_id", *[c for c in others if c not in DUP_KEY and c != "source_file"])).alias("w"))
        .select("source_file", *DUP_KEY, "w.*")
        .select(*columns)
    )
    return best.unionByName(rows.where(~F.col("merge")).select(*columns))


def staging_duplicate_merge(spark: SparkSession, base_dir: str, max_share: float = 1.0) -> DataFrame:
    """Per file, keep the largest-amount row of each duplicated key when the duplicate share is small."""
    return merge_duplicates(_lines(spark, base_dir), max_share)


def line_numbers(lines: DataFrame) -> DataFrame:
    """Line number per document (invoice, type), by product, quantity and line id.

    Only lines of one product and quantity are put in order together, so a
    document with very many lines is spread over several tasks.
    """
    order = ["product_code", "quantity", "line_id"]
    numbered = number_within_groups(
        lines.select("line_id", "invoice_no", "doc_type", "product_code", "quantity"),
        ["invoice_no", "doc_type"], order, "line_number")
    return numbered.select("line_id", "invoice_no", "doc_type", "line_number")


def line_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number the lines of each document (invoice, type) by product, quantity and line id."""
    return line_numbers(_lines(spark, base_dir))


# Staging column widths (characters).
STAGING_WIDTHS = {
    "customer_code": 30, "customer_name": 100, "seller_code": 30, "seller_name": 100, "product_code": 30,
    "product_desc": 255, "invoice_no": 30, "doc_type": 30, "unit": 30, "order_no": 30, "supplier": 100,
    "company": 100, "leader": 100, "area": 100, "warehouse_code": 30, "warehouse_name": 100,
    "category": 100, "product_type": 50, "barcode": 50,
}


def truncate_to_width(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging text longer than the staging table's column widths."""
    return width_report(_lines(spark, base_dir), STAGING_WIDTHS)


def mojibake_counts(lines: DataFrame) -> DataFrame:
    """Per string column: lines containing each damaged character, summed over the characters."""
    text = [f.name for f in lines.schema.fields if f.dataType.simpleString() == "string"]
    chars = [a for a, _ in MOJIBAKE_PAIRS] + [MOJIBAKE_REMOVED]
    aggs = []
    for c in text:
        hits = [F.count_if(F.col(c).contains(ch)) for ch in chars]
        total = hits[0]
        for h in hits[1:]:
            total = total + h
        aggs.append(total.alias(c))
    wide = lines.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("corrections")) for c in text]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def repaired_lines(lines: DataFrame) -> DataFrame:
    text = [f.name for f in lines.schema.fields if f.dataType.simpleString() == "string"]
    return lines.withColumns({c: repair_mojibake(c) for c in text})


def mojibake_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections per text column (the repaired lines come from :func:`repaired_lines`)."""
    return mojibake_counts(_lines(spark, base_dir))


# --------------------------------------------------------- daily aggregate

def daily_aggregate(lines: DataFrame, fi: dt.date, ff: dt.date) -> DataFrame:
    t = doc_type("doc_type")
    sign = F.when(t == "0", F.lit(1)).otherwise(F.lit(-1))
    src = lines.where(F.col("sale_date").between(F.lit(fi), F.lit(ff)) & t.isin("0", "1"))
    return (
        src.groupBy("sale_date", norm_code_or_empty("seller_code").alias("seller_code"),
                    norm_code_or_empty("product_code").alias("product_code"))
        .agg(
            F.sum(F.coalesce(F.col("quantity"), F.lit(0.0)) * sign).alias("units"),
            F.sum(F.coalesce(F.col("net_value"), F.lit(0)) * sign).cast(MONEY).alias("net"),
            F.sum(F.coalesce(F.col("cost"), F.lit(0)) * sign).cast(MONEY).alias("cost"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def daily_sales_aggregate(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """Daily net sales per seller and product for a window (the stored aggregate statement)."""
    return daily_aggregate(_lines(spark, base_dir), fi, ff)


# ------------------------------------------------------------ window refresh

def window_refresh(lines: DataFrame) -> DataFrame:
    """Apply every non-empty re-export as a replacement of its calendar month.

    The source of each re-export is computed before anything is removed; a
    month re-exported twice keeps the later non-empty delivery; an empty
    extraction removes nothing.
    """
    pattern = r"(\d{4})_(\d{2})_r2\.csv$"
    resends = lines.where(is_resend()).withColumn(
        "w_start", F.make_date(F.regexp_extract("source_file", pattern, 1).cast("int"),
                               F.regexp_extract("source_file", pattern, 2).cast("int"), F.lit(1)))
    source = resends.where(F.trunc("sale_date", "month") == F.col("w_start"))
    files = file_order(lines).select("source_file", "file_loaded_at")
    winners = (
        source.groupBy("source_file", "w_start").agg(F.count(F.lit(1)).alias("n"))
        .join(files, "source_file")
        .groupBy("w_start").agg(F.max_by("source_file", F.struct("file_loaded_at", "source_file")).alias("source_file"))
    )
    kept_target = lines.where(~is_resend()).join(
        winners.select(F.col("w_start").alias("month")),
        F.trunc(F.col("sale_date"), "month") == F.col("month"), "left_anti")
    added = source.join(winners.select("source_file"), "source_file", "left_semi")
    cols = ["line_id", "source_file", "sale_date", "customer_code", "product_code", "invoice_no", "doc_type",
            "quantity", "net_value", "cost"]
    return kept_target.select(*cols).unionByName(added.select(*cols))


def window_refresh_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines after replacing each re-exported month with its fresh extraction."""
    return window_refresh(_lines(spark, base_dir))


# ---------------------------------------------------------------- validation

def validate_resends(lines: DataFrame, tolerance: float = 100.0) -> DataFrame:
    """Compare each re-export's totals with published invoices/returns in its window and decide.

    Published totals are reduced to one row per (day, type) before they meet
    the re-export windows (expanded to their days), so the comparison is an
    equi-join on the day.
    """
    t = doc_type("doc_type")
    net = F.coalesce(F.col("net_value"), F.lit(0))
    staging = lines.where(is_resend()).withColumn("t", t)
    published = lines.where(~is_resend()).withColumn("t", t).where(F.col("t").isin("0", "1"))
    windows = staging.groupBy("source_file").agg(
        F.min("sale_date").alias("window_start"), F.max("sale_date").alias("window_end"))
    in_window = staging.join(windows, "source_file").where(
        F.col("sale_date").between(F.col("window_start"), F.col("window_end")))
    st = in_window.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.sum(net).alias("staging_net"),
        F.sum(F.when(F.col("t") == "0", net).otherwise(0)).alias("s0"),
        F.sum(F.when(F.col("t") == "1", net).otherwise(0)).alias("s1"),
    )
    pub_day = published.groupBy("sale_date").agg(
        F.count_if(F.col("t") == "0").alias("fr"), F.sum(F.when(F.col("t") == "0", net).otherwise(0)).alias("fn"),
        F.count_if(F.col("t") == "1").alias("dr"), F.sum(F.when(F.col("t") == "1", net).otherwise(0)).alias("dn"),
    )
    days = windows.select("source_file", F.explode(F.sequence("window_start", "window_end")).alias("sale_date"))
    pub = days.join(pub_day, "sale_date").groupBy("source_file").agg(
        F.sum("fr").alias("fact_rows"), F.sum("fn").alias("fact_net"),
        F.sum("dr").alias("dev_rows"), F.sum("dn").alias("dev_net"))
    match_key = ["sale_date", "customer_code", "seller_code", "product_code", "invoice_no", "t"]
    dup = (
        in_window.where(F.col("t").isin("0", "1"))
        .join(published.select(*match_key).distinct(), match_key, "left_semi")
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("duplicates"))
    )
    zero = F.lit(0)
    out = (
        windows.join(st, "source_file", "left").join(pub, "source_file", "left").join(dup, "source_file", "left")
        .select(
            "source_file", "window_start", "window_end",
            F.coalesce("staging_rows", zero).cast("bigint").alias("staging_rows"),
            F.coalesce("staging_net", zero).cast(MONEY).alias("staging_net"),
            F.coalesce("fact_rows", zero).cast("bigint").alias("fact_rows"),
            F.coalesce("fact_net", zero).cast(MONEY).alias("fact_net"),
            F.coalesce("dev_rows", zero).cast("bigint").alias("dev_rows"),
            F.coalesce("dev_net", zero).cast(MONEY).alias("dev_net"),
            ((F.coalesce("s0", zero) - F.coalesce("fact_net", zero)) + (F.coalesce("s1", zero) - F.coalesce("dev_net", zero)))
            .cast(MONEY).alias("difference"),
            F.coalesce("duplicates", zero).cast("bigint").alias("duplicates"),
        )
    )
    within = F.abs(F.col("difference")) <= tolerance
    action = (
        F.when(within & (F.col("duplicates") == 0), "CONTINUAR_NORMAL")
        .when(within & (F.col("duplicates") <= 100), "CONTINUAR_CON_ADVERTENCIA")
        .when(within, "CONTINUAR_DUPLICADOS_PREEXISTENTES")
        .otherwise("REVISION_MANUAL_REQUERIDA")
    )
    return out.withColumn("action", action).withColumn("proceed", F.col("action") != "REVISION_MANUAL_REQUERIDA")


def sales_load_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per re-export file: staging against published totals and the go/no-go decision."""
    return validate_resends(_lines(spark, base_dir))


# ---------------------------------------------------------------- sketches

def distinct_customers_sketch(lines: DataFrame, log_registers: int = 14) -> DataFrame:
    """Approximate distinct buying customers per product and month, from sketches of ``2 ** log_registers`` registers.

    Sketches of few customers are small and exact, and they merge map-side, so
    the shuffle carries one per (product, month) and task, not the codes.
    """
    inv = lines.where(doc_type("doc_type") == "0").where(F.col("sale_date").isNotNull())
    return inv.groupBy(
        norm_code("product_code").alias("product_code"),
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
    ).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(norm_code("customer_code"), F.lit(log_registers))), F.lit(0)).cast("double").alias("customers_approx"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_distinct_customers_by_product_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buying customers per product and month for dashboards."""
    return distinct_customers_sketch(_lines(spark, base_dir))


# ------------------------------------------------------------- load reports

def supplier_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier file: groups inserted and groups ignored by the insert-ignore load."""
    return insert_ignore_counts(_lines(spark, base_dir))


def staging_duplicate_decisions(spark: SparkSession, base_dir: str, max_share: float = 1.0) -> DataFrame:
    """Per file: rows, duplicated keys, share (%) and whether the automatic merge runs."""
    return duplicate_merge_decisions(_lines(spark, base_dir), max_share)


def unrouted_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging lines the year/type routing leaves out (other or missing type, no sale date)."""
    return route_lines(_lines(spark, base_dir))[1].select(
        "line_id", "source_file", "sale_date", "doc_type", "invoice_no", "net_value")
