"""Sales analytics over the staging table the sales file load builds.

Every report starts from :func:`comarca.plans.sales_load.sales_staging`
(one row per sales key after cleaning and the ordered merge of files) and
aggregates it. Net amounts are invoices (doc type ``0``) less returns
(``1``), summed as decimals and cast back to ``decimal(18,2)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.functions.codes import norm_code
from comarca.plans.calendar import calendar_from_sales
from comarca.plans.masters import quota_table, seller_zones
from comarca.plans.sales_load import sales_staging
from comarca.sources.tables import read_table

MONEY = "decimal(18,2)"


def signed(c: str, type_col: str = "doc_type") -> Column:
    """Value of ``c`` for invoices, minus it for returns, 0 for other types; null counts 0."""
    v = F.coalesce(F.col(c), F.lit(0))
    return F.when(F.col(type_col) == "0", v).when(F.col(type_col) == "1", -v).otherwise(F.lit(0))


def net_sum(c: str = "net_value") -> Column:
    return F.sum(signed(c)).cast(MONEY)


def _ratio(num: Column, den: Column, scale: float = 100.0) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double") * scale)


def _staging(spark: SparkSession, base_dir: str, *attributes: str) -> DataFrame:
    """Staging with its keys, dates, measures and those ``attributes`` alone."""
    return sales_staging(read_table(spark, base_dir, "invoice_lines"), attributes)


def gross_margin(staging: DataFrame) -> DataFrame:
    return (
        staging.groupBy("supplier", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(net_sum("net_value").alias("net"), net_sum("cost").alias("cost"))
        .withColumn("margin", (F.col("net") - F.col("cost")).cast(MONEY))
        .withColumn("margin_pct", _ratio(F.col("margin"), F.col("net")))
    )


def gross_margin_by_supplier_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales, cost and gross margin per supplier and month, invoices less returns."""
    return gross_margin(_staging(spark, base_dir, "supplier"))


def return_rate(staging: DataFrame) -> DataFrame:
    q = F.coalesce(F.col("quantity"), F.lit(0.0))
    return (
        staging.where(F.col("doc_type").isin("0", "1"))
        .groupBy("product_code", F.year("sale_date").alias("year"))
        .agg(
            F.sum(F.when(F.col("doc_type") == "0", q).otherwise(0.0)).alias("invoiced_units"),
            F.sum(F.when(F.col("doc_type") == "1", q).otherwise(0.0)).alias("returned_units"),
        )
        .withColumn("return_rate", _ratio(F.col("returned_units"), F.col("invoiced_units"), 1.0))
    )


def return_rate_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units invoiced and returned per product and year, and the share returned."""
    return return_rate(_staging(spark, base_dir))


def cohort_retention(staging: DataFrame) -> DataFrame:
    """Cohorts by month of first purchase; the distinct (customer, month) pairs are formed
    first, so one heavy customer contributes at most one row per month to the window."""
    months = (
        staging.where(F.col("doc_type") == "0")
        .select("customer_code", F.trunc("sale_date", "month").alias("month"))
        .distinct()
    )
    with_cohort = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_code")))
    active = (
        with_cohort.groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        ).agg(F.count(F.lit(1)).alias("active"))
    )
    # Everyone in a cohort buys in its first month.
    first = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", first).select(
        "cohort_month", "months_after", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by month of first purchase and how many buy again in each later month."""
    return cohort_retention(_staging(spark, base_dir))


def yoy_growth(staging: DataFrame) -> DataFrame:
    cur = staging.groupBy("category", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        net_sum().alias("net"))
    prev = cur.select(
        F.col("category").alias("p_category"), (F.col("year") + 1).alias("p_year"),
        F.col("month").alias("p_month"), F.col("net").alias("prev_net"))
    joined = cur.join(
        prev,
        cur["category"].eqNullSafe(prev["p_category"]) & (cur["year"] == prev["p_year"]) & (cur["month"] == prev["p_month"]),
        "left",
    )
    return joined.select(
        "category", "year", "month", "net", "prev_net",
        _ratio(F.col("net") - F.col("prev_net"), F.col("prev_net")).alias("growth_pct"),
    )


def sales_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per category and month against the same month one year earlier."""
    return yoy_growth(_staging(spark, base_dir, "category"))


def monthly_seller_net(staging: DataFrame) -> DataFrame:
    return staging.groupBy("seller_code", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        net_sum().alias("net"))


def quota_attainment(staging: DataFrame, quotas: DataFrame) -> DataFrame:
    net = monthly_seller_net(staging)
    return quotas.join(net, ["seller_code", "year", "month"], "left").select(
        "seller_code", "year", "month", "quota",
        F.coalesce("net", F.lit(0).cast(MONEY)).alias("net"),
        (F.coalesce("net", F.lit(0).cast(MONEY)).cast("double") / F.col("quota") * 100).alias("attainment"),
    )


def quota_attainment_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly net sales of each seller against the seller's quota."""
    quotas = quota_table(read_table(spark, base_dir, "quota_sheet"), read_table(spark, base_dir, "seller_master"))
    return quota_attainment(_staging(spark, base_dir), quotas)


def per_working_day(staging: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = calendar.select("cal_date", "is_working_day", "year", "month")
    working = cal.groupBy("year", "month").agg(F.sum("is_working_day").cast("int").alias("working_days"))
    rows = staging.join(cal.select("cal_date", "is_working_day"), staging["sale_date"] == cal["cal_date"], "left")
    per_seller = rows.groupBy("seller_code", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        net_sum().alias("net"),
        F.count_if(F.col("is_working_day") == 0).alias("sold_on_non_working"),
    )
    return per_seller.join(working, ["year", "month"], "left").select(
        "seller_code", "year", "month", "net", "working_days",
        _ratio(F.col("net"), F.col("working_days"), 1.0).alias("net_per_day"),
        F.col("sold_on_non_working").cast("bigint"),
    )


def sales_per_working_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seller's monthly net sales divided by the month's working days."""
    lines = read_table(spark, base_dir, "invoice_lines")
    return per_working_day(sales_staging(lines, []), calendar_from_sales(lines))


def top_products(staging: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Top products per zone and month; aggregated first, so the window sorts one row per product."""
    net = (
        staging.join(zones.select("seller_code", "zone_code"), "seller_code")
        .groupBy("zone_code", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "product_code")
        .agg(net_sum().alias("net"))
    )
    w = Window.partitionBy("zone_code", "year", "month").orderBy(F.col("net").desc(), F.col("product_code").asc())
    return (
        net.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("zone_code", "year", "month", "rank", "product_code", "net")
    )


def top_products_by_zone(spark: SparkSession, base_dir: str, top_n: int = 10) -> DataFrame:
    """The best-selling products of each sales zone per month by net value."""
    zones = seller_zones(read_table(spark, base_dir, "seller_master"))
    return top_products(_staging(spark, base_dir), zones, top_n)


def recency(staging: DataFrame, route_plan: DataFrame, as_of: dt.date) -> DataFrame:
    d = F.lit(as_of)
    customers = route_plan.select(norm_code("customer_code").alias("customer_code")).where(
        F.col("customer_code").isNotNull()).distinct()
    first_month = F.add_months(F.trunc(d, "month"), -11)
    bought = (
        staging.where((F.col("doc_type") == "0") & (F.col("sale_date") <= d))
        .groupBy("customer_code")
        .agg(
            F.max("sale_date").alias("last_purchase"),
            F.countDistinct(F.when(F.col("sale_date") >= first_month, F.trunc("sale_date", "month"))).alias("active_months"),
        )
    )
    return customers.join(bought, "customer_code", "left").select(
        "customer_code", "last_purchase",
        F.datediff(d, "last_purchase").alias("days_since"),
        F.coalesce("active_months", F.lit(0)).cast("int").alias("active_months"),
    )


def customer_recency_by_route(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """For every route customer: last purchase, days since, active months of the last twelve."""
    return recency(_staging(spark, base_dir), read_table(spark, base_dir, "route_plan"), as_of)


def zone_attainment(attainment: DataFrame, zones: DataFrame) -> DataFrame:
    """Quota attainment rolled up to zone and month (sellers without a zone are left out)."""
    rows = attainment.join(zones.select("seller_code", "zone_code"), "seller_code")
    out = rows.groupBy("zone_code", "year", "month").agg(
        F.sum("quota").alias("quota"), F.sum("net").cast(MONEY).alias("net"),
        F.count(F.lit(1)).alias("sellers"))
    return out.withColumn("attainment", F.col("net").cast("double") / F.col("quota") * 100)


def quota_attainment_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly quota and net sales of each zone's sellers, with the zone's attainment percentage."""
    sellers = read_table(spark, base_dir, "seller_master")
    quotas = quota_table(read_table(spark, base_dir, "quota_sheet"), sellers)
    return zone_attainment(quota_attainment(_staging(spark, base_dir), quotas), seller_zones(sellers))
