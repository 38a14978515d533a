"""Presale reports: orders taken by pre-sellers on customer visits.

Orders can be delivered twice (identical copies) and are de-duplicated by
``order_id`` with an aggregation. The visit plan (``route_plan``) gives the
customers each seller should visit on each weekday; a zone's planned
customers are those of its sellers (zone from ``seller_master``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import norm_code
from comarca.functions.dates import time_span, weekday_key
from comarca.plans.calendar import calendar_for_years
from comarca.plans.masters import seller_zones
from comarca.sources.tables import read_table

MONEY = "decimal(18,2)"
WINDOW = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))
CANCELLED = "ANULADO"
PENDING = "PENDIENTE"


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (repeated deliveries are identical copies)."""
    return orders.dropDuplicates(["order_id"])


def planned_customers(route_plan: DataFrame, seller_master: DataFrame) -> DataFrame:
    """(zone_code, visit_day, planned): distinct planned customers per zone and weekday."""
    zones = seller_zones(seller_master).select("seller_code", "zone_code")
    plan = route_plan.select(
        norm_code("seller_code").alias("seller_code"),
        norm_code("customer_code").alias("customer_code"),
        F.upper(F.trim("visit_day")).alias("visit_day"),
    )
    return plan.join(zones, "seller_code").groupBy("zone_code", "visit_day").agg(
        F.countDistinct("customer_code").alias("planned"))


def visit_seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def daily_board(orders: DataFrame, route_plan: DataFrame, seller_master: DataFrame,
                fi: dt.date | None = None, ff: dt.date | None = None) -> DataFrame:
    if fi is not None and ff is not None:
        orders = orders.where(F.col("visit_date").between(F.lit(fi), F.lit(ff)))
    o = unique_orders(orders)
    valid = F.col("status") != CANCELLED
    both = valid & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    per_day = o.groupBy("visit_date", "zone_code").agg(
        F.min("seller_code").alias("agent_code"),
        F.countDistinct(F.when(valid, F.col("customer_code"))).alias("served"),
        F.count_if(valid).alias("orders"),
        F.count_if(valid & (F.col("on_route") == 1)).alias("on_route_orders"),
        F.count_if(valid & ~(F.col("on_route") == 1)).alias("off_route_orders"),
        F.count_if(F.col("status") == PENDING).alias("pending"),
        F.coalesce(F.sum(F.when(valid, F.col("new_customer"))), F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce(F.sum(F.when(valid, F.col("order_value"))), F.lit(0)).cast(MONEY).alias("value_total"),
        F.coalesce(F.sum(F.when(valid, F.col("exchange_value"))), F.lit(0)).cast(MONEY).alias("exchange_total"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
        F.avg(F.when(both, visit_seconds(F.col("started_at"), F.col("ended_at")))).alias("avg_visit_seconds"),
    )
    plan = planned_customers(route_plan, seller_master)
    joined = per_day.join(
        plan, (per_day["zone_code"] == plan["zone_code"]) & (weekday_key(per_day["visit_date"]) == plan["visit_day"]), "left")
    planned = F.coalesce(plan["planned"], F.lit(0)).cast("bigint")
    return joined.select(
        "visit_date", per_day["zone_code"], "agent_code", planned.alias("planned"), "served", "orders",
        "on_route_orders", "off_route_orders", "pending", "new_customers", "value_total", "exchange_total",
        "first_start", "last_end", "avg_visit_seconds",
        F.when(planned > 0, F.col("served") / planned * 100).otherwise(0.0).alias("coverage"),
        F.when(F.col("orders") > 0, F.col("value_total").cast("double") / F.col("orders")).otherwise(0.0).alias("avg_ticket"),
    )


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "presale_orders"), read_table(spark, base_dir, "route_plan"),
            read_table(spark, base_dir, "seller_master"))


def presale_daily_report(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """Daily presale board per zone for a visit-date window."""
    return daily_board(*_inputs(spark, base_dir), fi, ff)


def headline(board: DataFrame) -> DataFrame:
    out = board.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("served"), F.lit(0)).cast("bigint").alias("customers_served"),
        F.coalesce(F.sum("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce(F.sum("value_total"), F.lit(0)).cast(MONEY).alias("value_total"),
        F.avg("avg_visit_seconds").alias("mean_seconds"),
    )
    secs = F.floor(F.col("mean_seconds")).cast("bigint")
    mean_visit = F.when(F.col("mean_seconds").isNull(), F.lit("00:00")).otherwise(
        F.format_string("%02d:%02d", F.floor(secs / 60).cast("bigint"), secs % 60))
    return out.select(
        "total_orders", "customers_served", "new_customers", "value_total",
        F.when(F.col("total_orders") > 0, F.col("value_total").cast("double") / F.col("total_orders")).otherwise(0.0)
        .alias("value_per_order"),
        mean_visit.alias("mean_visit"),
    )


def presale_kpis(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """Headline presale figures for a window (exactly one row)."""
    return headline(daily_board(*_inputs(spark, base_dir), fi, ff))


BOARD_SUMS = ["planned", "served", "orders", "on_route_orders", "off_route_orders", "pending", "value_total", "exchange_total"]


def board_totals(board: DataFrame) -> DataFrame:
    """Totals of the daily board: one row per day, and one without a day for all of them.

    An empty row joins the board first, so that even an empty board has its total.
    """
    nothing = board.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("visit_date"), F.lit(0).alias("zones"), *[F.lit(0).cast(board.schema[c].dataType).alias(c) for c in BOARD_SUMS])
    rows = board.select("visit_date", F.lit(1).alias("zones"), *BOARD_SUMS).unionByName(nothing)
    sums = rows.rollup("visit_date").agg(
        *[F.sum(c).cast(MONEY if c.endswith("total") else "bigint").alias(c) for c in ("zones", *BOARD_SUMS)],
        F.grouping("visit_date").alias("whole"),
    ).where((F.col("whole") == 1) | F.col("visit_date").isNotNull())
    return sums.select(
        "visit_date", "zones", "planned", "served",
        F.when(F.col("planned") > 0, F.col("served") / F.col("planned") * 100).otherwise(0.0).alias("coverage"),
        "orders",
        F.when(F.col("orders") > 0, F.col("value_total").cast("double") / F.col("orders")).otherwise(0.0).alias("avg_ticket"),
        "value_total", "exchange_total", "on_route_orders", "off_route_orders", "pending",
    )


def presale_board_totals(spark: SparkSession, base_dir: str, fi: dt.date = WINDOW[0], ff: dt.date = WINDOW[1]) -> DataFrame:
    """Day totals and the grand total of the presale board for a visit-date window."""
    return board_totals(daily_board(*_inputs(spark, base_dir), fi, ff))


def weekly_coverage(board: DataFrame) -> DataFrame:
    out = board.groupBy("zone_code", F.trunc("visit_date", "week").alias("week_start")).agg(
        F.sum("planned").cast("bigint").alias("planned"),
        F.sum("served").cast("bigint").alias("served"),
        F.sum("orders").cast("bigint").alias("orders"),
    )
    return out.withColumn(
        "coverage", F.when(F.col("planned") > 0, F.col("served") / F.col("planned") * 100).otherwise(0.0))


def presale_coverage_by_zone_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly presale coverage per zone over the whole order history."""
    return weekly_coverage(daily_board(*_inputs(spark, base_dir)))


def route_compliance(orders: DataFrame, route_plan: DataFrame) -> DataFrame:
    o = unique_orders(orders).where(F.col("status") != CANCELLED).select(
        norm_code("seller_code").alias("seller_code"), norm_code("customer_code").alias("customer_code"),
        "visit_date", weekday_key(F.col("visit_date")).alias("visit_day"), "order_id")
    plan = route_plan.select(
        norm_code("seller_code").alias("seller_code"), norm_code("customer_code").alias("customer_code"),
        F.upper(F.trim("visit_day")).alias("visit_day"),
    ).distinct().withColumn("planned", F.lit(1))
    tagged = o.join(plan, ["seller_code", "customer_code", "visit_day"], "left")
    out = tagged.groupBy("seller_code", F.year("visit_date").alias("year"), F.month("visit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("planned") == 1).alias("planned_orders"))
    return out.withColumn("compliance", F.col("planned_orders") / F.col("orders") * 100)


def seller_route_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each seller's presale orders taken at customers planned for that weekday."""
    return route_compliance(read_table(spark, base_dir, "presale_orders"), read_table(spark, base_dir, "route_plan"))


QUANTILE_ACCURACY = 10_000


def order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and p90 of order value per zone and month (rank error <= n / accuracy)."""
    o = unique_orders(orders).where(F.col("status") != CANCELLED)
    v = F.col("order_value").cast("double")
    return o.groupBy("zone_code", F.year("visit_date").alias("year"), F.month("visit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(v, 0.5, accuracy).alias("median"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
    )


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of presale order value per zone and month."""
    return order_value_quantiles(read_table(spark, base_dir, "presale_orders"))


def visit_times(orders: DataFrame) -> DataFrame:
    """One row per order: visit duration as ``HH:MM:SS`` (``-`` when a time is missing)."""
    o = unique_orders(orders)
    return o.select("order_id", "visit_date", "zone_code", "seller_code", "status",
                    time_span("started_at", "ended_at").alias("visit_time"))


def presale_visit_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit duration of every presale order, as shown on the daily board."""
    return visit_times(read_table(spark, base_dir, "presale_orders"))


def working_day_coverage(orders: DataFrame) -> DataFrame:
    """Per seller and month: working days with at least one valid order, against the month's working days.

    The calendar is generated for the years that have orders (365 rows a
    year); orders are reduced to distinct (seller, day) before they meet it.
    """
    from comarca.plans.calendar import calendar_for_years

    o = unique_orders(orders).where(F.col("status") != CANCELLED)
    days = o.select(norm_code("seller_code").alias("seller_code"), F.col("visit_date").alias("cal_date")).distinct()
    cal = calendar_for_years(o.select(F.year("visit_date").alias("year")).where(F.col("year").isNotNull()).distinct())
    working = cal.groupBy("year", "month").agg(F.sum("is_working_day").cast("int").alias("working_days"))
    worked = (
        days.join(cal.where(F.col("is_working_day") == 1).select("cal_date", "year", "month"), "cal_date")
        .groupBy("seller_code", "year", "month").agg(F.count(F.lit(1)).alias("days_with_orders"))
    )
    return worked.join(working, ["year", "month"]).select(
        "seller_code", "year", "month", "days_with_orders", "working_days",
        (F.col("days_with_orders") / F.col("working_days") * 100).alias("coverage"),
    )


def seller_working_day_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's working days on which a seller took at least one presale order."""
    return working_day_coverage(read_table(spark, base_dir, "presale_orders"))
