"""Goods that lie too long, and goods that run out, from the stock ledger.

Rows of the ledger are summed up per warehouse, product and day first. What
follows looks at the days of one key in order, of which there are never more
than the calendar has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.operators.cost import KEY
from comarca.plans.stock import AS_OF, running_units
from comarca.sources.tables import read_table

#: Balances below this are rounding errors of summed quantities.
LEAST_UNITS = 0.000001


def age_of_stock(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Units left from each entry day of a key, with their age, if the oldest units leave first."""
    day, quantity = F.to_date("posted_at"), F.coalesce("quantity", F.lit(0.0))
    daily = ledger.where(day <= F.lit(as_of)).groupBy(*KEY, day.alias("entry_day")).agg(
        F.sum(quantity).alias("change"), F.sum(F.greatest(quantity, F.lit(0.0))).alias("units_entered"))
    later = Window.partitionBy(*KEY).orderBy(F.desc("entry_day")).rowsBetween(Window.unboundedPreceding, -1)
    entered_later = F.coalesce(F.sum("units_entered").over(later), F.lit(0.0))
    balance = F.sum("change").over(Window.partitionBy(*KEY))
    return (
        daily.withColumn("units_left", F.least("units_entered", balance - entered_later))
        .where(F.col("units_left") >= LEAST_UNITS)
        .select(*KEY, "entry_day", "units_entered", "units_left", F.date_diff(F.lit(as_of), "entry_day").alias("age_days"))
    )


def stock_age_by_entry_day(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Age of the stock on hand by the day it came in, to find goods close to expiry."""
    return age_of_stock(read_table(spark, base_dir, "stock_moves"), as_of)


def stockouts(ledger: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a key had no stock, up to the last day of the ledger."""
    dated = ledger.where(F.col("posted_at").isNotNull())
    last_day = F.lit(dated.agg(F.max(F.to_date("posted_at"))).first()[0]).cast("date")
    days = Window.partitionBy(*KEY).orderBy("day")
    in_stock = F.col("closing") >= LEAST_UNITS
    spans = running_units(dated).select(
        *KEY, "day", "closing",
        F.coalesce(F.date_sub(F.lead("day").over(days), 1), last_day).alias("until"),
        F.count_if(in_stock).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("refills"),
    )
    runs = spans.where(~in_stock).groupBy(*KEY, "refills").agg(
        F.min("day").alias("start_day"), F.max("until").alias("end_day"), F.min("closing").alias("lowest_units"))
    return runs.select(
        *KEY, "start_day", "end_day", (F.date_diff("end_day", "start_day") + 1).alias("days"), "lowest_units",
        (F.col("end_day") == last_day).alias("is_open"))


def stockout_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each product was out of stock in each warehouse, and for how long."""
    return stockouts(read_table(spark, base_dir, "stock_moves"))
