"""Inventory closing: average costs at month ends, and what late ledger rows change after a closing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.operators import cost
from comarca.sources.tables import read_table

KEY = cost.KEY
CLOSING_DAY = dt.date(2025, 6, 30)
CLOSED_AT = dt.datetime(2025, 7, 1)


def month_end_costs(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every key's latest snapshot at each month end, from its first movement to the ledger's last month.

    The last snapshot of a month is stretched to the month before the next one, so months without movements have
    their row too.
    """
    month = F.trunc("day", "month")
    last = snapshots.groupBy(*KEY, month.alias("month")).agg(F.max_by(F.struct("day", "cost_final", "units_final"), "day").alias("s"))
    following = F.lead("month").over(Window.partitionBy(*KEY).orderBy("month"))
    ledger_end = ledger.agg(F.trunc(F.max("posted_at"), "month")).scalar()
    months = F.sequence("month", F.coalesce(F.add_months(following, -1), ledger_end), F.expr("interval 1 month"))
    rows = last.withColumn("months", months).select(*KEY, "s.*", F.explode("months").alias("month"))
    value = F.when(F.col("cost_final") != 0, F.col("units_final") * F.col("cost_final")).otherwise(0.0)
    return rows.select(
        F.last_day("month").alias("month_end"), *KEY, F.col("day").alias("snapshot_day"),
        F.col("cost_final").alias("average_cost"), F.col("units_final").alias("units"), value.alias("value"))


def average_cost_by_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average cost, units and value of every warehouse and product at each month end."""
    ledger = read_table(spark, base_dir, "stock_moves")
    return month_end_costs(cost.snapshots(ledger, read_table(spark, base_dir, "move_classes")), ledger)


def restatement(ledger: DataFrame, classes: DataFrame, closing_day: dt.date, closed_at: dt.datetime) -> DataFrame:
    """Balance and cost at ``closing_day`` of keys with late rows: as known at ``closed_at``, and as known now.

    A row is late if it was posted by the closing day and loaded after the closing ran. A row that was there in time
    belongs to both versions of its key's history, a late one to the second alone; both are folded in one pass. Keys
    without late rows are left out before any of this.
    """
    known = ledger.where(F.to_date("posted_at") <= F.lit(closing_day))
    late = F.coalesce(F.col("loaded_at") > F.lit(closed_at).cast("timestamp_ntz"), F.lit(False))
    changed = known.where(late).groupBy(*KEY).agg(F.count("*").alias("late_rows"), F.min(F.to_date("posted_at")).alias("first_late_day"))
    versions = F.when(late, F.array(F.lit("restated"))).otherwise(F.array(F.lit("closed"), F.lit("restated")))
    histories = known.join(changed.select(*KEY), KEY, "left_semi").withColumn("version", F.explode(versions))
    key = [*KEY, "version"]
    states = cost.last_states(cost.fold_inputs(histories, classes, key), key)
    at = lambda version, name: F.coalesce(F.max(F.when(F.col("version") == version, F.col(name))), F.lit(0.0))
    both = states.groupBy(*KEY).agg(*[
        at(version, name).alias(f"{name}_{version}") for version in ("closed", "restated") for name in ("units", "cost")])
    return changed.join(both, KEY).select(
        *KEY, "late_rows", "first_late_day", "units_closed", "cost_closed", "units_restated", "cost_restated")


def closing_cost_restatement(
    spark: SparkSession, base_dir: str, closing_day: dt.date = CLOSING_DAY, closed_at: dt.datetime = CLOSED_AT,
) -> DataFrame:
    """Warehouse and product balances and costs that late ledger rows change after an inventory closing."""
    return restatement(read_table(spark, base_dir, "stock_moves"), read_table(spark, base_dir, "move_classes"), closing_day, closed_at)
