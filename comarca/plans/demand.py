"""What customers will want next: monthly demand of products, and the invoices that follow presale orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comarca.functions.codes import norm_code
from comarca.plans.presale import CANCELLED, MONEY, unique_orders
from comarca.plans.sales_load import sales_staging
from comarca.sources.tables import read_table

#: Months that a forecast may average over. One month repeats the month before.
SPANS = (1, 3, 6, 12)


def invoiced_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_staging(read_table(spark, base_dir, "invoice_lines"), ()).where(F.col("doc_type") == "0")


def forecast_units(sales: DataFrame, months: int = 12) -> DataFrame:
    """Expected units of each product for the coming month and, as a check, for the last ``months`` months.

    A forecast is the average of the product's last months, at most since its
    first sale. How many of them (``SPANS``) is chosen anew for every month: as
    many as came closest to the sales of all products in the 12 months before.
    No forecast sees sales of its own month or later. Products without a sale
    in the 12 months before have no row.
    """
    sold = sales.groupBy("product_code", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum(F.coalesce("quantity", F.lit(0.0))).alias("units"))
    latest = F.lit(sold.agg(F.max("month")).first()[0]).cast("date")
    grid = sold.groupBy("product_code").agg(F.min("month").alias("month")).select(
        "product_code", F.explode(F.sequence("month", F.add_months(latest, 1), F.expr("interval 1 month"))).alias("month"))
    past = Window.partitionBy("product_code").orderBy("month")
    units = F.coalesce("units", F.lit(0.0))
    expected = [F.greatest(F.avg(units).over(past.rowsBetween(-span, -1)), F.lit(0.0)) for span in SPANS]
    rows = (
        grid.join(sold, ["product_code", "month"], "left")
        .select(
            "month", "product_code", F.array(*expected).alias("expected"), F.lag(units).over(past).alias("previous_units"),
            F.when(F.col("month") <= latest, units).alias("actual_units"),
            F.count("units").over(past.rowsBetween(-12, -1)).alias("months_sold"))
        .where(F.col("months_sold") > 0)
    )
    # One row for each month of the calendar, so the window below is small.
    errors = rows.groupBy("month").agg(
        *[F.sum(F.pow(F.col("expected")[i] - F.col("actual_units"), 2)).alias(f"error_{i}") for i in range(len(SPANS))])
    year = Window.orderBy("month").rowsBetween(-12, -1)
    sums = F.array(*[F.coalesce(F.sum(f"error_{i}").over(year), F.lit(0.0)) for i in range(len(SPANS))])
    chosen = errors.select("month", sums.alias("errors")).select(
        "month", F.array_position("errors", F.array_min("errors")).cast("int").alias("span"))
    return (
        rows.where(F.col("month") > F.add_months(latest, -months))
        .join(chosen, "month")
        .select("month", "product_code", F.element_at("expected", F.col("span")).alias("forecast_units"),
                "previous_units", "actual_units")
    )


def product_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly units of each product: forecast for the coming month, and forecast against sales for the last twelve."""
    return forecast_units(invoiced_sales(spark, base_dir))


def order_followup(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Every valid order with the customer's first invoice day on or after the visit.

    Orders and invoices meet as days of a customer, already summed up, so a
    customer with many of both takes no more rows than the calendar has days.
    """
    valid = unique_orders(orders).where(~F.col("status").eqNullSafe(CANCELLED)).select(
        "order_id", norm_code("customer_code").alias("customer_code"), "seller_code", "visit_date", "status", "order_value")
    visits = valid.where(F.col("customer_code").isNotNull() & F.col("visit_date").isNotNull()).groupBy(
        "customer_code", F.col("visit_date").alias("day")).agg(F.count("*").alias("orders"))
    invoices = sales.groupBy("customer_code", F.col("sale_date").alias("day")).agg(
        F.sum("net_value").cast(MONEY).alias("value"), F.first("sale_date").alias("invoice_date"))
    from_the_end = Window.partitionBy("customer_code").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    invoice = F.when(F.col("invoice_date").isNotNull(), F.struct("invoice_date", "value"))
    days = (
        visits.join(invoices, ["customer_code", "day"], "full")
        .withColumn("next", F.last(invoice, ignorenulls=True).over(from_the_end))
        .where("next is not null")
        .select("customer_code", F.col("day").alias("visit_date"), "next.invoice_date", F.col("next.value").alias("invoiced_value"),
                "orders", F.sum("orders").over(Window.partitionBy("customer_code", "next.invoice_date")).alias("orders_covered"))
        .where("orders is not null")
        .drop("orders")
    )
    return valid.join(days, ["customer_code", "visit_date"], "left").select(
        "order_id", "customer_code", "seller_code", "visit_date", "status", "order_value", "invoice_date",
        F.date_diff("invoice_date", "visit_date").alias("days_to_invoice"), "invoiced_value", "orders_covered")


def presale_order_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """When and for how much the customer of each presale order was next invoiced, to find orders never delivered."""
    return order_followup(read_table(spark, base_dir, "presale_orders"), invoiced_sales(spark, base_dir))
