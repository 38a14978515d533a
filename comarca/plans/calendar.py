"""Working-day calendar dimension (one row per day of every year that has sales).

Holidays come from :func:`comarca.functions.dates.holidays_of_year`. The
calendar is generated with ``sequence`` + ``explode`` per year, so its size is
365 rows per year regardless of the size of the sales table; the only scan of
the sales table is the distinct years, pruned to the ``sale_date`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.dates import holidays_of_year, iso_weekday, weekday_name
from comarca.sources.tables import read_table


def calendar_for_years(years: DataFrame, include_saturdays: bool = True) -> DataFrame:
    """Calendar rows for the distinct integer column ``year`` of ``years``."""
    y = F.col("year")
    days = years.select(
        y,
        holidays_of_year(y).alias("holidays"),
        F.explode(F.sequence(F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31)))).alias("cal_date"),
    )
    wd = iso_weekday(F.col("cal_date"))
    holiday = F.array_contains("holidays", F.col("cal_date"))
    working = ~holiday & (wd != 7)
    if not include_saturdays:
        working = working & (wd != 6)
    return days.select(
        "cal_date",
        F.dayofyear("cal_date").alias("day_id"),
        weekday_name(F.col("cal_date")).alias("weekday_name"),
        F.dayofmonth("cal_date").alias("day"),
        F.month("cal_date").alias("month"),
        F.year("cal_date").alias("year"),
        (holiday | (wd == 7)).cast("int").alias("is_holiday"),
        working.cast("int").alias("is_working_day"),
    )


def sales_years(invoice_lines: DataFrame) -> DataFrame:
    return invoice_lines.where(F.col("sale_date").isNotNull()).select(F.year("sale_date").alias("year")).distinct()


def calendar_from_sales(invoice_lines: DataFrame, include_saturdays: bool = True) -> DataFrame:
    return calendar_for_years(sales_years(invoice_lines), include_saturdays)


def working_day_calendar(spark: SparkSession, base_dir: str, include_saturdays: bool = True) -> DataFrame:
    """Calendar dimension with Spanish weekday names, holidays and working-day flags."""
    return calendar_from_sales(read_table(spark, base_dir, "invoice_lines"), include_saturdays)
