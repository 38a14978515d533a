"""Moving pending staging sales into the sales-items fact.

The fact only grows: a key that it holds is never changed. Rows are stored in
staging, then added to the fact, and leave staging after that, so a run that
breaks off in between is put right by the next one: it finds the keys in the
fact, adds nothing, and clears them from staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import norm_code_or_empty
from comarca.operators.dedup import keep_first
from comarca.plans.publish import publish, read_published
from comarca.plans.sales_load import sales_staging
from comarca.plans.sales_publish import read_if_there
from comarca.session import new_run_folder
from comarca.sources.tables import read_table

FACT_KEY = ["invoice_no", "product_code", "line_no", "warehouse_code", "doc_type"]
ARRIVAL = ["sale_date", "customer_code", "seller_code"]
FACT_COLUMNS = [*FACT_KEY, "customer_code", "seller_code", "sale_date", "quantity", "net_value", "cost"]


def with_fact_key(staged: DataFrame) -> DataFrame:
    return staged.withColumn("warehouse_code", norm_code_or_empty("warehouse_code"))


def new_items(staged: DataFrame, fact: DataFrame | None) -> DataFrame:
    """The first staged row, by sale date, customer and seller, of every key that the fact lacks."""
    items = keep_first(with_fact_key(staged).select(*FACT_COLUMNS), FACT_KEY, ARRIVAL)
    return items if fact is None else items.join(fact.select(*FACT_KEY), FACT_KEY, "left_anti")


def marked_processed(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows with ``processed``: whether their key is in the fact, no matter which row put it there."""
    keys = fact.select(*FACT_KEY, F.lit(True).alias("_in_fact"))
    keyed = staged.withColumn("_stored_warehouse", F.col("warehouse_code"))
    marked = with_fact_key(keyed).join(keys, FACT_KEY, "left")
    return marked.select(
        *(F.col("_stored_warehouse" if name == "warehouse_code" else name).alias(name) for name in staged.columns),
        F.coalesce("_in_fact", F.lit(False)).alias("processed"),
    )


def move_to_fact(spark: SparkSession, staged: DataFrame, root: str) -> dict[str, int]:
    """Store ``staged`` as pending in ``root``/staging, add new keys to ``root``/fact, mark arrived rows, then take them out.

    Returns how many rows were ``read``, ``inserted``, ``discarded`` (their key was there or came twice) and are still
    ``pending``.
    """
    path = f"{root}/fact"
    fact = read_if_there(spark, path)
    stored = 0 if fact is None else fact.count()
    publish(staged.withColumn("processed", F.lit(False)), f"{root}/staging")
    staged = read_published(spark, f"{root}/staging").drop("processed")
    new_items(staged, fact).write.mode("append").parquet(path)
    fact = spark.read.parquet(path)
    publish(marked_processed(staged, fact), f"{root}/staging")
    marked = read_published(spark, f"{root}/staging")
    counts = marked.agg(F.count("*").alias("read"), F.count_if(~F.col("processed")).alias("pending")).first()
    publish(marked.where(~F.col("processed")), f"{root}/staging")
    inserted = fact.count() - stored
    return {"read": counts.read, "inserted": inserted, "discarded": counts.read - counts.pending - inserted, "pending": counts.pending}


def sales_items_fact_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Move the sales staging table into the fact below ``root`` (by default a new folder) and return the fact."""
    root = root or new_run_folder(spark, "sales-items")
    move_to_fact(spark, sales_staging(read_table(spark, base_dir, "invoice_lines"), ["warehouse_code"]), root)
    return spark.read.parquet(f"{root}/fact").select(*FACT_COLUMNS)
