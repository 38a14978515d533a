"""Products bought together: how often and how strongly two products share an invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.plans.sales_load import sales_staging
from comarca.sources.tables import read_table

#: Larger baskets are dealt to several tasks, about so many products to each.
PART_PRODUCTS = 500


def shared_baskets(baskets: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """In how many baskets each two products stand together, from distinct (invoice_no, product_code).

    A basket's products meet all others of the same basket. For a large one, the first product of a pair says which
    part of the work the pair belongs to, so no task has to pair up the whole basket. Pairs are counted before they
    are shuffled.
    """
    sizes = baskets.groupBy("invoice_no").agg(F.count("*").alias("products")).where("products > 1")
    parts = F.ceil(F.col("products") / part_products).cast("int")
    dealt = baskets.join(sizes.select("invoice_no", parts.alias("parts")), "invoice_no")
    first = dealt.select("invoice_no", F.col("product_code").alias("product_a"), F.pmod(F.hash("product_code"), "parts").alias("part"))
    second = dealt.select("invoice_no", F.col("product_code").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = first.join(second, ["invoice_no", "part"]).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("invoices"))


def pair_strength(baskets: DataFrame) -> DataFrame:
    """Support, confidence both ways and lift of every two products that share a basket."""
    singles = baskets.groupBy("product_code").agg(F.count("*").alias("n"))
    of = lambda side: singles.select(F.col("product_code").alias(f"product_{side}"), F.col("n").alias(f"n_{side}"))
    every = baskets.agg(F.count_distinct("invoice_no")).scalar()
    counted = shared_baskets(baskets).join(of("a"), "product_a").join(of("b"), "product_b").withColumn("baskets", every)
    confidence = F.col("invoices") / F.col("n_a")
    return counted.select(
        "product_a", "product_b", "invoices",
        (F.col("invoices") / F.col("baskets")).alias("support"),
        confidence.alias("confidence_ab"),
        (F.col("invoices") / F.col("n_b")).alias("confidence_ba"),
        (confidence / (F.col("n_b") / F.col("baskets"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products customers buy on the same invoice, and how strongly."""
    staging = sales_staging(read_table(spark, base_dir, "invoice_lines"), [])
    return pair_strength(staging.where("doc_type = '0'").select("invoice_no", "product_code").distinct())
