"""Sales file load: replay exported monthly sales files into the staging table.

Each exported file is cleaned, its lines are grouped per sales key, and every
group is classified against the staging table as it stood before that file:

``new``        the key is not stored yet: the group is inserted;
``updated``    same sale date and quantity or net value differs by more than
               0.01: every non-key column is replaced;
``preserved``  same sale date and only the cost differs by more than 0.01:
               the stored row stays;
``identical``  anything else (including a different sale date): stored row stays.

Files apply in order of (first loaded_at, source_file). Because each key's
outcome depends only on that key's own groups, the replay is one shuffle by
key followed by an ordered fold (Spark's ``aggregate`` higher-order function)
over the key's groups, never a driver loop over files. A key's array holds at
most one entry per file, so it is bounded by the number of files, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comarca.functions.codes import doc_type, norm_code
from comarca.functions.text import sales_text
from comarca.sources.tables import read_table

KEY = ["customer_code", "seller_code", "product_code", "invoice_no", "doc_type"]
CODE_COLUMNS = ["customer_code", "seller_code", "product_code"]
MEASURES = ["quantity", "net_value", "cost"]
# Non-key columns kept in the staging table (first non-null value by line_id).
ATTRIBUTES = [
    "sale_date", "customer_name", "seller_name", "product_desc", "supplier",
    "category", "warehouse_code",
]
OUTPUT = [
    *KEY, "line_no", "sale_date", *MEASURES, "customer_name", "seller_name",
    "product_desc", "supplier", "category", "warehouse_code", "source_file",
]
TOLERANCE = 0.01


def first_by_line(c: str, order: str = "line_id") -> Column:
    """First non-null value of ``c`` by ``order`` (deterministic ``first(ignorenulls)``)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def clean_sales_lines(lines: DataFrame) -> DataFrame:
    """Loader cleaning: repaired text, normalised codes, trimmed document type.

    Text: the damaged characters become their vowels or Ñ, double quotes are
    removed and apostrophes become blanks. Codes: trimmed, one trailing ``.0``
    dropped, upper case, blank as null.
    """
    text_cols = [
        f.name for f in lines.schema.fields
        if f.dataType.simpleString() == "string" and f.name not in ("source_file", "doc_type")
    ]
    cleaned = {c: sales_text(c) for c in text_cols}
    cleaned.update({c: norm_code(sales_text(c)) for c in CODE_COLUMNS})
    cleaned["doc_type"] = doc_type("doc_type")
    return lines.withColumns(cleaned)


def file_order(lines: DataFrame) -> DataFrame:
    """One row per source file: load instant (first loaded_at), lines, 1-based load order.

    The window runs over the file list, one row per file, not over lines.
    """
    from pyspark.sql import Window

    files = lines.groupBy("source_file").agg(
        F.min("loaded_at").alias("file_loaded_at"), F.count(F.lit(1)).alias("rows_read"))
    return files.withColumn(
        "load_order",
        F.row_number().over(Window.orderBy("file_loaded_at", "source_file")).cast("int"),
    )


def group_file_lines(clean: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per (source_file, key): summed measures (null as 0), first non-null sale date and ``attributes``.

    Adds ``rows`` (lines in the group) and ``kept`` (key complete and a sale date).
    """
    g = clean.groupBy("source_file", *KEY).agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in MEASURES],
        *[first_by_line(c).alias(c) for c in dict.fromkeys(["sale_date", *attributes])],
        F.count(F.lit(1)).alias("rows"),
    )
    kept = F.lit(True)
    for k in KEY:
        kept = kept & F.col(k).isNotNull()
    kept = kept & F.col("sale_date").isNotNull()
    return g.withColumns({
        "kept": kept,
        "quantity": F.col("quantity").cast("double"),
        "net_value": F.col("net_value").cast("decimal(18,2)"),
        "cost": F.col("cost").cast("decimal(18,2)"),
    })


def _classify(state: Column, x: Column) -> Column:
    same_day = x["sale_date"] == state["sale_date"]
    moved = (F.abs(x["quantity"] - state["quantity"]) > TOLERANCE) | (
        F.abs(x["net_value"] - state["net_value"]) > TOLERANCE
    )
    cost_moved = F.abs(x["cost"] - state["cost"]) > TOLERANCE
    return (
        F.when(same_day & moved, F.lit("updated"))
        .when(same_day & cost_moved, F.lit("preserved"))
        .otherwise(F.lit("identical"))
    )


def _action(x: Column, action: Column) -> Column:
    """What the fold records for one group: its file, its classification, its date and line count."""
    return F.struct(x["source_file"].alias("source_file"), action.alias("action"),
                    x["sale_date"].alias("sale_date"), x["rows"].alias("rows"))
# Load instant given to rows already stored when a replay resumes from a table: before any file.
STORED_INSTANT = "0001-01-01 00:00:00"


def replay(groups: DataFrame, files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Fold every key's file groups in load order.

    Returns one row per key with ``state`` (the final stored row) and
    ``actions`` (array of (source_file, action) for each of the key's groups).
    ``stored`` (rows of a staging table) seeds the fold: its rows sort before
    every file, so resuming from a stored table equals replaying from scratch.
    Seeded keys report no action for the stored row itself. Only attributes
    that ``groups`` carry go through the fold.
    """
    payload = ["sale_date", *MEASURES, *[a for a in ATTRIBUTES if a != "sale_date" and a in groups.columns]]
    entries = (
        groups.where("kept")
        .join(files.select("source_file", "file_loaded_at"), "source_file")
        .select(*KEY, F.struct("file_loaded_at", "source_file", *payload, "rows").alias("g"), F.lit(False).alias("seed"))
    )
    if stored is not None:
        seeds = stored.select(
            *KEY,
            F.struct(F.lit(STORED_INSTANT).cast("timestamp_ntz").alias("file_loaded_at"), "source_file",
                     *[F.col(c).cast(entries.schema["g"].dataType[c].dataType).alias(c) for c in payload],
                     F.lit(0).cast("long").alias("rows")).alias("g"),
            F.lit(True).alias("seed"),
        )
        entries = entries.unionByName(seeds)
    per_key = entries.groupBy(*KEY).agg(
        F.array_sort(F.collect_list("g")).alias("gs"), F.max("seed").alias("seeded"))

    def step(acc: Column, x: Column) -> Column:
        action = _classify(acc["state"], x)
        return F.struct(
            F.when(action == "updated", x).otherwise(acc["state"]).alias("state"),
            F.concat(acc["actions"], F.array(_action(x, action))).alias("actions"),
        )

    first = F.col("gs")[0]
    first_action = F.array(_action(first, F.lit("new")))
    start = F.struct(
        first.alias("state"),
        F.when(F.col("seeded"), F.slice(first_action, 1, 0)).otherwise(first_action).alias("actions"),
    )
    folded = F.aggregate(F.slice("gs", 2, F.greatest(F.size("gs") - 1, F.lit(0))), start, step)
    return per_key.select(*KEY, folded["state"].alias("state"), folded["actions"].alias("actions"))


def staging_from_replay(replayed: DataFrame) -> DataFrame:
    carried = replayed.schema["state"].dataType.names
    return replayed.select(
        *KEY, F.lit(1).alias("line_no"), *[f"state.{c}" for c in OUTPUT if c in carried])


def sales_staging(invoice_lines: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The staging table the sales file load builds from ``invoice_lines`` (one row per key).

    Callers that need few descriptive columns name them in ``attributes``; the
    others are then neither read nor shuffled.
    """
    clean = clean_sales_lines(invoice_lines)
    replayed = replay(group_file_lines(clean, attributes), file_order(invoice_lines))
    return staging_from_replay(replayed)


def sales_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final staging table after replaying every sales file in load order."""
    return sales_staging(read_table(spark, base_dir, "invoice_lines")).select(*OUTPUT)


def load_summary(invoice_lines: DataFrame) -> DataFrame:
    """Per file: lines read, lines dropped, kept groups and their classification counts.

    Everything per file comes from two passes: the file list (which also
    counts lines) and the fold, whose recorded actions carry each kept
    group's date and line count; lines not in a kept group were dropped.
    """
    clean = clean_sales_lines(invoice_lines)
    files = file_order(invoice_lines)
    replayed = replay(group_file_lines(clean), files)
    a = F.col("a")
    per_file = (
        replayed.select(F.explode("actions").alias("a"))
        .groupBy(a["source_file"].alias("source_file"))
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum(a["rows"]).alias("kept_rows"),
            *[F.count_if(a["action"] == x).alias(x) for x in ("new", "updated", "preserved", "identical")],
            F.min(a["sale_date"]).alias("min_date"),
            F.max(a["sale_date"]).alias("max_date"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return files.join(per_file, "source_file", "left").select(
        "source_file", "load_order",
        F.col("rows_read").cast("bigint").alias("rows_read"),
        (F.col("rows_read") - F.coalesce("kept_rows", zero)).cast("bigint").alias("dropped"),
        F.coalesce("groups", zero).cast("bigint").alias("groups"),
        *[F.coalesce(x, zero).cast("bigint").alias(x) for x in ("new", "updated", "preserved", "identical")],
        "min_date", "max_date",
    )


def sales_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded sales file, how its grouped rows were classified against the staging table."""
    return load_summary(read_table(spark, base_dir, "invoice_lines"))
