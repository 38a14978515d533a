"""Publishing loaded sales files as yearly invoice and return tables, with totals after every file.

Each file's groups go to the invoice or return table of their sale year. A key
that the table does not hold yet is inserted; for a key that it holds, only
quantity, net value and cost change. Files are not applied one after another:
every key's own history says what each file changed, and these changes are
summed up in the order of the files.

The published table is partitioned by year and kind. A run reads and replaces
only the years that new files touch, and a log of applied files keeps a file
from being applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from comarca.plans.sales_load import ATTRIBUTES, KEY, MEASURES, clean_sales_lines, file_order, group_file_lines
from comarca.session import new_run_folder
from comarca.sources.tables import read_table

TABLE = ["year", "kind"]
KEPT = [*ATTRIBUTES, "source_file"]
COLUMNS = [*KEY, *ATTRIBUTES, *MEASURES, "source_file"]
TYPES = {"sale_date": "date", "quantity": "double", "net_value": "decimal(18,2)", "cost": "decimal(18,2)"}
SCHEMA = ", ".join(f"{name} {TYPES.get(name, 'string')}" for name in COLUMNS)
TOTALS = ("invoice_rows", "return_rows", "published_net")
REPORT = (
    "source_file string, load_order int, groups long, inserted long, updated long, unrouted long, "
    "invoice_rows long, return_rows long, published_net decimal(18,2)"
)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing was ever written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def routed_groups(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Complete groups of every file with the table that they belong to; other document types have no ``kind``."""
    kind = F.when(F.col("doc_type") == "0", "invoices").when(F.col("doc_type") == "1", "returns")
    groups = group_file_lines(clean_sales_lines(lines)).where("kept").withColumns({"year": F.year("sale_date"), "kind": kind})
    return groups.join(files.select("source_file", "load_order"), "source_file").select(*TABLE, *COLUMNS, "load_order")


def key_histories(groups: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Groups and stored rows (``load_order`` 0) with what each did to its key.

    ``new`` tells that the key was absent, ``change`` by how much the net value moved, ``last`` that nothing follows for
    the key. All but a key's first row carry in ``first`` what the published row keeps of that one.
    """
    if stored is not None:
        groups = groups.unionByName(stored.select(*TABLE, *COLUMNS, F.lit(0).alias("load_order")))
    key = Window.partitionBy(*TABLE, *KEY).orderBy("load_order")
    before, follows = F.lag("net_value").over(key), F.lag("load_order").over(key).isNotNull()
    return groups.withColumns({
        "new": before.isNull(),
        "change": F.col("net_value") - F.coalesce(before, F.lit(0)),
        "last": F.lead("load_order").over(key).isNull(),
        "first": F.when(follows, F.struct(*(F.first(c).over(key).alias(c) for c in KEPT))),
    })


def published_rows(histories: DataFrame) -> DataFrame:
    """One row for each routed key: everything of its first group, with the measures of its last."""
    merged = histories.where("kind is not null and last").withColumn("first", F.coalesce("first", F.struct(*KEPT)))
    return merged.select(*KEY, "first.*", *MEASURES, *TABLE)


def file_report(files: DataFrame, histories: DataFrame, before: dict) -> DataFrame:
    """What each file did, and the totals of all tables after it; ``before`` has those before the first one.

    The running sums go over the list of files, which has one row for each.
    """
    new, routed, invoice = F.col("new"), F.col("kind").isNotNull(), F.col("kind") == "invoices"
    done = histories.where("load_order > 0").groupBy("source_file").agg(
        F.count("*").alias("groups"),
        F.count_if(routed & new).alias("inserted"),
        F.count_if(routed & ~new).alias("updated"),
        F.count_if(~routed).alias("unrouted"),
        F.count_if(invoice & new).alias("invoice_rows"),
        F.count_if(~invoice & new).alias("return_rows"),
        F.sum(F.when(invoice, F.col("change")).when(routed, -F.col("change")).otherwise(0)).alias("published_net"),
    )
    so_far = Window.orderBy("load_order").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.lit(before[name]) + F.sum(F.coalesce(F.col(name), F.lit(0))).over(so_far)
    return files.join(done, "source_file", "left").select(
        "source_file",
        (F.col("load_order") + before["files"]).cast("int").alias("load_order"),
        *(F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in ("groups", "inserted", "updated", "unrouted")),
        *(total(name).cast("decimal(18,2)" if name == "published_net" else "long").alias(name) for name in TOTALS),
    )


def publish_sales(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Apply the files of ``lines`` that ``root`` has not seen yet, and return the report on all files applied so far.

    Below ``root`` stand ``sales`` (the yearly tables; read whole, it is the union over them), ``unrouted`` (groups of
    other document types), ``staging`` (groups on their way, empty after a run) and ``files`` (the report). The report
    is written last: a run that broke off before is repeated and stores the same rows again, so nothing is doubled.
    """
    log = read_if_there(spark, f"{root}/files")
    before = {"files": 0, **dict.fromkeys(TOTALS, 0)}
    if log is not None:
        lines = lines.join(log.select("source_file"), "source_file", "left_anti")
        last = log.orderBy(F.desc("load_order")).first()
        before = {"files": last.load_order, **{name: last[name] for name in TOTALS}}
    files = file_order(lines)
    if files.isEmpty():
        return log if log is not None else spark.createDataFrame([], REPORT)

    groups, stored = routed_groups(lines, files), read_if_there(spark, f"{root}/sales")
    if stored is not None:
        years = [row.year for row in groups.select("year").distinct().collect()]
        stored = stored.where(F.col("year").isin(years))
    # Written out first, since the tables that the histories begin with are about to be replaced.
    key_histories(groups, stored).write.mode("overwrite").parquet(f"{root}/staging")
    histories = spark.read.parquet(f"{root}/staging")
    tables = published_rows(histories).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    tables.partitionBy(*TABLE).parquet(f"{root}/sales")
    unrouted = histories.where("kind is null").select(*COLUMNS).withColumn("file", F.col("source_file"))
    unrouted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(f"{root}/unrouted")

    report = file_report(files, histories, before)
    end = report.orderBy(F.desc("load_order")).first()
    view_rows = sales_view(spark, root).count()
    if view_rows != end.invoice_rows + end.return_rows:
        raise RuntimeError(f"the view holds {view_rows} rows, its tables {end.invoice_rows} and {end.return_rows}")
    report.write.mode("append").parquet(f"{root}/files")
    spark.createDataFrame([], histories.schema).write.mode("overwrite").parquet(f"{root}/staging")
    return spark.read.parquet(f"{root}/files")


def sales_view(spark: SparkSession, root: str) -> DataFrame:
    """All yearly invoice and return tables as one."""
    return spark.read.schema(f"{SCHEMA}, year int, kind string").parquet(f"{root}/sales")


def unrouted_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of document types that belong to neither table."""
    return spark.read.schema(SCHEMA).parquet(f"{root}/unrouted")


def sales_publish_run(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish all exported sales files below ``root`` (by default a new folder) and report what each one did."""
    return publish_sales(spark, read_table(spark, base_dir, "invoice_lines"), root or new_run_folder(spark, "sales"))
