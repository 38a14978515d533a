"""Continuous ingest of sales export files into the staging table.

Lines arrive in ``loaded_at`` order. Each micro-batch is appended to a
buffer (one folder per batch id, overwritten if the batch re-runs), and the list
of its files to ``arrivals``, so that finding complete files reads no lines. A file is
complete once a later file has started arriving (files are loaded one after
another); complete files are applied in (first loaded_at, source_file) order
by the same grouping and classification fold as the batch load, seeded with
the stored rows of the keys they touch, and the changed rows are appended
together with the list of applied files as one committed version (the table
is read as the last version of each key). ``finish`` applies what is left when the
stream is drained. Restarting at any point gives the same table and never
applies a file twice. Where lines arrive after their file was applied, the keys
of that file are folded anew from all lines of the applied files, so that the
table is the same as if the lines had come in time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from comarca.plans import sales_load
from comarca.plans.publish import current_version, publish, read_merged
from comarca.sources.tables import SCHEMAS
from comarca.streaming.common import applied_log, landing_stream, record_applied, run_until_drained

OUTPUT = ["customer_code", "seller_code", "product_code", "invoice_no", "doc_type", "sale_date",
          "quantity", "net_value", "cost", "source_file"]
ARRIVALS = "source_file string, file_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"


def file_times(lines: DataFrame) -> DataFrame:
    """Each file of ``lines`` with its first and last ``loaded_at``."""
    return lines.groupBy("source_file").agg(
        F.min("loaded_at").alias("file_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))


class SalesIngest:
    """State folders of one ingest: ``buffer`` (raw lines), ``arrivals`` (their files), ``staging`` (published table), ``checkpoint``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.buffer = f"{self.root}/buffer"
        self.arrivals = f"{self.root}/arrivals"
        self.staging = f"{self.root}/staging"
        self.summary = f"{self.root}/summary"
        self.checkpoint = f"{self.root}/checkpoint"

    # -- state
    def read_batches(self, path: str, schema: T.StructType | str) -> DataFrame | None:
        """What was stored below ``path`` with the ``batch`` of each row; None before the first batch."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def buffered(self, but: int | None = None) -> DataFrame | None:
        """The lines that have arrived, except for those of batch ``but``; None before the first batch."""
        lines = self.read_batches(self.buffer, SCHEMAS["invoice_lines"])
        if lines is None:
            return None
        return (lines if but is None else lines.where(F.col("batch") != but)).drop("batch")

    def arrived_files(self) -> DataFrame | None:
        """Each file that has arrived with its first and last ``loaded_at``; None before the first batch.

        Lines are read only of batches that were stored before there were lists of files.
        """
        lines, lists = self.read_batches(self.buffer, SCHEMAS["invoice_lines"]), self.read_batches(self.arrivals, ARRIVALS)
        if lines is None:
            return None
        first = None if lists is None else lists.agg(F.min("batch")).first()[0]
        if first is None:
            return file_times(lines)
        files = file_times(lines.where(F.col("batch") < first)).unionByName(lists.drop("batch"))
        return files.groupBy("source_file").agg(
            F.min("file_loaded_at").alias("file_loaded_at"), F.max("last_loaded_at").alias("last_loaded_at"))

    def pending_files(self, final: bool) -> DataFrame | None:
        files = self.arrived_files()
        if files is None:
            return None
        files = files.join(applied_log(self.spark, self.staging), "source_file", "left_anti")
        if not final:
            # files load one after another: a file is complete once a later file has started
            latest_start = files.agg(F.max("file_loaded_at")).first()[0]
            files = files.where(F.col("last_loaded_at") < F.lit(latest_start))
        return files

    # -- applying
    def apply_files(self, files: DataFrame) -> int:
        """Apply complete files on top of the stored table; returns the number of files applied."""
        chosen = files.select("source_file", "file_loaded_at").collect()
        if not chosen:
            return 0
        names = [r.source_file for r in chosen]
        lines = self.buffered().where(F.col("source_file").isin(*names))
        order = self.spark.createDataFrame([(r.source_file, r.file_loaded_at) for r in chosen],
                                           "source_file string, file_loaded_at timestamp_ntz")
        groups = sales_load.group_file_lines(sales_load.clean_sales_lines(lines))
        stored, last_version = None, current_version(self.spark, self.staging)
        if last_version is not None:
            # Kept on disk, since the stored rows are chosen by these keys too. Counted first, so that Spark knows when
            # they are few and does not shuffle the stored table for them.
            groups = groups.where("kept").persist(StorageLevel.DISK_ONLY)
            groups.count()
            stored = read_merged(self.spark, self.staging, sales_load.KEY, among=groups)
        replayed = sales_load.replay(groups, order, stored).persist()
        changed = sales_load.staging_from_replay(replayed)
        counts = (
            replayed.select(F.explode("actions").alias("a"))
            .groupBy(F.col("a.source_file").alias("source_file"))
            .agg(*[F.count_if(F.col("a.action") == a).alias(a) for a in ("new", "updated", "preserved", "identical")])
        )
        version = (last_version or 0) + 1
        record_applied(order, self.staging, version)
        counts.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(
            f"{self.summary}/version={version}")
        publish(changed, self.staging)
        replayed.unpersist()
        groups.unpersist()
        return len(names)

    def apply_late_lines(self, files: list[str]) -> None:
        """Fold the keys of applied ``files`` anew from every line of the applied files that has arrived.

        The counts in ``summary`` stay those of the first time that a file was applied.
        """
        lines = self.buffered().join(applied_log(self.spark, self.staging), "source_file", "left_semi")
        clean = sales_load.clean_sales_lines(lines)
        touched = clean.where(F.col("source_file").isin(files)).select(*sales_load.KEY).distinct()
        groups = sales_load.group_file_lines(clean.join(touched, sales_load.KEY, "left_semi"))
        publish(sales_load.staging_from_replay(sales_load.replay(groups, sales_load.file_order(lines))), self.staging)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch and apply what it completes. Lines delivered again after their file was applied are dropped."""
        applied = applied_log(self.spark, self.staging)
        file_times(batch).write.mode("overwrite").parquet(f"{self.arrivals}/batch={batch_id}")
        files = self.spark.read.schema(ARRIVALS).parquet(f"{self.arrivals}/batch={batch_id}")
        again = [row.source_file for row in files.join(applied, "source_file", "left_semi").collect()]
        late_files = []
        if again:
            of_applied = F.col("source_file").isin(again)
            late = batch.where(of_applied)
            known = self.buffered(but=batch_id)
            if known is not None:
                known = known.where(of_applied).select("source_file", "line_id")
                late = late.join(known, ["source_file", "line_id"], "left_anti").select(*batch.columns)
            late_files = [row.source_file for row in late.select("source_file").distinct().collect()]
            batch = batch.where(~F.coalesce(of_applied, F.lit(False))).unionByName(late)
        batch.write.mode("overwrite").parquet(f"{self.buffer}/batch={batch_id}")
        if late_files:
            self.apply_late_lines(late_files)
        pending = self.pending_files(final=False)
        if pending is not None:
            self.apply_files(pending)

    def finish(self) -> None:
        pending = self.pending_files(final=True)
        if pending is not None:
            self.apply_files(pending)

    def table(self) -> DataFrame:
        t = read_merged(self.spark, self.staging, sales_load.KEY)
        if t is None:
            return self.spark.createDataFrame([], sales_load.sales_staging(
                self.spark.createDataFrame([], SCHEMAS["invoice_lines"])).select(*OUTPUT).schema)
        return t.select(*OUTPUT)


def ingest_sales_files(spark: SparkSession, landing_dir: str, state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Drain the landing folder into the staging table and return the table."""
    ingest = SalesIngest(spark, state_dir)
    stream = landing_stream(spark, landing_dir, SCHEMAS["invoice_lines"], files_per_batch)
    run_until_drained(stream, ingest.handle, ingest.checkpoint, name=None)
    ingest.finish()
    return ingest.table()
