"""Spark session settings used by the command line and the tests."""

from __future__ import annotations

import os
import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock (timestamps are stored
# without zone), adaptive execution for runtime re-planning of joins and
# skewed partitions, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "comarca",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's base settings.

    ``master`` defaults to the value already configured by ``spark-submit``;
    pass ``local[N]`` for a single-machine run.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(os.environ.get("COMARCA_LOG_LEVEL", "ERROR"))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    Jobs that keep progress (streams, published tables) write below it. It
    must name storage every executor sees; the library never picks a local
    temporary folder by itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Where a run without a target of its own keeps its tables: a new folder below ``spark.checkpoint.dir``.

    Only a session that names no such folder gets a temporary one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="comarca-")
    return f"{root.rstrip('/')}/{name}-{uuid4().hex}"
