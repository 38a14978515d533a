"""Cutting a plan in two with data that outlives the executors that made it."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ready_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder of ``spark.checkpoint.dir``; only where none is named, make one of our own."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="comarca-checkpoints-"))


def cut(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the checkpoint folder and go on from there.

    What follows never recomputes it, and a lost executor takes nothing along.
    Spark deletes the files once nothing refers to them.
    """
    ready_checkpoints(frame.sparkSession)
    return frame.checkpoint()


def sent_along(frame: DataFrame, most_rows: int = 200_000) -> DataFrame:
    """A side of a join, of a few narrow columns, that is copied to every task if it has no more than
    ``most_rows``; else it is joined by its key. It is counted here, so it should be cheap to read."""
    return F.broadcast(frame) if frame.limit(most_rows + 1).count() <= most_rows else frame
