"""Numbering rows, and running totals, without putting a whole group in one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task. Here, rows are summed up per group and leading sort columns
first. That small table says how much comes before each of these parts, and
only the rows of one part are put in order together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: list[str], value: str, name: str = "before", groups: list[str] = ()) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows of the same ``groups`` that come earlier in ``order``.

    ``order`` (ascending, nulls first) must make the order total within a group. Null group values form their own
    groups.
    """
    part, last = [*groups, *order[:-1]], order[-1]
    earlier = Window.partitionBy(*groups).orderBy(*(order[:-1] or [F.lit(0)])).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*part).agg(F.sum(value).alias("_sum"))
    offsets = offsets.select(*part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*part).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = local.join(offsets, [local[c].eqNullSafe(offsets[c]) for c in part])
    return joined.select(*[local[c] for c in df.columns], (F.col("_offset") + F.col("_local")).alias(name))


def number_within_groups(df: DataFrame, groups: list[str], order: list[str], name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, … within each group of ``groups`` by ``order``, under the terms of ``running_total``."""
    before = running_total(df.withColumn("_one", F.lit(1)), order, "_one", "_before", groups)
    return before.select(*df.columns, (F.col("_before") + 1).cast("int").alias(name))
