"""Merge policies between a stored table (target) and an incoming batch (source).

Parquet tables have no ``MERGE INTO``, so every policy is expressed as one
aggregation over the union of both sides, keyed by the merge key: each key's
target and source values are picked with conditional ``min_by``/``sum``
aggregates, then the policy chooses between them. One shuffle per merge and
no join, whatever the key skew (the aggregates combine map-side).

Policies
--------
``insert_ignore``    stored rows always win; only unseen keys are added.
``upsert``           the source replaces whole rows of keys it carries.
``update_columns``   matched keys take only the listed columns from the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLICIES = ("insert_ignore", "upsert", "update_columns")


def side_values(
    rows: DataFrame,
    key: list[str],
    is_source: Column,
    sums: list[str],
    firsts: list[str],
    order: str = "line_id",
) -> DataFrame:
    """Per key and side: presence flag, ``sums`` (null when all null) and ``firsts`` (value at the lowest ``order``).

    Columns are ``t_<name>`` / ``s_<name>`` plus ``t_has`` / ``s_has``.
    """
    aggs = []
    for prefix, cond in (("t", ~is_source), ("s", is_source)):
        aggs.append(F.max(F.when(cond, F.lit(True))).alias(f"{prefix}_has"))
        for c in sums:
            aggs.append(F.sum(F.when(cond, F.col(c))).alias(f"{prefix}_{c}"))
        if firsts:
            aggs.append(F.min_by(F.struct(*firsts), F.when(cond, F.col(order))).alias(f"{prefix}_first"))
    out = rows.groupBy(*key).agg(*aggs)
    return out.select(
        *key, "t_has", "s_has",
        *[F.col(f"{p}_{c}") for p in ("t", "s") for c in sums],
        *[F.col(f"{p}_first.{c}").alias(f"{p}_{c}") for p in ("t", "s") for c in firsts],
    )


def apply_policy(
    sides: DataFrame, key: list[str], columns: list[str], policy: str, update: list[str] = (),
) -> DataFrame:
    """Pick each output column from the target or the source side according to ``policy``."""
    t_has = F.coalesce(F.col("t_has"), F.lit(False))
    s_has = F.coalesce(F.col("s_has"), F.lit(False))
    picked = []
    for c in columns:
        t, s = F.col(f"t_{c}"), F.col(f"s_{c}")
        if policy == "insert_ignore":
            v = F.when(t_has, t).otherwise(s)
        elif policy == "upsert":
            v = F.when(s_has, s).otherwise(t)
        elif policy == "update_columns":
            v = F.when(s_has & (~t_has | F.lit(c in update)), s).otherwise(t)
        else:
            raise ValueError(f"unknown merge policy {policy!r}; expected one of {POLICIES}")
        picked.append(v.alias(c))
    return sides.select(*key, *picked)
