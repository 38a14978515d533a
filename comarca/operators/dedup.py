"""Keep-one-row-per-key operators.

All of them are aggregations (``min_by``/``max_by`` over a struct of the
row), not ``row_number`` windows: the aggregate combines partially before
the shuffle, so a key holding a third of the table still ships one partial
row per map task instead of sorting the whole group inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: list[str | Column]) -> Column:
    cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def keep_first(df: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (nulls in the key group together)."""
    others = [c for c in df.columns if c not in key]
    picked = F.min_by(F.struct(*others), _order_struct(order)).alias("_row")
    return df.groupBy(*key).agg(picked).select(*key, "_row.*").select(*df.columns)


def keep_last(df: DataFrame, key: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``."""
    others = [c for c in df.columns if c not in key]
    picked = F.max_by(F.struct(*others), _order_struct(order)).alias("_row")
    return df.groupBy(*key).agg(picked).select(*key, "_row.*").select(*df.columns)


def drop_all_null_rows(df: DataFrame, ignore: list[str] = ()) -> DataFrame:
    """Remove rows whose columns (other than ``ignore``) are all null."""
    cols = [c for c in df.columns if c not in ignore]
    return df.dropna(how="all", subset=cols)


def drop_null_keys(df: DataFrame, key: list[str]) -> DataFrame:
    return df.dropna(how="any", subset=key)


def stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (position within the Parquet file) to a freshly read table.

    This is the order rows were written in, read from the file metadata, so
    "first row as stored" is deterministic under any partitioning.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
