"""Deduplication of raw feeds.

Both helpers are aggregations (``max_by`` / ``min`` over a struct), so each key is
resolved with one shuffle and a map-side partial aggregate: a key repeated
millions of times is collapsed before it crosses the network.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str | Column,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the largest ``order`` (ties: any, they are copies)."""
    keys = list(keys)
    cols = [c for c in (columns or df.columns) if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order_col).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the row smallest in the ``order`` columns (compared left to right)."""
    keys = list(keys)
    row = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                         *[F.col(c).alias(c) for c in columns])).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
