"""Top-k selection."""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` over the whole frame, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task keeps its
    own k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", spread: int = 64) -> DataFrame:
    """The first k rows by ``order`` within each ``by`` group, numbered 1..k.

    Two levels, so a group with very many rows is never sorted in one task: rows
    are first split by a hash into ``spread`` sub-groups and only each
    sub-group's k best survive; the final ranking sorts at most k x spread rows
    per group. Exact, because a group's k best are among its sub-groups' k best.
    """
    sub = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    first = Window.partitionBy(*by, "_topk_sub").orderBy(*order)
    candidates = (df.withColumn("_topk_sub", sub).withColumn("_topk_r", F.row_number().over(first))
                  .where(F.col("_topk_r") <= k).drop("_topk_r", "_topk_sub"))
    w = Window.partitionBy(*by).orderBy(*order)
    return (candidates.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))
