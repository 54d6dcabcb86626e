"""Items bought together: pairs on the same receipt, and how much more often than by chance."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.functions.stats import ratio
from growthframe.functions.text import norm_code
from growthframe.session import reliable_checkpoint
from growthframe.sources.tables import TableSource

#: Items of a receipt that are paired in one row; larger receipts are cut into blocks.
BLOCK = 128


def item_pairs(held: DataFrame, block: int = BLOCK) -> DataFrame:
    """``item_a, item_b, receipts`` from distinct ``held(receipt_id, item_code)``.

    The items of a receipt meet in one row and are paired there. A receipt with more than
    ``block`` items is cut into blocks by hash, and each pair of blocks is a row of its own, so
    no task handles a whole bulk order. Counts are combined before they are shuffled, so a
    pair found on most receipts costs one row per task.
    """
    large = held.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    blocks = F.coalesce(F.ceil(F.col("n") / block), F.lit(1)).cast("int")
    cut = held.join(large, "receipt_id", "left").select("receipt_id", "item_code", blocks.alias("blocks"), F.pmod(
        F.xxhash64("item_code"), blocks).cast("int").alias("own"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(
        "receipt_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("item_code", "own")).alias("items")).where(F.size("items") > 1)
    whole = F.col("i") == F.col("j")
    pairs = F.flatten(F.transform("items", lambda a: F.transform(
        F.filter("items", lambda b: (b["item_code"] > a["item_code"]) & (whole | (b["own"] != a["own"]))),
        lambda b: F.struct(a["item_code"].alias("item_a"), b["item_code"].alias("item_b")))))
    return met.select(F.explode(pairs).alias("pair")).groupBy("pair.item_a", "pair.item_b").agg(F.count(F.lit(1)).alias("receipts"))


def basket_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of items that share a receipt, with support, confidence both ways and lift."""
    lines = TableSource(spark, tables_dir).read("basket_lines", ["receipt_id", "line_no", "item_code", "quantity"])
    held = reliable_checkpoint(lines.dropDuplicates(["receipt_id", "line_no"]).where(F.col("quantity") > 0).select(
        "receipt_id", norm_code("item_code").alias("item_code")).where(F.col("item_code").isNotNull()).distinct())
    items = held.groupBy("item_code").agg(F.count(F.lit(1)).alias("n"))
    total = held.select(F.count_distinct("receipt_id")).scalar()
    both = item_pairs(held).join(items.select(F.col("item_code").alias("item_a"), F.col("n").alias("receipts_a")), "item_a").join(
        items.select(F.col("item_code").alias("item_b"), F.col("n").alias("receipts_b")), "item_b")
    n, a, b = (F.col(c) for c in ("receipts", "receipts_a", "receipts_b"))
    return both.select("item_a", "item_b", "receipts", "receipts_a", "receipts_b", ratio(n, total).alias("support"),
                       ratio(n, a).alias("confidence_ab"), ratio(n, b).alias("confidence_ba"),
                       ratio(n.cast("double") * total, a.cast("double") * b).alias("lift"))
