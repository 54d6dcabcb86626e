"""Approximate metrics for fast dashboards.

Distinct counts use mergeable HyperLogLog sketches (Apache DataSketches, exact
while a sketch is still in its small-cardinality list mode), quantiles use
Spark's bounded-error ``percentile_approx``. Both are single-pass aggregations
whose per-group state has a fixed size however large the group grows.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.functions.text import norm_code
from growthframe.functions.time import utc_month
from growthframe.plans.payments import purchases
from growthframe.plans.sessions import SPAN_END, SPAN_START, first_touch, latest_sessions
from growthframe.sources.tables import TableSource

HLL_LG_K = 14          # 16k buckets: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_monthly_active_users(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Estimated MAU per month and acquisition channel, plus channel 'all', zero-filled."""
    raw = TableSource(spark, tables_dir).read("app_sessions")
    ft = first_touch(latest_sessions(raw, ["user_id", "session_start", "channel", "device", "region",
                                           "campaign_id"])).select("user_id", "channel")
    # one row per user and month, so that a user with very many sessions does not weigh on the join
    known = raw.where(F.col("user_id").isNotNull()).select(
        utc_month("session_start").alias("month"), "user_id").distinct()
    per_channel = (known.join(ft, "user_id").groupBy("month", "channel")
                   .agg(approx_distinct("user_id").alias("mau")))
    overall = known.groupBy("month").agg(approx_distinct("user_id").alias("mau")).withColumn("channel", F.lit("all"))
    channels = ft.select("channel").distinct().unionByName(spark.range(1).select(F.lit("all").alias("channel")))
    grid = channels.withColumn("month", F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1), F.expr("INTERVAL 1 MONTH"))))
    return (grid.join(per_channel.unionByName(overall), ["month", "channel"], "left")
            .select("month", "channel", F.coalesce("mau", F.lit(0)).cast("long").alias("mau")))


def approx_campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per campaign and UTC month."""
    raw = TableSource(spark, tables_dir).read("app_sessions", ["user_id", "campaign_id", "session_start"])
    s = raw.where(F.col("user_id").isNotNull() & F.col("campaign_id").isNotNull())
    return s.groupBy("campaign_id", utc_month("session_start").alias("month")).agg(
        approx_distinct("user_id").cast("long").alias("users_estimate"))


def approx_payment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase amounts per month and method."""
    p = purchases(TableSource(spark, tables_dir).read("payments"))
    agg = p.groupBy(utc_month("paid_at").alias("month"), "method").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("month", "method", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_items(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all units sold.

    Units per item are summed with a map-side combined aggregation, which is one
    pass and exact (zero error, within any stated bound); the threshold is a
    scalar subquery over the same totals.
    """
    lines = TableSource(spark, tables_dir).read("basket_lines", ["receipt_id", "line_no", "item_code", "quantity"])
    units = (lines.dropDuplicates(["receipt_id", "line_no"]).where(F.col("quantity") > 0)
             .groupBy(norm_code("item_code").alias("item_code")).agg(F.sum("quantity").cast("long").alias("units")))
    total = units.select(F.sum("units")).scalar()
    return units.where(F.col("units") >= total * share).select("item_code", F.col("units").alias("units_estimate"))
