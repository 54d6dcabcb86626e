"""Payments: ingest, purchases, amount distributions, outliers and revenue trend."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.functions.text import norm_label
from growthframe.functions.time import months_between_idx, utc_month
from growthframe.operators.distribution import fixed_histogram, flag_outliers, quartile_summary
from growthframe.operators.tabular import enrich, time_trend
from growthframe.session import dataset_dir
from growthframe.sources.sinks import overwrite_split, overwrite_table
from growthframe.sources.tables import TableSource

SPAN_START = "2025-01-01"
SPAN_END = "2026-07-01"

CLEAN_PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("paid_at", T.TimestampType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()), T.StructField("method", T.StringType()),
    T.StructField("is_purchase", T.BooleanType()), T.StructField("paid_month", T.DateType())])


def purchases(raw: DataFrame) -> DataFrame:
    """Distinct succeeded payments with an amount: payment_id, user_id, paid_at, amount, method.

    Rows sharing a payment_id are copies, so filtering before deduplicating is exact
    and keeps failed attempts out of the shuffle.
    """
    return (raw.where((norm_label("status") == "succeeded") & F.col("amount").isNotNull())
            .select("payment_id", "user_id", "paid_at", "amount", norm_label("method").alias("method"))
            .dropDuplicates(["payment_id"]))


def clean_payments(raw: DataFrame) -> DataFrame:
    """One row per payment_id with normalised labels; ``amount`` may still be NULL."""
    return (raw.dropDuplicates(["payment_id"])
            .select("payment_id", "user_id", "paid_at", "amount",
                    norm_label("status").alias("status"), norm_label("method").alias("method"),
                    (norm_label("status") == "succeeded").alias("is_purchase"),
                    utc_month("paid_at").alias("paid_month")))


def ingest_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean payment table partitioned by paid_month; rows without amount quarantined.

    Both tables are overwritten, so a rerun replaces them. Returns the clean table.
    """
    every = clean_payments(TableSource(spark, tables_dir).read("payments")).withColumn("has_amount", F.col("amount").isNotNull())
    clean, bad = overwrite_split(every, "has_amount", dataset_dir(spark, tables_dir, "payments"), ["paid_month"])
    overwrite_table(bad.withColumn("reason", F.lit("amount is NULL")), dataset_dir(spark, tables_dir, "payments_quarantine"))
    return clean.select("payment_id", "user_id", "paid_at", "amount", "status", "method", "paid_month", "is_purchase")


def payment_amount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, mean and 1.5-IQR fences of purchase amounts per method."""
    p = purchases(TableSource(spark, tables_dir).read("payments"))
    q = quartile_summary(p, "amount", ["method"])
    return q.select("method", "n", "q1", "median", "q3", "mean", "lower_fence", "upper_fence",
                    (F.col("above_fence") + F.col("below_fence")).alias("outliers"))


def payment_amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 bins of width 100 over [0, 5000) plus under- and overflow bins."""
    p = purchases(TableSource(spark, tables_dir).read("payments"))
    h = fixed_histogram(spark, p, "amount", 0.0, 5000.0, 50)
    return h.select("bin", "lo", "hi", F.col("count").alias("purchases"), "share")


def payment_outliers(spark: SparkSession, tables_dir: str, frequent_over: int = 5) -> DataFrame:
    """Purchases above the 99th percentile of all purchases, or by users with many purchases."""
    p = purchases(TableSource(spark, tables_dir).read("payments"))
    per_user = p.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    flagged = (flag_outliers(p, "amount", 0.99, flag="big_amount", threshold="p99").join(per_user, "user_id")
               .withColumn("frequent_buyer", F.col("_n") > frequent_over))
    return (flagged.where(F.col("big_amount") | F.col("frequent_buyer"))
            .select("payment_id", "user_id", "amount", "p99", "big_amount", "frequent_buyer"))


def monthly_revenue(spark: SparkSession, purchases_df: DataFrame, start: str, end: str) -> DataFrame:
    """Purchases and revenue per UTC month in [start, end), zero-filled."""
    from growthframe.functions.time import calendar

    agg = purchases_df.groupBy(utc_month("paid_at").alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))
    grid = calendar(spark, start, end, "month", "month")
    return grid.join(agg, "month", "left").select(
        "month", F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))


def revenue_monthly_trend(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Monthly revenue, change on the previous month and a three-month moving average."""
    p = purchases(TableSource(spark, tables_dir).read("payments"))
    m = monthly_revenue(spark, p, start, end)
    t = time_trend(m, "month", "revenue", span=3)
    return t.select("month", "purchases", "revenue", F.col("change").alias("mom_change"), F.col("moving_avg").alias("ma3"))


def payments_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase with its user's acquisition channel and cohort, unmatched users flagged."""
    from growthframe.plans.sessions import first_touch, latest_sessions

    src = TableSource(spark, tables_dir)
    ft = first_touch(latest_sessions(src.read("app_sessions"), [
        "user_id", "session_start", "channel", "device", "region", "campaign_id"]))
    p = purchases(src.read("payments"))
    j = enrich(p, ft.select("user_id", "channel", "cohort_month"), ["user_id"], matched="matched", unique=True)
    return j.select("payment_id", "user_id", "paid_at", "amount", "channel", "cohort_month",
                    F.when(F.col("matched"), months_between_idx(utc_month("paid_at"), F.col("cohort_month")))
                    .alias("age_months"), "matched")
