"""Hourly purchase revenue from the payment stream with a 48-hour lateness rule.

A row is late when its ``paid_at`` is more than 48 hours before the largest
``paid_at`` among rows ingested strictly earlier. Each payment counts once, at its
first arrival.

Micro-batches only append the arrivals, reduced to one small row per payment, in folders
named by the batch id; a replayed batch overwrites its own folder, so restarts never double
count. Lateness is judged by ``ingested_at`` over all arrivals once the stream has caught up,
so files may come in any order: no row is lost to a watermark, and late rows go to a table of
their own. The running maximum is exact per row: a two-level scan over ``ingested_at`` (per
minute of arrival, plus carries from earlier minutes).
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.functions.text import norm_label
from growthframe.functions.time import utc_hour
from growthframe.session import dataset_dir, reliable_checkpoint
from growthframe.sources.sinks import overwrite_table, read_table_or_empty
from growthframe.sources.tables import TableSource
from growthframe.streaming.common import run_until_caught_up

LATENESS_US = 48 * 3600 * 1_000_000
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("paid_at", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2))])


def flag_late(rows: DataFrame) -> DataFrame:
    """Add ``late`` to payment rows: paid_at more than 48 h behind the max paid_at ingested strictly earlier."""
    r = rows.withColumn("_ing", F.unix_micros("ingested_at")).withColumn("_paid", F.unix_micros("paid_at")) \
            .withColumn("_chunk", F.floor(F.col("_ing") / F.lit(60_000_000)))
    within = Window.partitionBy("_chunk").orderBy("_ing").rangeBetween(Window.unboundedPreceding, -1)
    r = r.withColumn("_local", F.max("_paid").over(within))
    chunks = r.groupBy("_chunk").agg(F.max("_paid").alias("_cmax"))
    before = Window.partitionBy(F.lit(0)).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_carry", F.max("_cmax").over(before))  # one row per arrival minute
    r = r.join(chunks.select("_chunk", "_carry"), "_chunk")
    prior = F.greatest("_local", "_carry")
    return (r.withColumn("late", F.coalesce(F.col("_paid") < prior - F.lit(LATENESS_US), F.lit(False)))
            .drop("_ing", "_paid", "_chunk", "_local", "_carry"))


def first_arrivals(payments: DataFrame) -> DataFrame:
    """One row per payment: its first arrival."""
    rest = [f.name for f in ARRIVAL_SCHEMA.fields if f.name != "payment_id"]
    return payments.groupBy("payment_id").agg(F.min(F.struct(*rest)).alias("first")).select("payment_id", "first.*")


def live_revenue_hourly(spark: SparkSession, tables_dir: str, stream_root: str | None = None,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Run the payment stream until caught up; hourly purchases and revenue of on-time rows."""
    root = stream_root or dataset_dir(spark, tables_dir, "live_revenue")
    stream = TableSource(spark, tables_dir).stream("payments", max_files_per_trigger)
    run_until_caught_up(stream, lambda df, batch_id: first_arrivals(df).write.mode("overwrite").parquet(
        f"{root}/arrivals/batch_id={batch_id}"), f"{root}/checkpoint", "live_revenue_hourly")
    arrivals = first_arrivals(read_table_or_empty(spark, f"{root}/arrivals", ARRIVAL_SCHEMA))
    flagged = reliable_checkpoint(flag_late(arrivals))
    overwrite_table(flagged.where("late"), f"{root}/late")
    purchases = flagged.where(~F.col("late") & (norm_label("status") == "succeeded") & F.col("amount").isNotNull())
    return purchases.groupBy(utc_hour("paid_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast("decimal(18,2)").alias("revenue"))
