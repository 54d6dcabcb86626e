"""Advertising spend: restated daily campaign reports resolved to the latest figure."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.functions.text import norm_label
from growthframe.operators.dedup import latest_per_key
from growthframe.session import dataset_dir, reliable_checkpoint
from growthframe.sources.sinks import overwrite_table, read_table_or_empty
from growthframe.sources.tables import TableSource

SPEND_SCHEMA = T.StructType([
    T.StructField("spend_date", T.DateType()), T.StructField("campaign_id", T.LongType()),
    T.StructField("channel", T.StringType()), T.StructField("cost", T.DecimalType(18, 2)),
    T.StructField("reported_at", T.TimestampType()), T.StructField("restatements", T.IntegerType())])


def resolve_reports(raw: DataFrame) -> DataFrame:
    """Latest report per (spend_date, campaign_id) with its restatement count; cost may be NULL."""
    latest = latest_per_key(raw, ["spend_date", "campaign_id"], "reported_at",
                            ["channel", "cost", "reported_at"])
    counts = raw.groupBy("spend_date", "campaign_id").agg((F.count(F.lit(1)) - 1).cast("int").alias("restatements"))
    return (latest.join(counts, ["spend_date", "campaign_id"])
            .select("spend_date", "campaign_id", norm_label("channel").alias("channel"), "cost",
                    "reported_at", "restatements"))


def resolved_spend(raw: DataFrame) -> DataFrame:
    """Resolved spend rows whose latest report has a cost."""
    return resolve_reports(raw).where(F.col("cost").isNotNull())


def ingest_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert resolved reports into the spend table; NULL-cost latest reports quarantined.

    Stored rows are merged with the new reports by (spend_date, campaign_id), the
    later ``reported_at`` winning, so reports arriving in later runs replace older
    figures and a rerun of the same input changes nothing. Latest reports without a cost
    are stored as well, in a history beside the table, so that no older report replaces them.
    """
    raw = TableSource(spark, tables_dir).read("ad_spend")
    fresh = resolve_reports(raw)
    table = dataset_dir(spark, tables_dir, "ad_spend")
    history = dataset_dir(spark, tables_dir, "ad_spend_history")
    stored = read_table_or_empty(spark, history, SPEND_SCHEMA)
    merged = latest_per_key(
        stored.select(*[c.name for c in SPEND_SCHEMA.fields]).unionByName(fresh),
        ["spend_date", "campaign_id"], F.struct("reported_at", "restatements"),
        ["channel", "cost", "reported_at", "restatements"])
    merged = reliable_checkpoint(merged)
    overwrite_table(merged, history)
    overwrite_table(merged.where(F.col("cost").isNotNull()), table)
    overwrite_table(fresh.where(F.col("cost").isNull()).withColumn("reason", F.lit("cost is NULL")),
                    dataset_dir(spark, tables_dir, "ad_spend_quarantine"))
    return spark.read.schema(SPEND_SCHEMA).parquet(table)
