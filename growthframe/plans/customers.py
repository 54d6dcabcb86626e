"""One record per customer across the app, payments, loyalty cards, store receipts and the club.

The stored table is built once and then kept up to date: an update finds the customers whom
new rows concern and rebuilds only their records.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.functions.text import norm_label
from growthframe.functions.time import utc_ts
from growthframe.plans.loyalty import priced_lines, receipts
from growthframe.plans.payments import purchases
from growthframe.plans.sessions import latest_sessions
from growthframe.session import dataset_dir, reliable_checkpoint
from growthframe.sources.sinks import overwrite_table
from growthframe.sources.tables import TableSource

PROFILE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("channel", T.StringType()), T.StructField("sessions", T.LongType()),
    T.StructField("purchases", T.LongType()), T.StructField("revenue", T.DecimalType(18, 2)), T.StructField("cards", T.LongType()),
    T.StructField("receipts", T.LongType()), T.StructField("store_spend", T.DecimalType(18, 2)), T.StructField("club_member", T.BooleanType()),
    T.StructField("last_active_at", T.TimestampType())])


def build_profiles(src: TableSource, only: DataFrame | None = None) -> DataFrame:
    """Profiles of all customers, or of those in ``only(customer_id)``.

    Every source is summed up per customer first, so that joining them multiplies nothing and
    one more aggregation merges all five. Receipts are summed up per card before their owner
    is looked up.
    """
    def of(df: DataFrame, key: str) -> DataFrame:
        df = df.where(F.col(key).isNotNull())
        return df if only is None else df.join(only.select(F.col("customer_id").alias(key)), key, "left_semi")

    def rows(df: DataFrame, **values) -> DataFrame:
        return df.select("customer_id", *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA.fields[1:]])

    count = F.count(F.lit(1))
    sessions = latest_sessions(of(src.read("app_sessions"), "user_id"), ["user_id", "session_start", "channel"]).groupBy(
        F.col("user_id").alias("customer_id")).agg(
        F.min(F.struct("session_start", "session_id", norm_label("channel").alias("channel")))["channel"].alias("channel"),
        count.alias("n"), F.max("session_start").alias("last"))
    bought = purchases(of(src.read("payments"), "user_id")).groupBy(F.col("user_id").alias("customer_id")).agg(
        count.alias("n"), F.sum("amount").alias("paid"), F.max("paid_at").alias("last"))
    payers = of(src.read("payments", ["user_id"]), "user_id").select(F.col("user_id").alias("customer_id")).distinct()
    cards = of(src.read("loyalty_cards", ["card_id", "customer_id"]), "customer_id")
    lines = src.read("basket_lines")
    if only is not None:  # a receipt's lines may differ in their card, so whole receipts are taken
        theirs = lines.join(cards, "card_id", "left_semi").select("receipt_id").distinct()
        lines = lines.join(theirs, "receipt_id", "left_semi")
    per_card = receipts(priced_lines(lines, src.read("price_list"))).where("is_member").groupBy("card_id").agg(
        count.alias("n"), F.sum("total").alias("spent"), F.max("bought_at").alias("last"))
    members = of(src.read("member_profiles", ["user_id"]), "user_id").select(F.col("user_id").alias("customer_id")).distinct()

    c = F.col
    merged = (rows(sessions, channel=c("channel"), sessions=c("n"), last_active_at=c("last"))
              .unionByName(rows(bought, purchases=c("n"), revenue=c("paid"), last_active_at=c("last"))).unionByName(rows(payers))
              .unionByName(rows(cards, cards=F.lit(1)))
              .unionByName(rows(cards.join(per_card, "card_id"), receipts=c("n"), store_spend=c("spent"), last_active_at=c("last")))
              .unionByName(rows(members, club_member=F.lit(True))))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast(PROFILE_SCHEMA[name].dataType).alias(name)
    return merged.groupBy("customer_id").agg(
        F.max("channel").alias("channel"), *map(total, ("sessions", "purchases", "revenue", "cards", "receipts", "store_spend")),
        F.coalesce(F.max("club_member"), F.lit(False)).alias("club_member"), F.max("last_active_at").alias("last_active_at"))


def changed_customers(src: TableSource, since: str) -> DataFrame:
    """Customers with a row that arrived or happened at ``since`` or later in any source."""
    cut = utc_ts(since)
    cards = src.read("loyalty_cards")
    bought = src.read("basket_lines").where(F.col("bought_at") >= cut).select("card_id").distinct()
    parts = [src.read("app_sessions").where(F.col("ingested_at") >= cut).select("user_id"),
             src.read("payments").where(F.col("ingested_at") >= cut).select("user_id"),
             src.read("member_profiles").where(F.col("snapshot_date") >= cut.cast("date")).select("user_id"),
             cards.where((F.col("issued_at") >= cut) | (F.col("closed_at") >= cut)).select("customer_id"),
             cards.join(bought, "card_id", "left_semi").select("customer_id")]
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.select(F.col("user_id").alias("customer_id")).where("customer_id is not null").distinct()


def update_profiles(spark: SparkSession, tables_dir: str, since: str) -> DataFrame:
    """Bring the stored customer table up to date with all rows since ``since``; returns the table.

    Receipts and club snapshots carry no arrival time. They are found by their own date, so
    ``since`` should reach back as far as such rows may be late.
    """
    src = TableSource(spark, tables_dir)
    table = dataset_dir(spark, tables_dir, "customers")
    changed = reliable_checkpoint(changed_customers(src, since))
    stored = spark.read.schema(PROFILE_SCHEMA).parquet(table)
    merged = stored.join(changed, "customer_id", "left_anti").unionByName(build_profiles(src, changed))
    overwrite_table(reliable_checkpoint(merged), table)
    return spark.read.schema(PROFILE_SCHEMA).parquet(table)


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the customer table from all sources, store it and return it."""
    table = dataset_dir(spark, tables_dir, "customers")
    overwrite_table(build_profiles(TableSource(spark, tables_dir)), table)
    return spark.read.schema(PROFILE_SCHEMA).parquet(table)
