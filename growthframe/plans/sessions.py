"""App sessions: ingest, acquisition (first touch), active users, visits, UTM fields.

The raw feed carries exact re-sent copies and re-sends with a later end; the
latest arrival per session_id is the truth. Resolution is an aggregation
(``max_by`` on ``ingested_at``), so the monitoring account that holds a tenth of
all rows is collapsed map-side instead of landing in one task.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.functions.stats import ratio
from growthframe.functions.text import norm_label, strip
from growthframe.functions.time import (calendar, seconds_between, utc_date, utc_month, week_start)
from growthframe.operators.dedup import latest_per_key
from growthframe.operators.distribution import column_profile, exact_quantiles
from growthframe.operators.tabular import crosstab
from growthframe.session import dataset_dir
from growthframe.sources.sinks import overwrite_split, overwrite_table
from growthframe.sources.tables import TableSource

SPAN_START = "2025-01-01"
SPAN_END = "2026-07-01"  # exclusive
VISIT_GAP_MINUTES = 30
CHUNK = 3_600_000_000  # an hour in microseconds

CLEAN_SESSION_SCHEMA = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("device", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("campaign_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()), T.StructField("session_end", T.TimestampType()),
    T.StructField("duration_s", T.DoubleType()), T.StructField("page_views", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("session_month", T.DateType())])


# ---------------------------------------------------------------- building blocks

def latest_sessions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per session_id: its latest arrival."""
    return latest_per_key(raw, ["session_id"], "ingested_at", columns)


def normalize_sessions(latest: DataFrame) -> DataFrame:
    """Clean columns of resolved sessions, plus an ``is_valid`` flag (end not before start)."""
    return latest.select(
        "session_id", "user_id", norm_label("device").alias("device"), "region",
        norm_label("channel").alias("channel"), "campaign_id", "session_start", "session_end",
        seconds_between("session_end", "session_start").cast("double").alias("duration_s"),
        "page_views", "ingested_at", utc_month("session_start").alias("session_month"),
        (F.col("session_end").isNull() | (F.col("session_end") >= F.col("session_start"))).alias("is_valid"))


def first_touch(sessions: DataFrame) -> DataFrame:
    """One row per known user from their first session (earliest start, then smaller id).

    Output: user_id, first_session_at, cohort_month, channel, device, region,
    campaign_id, sessions. ``sessions`` must already be one row per session_id.
    """
    first = F.min(F.struct("session_start", "session_id", norm_label("channel").alias("channel"),
                           norm_label("device").alias("device"), "region", "campaign_id")).alias("f")
    agg = (sessions.where(F.col("user_id").isNotNull())
           .groupBy("user_id").agg(first, F.count(F.lit(1)).alias("sessions")))
    return agg.select("user_id", F.col("f.session_start").alias("first_session_at"),
                      utc_month("f.session_start").alias("cohort_month"), "f.channel", "f.device",
                      "f.region", "f.campaign_id", "sessions")


def user_activity(raw: DataFrame, grain: str) -> DataFrame:
    """Distinct (period, user_id) pairs of sessions with a known user; grain day, week or month."""
    day = utc_date("session_start")
    period = {"day": day, "week": week_start(day), "month": F.trunc(day, "month")}[grain]
    return (raw.where(F.col("user_id").isNotNull())
            .select(period.alias("period"), "user_id").distinct())


def active_users(spark: SparkSession, raw: DataFrame, grain: str, start: str, end: str) -> DataFrame:
    """Distinct active users per period in [start, end), zero-filled: period, users."""
    counts = user_activity(raw, grain).groupBy("period").agg(F.count(F.lit(1)).alias("users"))
    grid = calendar(spark, start, end, grain, "period")
    return grid.join(counts, "period", "left").select("period", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def sessionize(sessions: DataFrame, gap_minutes: int = VISIT_GAP_MINUTES) -> DataFrame:
    """Merge each user's sessions into visits split by more than ``gap_minutes`` of inactivity.

    A session joins the current visit when it starts at most ``gap_minutes`` after
    the largest end so far. The running maximum and the visit counter are two-level
    scans: exact within each (user, hour) chunk, with carries from the chunk
    summaries, so a user with a huge history is spread over many tasks.
    Output: user_id, visit_start, visit_end, sessions, page_views.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    s = (sessions.where(F.col("user_id").isNotNull())
         .select("user_id", "session_id", "page_views",
                 F.unix_micros("session_start").alias("s_us"),
                 F.unix_micros(F.coalesce("session_end", "session_start")).alias("e_us"),
                 F.floor(F.unix_micros("session_start") / CHUNK).alias("chunk")))
    in_chunk = Window.partitionBy("user_id", "chunk").orderBy("s_us", "session_id")
    s = s.withColumn("local_prev_max", F.max("e_us").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = s.groupBy("user_id", "chunk").agg(F.max("e_us").alias("chunk_max"))
    by_chunk = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("carry_max", F.max("chunk_max").over(by_chunk))
    s = s.join(chunks.select("user_id", "chunk", "carry_max"), ["user_id", "chunk"])
    prev_max = F.greatest("local_prev_max", "carry_max")
    s = s.withColumn("new_visit", F.when(prev_max.isNull() | (F.col("s_us") > prev_max + F.lit(gap_us)), 1).otherwise(0))
    s = s.withColumn("local_visits", F.sum("new_visit").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    opened = s.groupBy("user_id", "chunk").agg(F.sum("new_visit").alias("chunk_new"))
    opened = opened.withColumn("visit_offset", F.coalesce(F.sum("chunk_new").over(by_chunk), F.lit(0)))
    s = s.join(opened.select("user_id", "chunk", "visit_offset"), ["user_id", "chunk"])
    s = s.withColumn("visit_no", F.col("visit_offset") + F.col("local_visits"))
    visits = s.groupBy("user_id", "visit_no").agg(
        F.min("s_us").alias("s"), F.max("e_us").alias("e"), F.count(F.lit(1)).alias("sessions"),
        F.sum("page_views").cast("long").alias("page_views"))
    return visits.select("user_id", F.timestamp_micros("s").alias("visit_start"),
                         F.timestamp_micros("e").alias("visit_end"), "sessions", "page_views")


UTM_FIELDS = ("utm_source", "utm_medium", "utm_campaign")
UTM_SCHEMA = T.ArrayType(T.StructType([*[T.StructField(name, T.StringType()) for name in UTM_FIELDS],
                                       T.StructField("seal", T.LongType())]))


def parse_utm(sessions: DataFrame) -> DataFrame:
    """Typed UTM fields from the JSON payload; ``is_malformed`` when it is not a complete object.

    The parser does not look at text after the end of a value. The payload is therefore read as
    the first of two elements, the second holding a hash of it: a payload that closes the array
    early, or holds more than one value, does not leave the hash in second and last place.
    """
    seal = F.xxhash64("utm")
    parsed = F.from_json(F.concat(F.lit("["), F.col("utm"), F.lit(',{"seal":'), seal.cast("string"), F.lit("}]")), UTM_SCHEMA,
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    df = sessions.where(F.col("utm").isNotNull()).withColumn("_all", parsed).withColumn("_p", F.get("_all", F.lit(0)))
    sealed = (F.size("_all") == 2) & (F.get("_all", F.lit(1))["seal"] == seal)
    bad = F.col("_p").isNull() | ~F.coalesce(sealed, F.lit(False)) | ~strip("utm").startswith("{")
    return df.select("session_id", "utm", bad.alias("is_malformed"),
                     *[F.when(~bad, F.col(f"_p.{c}")).alias(c) for c in UTM_FIELDS])


# ---------------------------------------------------------------- jobs

def ingest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean session table: latest row per session, normalised labels, duration.

    Writes the table partitioned by session_month (overwritten, so reruns are
    idempotent) and sets sessions that end before they start aside in a
    quarantine table with the reason. Returns the written clean table.
    """
    raw = TableSource(spark, tables_dir).read("app_sessions")
    clean, bad = overwrite_split(normalize_sessions(latest_sessions(raw)), "is_valid", dataset_dir(spark, tables_dir, "sessions"),
                                 ["session_month"])
    overwrite_table(bad.withColumn("reason", F.lit("session_end before session_start")),
                    dataset_dir(spark, tables_dir, "sessions_quarantine"))
    return clean.select(CLEAN_SESSION_SCHEMA.names)


def user_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisition attributes from each user's first session plus a buying summary."""
    from growthframe.plans.payments import purchases

    src = TableSource(spark, tables_dir)
    ft = first_touch(latest_sessions(src.read("app_sessions"), [
        "user_id", "session_start", "channel", "device", "region", "campaign_id"]))
    buys = purchases(src.read("payments")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"),
        F.min("paid_at").alias("first_purchase_at"))
    return (ft.join(buys, "user_id", "left")
            .select("user_id", "first_session_at", "cohort_month", "channel", "device", "region",
                    "campaign_id", "sessions", F.coalesce("purchases", F.lit(0)).alias("purchases"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                    "first_purchase_at"))


def daily_active_users(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """DAU for every UTC day from ``start`` until before ``end``, days without activity as 0."""
    raw = TableSource(spark, tables_dir).read("app_sessions", ["user_id", "session_start"])
    return active_users(spark, raw, "day", start, end).select(
        F.col("period").alias("day"), F.col("users").alias("dau"))


def weekly_active_users(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """WAU per Monday-based UTC week covering ``start`` until before ``end``."""
    raw = TableSource(spark, tables_dir).read("app_sessions", ["user_id", "session_start"])
    return active_users(spark, raw, "week", start, end).select(
        F.col("period").alias("week_start"), F.col("users").alias("wau"))


def monthly_active_users(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """MAU per UTC month, overall (channel 'all') and per acquisition channel, zero-filled."""
    src = TableSource(spark, tables_dir)
    raw = src.read("app_sessions")
    ft = first_touch(latest_sessions(raw, ["user_id", "session_start", "channel", "device", "region",
                                           "campaign_id"])).select("user_id", "channel")
    months = user_activity(raw, "month")
    per_channel = months.join(ft, "user_id").groupBy("period", "channel").agg(F.count(F.lit(1)).alias("mau"))
    overall = months.groupBy("period").agg(F.count(F.lit(1)).alias("mau")).withColumn("channel", F.lit("all"))
    channels = ft.select("channel").distinct().unionByName(spark.range(1).select(F.lit("all").alias("channel")))
    grid = channels.withColumn("period", F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1), F.expr("INTERVAL 1 MONTH"))))
    counts = per_channel.unionByName(overall)
    return (grid.join(counts, ["period", "channel"], "left")
            .select(F.col("period").alias("month"), "channel",
                    F.coalesce("mau", F.lit(0)).cast("long").alias("mau")))


def sticky_factor(spark: SparkSession, tables_dir: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Average DAU over each month's calendar days divided by that month's MAU."""
    raw = TableSource(spark, tables_dir).read("app_sessions", ["user_id", "session_start"])
    dau = active_users(spark, raw, "day", start, end)
    avg_dau = dau.groupBy(F.trunc("period", "month").alias("month")).agg(F.avg("users").alias("avg_dau"))
    mau = active_users(spark, raw, "month", start, end).select(
        F.col("period").alias("month"), F.col("users").alias("mau"))
    return (avg_dau.join(mau, "month")
            .select("month", "avg_dau", "mau", ratio(F.col("avg_dau"), F.col("mau")).alias("sticky")))


def session_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session length and depth per UTC month and device over complete, valid sessions."""
    raw = TableSource(spark, tables_dir).read("app_sessions")
    s = normalize_sessions(latest_sessions(raw, ["user_id", "device", "region", "channel", "campaign_id",
                                                 "session_start", "session_end", "page_views", "ingested_at"]))
    s = s.where(F.col("session_end").isNotNull() & F.col("is_valid"))
    s = s.withColumnRenamed("session_month", "month")
    agg = s.groupBy("month", "device").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("duration_s").alias("avg_duration_s"),
        F.avg("page_views").alias("avg_page_views"),
        F.count("user_id").alias("_known"), F.count_distinct("user_id").alias("_users"))
    med = exact_quantiles(s, "duration_s", ["month", "device"], [0.5], ["median_duration_s"]).drop("n")
    return agg.join(med, ["month", "device"], "left").select("month", "device", "sessions", "avg_duration_s", "median_duration_s", "avg_page_views",
                      ratio(F.col("_known"), F.col("_users")).alias("sessions_per_user"))


def visit_sessionization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per user: sessions merged across gaps of at most 30 minutes."""
    raw = TableSource(spark, tables_dir).read("app_sessions")
    s = normalize_sessions(latest_sessions(raw, ["user_id", "device", "region", "channel", "campaign_id",
                                                 "session_start", "session_end", "page_views", "ingested_at"]))
    return sessionize(s.where("is_valid"))


def channel_region_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by acquisition channel and region with row and column shares."""
    raw = TableSource(spark, tables_dir).read("app_sessions")
    ft = first_touch(latest_sessions(raw, ["user_id", "session_start", "channel", "device", "region",
                                           "campaign_id"]))
    users = ft.select("channel", F.coalesce("region", F.lit("unknown")).alias("region"))
    return crosstab(users, "channel", "region", "users")


def parse_session_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTM fields of each resolved session with a payload; malformed payloads also written aside."""
    raw = TableSource(spark, tables_dir).read("app_sessions", ["session_id", "utm", "ingested_at"])
    parsed = parse_utm(latest_sessions(raw, ["utm"]))
    overwrite_table(parsed.where("is_malformed").select("session_id", F.col("utm").alias("raw_utm")),
                    dataset_dir(spark, tables_dir, "utm_malformed"))
    return parsed.select("session_id", "utm_source", "utm_medium", "utm_campaign", "is_malformed")


def data_profile_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the raw session feed, copies included."""
    return column_profile(TableSource(spark, tables_dir).read("app_sessions"))
