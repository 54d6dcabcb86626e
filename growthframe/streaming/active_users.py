"""Distinct active users in sliding one-hour windows every 15 minutes, from the session stream.

Every row counts however late it arrives, so no watermark drops data. Each
micro-batch writes the distinct (window, user) and (window, session) memberships
it saw into a folder named by its batch id; exact distinct counts per window
are then a single aggregation over those memberships.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.session import dataset_dir
from growthframe.sources.tables import TableSource
from growthframe.streaming.common import fs_ops, run_until_caught_up

WINDOW = "1 hour"
SLIDE = "15 minutes"
MEMBER_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()),
                              T.StructField("user_id", T.LongType()), T.StructField("session_id", T.LongType())])


def memberships(sessions: DataFrame) -> DataFrame:
    """(window_start, window_end, user_id, session_id) for each sliding window holding a session start."""
    s = sessions.where(F.col("user_id").isNotNull())
    w = F.window("session_start", WINDOW, SLIDE)
    return s.select(w.start.alias("window_start"), w.end.alias("window_end"), "user_id", "session_id").distinct()


def live_active_users_window(spark: SparkSession, tables_dir: str, stream_root: str | None = None,
                             max_files_per_trigger: int = 1) -> DataFrame:
    """Run the session stream until caught up; active users and sessions per sliding window."""
    root = stream_root or dataset_dir(spark, tables_dir, "live_active_users")
    stream = TableSource(spark, tables_dir).stream("app_sessions", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        memberships(batch).write.mode("overwrite").parquet(f"{root}/members/batch_id={batch_id}")

    run_until_caught_up(stream, handle, f"{root}/checkpoint", "live_active_users_window")
    if not fs_ops(spark).list_dirs(f"{root}/members"):
        return spark.createDataFrame([], MEMBER_SCHEMA).select("window_start", "window_end").withColumn(
            "active_users", F.lit(0).cast("long")).withColumn("sessions", F.lit(0).cast("long"))
    m = spark.read.schema(MEMBER_SCHEMA).parquet(f"{root}/members")
    return m.groupBy("window_start", "window_end").agg(F.count_distinct("user_id").alias("active_users"),
                                                       F.count_distinct("session_id").alias("sessions"))
