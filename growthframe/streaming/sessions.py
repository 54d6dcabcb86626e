"""Streaming session ingest: arrivals are appended per micro-batch and merged once caught up.

Each micro-batch is reduced to its latest row per session and written to a folder of its
own, named by the batch id, so a replayed batch overwrites exactly what it wrote before. New
arrivals are then merged into the session table by the same rules as the batch ingest.
Rows that turn out invalid are kept aside and take part in later merges, so an older arrival
that comes later can't bring its session back, and files may come in any order.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.plans.sessions import CLEAN_SESSION_SCHEMA, latest_sessions, normalize_sessions
from growthframe.session import dataset_dir, reliable_checkpoint
from growthframe.sources.sinks import overwrite_partitions, overwrite_table, read_table_or_empty
from growthframe.sources.tables import RAW_SCHEMAS, TableSource
from growthframe.streaming.common import fs_ops, run_until_caught_up

COLUMNS = [f.name for f in CLEAN_SESSION_SCHEMA.fields]


def append_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write the latest arrivals of one micro-batch; a replay replaces them."""
    latest_sessions(batch).write.mode("overwrite").parquet(f"{root}/arrivals/batch_id={batch_id}")


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers of all folders ``name=number``."""
    return [int(d.removeprefix(f"{name}=")) for d in fs_ops(spark).list_dirs(folder) if d.startswith(f"{name}=")]


def _sides(resolved: DataFrame, root: str) -> list[tuple[DataFrame, str]]:
    """The rows of the session table and of the quarantine table, with their folders."""
    valid, bad = (resolved.where(side).drop("is_valid") for side in (F.col("is_valid"), ~F.col("is_valid")))
    return [(valid, f"{root}/table"), (bad.withColumn("reason", F.lit("session_end before session_start")), f"{root}/quarantine")]


def _merge(spark: SparkSession, fresh: DataFrame, root: str) -> None:
    """Merge resolved arrivals into both tables, rewriting only the months that hold their sessions."""
    fresh = reliable_checkpoint(fresh)
    stored = [read_table_or_empty(spark, f"{root}/{name}", CLEAN_SESSION_SCHEMA).withColumn("is_valid", F.lit(valid))
              for name, valid in (("table", True), ("quarantine", False))]
    stored = stored[0].unionByName(stored[1])
    before = stored.join(fresh.select("session_id"), "session_id", "left_semi")
    months = [r[0] for r in before.select("session_month").union(fresh.select("session_month")).distinct().collect()]
    merged = reliable_checkpoint(latest_sessions(stored.where(F.col("session_month").isin(months)).unionByName(fresh)))
    for rows, path in _sides(merged, root):
        overwrite_partitions(rows, path, "session_month", months)


def resolve_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Bring the session and quarantine tables, both by month, up to date with all arrivals; returns the former.

    Only arrivals since the last call are merged. One mark is set before the tables are written
    and another afterwards; where the second is missing, a run was stopped in between, and the
    tables are built anew from all arrivals.
    """
    batches = _numbers(spark, f"{root}/arrivals", "batch_id")
    begun, done = (max(_numbers(spark, f"{root}/merges", mark), default=-1) for mark in ("begun", "done"))
    last = max(batches, default=-1)
    sound = begun == done >= 0
    if not sound or last > done:
        fs_ops(spark).touch(f"{root}/merges/begun={last}/mark")
        if sound:
            new = [f"{root}/arrivals/batch_id={b}" for b in batches if b > done]
            arrivals = spark.read.schema(RAW_SCHEMAS["app_sessions"]).parquet(*new)
            _merge(spark, normalize_sessions(latest_sessions(arrivals)), root)
        else:
            arrivals = read_table_or_empty(spark, f"{root}/arrivals", RAW_SCHEMAS["app_sessions"])
            for rows, path in _sides(normalize_sessions(latest_sessions(arrivals)), root):
                overwrite_table(rows, path, ["session_month"])
        fs_ops(spark).touch(f"{root}/merges/done={last}/mark")
    return spark.read.schema(CLEAN_SESSION_SCHEMA).parquet(f"{root}/table")


def live_session_ingest(spark: SparkSession, tables_dir: str, stream_root: str | None = None,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Run the session stream until it has caught up and return the session table."""
    root = stream_root or dataset_dir(spark, tables_dir, "live_sessions")
    stream = TableSource(spark, tables_dir).stream("app_sessions", max_files_per_trigger)
    run_until_caught_up(stream, lambda df, batch_id: append_batch(df, batch_id, root), f"{root}/checkpoint",
                        "live_session_ingest")
    return resolve_arrivals(spark, root).select(*COLUMNS)
