"""Nightly pipeline: ingest stages then the monthly report refresh, resumable after a stop.

Each stage writes its tables (idempotent overwrites) and then a small marker
with its row counts. A rerun skips stages whose marker exists, so a stop at any
point resumes at the first unfinished stage and no table is written twice by one
run. Once all stages have finished, the next call starts a new run, which takes in what has
arrived since. A run log with stage timings is written next to the markers.
"""
from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from growthframe.plans import experiments, loyalty, payments, reports, sessions, spend
from growthframe.session import dataset_dir
from growthframe.sources.sinks import table_exists
from growthframe.streaming.common import fs_ops

STAGES = ["ingest_sessions", "ingest_payments", "ingest_ad_spend", "ingest_basket_lines", "ingest_exposures",
          "monthly_report_refresh"]
MARKER_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("rows_written", T.LongType()),
                              T.StructField("quarantined", T.LongType()), T.StructField("seconds", T.DoubleType()),
                              T.StructField("order", T.IntegerType())])


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count() if table_exists(spark, path) else 0


def _run_stage(spark: SparkSession, tables_dir: str, stage: str, month: str) -> tuple[int, int]:
    if stage == "monthly_report_refresh":
        return reports.monthly_report_refresh(spark, tables_dir, month).count(), 0
    job, quarantine = {
        "ingest_sessions": (sessions.ingest_sessions, "sessions_quarantine"),
        "ingest_payments": (payments.ingest_payments, "payments_quarantine"),
        "ingest_ad_spend": (spend.ingest_ad_spend, "ad_spend_quarantine"),
        "ingest_basket_lines": (loyalty.ingest_basket_lines, None),
        "ingest_exposures": (experiments.ingest_exposures, "assignments_quarantine"),
    }[stage]
    rows = job(spark, tables_dir).count()
    q = _count(spark, dataset_dir(spark, tables_dir, quarantine)) if quarantine else 0
    return rows, q


def nightly_refresh(spark: SparkSession, tables_dir: str, month: str = reports.DEFAULT_MONTH,
                    run_id: str | None = None) -> DataFrame:
    """Run the nightly stages for ``month``, or resume an unfinished run; one row per stage with its counts."""
    runs = dataset_dir(spark, tables_dir, "nightly", run_id or f"month={month}")
    last = max((int(name.removeprefix("run=")) for name in fs_ops(spark).list_dirs(runs)), default=0)
    finished = all(table_exists(spark, f"{runs}/run={last}/stages/{stage}/_SUCCESS") for stage in STAGES)
    run_dir = f"{runs}/run={last + finished}"
    for order, stage in enumerate(STAGES):
        marker = f"{run_dir}/stages/{stage}"
        if table_exists(spark, f"{marker}/_SUCCESS"):
            continue
        started = time.time()
        rows, quarantined = _run_stage(spark, tables_dir, stage, month)
        record = [(stage, rows, quarantined, time.time() - started, order)]
        spark.createDataFrame(record, MARKER_SCHEMA).coalesce(1).write.mode("overwrite").json(marker)
    done = spark.read.schema(MARKER_SCHEMA).json(f"{run_dir}/stages/*")
    log = done.select("stage", "seconds", "order").orderBy("order")
    log.coalesce(1).write.mode("overwrite").json(f"{run_dir}/run_log")
    return done.select("stage", "rows_written", "quarantined")


