"""Import of tips delivered as CSV and JSON files."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.session import reliable_checkpoint
from growthframe.sources.files import RAW, read_csv_files, read_json_files
from growthframe.sources.sinks import overwrite_table
from growthframe.sources.tables import RAW_SCHEMAS


def import_tips(spark: SparkSession, csv_path: str, json_path: str, quarantine: str) -> DataFrame:
    """Tips of both deliveries with ``file_format``; broken records go to the table ``quarantine``."""
    schema = RAW_SCHEMAS["advice_texts"]
    records = reliable_checkpoint(read_csv_files(spark, csv_path, schema).withColumn("file_format", F.lit("csv")).unionByName(
        read_json_files(spark, json_path, schema).withColumn("file_format", F.lit("json"))))
    overwrite_table(records.where(F.col(RAW).isNotNull()).select("file_format", RAW), quarantine)
    return records.where(F.col(RAW).isNull()).drop(RAW)
