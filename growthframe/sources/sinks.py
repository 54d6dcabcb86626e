"""Writing result tables.

All writes are overwrites, so a rerun of a job replaces what it wrote before
instead of appending a second copy. Monthly reports are partitioned by month and
replaced one partition at a time.
"""
from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``.

    A ``rebalance`` hint lets adaptive execution size the output files: rows of
    one table partition are kept together (a few files per month rather than one
    per shuffle task), while a partition larger than the advisory size is split.
    """
    df = df.hint("rebalance", *partition_by) if partition_by else df.hint("rebalance")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_split(df: DataFrame, flag: str, path: str, partition_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write rows once, partitioned by the boolean ``flag`` first, and return both sides as stored tables.

    Good and bad rows come from the same computation, which so runs once and keeps nothing in
    the executors' memory; reading either side touches only its own folders.
    """
    overwrite_table(df, path, [flag, *(partition_by or [])])
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.where(F.col(flag)).drop(flag), stored.where(~F.col(flag)).drop(flag)


def overwrite_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace exactly one partition ``column=value`` of the table at ``path``.

    The partition folder is overwritten statically, so a value with no rows
    leaves an empty partition and the other partitions are never touched.
    """
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()
    df.drop(column).hint("rebalance").write.mode("overwrite").format("parquet").save(f"{path}/{column}={value}")


def overwrite_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions ``column=value`` of all ``values`` with the rows of ``df``, and no others.

    One write replaces those that ``df`` has rows for; the rest become empty. ``df`` is read
    more than once and must not read the table itself.
    """
    filled = {row[0] for row in df.select(column).distinct().collect()}
    if filled:
        (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(path))
    for value in set(values) - filled:
        overwrite_partition(df.where("false"), path, column, value)


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table, or an empty frame of ``schema`` when it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small, bounded result as one CSV file with a header row."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
