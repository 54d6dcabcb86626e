"""Helpers shared by the streaming jobs."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthframe.sources.sinks import table_exists


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str):
    """Process everything available now through ``handler(batch_df, batch_id)`` and stop.

    The checkpoint records committed batches; restarting with the same checkpoint
    resumes after the last committed batch and replays an uncommitted one.
    """
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def fs_ops(spark: SparkSession):
    """Hadoop FileSystem operations for the commit protocol (work on any shared file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def path(p: str):
        return jvm.org.apache.hadoop.fs.Path(p)

    def fs(p: str):
        return path(p).getFileSystem(conf)

    class Ops:
        @staticmethod
        def exists(p: str) -> bool:
            return table_exists(spark, p)

        @staticmethod
        def delete(p: str) -> None:
            fs(p).delete(path(p), True)

        @staticmethod
        def list_dirs(p: str) -> list[str]:
            if not table_exists(spark, p):
                return []
            return [s.getPath().getName() for s in fs(p).listStatus(path(p)) if s.isDirectory()]

        @staticmethod
        def touch(p: str) -> None:
            fs(p).create(path(p), True).close()

    return Ops
