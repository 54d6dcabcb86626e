"""Shared pieces of the corpus operators: reading tables, written intermediates, ids."""
from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.session import work_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: ASCII white space, the only characters that separate words.
SPACE = r"\x20\x09-\x0D"

#: Size of a bit table of ids: 8 MB, for any number of ids.
TABLE_BITS = 26

#: Stands for a missing id where an order is needed: below every real id.
NO_ID = -(2 ** 63)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, a file or a folder in any store Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class _Tables:
    """Tables written since ``temporary_tables`` was entered, and the results among them."""

    def __init__(self) -> None:
        self.made: list[tuple[DataFrame, str]] = []
        self.kept: list[DataFrame] = []

    def keep(self, result: DataFrame) -> DataFrame:
        """Mark a table that ``written`` returned as a result: it outlives the others."""
        self.kept.append(result)
        return result


_open_tables: list[_Tables] = []


@contextmanager
def temporary_tables() -> Iterator[_Tables]:
    """Delete the tables that ``written`` makes inside, except those passed to ``keep``.

    Only a frame that was itself written and kept may leave the block. Kept tables belong to
    the block around, if there is one.
    """
    tables = _Tables()
    _open_tables.append(tables)
    try:
        yield tables
    finally:
        _open_tables.remove(tables)
        for table, path in tables.made:
            if not any(table is kept for kept in tables.kept):
                context = table.sparkSession.sparkContext
                place = context._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
            elif _open_tables:
                _open_tables[-1].made.append((table, path))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    This cuts the lineage like a checkpoint does, survives lost executors, and keeps
    wide intermediates compressed and columnar. Inside ``temporary_tables`` the table is
    deleted at the end of the block.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/growthframe-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    if _open_tables:
        _open_tables[-1].made.append((table, path))
    return table


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over all cores when the input has fewer splits than the cluster has cores.

    A table in one row group is read by one task; heavy work per text should not be. For
    tables as they are read: counting the splits of a join would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 < cores else df


def set_aside(df: DataFrame) -> tuple[list[F.Column], list[F.Column], dict[str, str]]:
    """The columns of ``df`` under names of their own, so that no working column can clash with them.

    Returns the renaming selection, the one that undoes it, and the new name of each column.
    """
    names = {name: f"own_{k}" for k, name in enumerate(df.columns)}
    return ([df[f"`{name}`"].alias(own) for name, own in names.items()],
            [F.col(own).alias(name) for name, own in names.items()], names)


def ascii_lower(column: F.Column) -> F.Column:
    """Lower-case A-Z alone."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: F.Column, body) -> F.Column:
    """``body(value)`` with ``value`` computed once, although ``body`` mentions it often."""
    return F.transform(F.array(value), body)[0]


def arrow_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                 most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most_bytes`` in each, to bound memory.

    A text longer than that comes alone; texts are never cut. NULL texts become empty.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = batch.column(at).fill_null("")
        batch = batch.set_column(at, column, texts)
        ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, ends[first] + most_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield batch.slice(first, last - first)
            first = last


def fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in pairs])


def _place(ids: np.ndarray) -> np.ndarray:
    return (ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def id_table(ids: DataFrame) -> np.ndarray:
    """A bit table of the one column of ``ids``, put together on the executors.

    It tells which rows a set of ids may concern before their texts are shuffled. Ids that
    share a bit with one of the set are taken along, and an exact step must follow.
    """
    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = _place(np.array(batch.column(0).drop_null()))
            yield pa.record_batch([pa.array(place >> 5), pa.array(np.int64(1) << (place & 31))], names=["word", "bit"])

    words = ids.mapInArrow(places, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def in_table(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = _place(ids)
    return (table[place >> 5] >> (place & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def may_be_in(table: np.ndarray):
    """A column function: whether an id may be in the table; False for NULL."""
    @F.pandas_udf("boolean")
    def check(ids: pd.Series) -> pd.Series:
        return pd.Series(in_table(table, ids.fillna(0).to_numpy(np.int64)) & ids.notna().to_numpy())

    return check
