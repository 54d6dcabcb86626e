"""Similarity join of documents on their sets of four-word shingles.

Two documents are linked when the Jaccard similarity of their sets is 0.85 or more. The
result names for every document the smallest id that links lead to.

1. Texts with equal sets are one class, so thousands of copies cost one row.
2. Sets that may be similar are found by the pigeonhole principle. Similar sets of a given size
   differ in few shingles; cut by hash into one part more than that, they agree in a part.
   Sets that agree in a part form a cell with whatever they are chained to.
3. Within cells, a blocked product of the document-by-shingle matrix accumulates the overlaps.
   Pairs that the set sizes rule out are given up early.

Parts that hold few shingles say little and would chain unlike documents, so they are left
out. Sets cut into few parts are cut several times in different ways instead. A pair exactly at
the threshold is missed with a probability below one in a hundred thousand, others more rarely.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.components import connected_components
from growthframe.llm.corpus import arrow_slices, fields, id_table, in_table, read_table, spread, temporary_tables, written
from growthframe.llm.set_products import links_in_cells, size_level
from growthframe.llm.word_hashes import mix, shingle_sets

WORDS = 4
SIMILAR_PERCENT = 85

SKETCH = fields(("doc_id", T.LongType()), ("n_shingles", T.LongType()), ("set_a", T.LongType()), ("set_b", T.LongType()),
                ("parts", T.ArrayType(T.LongType())))
SETS = fields(("doc_id", T.LongType()), ("shingles", T.ArrayType(T.LongType())))


def _cuts(level: int) -> tuple[int, int, int]:
    """For sets of up to a size level: parts, different ways to cut, and the fewest shingles of a part that counts."""
    largest = int(np.exp(size_level(SIMILAR_PERCENT) * (level + 1)))
    parts = 2 * largest * (100 - SIMILAR_PERCENT) // (100 + SIMILAR_PERCENT) + 1
    return parts, 3 if parts < 7 else 2 if parts < 13 else 1, 1 if parts < 32 else 3


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the parts of a sorted set, cut for sets of its own size level and of the next one."""
    level = int(np.log(len(shingles)) / size_level(SIMILAR_PERCENT))
    keys = []
    for size in (level, level + 1):
        parts, ways, fewest = _cuts(size)
        if parts == 1:
            continue  # such small sets are similar only if they are equal
        for way in range(ways):
            order = np.sort(mix(shingles + np.uint64(way))) if way else shingles
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(order), dtype=np.uint64)))
            ends = np.searchsorted(order, np.arange(1, parts, dtype=np.uint64) * np.uint64(2 ** 64 // parts))
            ends = np.concatenate(([0], ends, [len(order)]))
            full = np.diff(ends) >= fewest
            keys.append(mix((sums[ends[1:]] - sums[ends[:-1]])[full] + np.uint64(size * 8 + way + 1)))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrow_slices(batches):
        sets = shingle_sets(batch.column("text"), WORDS)
        keys = [part_keys(s) if len(s) else s for s in sets]
        digests = np.array([[s.sum(dtype=np.uint64) for s in sets], [mix(s).sum(dtype=np.uint64) for s in sets]], np.uint64)
        ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
        yield pa.record_batch([
            batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[0].view(np.int64)),
            pa.array(digests[1].view(np.int64)), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(keys).view(np.int64)))],
            names=SKETCH.names)


def _sets(needed: np.ndarray):
    """Full shingle sets of the documents in the table."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            batch = batch.filter(pa.array(in_table(needed, np.array(batch.column("doc_id").cast(pa.int64()).fill_null(0)))))
            if batch.num_rows:
                sets = shingle_sets(batch.column("text"), WORDS)
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(
                    ends, pa.array(np.concatenate(sets).view(np.int64)))], names=SETS.names)

    return run


def join_similar(docs: DataFrame) -> DataFrame:
    """Component of similar documents for every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id, n_shingles, component_id``, one row per input row; other columns are not
    read. A-Z are lower-cased and words are separated by ASCII white space. A text with fewer
    than four words has one shingle, its whole sequence. NULL and empty texts have none and are
    linked with nothing. Rows that repeat a ``doc_id`` are one document and share a component. A
    row without ``doc_id`` stays on its own, with a NULL component. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", "text")
    with temporary_tables() as tables:
        sketches = written(spread(docs).mapInArrow(_sketch, SKETCH), "join-sketches")
        known = sketches.where("doc_id is not null and n_shingles > 0")
        firsts = written(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.min("n_shingles").alias("n_shingles")),
                         "join-firsts")
        # the first document of a part is the first of its class, too, as equal sets have equal parts
        first = F.min("doc_id").over(Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
        stars = known.select("doc_id", F.explode("parts").alias("part")).select(first.alias("a"), F.col("doc_id").alias("b"))
        cells = connected_components(stars.where("a != b").distinct())
        classes = firsts.groupBy("first").agg(F.max("n_shingles").alias("n_shingles"))
        members = written(cells.select(F.col("component").alias("cell"), F.col("v").alias("first")).join(classes, "first").select(
            "cell", F.col("first").alias("doc_id"), "n_shingles"), "join-members")
        sets = spread(docs).mapInArrow(_sets(id_table(members.select("doc_id"))), SETS)
        links = links_in_cells(members, sets, SIMILAR_PERCENT)

        # a document that appears with several texts joins their classes
        owners = known.join(firsts.drop("n_shingles"), ["set_a", "set_b"]).select("doc_id", "first")
        several = owners.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b")
        owned = several.join(owners, "doc_id").select("a", F.col("first").alias("b"))
        components = connected_components(links.union(owned)).withColumnRenamed("v", "first")

        found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(
            firsts.drop("n_shingles"), ["set_a", "set_b"], "left").join(components, "first", "left")
        alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
        return tables.keep(written(found.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(
            F.coalesce("component", "first")).alias("component_id")), "join-result"))


def corpus_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of similar documents of a corpus folder."""
    return join_similar(read_table(spark, tables_dir, "documents"))
