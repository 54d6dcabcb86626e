"""Passages that documents share, by content-defined chunking.

A gear hash rolls over the bytes of a text, and a chunk ends where the hash is the largest
within some bytes on either side. Cuts depend on nearby bytes only, so an insertion moves
the chunks after it without changing them. Chunks are deduplicated by digest: one that
occurs in several documents belongs to the first of them, which always keeps it. Shared
chunks side by side form a passage, wherever else each of them occurs.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.corpus import NO_ID, arrow_slices, fields, read_table, set_aside, spread, written
from growthframe.llm.word_hashes import mix, span_hashes, text_bytes

#: Bytes that the rolling hash covers, and bytes to either side without a larger hash:
#: chunks have REACH bytes at least, and twice that on average.
WINDOW, REACH = 16, 20
#: Chunks are this long at most, even where the bytes repeat so that no hash stands out.
MOST = 256
#: Bytes of whole repeated chunks that make a passage. The chunks at its two ends are cut
#: off, so this finds passages from about 230 bytes on and passes over single shared lines.
LEAST_PASSAGE = 130

_GAP = 0xFF  # no byte of UTF-8; keeps neighbouring texts apart
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_GEAR[_GAP] = 0
_BYTES = mix(np.arange(1001, 1257, dtype=np.uint64))

CHUNKS = fields(("doc_id", T.LongType()), ("digest", T.LongType()), ("start", T.IntegerType()),
                ("end", T.IntegerType()), ("n_bytes", T.IntegerType()))


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash of the WINDOW bytes that end at each position."""
    hashes, width = _GEAR[data], 1
    while width < WINDOW:  # the sum over twice the bytes, from two sums over half of them
        longer = hashes.copy()
        longer[width:] += hashes[:-width] << np.uint32(width)
        hashes, width = longer, 2 * width
    return hashes


def cuts(hashes: np.ndarray) -> np.ndarray:
    """Positions whose hash is the largest within REACH positions on either side."""
    most, width = hashes, 1
    while 2 * width <= REACH:
        most, width = np.maximum(most[:-width], most[width:]), 2 * width
    most = np.maximum(most[:len(most) - REACH + width], most[REACH - width:])  # of REACH from each position on
    at = np.arange(REACH, len(hashes) - REACH)
    here = hashes[at]
    return at[(here > most[at - REACH]) & (here >= most[at + 1])]


def chunk(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Chunks of all texts: owner, digest, start and end in code points, and length in bytes."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    gap = WINDOW + 2 * REACH
    begins = offsets[:-1] + gap * np.arange(1, len(lengths) + 1)
    padded = np.full(len(data) + gap * (len(lengths) + 1), _GAP, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins - offsets[:-1], lengths)] = data
    inside = padded != _GAP
    found = cuts(gear_hashes(padded)) + 1
    found = np.sort(np.concatenate([begins[lengths > 0], found[inside[found] & inside[found - 1]]]))
    ends = np.minimum(np.append(found[1:], len(padded)), (begins + lengths)[np.searchsorted(begins, found, "right") - 1])
    more = [np.arange(a + MOST, b, MOST) for a, b in zip(found[ends - found > MOST], ends[ends - found > MOST])]
    found = np.sort(np.concatenate([found, *more])).astype(np.int64)
    found = found[inside[found - 1]]
    found = found[padded[found] & 0xC0 != 0x80]  # never within a code point
    filled = lengths > 0
    starts = np.sort(np.concatenate([begins[filled], found]))
    stops = np.sort(np.concatenate([(begins + lengths)[filled], found]))
    points = np.concatenate([[0], np.cumsum(inside & (padded & 0xC0 != 0x80))])
    owner = np.searchsorted(begins + lengths, stops)
    # empty texts share no position with others, so the first text that ends there owns the chunk
    base = points[begins[owner]]
    return (owner, span_hashes(_BYTES[padded], starts, stops), points[starts] - base, points[stops] - base,
            stops - starts)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrow_slices(batches):
        owner, digest, start, end, n_bytes = chunk(batch.column("text"))
        yield pa.record_batch([batch.column("doc_id").take(pa.array(owner)), pa.array(digest.view(np.int64)),
                               pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                               pa.array(n_bytes.astype(np.int32))], names=CHUNKS.names)


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_PASSAGE) -> DataFrame:
    """Passages of ``docs(doc_id, text, ...)`` that occur in more than one document.

    A passage is a run of shared chunks. Where earlier documents hold ``least_bytes`` or more
    of it in one stretch, that stretch is a repeat; what is left stays, with shorter stretches
    that also occur earlier, so that a common line within a passage does not tear it apart.
    The first document that holds a chunk therefore always keeps it.

    Returns one row per document and passage, or per part of it if only some of it is a
    repeat: ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``n_bytes``,
    ``first_doc_id`` and ``kept`` (whether it stays in this document). ``first_doc_id`` is the
    smallest id up to which all of the row's chunks have occurred: the first holder, or for
    a text put together from several documents the last of these. Documents that share
    nothing have no row. Other columns of the input are not read. NULL and empty texts have
    no chunks. Rows that repeat an id are one document, and a passage repeated within one
    document alone is none; rows without id count as one document before all others and show
    as NULL. An empty input gives an empty result.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    chunks = spread(docs).mapInArrow(_chunks, CHUNKS)
    shared = written(chunks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .where("first != last").select("digest", "first"), "shared-chunks")
    order = W.partitionBy("doc_id").orderBy("start", "end")
    goes_on = F.coalesce(F.col("start") <= F.lag("end").over(order), F.lit(False))
    # stretches of neighbouring chunks that all occur in earlier documents, or all occur here first
    earlier = F.col("first") != F.col("doc_id")
    same = goes_on & (earlier == F.lag(earlier).over(order))
    stretches = (chunks.join(shared, "digest")
                 .withColumn("stretch", F.sum(F.when(same, 0).otherwise(1)).over(order))
                 .groupBy("doc_id", "stretch").agg(
                     F.min("start").alias("start"), F.max("end").alias("end"),
                     F.sum("n_bytes").cast("long").alias("n_bytes"), F.max("first").alias("first")))
    repeat = (F.col("first") != F.col("doc_id")) & (F.col("n_bytes") >= least_bytes)
    parts = (stretches.withColumn("repeat", repeat)
             .withColumn("passage", F.sum(F.when(goes_on, 0).otherwise(1)).over(order))
             .withColumn("part", F.sum(F.when(goes_on & (F.col("repeat") == F.lag("repeat").over(order)), 0).otherwise(1)).over(order))
             .groupBy("doc_id", "passage", "part").agg(
                 F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_bytes").alias("n_bytes"),
                 F.max("first").alias("first_doc_id"), (~F.first("repeat")).alias("kept"))
             .withColumn("of_passage", F.sum("n_bytes").over(W.partitionBy("doc_id", "passage"))))
    known = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    return parts.where(F.col("of_passage") >= least_bytes).select(
        known("doc_id"), "start", "end", "n_bytes", known("first_doc_id"), "kept")


def without_repeats(docs: DataFrame, least_bytes: int = LEAST_PASSAGE) -> DataFrame:
    """``docs`` with every repeated passage cut out of all documents but the first that holds it.

    For tables with one row per id: where rows repeat an id, passages found in any of them are
    cut from all at the same place. The columns stay as they are, but for ``text``.
    """
    aside, restored, names = set_aside(docs)
    text = F.col(names["text"])
    cut = repeated_passages(docs, least_bytes).where("not kept and doc_id is not null")
    spans = cut.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    kept = F.aggregate("_cut", begin, lambda done, span: F.struct(
        F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"])).alias("text"),
        span["end"].alias("at")))
    rest = F.expr(f"substring({names['text']}, _kept.at + 1)")
    out = docs.select(*aside).join(spans, F.col(names["doc_id"]) == F.col("doc_id"), "left")
    return out.withColumn("_kept", kept).withColumn(names["text"], F.when(
        F.col("_cut").isNull(), text).otherwise(F.concat("_kept.text", rest))).select(*restored)


def corpus_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of all documents of a corpus folder."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
