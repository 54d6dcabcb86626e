"""Document fingerprints by I-Match over randomised lexicons.

Terms that occur in very many or in hardly any documents say little about which document
this is, so only terms within a band of inverse document frequency (IDF) are kept. A
fingerprint hashes the sorted distinct kept terms of a text, once for each of several
random subsets of the lexicon. Subsets come in sizes from half the lexicon to a few
thousandths, so that texts of any length have subsets that an edit leaves alone: the share
of equal hashes says how alike two texts are, and equal texts agree in all.
"""
from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.corpus import NO_ID, arrow_slices, fields, read_table, spread
from growthframe.llm.word_hashes import mix, word_hashes

#: Document frequencies are counted per hashed term; the table's size is fixed.
TERM_BITS = 21
#: Kept terms: natural logarithm of documents per document with the term.
IDF_BAND = (2.5, 12.0)
#: Subset sizes are 2**-level of the lexicon; each level has up to this many disjoint subsets.
LEVELS, SUBSETS = range(1, 13), 16
#: UTF-8 bytes of consecutive documents that are compared with their neighbours in one range.
RANGE_BYTES = 16 << 20
#: The driver knows the bounds of all ranges, so larger corpora have larger ranges instead of more.
MOST_RANGES = 100_000

_WIDTHS = [min(SUBSETS, 1 << level) for level in LEVELS]
_SLOTS = sum(_WIDTHS)

RESULT = fields(("doc_id", T.LongType()), ("n_chars", T.LongType()), ("edited_sha256", T.StringType()),
                ("fingerprint", T.StringType()), ("edited_fingerprint", T.StringType()),
                ("near_edited", T.DoubleType()), ("near_next", T.DoubleType()))


def distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct terms (44-bit hashes) of each text, and the text each belongs to."""
    words, bounds = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = np.unique(owner << np.uint64(44) | words >> np.uint64(20))
    return keys & np.uint64((1 << 44) - 1), (keys >> np.uint64(44)).astype(np.int64)


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(44 - TERM_BITS)).astype(np.int64)


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << TERM_BITS, np.int64)
    for batch in arrow_slices(batches):
        terms, owner = distinct_terms(batch.column("text"))
        pairs = np.unique(owner << TERM_BITS | _slot(terms))
        np.add.at(counts, pairs & ((1 << TERM_BITS) - 1), 1)
    used = np.flatnonzero(counts)
    for at in range(0, len(used), 100_000):
        part = used[at:at + 100_000]
        yield pa.record_batch([pa.array(part), pa.array(counts[part])], names=["term", "documents"])


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> np.ndarray:
    """A bit for each hashed term, set if its IDF over all rows of ``docs`` lies in ``band``.

    The bits take 256 KB however many documents and terms there are.
    """
    total = docs.count()
    counts = spread(docs.select("text")).mapInArrow(_frequencies, "term long, documents long")
    kept = counts.groupBy("term").agg(F.sum("documents").alias("n")).where(
        F.log(F.lit(float(max(total, 1))) / F.col("n")).between(*band))
    # whole words of the bit table are put together before they leave the executors
    words = kept.groupBy(F.shiftright("term", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(term & 31 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (TERM_BITS - 5), np.uint32)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table


def fingerprints(texts: pa.Array, kept: np.ndarray) -> np.ndarray:
    """One row of 16-bit subset hashes per text; 0 stands for a subset without terms.

    A text without any kept term is hashed over all its terms.
    """
    terms, owner = distinct_terms(texts)
    at = _slot(terms)
    inside = (kept[at >> 5] >> (at & 31).astype(np.uint32) & np.uint32(1)).astype(bool)
    inside |= (np.bincount(owner[inside], minlength=len(texts)) == 0)[owner]
    terms, owner = terms[inside], owner[inside]
    values = mix(terms)
    sums = np.zeros(len(texts) * _SLOTS, np.uint64)
    first = 0
    for level, width in zip(LEVELS, _WIDTHS):
        subset = mix(terms + np.uint64(level << 48)) >> np.uint64(64 - level)
        member = subset < width
        np.add.at(sums, owner[member] * _SLOTS + first + subset[member].astype(np.int64), values[member])
        first += width
    return np.where(sums == 0, 0, mix(sums) % np.uint64(65535) + np.uint64(1)).astype(">u2").reshape(-1, _SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the subsets in which either text has terms; 1 without such."""
    some = ((a != 0) | (b != 0)).sum(1)
    return np.where(some == 0, 1.0, ((a == b) & (a != 0)).sum(1) / np.maximum(some, 1))


def _with_neighbours(kept: np.ndarray, most_bytes: int = 1 << 20):
    def finish(rows: list[tuple]) -> pa.RecordBatch:
        """All rows but the last, each beside the one after it."""
        texts = [r[1] for r in rows]
        edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:])]
        own = fingerprints(pa.array(texts, pa.string()), kept)
        other = fingerprints(pa.array(edited, pa.string()), kept)
        return pa.record_batch([
            pa.array([r[0] for r in rows[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([f.tobytes().hex() for f in own[:-1]]), pa.array([f.tobytes().hex() for f in other]),
            pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))], names=RESULT.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, at, closed = 0, None, False
        for batch in arrow_slices(batches):
            for doc, text, part, ahead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "range", "ahead"))):
                if part != at:  # the range before ended with the first row of its successor
                    if len(rows) > 1:
                        yield finish(rows)
                    rows, size, at, closed = [], 0, part, False
                if closed:
                    continue
                rows.append((doc, text))
                size += len(text)
                closed = ahead
                if size >= most_bytes and len(rows) > 1:
                    yield finish(rows)
                    rows, size = rows[-1:], len(text)
        if len(rows) > 1:
            yield finish(rows)

    return run


def _beside_next(docs: DataFrame) -> DataFrame:
    """Rows in ranges of ascending ids, each range followed by the first row of the next one.

    Only one id per range passes through the driver, and each text is shuffled once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("place"))
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(8))).first()[0] or 0
    n = min(int(size) // RANGE_BYTES + 1, MOST_RANGES)
    cuts = np.unique(docs.select("place").approxQuantile("place", [k / n for k in range(1, n)], 1 / (4 * n))
                     if n > 1 else []).astype(np.int64)

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(np.int64), "right").astype(np.int32))

    heads = docs.groupBy(range_of("place").alias("range")).agg(F.min("place").alias("head")).orderBy("range").collect()
    firsts = np.array([r["head"] for r in heads], np.int64)
    before = np.roll(np.array([r["range"] for r in heads], np.int32), 1)  # the last range goes before the first

    @F.pandas_udf("int")
    def range_before(place: pd.Series) -> pd.Series:
        """The range that this row closes, or -1."""
        place = place.to_numpy(np.int64)
        at = np.minimum(np.searchsorted(firsts, place), max(len(firsts) - 1, 0))
        return pd.Series(np.where(firsts[at] == place, before[at], -1).astype(np.int32))

    own = F.struct(F.col("own").alias("range"), F.lit(False).alias("ahead"))
    next_one = F.struct(F.col("closes").alias("range"), F.lit(True).alias("ahead"))
    sent = docs.withColumns({"own": range_of("place"), "closes": range_before("place")}).select(
        "doc_id", "text", "place", F.explode(F.when(F.col("closes") < 0, F.array(own)).otherwise(
            F.array(own, next_one))).alias("to")).select("doc_id", "text", "place", "to.range", "to.ahead")
    return sent.repartitionById(n, F.col("range")).sortWithinPartitions("range", "ahead", "place", "text")


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs(doc_id, text, ...)`` and an edited form of it.

    The edited form has the last half of its code points replaced by the beginning of the
    next document in ascending order of ids; the first document follows the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited`` (likeness
    of the two fingerprints) and ``near_next`` (likeness to the next document's), one row per
    input row. Other columns of the input are not read. A NULL text counts as empty; texts
    without words have the fingerprint of no terms and are alike. Rows that repeat an id
    follow each other by text; rows without id come first. An empty input gives an empty
    result.
    """
    kept = lexicon(docs)
    return _beside_next(docs).mapInArrow(_with_neighbours(kept), RESULT)


def corpus_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents of a corpus folder."""
    return neighbour_fingerprints(read_table(spark, tables_dir, "documents"))
