"""Text-quality classifier: naive Bayes features in a linear support vector machine.

Texts are seen as indicators of n-grams. Each indicator is scaled by its log-count ratio,
the logarithm of how much more often it occurs in good texts than in bad ones, and a linear
model with hinge loss is fitted to the scaled indicators by dual coordinate descent.

Quality shows in how words are written more than in which they are, in any language. So
tokens are word shapes ("Word," and "Haus," are alike, "WORD!!" and "word***" are not), and
an n-gram has further indicators where it makes up much of the text. One more family of
indicators tells how much of a text lies in word 5-grams that the text repeats.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.corpus import arrow_slices, fields, id_table, may_be_in, read_table, spread, temporary_tables, written
from growthframe.llm.word_hashes import mix, span_hashes, text_bytes, word_hashes, word_spans

#: Indicators are hashed into so many places.
FEATURE_BITS = 18
#: Longest n-gram of word shapes, and the shares of a text from which on it gets another indicator.
LONGEST, SHARES = 3, (0.0, 0.02, 0.1, 0.3)
#: Rows that the linear model is fitted to at most; log-count ratios are counted over all labelled rows.
MOST_FITTED = 20_000
#: UTF-8 bytes of text that these rows have at most, or about so many; very long texts make them fewer.
MOST_FITTED_BYTES = 128 << 20
#: Added to every count, so that unseen indicators have a ratio.
SMOOTHING = 1.0
#: Weight of a training error against the size of the model, and passes over the rows.
COST, PASSES = 0.1, 12

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[128:], _CLASS[48:58] = 65, 97, 97, 48
_SHAPES = mix(np.arange(5001, 5257, dtype=np.uint64))

SCORES = fields(("doc_id", T.LongType()), ("score", T.DoubleType()))


def shape_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word's shape: runs of capitals, letters, digits or one sign count once."""
    data, offsets = text_bytes(texts)
    starts, stops = word_spans(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    kinds = _CLASS[data]
    first = np.ones(len(data), bool)
    first[1:] = kinds[1:] != kinds[:-1]
    first[starts] = True
    place = np.concatenate([[0], np.cumsum(first)])
    return span_hashes(_SHAPES[kinds[first]], place[starts], place[stops]), np.searchsorted(starts, offsets)


def _counted(owner: np.ndarray, grams: np.ndarray, sizes: np.ndarray, salt: int) -> np.ndarray:
    """Indicators of the n-grams of each text, and of the shares of the text that they reach."""
    keys, counts = np.unique(owner << np.uint64(44) | grams >> np.uint64(20), return_counts=True)
    text = keys >> np.uint64(44)
    share = counts / sizes[text.astype(np.int64)]
    found = []
    for level, least in enumerate(SHARES):
        hit = keys[share >= least]
        found.append((hit & ~np.uint64((1 << 44) - 1)) | mix(
            (hit & np.uint64((1 << 44) - 1)) + np.uint64((salt * 8 + level) << 45)) >> np.uint64(64 - FEATURE_BITS))
    return np.concatenate(found)


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct indicators of all texts, and where those of each text begin."""
    shapes, bounds = shape_hashes(texts)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    found = [np.arange(len(texts), dtype=np.uint64) << np.uint64(44)]  # the constant term
    grams = np.zeros(len(shapes), np.uint64)
    for n in range(1, LONGEST + 1):
        grams = mix(grams[:len(shapes) - n + 1] * np.uint64(3) + shapes[n - 1:])
        inside = owner[:len(grams)] == owner[n - 1:]
        found.append(_counted(owner[:len(grams)][inside], grams[inside], sizes, n))
        if len(grams) < 2:
            break
    words, _ = word_hashes(texts)
    if len(words) >= 5:
        fives = sum(words[k:len(words) - 4 + k] * np.uint64(2 * k + 3) for k in range(5))
        inside = owner[:len(fives)] == owner[4:]
        keys, counts = np.unique(owner[:len(fives)][inside] << np.uint64(44) | mix(fives[inside]) >> np.uint64(20),
                                 return_counts=True)
        repeated = np.bincount((keys >> np.uint64(44)).astype(np.int64), np.where(counts > 1, counts, 0), len(texts))
        for level, least in enumerate((1e-9, 0.02, 0.05, 0.1, 0.2, 0.4)):
            hit = np.flatnonzero(repeated >= least * np.maximum(sizes, 1)).astype(np.uint64)
            place = mix(np.array([(1 << 50) + level], np.uint64)) >> np.uint64(64 - FEATURE_BITS)
            found.append(hit << np.uint64(44) | place)
    keys = np.unique(np.concatenate(found))
    ends = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(44))
    return (keys & np.uint64((1 << 44) - 1)).astype(np.int64), ends


def _class_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in arrow_slices(batches):
        found, ends = indicators(batch.column("text"))
        labels = np.repeat(np.array(batch.column("quality"), np.int64), np.diff(ends))
        for label in (0, 1):
            counts[label] += np.bincount(found[labels == label], minlength=counts.shape[1])
    used = np.flatnonzero(counts.sum(0))
    for at in range(0, len(used), 100_000):
        part = used[at:at + 100_000]
        yield pa.record_batch([pa.array(part), pa.array(counts[0, part]), pa.array(counts[1, part])],
                              names=["indicator", "bad", "good"])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrow_slices(batches):
        found, ends = indicators(batch.column("text"))
        yield pa.record_batch([batch.column("quality").cast(pa.int32()), pa.ListArray.from_arrays(
            pa.array(ends.astype(np.int32)), pa.array(found.astype(np.int32)))], names=["quality", "indicators"])


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """The naive Bayes ratio of every indicator, from its counts over all ``labelled`` rows."""
    counts = spread(labelled).mapInArrow(_class_counts, "indicator long, bad long, good long").groupBy("indicator").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()  # a table of fixed size
    bad, good = np.full((2, 1 << FEATURE_BITS), SMOOTHING)
    bad[counts["indicator"]] += counts["bad"]
    good[counts["indicator"]] += counts["good"]
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    ratios[0] = 1.0  # the constant term
    return ratios


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
                            cost: float = COST, passes: int = PASSES) -> np.ndarray:
    """Weights of a linear hinge-loss model over indicators scaled by ``ratios``.

    Each step solves the dual problem for one row exactly, within its box, and moves the
    weights accordingly. Rows of the rarer class cost as much in total as those of the other.
    """
    weights, alpha = np.zeros(len(ratios)), np.zeros(len(rows))
    values = [ratios[row] for row in rows]
    norms = np.array([v @ v for v in values])
    share = np.array([np.mean(labels < 0), np.mean(labels > 0)])
    upper = cost * 0.5 / np.maximum(share, 1e-9)[(labels > 0).astype(int)]
    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            if norms[k] == 0:
                continue
            gradient = labels[k] * (weights[rows[k]] @ values[k]) - 1
            new = min(max(alpha[k] - gradient / norms[k], 0.0), upper[k])
            if new != alpha[k]:
                weights[rows[k]] += (new - alpha[k]) * labels[k] * values[k]
                alpha[k] = new
    return weights * ratios


def fit_quality(labelled: DataFrame, most_fitted: int = MOST_FITTED, most_bytes: int = MOST_FITTED_BYTES) -> np.ndarray:
    """Fit the classifier to ``labelled(doc_id, text, quality)``; one weight per indicator.

    All rows count towards the log-count ratios. The linear model is fitted to the
    ``most_fitted`` rows at most that come first by a hash of their ids, or to fewer where
    these have more than ``most_bytes`` of text.
    """
    with temporary_tables():
        labelled = written(labelled.where("quality in (0, 1)").select(
            "doc_id", "text", F.col("quality").cast("int").alias("quality")), "labelled-texts")
        ratios = log_count_ratios(labelled)
        total = labelled.count()
        if not total:
            return np.zeros(1 << FEATURE_BITS)
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
        sample = labelled.where(place < F.lit(max(1, int(min(1.0, most_fitted / total) * 1_000_000))))
        size = sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        if size > most_bytes:
            sample = sample.where(F.pmod(F.xxhash64("doc_id", F.lit("size")), F.lit(1_000_000)) < F.lit(int(most_bytes / size * 1_000_000)))
        fitted = spread(sample).mapInArrow(_rows, "quality int, indicators array<int>").limit(most_fitted).toPandas()
        return dual_coordinate_descent([np.asarray(r, np.int64) for r in fitted["indicators"]],
                                       np.where(fitted["quality"] == 1, 1.0, -1.0), ratios)


def _scores(weights: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            found, ends = indicators(batch.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(weights[found])])
            margin = sums[ends[1:]] - sums[ends[:-1]]
            score = pa.array(1 / (1 + np.exp(-np.clip(2 * margin, -500, 500))))
            yield pa.record_batch([batch.column(c) if c != "score" else score
                                   for c in [*batch.schema.names, "score"]], names=[*batch.schema.names, "score"])

    return run


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text is a good one.

    All columns stay, but for an earlier ``score``. A NULL text is scored as an empty one.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    return spread(docs).mapInArrow(_scores(weights), schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of all documents that labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learned_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit to the documents of ``docs`` that ``labels(doc_id, quality)`` covers and that aren't held out.

    Rows without id or label teach nothing.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    labelled = may_be_in(id_table(known.select("doc_id")))(F.col("doc_id").cast("long"))
    return fit_quality(docs.select("doc_id", "text").where(labelled).join(known, "doc_id"))


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents of a corpus folder: ``doc_id, held_out, score, predicted``.

    One row per input row; rows that repeat an id are scored each for itself.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = learned_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
