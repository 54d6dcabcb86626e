"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of 0.75 or more; linked documents form components, and the document with the smallest id
of each component is the one to keep.

1. Every text becomes a set of shingle hashes, and some hundred minima of that set.
   The lowest ``BITS`` bits of each minimum are packed into a short signature.
2. Texts with equal sets are one class from here on, so thousands of copies cost one row.
3. Classes that agree in all minima of a band share a bucket. A pair at the threshold misses
   every band with a probability of about 2e-5. Buckets of the same members count once.
4. Within a bucket, signatures are compared by counting equal bits. Corrected for chance
   collisions, they estimate the similarity; pairs that may reach the threshold form cells.
5. The full shingle sets of each cell are compared, so every link is confirmed. Sets are sent
   once per pair of tiles of a cell, however many pairs lie near the threshold.
"""
from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.components import connected_components
from growthframe.llm.corpus import (arrow_slices, fields, id_table, in_table, may_be_in, read_table, spread, temporary_tables,
                                    written)
from growthframe.llm.set_products import compared_in_tiles, connected, links_in_cells
from growthframe.llm.word_hashes import mix, shingle_sets

BANDS, ROWS, BITS = 40, 5, 4
SIMILAR_PERCENT = 75
#: Minima that serve the estimate alone. With those of the bands, its standard error at the
#: threshold is 0.023; pairs more than 3.5 errors below the threshold are not looked at again.
MORE_MINIMA = 200
LEAST_ESTIMATE = 0.67

_HASHES = BANDS * ROWS + MORE_MINIMA
_FACTORS = (mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)

SKETCH = fields(("doc_id", T.LongType()), ("n_shingles", T.LongType()), ("set_a", T.LongType()),
                ("set_b", T.LongType()), ("bands", T.ArrayType(T.LongType())), ("signature", T.BinaryType()))
SETS = fields(("doc_id", T.LongType()), ("shingles", T.ArrayType(T.LongType())))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each of the hash functions over each non-empty set, sets by hashes."""
    out = np.empty((_HASHES, len(sets)), np.uint32)
    sizes = np.array([len(s) for s in sets])
    first = 0
    while first < len(sets):  # pieces that stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), 32_768, "right")) + first)
        flat = np.concatenate(sets[first:last])
        low = (flat >> np.uint64(32)).astype(np.uint32)
        begins = np.concatenate(([0], np.cumsum(sizes[first:last])[:-1]))
        for k in range(_HASHES):
            out[k, first:last] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], begins)
        first = last
    return out.T


def pack_bits(low: np.ndarray) -> np.ndarray:
    """Signatures: the retained bits of each row of minima, packed into bytes."""
    spread_bits = ((low ^ (low >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)
    planes = [((spread_bits >> np.uint32(b)) & np.uint32(1)).astype(np.uint8) for b in range(BITS)]
    return np.packbits(np.stack(planes, 2).reshape(len(low), -1), axis=1)


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; keys of different bands do not meet."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(low), 0)
    grouped = low[:, :BANDS * ROWS].reshape(len(low), BANDS, ROWS).astype(np.uint64)
    for r in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, r])
    return keys


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrow_slices(batches):
        sets = shingle_sets(batch.column("text"))
        full = [k for k, s in enumerate(sets) if len(s)]
        digests = np.zeros((2, len(sets)), np.uint64)
        keys, packed = np.empty((0, BANDS), np.uint64), np.empty((0, _HASHES * BITS // 8), np.uint8)
        if full:
            low = minima([sets[k] for k in full])
            keys, packed = band_keys(low), pack_bits(low)
            for k in full:
                digests[:, k] = sets[k].sum(dtype=np.uint64), mix(sets[k]).sum(dtype=np.uint64)
        place = dict(zip(full, range(len(full))))
        yield pa.record_batch([
            batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.array(digests[0].view(np.int64)), pa.array(digests[1].view(np.int64)),
            pa.array([keys[place[k]].view(np.int64) if k in place else [] for k in range(len(sets))],
                     pa.list_(pa.int64())),
            pa.array([packed[place[k]].tobytes() if k in place else b"" for k in range(len(sets))], pa.binary()),
        ], names=SKETCH.names)


def _sets(needed: np.ndarray):
    """Full shingle sets of the documents in the table, as the 64-bit hashes that are counted, too."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            batch = batch.filter(pa.array(in_table(needed, np.array(batch.column("doc_id").fill_null(0)))))
            if batch.num_rows:
                sets = shingle_sets(batch.column("text"))
                ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
                yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(
                    ends, pa.array(np.concatenate(sets).view(np.int64)))], names=SETS.names)

    return run


def estimated(signatures: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which pairs may reach the threshold, by equal bits of the packed signatures and by set sizes."""
    chance = 0.5 ** BITS
    lowest = np.frombuffer(np.packbits(np.arange(64) % BITS == BITS - 1), np.uint64)[0]  # a bit per minimum
    padded = np.zeros((len(signatures), -(-_HASHES * BITS // 64) * 8), np.uint8)
    padded[:, :signatures.shape[1]] = signatures
    words = padded.view(np.uint64)
    unlike = np.zeros((len(words), len(words)), np.uint16)
    for word in words.T:
        differ = word[:, None] ^ word[None, :]
        for _ in range(BITS - 1):  # one differing bit is enough
            differ |= (differ & ~lowest) >> np.uint64(1)
        unlike += np.bitwise_count(differ & lowest)
    similarity = (1 - unlike / _HASHES - chance) / (1 - chance)
    return (similarity >= LEAST_ESTIMATE) & (np.minimum(sizes[:, None], sizes) * 100 >= SIMILAR_PERCENT * np.maximum(sizes[:, None], sizes))


def _may_link(unit: pa.Table) -> np.ndarray:
    packed = np.frombuffer(b"".join(unit["signature"].to_pylist()), np.uint8).reshape(unit.num_rows, -1)
    pairs = estimated(packed, np.array(unit["size"]))
    tile = np.array(unit["tile"])
    if tile.min() != tile.max():
        pairs &= tile[:, None] != tile
    return connected(pairs)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of near copies for every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row; other
    columns of the input are not read. A-Z are lower-cased and words are separated by ASCII
    white space. NULL and empty texts have no shingles and are linked with nothing. Rows
    that repeat a ``doc_id`` are the same document: they share a component, and all carry
    the same ``kept``. A row without ``doc_id`` stays on its own, with a NULL component,
    and is kept. No row is dropped, and an empty input gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with temporary_tables() as tables:
        sketches = written(spread(docs).mapInArrow(_sketch, SKETCH), "shingle-sketches")
        known = sketches.where("doc_id is not null and n_shingles > 0")
        # tables that hot keys are joined with are written first: a join of two plain exchanges can be split
        firsts = written(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "shingle-firsts")
        classes = written(known.join(firsts, ["set_a", "set_b"]).where("doc_id = first").select(
            "doc_id", "n_shingles", "bands", "signature"), "shingle-classes")

        banded = classes.select("doc_id", "n_shingles", F.explode("bands").alias("cell"))
        same = ["least", "most", "n", "digest"]
        buckets = banded.groupBy("cell").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count(F.lit(1)).alias("n"),
                                             F.bit_xor(F.xxhash64("doc_id")).alias("digest")).where("least != most")
        buckets = written(buckets.groupBy(*same).agg(F.min("cell").alias("cell")).select("cell"), "shingle-buckets")
        signatures = classes.select("doc_id", F.col("n_shingles").alias("size"), "signature")
        near = compared_in_tiles(written(banded.join(buckets, "cell"), "shingle-banded"), signatures, SIMILAR_PERCENT, _may_link)
        cells = connected_components(near).select(F.col("component").alias("cell"), F.col("v").alias("doc_id"))
        members = written(cells.join(classes.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id"), "shingle-cells")
        sets = spread(docs).mapInArrow(_sets(id_table(members.select("doc_id"))), SETS)
        links = links_in_cells(members, sets, SIMILAR_PERCENT)

        # a document that appears with several texts joins their classes
        owners = known.join(firsts, ["set_a", "set_b"]).select("doc_id", "first")
        several = owners.groupBy("doc_id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a != b")
        owned = several.join(owners, "doc_id").select(F.col("a"), F.col("first").alias("b"))
        components = connected_components(links.union(owned)).withColumnRenamed("v", "first")

        found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(firsts, ["set_a", "set_b"], "left").join(
            components, "first", "left")
        alone = F.col("n_shingles") == 0
        found = found.select("doc_id", "n_shingles", F.when(alone | F.col("doc_id").isNull(), F.col("doc_id"))
                             .otherwise(F.coalesce("component", "first")).alias("component_id"))
        return tables.keep(written(found.select("doc_id", "n_shingles", "component_id", F.coalesce(
            F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")), "near-duplicates"))


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents of a corpus folder."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component one document stays.

    All columns stay as they are. Of rows that repeat an id one stays; rows without id do.
    """
    found = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("kept").alias("kept"))
    found = written(found.where("n > 1 or not kept"), "copies")
    # texts that are surely not concerned stay where they are; only the others are shuffled
    concerned = F.coalesce(may_be_in(id_table(found.select("doc_id")))(F.col("doc_id").cast("long")), F.lit(False))
    rest = docs.where(concerned).join(found.where("not kept").select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return docs.where(~concerned).unionByName(rest.select(docs.columns))
