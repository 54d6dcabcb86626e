"""Similar sets within cells, by blocked products of the set-by-element incidence matrix.

A cell holds sets that may be similar to each other. Small cells are compared whole. A large
one is cut into tiles of bounded size, by set size and then by hash; tiles whose set sizes
rule out similar pairs never meet, and every set is sent once per pair of tiles, not once per
pair of sets. Tiles return no more links than join what is connected, however many pairs are.
Signatures can be compared in the same tiles before full sets are.
"""
from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bounds of a tile: sets, and elements in all of them.
ROWS, ELEMENTS = 1024, 1 << 20
#: Columns of the incidence matrix that are multiplied at a time.
COLUMNS = 2048


def size_level(percent: int) -> float:
    """Factor between levels of set sizes: similar sets lie in the same level or in neighbouring ones."""
    return -math.log(percent / 100 * 0.999)


def connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    label = np.arange(len(linked))
    while len(label):
        least = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    return label


def similar(grams: np.ndarray, sizes: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """Label of the connected sets each set belongs to; ``grams`` holds the elements set by set.

    Pairs are linked when ``100 * intersection >= percent * union``. Where ``side`` has two
    values, only pairs across the sides count. Overlaps are accumulated over blocks of columns,
    and a set is given up as soon as what is left cannot lift any of its pairs to the threshold.
    """
    n = len(sizes)
    label = np.arange(n)
    owner = np.repeat(label, sizes)
    _, column, often = np.unique(grams, return_inverse=True, return_counts=True)
    shared = often > 1
    place = np.cumsum(shared) - 1
    held = shared[column]
    owner, column = owner[held], place[column[held]]
    left = np.bincount(owner, minlength=n)  # shared elements in columns still to come
    rows = np.flatnonzero((left > 0) & (left * 100 >= percent * sizes))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    across = side.min() != side.max()
    if not len(rows):
        return label
    overlap = np.zeros((len(rows), len(rows)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        at = np.full(n, -1)
        at[rows] = np.arange(len(rows))
        here = at[owner[first:last]]
        block = np.zeros((len(rows), COLUMNS), np.float32)
        block[here[here >= 0], column[first:last][here >= 0] - start] = 1
        overlap += block @ block.T
        left -= np.bincount(owner[first:last], minlength=n)
        most = overlap + np.minimum(left[rows][:, None], left[rows][None, :])
        alive = most * (100 + percent) >= percent * (sizes[rows][:, None] + sizes[rows][None, :])
        np.fill_diagonal(alive, False)
        if across:
            alive &= side[rows][:, None] != side[rows][None, :]
        going = alive.any(axis=1)
        if not going.all():
            rows, overlap, alive = rows[going], overlap[np.ix_(going, going)], alive[np.ix_(going, going)]
        if not len(rows):
            return label
    label[rows] = rows[connected(alive)]  # at the end nothing is left to come, so pairs alive are links
    return label


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one ``cell`` and ``unit`` at a time, from rows sorted by them."""
    pieces: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(batch.column("cell").to_pylist(), batch.column("unit").to_pylist()))
        begin = 0
        for k, key in enumerate(keys):
            if key != last:
                if k > begin:
                    pieces.append(batch.slice(begin, k - begin))
                if pieces:
                    yield pa.Table.from_batches(pieces)
                pieces, begin, last = [], k, key
        pieces.append(batch.slice(begin))
    if pieces:
        yield pa.Table.from_batches(pieces)


def _links(compare: Callable[[pa.Table], np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _runs(batches):
            if unit.num_rows > 1:
                unit = unit.combine_chunks()
                ids, label = np.array(unit["doc_id"]), compare(unit)
                joined = label != np.arange(len(ids))
                if joined.any():
                    yield pa.record_batch([pa.array(ids[label[joined]]), pa.array(ids[joined])], names=["a", "b"])

    return run


def links_in_cells(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the similar sets of every cell.

    ``members(cell, doc_id, n_shingles)`` names the sets of each cell, one row per set and cell,
    and ``sets(doc_id, shingles)`` holds their elements. The links join exactly those sets that
    chains of similar pairs join within the cell.
    """
    def compare(unit: pa.Table) -> np.ndarray:
        lists = unit["shingles"].chunk(0)
        return similar(np.array(lists.flatten()), np.array(lists.value_lengths()), np.array(unit["tile"]), percent)

    return compared_in_tiles(members, sets, percent, compare)


def compared_in_tiles(members: DataFrame, values: DataFrame, percent: int, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links ``a, b`` that ``compare`` finds among the members of every cell.

    ``compare`` is given the rows of ``values`` for one tile or two, told apart by ``tile``, and
    returns for each row the position of a row that it is connected with, its own for none.
    ``percent`` is the least similarity of the sets whose sizes ``members`` names.
    """
    whole = members.groupBy("cell").agg(F.count(F.lit(1)).alias("_sets"), F.sum("n_shingles").alias("_elements"))
    small = (F.col("_sets") <= ROWS) & (F.col("_elements") <= ELEMENTS)
    placed = members.join(whole.where("_sets > 1"), "cell").select("cell", "doc_id", "n_shingles", F.when(small, -1).otherwise(
        F.floor(F.log("n_shingles") / size_level(percent))).cast("long").alias("level"))
    tiles = placed.groupBy("cell", "level").agg(F.count(F.lit(1)).alias("_sets"), F.sum("n_shingles").alias("_elements"))
    parts = F.when(F.col("level") < 0, 1).otherwise(F.greatest(F.ceil(F.col("_sets") / ROWS), F.ceil(F.col("_elements") / ELEMENTS)))
    levels = Window.partitionBy("cell").orderBy("level")
    tiles = tiles.withColumn("parts", parts.cast("long")).select(
        "cell", "level", "parts",
        F.when(F.lag("level").over(levels) == F.col("level") - 1, F.lag("parts").over(levels)).otherwise(0).alias("below"),
        F.when(F.lead("level").over(levels) == F.col("level") + 1, F.lead("parts").over(levels)).otherwise(0).alias("above"))
    placed = placed.join(tiles, ["cell", "level"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))

    def units(count: F.Column, name) -> F.Column:
        every = F.filter(F.sequence(F.lit(0).cast("long"), count), lambda other: other < count)
        return F.transform(every, lambda other: F.concat_ws(" ", *name(other)))

    level, part = F.col("level"), F.col("part")
    met = F.concat(units(F.col("parts"), lambda other: (level, F.least(part, other), level, F.greatest(part, other))),
                   units(F.col("above"), lambda other: (level, part, level + 1, other)),
                   units(F.col("below"), lambda other: (level - 1, other, level, part)))
    sent = placed.select("doc_id", "cell", F.explode(met).alias("unit"), (level * (1 << 32) + part).alias("tile"))
    return sent.join(values, "doc_id").repartition("cell", "unit").sortWithinPartitions("cell", "unit").mapInArrow(
        _links(compare), "a long, b long")
