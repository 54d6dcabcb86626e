"""Ranked lexical search: the best documents for each of a set of query items.

Only the items' own terms matter for their scores, so a document shrinks to a bag: how often
it holds each of them, and a length factor. Documents with equal bags score alike for every
item.

1. One pass over the texts counts terms and cuts each document down to its bag. Equal bags of
   a batch become one row at once, so copies hardly reach the shuffle.
2. Corpus statistics are summed up from the bags; they give term weights and length factors.
3. Bags are dealt by a hash of their contents and compared in full. Each class is scored once
   for all items, as a product of two matrices, and stands for its documents in ascending id.
4. Every task keeps the best documents per item, and the last step merges these.

Items are taken in blocks, so what the tasks hold depends on the size of a block alone.
"""
from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.corpus import NO_ID, arrow_slices, fields, read_table, spread, temporary_tables, written
from growthframe.llm.word_hashes import mix, span_hashes, text_bytes
from growthframe.operators.ranking import top_k_per_group

BEST = 20
#: Items that are searched for in one pass over the bags.
ITEMS = 1000
#: Bags that are scored in one product.
ROWS = 1024

BAG = fields(("length", T.LongType()), ("terms", T.ArrayType(T.IntegerType())), ("counts", T.ArrayType(T.IntegerType())),
             ("copies", T.LongType()), ("members", T.ArrayType(T.LongType())))
FOUND = fields(("item", T.IntegerType()), ("doc_id", T.LongType()), ("score", T.LongType()))

# Digits, ASCII letters and every byte of characters beyond ASCII belong to terms.
_IN_TERM = np.zeros(256, bool)
_IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[65:91] = _CODES[97:123]


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per term of all texts, and the number of the text that holds it."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_TERM[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # no term reaches from one text into the next
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return span_hashes(_CODES[data], starts, np.flatnonzero(ends) + 1), np.searchsorted(offsets, starts, "right") - 1


def _bags(vocabulary: np.ndarray, best: int):
    """Texts as bags over the sorted hashes of a vocabulary; equal bags of a batch are one row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes: dict[tuple[int, bytes, bytes], list] = {}
            for part in arrow_slices([batch]):
                ids = np.array(part.column("doc_id").cast(pa.int64()).fill_null(NO_ID))
                hashes, owner = term_hashes(part.column("text"))
                lengths = np.bincount(owner, minlength=len(ids))
                place = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                cells, counts = np.unique(owner[known] * np.int64(len(vocabulary)) + place[known], return_counts=True)
                rows, terms = np.divmod(cells, max(1, len(vocabulary)))
                bounds = np.searchsorted(rows, np.arange(len(ids) + 1))
                terms, counts = terms.astype(np.int32), counts.astype(np.int32)
                for k in np.flatnonzero(lengths).tolist():
                    at = slice(bounds[k], bounds[k + 1])
                    known_class = classes.setdefault((int(lengths[k]), terms[at].tobytes(), counts[at].tobytes()), [0, []])
                    known_class[0] += 1
                    known_class[1].append(ids[k])
            if classes:
                keys, found = list(classes), list(classes.values())
                yield pa.record_batch([
                    pa.array([key[0] for key in keys], pa.int64()),
                    pa.array([np.frombuffer(key[1], np.int32) for key in keys], pa.list_(pa.int32())),
                    pa.array([np.frombuffer(key[2], np.int32) for key in keys], pa.list_(pa.int32())),
                    pa.array([n for n, _ in found], pa.int64()),
                    pa.array([sorted(members)[:best] for _, members in found], pa.list_(pa.int64()))], names=BAG.names)

    return run


def _classes(batches: Iterable[pa.RecordBatch], best: int) -> Iterator[list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """Blocks of distinct bags ``(factor, terms, counts, members)`` from rows sorted by their hash."""
    block, same, last = [], {}, None

    def close() -> None:
        for (factor, terms, counts), members in same.items():
            block.append((factor, np.frombuffer(terms, np.int32), np.frombuffer(counts, np.int32), np.array(members)))

    for batch in batches:
        columns = [batch.column(k) for k in range(batch.num_columns)]
        for key, factor, terms, counts, members in zip(columns[0].to_pylist(), columns[1].to_pylist(), *columns[2:]):
            if key != last:
                close()
                same, last = {}, key
                if len(block) >= ROWS:
                    yield block
                    block = []
            bag = (factor, np.array(terms.values, np.int32).tobytes(), np.array(counts.values, np.int32).tobytes())
            same[bag] = sorted(same.get(bag, []) + members.as_py())[:best]
    close()
    if block:
        yield block


def _search(weights: np.ndarray, queries: np.ndarray, best: int):
    """The best documents per item among bags sorted by ``key``; ``queries`` is terms by items."""
    # no score exceeds this; below 2**53, products in floating point are exact whole numbers
    exact = float((weights[:, None] * queries).sum(0).max(initial=0)) * 1_000_000 < 2 ** 53
    table = queries.astype(np.float64 if exact else np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * queries.shape[1]
        for block in _classes(batches, best):
            bags = np.zeros((len(block), len(weights)), table.dtype)
            for row, (factor, terms, counts, _) in zip(bags, block):
                often = counts.astype(np.int64)
                row[terms] = weights[terms] * (1_000_000_000 * often // (1000 * often + 12 * factor))
            scores = (bags @ table).astype(np.int64)
            sizes = np.array([len(members) for _, _, _, members in block])
            members = np.concatenate([members for _, _, _, members in block])
            begins = np.cumsum(sizes) - sizes
            for item, (ids, kept) in enumerate(top):
                column = scores[:, item]
                least = max(1, kept[-1] if len(kept) == best else 1)
                if len(column) > best:
                    least = max(least, np.partition(column, -best)[-best])
                rows = np.flatnonzero(column >= least)
                if len(rows):
                    ids = np.concatenate([ids, *[members[begins[r]:begins[r] + sizes[r]] for r in rows]])
                    kept = np.concatenate([kept, np.repeat(column[rows], sizes[rows])])
                    order = np.lexsort((ids, -kept))[:best]
                    top[item] = ids[order], kept[order]
        items = np.repeat(np.arange(len(top), dtype=np.int32), [len(ids) for ids, _ in top])
        if len(items):
            yield pa.record_batch([pa.array(items), pa.array(np.concatenate([ids for ids, _ in top])),
                                   pa.array(np.concatenate([kept for _, kept in top]))], names=FOUND.names)

    return run


def _search_block(docs: DataFrame, texts: list[str], best: int) -> DataFrame:
    """``item, doc_id, score``: candidates for the best documents of each text."""
    spark = docs.sparkSession
    hashes, owner = term_hashes(pa.array(texts, pa.string()))
    vocabulary, place = np.unique(hashes, return_inverse=True)
    queries = np.zeros((len(vocabulary), len(texts)), np.int64)
    np.add.at(queries, (place, owner), 1)

    bags = written(spread(docs.select("doc_id", "text")).mapInArrow(_bags(vocabulary, best), BAG), "search-bags")
    held = bags.select(F.explode("terms").alias("term"), "copies").groupBy("term").agg(F.sum("copies")).collect()
    n, words = bags.select(F.coalesce(F.sum("copies"), F.lit(0)), F.coalesce(F.sum(F.col("length") * F.col("copies")), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n + 2)), np.int64)
    for term, documents in held:
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * documents + 1)))

    factor = (F.lit(100 - 25) + F.expr(f"(25 * length * {n}L) div {max(1, words)}L")).alias("factor")
    classes = bags.where(F.size("terms") > 0).select(factor, "terms", "counts", "members")
    classes = classes.select(F.xxhash64("factor", "terms", "counts").alias("key"), "factor", "terms", "counts", "members")
    return classes.repartition("key").sortWithinPartitions("key").mapInArrow(_search(weights, queries, best), FOUND)


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``; ranks count from 1, the highest score first, equal
    scores by ascending id. Terms are runs of digits, letters and all characters beyond ASCII,
    with A-Z lower-cased. Documents without a term of the item are left out, and so are items
    without a match: NULL and empty texts hold no terms. Repeated rows of ``docs`` rank one by
    one; a document without id comes before others of its score. An item row that is repeated
    counts once, and different texts under one item id are searched for as one text.
    """
    spark = docs.sparkSession
    items = items.where("text is not null").select("item_id", "text").distinct().groupBy("item_id").agg(
        F.array_join(F.array_sort(F.collect_list("text")), "\n").alias("text"))
    with temporary_tables() as tables:
        found, block = [], []

        def close() -> None:
            rows = _search_block(docs, [row.text for row in block], best)
            names = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(block)], T.StructType(
                [FOUND["item"], T.StructField("item_id", items.schema["item_id"].dataType)]))
            found.append(written(rows.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"), "search-found"))
            block.clear()

        for row in items.toLocalIterator():
            block.append(row)
            if len(block) == ITEMS:
                close()
        if block or not found:
            close()
        every = found[0]
        for more in found[1:]:
            every = every.union(more)
        ranked = top_k_per_group(every, ["item_id"], [F.col("score").desc(), F.col("doc_id")], best)
        return tables.keep(written(ranked.select(
            "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"), "search-results"))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents of a corpus folder for every item of its ``benchmark`` table."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
