"""Cost-balanced packing of tokenised documents into training sequences.

Attention makes long pieces dearer than their token count says. Each piece is charged a
linear and a quadratic cost, and documents go, longest first, to the sequence that has
been charged least so far and still has room. Every task packs the documents that it reads,
some megabytes of text at a time, so texts are never shuffled and memory stays bounded.

No padding is left: the sequences of one such load offer exactly as many tokens as its
documents have. What does not fill a whole sequence becomes shorter sequences whose
lengths are powers of two, and a document that fits nowhere is cut to fill gaps.
"""
from __future__ import annotations

import gc
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.llm.corpus import arrow_slices, fields, read_table, spread

SEQUENCE = 2048  # a power of two
END_OF_TEXT = 1
#: Share of a token's work that attention adds per token of its piece, for a model 4,096 wide.
QUADRATIC = 1 / (6 * 4096)
#: UTF-8 bytes of text that one task packs at a time; a longer text is packed whole.
LOAD_BYTES = 4 << 20

PIECES = fields(("doc_id", T.LongType()), ("start", T.LongType()), ("length", T.LongType()),
                ("ids_crc32", T.LongType()), ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()),
                ("offset", T.LongType()), ("sequence_length", T.LongType()), ("sequence_cost", T.DoubleType()))


def piece_cost(length):
    """Estimated work on a piece: linear in its tokens, plus attention among them."""
    return length * (1 + QUADRATIC * length)


#: A Latin word and the marks after it, but for apostrophes. The vocabulary takes it in lower case and the marks apart.
_PLAIN = re.compile("([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\\[-`{-~]*)")


@contextmanager
def without_cycle_search():
    """Pause Python's search for reference cycles, which walks all known words again and again and finds none."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class WordIds:
    """Token ids (as little-endian bytes) of words that the tokenizer sees apart from each other.

    The vocabulary never joins text across white space, so each distinct word is encoded once.
    Of the words met so far, those that have not come up for long are forgotten.
    """

    most = 250_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        to_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {k: to_bytes(chr(k))[0][0] for k in range(0xC0, 0x100) if chr(k).isalpha()}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _unknown(self, words: set[str]) -> set[str]:
        words = words.difference(self.recent)
        again = {word: self.older[word] for word in words if word in self.older}
        self.recent.update(again)
        return words.difference(again)

    def _learn(self, words: set[str]) -> None:
        if len(self.recent) >= self.most:
            self.recent, self.older = {}, self.recent
        new = self._unknown(words)
        plain = {word: (m[1].lower(), m[2]) for word in new if (m := _PLAIN.fullmatch(word))}
        others = list(new.difference(plain))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.recent[word] = np.array(found.ids, "<u4").tobytes()
        # plain words are normal already and one piece each, so that the vocabulary's merges are all they need
        tokenize = self.model.tokenize
        for word in self._unknown(set().union(*plain.values())):
            ids = [token.id for token in tokenize(word if word.isascii() else word.translate(self.letters))]
            self.recent[word] = struct.pack(f"<{len(ids)}I", *ids)
        for word, (letters, marks) in plain.items():
            self.recent[word] = self.recent[letters] + self.recent[marks] if marks else self.recent[letters]

    def encode(self, texts: pa.Array) -> list[bytes]:
        # the vocabulary has lower case alone, but for the names of special tokens such as <|endoftext|>
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(words))
        known = [self.recent[word] for word in words]
        # the ids of all words of all texts in a row, looked up in those of the distinct words
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        at = coded.indices.to_numpy()
        counts = sizes[at]
        ends = np.concatenate(([0], np.cumsum(counts)))
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[places]
        bounds = ends[np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy())))].tolist()
        return [ids[begin:end].tobytes() for begin, end in zip(bounds, bounds[1:])]


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
    return _LOADED[path]


def assign(lengths: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Pack documents of the given token counts; ``(document, start, length, sequence)`` per piece.

    Sequences are numbered from 0; the pieces of one sequence come in the order in which
    they lie in it.
    """
    pieces = []
    whole = lengths // SEQUENCE
    n = int(whole.sum())
    for at, (doc, k) in enumerate((d, k) for d in np.flatnonzero(whole).tolist() for k in range(whole[d])):
        pieces.append((doc, k * SEQUENCE, SEQUENCE, at))
    left = lengths % SEQUENCE
    total = int(left.sum())
    room = np.array([SEQUENCE] * (total // SEQUENCE)
                    + [1 << b for b in range(SEQUENCE.bit_length() - 2, -1, -1) if total % SEQUENCE >> b & 1], np.int64)
    cost = np.zeros(len(room))
    for doc in np.argsort(-left, kind="stable").tolist():
        rest, start = int(left[doc]), int(whole[doc]) * SEQUENCE
        while rest:
            fits = room >= rest
            if fits.any():
                to, part = int(np.argmin(np.where(fits, cost, np.inf))), rest
            else:
                to = int(np.argmax(room))
                part = int(room[to])
            pieces.append((doc, start, part, n + to))
            room[to] -= part
            cost[to] += piece_cost(part)
            rest, start = rest - part, start + part
    return pieces


def _loads(words: WordIds, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and tokens of the rows of ``batches``, for about ``LOAD_BYTES`` of text at a time.

    Texts are encoded slice by slice, as that takes many times their size; only the tokens are held.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    docs, ids, size = [], [], 0
    for batch in arrow_slices(batches):
        docs += batch.column("doc_id").to_pylist()
        with without_cycle_search():
            ids += [found + end for found in words.encode(batch.column("text"))]
        size += batch.nbytes
        if size >= LOAD_BYTES:
            yield docs, ids
            docs, ids, size = [], [], 0
    if docs:
        yield docs, ids


def _pack(path: str):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40  # sequences of different tasks have different numbers
        for docs, ids in _loads(word_ids(path), batches):
            used: dict[int, int] = {}
            costs: dict[int, float] = {}
            rows = []
            for doc, start, length, sequence in assign(np.array([len(x) // 4 for x in ids], np.int64)):
                offset = used.get(sequence, 0)
                used[sequence] = offset + length
                costs[sequence] = costs.get(sequence, 0.0) + piece_cost(length)
                rows.append((docs[doc], start, length, zlib.crc32(ids[doc][4 * start:4 * (start + length)]),
                             len(ids[doc]) // 4, first + sequence, offset, sequence))
            columns = list(zip(*rows))
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:7]),
                                   pa.array([used[s] for s in columns[7]], pa.int64()),
                                   pa.array([costs[s] for s in columns[7]], pa.float64())], names=PIECES.names)
            first += len(used)

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack ``docs(doc_id, text, ...)`` into sequences of at most 2,048 tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``
    (with the closing id), ``sequence_id``, ``offset`` in the sequence, ``sequence_length``
    and ``sequence_cost``. Other columns of the input are not read. Every token of every
    row lies in exactly one piece. NULL and empty texts are one closing id. Rows that repeat
    an id are packed each for itself; a row without id gives pieces without id. An empty
    input gives an empty result.

    Which documents share a sequence follows from the order in which ``docs`` is read. Read
    them from a table, whose order stays the same when a lost task runs again.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return spread(texts).mapInArrow(_pack(tokenizer_path), PIECES)


def corpus_packing(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents of a corpus folder with the lower-case word vocabulary.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
