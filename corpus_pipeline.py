"""Prepares a corpus for language-model training: from raw documents to packed sequences.

``run`` applies the stages in order. Each stage's result is written as Parquet below the
shared work folder and read back for the next one, so a lost executor costs at most part of
one stage. Tables that only a stage needs are deleted once its result is written, the results
of all stages but the last at the end.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.llm.corpus import read_table, temporary_tables, written
from growthframe.llm.line_dedup import drop_shared_lines
from growthframe.llm.mixing import mix_sources
from growthframe.llm.near_duplicates import keep_one_of_each
from growthframe.llm.packing import pack_documents
from growthframe.llm.quality_classifier import learned_quality, score_quality


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on ``labels``, takes for bad ones."""
    weights = learned_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, weights).where("score >= 0.5").select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that many documents share, and count the characters anew."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take as much of each source as its weight asks for; a document may be read twice."""
    return mix_sources(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    with temporary_tables() as tables:
        for name, stage in STAGES:
            with temporary_tables() as parts:
                docs = parts.keep(written(stage(spark, docs, tables_dir), name.replace(" ", "-")))
        return tables.keep(docs)
