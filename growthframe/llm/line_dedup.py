"""Removal of lines that many documents share, such as menus, licences and notices."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.llm.corpus import NO_ID, ascii_lower, let, read_table, set_aside, spread, temporary_tables, written

#: Shorter lines are too common by chance to be worth dropping.
LEAST_CHARS = 20
#: Documents that hold a line before it counts as shared.
LEAST_DOCUMENTS = 3


def line_key(line: F.Column) -> F.Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(" \t\n\x0b\f\r")))


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS,
                      least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``docs(doc_id, text, ...)`` without lines that at least ``least_documents`` documents share.

    A line is compared by its trimmed and lower-cased form, and only if that has at least
    ``least_chars`` code points. The document with the largest ``doc_id`` keeps its copies.
    All columns stay, with the remaining lines in ``text``; ``n_lines`` (before) and
    ``n_dropped`` are added, in place of columns that have these names.

    Only digests and positions of lines are shuffled for counting; each text is shuffled once,
    to meet the positions it loses. NULL and empty texts are one empty line. Rows that repeat
    an id are one document. Rows without id count together as one document before all others.
    An empty input gives an empty result.
    """
    docs = docs.drop("n_lines", "n_dropped")
    aside, restored, names = set_aside(docs)
    text = F.coalesce(names["text"], F.lit(""))
    docs = docs.select(*aside).select("*", F.coalesce(F.col(names["doc_id"]).cast("long"), F.lit(NO_ID)).alias("_doc"),
                       F.xxhash64(text).alias("_copy"))
    lines = spread(docs.select("_doc", "_copy", names["text"])).select(
        "_doc", "_copy", F.posexplode(F.split(text, "\n")).alias("_at", "_line"))
    lines = lines.withColumn("_line", line_key(F.col("_line"))).where(F.char_length("_line") >= least_chars)
    with temporary_tables() as tables:
        lines = written(lines.select("_doc", "_copy", "_at", F.unhex(F.md5("_line")).alias("_key")), "line-keys")
        shared = written(lines.groupBy("_key", "_doc").agg(F.lit(1).alias("one")).groupBy("_key").agg(
            F.count("one").alias("n"), F.max("_doc").alias("_last")).where(F.col("n") >= least_documents)
            .select("_key", "_last"), "shared-lines")
        dropped = tables.keep(written(lines.join(shared, "_key").where("_doc != _last").groupBy("_doc", "_copy").agg(
            F.collect_list("_at").alias("_dropped")), "dropped-lines"))

    whole = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines").cast("int") - 1), "_dropped")
    out = docs.join(dropped, ["_doc", "_copy"], "left").withColumn("n_lines", F.size(whole).cast("long"))
    out = out.withColumn("_kept", F.when(F.col("_dropped").isNotNull(), kept))
    remaining = let(whole, lambda all_lines: F.array_join(F.transform("_kept", lambda at: all_lines[at]), "\n"))
    return out.withColumn(names["text"], F.when(F.col("_kept").isNull(), text).otherwise(remaining)).select(
        *restored, "n_lines", F.when(F.col("_kept").isNull(), 0).otherwise(
            F.col("n_lines") - F.size("_kept")).cast("long").alias("n_dropped"))


def corpus_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted and dropped in each document of a corpus folder, with a digest of the rest."""
    out = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
