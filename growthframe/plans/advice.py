"""Frequent words and word combinations in free-text tips.

Texts are cleaned with JVM string functions, split into words and looked up in a
fixed lemma dictionary that is broadcast (its size does not grow with the data).
Bigrams and trigrams are formed from each tip's own word array, so they never span tips.
"""
from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.functions.stats import ratio
from growthframe.functions.text import clean_text, word_count
from growthframe.functions.time import utc_month
from growthframe.operators.ranking import top_k, top_k_per_group
from growthframe.session import reliable_checkpoint
from growthframe.sources.tables import TableSource

THEMES = ["сон", "отдых", "работа", "спорт", "стресс"]  # theme lemmas tracked by month

URL_PATTERN = r"https?://\S+"
NUMBER_PATTERN = r"[0-9]+"
EMOJI_PATTERN = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]"

#: Bytes of text whose word combinations one task counts, as its memory grows with them.
TASK_TEXT = 4 << 20


def distinct_tips(raw: DataFrame) -> DataFrame:
    """One row per tip_id (rows sharing a tip_id are copies)."""
    return raw.dropDuplicates(["tip_id"])


def bounded_tasks(raw: DataFrame) -> DataFrame:
    """``raw`` spread over more tasks the more text it holds, all rows of a tip in one of them.

    Copies are dropped and combinations counted within these tasks, without a further shuffle of the texts.
    """
    size = raw.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_TEXT))
    return raw.repartition(tasks, "tip_id")


def cleaned_tips(raw: DataFrame) -> DataFrame:
    """tip_id, source, posted_at, clean_text, n_tokens for tips with a text."""
    t = distinct_tips(raw).where(F.col("text").isNotNull())
    return t.select("tip_id", "source", "posted_at", clean_text("text").alias("clean_text")).withColumn(
        "n_tokens", word_count("clean_text"))


def _dictionary(lemmas: DataFrame, suffix: str) -> DataFrame:
    return F.broadcast(lemmas.select(F.col("form").alias(f"form{suffix}"), F.col("lemma").alias(f"lemma{suffix}"),
                                     F.col("is_stop").alias(f"stop{suffix}")))


def lemmatize(df: DataFrame, token: str, lemmas: DataFrame, suffix: str) -> DataFrame:
    """Attach lemma<suffix> (the token itself when unknown) and stop<suffix> (false when unknown)."""
    d = _dictionary(lemmas, suffix)
    j = df.join(d, F.col(token) == F.col(f"form{suffix}"), "left")
    return (j.withColumn(f"lemma{suffix}", F.coalesce(F.col(f"lemma{suffix}"), F.col(token)))
            .withColumn(f"stop{suffix}", F.coalesce(F.col(f"stop{suffix}"), F.lit(False)))
            .drop(f"form{suffix}"))


def tokens(clean: DataFrame, lemmas: DataFrame) -> DataFrame:
    """tip_id, source, posted_at, pos, token, lemma, is_stop: one row per word occurrence."""
    words = clean.where(F.col("clean_text") != "").select(
        "tip_id", "source", "posted_at", F.posexplode(F.split("clean_text", " ")).alias("pos", "token"))
    t = lemmatize(words, "token", lemmas, "")
    return t.select("tip_id", "source", "posted_at", F.col("pos").cast("int").alias("pos"), "token",
                    "lemma", F.col("stop").alias("is_stop"))


def ngrams(clean: DataFrame, lemmas: DataFrame, n: int) -> DataFrame:
    """tip_id and lemma_1..lemma_n of every n consecutive non-stop words within a tip."""
    words = clean.where(F.col("clean_text") != "").select("tip_id", F.split("clean_text", " ").alias("w"))
    starts = F.sequence(F.lit(0), F.size("w") - n)
    grams = words.where(F.size("w") >= n).select(
        "tip_id", F.explode(F.transform(starts, lambda i: F.struct(
            *[F.element_at("w", i + k + 1).alias(f"t{k + 1}") for k in range(n)]))).alias("g"))
    grams = grams.select("tip_id", *[F.col(f"g.t{k + 1}").alias(f"t{k + 1}") for k in range(n)])
    for k in range(1, n + 1):
        grams = lemmatize(grams, f"t{k}", lemmas, f"_{k}")
    keep = F.lit(True)
    for k in range(1, n + 1):
        keep = keep & ~F.col(f"stop_{k}")
    return grams.where(keep).select("tip_id", *[F.col(f"lemma_{k}") for k in range(1, n + 1)])


def ngram_counts(grams: DataFrame, n: int) -> DataFrame:
    keys = [f"lemma_{k}" for k in range(1, n + 1)]
    return grams.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"),
                                    F.count_distinct("tip_id").alias("tips"))


def _load(spark: SparkSession, tables_dir: str):
    src = TableSource(spark, tables_dir)
    return cleaned_tips(src.read("advice_texts")), src.read("lemma_dict")


def _load_for_ngrams(spark: SparkSession, tables_dir: str):
    src = TableSource(spark, tables_dir)
    return cleaned_tips(bounded_tasks(src.read("advice_texts"))), src.read("lemma_dict")


# ---------------------------------------------------------------- jobs

def advice_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tip's cleaned text and word count."""
    clean, _ = _load(spark, tables_dir)
    return clean.select("tip_id", "source", "posted_at", "clean_text", F.col("n_tokens").cast("int"))


def advice_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences with position, lemma and stop-word flag."""
    clean, lemmas = _load(spark, tables_dir)
    return tokens(clean, lemmas).select("tip_id", "pos", "token", "lemma", "is_stop")


def advice_word_frequency(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent non-stop lemmas with occurrence and tip counts."""
    clean, lemmas = _load(spark, tables_dir)
    words = tokens(clean, lemmas).where(~F.col("is_stop"))
    counts = words.groupBy("lemma").agg(F.count(F.lit(1)).alias("occurrences"),
                                        F.count_distinct("tip_id").alias("tips"))
    total = counts.select(F.sum("occurrences")).scalar()
    best = top_k(counts, [F.col("occurrences").desc(), F.col("lemma")], k)
    return best.select("rank", "lemma", "occurrences", "tips", ratio(F.col("occurrences"), total).alias("share"))


def advice_bigram_frequency(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most frequent pairs of adjacent non-stop lemmas."""
    clean, lemmas = _load_for_ngrams(spark, tables_dir)
    counts = ngram_counts(ngrams(clean, lemmas, 2), 2)
    best = top_k(counts, [F.col("occurrences").desc(), F.col("lemma_1"), F.col("lemma_2")], k)
    return best.select("rank", F.col("lemma_1").alias("first"), F.col("lemma_2").alias("second"),
                       "occurrences", "tips")


def advice_trigram_frequency(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The k most frequent runs of three adjacent non-stop lemmas."""
    clean, lemmas = _load_for_ngrams(spark, tables_dir)
    counts = ngram_counts(ngrams(clean, lemmas, 3), 3)
    best = top_k(counts, [F.col("occurrences").desc(), F.col("lemma_1"), F.col("lemma_2"), F.col("lemma_3")], k)
    return best.select("rank", F.col("lemma_1").alias("first"), F.col("lemma_2").alias("second"),
                       F.col("lemma_3").alias("third"), "occurrences", "tips")


def advice_collocations(spark: SparkSession, tables_dir: str, min_count: int = 20, k: int = 50) -> DataFrame:
    """Bigrams seen at least ``min_count`` times ranked by pointwise mutual information."""
    clean, lemmas = _load_for_ngrams(spark, tables_dir)
    # one row per distinct bigram, read by the total, both marginals and the ranking: written once
    counts = reliable_checkpoint(ngram_counts(ngrams(clean, lemmas, 2), 2).select("lemma_1", "lemma_2", "occurrences"))
    n = counts.select(F.sum("occurrences")).scalar()
    left = counts.groupBy("lemma_1").agg(F.sum("occurrences").alias("_cx"))
    right = counts.groupBy("lemma_2").agg(F.sum("occurrences").alias("_cy"))
    scored = (counts.where(F.col("occurrences") >= min_count).join(left, "lemma_1").join(right, "lemma_2")
              .withColumn("pmi", F.log2(F.col("occurrences").cast("double") * n / (F.col("_cx").cast("double") * F.col("_cy")))))
    best = top_k(scored, [F.col("pmi").desc(), F.col("lemma_1"), F.col("lemma_2")], k)
    return best.select("rank", F.col("lemma_1").alias("first"), F.col("lemma_2").alias("second"),
                       "occurrences", "pmi")


def advice_regex_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, numbers (outside links) and emoji of each raw tip, one row per match in text order."""
    tips = distinct_tips(TableSource(spark, tables_dir).read("advice_texts", ["tip_id", "text"])).where(
        F.col("text").isNotNull())
    no_urls = F.regexp_replace("text", URL_PATTERN, " ")
    kinds = {"url": F.regexp_extract_all("text", F.lit(URL_PATTERN), 0),
             "number": F.regexp_extract_all(no_urls, F.lit(NUMBER_PATTERN), 0),
             "emoji": F.regexp_extract_all("text", F.lit(EMOJI_PATTERN), 0)}
    parts = [tips.select("tip_id", F.lit(kind).alias("kind"), F.posexplode(expr).alias("p", "value"))
             for kind, expr in kinds.items()]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("tip_id", "kind", (F.col("p") + 1).cast("int").alias("ordinal"), "value")


def advice_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips whose cleaned texts coincide, grouped under the smallest tip_id.

    Groups are keyed by a SHA-256 digest of the cleaned text, so only 32 bytes per
    tip cross the shuffle however long the text is.
    """
    clean, _ = _load(spark, tables_dir)
    keyed = clean.where(F.col("clean_text") != "").select("tip_id", F.sha2("clean_text", 256).alias("_h"))
    groups = keyed.groupBy("_h").agg(F.min("tip_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return (keyed.join(groups.where(F.col("group_size") >= 2), "_h")
            .select("tip_id", "group_id", "group_size", (F.col("tip_id") == F.col("group_id")).alias("keep")))


def advice_words_by_source(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent non-stop lemmas of each tip source."""
    clean, lemmas = _load(spark, tables_dir)
    words = tokens(clean, lemmas).where(~F.col("is_stop"))
    counts = words.groupBy("source", "lemma").agg(F.count(F.lit(1)).alias("occurrences"))
    totals = words.groupBy("source").agg(F.count(F.lit(1)).alias("_total"))
    best = top_k_per_group(counts, ["source"], [F.col("occurrences").desc(), F.col("lemma")], k)
    return best.join(totals, "source").select("source", "rank", "lemma", "occurrences",
                                              ratio(F.col("occurrences"), F.col("_total")).alias("share"))


def advice_monthly_topics(spark: SparkSession, tables_dir: str, themes: list[str] | None = None) -> DataFrame:
    """Monthly tip counts and the share of tips mentioning each theme lemma."""
    themes = themes or THEMES
    clean, lemmas = _load(spark, tables_dir)
    months = clean.groupBy(utc_month("posted_at").alias("month")).agg(F.count(F.lit(1)).alias("tips"))
    hits = (tokens(clean, lemmas).where(F.col("lemma").isin(themes))
            .select(utc_month("posted_at").alias("month"), F.col("lemma").alias("theme"), "tip_id").distinct()
            .groupBy("month", "theme").agg(F.count(F.lit(1)).alias("tips_with_theme")))
    grid = months.withColumn("theme", F.explode(F.array(*[F.lit(t) for t in themes])))
    out = grid.join(hits, ["month", "theme"], "left").fillna(0, ["tips_with_theme"])
    return out.select("month", "theme", "tips", F.col("tips_with_theme").cast("long"),
                      ratio(F.col("tips_with_theme"), F.col("tips")).alias("share"))
