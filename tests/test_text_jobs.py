"""Text jobs on a hand-sized tip collection; every tip is made up for the test."""
import re

from pyspark.sql import functions as F

from growthframe.plans import advice
from tests.tables import ts, write_tables

LEMMAS = [("ежики", "ежик", "ru", False), ("и", "и", "ru", True), ("сна", "сон", "ru", False)]


def _root(spark, tips):
    rows = [(i, 1, "forum", ts(2025, 1, 1 + i % 20), t) for i, t in tips]
    return write_tables(spark, advice_texts=rows, lemma_dict=LEMMAS)


def test_clean_and_lemma_counts(spark):
    root = _root(spark, [(1, "Ёжики, ёжик! 42"), (2, None), (3, "")])
    clean = {r.tip_id: r for r in advice.advice_clean(spark, root).collect()}
    assert set(clean) == {1, 3}
    assert clean[1].clean_text == "ежики ежик" and clean[1].n_tokens == 2 and clean[3].n_tokens == 0
    top = advice.advice_word_frequency(spark, root).collect()
    assert [(r.rank, r.lemma, r.occurrences, r.tips) for r in top] == [(1, "ежик", 2, 1)]


def test_ngrams_stop_at_stop_words_and_tip_ends(spark):
    root = _root(spark, [(1, "кофе сна и чай кофе"), (2, "сна кофе"), (3, "чай")])
    pairs = {(r.first, r.second): r.occurrences for r in advice.advice_bigram_frequency(spark, root).collect()}
    assert pairs == {("кофе", "сон"): 1, ("чай", "кофе"): 1, ("сон", "кофе"): 1}
    assert advice.advice_trigram_frequency(spark, root).count() == 0


def test_tasks_grow_in_number_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(advice, "TASK_TEXT", 20_000)
    raw = spark.createDataFrame([(k, "сон и отдых " * 50) for k in range(400)], "tip_id long, text string")
    tips = advice.bounded_tasks(raw)
    sizes = [r.n for r in tips.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("text")).alias("n")).collect()]
    assert sum(sizes) == 400 * 50 * 21 and max(sizes) < 3 * 20_000


def test_trigrams_are_counted_in_bounded_tasks(spark, monkeypatch, capsys):
    root = _root(spark, [(k, "кофе чай сна кофе чай сна") for k in range(40)])
    monkeypatch.setattr(advice, "TASK_TEXT", 20)
    top = advice.advice_trigram_frequency(spark, root)
    assert [(r.first, r.second, r.third, r.occurrences, r.tips) for r in top.collect()] == [
        ("кофе", "чай", "сон", 80, 40), ("сон", "кофе", "чай", 40, 40), ("чай", "сон", "кофе", 40, 40)]
    top.explain()
    assert re.search(r"hashpartitioning\(tip_id#\d+L, 90\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_bigrams_are_counted_in_bounded_tasks(spark, monkeypatch, capsys):
    root = _root(spark, [(k, "кофе чай сна кофе чай сна") for k in range(40)])
    monkeypatch.setattr(advice, "TASK_TEXT", 20)
    top = advice.advice_bigram_frequency(spark, root)
    assert [(r.first, r.second, r.occurrences, r.tips) for r in top.collect()] == [
        ("кофе", "чай", 80, 40), ("чай", "сон", 80, 40), ("сон", "кофе", 40, 40)]
    top.explain()
    assert re.search(r"hashpartitioning\(tip_id#\d+L, 90\), REPARTITION_BY_NUM", capsys.readouterr().out)


def test_regex_extract(spark):
    root = _root(spark, [(1, "См. https://ex.example/a1?x=2 и 15 минут 🌿☕ 007")])
    got = [(r.kind, r.ordinal, r.value) for r in advice.advice_regex_extract(spark, root).orderBy("kind", "ordinal").collect()]
    assert got == [("emoji", 1, "🌿"), ("emoji", 2, "☕"), ("number", 1, "15"), ("number", 2, "007"),
                   ("url", 1, "https://ex.example/a1?x=2")]


def test_near_duplicates(spark):
    root = _root(spark, [(5, "Спите  больше!"), (3, "спите больше"), (9, "СПИТЕ БОЛЬШЕ?"), (4, "другое")])
    rows = {r.tip_id: (r.group_id, r.group_size, r.keep) for r in advice.advice_near_duplicates(spark, root).collect()}
    assert rows == {3: (3, 3, True), 5: (3, 3, False), 9: (3, 3, False)}
