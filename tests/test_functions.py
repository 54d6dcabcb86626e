"""Column helpers: text cleaning, UTC calendar, p-value tails."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from growthframe.functions.stats import chi_square_upper_p, normal_two_sided_p, student_t_two_sided_p
from growthframe.functions.text import clean_text, word_count
from growthframe.functions.time import utc_date, utc_iso, utc_month, utc_ts, week_start


def test_clean_text_folds_case_yo_and_separators(spark):
    df = spark.createDataFrame([("Ёжики, ёжик! 42",), ("  ",), ("см. https://x.example/a-b",)], "t string")
    rows = df.select(clean_text("t").alias("c")).collect()
    assert rows[0].c == "ежики ежик"
    assert rows[1].c == ""
    assert rows[2].c == "см https x example a b"


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([("ÉLAN — Ёлка  и  ЁЖ!!",)], "t string")
    once = df.select(clean_text("t").alias("c"))
    twice = once.select(clean_text("c").alias("c"))
    assert once.first().c == twice.first().c


def test_word_count(spark):
    df = spark.createDataFrame([("a b c",), ("",)], "c string")
    assert [r.n for r in df.select(word_count("c").alias("n")).collect()] == [3, 0]


def test_utc_calendar_ignores_session_zone(spark):
    ts = dt.datetime(2025, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = df.select(utc_date("ts").alias("d"), utc_month("ts").alias("m"), utc_iso("ts").alias("s"),
                      week_start(utc_date("ts")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert r.d == dt.date(2025, 3, 31)
    assert r.m == dt.date(2025, 3, 1)
    assert r.s == "2025-03-31T23:30:00.000000Z"
    assert r.w == dt.date(2025, 3, 31)


def test_utc_literal(spark):
    r = spark.range(1).select(utc_ts("2026-07-01").alias("t")).first()
    assert r.t.replace(tzinfo=None) == dt.datetime(2026, 7, 1)


def test_tails(spark):
    r = spark.range(1).select(
        normal_two_sided_p(F.lit(1.959964)).alias("n"), student_t_two_sided_p(F.lit(2.228139), F.lit(10.0)).alias("t"),
        chi_square_upper_p(F.lit(3.841459), F.lit(1.0)).alias("c"),
        normal_two_sided_p(F.lit(None).cast("double")).alias("null_z")).first()
    assert r.n == pytest.approx(0.05, abs=1e-6)
    assert r.t == pytest.approx(0.05, abs=1e-6)
    assert r.c == pytest.approx(0.05, abs=1e-6)
    assert r.null_z is None
