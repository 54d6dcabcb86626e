"""Invariants that must hold on the regular sample whatever the data: sizes fixed by the
calendar, shares that sum to one, monotone windows, bounded ratios."""
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from growthframe.plans import advice, approx, cohorts, experiments, payments, sessions
from tests.tables import payment, session, ts, write_tables


def test_calendar_sizes(spark, sf001):
    assert sessions.daily_active_users(spark, sf001).count() == 546
    assert sessions.weekly_active_users(spark, sf001).count() == 79
    mau = sessions.monthly_active_users(spark, sf001)
    assert mau.where("channel = 'all'").count() == 18
    assert sessions.sticky_factor(spark, sf001).count() == 18
    assert payments.revenue_monthly_trend(spark, sf001).count() == 18


def test_retention_bounds(spark, sf001):
    r = cohorts.cohort_retention(spark, sf001)
    assert r.where("age = 0 AND retention <> 1.0").count() == 0
    assert r.where("retention < 0 OR retention > 1").count() == 0
    sizes = r.groupBy("cohort_month").agg(F.countDistinct("cohort_size").alias("k")).where("k > 1")
    assert sizes.count() == 0


def test_conversion_windows_are_monotone(spark, sf001):
    c = cohorts.purchase_conversion_by_cohort(spark, sf001)
    assert c.where("conv_7d > conv_14d OR conv_14d > conv_30d").count() == 0


def test_histogram_covers_every_purchase(spark, sf001):
    h = payments.payment_amount_histogram(spark, sf001).collect()
    assert [r.bin for r in sorted(h)] == list(range(52))
    assert sum(r.share for r in h) == pytest.approx(1.0)


def test_ltv_is_cumulative(spark, sf001):
    ltv = cohorts.cohort_ltv(spark, sf001)
    from pyspark.sql import Window

    w = Window.partitionBy("channel", "cohort_month").orderBy("age")
    bad = ltv.withColumn("prev", F.lag("cum_revenue").over(w)).where(
        F.col("prev").isNotNull() & (F.col("cum_revenue") != F.col("prev") + F.col("revenue")))
    assert bad.count() == 0


def test_ab_lifts_shared_by_both_arms(spark, sf001):
    d = experiments.ab_cumulative_daily(spark, sf001)
    per_day = d.groupBy("experiment", "day").agg(F.countDistinct("lift_conversion").alias("k"), F.count("*").alias("n"))
    assert per_day.where("n <> 2 OR k > 1").count() == 0


def test_word_ranks_are_dense_and_ordered(spark, sf001):
    rows = advice.advice_word_frequency(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.occurrences >= b.occurrences for a, b in zip(rows, rows[1:]))


def test_activity_and_revenue_can_be_asked_for_any_span(spark):
    folder = write_tables(spark, app_sessions=[session(1, 1, ts(2026, 6, 30)), session(2, 1, ts(2026, 8, 3)), session(3, 2, ts(2026, 8, 3))],
                          payments=[payment(1, 1, ts(2026, 8, 3), Decimal("5.00"))])
    span = ("2026-07-01", "2026-09-01")
    assert [r.dau for r in sessions.daily_active_users(spark, folder, *span).where("dau > 0").collect()] == [2]
    assert sessions.weekly_active_users(spark, folder, *span).agg({"wau": "max"}).first()[0] == 2
    for job in (sessions.monthly_active_users, approx.approx_monthly_active_users):
        assert {(r.month.month, r.channel): r.mau for r in job(spark, folder, *span).collect()} == {
            (7, "all"): 0, (7, "organic"): 0, (8, "all"): 2, (8, "organic"): 2}
    assert [r.mau for r in sessions.sticky_factor(spark, folder, *span).orderBy("month").collect()] == [0, 2]
    assert [r.revenue for r in payments.revenue_monthly_trend(spark, folder, *span).orderBy("month").collect()] == [0, 5]
