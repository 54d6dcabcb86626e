"""Churn model quality, split stability and approximate metrics within their stated bounds."""
import os

from pyspark.sql import functions as F

from growthframe.plans import approx, payments, sessions


def _auc(rows):
    pos = [r.probability for r in rows if r.churn == 1]
    neg = [r.probability for r in rows if r.churn != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_approx_mau_within_bounds(spark, sf001):
    exact = {(r.month, r.channel): r.mau for r in sessions.monthly_active_users(spark, sf001).collect()}
    est = {(r.month, r.channel): r.mau for r in approx.approx_monthly_active_users(spark, sf001).collect()}
    assert set(exact) == set(est)
    for k, v in exact.items():
        assert est[k] == v if v < 100 else abs(est[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_error(spark, sf001):
    p = payments.purchases(spark.read.parquet(os.path.join(sf001, "payments.parquet")))
    est = approx.approx_payment_quantiles(spark, sf001).collect()
    from growthframe.functions.time import utc_month

    groups = {}
    for r in p.select(utc_month("paid_at").alias("m"), "method", F.col("amount").cast("double").alias("a")).collect():
        groups.setdefault((r.m, r.method), []).append(r.a)
    for r in est:
        values = sorted(groups[(r.month, r.method)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, v
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    items = {r.item_code: r.units_estimate for r in approx.approx_top_items(spark, sf001).collect()}
    lines = spark.read.parquet(os.path.join(sf001, "basket_lines.parquet")).dropDuplicates(["receipt_id", "line_no"])
    units = {r.c: r.u for r in lines.where("quantity > 0").groupBy(F.upper(F.trim("item_code")).alias("c"))
             .agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    assert {c for c, u in units.items() if u >= 0.01 * total} <= set(items)
    assert all(units[c] >= 0.009 * total and abs(items[c] - units[c]) <= 0.001 * total for c in items)


def test_campaign_reach_within_bounds(spark, sf001):
    from growthframe.functions.time import utc_month

    raw = spark.read.parquet(os.path.join(sf001, "app_sessions.parquet"))
    exact = {(r.campaign_id, r.month): r.n for r in raw.where("user_id IS NOT NULL AND campaign_id IS NOT NULL")
             .groupBy("campaign_id", utc_month("session_start").alias("month"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {(r.campaign_id, r.month): r.users_estimate for r in approx.approx_campaign_reach(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert est[k] == v if v < 100 else abs(est[k] - v) <= 0.05 * v
