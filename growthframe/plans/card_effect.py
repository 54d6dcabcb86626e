"""What a loyalty card changes in app spending: new holders against similar users without a card."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.functions.stats import ratio, student_t_two_sided_p
from growthframe.functions.text import norm_label
from growthframe.functions.time import as_date, month_index, utc_month
from growthframe.plans.payments import purchases
from growthframe.plans.sessions import first_touch, latest_sessions
from growthframe.session import reliable_checkpoint
from growthframe.sources.tables import TableSource

#: Whole months after the month of the card over which spending is compared.
WINDOW = 3
FIRST_TOUCH = ["user_id", "session_start", "channel", "device", "region", "campaign_id"]


def peer_spending(users: DataFrame, spent: DataFrame) -> DataFrame:
    """Number and spending of possible peers per ``channel, cohort_month, card, bought``.

    ``card`` is the month in which a holder got the card, ``bought`` whether there was a purchase
    before it. Users are first counted by the months of their first purchase and first card, so
    what is expanded to the months of comparison is bounded by the calendar, not by the users.
    Takes ``users(channel, cohort_month, first_buy, card)`` and ``spent`` with the same columns,
    a ``month`` and an ``amount``; months are counted from year 0.
    """
    group = ["channel", "cohort_month", "first_buy", "card"]
    free = F.col("card").isNull() | (F.col("card") > F.col("at") + WINDOW)
    bought = F.coalesce(F.col("first_buy") < F.col("at"), F.lit(False)).alias("bought")
    span = users.agg(F.min("card").alias("first"), F.max("card").alias("last"))
    heads = users.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "at", F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar()))).where(free).select(
        "channel", "cohort_month", "at", bought, "n", F.lit(0).cast("decimal(38,2)").alias("amount"))
    sums = spent.groupBy(*group, "month").agg(F.sum("amount").alias("amount")).withColumn(
        "at", F.explode(F.sequence(F.col("month") - WINDOW, F.col("month") - 1))).where(free).select(
        "channel", "cohort_month", "at", bought, F.lit(0).cast("long").alias("n"), F.col("amount").cast("decimal(38,2)").alias("amount"))
    return heads.unionByName(sums).groupBy("channel", "cohort_month", F.col("at").alias("card"), "bought").agg(
        F.sum("n").alias("peers"), F.sum("amount").alias("peer_spend")).where("peers > 0")


def loyalty_card_effect(spark: SparkSession, tables_dir: str, last_month: str = "2026-03-01") -> DataFrame:
    """Spending of new card holders against that of their peers, per tier and (NULL tier) for all.

    Peers came through the same channel in the same month, had or had not bought before the
    month of the card just as the holder, and have no card until the comparison ends. Spending
    is that of the three months after the month of the card; holders who got their card after
    ``last_month`` are left out, as their three months may not be over. ``t`` and ``p_value``
    test whether the mean difference is zero. This compares similar users; it can't rule out
    that people who plan to spend more are those who take a card.
    """
    src = TableSource(spark, tables_dir)
    cards = src.read("loyalty_cards", ["card_id", "customer_id", "issued_at", "tier"]).where("customer_id is not null").groupBy(
        F.col("customer_id").alias("user_id")).agg(F.min(F.struct("issued_at", "card_id", norm_label("tier").alias("tier"))).alias("first"))
    monthly = purchases(src.read("payments")).groupBy("user_id", month_index(utc_month("paid_at")).alias("month")).agg(
        F.sum("amount").alias("amount"))
    bought = monthly.groupBy("user_id").agg(F.min("month").alias("first_buy"), F.collect_list(F.struct("month", "amount")).alias("spent"))
    users = reliable_checkpoint(
        first_touch(latest_sessions(src.read("app_sessions"), FIRST_TOUCH)).select("user_id", "channel", "cohort_month")
        .join(cards, "user_id", "left").join(bought, "user_id", "left")
        .select("channel", "cohort_month", "first_buy", "spent", F.col("first.tier").alias("tier"),
                month_index(utc_month("first.issued_at")).alias("card")))
    spent = users.select("channel", "cohort_month", "first_buy", "card", F.inline("spent"))

    last = as_date(last_month)
    in_window = F.filter("spent", lambda s: (s["month"] > F.col("card")) & (s["month"] <= F.col("card") + WINDOW))
    spend = F.aggregate(F.coalesce(in_window, F.array().cast("array<struct<month:int,amount:decimal(28,2)>>")), F.lit(0).cast("decimal(38,2)"),
                        lambda total, s: (total + s["amount"]).cast("decimal(38,2)"))
    holders = users.where(F.col("card") <= last.year * 12 + last.month).select(
        "tier", "channel", "cohort_month", "card", F.coalesce(F.col("first_buy") < F.col("card"), F.lit(False)).alias("bought"),
        spend.cast("double").alias("spend"))
    compared = holders.join(peer_spending(users, spent), ["channel", "cohort_month", "card", "bought"], "left").select(
        "tier", "spend", ratio(F.col("peer_spend"), F.col("peers")).alias("peer"))
    n, effect = F.col("compared"), F.col("effect")
    t = F.when((n > 1) & (F.col("sd") > 0), effect / (F.col("sd") / F.sqrt(n)))
    return (compared.rollup("tier").agg(
        F.grouping("tier").alias("all_tiers"), F.count(F.lit(1)).alias("holders"), F.count("peer").alias("compared"),
        F.avg(F.when(F.col("peer").isNotNull(), F.col("spend"))).alias("mean_spend"), F.avg("peer").alias("mean_peer_spend"),
        F.avg(F.col("spend") - F.col("peer")).alias("effect"), F.stddev_samp(F.col("spend") - F.col("peer")).alias("sd"))
        .where("all_tiers = 1 or tier is not null")
        .select("tier", "holders", "compared", "mean_spend", "mean_peer_spend", "effect", t.alias("t"), student_t_two_sided_p(t, n - 1).alias("p_value")))
