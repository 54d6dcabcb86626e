"""Cohorts and unit economics: retention, LTV, CAC, ROMI, payback, channel ranking.

Every metric is built from two small aggregated tables -- per-user acquisition
(one row per user) and activity or revenue per (cohort, age) -- so the only
shuffles over raw rows are the ones that aggregate them.

Definitions: periods are UTC calendar months; age is the difference of
year * 12 + month; ``as_of`` is exclusive; LTV = cumulative revenue / cohort
size (margin 1); CAC = spend / newly acquired users; ROMI = (LTV - CAC) / CAC.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthframe.functions.stats import ratio
from growthframe.functions.time import (as_date, month_index, months_between_idx, utc_date, utc_month, utc_ts,
                                        week_start, whole_days_between)
from growthframe.operators.distribution import exact_quantiles
from growthframe.operators.ranking import top_k_per_group
from growthframe.plans.payments import purchases
from growthframe.plans.sessions import first_touch, latest_sessions, user_activity
from growthframe.plans.spend import resolved_spend
from growthframe.sources.tables import TableSource

AS_OF = "2026-07-01"
FT_COLUMNS = ["user_id", "session_start", "channel", "device", "region", "campaign_id"]


def _first_touch(src: TableSource) -> DataFrame:
    return first_touch(latest_sessions(src.read("app_sessions"), FT_COLUMNS))


def _last_age(cohort: str, as_of: str) -> F.Column:
    """Oldest observed age of a cohort: the last full month before ``as_of``."""
    d = as_date(as_of)
    last_idx = d.year * 12 + d.month - 1
    return (F.lit(last_idx) - month_index(cohort)).cast("int")


def _age_grid(cohorts: DataFrame, cohort: str, as_of: str) -> DataFrame:
    """Every (cohort row, age) for ages 0..last observed; cohorts newer than as_of get none."""
    last = _last_age(cohort, as_of)
    return (cohorts.where(last >= 0)
            .withColumn("age", F.explode(F.sequence(F.lit(0), last))))


def assign_cohorts(activity: DataFrame, user: str, ts: str, grain: str = "month") -> DataFrame:
    """Add each user's first period (``cohort``) and each row's age in periods.

    The first period comes from a per-user aggregation joined back (not a window over
    the user), so a user with a very large history is pre-aggregated map-side.
    Grains: ``month`` (age in calendar months), ``week`` (Monday weeks) or ``day``.
    """
    day = utc_date(ts)
    period = {"day": day, "week": week_start(day), "month": F.trunc(day, "month")}[grain]
    rows = activity.withColumn("period", period)
    firsts = rows.where(F.col(user).isNotNull()).groupBy(user).agg(F.min("period").alias("cohort"))
    out = rows.join(firsts, user, "left")
    if grain == "month":
        age = months_between_idx("period", "cohort")
    else:
        age = (F.datediff("period", "cohort") / (7 if grain == "week" else 1)).cast("int")
    return out.withColumn("age", age)


def retention_matrix(ft: DataFrame, activity: DataFrame, as_of: str, by: list[str] | None = None) -> DataFrame:
    """[by...], cohort_month, age, cohort_size, active_users, retention from user cohorts and monthly activity."""
    by = list(by or [])
    keys = [*by, "cohort_month"]
    sizes = ft.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_size"))
    d = as_date(as_of)
    active = (activity.where(F.col("period") < F.lit(d))
              .join(ft.select("user_id", *keys), "user_id")
              .withColumn("age", months_between_idx("period", "cohort_month"))
              .where(F.col("age") >= 0)
              .groupBy(*keys, "age").agg(F.count(F.lit(1)).alias("active_users")))
    grid = _age_grid(sizes, "cohort_month", as_of)
    return (grid.join(active, [*keys, "age"], "left")
            .select(*keys, "age", "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))
            .withColumn("retention", ratio(F.col("active_users"), F.col("cohort_size"))))


def ltv_table(ft: DataFrame, buys: DataFrame, as_of: str) -> DataFrame:
    """channel, cohort_month, age, cohort_size, revenue, cum_revenue, ltv (zero-filled ages)."""
    sizes = ft.groupBy("channel", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    rev = (buys.where(F.col("paid_at") < utc_ts(as_of))
           .join(ft.select("user_id", "channel", "cohort_month"), "user_id")
           .withColumn("age", F.greatest(months_between_idx(utc_month("paid_at"), "cohort_month"), F.lit(0)))
           .groupBy("channel", "cohort_month", "age").agg(F.sum("amount").alias("revenue")))
    grid = _age_grid(sizes, "cohort_month", as_of)
    w = (Window.partitionBy("channel", "cohort_month").orderBy("age")
         .rowsBetween(Window.unboundedPreceding, 0))  # ages of one cohort: bounded
    out = grid.join(rev, ["channel", "cohort_month", "age"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)"))
    out = out.withColumn("cum_revenue", F.sum("revenue").over(w).cast("decimal(18,2)"))
    return out.select("channel", "cohort_month", F.col("age").cast("int").alias("age"), "cohort_size",
                      "revenue", "cum_revenue", ratio(F.col("cum_revenue"), F.col("cohort_size")).alias("ltv"))


def monthly_spend(spend: DataFrame) -> DataFrame:
    """Resolved spend per (channel, month)."""
    return spend.groupBy("channel", F.trunc("spend_date", "month").alias("month")).agg(
        F.sum("cost").cast("decimal(18,2)").alias("spend"))


def cac_table(ft: DataFrame, spend: DataFrame) -> DataFrame:
    """channel, month, spend, new_users, cac over (channel, month) with spend or new users."""
    new_users = ft.groupBy("channel", F.col("cohort_month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_users"))
    j = monthly_spend(spend).join(new_users, ["channel", "month"], "full")
    return j.select("channel", "month", "spend", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                    F.when(F.col("new_users") > 0, ratio(F.col("spend"), F.col("new_users"))).alias("cac"))


def romi_table(ltv: DataFrame, cac: DataFrame) -> DataFrame:
    """channel, cohort_month, age, ltv, cac, romi, ltv_to_cac."""
    j = ltv.join(cac.select("channel", F.col("month").alias("cohort_month"), "cac"),
                 ["channel", "cohort_month"], "left")
    ok = F.col("cac").isNotNull() & (F.col("cac") != 0)
    return j.select("channel", "cohort_month", "age", "ltv", "cac",
                    F.when(ok, (F.col("ltv") - F.col("cac")) / F.col("cac")).alias("romi"),
                    F.when(ok, F.col("ltv") / F.col("cac")).alias("ltv_to_cac"))


def _inputs(spark: SparkSession, tables_dir: str, with_spend: bool = False):
    src = TableSource(spark, tables_dir)
    ft = _first_touch(src)
    buys = purchases(src.read("payments"))
    spend = resolved_spend(src.read("ad_spend")) if with_spend else None
    return src, ft, buys, spend


# ---------------------------------------------------------------- jobs

def cohort_retention(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Share of each monthly acquisition cohort active at each month of age."""
    src = TableSource(spark, tables_dir)
    raw = src.read("app_sessions")
    ft = first_touch(latest_sessions(raw, FT_COLUMNS))
    return retention_matrix(ft, user_activity(raw, "month"), as_of)


def retention_by_channel(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The monthly retention matrix split by acquisition channel."""
    src = TableSource(spark, tables_dir)
    raw = src.read("app_sessions")
    ft = first_touch(latest_sessions(raw, FT_COLUMNS))
    return retention_matrix(ft, user_activity(raw, "month"), as_of, by=["channel"])


def cohort_ltv(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cumulative revenue per acquired user by channel, cohort month and age."""
    _, ft, buys, _ = _inputs(spark, tables_dir)
    return ltv_table(ft, buys, as_of)


def ltv_curve(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Cumulative revenue per acquired user by channel and month of age, pooled over every
    cohort old enough to have reached that age (cohorts weighted by their size)."""
    _, ft, buys, _ = _inputs(spark, tables_dir)
    per_age = ltv_table(ft, buys, as_of).groupBy("channel", "age").agg(
        F.count(F.lit(1)).alias("cohorts"), F.sum("cohort_size").cast("long").alias("users"),
        F.sum("cum_revenue").cast("decimal(18,2)").alias("cum_revenue"))
    return per_age.withColumn("ltv", ratio(F.col("cum_revenue"), F.col("users")))


def monthly_cac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved ad spend per channel and month divided by users acquired in it."""
    src = TableSource(spark, tables_dir)
    return cac_table(_first_touch(src), resolved_spend(src.read("ad_spend")))


def cohort_romi(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """ROMI and LTV/CAC by channel, cohort month and age."""
    _, ft, buys, spend = _inputs(spark, tables_dir, with_spend=True)
    return romi_table(ltv_table(ft, buys, as_of), cac_table(ft, spend))


def cohort_payback(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """First age at which each paid cohort's LTV covers its CAC."""
    romi = cohort_romi(spark, tables_dir, as_of)
    paid = romi.where(F.col("cac").isNotNull() & (F.col("cac") > 0))
    return paid.groupBy("channel", "cohort_month").agg(
        F.first("cac").alias("cac"), F.max("age").alias("max_age"),
        F.min(F.when(F.col("romi") >= 0, F.col("age"))).alias("payback_age"),
        F.max_by("romi", "age").alias("romi_last"))


def channel_ranking(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, horizon: int = 6) -> DataFrame:
    """Paid channels ranked by ROMI at age ``horizon`` over cohorts old enough to have reached it."""
    _, ft, buys, spend = _inputs(spark, tables_dir, with_spend=True)
    d = as_date(as_of)
    last_idx = d.year * 12 + d.month - 1
    eligible = (month_index("cohort_month") + horizon) <= F.lit(last_idx)
    ltv = ltv_table(ft, buys, as_of).where(eligible & (F.col("age") <= horizon))
    per_channel = ltv.groupBy("channel").agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    users = ft.where(eligible).groupBy("channel").agg(F.count(F.lit(1)).alias("new_users"))
    sp = (monthly_spend(spend).withColumnRenamed("month", "cohort_month").where(eligible)
          .groupBy("channel").agg(F.sum("spend").cast("decimal(18,2)").alias("spend")))
    j = (sp.where(F.col("spend") > 0).join(users, "channel", "left").join(per_channel, "channel", "left")
         .select("channel", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"), "spend",
                 F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    j = j.select("*", ratio(F.col("revenue"), F.col("new_users")).alias("ltv"),
                 ratio(F.col("spend"), F.col("new_users")).alias("cac"),
                 (ratio(F.col("revenue"), F.col("spend")) - 1).alias("romi"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("romi").desc_nulls_last(), "channel")  # one row per channel
    return j.select("channel", "new_users", "spend", "revenue", "ltv", "cac", "romi",
                    F.row_number().over(w).cast("int").alias("rank"), (F.col("romi") < 0).alias("loss_maker"))


def _buyer_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, ft, buys, _ = _inputs(spark, tables_dir)
    first_buy = buys.groupBy("user_id").agg(F.min("paid_at").alias("first_purchase_at"))
    return ft.join(first_buy, "user_id", "left")


def purchase_conversion_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each (channel, cohort month) buying within 7, 14 and 30 days of the first session."""
    j = _buyer_days(spark, tables_dir)
    secs = F.greatest((F.unix_micros("first_purchase_at") - F.unix_micros("first_session_at")) / 1e6, F.lit(0.0))

    def within(days: int):
        return F.count_if(F.col("first_purchase_at").isNotNull() & (secs < days * 86400.0))

    agg = j.groupBy("channel", "cohort_month").agg(
        F.count(F.lit(1)).alias("users"), within(7).alias("_c7"), within(14).alias("_c14"), within(30).alias("_c30"))
    return agg.select("channel", "cohort_month", "users",
                      ratio(F.col("_c7"), F.col("users")).alias("conv_7d"),
                      ratio(F.col("_c14"), F.col("users")).alias("conv_14d"),
                      ratio(F.col("_c30"), F.col("users")).alias("conv_30d"))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days from first session to first purchase, per acquisition channel."""
    j = _buyer_days(spark, tables_dir).where(F.col("first_purchase_at").isNotNull())
    days = F.greatest(whole_days_between("first_purchase_at", "first_session_at"), F.lit(0)).cast("double")
    j = j.withColumn("days", days)
    agg = j.groupBy("channel").agg(
        F.count(F.lit(1)).alias("buyers"), F.avg("days").alias("mean_days"),
        F.count_if(F.col("days") == 0).alias("_same"))
    q = exact_quantiles(j, "days", ["channel"], [0.25, 0.5, 0.75], ["p25_days", "median_days", "p75_days"]).drop("n")
    return agg.join(q, "channel").select("channel", "buyers", "p25_days", "median_days", "p75_days", "mean_days",
                      ratio(F.col("_same"), F.col("buyers")).alias("share_same_day"))


def top_campaigns_by_spend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k campaigns with the largest resolved spend per channel, with acquired users."""
    src = TableSource(spark, tables_dir)
    spend = resolved_spend(src.read("ad_spend")).groupBy("channel", "campaign_id").agg(
        F.sum("cost").cast("decimal(18,2)").alias("spend"))
    acquired = (_first_touch(src).where(F.col("campaign_id").isNotNull())
                .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("acquired_users")))
    ranked = top_k_per_group(spend, ["channel"], [F.col("spend").desc(), F.col("campaign_id")], k)
    j = ranked.join(acquired, "campaign_id", "left")
    return j.select("channel", "rank", "campaign_id", "spend",
                    F.coalesce("acquired_users", F.lit(0)).cast("long").alias("acquired_users"),
                    F.when(F.col("acquired_users") > 0, ratio(F.col("spend"), F.col("acquired_users")))
                    .alias("cost_per_user"))
