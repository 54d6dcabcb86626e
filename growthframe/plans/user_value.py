"""What new users will pay in their first half year, forecast from their first 30 days."""
from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.functions.text import norm_label
from growthframe.functions.time import utc_hour, utc_ts
from growthframe.plans.payments import purchases
from growthframe.plans.sessions import latest_sessions
from growthframe.session import dataset_dir, reliable_checkpoint
from growthframe.sources.tables import TableSource

SEEN_DAYS = 30
VALUE_DAYS = 180
FEATURES = ["log_revenue", "purchases", "last_purchase_day", "active_hours", "visits", "pages"]


def first_days(src: TableSource, as_of: str) -> DataFrame:
    """Users whose first 30 days are over by ``as_of``, with what they did in them and what they paid later.

    ``later`` is the revenue from day 30 until day 180 and NULL while that time isn't over. Visits are
    summed up by hour before a user's hours meet, so that an account with very many visits stays
    small; the hour in which day 30 starts is left out whole.
    """
    after = lambda days: F.col("first.session_start") + F.expr(f"interval {days * 24} hours")
    c = F.col
    hourly = latest_sessions(src.read("app_sessions"), ["user_id", "session_start", "channel", "page_views"]).where("user_id is not null").groupBy(
        "user_id", utc_hour("session_start").alias("hour")).agg(
        F.min(F.struct("session_start", "session_id", norm_label("channel").alias("channel"))).alias("first"),
        F.count(F.lit(1)).alias("visits"), F.sum("page_views").alias("pages"))
    users = hourly.groupBy("user_id").agg(F.min("first").alias("first"), F.collect_list(F.struct("hour", "visits", "pages")).alias("hours"))
    early = F.filter("hours", lambda h: h["hour"] + F.expr("interval 1 hour") <= after(SEEN_DAYS))
    total = lambda name: F.aggregate("early", F.lit(0).cast("long"), lambda t, h: t + F.coalesce(h[name], F.lit(0)))
    users = reliable_checkpoint(users.where(after(SEEN_DAYS) <= utc_ts(as_of)).withColumn("early", early).select(
        "user_id", "first.channel", c("first.session_start").alias("start"), after(SEEN_DAYS).alias("day_30"), after(VALUE_DAYS).alias("day_180"),
        F.size("early").alias("active_hours"), total("visits").alias("visits"), total("pages").alias("pages")))

    seen = c("paid_at") < c("day_30")
    paid = purchases(src.read("payments")).join(users.select("user_id", "start", "day_30", "day_180"), "user_id").groupBy("user_id").agg(
        F.sum(F.when(seen, c("amount"))).alias("revenue"), F.count_if(seen).alias("purchases"),
        F.max(F.when(seen, F.timestamp_diff("DAY", c("start"), c("paid_at")))).alias("last_purchase_day"),
        F.sum(F.when(~seen & (c("paid_at") < c("day_180")), c("amount"))).alias("later"))
    money = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(18,2)")
    return users.join(paid, "user_id", "left").select(
        "user_id", "channel", "active_hours", "visits", "pages", money("revenue").alias("revenue_30d"),
        F.log1p(F.greatest(money("revenue").cast("double"), F.lit(0.0))).alias("log_revenue"), F.coalesce("purchases", F.lit(0)).alias("purchases"),
        F.coalesce("last_purchase_day", F.lit(-1)).alias("last_purchase_day"), F.when(c("day_180") <= utc_ts(as_of), money("later")).alias("later"))


def user_value_forecast(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """Forecast of what users pay from day 30 until day 180, for young users and for a held-out quarter.

    A random forest learns from the other users whose half year is over; its leaves hold mean
    revenues, so a forecast is never negative and the forecasts of many users add up to about
    what they pay. The held-out users come with their actual revenue, to judge the forecasts by.
    The fitted model is saved for reuse. While nobody's half year is over, there is nothing to
    learn from and forecasts are 0.
    """
    users = reliable_checkpoint(first_days(TableSource(spark, tables_dir), as_of))
    held_out = F.pmod("user_id", F.lit(4)) == 0
    known = users.where(F.col("later").isNotNull() & ~held_out).withColumn("label", F.col("later").cast("double"))
    asked = users.where(F.col("later").isNull() | held_out)
    if known.isEmpty():
        forecast = asked.withColumn("forecast", F.lit(0.0))
    else:
        forest = RandomForestRegressor(numTrees=50, maxDepth=6, minInstancesPerNode=20, seed=11, predictionCol="forecast")
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)
        model.write().overwrite().save(dataset_dir(spark, tables_dir, "user_value_model"))
        forecast = model.transform(asked)
    return forecast.select("user_id", "channel", "revenue_30d", F.greatest("forecast", F.lit(0.0)).alias("forecast"), F.col("later").alias("actual"))
