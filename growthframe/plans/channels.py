"""Traffic channels: revenue credited to touches before a purchase, and tests of channel differences."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthframe.functions.stats import ratio
from growthframe.functions.text import norm_label
from growthframe.functions.time import utc_ts
from growthframe.operators.hypothesis import holm_adjust, pairwise_mann_whitney
from growthframe.plans.payments import purchases
from growthframe.plans.sessions import first_touch, latest_sessions
from growthframe.plans.spend import resolved_spend
from growthframe.session import reliable_checkpoint
from growthframe.sources.tables import TableSource

DATA_END = "2026-07-01"
VALUE_DAYS = 90
#: Events of one user are ordered within pieces of this length, in microseconds (one hour).
PIECE = 3_600_000_000


def credited_touches(sessions: DataFrame, buys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Credit of every purchase for the sessions before it.

    Sessions and purchases of a user are merged into one timeline. How many touches a purchase
    has, and how much later purchases give to a touch, are running sums over it, so no purchase
    is joined with its sessions. The timeline is cut into pieces; only sums per piece are
    carried on, which spreads a user with a very long history over many tasks.

    Returns purchases as ``amount, touches, first, last`` (structs with the ``channel``, NULL
    without a touch) and sessions as ``channel, credit``. ``sessions`` must be one row per id.
    """
    visits = sessions.where(F.col("user_id").isNotNull()).select(
        "user_id", F.unix_micros("session_start").alias("at"), F.lit(0).alias("bought"), F.col("session_id").alias("id"),
        norm_label("channel").alias("channel"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    events = visits.unionByName(buys.select(
        "user_id", F.unix_micros("paid_at").alias("at"), F.lit(1).alias("bought"), F.col("payment_id").alias("id"),
        F.lit(None).cast("string").alias("channel"), "amount")).withColumn("piece", F.floor(F.col("at") / PIECE))
    touch = F.when(F.col("bought") == 0, F.struct("at", "id", "channel"))
    keys = ["user_id", "piece"]
    inside = Window.partitionBy(*keys).orderBy("at", "bought", "id")
    over = Window.partitionBy("user_id").orderBy("piece")
    earlier, later = over.rowsBetween(Window.unboundedPreceding, -1), over.rowsBetween(1, Window.unboundedFollowing)

    pieces = events.groupBy(*keys).agg(F.count_if(F.col("bought") == 0).alias("n"), F.min(touch).alias("head"), F.max(touch).alias("tail"))
    pieces = pieces.select(*keys, F.sum("n").over(earlier).alias("n_before"), F.max("tail").over(earlier).alias("tail_before"),
                           F.min("head").over(Window.partitionBy("user_id")).alias("first"))
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    timeline = events.withColumn("n_here", F.sum(1 - F.col("bought")).over(so_far)).withColumn("last_here", F.max(touch).over(so_far))
    timeline = timeline.join(pieces, keys, "left").withColumn("touches", F.coalesce("n_before", F.lit(0)) + F.col("n_here"))
    timeline = reliable_checkpoint(timeline.select(
        *keys, "at", "bought", "id", "channel", "amount", "touches", "first", F.coalesce("last_here", "tail_before").alias("last"),
        F.when((F.col("bought") == 1) & (F.col("touches") > 0), F.col("amount").cast("double") / F.col("touches")).alias("share")))

    owed = timeline.groupBy(*keys).agg(F.sum("share").alias("owed")).select(*keys, F.sum("owed").over(later).alias("owed_later"))
    owed_here = F.sum("share").over(inside.rowsBetween(1, Window.unboundedFollowing))
    credit = timeline.where("user_id is not null").withColumn("owed_here", owed_here).join(owed, keys).where("bought = 0").select(
        "channel", (F.coalesce("owed_here", F.lit(0.0)) + F.coalesce("owed_later", F.lit(0.0))).alias("credit"))
    touched = F.col("touches") > 0
    return timeline.where("bought = 1").select("amount", "touches", F.when(touched, F.col("first")).alias("first"),
                                               F.when(touched, F.col("last")).alias("last")), credit


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per channel by first, last and every touch before each purchase, against its spend.

    Purchases without an earlier session count under 'unknown', so each way of crediting adds
    up to all revenue.
    """
    src = TableSource(spark, tables_dir)
    sessions = latest_sessions(src.read("app_sessions"), ["user_id", "session_start", "channel"])
    bought, credit = credited_touches(sessions, purchases(src.read("payments")))

    def rows(df: DataFrame, channel, **values) -> DataFrame:
        kinds = {"revenue_first": "decimal(18,2)", "revenue_last": "decimal(18,2)", "revenue_linear": "double", "spend": "decimal(18,2)"}
        return df.select(channel.alias("channel"), *[F.expr(values.get(name, "null")).cast(kind).alias(name) for name, kind in kinds.items()])

    named = lambda touch: F.when(F.col(touch).isNull(), "unknown").otherwise(F.col(f"{touch}.channel"))
    every = (rows(bought, named("first"), revenue_first="amount").unionByName(rows(bought, named("last"), revenue_last="amount"))
             .unionByName(rows(bought.where("touches = 0"), F.lit("unknown"), revenue_linear="amount"))
             .unionByName(rows(credit.where("credit != 0"), F.col("channel"), revenue_linear="credit"))
             .unionByName(rows(resolved_spend(src.read("ad_spend")), F.col("channel"), spend="cost")))
    money = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(18,2)").alias(name)
    total = every.groupBy("channel").agg(money("revenue_first"), money("revenue_last"), F.coalesce(
        F.sum("revenue_linear"), F.lit(0.0)).alias("revenue_linear"), F.sum("spend").cast("decimal(18,2)").alias("spend"))
    return total.select("*", *[(ratio(F.col(f"revenue_{way}"), F.col("spend")) - 1).alias(f"romi_{way}") for way in ("first", "last", "linear")])


def channel_revenue_tests(spark: SparkSession, tables_dir: str, as_of: str = DATA_END, days: int = VALUE_DAYS,
                          alpha: float = 0.05) -> DataFrame:
    """Rank tests of revenue per user between all pairs of acquisition channels, Holm-adjusted.

    A user's value is what they paid in the ``days`` after their first session; users whose
    span is not over by ``as_of`` are left out.
    """
    src = TableSource(spark, tables_dir)
    users = first_touch(latest_sessions(src.read("app_sessions"), ["user_id", "session_start", "channel", "device", "region", "campaign_id"]))
    span = F.expr(f"INTERVAL {days} DAYS")
    users = users.where(F.col("first_session_at") <= utc_ts(as_of) - span).select("user_id", "first_session_at", "channel")
    paid = purchases(src.read("payments")).join(users, "user_id").where(
        (F.col("paid_at") >= F.col("first_session_at")) & (F.col("paid_at") < F.col("first_session_at") + span))
    values = users.join(paid.groupBy("user_id").agg(F.sum("amount").alias("value")), "user_id", "left").select(
        "channel", F.coalesce("value", F.lit(0)).cast("double").alias("value"))
    tests = pairwise_mann_whitney(reliable_checkpoint(values), "value", "channel")
    return holm_adjust(tests, "p_value").select(
        F.col("group_a").alias("channel_a"), F.col("group_b").alias("channel_b"), "n_a", "n_b", "mean_a", "mean_b", "u", "z", "p_value",
        "p_holm", (F.col("p_holm") < alpha).alias("significant"))
