"""A/B experiments: assignment cleaning, exposure audit, arm metrics and tests.

The unit is the user. Assignments come from the exposure log (arm labels
normalised); users seen in both arms of an experiment are excluded and written
aside. A user's orders are their distinct succeeded payments in the 14 days after
first exposure; non-buyers count as zero revenue.
"""
from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthframe.functions.stats import chi_square_upper_p, lift, ratio
from growthframe.functions.text import norm_label
from growthframe.functions.time import utc_date, utc_ts, whole_days_between
from growthframe.operators.distribution import exact_quantiles
from growthframe.operators.hypothesis import holm_adjust, mann_whitney, pooled_z_columns, welch_t_test
from growthframe.operators.sequential import spending_boundaries
from growthframe.plans.payments import purchases
from growthframe.plans.sessions import latest_sessions
from growthframe.session import dataset_dir, reliable_checkpoint
from growthframe.sources.sinks import overwrite_split, overwrite_table
from growthframe.sources.tables import TableSource

CONTROL = "control"
TREATMENT = "treatment"
ATTRIBUTION_DAYS = 14

ASSIGNMENT_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("arm", T.StringType()), T.StructField("first_exposed_at", T.TimestampType()),
    T.StructField("exposures", T.LongType()), T.StructField("platform", T.StringType()),
    T.StructField("last_exposed_at", T.TimestampType())])


def user_arms(exposures: DataFrame) -> DataFrame:
    """Per (experiment, user): arms seen, first and last exposure, exposure count, first platform."""
    platform = norm_label(F.col("context.platform"))
    first_platform = F.min(F.when(platform.isNotNull(), F.struct(
        F.col("exposed_at").alias("t"), F.col("exposure_id").alias("i"), platform.alias("p"))))
    return exposures.groupBy("experiment", "user_id").agg(
        F.sort_array(F.collect_set(norm_label("arm"))).alias("arms"),
        F.min("exposed_at").alias("first_exposed_at"), F.max("exposed_at").alias("last_exposed_at"),
        F.count_distinct("exposure_id").alias("exposures"), first_platform["p"].alias("platform"))


def assignments(exposures: DataFrame) -> DataFrame:
    """One row per (experiment, user) seen in exactly one arm."""
    ua = user_arms(exposures)
    return ua.where(F.size("arms") == 1).select(
        "experiment", "user_id", F.col("arms")[0].alias("arm"), "first_exposed_at", "exposures",
        "platform", "last_exposed_at")


def attributed_orders(assign: DataFrame, buys: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Purchases paid in [first_exposed_at, first_exposed_at + days) of each assignment."""
    a = assign.select("experiment", "user_id", "arm", "first_exposed_at")
    window_end = F.col("first_exposed_at") + F.expr(f"INTERVAL {days} DAYS")
    return (a.join(buys.select("user_id", "payment_id", "paid_at", "amount"), "user_id")
            .where((F.col("paid_at") >= F.col("first_exposed_at")) & (F.col("paid_at") < window_end)))


def user_outcomes(assign: DataFrame, orders: DataFrame) -> DataFrame:
    """Per assigned user: orders, revenue (0 for non-buyers), largest order, buyer flag."""
    per_user = orders.groupBy("experiment", "user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"), F.max("amount").alias("max_order"))
    return (assign.join(per_user, ["experiment", "user_id"], "left")
            .select("experiment", "user_id", "arm", "platform", "first_exposed_at",
                    F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"),
                    "max_order", (F.coalesce("orders", F.lit(0)) > 0).alias("is_buyer")))


def arm_summary(outcomes: DataFrame, by: list[str]) -> DataFrame:
    """users, buyers, orders, revenue per ``by`` + arm."""
    return outcomes.groupBy(*by, "arm").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("is_buyer").alias("buyers"),
        F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


def conversion_test(outcomes: DataFrame, by: list[str]) -> DataFrame:
    """Pooled two-proportion z-test of buyers / users, treatment against control, per ``by``."""
    s = outcomes.groupBy(*by).agg(
        F.count_if(F.col("arm") == CONTROL).alias("users_control"),
        F.count_if(F.col("arm") == TREATMENT).alias("users_treatment"),
        F.count_if((F.col("arm") == CONTROL) & F.col("is_buyer")).alias("_bc"),
        F.count_if((F.col("arm") == TREATMENT) & F.col("is_buyer")).alias("_bt"))
    cols = pooled_z_columns(F.col("_bc"), F.col("users_control"), F.col("_bt"), F.col("users_treatment"))
    return s.select(*by, "users_control", "users_treatment", *[v.alias(k) for k, v in cols.items()])


def _load(spark: SparkSession, tables_dir: str):
    src = TableSource(spark, tables_dir)
    assign = assignments(src.read("exposures"))
    buys = purchases(src.read("payments"))
    orders = attributed_orders(assign, buys)
    return assign, orders, user_outcomes(assign, orders)


# ---------------------------------------------------------------- jobs

def ingest_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment table (one arm per experiment and user); users in both arms quarantined with their arms."""
    ua = user_arms(TableSource(spark, tables_dir).read("exposures")).where(F.size("arms") > 0).select(
        "*", F.get("arms", F.lit(0)).alias("arm"), (F.size("arms") == 1).alias("one_arm"))
    assigned, both = overwrite_split(ua, "one_arm", dataset_dir(spark, tables_dir, "assignments"))
    overwrite_table(both.select("experiment", "user_id", "arms"), dataset_dir(spark, tables_dir, "assignments_quarantine"))
    return assigned.select(ASSIGNMENT_SCHEMA.names).drop("last_exposed_at")


def ab_exposure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per arm, users in both arms and a sample-ratio-mismatch chi-square per experiment."""
    ua = user_arms(TableSource(spark, tables_dir).read("exposures"))
    single = F.size("arms") == 1
    s = ua.groupBy("experiment").agg(
        F.count_if(single & (F.col("arms")[0] == CONTROL)).alias("users_control"),
        F.count_if(single & (F.col("arms")[0] == TREATMENT)).alias("users_treatment"),
        F.count_if(F.size("arms") > 1).alias("users_both"), F.count(F.lit(1)).alias("_all"))
    c = F.col("users_control").cast("double")
    t = F.col("users_treatment").cast("double")
    e = (c + t) / 2
    chi2 = F.when(e > 0, ((c - e) * (c - e) + (t - e) * (t - e)) / e)
    return s.select("experiment", "users_control", "users_treatment", "users_both",
                    ratio(F.col("users_both"), F.col("_all")).alias("share_both"),
                    chi2.alias("srm_chi2"), chi_square_upper_p(chi2, F.lit(1.0)).alias("srm_p"),
                    (chi_square_upper_p(chi2, F.lit(1.0)) < 0.001).alias("srm_flag"))


def ab_arm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, buyers, conversion, orders, revenue, revenue per user and average order per arm."""
    _, _, outcomes = _load(spark, tables_dir)
    s = arm_summary(outcomes, ["experiment"])
    return s.select("experiment", "arm", "users", "buyers", ratio(F.col("buyers"), F.col("users")).alias("conversion"),
                    "orders", "revenue", ratio(F.col("revenue"), F.col("users")).alias("revenue_per_user"),
                    ratio(F.col("revenue"), F.col("orders")).alias("avg_order"))


def ab_cumulative_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative arm metrics by UTC day of each experiment, with treatment lift over control."""
    src = TableSource(spark, tables_dir)
    # both are read several times below
    assign = reliable_checkpoint(assignments(src.read("exposures")))
    orders = reliable_checkpoint(attributed_orders(assign, purchases(src.read("payments"))))
    first_order = orders.groupBy("experiment", "user_id", "arm").agg(F.min("paid_at").alias("_fo"))
    new_users = assign.groupBy("experiment", "arm", utc_date("first_exposed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_u"))
    new_buyers = first_order.groupBy("experiment", "arm", utc_date("_fo").alias("day")).agg(
        F.count(F.lit(1)).alias("_b"))
    daily_orders = orders.groupBy("experiment", "arm", utc_date("paid_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_o"), F.sum("amount").alias("_r"))
    span = (assign.groupBy("experiment").agg(F.min("first_exposed_at").alias("_s"), F.max("last_exposed_at").alias("_e"))
            .join(orders.groupBy("experiment").agg(F.max("paid_at").alias("_eo")), "experiment", "left"))
    grid = span.select("experiment", F.explode(F.sequence(
        utc_date("_s"), F.greatest(utc_date("_e"), F.coalesce(utc_date("_eo"), utc_date("_e"))))).alias("day"))
    grid = grid.withColumn("arm", F.explode(F.array(F.lit(CONTROL), F.lit(TREATMENT))))
    keys = ["experiment", "arm", "day"]
    d = (grid.join(new_users, keys, "left").join(new_buyers, keys, "left").join(daily_orders, keys, "left")
         .fillna(0, ["_u", "_b", "_o"]))
    w = Window.partitionBy("experiment", "arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = d.select(*keys, F.sum("_u").over(w).cast("long").alias("users"),
                   F.sum("_b").over(w).cast("long").alias("buyers"),
                   F.sum("_o").over(w).cast("long").alias("orders"),
                   F.coalesce(F.sum("_r").over(w), F.lit(0)).cast("decimal(18,2)").alias("revenue"))
    cum = cum.withColumn("conversion", ratio(F.col("buyers"), F.col("users"))).withColumn(
        "avg_order", ratio(F.col("revenue"), F.col("orders")))
    ctl = cum.where(F.col("arm") == CONTROL).select("experiment", "day", F.col("conversion").alias("_cc"),
                                                    F.col("avg_order").alias("_ca"))
    trt = cum.where(F.col("arm") == TREATMENT).select("experiment", "day", F.col("conversion").alias("_tc"),
                                                      F.col("avg_order").alias("_ta"))
    lifts = ctl.join(trt, ["experiment", "day"]).select(
        "experiment", "day", lift(F.col("_tc"), F.col("_cc")).alias("lift_conversion"),
        lift(F.col("_ta"), F.col("_ca")).alias("lift_avg_order"))
    return cum.join(lifts, ["experiment", "day"], "left").select(
        "experiment", "arm", "day", "users", "buyers", "orders", "revenue", "conversion", "avg_order",
        "lift_conversion", "lift_avg_order")


def ab_conversion_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-sided z-test of conversion, treatment against control, per experiment."""
    _, _, outcomes = _load(spark, tables_dir)
    t = conversion_test(outcomes, ["experiment"])
    return t.select("experiment", "conv_control", "conv_treatment", "diff", "z", "p_value",
                    (F.col("p_value") < 0.05).alias("significant"))


def ab_revenue_mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney test of 14-day revenue per user (non-buyers 0), control as group a."""
    _, _, outcomes = _load(spark, tables_dir)
    mw = mann_whitney(outcomes, "revenue", "arm", CONTROL, TREATMENT, ["experiment"])
    return mw.select("experiment", F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"),
                     "u", "z", "p_value", lift(F.col("mean_b"), F.col("mean_a")).alias("rel_diff"))


def ab_average_order_welch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welch t-test of attributed order values, treatment minus control, per experiment."""
    _, orders, _ = _load(spark, tables_dir)
    w = welch_t_test(orders, "amount", "arm", TREATMENT, CONTROL, ["experiment"])
    return w.select("experiment", F.col("n_b").alias("n_control"), F.col("n_a").alias("n_treatment"),
                    F.col("mean_b").alias("mean_control"), F.col("mean_a").alias("mean_treatment"),
                    "t", "df", "p_value")


def ab_test_report(spark: SparkSession, tables_dir: str, max_orders: int = 2, pct: float = 0.99,
                   alpha: float = 0.05) -> DataFrame:
    """Conversion and revenue-per-user tests on raw and outlier-filtered users, Holm-adjusted."""
    _, orders, outcomes = _load(spark, tables_dir)
    p99 = exact_quantiles(orders, "amount", ["experiment"], [pct], ["_p99"]).drop("n")
    # one row per assigned user, reused by four tests: materialised once to cut the lineage
    flagged = reliable_checkpoint(outcomes.join(p99, "experiment", "left").withColumn(
        "_keep", (F.col("orders") <= max_orders)
        & (F.col("max_order").isNull() | (F.col("max_order").cast("double") <= F.col("_p99")))))
    data = (flagged.withColumn("data", F.lit("raw"))
            .unionByName(flagged.where("_keep").withColumn("data", F.lit("filtered"))))
    keys = ["experiment", "data"]
    conv = conversion_test(data, keys).select(
        *keys, F.lit("conversion").alias("metric"), F.col("conv_control").alias("control"),
        F.col("conv_treatment").alias("treatment"), "p_value")
    means = data.groupBy(*keys).agg(
        F.avg(F.when(F.col("arm") == CONTROL, F.col("revenue").cast("double"))).alias("control"),
        F.avg(F.when(F.col("arm") == TREATMENT, F.col("revenue").cast("double"))).alias("treatment"))
    mw = mann_whitney(data, "revenue", "arm", CONTROL, TREATMENT, keys).select(*keys, "p_value")
    rpu = means.join(mw, keys, "left").select(*keys, F.lit("revenue_per_user").alias("metric"),
                                              "control", "treatment", "p_value")
    rows = holm_adjust(conv.unionByName(rpu), "p_value", ["experiment"])
    decision = (F.when(F.col("p_holm") < alpha, F.when(F.col("treatment") > F.col("control"), F.lit(TREATMENT))
                       .otherwise(F.lit(CONTROL))).otherwise(F.lit("no difference")))
    return rows.select("experiment", "data", "metric", "control", "treatment",
                       lift(F.col("treatment"), F.col("control")).alias("lift"), "p_value", "p_holm",
                       decision.alias("decision"))


def ab_platform_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion z-test per experiment and platform, Holm-adjusted across platforms."""
    _, _, outcomes = _load(spark, tables_dir)
    o = outcomes.withColumn("platform", F.coalesce("platform", F.lit("unknown")))
    t = conversion_test(o, ["experiment", "platform"])
    t = holm_adjust(t, "p_value", ["experiment"])
    return t.select("experiment", "platform", "users_control", "users_treatment", "conv_control",
                    "conv_treatment", "z", "p_value", "p_holm")


def ab_sequential_monitoring(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Conversion test at every day of a running experiment, with boundaries for stopping early.

    A user counts once their attribution window is over. The error rate spent by a look is
    ``alpha`` times the cube of the share of users seen, so looking often costs no more false
    alarms than one test at the end. Boundaries need only a row per experiment and day.
    """
    _, _, outcomes = _load(spark, tables_dir)
    arm = lambda name, buyers=False: F.count_if((F.col("arm") == name) & (F.col("is_buyer") if buyers else F.lit(True)))
    daily = outcomes.groupBy("experiment", F.date_add(utc_date("first_exposed_at"), ATTRIBUTION_DAYS).alias("day")).agg(
        arm(CONTROL).alias("uc"), arm(TREATMENT).alias("ut"), arm(CONTROL, True).alias("bc"), arm(TREATMENT, True).alias("bt"),
        F.count(F.lit(1)).alias("n"))
    all_days = Window.partitionBy("experiment")
    so_far = all_days.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    looks = daily.select("experiment", "day", *[F.sum(c).over(so_far).alias(c) for c in ("uc", "ut", "bc", "bt")],
                         ratio(F.sum("n").over(so_far), F.sum("n").over(all_days)).alias("information"))
    test = pooled_z_columns(F.col("bc"), F.col("uc"), F.col("bt"), F.col("ut"))
    looks = looks.select("experiment", "day", F.col("uc").alias("users_control"), F.col("ut").alias("users_treatment"),
                         *[test[c].alias(c) for c in ("conv_control", "conv_treatment", "z")], "information",
                         (alpha * F.pow("information", F.lit(3))).alias("alpha_spent"))

    def bounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        return rows.assign(boundary=spending_boundaries(rows["information"].to_list(), rows["alpha_spent"].to_list()))

    looks = looks.groupBy("experiment").applyInPandas(bounded, T.StructType([*looks.schema.fields, T.StructField("boundary", T.DoubleType())]))
    reached = F.coalesce(F.abs("z") >= F.col("boundary"), F.lit(False))
    return looks.withColumn("stopped", F.max(reached).over(so_far))


def ab_experiment_plan(spark: SparkSession, tables_dir: str, as_of: str = "2026-07-01", span_days: int = 90,
                       lifts: tuple[int, ...] = (5, 10, 20)) -> DataFrame:
    """Users and days that a conversion test needs for each relative lift, per device and overall.

    Sizes are for two equal arms, a two-sided error rate of 5 % and a power of 80 %. Traffic and
    conversion come from the ``span_days`` before the last full attribution window. ``days`` is
    NULL where the whole span had too few users.
    """
    src = TableSource(spark, tables_dir)
    window = F.expr(f"INTERVAL {ATTRIBUTION_DAYS} DAYS")
    end = utc_ts(as_of) - window
    start = end - F.expr(f"INTERVAL {span_days} DAYS")
    visits = latest_sessions(src.read("app_sessions"), ["user_id", "session_start", "device"]).where(
        F.col("user_id").isNotNull() & (F.col("session_start") >= start) & (F.col("session_start") < end))
    entry = visits.groupBy("user_id").agg(F.min(F.struct("session_start", "session_id", norm_label("device").alias("device"))).alias("e"))
    entry = entry.select("user_id", F.col("e.session_start").alias("entered"), "e.device")
    buyers = purchases(src.read("payments")).join(entry, "user_id").where(
        (F.col("paid_at") >= F.col("entered")) & (F.col("paid_at") < F.col("entered") + window)).select("user_id").distinct()
    users = entry.join(buyers.withColumn("bought", F.lit(1)), "user_id", "left").select(
        F.explode(F.array("device", F.lit(None).cast("string"))).alias("device"), "bought", whole_days_between(F.col("entered"), start).alias("day"))
    by_device = users.groupBy("device").agg(F.count(F.lit(1)).alias("entrants"), ratio(F.count("bought"), F.count(F.lit(1))).alias("conversion"),
                                            F.array(*[F.count_if(F.col("day") <= k) for k in range(span_days)]).alias("entered_by"))
    plan = by_device.withColumn("lift_pct", F.explode(F.array(*[F.lit(lift_pct) for lift_pct in lifts])))
    p = F.col("conversion")
    q = p * (1 + F.col("lift_pct") / 100)
    size = F.ceil((1.959964 + 0.841621) ** 2 * (p * (1 - p) + q * (1 - q)) / ((q - p) * (q - p)))
    plan = plan.withColumn("users_per_arm", F.when((p > 0) & (q < 1), size))
    days = F.size(F.filter("entered_by", lambda n: n < 2 * F.col("users_per_arm"))) + 1
    return plan.select("device", "lift_pct", "entrants", "conversion", "users_per_arm",
                       F.when(F.col("users_per_arm").isNotNull() & (days <= span_days), days).alias("days"))
