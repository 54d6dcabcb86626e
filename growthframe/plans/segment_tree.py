"""Club members split top-down into a tree of ever finer segments.

All segments of a level are split at once. A segment is first cut at the mean of the feature
that separates it best; then its members move between the two parts while that brings them
closer to a part's mean. Only sums per segment are joined back to the members.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthframe.plans.churn import FEATURES, prepare_features
from growthframe.session import reliable_checkpoint
from growthframe.sources.tables import TableSource

#: Times that members may move between the two parts of a segment.
MOVES = 3


def scaled(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``x``, the z-scores of ``columns`` as an array; 0 where a value is missing or all are alike."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns],
                   *[F.stddev_samp(F.col(c).cast("double")).alias(f"dev_{c}") for c in columns]).first()
    scores = [(F.col(c).cast("double") - stats[f"mean_{c}"]) / stats[f"dev_{c}"] if stats[f"dev_{c}"] else F.lit(None) for c in columns]
    return df.withColumn("x", F.array(*[F.coalesce(score.cast("double"), F.lit(0.0)) for score in scores]))


def _means(size: int) -> Column:
    return F.array(*[F.avg(F.col("x")[k]) for k in range(size)])


def _distance(x: Column, centre: Column) -> Column:
    return F.aggregate(F.zip_with(x, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)


def best_cuts(members: DataFrame, size: int) -> DataFrame:
    """``path, feature, at``: the cut at a feature's mean that leaves the least cost, for segments with unlike members."""
    means = F.broadcast(members.groupBy("path").agg(_means(size).alias("mean")))
    sides = members.join(means, "path").select("path", "x", F.posexplode(F.zip_with("x", "mean", lambda v, m: v > m)).alias("feature", "above"))
    # the cost of a part is its sum of squares less what its mean explains; only numbers are aggregated here, as an array
    # among them would make every task sort all its members, once per feature
    parts = sides.groupBy("path", "feature", "above").agg(F.count(F.lit(1)).alias("n"), F.array(
        *[F.sum(F.col("x")[k]) for k in range(size)]).alias("sums"))
    explained = F.aggregate("sums", F.lit(0.0), lambda total, s: total + s * s) / F.col("n")
    cuts = parts.groupBy("path", "feature").agg(F.count(F.lit(1)).alias("parts"), F.sum(explained).alias("explained")).join(means, "path")
    return cuts.where("parts = 2").groupBy("path").agg(F.max(F.struct("explained", -F.col("feature"), "feature", "mean")).alias("best")).select(
        "path", "best.feature", F.get("best.mean", F.col("best.feature")).alias("at"))


def split_segments(members: DataFrame, size: int, moves: int = MOVES) -> DataFrame:
    """``members(path, x, ...)`` with each segment's path extended by 0 or 1; segments of like members stay whole."""
    cut = members.join(F.broadcast(best_cuts(members, size)), "path", "left").withColumn(
        "part", F.coalesce((F.get("x", F.col("feature")) > F.col("at")).cast("int"), F.lit(0))).drop("feature", "at")
    for _ in range(moves):
        cut = reliable_checkpoint(cut)
        centres = cut.groupBy("path").pivot("part", [0, 1]).agg(_means(size))
        closer = (_distance(F.col("x"), F.col("`1`")) < _distance(F.col("x"), F.col("`0`"))).cast("int")
        moved = cut.join(F.broadcast(centres), "path").withColumn("part", F.when(F.get("`1`", F.lit(0)).isNull(), 0).otherwise(closer))
        cut = moved.select(cut.columns)
    return reliable_checkpoint(cut.withColumn("path", F.concat("path", F.col("part").cast("string"))).drop("part"))


def member_segment_tree(spark: SparkSession, tables_dir: str, levels: int = 3) -> DataFrame:
    """Each member's segment at every level of the tree, with the cost of the whole level.

    The cost is the squared distance of all members to the mean of their segment, over
    standardised features. It tells how much a further level of segments is worth.
    """
    features = [c for c in FEATURES if c != "freq_drop"]
    members = scaled(prepare_features(TableSource(spark, tables_dir).read("member_profiles")), features)
    members = reliable_checkpoint(members.select("user_id", "x", F.lit("").alias("path")))
    out = None
    for level in range(levels + 1):
        if level:
            members = split_segments(members, len(features))
        centres = F.broadcast(members.groupBy("path").agg(_means(len(features)).alias("centre")))
        cost = members.join(centres, "path").agg(F.sum(_distance(F.col("x"), F.col("centre")))).first()[0]
        rows = members.select("user_id", F.lit(level).alias("level"), "path", F.lit(cost).cast("double").alias("level_cost"))
        out = rows if out is None else out.unionByName(rows)
    return out
