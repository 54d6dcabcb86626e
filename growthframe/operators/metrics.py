"""Model quality metrics computed as distributed aggregations."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.functions.stats import ratio
from growthframe.operators.prefix import exclusive_prefix_sums


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of a boolean prediction against a 0/1 label.

    A NULL prediction counts as negative; a ratio with a zero denominator is NULL.
    """
    pred = F.coalesce(F.col(prediction).cast("boolean"), F.lit(False))
    y = F.col(label) == 1
    c = df.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
               F.count_if(~pred & ~y).alias("tn"), F.count_if(~pred & y).alias("fn"))
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("tp", "fp", "tn", "fn",
                    ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    ratio(2 * precision * recall, precision + recall).alias("f1"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact, tie-aware area under the ROC curve: P(score of a positive > score of a negative),
    ties counting one half. Rows with a NULL score are left out.

    Rows are counted per distinct score and the negatives below each score come from
    the range-parallel prefix sum, so no sort of all rows happens in one task.
    Output: one row with n, positives, auc (NULL when a class is empty).
    """
    s = df.where(F.col(score).isNotNull())
    counts = s.groupBy(F.col(score).cast("double").alias("_v")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) != 1).alias("_q"))
    ranked = exclusive_prefix_sums(counts, [], "_v", ["_q"])
    agg = ranked.agg(F.sum(F.col("_p") + F.col("_q")).alias("n"), F.sum("_p").alias("positives"),
                     F.sum("_q").alias("_neg"), F.sum(F.col("_p").cast("double") * (F.col("_q_before") + F.col("_q") / 2.0)).alias("_wins"))
    return agg.select(F.col("n").cast("long").alias("n"), F.col("positives").cast("long").alias("positives"),
                      F.when((F.col("positives") > 0) & (F.col("_neg") > 0),
                             F.col("_wins") / (F.col("positives").cast("double") * F.col("_neg"))).alias("auc"))
