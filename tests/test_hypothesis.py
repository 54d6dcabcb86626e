"""Hand-sized cases for the statistical operators, with values checked by hand or by textbook tables."""
import pytest
from pyspark.sql import functions as F


def _obs(spark, a, b):
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b]
    return spark.createDataFrame(rows, "g string, v double")


def test_roc_auc_hand_case_and_classification_metrics(spark):
    from growthframe.operators.metrics import classification_metrics, roc_auc

    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (None, 1)], "s double, y int")
    r = roc_auc(df, "y", "s").first()
    assert (r.n, r.positives) == (4, 2) and r.auc == pytest.approx(0.875)
    m = classification_metrics(df.withColumn("p", F.col("s") > 0.3), "y", "p").first()
    assert (m.tp, m.fp, m.tn, m.fn) == (2, 1, 1, 1)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3) and m.f1 == pytest.approx(2 / 3)
