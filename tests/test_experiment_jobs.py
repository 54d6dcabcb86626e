"""A/B rules on made-up rows: both-arm users excluded, 14-day attribution, non-buyers as zero."""
from decimal import Decimal

import pytest

from growthframe.plans import experiments
from tests.tables import payment, ts, write_tables


def _exposure(eid, user, arm, when, platform="iPhone"):
    return (eid, "exp_a", user, arm, when, {"app_version": "1.0", "platform": platform} if platform else None)


@pytest.fixture(scope="module")
def ab(spark):
    return write_tables(
        spark,
        exposures=[_exposure(1, 1, " Control", ts(2025, 6, 1)), _exposure(2, 1, "control", ts(2025, 6, 3), platform=None),
                   _exposure(3, 2, "treatment", ts(2025, 6, 1), platform=None), _exposure(4, 2, "TREATMENT", ts(2025, 6, 2), " Android "),
                   _exposure(5, 3, "control", ts(2025, 6, 1)), _exposure(6, 3, "treatment", ts(2025, 6, 2)),
                   _exposure(7, 4, "treatment", ts(2025, 6, 5))],
        payments=[payment(10, 1, ts(2025, 6, 2), Decimal("30.00")),
                  payment(11, 1, ts(2025, 6, 15), Decimal("99.00")),        # exactly 14 days after: outside
                  payment(12, 2, ts(2025, 5, 31), Decimal("5.00")),         # before exposure: outside
                  payment(13, 2, ts(2025, 6, 10), Decimal("20.00")),
                  payment(14, 3, ts(2025, 6, 3), Decimal("50.00"))])


def test_assignments(spark, ab):
    rows = {r.user_id: r for r in experiments.ingest_exposures(spark, ab).collect()}
    assert set(rows) == {1, 2, 4}
    assert (rows[1].arm, rows[1].exposures, rows[1].platform) == ("control", 2, "iphone")
    assert rows[2].platform == "android"


def test_arm_metrics(spark, ab):
    m = {r.arm: r for r in experiments.ab_arm_metrics(spark, ab).collect()}
    assert (m["control"].users, m["control"].buyers, m["control"].orders, m["control"].revenue) == (1, 1, 1, Decimal("30.00"))
    assert (m["treatment"].users, m["treatment"].buyers, m["treatment"].revenue_per_user) == (2, 1, 10.0)
    assert m["treatment"].avg_order == 20.0


def test_audit_counts_both_arm_users(spark, ab):
    a = experiments.ab_exposure_audit(spark, ab).first()
    assert (a.users_control, a.users_treatment, a.users_both) == (1, 2, 1)
    assert a.share_both == pytest.approx(0.25)


def test_report_has_four_rows_with_holm(spark, ab):
    rows = experiments.ab_test_report(spark, ab).collect()
    assert sorted((r.data, r.metric) for r in rows) == [("filtered", "conversion"), ("filtered", "revenue_per_user"),
                                                       ("raw", "conversion"), ("raw", "revenue_per_user")]
    assert all(r.decision in ("treatment", "control", "no difference") for r in rows)
