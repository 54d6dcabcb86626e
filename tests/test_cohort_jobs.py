"""Unit economics on a hand-sized example and acquisition attribution rules."""
from decimal import Decimal

import pytest

from growthframe.plans import cohorts, sessions
from tests.tables import payment, session, ts, write_tables


@pytest.fixture(scope="module")
def economy(spark):
    # a made-up example: user 1 pays 100 in January and 90 in March; user 2 pays 50 in January;
    # January spend 200
    return write_tables(
        spark,
        app_sessions=[session(1, 1, ts(2025, 1, 3), ts(2025, 1, 3, 0, 5), channel="Search_Ads "),
                      session(2, 2, ts(2025, 1, 9), ts(2025, 1, 9, 0, 5), channel="search_ads"),
                      session(3, 1, ts(2025, 3, 2), ts(2025, 3, 2, 0, 5), channel="organic"),
                      session(4, None, ts(2025, 2, 2), None, channel="organic")],
        payments=[payment(10, 1, ts(2025, 1, 5), Decimal("100.00")), payment(11, 1, ts(2025, 3, 5), Decimal("90.00")),
                  payment(12, 2, ts(2025, 1, 20), Decimal("50.00")),
                  payment(12, 2, ts(2025, 1, 20), Decimal("50.00")),
                  payment(13, 2, ts(2025, 1, 21), Decimal("70.00"), status="failed")],
        ad_spend=[(ts(2025, 1, 1).date(), "search_ads", 7, Decimal("150.00"), ts(2025, 1, 2)),
                  (ts(2025, 1, 1).date(), "SEARCH_ADS", 7, Decimal("120.00"), ts(2025, 1, 3)),
                  (ts(2025, 1, 2).date(), "search_ads", 7, Decimal("80.00"), ts(2025, 1, 3))])


def test_retention(spark, economy):
    rows = {r.age: r.retention for r in cohorts.cohort_retention(spark, economy, as_of="2025-04-01").collect()}
    assert rows == {0: 1.0, 1: 0.0, 2: 0.5}


def test_ltv_cac_romi_payback(spark, economy):
    ltv = {r.age: r.ltv for r in cohorts.cohort_ltv(spark, economy, as_of="2025-04-01").collect()}
    assert ltv == {0: 75.0, 1: 75.0, 2: 120.0}
    cac = cohorts.monthly_cac(spark, economy).collect()
    assert [(r.channel, r.spend, r.new_users, r.cac) for r in cac] == [("search_ads", Decimal("200.00"), 2, 100.0)]
    romi = {r.age: r.romi for r in cohorts.cohort_romi(spark, economy, as_of="2025-04-01").collect()}
    assert romi == pytest.approx({0: -0.25, 1: -0.25, 2: 0.2})
    pb = cohorts.cohort_payback(spark, economy, as_of="2025-04-01").first()
    assert (pb.payback_age, pb.max_age) == (2, 2)


def test_first_touch_uses_earliest_session_and_ignores_anonymous(spark, economy):
    ft = {r.user_id: r for r in sessions.user_first_touch(spark, economy).collect()}
    assert set(ft) == {1, 2}
    assert ft[1].channel == "search_ads" and ft[1].purchases == 2 and ft[1].revenue == Decimal("190.00")
    assert ft[2].purchases == 1


def test_first_touch_tie_breaks_by_session_id(spark):
    root = write_tables(spark, app_sessions=[session(9, 5, ts(2025, 5, 1), channel="email"),
                                             session(8, 5, ts(2025, 5, 1), channel="referral")],
                        payments=[payment(1, 6, ts(2025, 5, 2), None)])
    assert sessions.user_first_touch(spark, root).first().channel == "referral"
