"""First days of new users on rows made up for the tests, and forecasts on held-out users."""
import os
from decimal import Decimal

from growthframe.plans import user_value
from growthframe.sources.tables import TableSource
from tests.tables import payment, session, ts, write_tables


def test_days_are_counted_from_the_first_session(spark):
    visits = [session(1, 1, ts(2025, 1, 1, 10, 30), channel=" Email"), session(2, 1, ts(2025, 1, 31, 9, 59), pages=4),
              session(3, 1, ts(2025, 1, 31, 10, 29), pages=50), session(4, 1, ts(2025, 2, 5), pages=50),
              session(5, 2, ts(2026, 6, 1)), session(6, 3, ts(2026, 6, 2)), session(7, None, ts(2025, 1, 1))]
    buys = [payment(1, 1, ts(2025, 1, 31, 10, 29), Decimal("1.00")), payment(2, 1, ts(2025, 1, 31, 10, 30), Decimal("2.00")),
            payment(3, 1, ts(2025, 6, 30, 10, 29), Decimal("4.00")), payment(4, 1, ts(2025, 6, 30, 10, 30), Decimal("8.00")),
            payment(1, 1, ts(2025, 1, 31, 10, 29), Decimal("1.00")), payment(5, 2, ts(2026, 6, 9), Decimal("3.00"))]
    folder = write_tables(spark, app_sessions=visits, payments=buys)
    got = {r.user_id: r for r in user_value.first_days(TableSource(spark, folder), "2026-07-01").collect()}
    assert set(got) == {1, 2}  # day 30 of user 3 has not started
    assert (got[1].channel, got[1].revenue_30d, got[1].later, got[1].purchases, got[1].last_purchase_day) == ("email", 1, 6, 1, 29)
    assert (got[1].visits, got[1].pages) == (2, 5)  # the hour in which day 30 starts is left out
    assert got[2].revenue_30d == 3 and got[2].later is None
    only_young = user_value.user_value_forecast(spark, folder, "2025-03-01").collect()
    assert [(r.user_id, r.forecast, r.actual) for r in only_young] == [(1, 0.0, None)]


def test_forecasts_find_the_users_who_pay(spark, data_root):
    rows = user_value.user_value_forecast(spark, os.path.join(data_root, "sf0.1")).collect()
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
    held_out = sorted((r for r in rows if r.actual is not None), key=lambda r: -r.forecast)
    assert len(held_out) > 1000 and all(r.user_id % 4 == 0 for r in held_out)
    paid = float(sum(r.actual for r in held_out))
    assert sum(r.actual for r in held_out[:len(held_out) // 5]) > 0.6 * paid
    assert 0.5 < sum(r.forecast for r in held_out) / paid < 2
