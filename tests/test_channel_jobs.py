"""Channel credit, channel tests, customer records and item pairs on small tables made up for the tests."""
import collections
import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from growthframe.plans import baskets, channels, customers
from growthframe.sources.tables import TableSource
from tests.tables import payment, session, ts, write_tables


def test_credit_equals_each_purchase_joined_with_its_sessions(spark):
    pick = random.Random(4)
    at = lambda: ts(2026, 1, 1) + dt.timedelta(minutes=10 * pick.randrange(900))
    visits = [session(k, pick.choice([1, 2, 3, None]), at(), channel=pick.choice(["a", " B", "c"])) for k in range(300)]
    buys = [payment(k, pick.choice([1, 2, 9]), at(), Decimal(pick.randrange(100, 9999)) / 100) for k in range(60)]
    spend = [(dt.date(2026, 1, 1), "b", 1, Decimal("100.00"), ts(2026, 1, 2)), (dt.date(2026, 1, 1), "d", 2, Decimal("0.00"), ts(2026, 1, 2))]
    want = collections.defaultdict(lambda: [0, 0, 0.0])
    for _, user, paid, amount, *_ in buys:
        touches = sorted((v[7], v[0], v[4].strip().lower()) for v in visits if v[1] == user and v[7] <= paid) or [(0, 0, "unknown")]
        want[touches[0][2]][0] += amount
        want[touches[-1][2]][1] += amount
        for touch in touches:
            want[touch[2]][2] += float(amount) / len(touches)
    got = {r.channel: r for r in channels.channel_attribution(spark, write_tables(spark, app_sessions=visits, payments=buys, ad_spend=spend)).collect()}
    assert set(got) == {*want, "b", "d"}
    for name, (first, last, linear) in want.items():
        assert (got[name].revenue_first, got[name].revenue_last) == (first, last)
        assert got[name].revenue_linear == pytest.approx(linear)
    assert got["b"].romi_linear == pytest.approx(want["b"][2] / 100 - 1)
    assert got["d"].spend == 0 and got["d"].romi_first is None and got["a"].spend is None


def _member(user, day):
    return (user, "F", 30, True, True, False, True, 1, True, 1.0, 1.0, 3, 1.0, 1.0, day, 0)


def _customers(late):
    visits = [session(1, 1, ts(2026, 1, 1), channel="email"), session(2, 1, ts(2026, 1, 5)), session(3, 2, ts(2026, 1, 2))]
    buys = [payment(1, 1, ts(2026, 1, 7), Decimal("5.00")), payment(2, 8, ts(2026, 1, 7), Decimal("9.00"), status="failed")]
    cards = [(10, 1, 1, "gold", ts(2025, 1, 1), None), (11, 1, 1, "gold", ts(2025, 1, 1), ts(2025, 5, 1)), (12, 3, 1, "gold", ts(2025, 1, 1), None)]
    lines = [(100, 1, 1, 10, "SKU-1", 2, ts(2026, 1, 9)), (101, 1, 1, 11, "SKU-1", 1, ts(2026, 1, 8)), (102, 1, 1, None, "SKU-1", 1, ts(2026, 1, 8))]
    members = [_member(4, dt.date(2026, 1, 1))]
    if late:  # an earlier first session, a purchase, a receipt and a club member that came in later
        visits += [session(4, 2, ts(2025, 12, 1), channel="referral", ingested=ts(2026, 2, 2))]
        buys += [payment(3, 5, ts(2026, 2, 1), Decimal("7.00"))]
        lines += [(103, 1, 1, 12, "SKU-1", 3, ts(2026, 2, 3)), (103, 2, 1, None, "SKU-1", 1, ts(2026, 2, 3))]
        members += [_member(1, dt.date(2026, 2, 1))]
    return dict(app_sessions=visits, payments=buys, loyalty_cards=cards, basket_lines=lines, member_profiles=members,
                price_list=[("SKU-1", "tea", "drinks", Decimal("1.50"))])


def test_customer_table_is_built_and_updated(spark):
    root = write_tables(spark, **_customers(late=False))
    got = {r.customer_id: r for r in customers.customer_profiles(spark, root).collect()}
    assert sorted(got) == [1, 2, 3, 4, 8]
    one = got[1]
    assert (one.channel, one.sessions, one.purchases, one.cards, one.receipts) == ("email", 2, 1, 2, 2)
    assert (one.revenue, one.store_spend, one.club_member) == (Decimal("5.00"), Decimal("4.50"), False)
    assert got[4].club_member and got[8].purchases == 0 and got[8].last_active_at is None
    write_tables(spark, root, **_customers(late=True))
    updated = sorted(map(tuple, customers.update_profiles(spark, root, "2026-02-01").collect()))
    assert updated == sorted(map(tuple, customers.build_profiles(TableSource(spark, root)).collect()))
    assert {r[0]: r[1] for r in updated}[2] == "referral"


@pytest.mark.parametrize("block", [2, 128])
def test_item_pairs_of_large_receipts(spark, block):
    pick = random.Random(6)
    held = {r: set(pick.sample("abcdefghijklmnop", pick.choice([1, 2, 5, 16]))) for r in range(25)}
    want = collections.Counter(pair for items in held.values() for pair in itertools.combinations(sorted(items), 2))
    rows = spark.createDataFrame([(r, i) for r, items in held.items() for i in items], "receipt_id long, item_code string")
    assert {(r.item_a, r.item_b): r.receipts for r in baskets.item_pairs(rows, block).collect()} == want
