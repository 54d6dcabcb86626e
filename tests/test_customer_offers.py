"""Item offers and the effect of loyalty cards, on small tables made up for the tests."""
import collections
import itertools
import math
import random
from decimal import Decimal

import pytest

from growthframe.plans import card_effect, offers
from tests.tables import payment, session, ts, write_tables


def _offer_tables(spark, extra):
    pick = random.Random(3)
    prices = [(f"SKU-{k}", f"item {k}", "food", Decimal("1.00")) for k in range(9)]
    cards = [(k, k // 2 if k < 4 else k, 1, "basic", ts(2026, 1, 1), None) for k in range(40)]
    lines = [(r, n, 1, pick.choice([None, *range(40)]), f"SKU-{pick.randrange(10)}", pick.choice([-1, 1, 2]), ts(2026, 2, 1))
             for r in range(120) for n in range(2)]
    if extra:  # the same purchases again, in other amounts and writing
        lines += [(r + 500, n, s, card, f" {code.lower()} ", q * 3, at) for r, n, s, card, code, q, at in lines] + lines[:50]
    return write_tables(spark, price_list=prices, loyalty_cards=cards, basket_lines=lines), cards, lines


def test_offers_equal_a_plain_computation_and_ignore_amounts(spark):
    folder, cards, lines = _offer_tables(spark, extra=False)
    owner = {c[0]: c[1] for c in cards}
    held = collections.defaultdict(set)
    for _, _, _, card, code, quantity, _ in lines:
        if card is not None and quantity > 0 and code != "SKU-9":
            held[owner[card]].add(code)
    who = collections.defaultdict(set)
    for customer, items in held.items():
        for item in items:
            who[item].add(customer)
    close = {(a, b): len(who[a] & who[b]) / math.sqrt(len(who[a]) * len(who[b])) if len(who[a] & who[b]) >= 3 else 0
             for a, b in itertools.permutations(who, 2)}
    want = {}
    for customer, items in held.items():
        scores = {item: round(sum(close[item, own] for own in items), 9) for item in set(who) - items}
        best = sorted((-score, item) for item, score in scores.items() if score > 0)[:5]
        want |= {(customer, rank): (item, pytest.approx(-score)) for rank, (score, item) in enumerate(best, 1)}
    rows = offers.personal_offers(spark, folder).collect()
    assert want and {(r.customer_id, r.rank): (r.item_code, r.score) for r in rows} == want
    again = offers.personal_offers(spark, _offer_tables(spark, extra=True)[0]).collect()
    assert sorted(again) == sorted(rows)


def test_price_lists_too_large_for_one_task_give_the_same_offers(spark):
    folder = _offer_tables(spark, extra=True)[0]
    rows = offers.personal_offers(spark, folder).collect()
    assert rows and sorted(offers.personal_offers(spark, folder, most_items=3).collect()) == sorted(rows)


def test_card_holders_are_compared_with_alike_users_only(spark):
    cards = [(1, 1, 1, " Gold", ts(2026, 1, 9), None), (2, 1, 1, "basic", ts(2026, 2, 9), None),
             (3, 4, 1, "basic", ts(2026, 3, 9), None), (4, 5, 1, "basic", ts(2026, 5, 9), None), (5, 8, 1, "silver", ts(2026, 1, 9), None)]
    # user 4 gets a card while user 1 is watched, user 6 came through another channel, user 7 had bought before
    visits = [session(k, k, ts(2025, 12, 5), channel="email" if k == 6 else "organic") for k in range(1, 8)]
    buys = [payment(1, 1, ts(2026, 2, 1), Decimal("50.00")), payment(2, 1, ts(2026, 1, 20), Decimal("9.00")),
            payment(3, 2, ts(2026, 4, 30), Decimal("30.00")), payment(4, 2, ts(2026, 5, 1), Decimal("7.00")),
            payment(5, 4, ts(2026, 2, 1), Decimal("1000.00")), payment(6, 6, ts(2026, 2, 1), Decimal("1000.00")),
            payment(7, 7, ts(2025, 12, 31), Decimal("1.00")), payment(8, 7, ts(2026, 2, 1), Decimal("1000.00"))]
    folder = write_tables(spark, loyalty_cards=cards, app_sessions=visits, payments=buys)
    got = {r.tier: r for r in card_effect.loyalty_card_effect(spark, folder).collect()}
    assert set(got) == {"gold", "basic", None}
    assert (got["gold"].holders, got["gold"].compared, got["gold"].mean_spend) == (1, 1, 50.0)
    assert got["gold"].mean_peer_spend == pytest.approx(10.0)  # users 2, 3 and 5
    assert got["gold"].effect == pytest.approx(40.0) and got["gold"].p_value is None
    assert got[None].holders == 2
    assert card_effect.loyalty_card_effect(spark, folder, "2025-12-01").count() == 0
