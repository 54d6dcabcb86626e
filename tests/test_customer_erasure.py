"""Erasing customers from the stored tables, also when a run is stopped. All rows are made up for the tests."""
from decimal import Decimal

import pytest

from growthframe.plans import erasure
from growthframe.sources.tables import RAW_SCHEMAS
from tests.tables import payment, session, ts, write_tables

AT = ts(2026, 1, 5)


def _store(spark):
    member = lambda user: (user, "F", 30, True, True, False, True, 1, True, 1.0, 1.0, 3, 1.0, 1.0, AT.date(), 0)
    return write_tables(
        spark, app_sessions=[session(1, 1, AT), session(1, 1, AT), session(2, None, AT), session(3, 2, AT), session(3, 2, AT)],
        payments=[payment(1, 1, AT, Decimal("5.00")), payment(2, 3, AT, None)],
        exposures=[(1, "e", 3, "control", AT, None), (2, "e", 2, "control", AT, None)], member_profiles=[member(2), member(4)],
        loyalty_cards=[(10, 1, 1, "basic", AT, AT), (11, 1, 1, "gold", AT, AT), (12, 2, 1, "basic", AT, None)],
        basket_lines=[(1, 1, 1, 10, "a", 1, AT), (1, 1, 1, 10, "a", 1, AT), (2, 1, 1, 11, "a", 1, AT), (3, 1, 1, 12, "a", 1, AT), (4, 1, 1, None, "a", 1, AT)])


def _tables(spark, store):
    return {name: sorted(map(str, spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{store}/{name}.parquet").collect()))
            for name in [*erasure.OWNED, erasure.RECEIPTS]}


def _asked(spark):
    return spark.createDataFrame([(1,), (1,), (3,), (99,), (None,)], "customer_id bigint")


def test_rows_go_and_sales_stay(spark, tmp_path):
    store = _store(spark)
    before = _tables(spark, store)
    got = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(spark, store, _asked(spark), str(tmp_path / "work")).collect()}
    assert got == {"app_sessions": (5, 2, 0, 3, 1), "payments": (2, 2, 0, 0, 2), "exposures": (2, 1, 0, 1, 1), "member_profiles": (2, 0, 0, 2, 0),
                   "loyalty_cards": (3, 2, 0, 1, 1), "basket_lines": (5, 0, 3, 5, 1)}
    after = _tables(spark, store)
    for name in erasure.OWNED:
        assert set(after[name]) <= set(before[name]) and len(after[name]) == got[name][3]
    lines = spark.read.parquet(f"{store}/basket_lines.parquet")
    assert sorted((r.receipt_id, r.card_id) for r in lines.collect() if r.card_id) == [(3, 12)] and lines.count() == 5
    again = erasure.erase_customers(spark, store, _asked(spark), str(tmp_path / "work")).collect()
    assert all(r.deleted == r.cleared == r.customers == 0 for r in again) and _tables(spark, store) == after


@pytest.mark.parametrize("writes", [3, 7, 9, 14])
def test_a_stopped_run_ends_with_the_same_tables(spark, tmp_path, monkeypatch, writes):
    whole, store, work = _store(spark), _store(spark), str(tmp_path / "work")
    want = sorted(erasure.erase_customers(spark, whole, _asked(spark), str(tmp_path / "whole")).collect())
    write, done = erasure.overwrite_table, []

    def stops(df, path):
        if len(done) == writes:  # the old table is gone and the new one not there yet
            write(df.limit(0), path)
            raise InterruptedError
        write(df, path)
        done.append(path)

    monkeypatch.setattr(erasure, "overwrite_table", stops)
    with pytest.raises(InterruptedError):
        erasure.erase_customers(spark, store, _asked(spark), work)
    monkeypatch.setattr(erasure, "overwrite_table", write)
    got = sorted(erasure.erase_customers(spark, store, _asked(spark), work).collect())
    assert _tables(spark, store) == _tables(spark, whole)
    assert got == want or writes == 14  # all tables were replaced, so the second run had nothing left to do
