"""Streams: final tables equal the batch results, survive a restart, and follow the lateness rule."""
import datetime as dt
import pathlib
import tempfile
from decimal import Decimal

import pytest

from growthframe.plans import sessions
from growthframe.sources import sinks
from growthframe.sources.tables import RAW_SCHEMAS
from growthframe.streaming import active_users, revenue
from growthframe.streaming import sessions as live
from tests.tables import payment, session, ts, write_tables


def _append(spark, root, name, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


FEED_A = [session(1, 7, ts(2025, 2, 1, 10), ts(2025, 2, 1, 10, 5), ingested=ts(2025, 2, 1, 10, 6)),
          session(2, 8, ts(2025, 2, 2), ts(2025, 2, 2, 0, 1), ingested=ts(2025, 2, 2, 0, 2)),
          session(3, 8, ts(2025, 3, 2), ts(2025, 3, 2, 0, 1), ingested=ts(2025, 3, 2, 0, 2))]
FEED_B = [session(1, 7, ts(2025, 2, 1, 10), ts(2025, 2, 1, 10, 9), ingested=ts(2025, 2, 5)),   # late re-send
          session(3, 8, ts(2025, 3, 2), ts(2025, 3, 1), ingested=ts(2025, 3, 3)),                 # now invalid
          session(4, None, ts(2025, 3, 4), None, ingested=ts(2025, 3, 4))]


def test_session_stream_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="gf-stream-")
    stream_root = tempfile.mkdtemp(prefix="gf-stream-out-")
    _append(spark, root, "app_sessions", FEED_A)
    first = live.live_session_ingest(spark, root, stream_root).collect()
    assert {r.session_id for r in first} == {1, 2, 3}
    _append(spark, root, "app_sessions", FEED_B)       # the stream is restarted after more data arrived
    final = sorted(live.live_session_ingest(spark, root, stream_root).collect())
    batch_root = write_tables(spark, app_sessions=FEED_A + FEED_B)
    assert final == sorted(sessions.ingest_sessions(spark, batch_root).collect())
    assert {r.session_id for r in final} == {1, 2, 4}
    # a further restart with nothing new changes nothing
    assert sorted(live.live_session_ingest(spark, root, stream_root).collect()) == final


def _brute_revenue(rows):
    seen, out, late = set(), {}, 0
    ordered = sorted(rows, key=lambda r: r[6])
    for r in ordered:
        earlier = [o[2] for o in ordered if o[6] < r[6]]
        if r[0] in seen:
            continue
        seen.add(r[0])
        if earlier and r[2] < max(earlier) - dt.timedelta(hours=48):
            late += 1
            continue
        if r[4].strip().lower() == "succeeded" and r[3] is not None:
            hour = r[2].replace(minute=0, second=0, microsecond=0, tzinfo=None)
            n, s = out.get(hour, (0, Decimal("0")))
            out[hour] = (n + 1, s + r[3])
    return out, late


def test_revenue_stream_matches_brute_force_across_batches(spark):
    a = [payment(1, 1, ts(2025, 5, 1, 10, 5), Decimal("10.00"), ingested=ts(2025, 5, 1, 10, 6)),
         payment(2, 1, ts(2025, 5, 4, 9), Decimal("5.00"), ingested=ts(2025, 5, 4, 9, 1)),
         payment(2, 1, ts(2025, 5, 4, 9), Decimal("5.00"), ingested=ts(2025, 5, 4, 9, 1))]
    b = [payment(3, 2, ts(2025, 5, 1, 11), Decimal("7.00"), ingested=ts(2025, 5, 4, 12)),    # > 48 h behind: late
         payment(4, 2, ts(2025, 5, 3, 10), Decimal("1.50"), status=" SUCCEEDED", ingested=ts(2025, 5, 4, 13)),
         payment(5, 2, ts(2025, 5, 4, 9, 30), None, ingested=ts(2025, 5, 4, 14)),
         payment(6, 3, ts(2025, 5, 4, 9, 40), Decimal("2.00"), status="failed", ingested=ts(2025, 5, 4, 15))]
    root = tempfile.mkdtemp(prefix="gf-pay-")
    out_root = tempfile.mkdtemp(prefix="gf-pay-out-")
    _append(spark, root, "payments", a)
    _append(spark, root, "payments", b)
    got = {r.hour_start: (r.purchases, r.revenue) for r in revenue.live_revenue_hourly(spark, root, out_root).collect()}
    want, late = _brute_revenue(a + b)
    assert got == want and late == 1
    assert spark.read.parquet(f"{out_root}/late").count() == 1
    # restarting without new input does not double count
    again = {r.hour_start: (r.purchases, r.revenue) for r in revenue.live_revenue_hourly(spark, root, out_root).collect()}
    assert again == got


def test_sliding_windows_match_brute_force(spark):
    rows = [session(1, 1, ts(2025, 1, 1, 10, 5)), session(2, 2, ts(2025, 1, 1, 10, 20)),
            session(3, 1, ts(2025, 1, 1, 10, 50)), session(4, None, ts(2025, 1, 1, 10, 30))]
    root = write_tables(spark, app_sessions=rows)
    got = {r.window_start: (r.active_users, r.sessions)
           for r in active_users.live_active_users_window(spark, root, tempfile.mkdtemp()).collect()}
    want = {}
    for q in range(0, 24 * 4):
        start = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=15 * q) - dt.timedelta(hours=1)
        inside = [r for r in rows if r[1] is not None and start <= r[7].replace(tzinfo=None) < start + dt.timedelta(hours=1)]
        if inside:
            want[start] = (len({r[1] for r in inside}), len({r[0] for r in inside}))
    assert got == want


def test_session_stream_takes_files_in_any_order_and_replays(spark):
    want = sorted(sessions.ingest_sessions(spark, write_tables(spark, app_sessions=FEED_A + FEED_B)).collect())
    root = tempfile.mkdtemp(prefix="gf-arrivals-")
    # session 3 is invalid in its latest arrival, which comes before the older, valid one
    for batch_id, rows in ((0, FEED_B), (1, FEED_A), (1, FEED_A)):
        live.append_batch(spark.createDataFrame(rows, RAW_SCHEMAS["app_sessions"]), batch_id, root)
    assert sorted(live.resolve_arrivals(spark, root).select(*live.COLUMNS).collect()) == want
    assert [r.session_id for r in spark.read.parquet(f"{root}/quarantine").collect()] == [3]


def test_revenue_stream_loses_no_row_when_files_arrive_out_of_order(spark):
    rows = [payment(k, 1, ts(2025, 5, day, 10), Decimal("1.00"), ingested=ts(2025, 5, day, 11))
            for k, day in enumerate((9, 1, 5, 3))]
    rows.append(payment(9, 1, ts(2025, 5, 1), Decimal("1.00"), ingested=ts(2025, 5, 9, 12)))   # late
    root, out_root = tempfile.mkdtemp(prefix="gf-pay-"), tempfile.mkdtemp(prefix="gf-pay-out-")
    for row in rows:
        _append(spark, root, "payments", [row])
    got = {r.hour_start: (r.purchases, r.revenue) for r in revenue.live_revenue_hourly(spark, root, out_root).collect()}
    assert (got, 1) == _brute_revenue(rows)
    assert [r.payment_id for r in spark.read.parquet(f"{out_root}/late").collect()] == [9]


def test_session_merges_equal_the_batch_ingest_and_leave_other_months_alone(spark):
    feeds = [FEED_A, FEED_B,
             [session(3, 8, ts(2025, 3, 2), ts(2025, 3, 2, 0, 1), ingested=ts(2025, 3, 2, 12)),   # older than the invalid one
              session(4, None, ts(2025, 4, 1), None, ingested=ts(2025, 4, 2))]]                    # moves to another month
    root, files = tempfile.mkdtemp(prefix="gf-merge-"), {}
    for batch_id, rows in enumerate(feeds):
        before = files
        live.append_batch(spark.createDataFrame(rows, RAW_SCHEMAS["app_sessions"]), batch_id, root)
        got = sorted(live.resolve_arrivals(spark, root).select(*live.COLUMNS).collect())
        want = sessions.ingest_sessions(spark, write_tables(spark, app_sessions=sum(feeds[:batch_id + 1], []))).collect()
        assert got == sorted(want)
        files = {month.name: {f.name for f in month.glob("*.parquet")} for month in pathlib.Path(root, "table").glob("session_month=*")}
    assert files["session_month=2025-02-01"] == before["session_month=2025-02-01"]
    assert [r.session_id for r in spark.read.parquet(f"{root}/quarantine").collect()] == [3]


def test_session_tables_are_built_anew_after_a_merge_was_stopped(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="gf-stopped-")
    live.append_batch(spark.createDataFrame(FEED_A, RAW_SCHEMAS["app_sessions"]), 0, root)
    live.resolve_arrivals(spark, root)
    live.append_batch(spark.createDataFrame(FEED_B, RAW_SCHEMAS["app_sessions"]), 1, root)

    def stop(rows, path, column, values):  # the table is emptied and nothing put in its place
        for value in values:
            sinks.overwrite_partition(rows.where("false"), path, column, value)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(live, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError):
            live.resolve_arrivals(spark, root)
    want = sessions.ingest_sessions(spark, write_tables(spark, app_sessions=FEED_A + FEED_B)).collect()
    for _ in range(2):
        assert sorted(live.resolve_arrivals(spark, root).select(*live.COLUMNS).collect()) == sorted(want)
