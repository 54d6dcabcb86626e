"""Ingest laws: latest arrival wins, copies change nothing, invalid rows set aside, reruns idempotent."""
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from growthframe.plans import payments, sessions, spend
from growthframe.session import dataset_dir
from tests.tables import payment, session, ts, write_tables

# a made-up session feed: a re-send with a later end, an anonymous session, one ending before it starts
FEED = [session(1, 7, ts(2025, 2, 1, 10), ts(2025, 2, 1, 10, 5), device=" iPhone ", ingested=ts(2025, 2, 1, 10, 6)),
        session(1, 7, ts(2025, 2, 1, 10), ts(2025, 2, 1, 10, 9), device=" iPhone ", ingested=ts(2025, 2, 3)),
        session(2, None, ts(2025, 2, 2), None, ingested=ts(2025, 2, 2)),
        session(3, 8, ts(2025, 2, 3, 12), ts(2025, 2, 3, 11), ingested=ts(2025, 2, 3, 13))]


def test_sessions_latest_row_and_quarantine(spark):
    root = write_tables(spark, app_sessions=FEED)
    out = {r.session_id: r for r in sessions.ingest_sessions(spark, root).collect()}
    assert set(out) == {1, 2}
    assert out[1].duration_s == 540.0 and out[1].device == "iphone"
    assert out[2].duration_s is None and out[2].user_id is None
    q = spark.read.parquet(dataset_dir(spark, root, "sessions_quarantine")).collect()
    assert [r.session_id for r in q] == [3] and q[0].reason


def test_sessions_rerun_and_copies_change_nothing(spark):
    root = write_tables(spark, app_sessions=FEED)
    first = sorted(sessions.ingest_sessions(spark, root).collect())
    again = sorted(sessions.ingest_sessions(spark, root).collect())
    assert first == again
    copied = write_tables(spark, app_sessions=FEED + FEED[:2])
    assert sorted(sessions.ingest_sessions(spark, copied).collect()) == first


def test_payments_dedup_quarantine_and_partitioning(spark):
    rows = [payment(1, 5, ts(2025, 3, 1), Decimal("10.00"), status=" Succeeded", method="CARD "),
            payment(1, 5, ts(2025, 3, 1), Decimal("10.00"), status=" Succeeded", method="CARD "),
            payment(2, 5, ts(2025, 3, 31, 23, 59), None), payment(3, 6, ts(2025, 4, 1), Decimal("-5.00"), status="refunded")]
    root = write_tables(spark, payments=rows)
    out = {r.payment_id: r for r in payments.ingest_payments(spark, root).collect()}
    assert set(out) == {1, 3}
    assert (out[1].status, out[1].method, out[1].is_purchase) == ("succeeded", "card", True)
    assert out[3].paid_month.isoformat() == "2025-04-01" and out[3].amount == Decimal("-5.00")
    assert [r.payment_id for r in spark.read.parquet(dataset_dir(spark, root, "payments_quarantine")).collect()] == [2]


def test_ad_spend_latest_report_wins_and_null_cost_is_quarantined(spark):
    d = ts(2025, 1, 1).date()
    rows = [(d, "Email", 1, Decimal("5.00"), ts(2025, 1, 2)), (d, " email", 1, Decimal("7.00"), ts(2025, 1, 5)),
            (d, "email", 2, Decimal("3.00"), ts(2025, 1, 2)), (d, "email", 2, None, ts(2025, 1, 4))]
    root = write_tables(spark, ad_spend=rows)
    out = spend.ingest_ad_spend(spark, root).collect()
    assert [(r.campaign_id, r.cost, r.restatements, r.channel) for r in out] == [(1, Decimal("7.00"), 1, "email")]
    # a rerun upserts the same reports over the stored table and changes nothing
    assert spend.ingest_ad_spend(spark, root).collect() == out
    q = spark.read.parquet(dataset_dir(spark, root, "ad_spend_quarantine"))
    assert q.select("campaign_id").collect()[0][0] == 2


def test_visits_split_on_gaps_and_merge_overlaps(spark):
    feed = [session(1, 3, ts(2025, 1, 1, 23, 50), ts(2025, 1, 2, 0, 10), pages=2),
            session(2, 3, ts(2025, 1, 2, 0, 35), ts(2025, 1, 2, 0, 36), pages=1),   # 25 min after the end: same visit
            session(3, 3, ts(2025, 1, 2, 1, 10), None, pages=4),                      # 34 min gap: new visit
            session(4, 3, ts(2025, 1, 2, 0, 0), ts(2025, 1, 2, 0, 1), pages=1)]
    root = write_tables(spark, app_sessions=feed)
    visits = sorted(sessions.visit_sessionization(spark, root).collect())
    assert [(v.sessions, v.page_views) for v in visits] == [(3, 4), (1, 4)]
    assert visits[0].visit_end == ts(2025, 1, 2, 0, 36).replace(tzinfo=None)
    assert spark.createDataFrame(visits).where(F.col("sessions") > 0).count() == 2


def test_schema_is_validated_before_rows_are_read(spark, tmp_path):
    import pytest

    bad = str(tmp_path)
    spark.createDataFrame([(1, "x")], "session_id string, user_id string").write.parquet(f"{bad}/app_sessions.parquet")
    with pytest.raises(ValueError, match="app_sessions"):
        sessions.ingest_sessions(spark, bad)


def test_nightly_run_resumes_at_the_first_unfinished_stage(spark, sf0001):
    import shutil
    import tempfile

    from growthframe.plans import nightly

    run = "test-" + os.path.basename(tempfile.mkdtemp())
    first = {r.stage: (r.rows_written, r.quarantined) for r in nightly.nightly_refresh(spark, sf0001, run_id=run).collect()}
    assert list(first) and set(first) == set(nightly.STAGES)
    stage_dir = dataset_dir(spark, sf0001, "nightly", run, "run=0", "stages")
    # a stop before the last two stages finished: their markers are missing
    for stage in nightly.STAGES[-2:]:
        shutil.rmtree(f"{stage_dir}/{stage}")
    before = {s: os.path.getmtime(f"{stage_dir}/{s}/_SUCCESS") for s in nightly.STAGES[:-2]}
    again = {r.stage: (r.rows_written, r.quarantined) for r in nightly.nightly_refresh(spark, sf0001, run_id=run).collect()}
    assert again == first
    assert all(os.path.getmtime(f"{stage_dir}/{s}/_SUCCESS") == t for s, t in before.items())


def test_nightly_run_after_a_finished_one_takes_in_new_rows(spark, monkeypatch):
    from growthframe.plans import nightly

    seen = iter(range(1, 100))
    monkeypatch.setattr(nightly, "STAGES", ["ingest_sessions"])
    monkeypatch.setattr(nightly, "_run_stage", lambda *_: (next(seen), 0))
    root = tempfile.mkdtemp(prefix="gf-nightly-")
    assert [nightly.nightly_refresh(spark, root).first().rows_written for _ in range(3)] == [1, 2, 3]


def test_dataset_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    here = dataset_dir(spark, "s3a://bucket/raw", "sessions")
    monkeypatch.chdir(tmp_path)
    assert dataset_dir(spark, "s3a://bucket/raw/", "sessions") == here


def test_payloads_that_are_not_one_complete_object_are_malformed(spark):
    good = ['{"utm_source":"x"}', '\n {"utm_source":"x"} \t', '{"utm_source":"x","other":{"a":[1]}}']
    bad = ['{"utm_source":"x"} trailing', '{"utm_source":"x"}}', "{'utm_source':'x'}", '{"utm_source":"x"', '["x"]', "1", "",
           '{"utm_source":"x"},{"utm_source":"y"}']
    df = spark.createDataFrame(list(enumerate(good + bad)), "session_id long, utm string")
    got = {r.session_id: (r.is_malformed, r.utm_source) for r in sessions.parse_utm(df).collect()}
    assert got == {k: (False, "x") if k < len(good) else (True, None) for k in range(len(good + bad))}


def test_labels_lose_tabs_and_line_ends(spark):
    from growthframe.functions.text import norm_code, norm_label

    df = spark.createDataFrame([("\t Succeeded\n",)], "s string")
    assert df.select(norm_label("s"), norm_code("s")).first() == ("succeeded", "SUCCEEDED")
