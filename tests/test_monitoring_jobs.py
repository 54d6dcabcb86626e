"""Stopping boundaries, model choice, the segment tree, report catch-up and file imports; all inputs are made up."""
import datetime as dt
import glob
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from growthframe.operators.sequential import spending_boundaries
from growthframe.plans import experiments, segment_tree
from growthframe.plans.sessions import parse_utm
from growthframe.plans.tips import import_tips
from growthframe.sources.tables import TableSource


def test_boundaries_of_known_designs():
    assert spending_boundaries([1.0], [0.05]) == pytest.approx([1.959964], abs=1e-6)
    # two equal looks with one constant boundary (Pocock 1977): 2.178 at both
    assert spending_boundaries([0.5, 1.0], [0.029407, 0.05]) == pytest.approx([2.178, 2.178], abs=1e-3)


def test_boundaries_spend_the_planned_rate():
    """Simulated paths without a difference cross about as often as planned."""
    pick = np.random.default_rng(3)
    t = np.cumsum(pick.uniform(0.05, 1, 20))
    t /= t[-1]
    bounds = spending_boundaries(t, 0.05 * t ** 3)
    steps = pick.standard_normal((200_000, 20)) * np.sqrt(np.diff(np.concatenate([[0], t])))
    crossed = np.abs(np.cumsum(steps, axis=1) / np.sqrt(t)) >= bounds
    assert crossed.any(axis=1).mean() == pytest.approx(0.05, abs=0.002)
    assert crossed[:, :15].any(axis=1).mean() == pytest.approx(0.05 * t[14] ** 3, abs=0.002)


def test_last_look_is_the_final_test(spark, sf001):
    looks = experiments.ab_sequential_monitoring(spark, sf001)
    last = {r.experiment: r for r in looks.where("information = 1").collect()}
    final = {r.experiment: r for r in experiments.ab_conversion_test(spark, sf001).collect()}
    assert set(last) == set(final)
    for name, row in final.items():
        assert (last[name].conv_control, last[name].conv_treatment, last[name].z) == pytest.approx((row.conv_control, row.conv_treatment, row.z))
        assert last[name].alpha_spent == pytest.approx(0.05)
    assert looks.groupBy("experiment", "day").count().where("count > 1").isEmpty()


def test_segment_tree_costs_no_more_than_the_best_cut(spark):
    pick = np.random.default_rng(8)
    points = np.concatenate([pick.normal(c, 1, (150, 3)) for c in ((0, 0, 0), (5, 5, 0), (0, 5, 9))])
    df = spark.createDataFrame([(k, [float(v) for v in p], "") for k, p in enumerate(points)], "user_id long, x array<double>, path string")
    parts = {r.user_id: r.path for r in segment_tree.split_segments(df, 3).collect()}
    cost = lambda rows: ((rows - rows.mean(0)) ** 2).sum()
    side = np.array([parts[k] == "1" for k in range(len(points))])
    best = min(cost(points[cut]) + cost(points[~cut]) for cut in (points > points.mean(0)).T)
    assert cost(points[side]) + cost(points[~side]) <= best + 1e-6
    alike = segment_tree.split_segments(df.withColumn("x", F.array(F.lit(0.1), F.lit(0.2), F.lit(0.3))), 3)
    assert [r.path for r in alike.select("path").distinct().collect()] == ["0"]


def test_segment_cuts_are_found_without_sorting_the_members(spark, capsys):
    df = spark.createDataFrame([(k, [float(k % 3), float(k % 5)], "") for k in range(60)], "user_id long, x array<double>, path string")
    segment_tree.best_cuts(df, 2).explain()
    by_side = re.findall(r"(\w+)\(keys?=\[path[^\]]*above", capsys.readouterr().out)
    assert by_side and set(by_side) == {"HashAggregate"}


def test_segment_tree_has_every_member_at_every_level(spark, sf001):
    tree = segment_tree.member_segment_tree(spark, sf001)
    members = TableSource(spark, sf001).read("member_profiles").count()
    levels = tree.groupBy("level").agg(F.count_distinct("user_id").alias("n"), F.count_distinct("path").alias("paths"), F.min("level_cost").alias("cost"),
                                       F.max(F.length("path")).alias("depth")).orderBy("level").collect()
    assert [(r.level, r.n, r.paths, r.depth) for r in levels] == [(k, members, 2 ** k, k) for k in range(4)]
    assert all(a.cost > b.cost for a, b in zip(levels, levels[1:]))


def test_import_keeps_texts_and_sets_broken_records_aside(spark, tmp_path):
    head = "tip_id,author_id,source,posted_at,text\n"
    stamp = "2026-01-02T03:04:05.678901Z"
    for name, content in {
        "csv/one.csv": head + f'1,5,blog,{stamp},"a ""quoted"", b\\\r\nnext "\n2,5,blog,{stamp},\n3,5,blog,{stamp},""\n',
        "csv/two.csv": head + f"4,5,blog,{stamp}\n5,x,blog,{stamp},word\n6,5,blog,{stamp},a,b\n",
        "json/one.json": "\n".join([
            f'{{"tip_id":7,"author_id":5,"source":"blog","posted_at":"{stamp}","text":" a\\r\\n\\"b\\" \\\\ "}}',
            f'{{"tip_id":8,"author_id":5,"source":"blog","posted_at":"{stamp}","text":null}}',
            f'{{"tip_id":9,"author_id":5,"source":"blog","posted_at":"{stamp}"}}',
            f'{{"tip_id":10,"author_id":5,"source":"blog","posted_at":"{stamp}","text":7}}',
            f'{{"tip_id":11,"author_id":5,"source":"blog","posted_at":"{stamp}","text":"a","more":1}}',
            f'{{"tip_id":"x","author_id":5,"source":"blog","posted_at":"{stamp}","text":"a"}}', '{"tip_id":12'])}.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode())
    got = import_tips(spark, str(tmp_path / "csv"), str(tmp_path / "json"), str(tmp_path / "aside"))
    assert {r.tip_id: r.text for r in got.collect()} == {1: 'a "quoted", b\\\r\nnext ', 2: None, 3: "", 7: ' a\r\n"b" \\ ', 8: None}
    assert {r.posted_at for r in got.select(F.date_format("posted_at", "ss.SSSSSS").alias("posted_at")).collect()} == {"05.678901"}
    aside = [r.raw_record for r in spark.read.parquet(str(tmp_path / "aside")).collect()]
    assert len(aside) == 8 and any(r.startswith("5,x,blog") for r in aside) and '{"tip_id":12' in aside


def test_payload_must_be_one_whole_object(spark):
    payloads = {'{"utm_source":"x"}': False, ' {"utm_source":"x"} ': False, '{"utm_source":"x"}] junk': True, '{"a":NaN}': True, '{"a":1},{"b":2}': True,
                '{"a":1}] {"b":2}': True, '{"a":1': True, "[1]": True, "": True, '{"seal":5}': False}
    df = spark.createDataFrame([(k, p) for k, p in enumerate(payloads)], "session_id long, utm string")
    assert {r.utm: r.is_malformed for r in parse_utm(df).collect()} == payloads
