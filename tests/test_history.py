"""Version pairs, distances, keyword counts and tagline changes against plain-Python versions."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftlens.functions.taglines import tagline_changes
from driftlens.operators import history as H


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _snap(folder):
    return pd.read_parquet(os.path.join(folder, "snapshot_texts.parquet"))


def _lex(folder):
    return pd.read_parquet(os.path.join(folder, "lexicon.parquet"))


def _distance(a, b):
    """Share of the three-character runs of either text that the texts do not have in common."""
    x, y = (set(zip(t, t[1:], t[2:])) for t in (re.sub(r"\s+", " ", t.lower()) for t in (a, b)))
    return len(x ^ y) / max(1, len(x | y))


SNAPSHOTS = "path string, timestamp string, archive_url string, text string, taglines map<string,string>, collected_at timestamp"


def _made_up_snapshots(spark, rows):
    """Snapshots made up for a test, given as path, timestamp, URL, text and day of collection."""
    dated = [(p, ts, url, text, {"h1": url}, day and datetime(2024, 1, day)) for p, ts, url, text, day in rows]
    return spark.createDataFrame(dated, SNAPSHOTS)


def test_chosen_versions(spark):
    ts = "20240101000000"
    rows = [
        ("/late/", ts, "u1", "b", 2), ("/late/", ts, "u2", "z", 1), ("/late/", ts, "u3", "z", None),
        ("/text/", ts, "u4", "a", 1), ("/text/", ts, "u5", "b", 1), ("/text/", ts, "u6", None, 1),
        ("/tie/", ts, "u7", "a", 1), ("/tie", ts, "u8", "a", 1),
        ("/undated/", ts, "u9", "a", None), ("/undated/", ts, "u10", "", None),
        (None, ts, "u11", "a", 1), (None, ts, "u12", "a", 2), ("/short/", "2024", "u13", "a", 1),
    ]
    got = {r.slug: (r.archive_url, r.taglines["h1"]) for r in H.snapshot_versions(_made_up_snapshots(spark, rows)).collect()}
    assert got == {slug: (url, url) for slug, url in (("late", "u1"), ("text", "u5"), ("tie", "u8"), ("undated", "u9"), (None, "u12"))}


def test_texts_move_once_to_choose_versions(spark, monkeypatch):
    plans = []
    materialize = H.materialize
    monkeypatch.setattr(H, "materialize", lambda df, path: plans.append(df._jdf.queryExecution().executedPlan().toString()) or materialize(df, path))
    rows = [("/a/", f"2024010{i}000000", f"u{i}", "text", 1) for i in range(1, 5)]
    assert H.versions_for_pairs(_made_up_snapshots(spark, rows), ["clean"]).count() == 4
    (plan,) = plans
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 1


def test_pairing_moves_few_versions_twice(spark, monkeypatch):
    times = [f"202401{1 + i % 20:02d}{i // 20:02d}0000" for i in range(40)]
    versions = H.versions_for_pairs(_made_up_snapshots(spark, [("/a/", ts, "u", f"text {ts}", 1) for ts in times]), ["clean"])
    moved = []
    clustered = H.clustered
    monkeypatch.setattr(H, "clustered", lambda df, *cols: moved.append(df.count()) or clustered(df, *cols))
    got = sorted((r.a.timestamp, r.a.clean, r.timestamp, r.clean) for r in H.consecutive_pairs(versions).collect())
    times.sort()
    assert got == [(a, f"text {a}", b, f"text {b}") for a, b in zip(times, times[1:])]
    assert moved == [42]


def test_tagline_details(spark):
    # Made-up taglines.
    rows = [({"h1": "Old", "hero": "Gone"}, {"h1": "New", "slogan": "Fresh"}), (None, {}), ({"h1": "A"}, {"h1": "A"})]
    df = spark.createDataFrame(rows, "a map<string,string>, b map<string,string>")
    got = [tuple(r.x) for r in df.select(tagline_changes(F.col("a"), F.col("b")).alias("x")).collect()]
    assert got == [
        (3, "Changed h1: 'Old...' -> 'New...'; Removed hero: 'Gone...'; Added slogan: 'Fresh...'"),
        (0, "No taglines found"),
        (0, "No changes"),
    ]
