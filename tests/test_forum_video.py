"""Forum and video operators on small made-up rows and against plain-Python versions."""

from __future__ import annotations

import os

import pandas as pd

from driftlens.operators import forum as FO
from driftlens.sinks.forum import forum_tables


def test_reply_depth_chains_orphans_and_cycles(spark):
    # made up for the test: a chain, an orphan, a cycle and a repeated id
    rows = [
        ("a", "t3_p"), ("b", "t1_a"), ("c", "t1_b"), ("d", "t1_c"), ("e", "t1_d"), ("f", "t1_e"),
        ("g", "t1_missing"), ("h", None), ("x", "t1_y"), ("y", "t1_x"), ("z", "t1_x"),
        ("b", "t1_zzz"), ("k", "tx_other"), ("r", "t3_"),
    ]
    df = spark.createDataFrame(rows, "id string, parent_id string")
    got = {r["id"]: (r["depth"], r["root_post_id"]) for r in FO.reply_depth(df).collect()}
    assert got["a"] == (1, "p") and got["b"] == (2, "p") and got["f"] == (6, "p")
    assert got["g"] == (None, None) and got["h"] == (None, None) and got["k"] == (None, None)
    assert got["x"] == (None, None) and got["y"] == (None, None) and got["z"] == (None, None)
    assert got["r"] == (1, "")
    assert len(got) == 13


def test_chronological_positions(spark):
    posts = spark.createDataFrame([("p2", 5.0), ("p1", float("nan")), ("p3", 1.0)], "id string, created_utc double")
    comments = spark.createDataFrame([("c1", 5.0), ("c0", None), ("p3", 1.0)], "id string, created_utc double")
    got = [(r.seq, r.type, r.id) for r in FO.chronological(posts, comments).orderBy("seq").collect()]
    assert got == [(1, "comment", "p3"), (2, "post", "p3"), (3, "comment", "c1"), (4, "post", "p2"),
                   (5, "comment", "c0"), (6, "post", "p1")]


def test_newest_posts_order_and_limit(spark):
    posts = spark.createDataFrame(
        [("b", "u", 3.0), ("a", "u", 3.0), ("c", "u", float("nan")), ("d", "u", None), ("e", "v", 9.0), ("f", "u", 1.0)],
        "id string, author string, created_utc double",
    ).selectExpr("*", "'s' as subreddit", "'t' as title", "'' as selftext", "'' as url", "1L as score",
                 "1L as num_comments", "'/r/s/' as permalink")
    got = [r.id for r in FO.user_posts(posts, "u", n=4, site="S").collect()]
    assert got == ["a", "b", "f", "c"] or got == ["a", "b", "f", "d"]


def test_published_tables_keep_their_schema_when_empty(spark):
    empty = spark.createDataFrame([], "type string, id string, created_utc double")
    tables = forum_tables(empty)
    assert tables["posts"].count() == 0 and "engagement_score" in tables["posts"].columns
    assert tables["comments_posts"].count() == 0 and "post_engagement_score" in tables["comments_posts"].columns
