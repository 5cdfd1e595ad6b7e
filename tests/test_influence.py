"""Author ranks against a dense solution, and the counts of all thresholds."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftlens.operators.influence import author_influence
from driftlens.plans import changes, forum


def _expected(posts: pd.DataFrame, comments: pd.DataFrame) -> dict:
    """author -> (replies, repliers, rank), solved as a system of linear equations."""
    named = sorted({a for a in [*posts.author, *comments.author] if isinstance(a, str) and a != "[deleted]"})
    wrote = {}
    for prefix, table in (("t3_", posts), ("t1_", comments)):
        for i, a in zip(table.id, table.author):
            wrote.setdefault(prefix + i, set()).add(a)
    answers = {(i, a, b) for i, a, ref in zip(comments.id, comments.author, comments.parent_id) for b in wrote.get(ref, ()) if a != b and {a, b} <= set(named)}
    n, place = len(named), {a: k for k, a in enumerate(named)}
    counts = np.zeros((n, n))
    for _, a, b in answers:
        counts[place[b], place[a]] += 1
    made = counts.sum(0)
    flow = np.where(made > 0, counts / np.maximum(made, 1), 1 / max(n, 1))
    rank = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / max(n, 1)))
    return {a: (counts[k].sum(), (counts[k] > 0).sum(), rank[k]) for a, k in place.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranks_of_a_whole_forum(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = _expected(*(pd.read_parquet(f"{folder}/{t}.parquet") for t in ("forum_posts", "forum_comments")))
    got = {r.author: r for r in forum.author_influence(spark, folder).collect()}
    assert got.keys() == expected.keys() and sum(r["rank"] for r in got.values()) == pytest.approx(1)
    for a, (replies, repliers, rank) in expected.items():
        assert (got[a].replies, got[a].repliers) == (replies, repliers)
        assert got[a]["rank"] == pytest.approx(rank, rel=1e-3)


def test_separate_circles_and_an_empty_forum(spark):
    # Made-up records: two circles of authors that never meet, and one author whom nobody answers.
    posts = pd.DataFrame({"id": ["1", "2", "3"], "author": ["a", "d", None]})
    comments = pd.DataFrame(
        [("1", "b", "t3_1"), ("2", "c", "t1_1"), ("3", "a", "t1_2"), ("4", "e", "t3_2"), ("5", "d", "t1_4"), ("6", "b", "t1_1"), ("7", "f", "t3_9")],
        columns=["id", "author", "parent_id"],
    )
    frames = [spark.createDataFrame(list(x.itertuples(index=False, name=None)), ", ".join(f"{c} string" for c in x)) for x in (posts, comments)]
    expected = _expected(posts, comments)
    for r in author_influence(*frames).collect():
        assert r["rank"] == pytest.approx(expected[r.author][2], rel=1e-3)
    assert author_influence(*[x.limit(0) for x in frames]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_thresholds_agree_with_the_report(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = changes.threshold_calibration(spark, folder, (0.05, 0.5, 0.05, 0.0)).cache()
    assert found.count() == 3 * found.select("slug").distinct().count()
    totals = found.groupBy("threshold").agg(F.sum("pairs").alias("pairs"), F.sum("significant").alias("significant")).collect()
    at = {r.threshold: (r.pairs, r.significant) for r in totals}
    assert at[0.05] == tuple(changes.comparison_totals(spark, folder).first())
    assert at[0.0] == (at[0.05][0],) * 2 and at[0.5][1] <= at[0.05][1]
