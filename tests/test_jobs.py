"""Whole collection, report and export jobs on the sample tables, checked against their inputs and each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftlens.plans import collect, forum, reports, texts
from driftlens.plans.rerun import web_history_rerun_from
from driftlens.sources import tables as T


@pytest.fixture(scope="module")
def collected(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("collect"))
    return out, collect.web_history_collect(spark, sf0001, out).cache()


def test_collection_gives_one_row_per_page_and_month_with_a_body(spark, sf0001, collected):
    out, index = collected
    good = T.fetches(spark, sf0001).where("status = 200 and html <> ''").select("archive_url").distinct()
    assert index.join(good, "archive_url", "left_anti").count() == 0
    assert index.groupBy("path", F.substring("timestamp", 1, 6)).count().where("count > 1").count() == 0
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.join(good, "archive_url", "left_semi").count() == 0
    sampled = index.select("archive_url").unionByName(rejects.select("archive_url"))
    assert sampled.count() == sampled.distinct().count() > index.count() > 0
    direct = collect.snapshot_index(spark, sf0001)
    assert sorted(map(str, direct.select("archive_url", "text_hash", "chars", "dt_local").collect())) == sorted(
        map(str, index.select("archive_url", "text_hash", "chars", "dt_local").collect())
    )


def test_collection_keeps_to_its_dates_and_sampling(spark, sf0001, tmp_path):
    index = collect.web_history_collect(spark, sf0001, str(tmp_path), mode="yearly", start="20220101", end="20231231")
    years = index.groupBy("path", F.substring("timestamp", 1, 4).alias("year")).count().collect()
    assert {r["year"] for r in years} <= {"2022", "2023"} and {r["count"] for r in years} == {1}


def test_rerun_reuses_a_complete_collection_only(spark, sf0001, collected, tmp_path):
    out, _ = collected
    for store, source in ((f"{out}/store", "saved"), (f"{out}/nothing", "collected")):
        report = web_history_rerun_from(spark, sf0001, f"{out}/index", store, str(tmp_path / source))
        assert [r["source"] for r in report.select("source").distinct().collect()] == [source]


def test_report_threshold(spark, sf0001, tmp_path):
    rows = []
    for threshold in (0.05, 0.4):
        out = str(tmp_path / str(threshold))
        sizes = {r["table"]: r["rows"] for r in reports.web_history_report(spark, sf0001, out, threshold=threshold).collect()}
        assert sizes["changes"] == spark.read.parquet(f"{out}/diffs").where(F.col("cosine_distance") >= threshold).count()
        assert f"distance of {threshold} or more" in " ".join(r[0] for r in spark.read.text(f"{out}/change_log.md").collect())
        rows.append(sizes)
    assert rows[0]["changes"] > rows[1]["changes"] and rows[0]["diffs"] == rows[1]["diffs"]


def test_yearly_keyword_trends_add_up(spark, sf0001):
    single, yearly = texts.keyword_trends(spark, sf0001), texts.keyword_trends_by_year(spark, sf0001)
    total = single.groupBy("bucket").agg(F.sum("count")).collect()
    assert sorted(map(tuple, total)) == sorted(map(tuple, yearly.groupBy("bucket").agg(F.sum("total")).collect()))
    assert yearly.agg(F.sum("snapshots")).first()[0] == single.count()


def test_forum_exports(spark, sf0001, tmp_path):
    posts, comments = T.forum_posts(spark, sf0001), T.forum_comments(spark, sf0001)

    def sizes(job, name, **options):
        return {r["table"]: r["rows"] for r in job(spark, sf0001, out=str(tmp_path / name), **options).collect()}

    whole = sizes(forum.forum_export, "all")
    assert whole["posts"] == posts.count() and whole["comments"] == comments.count() <= whole["comments_posts"]
    author, community = comments.where("author <> '[deleted]'").first()["author"], posts.first()["subreddit"]
    said, placed = comments.where(F.col("author") == author).count(), posts.where(F.col("subreddit") == community).count()
    assert sizes(forum.forum_user_export, "user", author=author)["comments"] == said
    assert sizes(forum.forum_community_export, "few", community=community, post_limit=3, with_comments=False) == {
        "posts": min(3, placed), "comments": 0, "comments_posts": 0,
    }
