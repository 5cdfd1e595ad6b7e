"""The report jobs on a small history whose results are worked out by hand.

Page ``a`` gains a paragraph and then stays as it is; page ``b`` loses the same paragraph.
"""

from __future__ import annotations

import pytest

from driftlens.plans import changes, reports, texts

SHORT = "[SOURCE] u\n\n[H1] alpha"
LONG = "[SOURCE] u\n\n[H1] alpha\n\n[P_0] climate risk"
FROM_A, FROM_B = "20210110000000", "20210120000000"


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    rows = [("/a", FROM_A, SHORT), ("/a", "20210215000000", LONG), ("/a", "20210301000000", LONG), ("/b", FROM_B, LONG), ("/b", "20210220000000", SHORT)]
    spark.createDataFrame(
        [(p, t, f"u{p}{t}", x, {"h1": x[-4:]}) for p, t, x in rows],
        "path string, timestamp string, archive_url string, text string, taglines map<string,string>",
    ).selectExpr("*", "timestamp'2026-01-01' as collected_at").write.parquet(f"{folder}/snapshot_texts.parquet")
    spark.createDataFrame(
        [(1, "topic", "Climate"), (1, "topic", "risk"), (2, "absent", "glacier")], "bucket_pos int, bucket string, term string"
    ).write.parquet(f"{folder}/lexicon.parquet")
    return folder


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_pair_report(spark, history):
    report = changes.pair_report(spark, history)
    assert _rows(report, "slug", "from_ts", "cosine_distance", "char_change", "delta_topic", "delta_absent", "magnitude_score", "change_category", "tagline_changes") == [
        ("a", FROM_A, 0.6786, 20, 2, 0, 0.5286, "Moderate", 1),
        ("a", "20210215000000", 0.0, 0, 0, 0, 0.3, "Minor", 0),
        ("b", FROM_B, 0.6786, -20, -2, 0, 0.5286, "Moderate", 1),
    ]
    assert _rows(changes.significant_changes(spark, history), "slug", "from_ts") == [("a", FROM_A), ("b", FROM_B)]


def test_diff_snippet_leaves_out_blank_changes(spark, history):
    found = {(r["slug"], r["from_ts"]): r["diff_snippet"] for r in changes.diff_snippet(spark, history).collect()}
    # Header lines end in a line break of their own.
    assert found["a", FROM_A].split("\n") == [
        f"--- a@{FROM_A}", "", "+++ a@20210215000000", "", "@@ -1,2 +1,4 @@", "", " ", " [H1] alpha", "+[P_0] climate risk"
    ]
    assert found["a", "20210215000000"] == ""


def test_summaries_of_significant_changes(spark, history):
    monthly = changes.magnitude_monthly(spark, history)
    assert _rows(monthly, "year_month", "slug", "magnitude_score_mean", "magnitude_score_max", "magnitude_score_count", "cosine_distance_mean", "char_change_mean") == [
        ("2021-01", "a", 0.5286, 0.5286, 1, 0.6786, 20.0), ("2021-01", "b", 0.5286, 0.5286, 1, 0.6786, -20.0)
    ]
    assert _rows(changes.magnitude_overall(spark, history), "*") == [(2, 0.5286, 0.5286)]
    assert _rows(changes.category_share(spark, history), "*") == [("Moderate", 2, 100.0)]
    assert _rows(changes.significant_pairs_per_slug(spark, history), "slug", "count") == [("a", 1), ("b", 1)]
    assert [r["slug"] for r in changes.top_changes_by_magnitude(spark, history).collect()] == ["a", "b"]


def test_keyword_trends_count_every_snapshot(spark, history):
    found = _rows(texts.keyword_trends(spark, history), "slug", "timestamp", "bucket", "count")
    assert len(found) == 10
    assert [x for x in found if x[3]] == [
        ("a", "20210215000000", "topic", 2), ("a", "20210301000000", "topic", 2), ("b", FROM_B, "topic", 2)
    ]


def test_written_reports_can_be_read_back(spark, history, tmp_path):
    manifest = {r["table"]: r for r in reports.report_export(spark, history, str(tmp_path / "csv")).collect()}
    assert {k: r["rows"] for k, r in manifest.items()} == {
        "diffs": 3, "changes": 2, "keyword_trends": 10, "magnitude_timeseries": 2, "magnitude_monthly": 2
    }
    back = spark.read.csv(manifest["changes"]["path"], header=True, multiLine=True, escape='"')
    assert _rows(back, "slug", "cosine_distance", "delta_topic") == [("a", "0.6786", "2"), ("b", "0.6786", "-2")]


def test_change_log_has_an_entry_per_change(spark, history, tmp_path):
    log = reports.change_log(spark, history, str(tmp_path / "log"))
    entries = {(r["slug"], r["from_ts"]) for r in log.where("section = 1").collect()}
    assert entries == {("a", FROM_A), ("b", FROM_B)}
    written = "\n".join(r["value"] for r in spark.read.text(str(tmp_path / "log" / "change_log.md")).collect())
    assert all(line in written for r in log.collect() for line in r["text"].split("\n"))
    assert "topic:+2" in written and "topic:-2" in written
