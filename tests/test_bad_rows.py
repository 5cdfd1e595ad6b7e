"""Single odd values must not end a job or lose what stands after them."""

from datetime import datetime

from pyspark.sql import functions as F

from driftlens.functions.times import epoch_wall_utc, is_ts14
from driftlens.operators.diff import changed_line_count, line_diff
from driftlens.operators.html_parse import page_elements
from driftlens.operators.reports import magnitude_timeseries


def test_timestamp_with_trailing_newline(spark):
    df = spark.createDataFrame([("20210203040506",), ("20210203040506\n",)], "ts string")
    assert [r.ok for r in df.select(is_ts14(F.col("ts")).alias("ok")).collect()] == [True, False]


def test_epoch_in_milliseconds(spark):
    df = spark.createDataFrame([(1635640200.25,), (-1.0,), (1635640200000.0,)], "s double")
    got = [r.t for r in df.select(F.date_format(epoch_wall_utc(F.col("s")), "yyyy-MM-dd HH:mm:ss.SS").alias("t")).collect()]
    assert got[:2] == ["2021-10-31 00:30:00.25", "1969-12-31 23:59:59.00"]
    assert got[2].startswith("+53801") or got[2].startswith("+5")


def test_impossible_date_in_series(spark):
    scores = ", ".join(f"{c} double" for c in ("magnitude_score", "similarity_score", "char_change_ratio", "diff_density", "keyword_intensity", "structural_score"))
    rows = [("home", "/", "Minor", ts, "20220101000000", *[0.5] * 6) for ts in ("20210230000000", "20210301000000")]
    df = spark.createDataFrame(rows, f"slug string, path string, change_category string, from_ts string, to_ts string, {scores}")
    assert {r.from_ts: r.date for r in magnitude_timeseries(df).collect()} == {"20210230000000": None, "20210301000000": datetime(2021, 3, 1)}


def test_deep_and_broken_pages_keep_later_text():
    for html in ("<i>" * 100_000 + "<h1>B</h1>", "<div>" * 20_000 + "<h1>B</h1>", "<h1>A</h1><![foo[x]]><h1>B</h1>"):
        assert [e["text"] for e in page_elements(html)["elements"] if e["tag"] == "h1"][-1] == "B"


def test_line_diff_counts_alike_at_any_length(spark):
    def page(lines, first):
        return "\n".join(x for i in range(first, first + lines // 2) for x in (f"{i}. paragraph", ""))

    rows = [(page(n, 1), "new\n\n" + page(n, 2)) for n in (190, 220)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r.n for r in df.select(changed_line_count(line_diff(F.col("a"), F.col("b"), F.lit("a"), F.lit("b"))).alias("n")).collect()]
    assert got[1] - got[0] in range(0, 31)
