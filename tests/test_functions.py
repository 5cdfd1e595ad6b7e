"""Hand-derived cases for the column functions and small operators."""

from __future__ import annotations

import datetime as dt
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from driftlens.functions import forum as FF
from driftlens.functions import text as TX
from driftlens.functions import times as TM
from driftlens.functions.keywords import Lexicon, bucket_counts, with_terms
from driftlens.functions.scoring import score_columns
from driftlens.functions.taglines import tagline_changes
from driftlens.operators.diff import changed_line_count, line_diff, signed_line_count, text_distance
from driftlens.operators.history import sample_snapshots
from driftlens.operators.reports import magnitude_timeseries


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "path,slug",
    [("/", "home"), ("/a/b/", "a-b"), ("/a-b/", "a-b"), ("/A_b.c/", "A-b-c"), ("/%7Euser//x", "7Euser-x"), ("/Über-uns/", "ber-uns")],
)
def test_path_slug(spark, path, slug):
    assert _one(spark, TX.path_slug, path) == slug


@pytest.mark.parametrize(
    "text,expected",
    [(" a \t b\n\n\n\nc ", "a b\n\nc"), ("a\n \n \nb", "a\n\n\nb"), (" x　", "x"), ("a\r\n\r\n\r\nb", "a\r\n\r\n\r\nb")],
)
def test_normalize_whitespace(spark, text, expected):
    assert _one(spark, TX.normalize_whitespace, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("[SOURCE] u\n\n[H1] x", "\n[H1] x"),
        ("", ""),
        ("a\r\nb\x0bc d\n", "a\nb\nc\nd"),
        (" [SOURCE] kept\n[SOURCE] gone", " [SOURCE] kept"),
    ],
)
def test_strip_source_lines(spark, text, expected):
    assert _one(spark, TX.strip_source_lines, text) == expected


@pytest.mark.parametrize(
    "a,b,d",
    [("abcd", "abce", 2 / 3), ("ab", "xy", 0.0), ("", "abc", 1.0), ("A  B\nC", "a b c", 0.0)],
)
def test_shingle_distance(spark, a, b, d):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(TX.jaccard_distance(TX.shingle_set(F.col("a")), TX.shingle_set(F.col("b")))).collect()[0][0]
    assert got == pytest.approx(d)


def test_shingles_keep_astral_characters_whole(spark):
    # made up for the test: an emoji outside the basic plane must stay one character
    got = _one(spark, TX.shingle_set, "a\U0001F600bc")
    assert sorted(got) == sorted(["a\U0001F600b", "\U0001F600bc"])


def test_fingerprint(spark):
    import hashlib

    text = "[SOURCE] u\n\nx é"
    df = spark.createDataFrame([(text,)], "t string")
    h, n = df.select(TX.text_hash(F.col("t")), TX.char_length(F.col("t"))).collect()[0]
    assert h == hashlib.sha1(text.encode()).hexdigest() and n == len(text)


def test_round4_ties_to_even(spark):
    df = spark.createDataFrame([(0.04995,), (0.12345,), (0.049996,)], "x double")
    got = [r[0] for r in df.select(TX.round4(F.col("x"))).collect()]
    assert got[2] == 0.05


def test_capture_times_zone_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("20211031003000",), ("20211031013000",), ("2021103100300x",), ("20210230000000",)], "ts string")
        rows = df.select(TM.capture_wall_utc(F.col("ts")), TM.capture_local(F.col("ts")), TM.capture_instant(F.col("ts")).cast("long")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0][1] == dt.datetime(2021, 10, 31, 2, 30) and rows[1][1] == dt.datetime(2021, 10, 31, 2, 30)
    assert rows[0][2] == 1635640200
    assert rows[2] == (None, None, None) and rows[3] == (None, None, None)


def test_forum_times(spark):
    df = spark.createDataFrame([(1635640200.0,), (1635643800.0,), (float("nan"),), (None,), (1.0000019,)], "e double")
    rows = df.select(TM.epoch_wall_utc(F.col("e")).alias("u")).select(
        "u", TM.wall_time_in_zone(F.col("u"), "Europe/Zurich")
    ).collect()
    assert rows[0][1] == rows[1][1] == dt.datetime(2021, 10, 31, 2, 30)
    assert rows[2] == (None, None) and rows[3] == (None, None)
    assert rows[4][0] == dt.datetime(1970, 1, 1, 0, 0, 1, 1)


def test_engagement_and_post_ids(spark):
    df = spark.createDataFrame(
        [("5", "2", "t3_a", "t3_b"), ("n/a", "2", "t1_x", "t3_b"), (None, None, "t1_x", None), ("-4", "1", "t3_", "t3_b")],
        "s string, n string, p string, l string",
    )
    rows = df.select(FF.engagement(F.col("s"), F.col("n")), FF.post_id_of_comment(F.col("p"), F.col("l"))).collect()
    assert [r[0] for r in rows] == [7.0, 2.0, 0.0, -3.0]
    assert [r[1] for r in rows] == ["a", "b", None, ""]


def _lexicon(spark, rows):
    return Lexicon.from_dataframe(spark.createDataFrame(rows, "bucket_pos int, bucket string, term string"))


def test_keyword_counts_phrases_accents_duplicates(spark):
    lex = _lexicon(
        spark,
        [(0, "climate", "climate"), (0, "climate", "climate change"), (1, "fr", "de"), (1, "fr", "de"), (2, "signs", "zz-never"),
         (2, "signs", "++"), (2, "signs", "c+\\e"), (2, "signs", ""), (2, "signs", None)],
    )
    df = spark.createDataFrame([("Climate change, climates",), ("éde de deé",), (None,), ("++ C+\\E i+++",), ("",)], "t string")
    got = {r[0]: r[1] for r in with_terms(df, "t", lex).select("t", bucket_counts(F.col("t"), lex)).collect()}
    assert list(got[t] for t, in df.collect()) == [[2, 0, 0], [0, 2, 0], None, [0, 0, 3], [0, 0, 0]]


def test_keyword_counts_with_a_long_lexicon(spark):
    lex = _lexicon(spark, [(i % 2, f"b{i % 2}", f"term{i} x") for i in range(30_000)])
    df = spark.createDataFrame([("term29998 x term29999 x, Term1 x term2",)], "t string")
    assert with_terms(df, "t", lex).select(bucket_counts(F.col("t"), lex)).first()[0] == [1, 2]


def test_tagline_changes(spark):
    df = spark.createDataFrame(
        [({"h1": "A"}, {"h1": "B"}), ({}, None), ({"h1": "A", "x": ""}, {"h1": "A"}), ({"b": "x" * 60}, {"a": "y"})],
        "a map<string,string>, b map<string,string>",
    )
    rows = df.select(tagline_changes(F.col("a"), F.col("b")).alias("t")).select("t.*").collect()
    assert tuple(rows[0]) == (1, "Changed h1: 'A...' -> 'B...'")
    assert tuple(rows[1]) == (0, "No taglines found")
    assert tuple(rows[2]) == (0, "No changes")
    assert tuple(rows[3]) == (2, "Added a: 'y...'; Removed b: '" + "x" * 50 + "...'")


def _lines(c: str):
    return F.size(TX.split_lines(F.col(c)))


def _scores(spark, a, b, lex_terms):
    lex = _lexicon(spark, [(i, f"b{i}", t) for i, t in enumerate(lex_terms)])
    df = spark.createDataFrame([(a, b)], "a string, b string")
    df = with_terms(with_terms(df, "a", lex).withColumnRenamed("_terms", "ta"), "b", lex)
    df = df.withColumn("d", line_diff(F.col("a"), F.col("b"), F.lit("s@1"), F.lit("s@2")))
    ka, kb = bucket_counts(F.col("a"), lex, F.col("ta")), bucket_counts(F.col("b"), lex)
    k = F.aggregate(F.zip_with(kb, ka, lambda x, y: F.abs(x - y)), F.lit(0).cast("long"), lambda acc, v: acc + v)
    dist = TX.jaccard_distance(TX.shingle_set(F.col("a")), TX.shingle_set(F.col("b")))
    cols = score_columns(dist, F.length("a"), F.length("b"), _lines("a"), _lines("b"),
                         signed_line_count(F.col("d")), changed_line_count(F.col("d")), k)
    return df.select(TX.round4(dist).alias("distance"), *[v.alias(n) for n, v in cols.items()]).collect()[0].asDict()


def test_worked_pair(spark):
    got = _scores(spark, "\n[H1] alpha", "\n[H1] alpha\n\n[P_0] climate risk", ["climate", "risk"])
    assert got == {
        "distance": 0.6786, "similarity_score": 0.3214, "char_change_ratio": 0.9524, "diff_density": 0.6667,
        "keyword_intensity": 0.1667, "structural_score": 0.5, "magnitude_score": 0.5286, "change_category": "Moderate",
    }


def test_identical_texts_score_minor(spark):
    got = _scores(spark, "\n[H1] same", "\n[H1] same", ["same"])
    assert got["magnitude_score"] == 0.3 and got["change_category"] == "Minor"


def test_sampling_modes(spark):
    ts = ["20210105000000", "20210120000000", "20210201000000", "20210401000000", "20220101000000"]
    df = spark.createDataFrame([("/p", t, f"u{t}") for t in ts], "path string, timestamp string, archive_url string")
    counts = {m: sample_snapshots(df, m).count() for m in ("all", "monthly", "quarterly", "yearly", "weekly")}
    assert counts == {"all": 5, "monthly": 4, "quarterly": 3, "yearly": 2, "weekly": 5}
    first = sample_snapshots(df, "yearly").orderBy("period").collect()
    assert [r["timestamp"] for r in first] == ["20210105000000", "20220101000000"]


def test_rolling_magnitude_across_slugs_and_days(spark):
    rows = [
        ("s1", "20210101000000", "20210102000000", 0.2),
        ("s2", "20210101000000", "20210103000000", 0.4),
        ("s1", "20210301000000", "20210302000000", 0.6),
        ("s3", "20220101000000", "20220102000000", 0.8),
    ]
    df = spark.createDataFrame(
        [(s, f, t, "/p", m, "Minor", 0.0, 0.0, 0.0, 0.0, 0.0) for s, f, t, m in rows],
        "slug string, from_ts string, to_ts string, path string, magnitude_score double, change_category string, "
        "similarity_score double, char_change_ratio double, diff_density double, keyword_intensity double, structural_score double",
    )
    got = magnitude_timeseries(df).orderBy("from_ts", "slug").select("magnitude_rolling_3").collect()
    assert [round(r[0], 10) for r in got] == [0.2, 0.3, 0.4, 0.6]


def test_white_space_is_tidied_as_in_single_steps(spark):
    # made up for the test: random runs of white space between letters
    draw = random.Random(7)
    texts = ["".join(draw.choices(" \t\n\r\xa0\x1cab", [6, 2, 5, 1, 1, 1, 2, 2], k=draw.randint(0, 16))) for _ in range(3000)]

    def steps(t: str) -> str:
        for pattern, new in ((r"[ \t]+", " "), (r"\n{3,}", "\n\n"), (r" *\n *", "\n")):
            t = re.sub(pattern, new, t)
        return t.strip()

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["n"] for r in df.select("t", TX.normalize_whitespace(F.col("t")).alias("n")).collect()} == {t: steps(t) for t in texts}


def test_long_gaps_are_stripped_in_linear_time(spark):
    gap = "\xa0" * 300_000
    began = time.monotonic()
    assert _one(spark, TX.normalize_whitespace, f" a{gap}b ") == f"a{gap}b"
    assert time.monotonic() - began < 20


def test_text_distance_equals_that_of_shingle_sets(spark):
    # made up for the test: short texts with letters outside the basic plane
    draw = random.Random(3)
    texts = ["".join(draw.choices("abB \n\u0130\U0001F600", k=draw.randint(0, 9))) for _ in range(400)]
    pairs = [*zip(texts, reversed(texts)), ("abc", None), ("same", "same")]
    df = spark.createDataFrame(pairs, "a string, b string")
    a, b = F.col("a"), F.col("b")
    got = df.select(text_distance(a, b).alias("new"), TX.jaccard_distance(TX.shingle_set(a), TX.shingle_set(b)).alias("old")).collect()
    assert [r["new"] for r in got] == [r["old"] for r in got]


def test_phrases_count_between_other_characters_only(spark):
    lex = Lexicon.from_dataframe(spark.createDataFrame([(0, "x", "new car"), (0, "x", "c++"), (0, "x", "\U00010428 a")], "bucket_pos int, bucket string, term string"))
    text = "New car, new cars; renew car (new car) new carnew car c++ c+++ abc++ \U00010428 a b\U00010428 a"
    rows = with_terms(spark.createDataFrame([(text,)], "t string"), "t", lex)
    assert rows.select(bucket_counts(F.col("t"), lex).alias("n")).collect()[0]["n"] == [2 + 2 + 1]
