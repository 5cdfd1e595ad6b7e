"""Round trips through stored files: index CSV, snapshot store, text files and the stream ingest."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftlens.sinks.index import read_index_csv, write_index_csv
from driftlens.sinks.store import merge_run, read_store
from driftlens.sources.files import snapshot_file_scan
from driftlens.streaming import captures as S


def test_index_csv_round_trip_with_awkward_values(spark, tmp_path):
    # made up for the test: commas, quotes, newlines, edge spaces and non-ASCII text
    rows = [
        ("/a, b/", "a-b", "20210101000000", ' "quoted" url ', "h", "t", "x", 3, {"h1": "line\nbreak, \"q\""}),
        (" /é/ ", "home", "20211031003000", "u", "h", "t", "y", 0, {}),
    ]
    df = spark.createDataFrame(
        rows,
        "path string, slug string, timestamp string, archive_url string, html_path string, text_path string, "
        "text_hash string, chars long, taglines map<string,string>",
    ).withColumn("dt_utc", F.to_timestamp(F.concat("timestamp", F.lit("Z")), "yyyyMMddHHmmssX")).withColumn(
        "dt_local", F.convert_timezone(F.lit("UTC"), F.lit("Europe/Zurich"), F.to_timestamp_ntz("timestamp", F.lit("yyyyMMddHHmmss")))
    )
    path = str(tmp_path / "index")
    write_index_csv(df, path)
    back = read_index_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.select(*back.columns).collect())


def test_index_reload_missing_or_empty(spark, tmp_path):
    assert read_index_csv(spark, str(tmp_path / "nothing")).count() == 0
    header_only = tmp_path / "empty"
    header_only.mkdir()
    (header_only / "part-0.csv").write_text("path,slug,timestamp\n", encoding="utf-8")
    assert read_index_csv(spark, str(header_only)).count() == 0


STORE = "slug string, timestamp string, path string, archive_url string, text string, taglines map<string,string>, collected_at string"


def _run(spark, day, *rows):
    """A collection run: (slug, timestamp, text) of every row, stored on one day."""
    full = [(slug, ts, f"/{slug}", f"u{ts}", text, {"h1": text}, f"2025-06-{day:02d} 00:00:00") for slug, ts, text in rows]
    return spark.createDataFrame(full, STORE).withColumn("collected_at", F.to_timestamp("collected_at"))


def _texts(store):
    return {(r.slug, r.timestamp): (r.text, r.year) for r in store.collect()}


def test_store_merge_is_order_independent_and_idempotent(spark, tmp_path):
    old = _run(spark, 1, ("a", "20210101000000", "old"), ("b", "20220101000000", "b"))
    new = _run(spark, 2, ("a", "20210101000000", "new"), ("a", "20210101000000", "new"))
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    for store, runs in ((one, (old, new, new, old)), (two, (new, old))):
        for run in runs:
            merge_run(run, store)
    assert _texts(read_store(spark, one)) == {("a", "20210101000000"): ("new", "2021"), ("b", "20220101000000"): ("b", "2022")}
    assert sorted(read_store(spark, one).collect()) == sorted(read_store(spark, two).collect())
    assert read_store(spark, str(tmp_path / "nothing")).collect() == []


def test_store_merge_writes_only_touched_years(spark, tmp_path):
    store = str(tmp_path)
    merge_run(_run(spark, 1, ("a", "20210101000000", "a21"), ("a", "20220101000000", "a22"), ("b", "", "no year"), ("c", "0012", "short")), store)
    before = set(os.listdir(tmp_path / "data"))
    merge_run(_run(spark, 2, ("a", "20220101000000", "a22 new"), ("b", "", "no year again")), store)
    merge_run(_run(spark, 3), store)
    (written,) = set(os.listdir(tmp_path / "data")) - before
    assert {d for d in os.listdir(tmp_path / "data" / written) if d.startswith("year=")} == {"year=2022", "year=__HIVE_DEFAULT_PARTITION__"}
    assert _texts(read_store(spark, store)) == {
        ("a", "20210101000000"): ("a21", "2021"), ("a", "20220101000000"): ("a22 new", "2022"),
        ("b", ""): ("no year again", None), ("c", "0012"): ("short", "0012"),
    }


def test_failed_store_merge_leaves_the_old_state(spark, tmp_path):
    store = str(tmp_path)
    good = _run(spark, 1, ("a", "20210101000000", "good"))
    reader = merge_run(good, store)
    bad = _run(spark, 2, ("a", "20210101000000", "bad")).withColumn("text", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        merge_run(bad, store)
    assert _texts(read_store(spark, store)) == {("a", "20210101000000"): ("good", "2021")}
    merge_run(_run(spark, 3, ("a", "20210101000000", "later")), store)
    assert _texts(reader) == {("a", "20210101000000"): ("good", "2021")}


def test_text_file_scan(spark, tmp_path):
    (tmp_path / "home").mkdir()
    (tmp_path / "home" / "20210101000000.txt").write_text("a\r\nb\t \n", encoding="utf-8")
    (tmp_path / "home" / "20210201000000.txt").write_text("", encoding="utf-8")
    (tmp_path / "home" / "notes.txt").write_text("skip", encoding="utf-8")
    (tmp_path / "home" / "20210301000000.html").write_text("skip", encoding="utf-8")
    got = sorted(tuple(r) for r in snapshot_file_scan(spark, str(tmp_path)).collect())
    assert got == [("home", "20210101000000", "a\r\nb\t \n"), ("home", "20210201000000", "")]


def _write(path, rows):
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(S.COLUMNS)},
                     schema=pa.schema([(c, pa.int64() if c == "length" else pa.string()) for c in S.COLUMNS]))
    pq.write_table(table, path)


def test_stream_ingest_survives_restart(spark, tmp_path):
    src, table, chk = tmp_path / "src", tmp_path / "table", tmp_path / "chk"
    src.mkdir()
    a = ("u", "20210101000000", "200", "x", "text/html", "d1", 10)
    b = ("u", "20200101000000", None, "y", None, None, None)
    c = ("U", "2021010100000x", "-", "z", "text/html", "d2", 5)
    _write(src / "f1.parquet", [a, a, b])
    S.ingest(spark, str(src), str(table), str(chk), files_per_batch=1)
    _write(src / "f2.parquet", [b, c])
    _write(src / "f3.parquet", [a])
    S.ingest(spark, str(src), str(table), str(chk), files_per_batch=1)
    S.ingest(spark, str(src), str(table), str(chk), files_per_batch=1)
    got = [tuple(r) for r in S.read_table(spark, str(table)).collect()]
    assert len(got) == 3 and set(got) == {a, b, c}
