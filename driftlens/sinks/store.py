"""The snapshot store: one text per page capture, kept by capture year and updated run by run.

A merge writes new files only for the capture years that the run touches.  Which files make up the
store stands in its manifest, a small table that grows by one row per written year, added when the
files are complete.  So a failed merge leaves the old state readable, readers that began before a
merge finish on the files they know, and no file is ever changed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["slug", "timestamp"]
VALUES = ["path", "archive_url", "text", "taglines", "collected_at"]
SCHEMA = (
    "slug string, timestamp string, path string, archive_url string, text string, taglines map<string,string>, "
    "collected_at timestamp, year string"
)
MANIFEST = "year string, part string, version long"


def _manifest(spark: SparkSession, store: str) -> dict[str | None, tuple[int, str]]:
    """The latest version of every stored year and the part that holds it: one small row per year."""
    try:
        written = spark.read.schema(MANIFEST).parquet(f"{store}/manifest")
    except AnalysisException:
        return {}
    latest = written.groupBy("year").agg(F.max(F.struct("version", "part")).alias("last"))
    return {r["year"]: tuple(r["last"]) for r in latest.collect()}


def _years(spark: SparkSession, store: str, manifest: dict[str | None, tuple[int, str]]) -> DataFrame:
    if not manifest:
        return spark.createDataFrame([], SCHEMA)
    folders = [
        f"{store}/data/part={part}/year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}" for year, (_, part) in manifest.items()
    ]
    rows = spark.read.schema(f"{SCHEMA}, part string").option("basePath", f"{store}/data").parquet(*folders)
    return rows.select(*KEY, *VALUES, "year")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The rows of the store with their capture ``year``; filters on it skip the other years' files."""
    return _years(spark, store, _manifest(spark, store))


def merge_run(run: DataFrame, store: str) -> DataFrame:
    """Merge the rows of one collection run into the store by (slug, timestamp) and return the store.

    For every key the row with the latest ``collected_at`` wins; ties are broken on the remaining
    values, so the result does not depend on the order of the runs, and merging a run twice changes
    nothing.  The capture year is the first four characters of the timestamp, null if there are none.
    One merge runs at a time.
    """
    spark = run.sparkSession
    incoming = run.select(*KEY, *VALUES, F.nullif(F.substring("timestamp", 1, 4), F.lit("")).alias("year"))
    # The capture years of one run: a handful of four-character values.
    touched = [r["year"] for r in incoming.select("year").distinct().collect()]
    if touched:
        manifest = _manifest(spark, store)
        stored = _years(spark, store, {y: manifest[y] for y in touched if y in manifest})
        order = F.struct("collected_at", *[F.coalesce(c, F.lit("")) for c in ("text", "archive_url", "path", F.to_json("taglines"))])
        best = stored.unionByName(incoming).groupBy(*KEY, "year").agg(F.max_by(F.struct(*VALUES), order).alias("_row"))
        part, version = uuid.uuid4().hex, 1 + max((v for v, _ in manifest.values()), default=0)
        best.select(*KEY, "_row.*", "year").write.partitionBy("year").parquet(f"{store}/data/part={part}")
        # A single file, so that all years of the run change at once.
        spark.createDataFrame([(y, part, version) for y in touched], MANIFEST).coalesce(1).write.mode("append").parquet(f"{store}/manifest")
    return read_store(spark, store)
