"""The snapshot index as CSV.

CSV options keep values intact: quotes are escaped by doubling, leading and trailing spaces are
kept, multi-line values are read back whole, and the tagline map travels as JSON text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from driftlens.functions.times import DEFAULT_ZONE, capture_instant, capture_local

INDEX_COLUMNS = [
    "path", "slug", "timestamp", "archive_url", "html_path", "text_path", "text_hash", "chars",
    "taglines", "dt_utc", "dt_local",
]
TAGLINES = MapType(StringType(), StringType())

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Missing values are written as \N so that empty strings come back as empty strings.
    "nullValue": "\\N",
}
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}

# Every index column read as text; times and taglines are decoded after reading.
RAW_SCHEMA = StructType([StructField(c, StringType()) for c in INDEX_COLUMNS])


def artifact_paths(slug, timestamp) -> tuple:
    """``data/<slug>/<timestamp>.html`` and ``.txt``: where a file-based store keeps a capture."""
    base = F.concat(F.lit("data/"), slug, F.lit("/"), timestamp)
    return F.concat(base, F.lit(".html")), F.concat(base, F.lit(".txt"))


def write_index_csv(index: DataFrame, path: str) -> None:
    """Write the index as UTF-8 CSV with a header (taglines as JSON)."""
    out = index.select(*[F.to_json(F.col(c)).alias(c) if c == "taglines" else F.col(c) for c in INDEX_COLUMNS])
    out.write.options(**WRITE_OPTIONS).csv(path)


def read_index_csv(spark: SparkSession, path: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Read a saved index back with its times and taglines.

    When the file has no ``dt_utc`` column both times are derived from ``timestamp``.  A missing
    folder, a header-only file or an unreadable file gives an empty index (no error).
    """
    empty = spark.createDataFrame([], _typed_schema())
    try:
        header = spark.read.options(**READ_OPTIONS).csv(path).columns
    except AnalysisException:
        return empty
    except Exception:
        return empty
    if "timestamp" not in header or "path" not in header:
        return empty
    cols = [c for c in INDEX_COLUMNS if c in header]
    raw = spark.read.schema(StructType([StructField(c, StringType()) for c in header])).options(**READ_OPTIONS).csv(path)
    ts = F.col("timestamp")
    dt_utc = (
        F.to_timestamp(F.col("dt_utc"), WRITE_OPTIONS["timestampFormat"]) if "dt_utc" in cols else capture_instant(ts)
    )
    dt_local = (
        F.to_timestamp_ntz(F.col("dt_local"), F.lit(WRITE_OPTIONS["timestampNTZFormat"]))
        if "dt_utc" in cols and "dt_local" in cols
        else capture_local(ts, zone)
    )
    def text(c: str):
        return F.col(c) if c in cols else F.lit(None).cast("string")

    return raw.select(
        text("path").alias("path"),
        text("slug").alias("slug"),
        ts.alias("timestamp"),
        text("archive_url").alias("archive_url"),
        text("html_path").alias("html_path"),
        text("text_path").alias("text_path"),
        text("text_hash").alias("text_hash"),
        text("chars").cast(LongType()).alias("chars"),
        F.coalesce(F.from_json(text("taglines"), TAGLINES), F.create_map().cast(TAGLINES)).alias("taglines"),
        dt_utc.alias("dt_utc"),
        dt_local.alias("dt_local"),
    )


def _typed_schema() -> StructType:
    from pyspark.sql.types import TimestampNTZType, TimestampType

    types = {"chars": LongType(), "taglines": TAGLINES, "dt_utc": TimestampType(), "dt_local": TimestampNTZType()}
    return StructType([StructField(c, types.get(c, StringType())) for c in INDEX_COLUMNS])
