"""Jobs over version pairs of stored snapshot texts: distances, deltas, scores and rankings.

Each function takes a session and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.keywords import Lexicon
from driftlens.functions.taglines import tagline_changes as tagline_diff
from driftlens.functions.text import round4
from driftlens.operators import history as H
from driftlens.operators.partitioning import clustered
from driftlens.session import ship_package
from driftlens.sources import tables as T

TOP_K = 5


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return T.snapshot_texts(spark, folder)


def _lexicon(spark: SparkSession, folder: str) -> Lexicon:
    return Lexicon.from_dataframe(T.lexicon(spark, folder))


def consecutive_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored version paired with its predecessor in the same slug."""
    return H.pair_keys(H.consecutive_pairs(H.versions_for_pairs(_snapshots(spark, folder), ["path", "archive_url"])))


def _distances(spark: SparkSession, folder: str) -> DataFrame:
    """Pair distances, stored once so filters and sorts never recompute the shingle sets."""
    pairs = H.shingle_distances(H.version_pairs(_snapshots(spark, folder)))
    return pairs.select(
        "slug",
        F.col("a.timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        "distance",
    ).checkpoint()


def shingle_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded Jaccard distance of consecutive versions' 3-gram sets, named ``cosine_distance``."""
    return _distances(spark, folder).withColumnRenamed("distance", "cosine_distance")


def comparison_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pairs compared and of significant ones among them (one row, zeros when empty)."""
    d = _distances(spark, folder)
    return d.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(round4(F.col("distance")) >= H.SIGNIFICANT_DISTANCE).alias("significant"),
    )


def significant_pairs_per_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Significant changes per slug, largest first; slugs without any are absent."""
    d = _distances(spark, folder).where(round4(F.col("distance")) >= H.SIGNIFICANT_DISTANCE)
    return d.groupBy("slug").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "slug")


def top_changes_by_distance(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k significant changes with the greatest rounded distance (ties: slug, then from_ts)."""
    d = _distances(spark, folder).withColumn("cosine_distance", round4(F.col("distance")))
    return (
        d.where(F.col("cosine_distance") >= H.SIGNIFICANT_DISTANCE)
        .orderBy(F.desc("cosine_distance"), "slug", "from_ts")
        .limit(k)
        .select("slug", "from_ts", "to_ts", "cosine_distance")
    )


def tagline_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Added, removed and changed taglines between consecutive versions."""
    pairs = H.consecutive_pairs(H.versions_for_pairs(_snapshots(spark, folder), ["taglines"]))
    tl = tagline_diff(F.col("a.taglines"), F.col("taglines"))
    return pairs.select(
        "slug",
        F.col("a.timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        tl["tagline_changes"].alias("tagline_changes"),
        tl["tagline_details"].alias("tagline_details"),
    )


def _keyword_pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, Lexicon]:
    lex = _lexicon(spark, folder)
    pairs = H.consecutive_pairs(H.versions_for_pairs(_snapshots(spark, folder), ["kw"], lex)).withColumn(
        "deltas", F.zip_with(F.col("kw"), F.col("a.kw"), lambda x, y: x - y)
    )
    return pairs, lex


def keyword_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair and bucket: later keyword count minus earlier, on cleaned text."""
    pairs, lex = _keyword_pairs(spark, folder)
    buckets = F.array(*[F.struct(F.lit(p).alias("bucket_pos"), F.lit(n).alias("bucket")) for p, n in lex.buckets])
    return pairs.select(
        "slug",
        F.col("a.timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.inline(F.arrays_zip(buckets.alias("b"), F.col("deltas").alias("delta"))),
    ).select("slug", "from_ts", "to_ts", "b.bucket_pos", "b.bucket", F.col("delta").cast("long"))


def top_keyword_deltas(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Per pair, the k buckets with the largest absolute delta as ``bucket:+n`` joined by ``, ``.

    Zeros qualify; ties keep bucket order.
    """
    pairs, lex = _keyword_pairs(spark, folder)
    text = H.top_delta_text(F.col("deltas"), lex, k)
    return pairs.select(
        "slug",
        F.col("a.timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        text.alias("top_deltas"),
    )


def _report_with_lexicon(spark: SparkSession, folder: str) -> tuple[DataFrame, Lexicon]:
    """The pair report, stored once: every report derived from it filters and sorts stored rows
    instead of recomputing diffs and shingle sets."""
    lex = _lexicon(spark, folder)
    return H.pair_report(_snapshots(spark, folder), lex).checkpoint(), lex


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return _report_with_lexicon(spark, folder)[0]


def pair_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full pair report with one ``delta_<bucket>`` column per lexicon bucket."""
    report, lex = _report_with_lexicon(spark, folder)
    return H.with_delta_columns(report, lex)


def significant_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Pair-report rows whose rounded distance is at least 0.05."""
    report, lex = _report_with_lexicon(spark, folder)
    return H.with_delta_columns(H.significant(report), lex)


_PAIR_ID = ["slug", "from_ts", "to_ts"]


def change_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The five change scores of every pair."""
    return _report(spark, folder).select(
        *_PAIR_ID, "similarity_score", "char_change_ratio", "diff_density", "keyword_intensity", "structural_score"
    )


def magnitude_score(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted magnitude of every pair, rounded to four decimals."""
    return _report(spark, folder).select(*_PAIR_ID, "magnitude_score")


def change_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category of every pair by unrounded magnitude."""
    return _report(spark, folder).select(*_PAIR_ID, "magnitude_score", "change_category")


def line_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Unified diff lines of every pair, with added and removed line counts."""
    from driftlens.operators.diff import line_diff as diff_lines

    ship_package(spark)
    pairs = H.version_pairs(_snapshots(spark, folder))
    d = diff_lines(
        F.col("a.clean"),
        F.col("clean"),
        F.concat(F.col("slug"), F.lit("@"), F.col("a.timestamp")),
        F.concat(F.col("slug"), F.lit("@"), F.col("timestamp")),
    )
    out = pairs.select(
        "slug", F.col("a.timestamp").alias("from_ts"), F.col("timestamp").alias("to_ts"), d.alias("diff")
    )
    return out.select(
        *_PAIR_ID,
        "diff",
        F.size(F.filter("diff", lambda l: l.startswith("+") & ~l.startswith("+++"))).alias("added"),
        F.size(F.filter("diff", lambda l: l.startswith("-") & ~l.startswith("---"))).alias("removed"),
    )


def diff_snippet(spark: SparkSession, folder: str) -> DataFrame:
    """Readable diff snippet of every pair."""
    return _report(spark, folder).select(*_PAIR_ID, "diff_snippet")


def magnitude_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Significant changes dated by the earlier version, with scores and a rolling magnitude mean."""
    from driftlens.operators.reports import magnitude_timeseries as series

    return series(H.significant(_report(spark, folder)))


def magnitude_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Mean magnitude of each significant change and the two before it by date, across all slugs."""
    return magnitude_timeseries(spark, folder).select(
        "date", "slug", "from_ts", "to_ts", "magnitude_score", "magnitude_rolling_3"
    )


def magnitude_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of the earlier version and slug: magnitude mean, max, count; distance and length-change means."""
    from driftlens.operators.reports import magnitude_monthly as monthly

    return monthly(H.significant(_report(spark, folder)))


def magnitude_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum magnitude over all significant changes."""
    from driftlens.operators.reports import magnitude_overall as overall

    return overall(H.significant(_report(spark, folder)))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of significant changes per category, largest first."""
    from driftlens.operators.reports import category_share as share

    return share(H.significant(_report(spark, folder)))


def top_changes_by_magnitude(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k significant changes with the highest magnitude (ties: slug, then from_ts)."""
    sig = H.significant(_report(spark, folder))
    return (
        sig.orderBy(F.desc("magnitude_score"), "slug", "from_ts")
        .limit(k)
        .select(*_PAIR_ID, "magnitude_score", "change_category", "cosine_distance")
    )


def tagline_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per slug and tagline key, each distinct non-empty value with the first and last capture time
    it was seen and the number of versions showing it: when a slogan appeared and was replaced.

    One version per (slug, timestamp) as in the pair jobs; a grouped aggregation, so a page with
    many versions is combined map-side.
    """
    v = H.snapshot_versions(_snapshots(spark, folder)).select("slug", "timestamp", F.explode("taglines").alias("key", "value"))
    return (
        v.where(F.length("value") > 0)
        .groupBy("slug", "key", "value")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count(F.lit(1)).alias("versions"),
        )
    )


def yearly_page_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per slug and UTC year of the later version: pairs compared, significant changes among them,
    mean (four decimals) and greatest magnitude, greatest rounded distance and the summed absolute
    length change; how restless each page was year by year.

    Aggregated from the stored pair report, so no text is diffed again.
    """
    r = _report(spark, folder).select("slug", "to_ts", "magnitude_score", "cosine_distance", "char_change")
    # In a fixed order, on which the last digit of a mean depends; only these few numbers are sorted.
    r = clustered(r, "slug", "to_ts").sortWithinPartitions("slug", "to_ts").withColumn("year", F.substring("to_ts", 1, 4).cast("int"))
    return r.groupBy("slug", "year").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("cosine_distance") >= H.SIGNIFICANT_DISTANCE).alias("significant"),
        round4(F.avg("magnitude_score")).alias("mean_magnitude"),
        F.max("magnitude_score").alias("max_magnitude"),
        F.max("cosine_distance").alias("max_distance"),
        F.sum(F.abs(F.col("char_change"))).alias("abs_char_change"),
    )


def block_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per version pair and labelled block kind (title, headings, paragraphs, lists, links, ...):
    blocks before and after, blocks added and removed, and whether that part of the page changed.
    """
    return H.block_changes(_snapshots(spark, folder))


def bucket_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Per lexicon bucket and UTC year of the later version: version pairs where the bucket's
    count moved, keyword mentions added and removed (summed positive and negative deltas) and the
    net change; which topics pages took up or dropped, year by year.

    Aggregated from the stored pair report: the deltas explode into one small row per pair and
    bucket and combine map-side.
    """
    report, lex = _report_with_lexicon(spark, folder)
    positions = F.array(*[F.lit(p) for p, _ in lex.buckets]) if lex.buckets else F.array().cast("array<int>")
    names = F.array(*[F.lit(n) for _, n in lex.buckets]) if lex.buckets else F.array().cast("array<string>")
    d = report.select(F.substring("to_ts", 1, 4).cast("int").alias("year"), F.posexplode("deltas").alias("idx", "delta"))
    per = d.groupBy("idx", "year").agg(
        F.count_if(F.col("delta") != 0).alias("pairs_moved"),
        F.sum(F.greatest(F.col("delta"), F.lit(0))).cast("long").alias("added"),
        F.sum(F.greatest(-F.col("delta"), F.lit(0))).cast("long").alias("removed"),
        F.sum("delta").cast("long").alias("net"),
    )
    return per.select(
        F.element_at(positions, F.col("idx") + 1).alias("bucket_pos"),
        F.element_at(names, F.col("idx") + 1).alias("bucket"),
        "year", "pairs_moved", "added", "removed", "net",
    )


def topic_first_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per page slug and lexicon bucket the page ever mentions: the first and last version (14-digit
    capture time) whose cleaned text mentions the bucket, how many versions do, the mentions summed
    over them and the most in one version; when a site took up a topic and whether it kept it.

    Counts use the same cleaned text and word-bounded matching as the keyword deltas.  Each version
    is counted once (the same dedupe as the version pairs).  Times are aggregated as integers, so the
    grouped step is a hash aggregate that combines map-side; a slug holding most versions does not
    gather its rows in one task.
    """
    lex = _lexicon(spark, folder)
    if lex.size == 0:
        return spark.createDataFrame(
            [],
            "slug string, bucket_pos int, bucket string, versions long, first_seen string, "
            "last_seen string, mentions long, peak long",
        )
    v = H.versions_for_pairs(_snapshots(spark, folder), ["kw"], lex)
    per = v.select("slug", F.col("timestamp").cast("long").alias("ts"), F.posexplode("kw").alias("idx", "n"))
    agg = per.where(F.col("n") > 0).groupBy("slug", "idx").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.sum("n").cast("long").alias("mentions"),
        F.max("n").cast("long").alias("peak"),
    )
    positions = F.array(*[F.lit(p) for p, _ in lex.buckets])
    names = F.array(*[F.lit(n) for _, n in lex.buckets])
    return agg.select(
        "slug",
        F.element_at(positions, F.col("idx") + 1).alias("bucket_pos"),
        F.element_at(names, F.col("idx") + 1).alias("bucket"),
        "versions",
        F.lpad(F.col("first").cast("string"), 14, "0").alias("first_seen"),
        F.lpad(F.col("last").cast("string"), 14, "0").alias("last_seen"),
        "mentions",
        "peak",
    )


def threshold_calibration(spark: SparkSession, folder: str, thresholds: tuple[float, ...] = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5)) -> DataFrame:
    """Per page slug and candidate threshold: pairs compared, and how many would count as significant.

    Distances are found once and all thresholds counted in one aggregate.
    """
    distance = round4(F.col("distance"))
    counted = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.count_if(distance >= t).alias("significant")) for t in sorted(set(thresholds))
    ])
    found = _distances(spark, folder).groupBy("slug").agg(F.count("*").alias("pairs"), counted.alias("counted"))
    return found.select("slug", "pairs", F.inline("counted")).select("slug", "threshold", "pairs", "significant")
