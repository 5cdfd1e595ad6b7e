"""Page version history: sampling captures, choosing versions, pairing and scoring them.

Flow: stored snapshot texts -> one version per (slug, timestamp) -> per-version features (cleaned
text, line count, keyword counts) -> each version paired with its predecessor in the slug -> pair
scores.  Features are computed once per version before the pairing shuffle; shingle sets are built
after it, because they outweigh the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftlens.functions.keywords import Lexicon, bucket_counts, with_terms
from driftlens.functions.scoring import MagnitudeWeights, score_columns
from driftlens.functions.taglines import tagline_changes
from driftlens.functions.text import (
    char_length,
    labelled_blocks,
    path_slug,
    round4,
    split_lines,
    strip_source_lines,
)
from driftlens.functions.times import (
    DEFAULT_ZONE,
    capture_instant,
    capture_local,
    is_ts14,
    period_key,
)
from driftlens.operators.partitioning import clustered, spread
from driftlens.operators.diff import changed_line_count, diff_snippet, line_diff, signed_line_count, text_distance
from driftlens.operators.sequence import with_ordinal
from driftlens.session import run_dir, ship_package
from driftlens.sinks.tables import materialize

SIGNIFICANT_DISTANCE = 0.05

# Versions of one slug are windowed per day of their timestamp, so a hot page spreads over tasks.
DAY_BUCKET = 8

# Versions of one slug that are compared in one group; each group also gets the version before it.
RUN = 16


def sample_snapshots(candidates: DataFrame, mode: str = "monthly") -> DataFrame:
    """First capture per path and UTC period (``yearly``, ``quarterly``, ``monthly``); any other
    mode keeps every candidate with the full timestamp as its period.

    The earliest capture wins, ties to the smallest archive URL.  It is a grouped minimum, so
    Spark combines map-side before the shuffle and a hot path costs no single task.
    """
    if mode not in ("yearly", "quarterly", "monthly"):
        return candidates.select("path", F.col("timestamp").alias("period"), "timestamp", "archive_url")
    first = (
        candidates.withColumn("period", period_key(F.col("timestamp"), mode))
        .groupBy("path", "period")
        .agg(F.min(F.struct("timestamp", "archive_url")).alias("first"))
    )
    return first.select("path", "period", "first.timestamp", "first.archive_url")


def index_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows usable as index rows: text present and a 14-digit timestamp; adds ``slug``."""
    return snapshots.where(F.col("text").isNotNull() & is_ts14(F.col("timestamp"))).withColumn(
        "slug", path_slug(F.col("path"))
    )


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """One version per (slug, timestamp): the row stored last, then the greatest text, then the last read.

    Paths sharing a slug share one history.
    """
    rows = index_rows(snapshots)
    cols = [c for c in rows.columns if c not in ("slug", "timestamp")]
    rows = rows.withColumn("_read", F.monotonically_increasing_id())
    # Ranked, not grouped, so that each text moves once and unused columns not at all.  Spark drops
    # repeated copies before the shuffle, however many.
    stored_last = Window.partitionBy("slug", "timestamp").orderBy(F.desc("collected_at"), F.desc("text"), F.desc("_read"))
    best = rows.withColumn("_rank", F.row_number().over(stored_last)).where("_rank = 1")
    return best.select("slug", "timestamp", *cols)


def versions_for_pairs(snapshots: DataFrame, keep: list[str], lexicon: Lexicon | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The chosen versions with slug, timestamp and the columns ``keep``, stored once.

    ``keep`` names columns of ``snapshots`` and features: the cleaned text (``clean``), its length and
    line count (``chars``, ``lines``), the local capture time (``dt_local``) and, with a lexicon, its
    bucket counts (``kw``).  Pairing, terms and counts then all start from the stored rows, so versions
    are chosen once, whatever is derived from them.
    """
    # The chosen versions lie so already, so their texts are not moved again.
    v = clustered(snapshot_versions(snapshots), "slug", "timestamp")
    features = {
        "clean": strip_source_lines(F.col("text")), "chars": char_length(F.col("clean")),
        "lines": F.size(split_lines(F.col("clean"))), "dt_local": capture_local(F.col("timestamp"), zone),
    }
    for name, value in features.items():
        v = v.withColumn(name, value)
    wanted = [c for c in keep if c != "kw"] + (["clean"] if lexicon is not None and "clean" not in keep else [])
    v = materialize(v.select("slug", "timestamp", *wanted), run_dir(v.sparkSession, "versions"))
    if lexicon is not None:
        key = ["slug", "timestamp"]
        counted = with_terms(spread(v.select(*key, "clean")), "clean", lexicon, key).select(*key, bucket_counts(F.col("clean"), lexicon).alias("kw"))
        # Stored beside the texts, so that no later join or shuffle makes Spark count again.
        v = v.join(materialize(counted, run_dir(v.sparkSession, "keyword_counts")), key)
    return v.select("slug", "timestamp", *keep)


def consecutive_pairs(versions: DataFrame) -> DataFrame:
    """Each version with its predecessor in the same slug (ordered by timestamp) as struct ``a``.

    The first version of a slug has no pair, so n versions give n - 1 rows.  The order is found over
    slugs and timestamps alone, per capture day, so that a hot page spreads over tasks.  A slug's
    versions are then cut into runs, and each looks back within its run.  Only the last version of a
    run moves twice, as it also goes to the next one.  ``versions`` comes from ``versions_for_pairs``.
    """
    keys = with_ordinal(versions.select("slug", "timestamp"), ["slug"], "timestamp", F.substring("timestamp", 1, DAY_BUCKET))
    runs = F.sequence(F.floor(F.col("_ordinal") / RUN), F.floor((F.col("_ordinal") + 1) / RUN))
    placed = versions.join(keys.select("slug", "timestamp", F.explode(runs).alias("_run")), ["slug", "timestamp"])
    in_run = Window.partitionBy("slug", "_run").orderBy("timestamp")
    values = [c for c in versions.columns if c != "slug"]
    # Column by column, so that those nobody reads are not moved.
    earlier = {f"_a_{c}": F.lag(c).over(in_run) for c in values}
    pairs = clustered(placed, "slug", "_run").withColumns(earlier).where("_a_timestamp is not null")
    return pairs.select("slug", *values, F.struct(*[F.col(f"_a_{c}").alias(c) for c in values]).alias("a"))


def pair_keys(pairs: DataFrame) -> DataFrame:
    """Identity columns of a pair: slug, the earlier path, both times and both archive URLs."""
    return pairs.select(
        "slug",
        F.col("a.path").alias("path"),
        F.col("a.timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.col("a.archive_url").alias("from_url"),
        F.col("archive_url").alias("to_url"),
    )


def version_pairs(snapshots: DataFrame) -> DataFrame:
    """Pairs of consecutive versions carrying both cleaned texts (no keyword counts)."""
    return consecutive_pairs(versions_for_pairs(snapshots, ["path", "archive_url", "clean"]))


def shingle_distances(pairs: DataFrame) -> DataFrame:
    """Adds the unrounded Jaccard distance of the two cleaned texts' 3-gram sets."""
    return pairs.withColumn("distance", text_distance(F.col("a.clean"), F.col("clean")))


def block_changes(snapshots: DataFrame) -> DataFrame:
    """Per version pair and block kind of the cleaned labelled texts: blocks before and after,
    blocks added and removed (as multisets of block texts) and whether anything changed.

    Blocks are parsed once per version.  Both sides of every pair become one row per block;
    the rows are clustered by pair once, and both aggregations (per block text, then per kind)
    reuse that partitioning, so one shuffle suffices and a page with many versions spreads over
    its pairs.  Kinds absent from both versions give no row.
    """
    versions = versions_for_pairs(snapshots, ["clean"])
    pairs = consecutive_pairs(versions.select("slug", "timestamp", labelled_blocks(F.col("clean")).alias("blocks")))

    def side(blocks: Column, before: int) -> Column:
        return F.transform(
            blocks,
            lambda b: F.struct(
                b["kind"].alias("kind"), b["text"].alias("text"),
                F.lit(before).alias("nb"), F.lit(1 - before).alias("na"),
            ),
        )

    pair = ["slug", "from_ts", "to_ts"]
    rows = pairs.select(
        "slug",
        F.col("a.timestamp").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.inline(F.concat(side(F.col("a.blocks"), 1), side(F.col("blocks"), 0))),
    )
    per_text = clustered(rows, *pair).groupBy(*pair, "kind", "text").agg(
        F.sum("nb").alias("nb"), F.sum("na").alias("na")
    )
    per_kind = per_text.groupBy(*pair, "kind").agg(
        F.sum("nb").alias("blocks_before"),
        F.sum("na").alias("blocks_after"),
        F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))).alias("removed"),
    )
    return per_kind.withColumn("changed", (F.col("added") + F.col("removed")) > 0)


def pair_report(
    snapshots: DataFrame,
    lexicon: Lexicon,
    zone: str = DEFAULT_ZONE,
    weights: MagnitudeWeights = MagnitudeWeights(),
) -> DataFrame:
    """One row per consecutive version pair: distance, lengths, keyword deltas, diff snippet,
    five scores, magnitude, category and tagline changes.

    Keyword deltas are an array in bucket order (``deltas``); ``with_delta_columns`` spreads them
    into one ``delta_<bucket>`` column per bucket.
    """
    ship_package(snapshots.sparkSession)
    keep = ["path", "archive_url", "clean", "chars", "lines", "kw", "taglines", "dt_local"]
    pairs = shingle_distances(consecutive_pairs(versions_for_pairs(snapshots, keep, lexicon, zone)))
    a = F.col("a")
    diff = line_diff(
        a["clean"],
        F.col("clean"),
        F.concat(F.col("slug"), F.lit("@"), a["timestamp"]),
        F.concat(F.col("slug"), F.lit("@"), F.col("timestamp")),
    )
    pairs = pairs.withColumn("diff", diff).withColumn(
        "deltas", F.zip_with(F.col("kw"), a["kw"], lambda x, y: x - y)
    )
    abs_sum = F.aggregate(F.col("deltas"), F.lit(0).cast("long"), lambda acc, d: acc + F.abs(d))
    scores = score_columns(
        F.col("distance"),
        a["chars"],
        F.col("chars"),
        a["lines"],
        F.col("lines"),
        signed_line_count(F.col("diff")),
        changed_line_count(F.col("diff")),
        abs_sum,
        weights,
    )
    tl = tagline_changes(a["taglines"], F.col("taglines"))
    return pairs.select(
        a["path"].alias("path"),
        "slug",
        a["timestamp"].alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        a["archive_url"].alias("from_url"),
        F.col("archive_url").alias("to_url"),
        a["dt_local"].alias("from_local"),
        F.col("dt_local").alias("to_local"),
        round4(F.col("distance")).alias("cosine_distance"),
        a["chars"].alias("from_chars"),
        F.col("chars").alias("to_chars"),
        (F.col("chars") - a["chars"]).alias("char_change"),
        "deltas",
        diff_snippet(F.col("diff")).alias("diff_snippet"),
        *[v.alias(k) for k, v in scores.items()],
        tl["tagline_changes"].alias("tagline_changes"),
        tl["tagline_details"].alias("tagline_details"),
        F.col("distance").alias("distance_unrounded"),
    )


def with_delta_columns(report: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``deltas`` array by one ``delta_<bucket>`` column per bucket, after ``char_change``."""
    cols = []
    for c in report.columns:
        if c == "deltas":
            cols += [
                F.col("deltas")[i].alias(f"delta_{name}") for i, (_, name) in enumerate(lexicon.buckets)
            ]
        elif c != "distance_unrounded":
            cols.append(F.col(c))
    return report.select(*cols)


def top_delta_text(deltas, lexicon: Lexicon, k: int = 5):
    """The k buckets with the largest absolute delta as ``bucket:+n`` joined by ``, ``.

    Zeros qualify; ties keep bucket order.
    """
    names = F.array(*[F.lit(n) for _, n in lexicon.buckets]) if lexicon.buckets else F.array().cast("array<string>")
    ranked = F.array_sort(
        F.transform(deltas, lambda d, i: F.struct((-F.abs(d)).alias("neg_abs"), i.alias("idx"), d.alias("d")))
    )
    return F.array_join(
        F.transform(
            F.slice(ranked, 1, k),
            lambda s: F.concat(F.element_at(names, s["idx"] + 1), F.lit(":"), F.format_string("%+d", s["d"])),
        ),
        ", ",
    )


def significant(report: DataFrame, threshold: float = SIGNIFICANT_DISTANCE) -> DataFrame:
    """Pairs whose rounded distance reaches the threshold."""
    return report.where(F.col("cosine_distance") >= threshold)


def capture_index_times(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Adds ``dt_utc`` (instant) and ``dt_local`` (wall time in ``zone``) from ``timestamp``."""
    return df.withColumn("dt_utc", capture_instant(F.col("timestamp"))).withColumn(
        "dt_local", capture_local(F.col("timestamp"), zone)
    )
