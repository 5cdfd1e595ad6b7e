"""Extraction jobs over downloaded pages: elements, labelled blocks, page text and taglines.

Input pages are the latest usable body (status 200, non-empty) of every archived URL in the fetch
log.  Each job parses pages once and returns one row per block (or per page for text and
taglines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.functions.text import url_host
from driftlens.operators import pages as P
from driftlens.operators.fetch import fetch_summary
from driftlens.operators.partitioning import shuffle_partitions
from driftlens.sources import tables as T


def fetched_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``(archive_url, html)``: the latest usable body of each archived URL."""
    f = T.fetches(spark, folder).select("archive_url", "status", "html", "fetched_at")
    return fetch_summary(f).where(F.col("ok_html").isNotNull()).select("archive_url", F.col("ok_html").alias("html"))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_pages(spread_pages(fetched_pages(spark, folder)))


def spread_pages(pages: DataFrame) -> DataFrame:
    """Pages in the session's shuffle-partition count, so parsing runs in that many tasks."""
    return pages.repartition(shuffle_partitions(pages))


def _blocks(spark: SparkSession, folder: str, blocks: Column) -> DataFrame:
    parsed = _parsed(spark, folder)
    return parsed.select("archive_url", F.posexplode(blocks).alias("pos", "block")).select(
        "archive_url", F.col("pos").cast("int"), "block"
    )


def page_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Every selectable element of every page outside pruned boilerplate, with its tag, classes and text."""
    return P.element_rows(_parsed(spark, folder))


def page_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Title, description, social description and title, and keywords blocks."""
    return _blocks(spark, folder, P.metadata_blocks())


def page_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Navigation and header blocks longer than 10 characters, footers longer than 20."""
    return _blocks(
        spark,
        folder,
        F.concat(P.region_blocks("nav", "NAV", 10), P.region_blocks("header", "HEADER", 10), P.region_blocks("footer", "FOOTER", 20)),
    )


def page_headings(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty heading blocks of levels 1 to 6, indexed per level."""
    return _blocks(spark, folder, P.heading_blocks())


def page_main_content(spark: SparkSession, folder: str) -> DataFrame:
    """For each main-content selector, the first match longer than 50 characters."""
    return _blocks(spark, folder, P.main_content_blocks())


def page_prose(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs longer than 20, non-empty quotes and div sole strings longer than 30."""
    return _blocks(spark, folder, F.concat(P.prose_blocks(), P.quote_blocks(), P.div_blocks()))


def page_lists(spark: SparkSession, folder: str) -> DataFrame:
    """List start, item and end blocks."""
    return _blocks(spark, folder, P.list_blocks())


def page_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Table start, header or row, and end blocks."""
    return _blocks(spark, folder, P.table_blocks())


def page_image_alts(spark: SparkSession, folder: str) -> DataFrame:
    """Image alt texts longer than 5 characters."""
    return _blocks(spark, folder, P.image_alt_blocks())


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links with 6 to 199 characters of text, with target or as text only."""
    return _blocks(spark, folder, P.link_blocks())


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The assembled, white-space-normalised labelled text of every page."""
    parsed = _parsed(spark, folder)
    return parsed.select("archive_url", P.page_text(F.col("archive_url")).alias("text"))


def page_taglines(spark: SparkSession, folder: str) -> DataFrame:
    """Taglines of every page from its unpruned markup."""
    parsed = _parsed(spark, folder)
    return parsed.select("archive_url", P.taglines().alias("taglines"))


def outbound_link_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked page url and linked host: captures whose downloaded page links there, and the
    first and last capture time it was seen; ``internal`` marks links to the page's own host.

    Links are the anchors left after boilerplate pruning whose target is an absolute URL (host
    lower-cased, without ``www.``); a page linking to a host several times counts once.  Bodies
    are parsed once; the link table is reduced to distinct (capture, host) before it meets the
    capture listing, and the final grouping combines map-side.
    """
    parsed = _parsed(spark, folder)
    anchors = F.filter(F.col("page.elements"), lambda e: (e["tag"] == "a") & ~e["pruned"])
    links = (
        parsed.select("archive_url", F.explode(anchors).alias("e"))
        .select("archive_url", url_host(F.col("e.href")).alias("host"))
        .where(F.col("host").isNotNull())
        .distinct()
    )
    # Only captures of tracked pages are grouped; the tracked table is a dimension.
    tracked = T.tracked_pages(spark, folder).select("url")
    captures = (
        T.captures(spark, folder)
        .select("url", "timestamp", "archive_url")
        .join(tracked, "url")
        .groupBy("archive_url")
        .agg(F.min("url").alias("url"), F.min("timestamp").alias("timestamp"))
    )
    seen = links.join(captures, "archive_url")
    return seen.groupBy("url", "host").agg(
        F.count(F.lit(1)).alias("captures"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).withColumn("internal", F.col("host") == url_host(F.col("url")))
