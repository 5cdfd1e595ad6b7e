"""driftlens: Spark jobs for studying how web pages change over time and how people discuss them.

The package works on data that has already landed: web-archive capture listings, downloaded page
bodies, stored snapshot texts, forum dumps and video metadata.  Every job is a chain of DataFrame
transformations, so Spark plans, partitions and shuffles the work.

Layout:

* ``functions``  Column -> Column building blocks (slugs, white space, times, shingles, scores).
* ``sources``    Readers of the input tables and of files earlier runs wrote.
* ``operators``  DataFrame -> DataFrame steps (sampling, version pairs, keyword counts, diffs,
                 page extraction, forum joins, video projection, reports).
* ``sinks``      Writers (CSV index, report tables, change log, forum and video exports, stores).
* ``streaming``  Structured Streaming ingest of capture listings.
* ``plans``      Whole jobs over a folder of tables, one function per published result.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
