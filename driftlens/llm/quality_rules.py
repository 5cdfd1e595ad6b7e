"""Quality rules: text statistics and lines that a whole host repeats.

A line that stands in more than a few of a host's different texts, and in over 2 % of them, is
furniture of the site (menus, notices, footers).  Furniture is removed, and a document with too few words left is rejected.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
# A line is furniture above both limits: this share of the host's texts, and this many of them.
MAX_SHARE, MAX_TEXTS = 0.02, 5
# Tasks that may share the documents of one host.
SALTS = 64


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def line_keys(text: Column) -> Column:
    """Hash of each line after lower-casing, with digits alike and white space narrowed; 0 if blank."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(plain, "\n"), lambda x: F.when(F.trim(x) == "", F.lit(0)).otherwise(F.xxhash64(F.trim(x))))


def repeated_words(tokens: Column) -> Column:
    """Number of words inside runs of ``WINDOW`` words that the text has twice or more."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def starts(runs: Column) -> Column:
        again = F.filter(runs, lambda x, i: (
            (F.get(runs, i + 1)["run"] == x["run"]) | F.coalesce(F.when(i > 0, F.get(runs, i - 1)["run"] == x["run"]), F.lit(False))
        ))
        return F.array_sort(F.transform(again, lambda x: x["at"]))

    def count(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
            bind(placed, lambda x: bind(starts(x), covered))
        )

    runs = bind(tokens, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    ))
    return F.when(F.size(tokens) < WINDOW, F.lit(0)).otherwise(bind(runs, count))


def furniture(documents: DataFrame, max_share: float = MAX_SHARE, max_texts: int = MAX_TEXTS) -> DataFrame:
    """Per host, the keys of lines above the limits: (host string, furniture array<long>).

    A host's list does not grow with the host: with lines that stand in over ``max_share`` of its
    texts, it cannot exceed the mean number of lines per text divided by ``max_share``.  Copies of
    one text count once.
    """
    lines = documents.select(
        F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("content"),
        F.explode(F.array_distinct(F.array_append(F.array_remove(line_keys(F.col("text")), 0), F.lit(0)))).alias("line"),
    ).distinct()
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("texts"))
    # Every text carries the key 0 once, so its count is the number of the host's texts.
    hosts = counts.where("line = 0").select("host", F.col("texts").alias("all_texts"))
    common = counts.where((F.col("line") != 0) & (F.col("texts") > max_texts)).join(hosts, "host")
    return common.where(F.col("texts") > max_share * F.col("all_texts")).groupBy("host").agg(F.collect_list("line").alias("furniture"))


def apply_rules(documents: DataFrame, max_share: float = MAX_SHARE, max_texts: int = MAX_TEXTS) -> DataFrame:
    """``documents`` (doc_id, text, source) with measures, the cleaned text and a verdict.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words, base_failed (under 10 words, or over 20 % repeated words), n_left
    (words outside furniture), clean_text and kept (base passed and at least 10 words left).  A null
    text has no words and fails; a null source is a host of its own; repeated rows each get their
    row; other columns are passed through, but for those named like the added ones, which are
    replaced.  An empty table gives an empty result.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_left", "clean_text", "kept")
    passed = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]
    text = F.coalesce("text", F.lit(""))
    # Stored, so that Spark plans the join by the true size of the lists and moves no text for short ones.
    listed = stored(furniture(documents.select("source", text.alias("text")), max_share, max_texts), "quality-rules")
    with_list = documents.select(
        *passed, F.coalesce("source", F.lit("")).alias("_host"), F.pmod(F.xxhash64("text"), F.lit(SALTS)).alias("_salt")
    ).join(listed.select(
        F.col("host").alias("_host"), F.col("furniture").alias("_furniture"), F.explode(F.array(*[F.lit(i).cast("long") for i in range(SALTS)])).alias("_salt")
    ), ["_host", "_salt"], "left")

    def without(keys: Column) -> Column:
        # The text's own furniture is looked up once, so that no line is held against the host's whole list.
        return bind(F.array_intersect(keys, F.col("_furniture")), lambda own: F.when(F.size(own) == 0, text).otherwise(F.array_join(
            F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(own, F.get(keys, i))), "\n"
        )))

    kept_lines = F.when(F.col("_furniture").isNull(), text).otherwise(bind(line_keys(text), without))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    out = with_list.withColumn("_measured", measured).withColumn("clean_text", kept_lines)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return out.select(
        *passed, "_measured.*", "clean_text",
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_furniture").isNull(), F.col("_measured.n_words")).otherwise(F.size(words(F.col("clean_text")))).cast("long").alias("n_left"),
    ).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= MIN_WORDS))
