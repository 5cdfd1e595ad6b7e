"""Keyword bucket counts of texts.

A lexicon is a table ``(bucket_pos, bucket, term)``: keyword buckets of one study.  Each text's
distinct words are joined to the first words of the terms, so a text is scanned only for terms that
it may hold, however long the lexicon is.  Only the bucket names, which become columns, are read
into the program.

Counting rule: the lower-cased term is matched literally in the lower-cased text, left to right
without overlaps.  On a side where the term starts or ends with a word character (Unicode letter,
number or underscore), the neighbouring text character may not be a word character.  Terms count
independently: a phrase and its words each count, a term listed twice counts twice, a term in two
buckets counts in both.  Null and empty terms count nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftlens.functions.text import WORD_CHAR
from driftlens.session import run_dir
from driftlens.sinks.tables import materialize


@dataclass(frozen=True)
class Lexicon:
    """Buckets in ``bucket_pos`` order, and the terms as a table.

    ``terms`` has word (the term's first word, which every match contains whole; empty if it has
    none), idx (place of the bucket), pattern (null if the term is just that word) and times (how often
    the bucket lists the term).
    """

    buckets: tuple[tuple[int, str], ...]
    terms: DataFrame

    @staticmethod
    def from_dataframe(df: DataFrame) -> "Lexicon":
        named = df.where("bucket_pos is not null").groupBy("bucket_pos").agg(F.min("bucket").alias("bucket"))
        buckets = tuple((int(r["bucket_pos"]), r["bucket"]) for r in named.orderBy("bucket_pos").collect())
        places = F.array(*[F.lit(p) for p, _ in buckets]).cast("array<long>")
        term = F.lower("term")
        # A lower-cased term cannot hold the \E that would end the quotation.  The term stands first, so
        # that a text is searched for its letters and neighbours are only looked at where it occurs.
        quoted = F.concat(F.lit(r"\Q"), term, F.lit(r"\E"))
        before = F.when(term.rlike(f"^{WORD_CHAR}"), F.concat(F.lit(f"(?<!{WORD_CHAR}"), quoted, F.lit(")"))).otherwise(F.lit(""))
        after = F.when(term.rlike(WORD_CHAR + r"\z"), F.lit(f"(?!{WORD_CHAR})")).otherwise(F.lit(""))
        word = F.regexp_extract(term, WORD_CHAR + "+", 0)
        terms = df.where("bucket_pos is not null and term <> ''").select(
            word.alias("word"),
            (F.array_position(places, F.col("bucket_pos").cast("long")) - 1).cast("int").alias("idx"),
            F.when(term != word, F.concat(quoted, before, after)).alias("pattern"),
        )
        terms = terms.groupBy("word", "idx", "pattern").agg(F.count("*").alias("times"))
        # Stored, so that Spark knows its size and moves no words of the texts while it is small.
        return Lexicon(buckets, materialize(terms, run_dir(df.sparkSession, "lexicon") + "/terms"))

    @property
    def size(self) -> int:
        return len(self.buckets)


def words_of(lowered: Column) -> Column:
    """Runs of word characters of a lower-cased text."""
    return F.regexp_extract_all(lowered, F.lit(WORD_CHAR + "+"), F.lit(0))


def with_terms(rows: DataFrame, text: str, lexicon: Lexicon, keys: list[str] | None = None) -> DataFrame:
    """``rows`` with ``_terms``: the lexicon terms whose first word occurs in column ``text``.

    ``keys`` name non-null columns that tell the rows apart; without them, rows with equal texts
    share their terms.  The terms found are stored, so that Spark plans the join back by their true
    size: while they are few, no text moves.
    """
    own = keys or ["_text_key"]
    keyed = rows if keys else rows.withColumn("_text_key", F.xxhash64(text))
    words = F.array_distinct(F.array_append(words_of(F.lower(text)), F.lit("")))
    found = keyed.select(*own, F.explode(words).alias("word")).join(lexicon.terms, "word").groupBy(*own).agg(
        F.collect_set(F.struct("idx", "word", "pattern", "times")).alias("_terms")
    )
    out = keyed.join(materialize(found, run_dir(rows.sparkSession, "keyword_terms") + "/terms"), own, "left")
    return out if keys else out.drop("_text_key")


def bucket_counts(text: Column, lexicon: Lexicon, terms: Column | None = None) -> Column:
    """Array of per-bucket counts (``bigint``), in bucket order; null for a null text.

    ``terms`` are those that ``with_terms`` found for the row.
    """
    terms = F.col("_terms") if terms is None else terms

    def found(t: Column, seen: Column) -> Column:
        """Single words are counted by how much shorter the list of words gets without them."""
        word = F.concat(F.lit("\0"), t["word"], F.lit("\0"))
        less = F.octet_length(seen["words"]) - F.octet_length(F.replace(seen["words"], word, F.lit("")))
        return F.when(t["pattern"].isNull(), F.floor(less / F.octet_length(word))).otherwise(F.regexp_count(seen["lowered"], t["pattern"]))

    def count(seen: Column) -> Column:
        return F.transform(terms, lambda t: F.struct(t["idx"].alias("idx"), (found(t, seen) * t["times"]).cast("long").alias("n")))

    # The text is lower-cased and split once for all terms; the sums then fold over the short list of hits.
    lowered = F.lower(text)
    words = F.concat(F.lit("\0"), F.array_join(words_of(lowered), "\0\0"), F.lit("\0"))
    hits = F.element_at(F.transform(F.array(F.struct(lowered.alias("lowered"), words.alias("words"))), count), 1)
    zeros = F.array_repeat(F.lit(0).cast("long"), lexicon.size)
    sums = F.aggregate(
        hits, zeros, lambda acc, h: F.transform(acc, lambda x, j: x + F.when(j == h["idx"], h["n"]).otherwise(F.lit(0).cast("long")))
    )
    return F.when(text.isNotNull(), F.coalesce(sums, zeros))
