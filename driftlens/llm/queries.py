"""The corpus operators applied to whole tables, one function of (spark, folder) per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm import (
    byte_pairs,
    decontamination,
    graded_quality,
    language_id,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    repeated_bytes,
    repeated_words,
    secret_scan,
    token_alignment,
)
from driftlens.llm.storage import stored
from driftlens.llm.training import sample
from driftlens.session import run_dir
from driftlens.sources.tables import load


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that the corpus repeats."""
    found = repeated_bytes.remove_repeated_bytes(load(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the runs of 35 words that the corpus repeats."""
    found = repeated_words.remove_repeated_words(load(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    documents = load(spark, folder, "documents")
    found = language_id.identify(documents, documents.where(~held_out & F.col("lang").isNotNull()))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page without menus, adverts, forms, notices and comments."""
    return main_text.extract_main_text(load(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the edits."""
    return decontamination.contaminated(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their length bucket and training batch."""
    return packing.pack(load(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document (0 toxic, 1 poor, 2 good) and whether it is probably good."""
    documents = load(spark, folder, "documents")
    grades = load(spark, folder, "labels").select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 1, 2).otherwise(1).alias("grade"))
    # The ratings to learn from are chosen by id, so that only their texts are fetched: a bounded number.
    chosen = sample(grades.where("doc_id is not null"), "grade", graded_quality.PER_GRADE, "doc_id")
    rated = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return graded_quality.grade(documents, rated, select=2).withColumn("kept", F.col("tail_probability") >= 0.5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share 80 % of their four-word shingles, over any number of links."""
    found = near_duplicates.near_duplicates(load(spark, folder, "documents"), words=4)
    return found.select("doc_id", F.col("n_shingles").cast("long"), "component_id", "kept")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.apply_rules(load(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_left"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, access keys, long hex strings or private keys."""
    documents = load(spark, folder, "documents")
    findings = secret_scan.scan_new(documents, run_dir(spark, "secret-ledger"))
    found = secret_scan.spans_by_document(documents, findings)
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how well their links agree with the whole corpus."""
    found = token_alignment.align(load(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    kept = stored(found.select("doc_id", "n_a", "n_b", "links", digest), "aligned_tokens")
    n_links = F.size("links").cast("long")
    return token_alignment.weigh_links(kept).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, counted and as a digest, and the digest of the text they decode to."""
    found = byte_pairs.decode(byte_pairs.encode(load(spark, folder, "documents")))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
