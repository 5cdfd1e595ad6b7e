"""From raw documents to training batches: the corpus operators applied one after another.

Each stage works on what the one before it kept, takes (spark, docs, folder) and returns a table;
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftlens.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from driftlens.llm.storage import stored
from driftlens.session import run_dir
from driftlens.sources.tables import load


def _with_text(documents: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``documents`` with ``text`` as the text and its length renewed."""
    new = {"text": F.col(text), "n_chars": F.length(text)}
    return documents.select(*[new[c].cast(documents.schema[c].dataType).alias(c) if c in new else F.col(f"`{c}`") for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines their whole host repeats."""
    return _with_text(quality_rules.apply_rules(docs).where("kept"), "clean_text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.clean_documents(docs, load(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    findings = secret_scan.scan_new(docs, run_dir(spark, "secret-ledger"))
    return _with_text(secret_scan.redact(docs, findings), "text", docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their training batch."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; each one's result is stored for the next."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
