"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of
``docs``, with the same columns; the last returns the packed pieces. Stages are
written to the shared scratch folder in between, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signet.llm.decontaminate import mark_contamination
from signet.llm.near_duplicates import one_per_group
from signet.llm.packing import pack_documents
from signet.llm.private_data import find_private_data
from signet.llm.quality_rules import BASE, STANDARD, passes, rule_ledger
from signet.plans.tables import read_table
from signet.session import materialize


def _with_added(docs: DataFrame, operator: Callable[[DataFrame], DataFrame],
                finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds columns, and return the columns of ``docs`` alone.

    Columns are numbered meanwhile, so none can clash with an added one.
    """
    names = docs.columns
    numbered = docs.toDF(*(n if n in ("doc_id", "text") else f"column {i}" for i, n in enumerate(names)))
    done = finish(operator(numbered))
    return done.select(*numbered.columns).toDF(*names)


def passing_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    return _with_added(docs, rule_ledger, lambda d: d.where(passes(BASE) & passes(STANDARD)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark passages make up less than a twentieth of."""
    items = read_table(spark, tables_dir, "benchmark")
    return _with_added(docs, lambda d: mark_contamination(d, items), lambda d: d.where("not contaminated"))


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths brought up to date."""
    clean = _with_added(docs, find_private_data, lambda d: d.withColumn("text", F.col("redacted_text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", passing_quality_rules),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
