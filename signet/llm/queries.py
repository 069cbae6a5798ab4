"""Reports of each text operator over stored tables; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signet.llm.decontaminate import contamination_report
from signet.llm.fill_in_middle import example_report
from signet.llm.licenses import notice_templates, scan_licenses
from signet.llm.main_text import extract_main_text
from signet.llm.near_duplicates import near_duplicate_groups
from signet.llm.packing import pack_documents
from signet.llm.private_data import private_data_report
from signet.llm.quality_model import quality_scores
from signet.llm.quality_rules import quality_report
from signet.llm.repeated_passages import passage_report
from signet.plans.tables import read_table


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark."""
    return contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learnt from the labelled ones."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that occur earlier."""
    return passage_report(read_table(spark, tables_dir, "documents"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return private_data_report(read_table(spark, tables_dir, "documents"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measurements and whether it passes the quality rules."""
    return quality_report(read_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), notice_templates(spark))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fill-in-the-middle example, as lengths and digests."""
    return example_report(read_table(spark, tables_dir, "documents"))
