"""Access to the stored tables a query reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def signed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph: ``src, dst, weight``."""
    return read_table(spark, tables_dir, "signed_edges").select("src", "dst", "weight")


def unsigned_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graph with every row a positive edge (weight 1.0)."""
    return signed_edges(spark, tables_dir).select("src", "dst", F.lit(1.0).alias("weight"))


def solution_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted clusterings: ``solution, id, cluster_id``."""
    return read_table(spark, tables_dir, "solution_rows").select("solution", "id", "cluster_id")


def matched_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submitted matchings: ``solution, src, dst``."""
    return read_table(spark, tables_dir, "matched_pairs").select("solution", "src", "dst")


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of exported part files: ``path, line_no, value``."""
    return read_table(spark, tables_dir, "file_lines").select("path", "line_no", "value")
