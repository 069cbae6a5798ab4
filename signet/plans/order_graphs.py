"""Graphs of parts ordered together in bulk, built from order lines.

``copurchase`` links two parts of one order when both lines order at least
40 units: one positive row per distinct pair, smaller part key first.
``signed_pairs`` keeps direction and multiplicity: every pair of bulk lines of
one order, in line-number order, gives a row weighted by the quantity
difference plus 2, so weights are positive, zero or negative and repeated
pairs and self-loops occur. ``brand_clustering`` labels each copurchase part
by its brand number.

The self-join is on ``l_orderkey``; an order has a handful of lines, so the
pairs grow linearly with the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.operators.graph import vertices

BULK_QUANTITY = 40


def _bulk_lines(lineitem: DataFrame) -> DataFrame:
    return lineitem.where(
        F.col("l_orderkey").isNotNull()
        & F.col("l_partkey").isNotNull()
        & (F.col("l_quantity") >= BULK_QUANTITY)
    ).select("l_orderkey", "l_partkey", "l_linenumber", "l_quantity")


def copurchase(lineitem: DataFrame) -> DataFrame:
    """Distinct pairs of parts on one bulk order: ``src < dst``, weight 1.0."""
    a = _bulk_lines(lineitem).select("l_orderkey", F.col("l_partkey").alias("src"))
    b = _bulk_lines(lineitem).select("l_orderkey", F.col("l_partkey").alias("dst"))
    return (
        a.join(b, "l_orderkey")
        .where(F.col("src") < F.col("dst"))
        .select("src", "dst")
        .distinct()
        .select("src", "dst", F.lit(1.0).alias("weight"))
    )


def signed_pairs(lineitem: DataFrame) -> DataFrame:
    """Every ordered pair of bulk lines of one order: ``src, dst, weight``."""
    a = _bulk_lines(lineitem).select(
        "l_orderkey",
        F.col("l_partkey").alias("src"),
        F.col("l_linenumber").alias("ln_a"),
        F.col("l_quantity").alias("q_a"),
    )
    b = _bulk_lines(lineitem).select(
        "l_orderkey",
        F.col("l_partkey").alias("dst"),
        F.col("l_linenumber").alias("ln_b"),
        F.col("l_quantity").alias("q_b"),
    )
    return (
        a.join(b, "l_orderkey")
        .where(F.col("ln_a") < F.col("ln_b"))
        .select(
            "src",
            "dst",
            (F.col("q_a") - F.col("q_b") + F.lit(2)).cast("double").alias("weight"),
        )
    )


def brand_clustering(part: DataFrame, graph: DataFrame) -> DataFrame:
    """Each graph vertex that is a part, labelled by its brand number: ``id, cluster_id``."""
    return (
        part.select(
            F.col("p_partkey").alias("id"),
            F.regexp_extract("p_brand", r"^Brand#(.*)$", 1).try_cast("bigint").alias("cluster_id"),
        )
        .join(vertices(graph), "id", "left_semi")
    )


COPURCHASE_SQL = """
SELECT DISTINCT a.l_partkey AS src, b.l_partkey AS dst, CAST(1 AS DOUBLE) AS weight
FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
WHERE a.l_quantity >= 40 AND b.l_quantity >= 40
"""

SIGNED_PAIRS_SQL = """
SELECT a.l_partkey AS src, b.l_partkey AS dst,
       CAST(a.l_quantity - b.l_quantity + 2 AS DOUBLE) AS weight
FROM lineitem a JOIN lineitem b ON a.l_orderkey = b.l_orderkey AND a.l_linenumber < b.l_linenumber
WHERE a.l_quantity >= 40 AND b.l_quantity >= 40
  AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL
"""
