"""How alike clusterings are, counted over pairs of vertices without listing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signet.functions.columns import quotient


def _pairs(n: Column) -> Column:
    """Unordered pairs among ``n`` things."""
    return quotient(n * (n - 1))


def _together(overlaps: DataFrame, label: str | None = None) -> DataFrame:
    """Pairs that share a label of one clustering, or of both: ``solution_a, solution_b, pairs``."""
    groups = overlaps
    if label:
        groups = overlaps.groupBy("solution_a", "solution_b", label).agg(F.sum("n").alias("n"))
    return groups.groupBy("solution_a", "solution_b").agg(F.sum(_pairs(F.col("n"))).alias(f"in_{label or 'both'}"))


def compare_clusterings(rows: DataFrame) -> DataFrame:
    """Agreement of every two clusterings in ``rows`` (``solution, id, cluster_id``).

    Output: ``solution_a, solution_b, n_ids, n_both, n_only_a, n_only_b,
    n_neither, adjusted_rand``. An id counts for a clustering if its labels
    there are all the same; rows without a label are ignored. Pairs of vertices
    are counted from the sizes of the overlaps between clusters, so the work
    grows with the rows and not with the pairs.
    """
    labels = (
        rows.where(F.col("cluster_id").isNotNull()).groupBy("solution", "id")
        .agg(F.min("cluster_id").alias("label"), F.max("cluster_id").alias("other")).where("label = other")
    )
    a, b = (labels.select("id", F.col("solution").alias(f"solution_{x}"), F.col("label").alias(f"label_{x}")) for x in "ab")
    overlaps = a.join(b, "id").where("solution_a < solution_b").groupBy(
        "solution_a", "solution_b", "label_a", "label_b").agg(F.count("*").alias("n"))
    names = rows.select("solution").distinct()
    result = names.select(F.col("solution").alias("solution_a")).join(
        names.select(F.col("solution").alias("solution_b")), F.col("solution_a") < F.col("solution_b"))
    key = ["solution_a", "solution_b"]
    for part in (overlaps.groupBy(*key).agg(F.sum("n").alias("n_ids")), _together(overlaps),
                 _together(overlaps, "label_a"), _together(overlaps, "label_b")):
        result = result.join(part, key, "left")
    result = result.na.fill(0)
    both, in_a, in_b, every = F.col("in_both"), F.col("in_label_a"), F.col("in_label_b"), _pairs(F.col("n_ids"))
    chance = F.try_divide(in_a.cast("double") * in_b, every.cast("double"))
    return result.select(
        *key,
        "n_ids",
        both.alias("n_both"),
        (in_a - both).alias("n_only_a"),
        (in_b - both).alias("n_only_b"),
        (every - in_a - in_b + both).alias("n_neither"),
        F.when((in_a == both) & (in_b == both), 1.0)
        .otherwise(F.try_divide(both - chance, (in_a + in_b) / 2 - chance)).alias("adjusted_rand"),
    )
