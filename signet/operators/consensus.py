"""Clusters as connected pieces: the common ground of several trials, and split clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.functions.columns import is_positive
from signet.operators.bucketed import pairs_of
from signet.operators.components import pieces_but_smallest
from signet.operators.matching import simple_pairs
from signet.session import release, store


def consensus_clustering(edges: DataFrame, labels: DataFrame, trials: int, together: DataFrame | None = None) -> DataFrame:
    """Clusters held together by edges whose ends share a label in most trials: ``id, cluster_id``.

    ``labels`` has ``trial, id, cluster_id`` for trials ``0 .. trials - 1`` and
    every vertex. A cluster is named by its smallest id; a vertex that no such
    edge ties to another one stays alone. ``together`` are the pairs whose ends
    share a label in some trial, if they are known already.
    """
    pairs = pairs_of(edges) if together is None else None
    if pairs:
        together = pairs.together(labels, trials)
    alike = sum((F.col(f"same_{t}").cast("int") for t in range(trials)), F.lit(0))
    ties = together.where((F.col("src") != F.col("dst")) & (2 * alike > trials))
    pieces = pieces_but_smallest(ties.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    if pairs:
        pairs.release()
    return labels.where("trial = 0").select("id").join(pieces, "id", "left").select(
        "id", F.coalesce("piece", "id").alias("cluster_id"))


def split_clusters(edges: DataFrame, rows: DataFrame) -> DataFrame:
    """Each cluster's pieces that positive rows hold together: ``solution, cluster_id, id, piece_id``.

    ``rows`` are ``solution, id, cluster_id``; those without a label are ignored
    and repeats don't matter. An id listed under two clusters is a member of
    both. Only links between members of one cluster count.
    """
    key = ["solution", "cluster_id"]
    listed = rows.where(F.col("cluster_id").isNotNull()).select(*key, "id").distinct()
    # Members get numbers that rise with their ids, so that the links need no keys.
    members = store(listed.orderBy("id").withColumn("n", F.monotonically_increasing_id()), "members", compression="zstd")
    ends = [members.df.select(*key, F.col("id").alias(end), F.col("n").alias(n)) for end, n in (("src", "a"), ("dst", "b"))]
    links = simple_pairs(edges.where(is_positive("weight"))).join(ends[0], "src").join(ends[1], [*key, "dst"])
    smallest = members.df.select(F.col("n").alias("piece"), F.col("id").alias("piece_id"))
    others = pieces_but_smallest(links.select("a", "b")).join(smallest, "piece").select(F.col("id").alias("n"), "piece_id")
    split = store(members.df.join(others, "n", "left").select(
        *key, "id", F.coalesce("piece_id", "id").alias("piece_id")), "split-clusters", compression="zstd")
    release(members)
    return split.df
