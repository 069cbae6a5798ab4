"""Graph preparation: vertex sets, orientation, signs, neighbours, ranks, labels.

An edge DataFrame has columns ``src LONG, dst LONG, weight DOUBLE``; one row per
listed edge, direction as given, repeats and self-loops kept. A clustering has
``id LONG, cluster_id LONG`` after optional key columns (``solution``,
``trial``) that scope each clustering.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.functions.columns import bucket_of, is_positive, links, rank_hash, sign_of

Keys = Sequence[str]


def checked_edges(edges: DataFrame) -> DataFrame:
    """The edges, failing at run time on a row with a null endpoint.

    A null id cannot name a vertex, so clustering input must not hold one.
    """
    def check(c: str):
        return F.when(F.col(c).isNull(), F.raise_error(F.lit(f"edge row with a null {c}"))).otherwise(
            F.col(c)
        ).alias(c)

    return edges.select(check("src"), check("dst"), "weight")


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct endpoints of all edge rows, whatever their weight: ``id``.

    One scan with a map-side distinct, so a hub appearing in millions of rows is
    combined before the shuffle.
    """
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Each row with the smaller id first; repeats and self-loops stay."""
    return edges.select(
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
        "weight",
    )


def simplify_graph(edges: DataFrame) -> DataFrame:
    """One row per unordered pair of different vertices: ``src, dst, weight, n_positive, n_negative``.

    ``src`` is the smaller id. The counts say how many of the pair's rows, in
    either direction, are positive and negative; ``weight`` is 1.0 unless the
    negative ones are more, then -1.0. Simplifying the result again changes no weight.
    """
    pairs = canonical_edges(edges.where("src != dst")).groupBy("src", "dst").agg(
        F.count_if(is_positive("weight")).alias("n_positive"),
        F.count_if(~is_positive("weight")).alias("n_negative"))
    weight = F.when(F.col("n_positive") >= F.col("n_negative"), F.lit(1.0)).otherwise(F.lit(-1.0))
    return pairs.select("src", "dst", weight.alias("weight"), "n_positive", "n_negative")


def edge_signs(edges: DataFrame) -> DataFrame:
    """Each row with ``sign`` +1 (weight >= 0 or null) or -1 (negative or NaN)."""
    return edges.select("src", "dst", "weight", sign_of("weight").alias("sign"))


def positive_neighbors(edges: DataFrame) -> DataFrame:
    """Distinct ``(id, neighbor)`` pairs over rows of weight > 0, both directions.

    A self-loop gives ``(v, v)``; zero, NaN and negative rows link nothing.
    """
    pos = edges.where(links("weight")).select("src", "dst")
    both = pos.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.col("dst").alias("neighbor")),
                F.struct(F.col("dst").alias("id"), F.col("src").alias("neighbor")),
            )
        ).alias("p")
    )
    return both.select("p.id", "p.neighbor").distinct()


def vertex_ranks(
    verts: DataFrame, seed: int = 42, alpha: float | Fraction = Fraction(2, 13)
) -> DataFrame:
    """Seeded rank and bucket of each vertex: ``id, h, rank, bucket``.

    ``h`` is the 32-bit MD5 prefix of ``'seed:id'``, ``rank = h / 2^32`` and
    ``bucket = floor(rank / alpha)``, computed exactly.
    """
    h = rank_hash("id", seed)
    return (
        verts.select("id", h.alias("h"))
        .withColumn("rank", F.col("h") / F.lit(float(1 << 32)))
        .withColumn("bucket", bucket_of("h", alpha))
    )


def label_edges(edges: DataFrame, clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """The triplet view: each edge row with both endpoints' labels.

    For each key (such as a solution), an edge pairs with every label row of
    its ``src`` and every label row of its ``dst``; an endpoint without a label
    drops the edge. Output: ``*keys, src, dst, weight, src_cluster,
    dst_cluster``.
    """
    keys = list(keys)
    src_lab = clustering.select(
        *keys, F.col("id").alias("src"), F.col("cluster_id").alias("src_cluster")
    )
    dst_lab = clustering.select(
        *keys, F.col("id").alias("dst"), F.col("cluster_id").alias("dst_cluster")
    )
    return (
        edges.select("src", "dst", "weight")
        .join(src_lab, "src")
        .join(dst_lab, [*keys, "dst"])
        .select(*keys, "src", "dst", "weight", "src_cluster", "dst_cluster")
    )


def attach_clusters(verts: DataFrame, clustering: DataFrame) -> DataFrame:
    """Every vertex with its label, or its own id when it has none: ``id, cluster_id``.

    A vertex with several label rows keeps all of them.
    """
    labels = clustering.select("id", "cluster_id").join(verts, "id", "left_semi")
    return verts.join(labels, "id", "left").select(
        "id", F.coalesce("cluster_id", "id").alias("cluster_id")
    )


def attach_clusters_per_key(
    verts: DataFrame, clustering: DataFrame, key: str = "solution"
) -> DataFrame:
    """:func:`attach_clusters` for each value of ``key`` (one per solution).

    The result has every vertex under every solution, so here that product is
    the output itself.
    """
    names = clustering.select(key).where(F.col(key).isNotNull()).distinct()
    grid = verts.select("id").crossJoin(names)
    labels = (
        clustering.where(F.col("cluster_id").isNotNull())
        .select(key, "id", "cluster_id")
        .join(verts, "id", "left_semi")
    )
    return grid.join(labels, [key, "id"], "left").select(
        key, "id", F.coalesce("cluster_id", "id").alias("cluster_id")
    )
