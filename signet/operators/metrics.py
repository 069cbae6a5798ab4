"""Degrees, cluster sizes and the disagreement scores of clusterings.

Two costs are in use:

* **listed-edge cost** (what the bucketed method minimises): negative rows
  inside a cluster plus positive rows between clusters, by the row's sign
  (weight >= 0 positive, NaN negative, null 1.0); unlisted pairs are free.
* **complete-graph cost** (what the verifier reports): every listed row is a
  positive edge and every unlisted pair a negative one, so with cluster sizes
  ``n``, ``m`` rows and ``m_in`` rows inside clusters it equals
  ``sum(n(n-1)/2) + m - 2 m_in``. It is a true pair count only on a simple
  graph and may be negative when rows repeat. It is computed in closed form;
  no pair of vertices is ever enumerated.

Every function takes optional ``keys`` (such as ``("solution",)``) that scope
the clustering; results carry the keys in front. Per-key figures from
different aggregations are combined by a union and a second aggregation rather
than a join, so the functions also work without keys and never need a cross
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signet.functions.columns import agrees, is_positive, quotient
from signet.operators.graph import label_edges

Keys = Sequence[str]


def _labels(clustering: DataFrame, keys: Keys) -> DataFrame:
    return clustering.where(F.col("cluster_id").isNotNull()).select(*keys, "id", "cluster_id")


def combine(keys: Keys, parts: list[DataFrame], columns: dict[str, str]) -> DataFrame:
    """Merge DataFrames holding at most one row per key into one row per key.

    ``columns`` maps each output column to its type; a column missing from a
    part is null there, and the merged value is the non-null one.
    """
    keys = list(keys)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    grouped = merged.groupBy(*keys) if keys else merged.groupBy()
    return grouped.agg(*[F.max(c).cast(t).alias(c) for c, t in columns.items()])


def degrees(edges: DataFrame) -> DataFrame:
    """Rows starting or ending at each vertex: ``id, degree, in_degree, out_degree``.

    Parallel rows each count and a self-loop counts 2 (1 in, 1 out). Partial
    aggregation combines a hub's rows on each map task before the shuffle.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.count("*").alias("degree"),
        F.sum("e.i").cast("bigint").alias("in_degree"),
        F.sum("e.o").cast("bigint").alias("out_degree"),
    )


def vertex_degrees(edges: DataFrame, verts: DataFrame | None = None) -> DataFrame:
    """``id, degree``; with ``verts`` given, isolated vertices get 0."""
    d = degrees(edges).select("id", "degree")
    if verts is None:
        return d
    return verts.select("id").join(d, "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


def graph_stats(edges: DataFrame) -> DataFrame:
    """One row: ``n_vertices`` (distinct endpoints) and ``n_edges`` (all rows)."""
    return degrees(edges).agg(
        F.count("*").alias("n_vertices"),
        F.coalesce(quotient(F.sum("degree")), F.lit(0)).cast("bigint").alias("n_edges"),
    )


def cluster_sizes(clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Distinct members per cluster: ``*keys, cluster_id, size``; null labels ignored."""
    lab = _labels(clustering, keys).distinct()
    return lab.groupBy(*keys, "cluster_id").agg(F.count("*").alias("size"))


def cluster_count(clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Distinct non-null labels: ``*keys, n_clusters``."""
    keys = list(keys)
    labs = clustering.select(*keys, "cluster_id")
    grouped = labs.groupBy(*keys) if keys else labs.groupBy()
    return grouped.agg(F.count_distinct("cluster_id").alias("n_clusters"))


def top_clusters(clustering: DataFrame, keys: Keys = (), k: int = 10) -> DataFrame:
    """The ``k`` largest clusters per key: ``*keys, pos, cluster_id, size``.

    Ties go to the smaller cluster id. With keys, the ``row_number() <= k``
    filter lets Spark keep only each task's top ``k`` per key before the
    shuffle, so no key's clusters are gathered in one task.
    """
    keys = list(keys)
    sizes = cluster_sizes(clustering, keys)
    order = [F.col("size").desc(), F.col("cluster_id").asc()]
    if not keys:
        top = sizes.orderBy(*order).limit(k)
        return top.withColumn("pos", F.row_number().over(Window.orderBy(*order))).select(
            F.col("pos").cast("int"), "cluster_id", "size"
        )
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        sizes.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select(*keys, F.col("pos").cast("int"), "cluster_id", "size")
    )


def cluster_size_histogram(clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Clusters of each size: ``*keys, size, n_clusters``."""
    return (
        cluster_sizes(clustering, keys)
        .groupBy(*keys, "size")
        .agg(F.count("*").alias("n_clusters"))
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Vertices of each degree: ``degree, n_vertices``."""
    return degrees(edges).groupBy("degree").agg(F.count("*").alias("n_vertices"))


def _same() -> F.Column:
    return F.col("src_cluster") == F.col("dst_cluster")


def edge_agreement_totals(edges: DataFrame, clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Per key: ``m`` rows, ``m_in`` inside, ``listed_cost`` and ``agreements``.

    Keys without any labelled row get no row.
    """
    keys = list(keys)
    lab = label_edges(edges, _labels(clustering, keys), keys)
    pos = is_positive("weight")
    grouped = lab.groupBy(*keys) if keys else lab.groupBy()
    return grouped.agg(
        F.count("*").alias("m"),
        F.count_if(_same()).alias("m_in"),
        F.count_if(_same() != pos).alias("listed_cost"),
        F.count_if(agrees("weight", _same())).alias("agreements"),
    )


def size_totals(clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Per key: ``n_clusters``, ``largest`` and ``pairs_inside = sum(n(n-1)/2)``."""
    keys = list(keys)
    sizes = cluster_sizes(clustering, keys)
    grouped = sizes.groupBy(*keys) if keys else sizes.groupBy()
    return grouped.agg(
        F.count("*").alias("n_clusters"),
        F.max("size").alias("largest"),
        F.sum(quotient(F.col("size") * (F.col("size") - 1))).cast("bigint").alias("pairs_inside"),
    )


def clustering_summary(
    edges: DataFrame, clustering: DataFrame, keys: Keys = (), totals: DataFrame | None = None
) -> DataFrame:
    """Per key: ``n_clusters, largest, n_edges, listed_cost, agreements, quality,
    complete_cost``.

    ``quality`` is agreements over rows, 0.0 with no rows. ``totals`` are the
    :func:`edge_agreement_totals` of the clustering, if they are known already.
    """
    keys = list(keys)
    merged = combine(
        keys,
        [size_totals(clustering, keys), edge_agreement_totals(edges, clustering, keys) if totals is None else totals],
        {
            "n_clusters": "bigint",
            "largest": "bigint",
            "pairs_inside": "bigint",
            "m": "bigint",
            "m_in": "bigint",
            "listed_cost": "bigint",
            "agreements": "bigint",
        },
    )
    m = F.coalesce("m", F.lit(0))
    m_in = F.coalesce("m_in", F.lit(0))
    return merged.select(
        *keys,
        F.coalesce("n_clusters", F.lit(0)).cast("bigint").alias("n_clusters"),
        F.coalesce("largest", F.lit(0)).cast("bigint").alias("largest"),
        m.cast("bigint").alias("n_edges"),
        F.coalesce("listed_cost", F.lit(0)).cast("bigint").alias("listed_cost"),
        F.coalesce("agreements", F.lit(0)).cast("bigint").alias("agreements"),
        F.coalesce(F.try_divide(F.col("agreements").cast("double"), m), F.lit(0.0)).alias(
            "quality"
        ),
        (F.coalesce("pairs_inside", F.lit(0)) + m - 2 * m_in).cast("bigint").alias(
            "complete_cost"
        ),
    )


def edge_disagreements(edges: DataFrame, clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Listed-edge cost per key: ``*keys, cost``."""
    return clustering_summary(edges, clustering, keys).select(
        *keys, F.col("listed_cost").alias("cost")
    )


def agreement_ratio(edges: DataFrame, clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Share of rows a clustering agrees with: ``*keys, agreements, n_edges, quality``."""
    return clustering_summary(edges, clustering, keys).select(
        *keys, "agreements", "n_edges", "quality"
    )


def total_disagreements(edges: DataFrame, clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Complete-graph cost per key: ``*keys, disagreements``."""
    return clustering_summary(edges, clustering, keys).select(
        *keys, F.col("complete_cost").alias("disagreements")
    )


def internal_degrees(edges: DataFrame, clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Edge ends at each vertex whose row stays inside its cluster.

    Output: ``*keys, id, internal_degree`` for every labelled vertex; a
    self-loop inside counts 2, and 0 when there are none.
    """
    keys = list(keys)
    lab = _labels(clustering, keys)
    inside = (
        label_edges(edges, lab, keys)
        .where(_same())
        .select(*keys, F.explode(F.array("src", "dst")).alias("id"))
        .groupBy(*keys, "id")
        .agg(F.count("*").alias("internal_degree"))
    )
    return lab.select(*keys, "id").distinct().join(inside, [*keys, "id"], "left").select(
        *keys, "id", F.coalesce("internal_degree", F.lit(0)).cast("bigint").alias("internal_degree")
    )


def vertex_disagreements(edges: DataFrame, clustering: DataFrame, keys: Keys = ()) -> DataFrame:
    """Per vertex: cluster-mates it lacks an edge to plus edges leaving its cluster.

    Output: ``*keys, id, cluster_id, size, degree, internal_degree,
    disagreements`` with ``disagreements = (size - 1 - internal_degree) +
    (degree - internal_degree)``. Their sum is twice the complete-graph cost.
    """
    keys = list(keys)
    lab = _labels(clustering, keys)
    sizes = cluster_sizes(lab, keys)
    deg = degrees(edges).select("id", "degree")
    internal = internal_degrees(edges, lab, keys)
    size = F.col("size")
    d = F.coalesce("degree", F.lit(0)).cast("bigint")
    i = F.coalesce("internal_degree", F.lit(0)).cast("bigint")
    return (
        lab.join(sizes, [*keys, "cluster_id"])
        .join(deg, "id", "left")
        .join(internal, [*keys, "id"], "left")
        .select(*keys, "id", "cluster_id", size, d.alias("degree"), i.alias("internal_degree"))
        .withColumn(
            "disagreements",
            (F.col("size") - 1 - F.col("internal_degree"))
            + (F.col("degree") - F.col("internal_degree")),
        )
    )


def cluster_disagreement_breakdown(
    edges: DataFrame, clustering: DataFrame, keys: Keys = ()
) -> DataFrame:
    """Per cluster: ``size, inside, inside_negative, boundary, boundary_positive``.

    ``inside`` rows have both ends in the cluster; ``boundary`` rows exactly
    one, so a crossing row counts for both of its clusters. Summed over
    clusters, ``inside_negative + boundary_positive / 2`` is the listed cost.
    """
    keys = list(keys)
    lab = _labels(clustering, keys)
    pos = is_positive("weight").cast("int")
    neg = (1 - is_positive("weight").cast("int"))

    def rec(cluster, inside, inside_neg, boundary, boundary_pos):
        return F.struct(
            cluster.alias("cluster_id"),
            inside.alias("inside"),
            inside_neg.alias("inside_negative"),
            boundary.alias("boundary"),
            boundary_pos.alias("boundary_positive"),
        )

    one, zero = F.lit(1), F.lit(0)
    contributions = label_edges(edges, lab, keys).select(
        *keys,
        F.explode(
            F.when(_same(), F.array(rec(F.col("src_cluster"), one, neg, zero, zero))).otherwise(
                F.array(
                    rec(F.col("src_cluster"), zero, zero, one, pos),
                    rec(F.col("dst_cluster"), zero, zero, one, pos),
                )
            )
        ).alias("c"),
    ).select(*keys, "c.*")
    per_cluster = contributions.groupBy(*keys, "cluster_id").agg(
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("inside", "inside_negative", "boundary", "boundary_positive")]
    )
    sizes = cluster_sizes(lab, keys)
    cols = ["inside", "inside_negative", "boundary", "boundary_positive"]
    return sizes.join(per_cluster, [*keys, "cluster_id"], "left").select(
        *keys,
        "cluster_id",
        "size",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols],
    )
