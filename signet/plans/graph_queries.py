"""Reports on the shape of the signed graph ``signed_edges``."""

from __future__ import annotations

import logging
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signet.functions.columns import is_positive, quotient
from signet.operators import graph, metrics, verify
from signet.plans.tables import signed_edges
from signet.session import materialize, scratch_path
from signet.sources.sinks import write_edges

log = logging.getLogger(__name__)


def vertex_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id that starts or ends an edge row: ``id``."""
    return graph.vertices(signed_edges(spark, tables_dir))


def canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row with the smaller id first: ``src, dst, weight``."""
    return graph.canonical_edges(signed_edges(spark, tables_dir))


def edge_signs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row marked +1 or -1: ``src, dst, weight, sign``."""
    return graph.edge_signs(signed_edges(spark, tables_dir))


def run_simplify_job(edges: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Reduce the graph to one signed row per pair and write ``src,dst,weight`` lines to
    ``out_dir`` (replaced). The report counts dropped self-loops and pairs with rows of both signs."""
    simple = materialize(graph.simplify_graph(edges), "simple-graph")
    write_edges(simple.select("src", "dst", "weight"), out_dir)
    return simple, {
        "n_self_loops": edges.where("src = dst").count(),
        "n_mixed_pairs": simple.where("n_positive > 0 AND n_negative > 0").count(),
    }


def simplify_graph_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The graph with one signed row per pair of vertices: ``src, dst, weight, n_positive, n_negative``."""
    simple, report = run_simplify_job(signed_edges(spark, tables_dir), out_dir or scratch_path(spark, "simple-edges"))
    log.info("simplified graph: %s", report)
    return simple


def positive_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct neighbours over rows of weight > 0: ``id, neighbor``."""
    return graph.positive_neighbors(signed_edges(spark, tables_dir))


def vertex_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed-42 rank and bucket of every vertex: ``id, h, rank, bucket``."""
    e = signed_edges(spark, tables_dir)
    return graph.vertex_ranks(graph.vertices(e), seed=42, alpha=Fraction(2, 13))


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``n_vertices, n_edges``."""
    return metrics.graph_stats(signed_edges(spark, tables_dir))


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows starting or ending at each vertex: ``id, degree``."""
    return metrics.vertex_degrees(signed_edges(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices per degree: ``degree, n_vertices``."""
    return metrics.degree_distribution(signed_edges(spark, tables_dir))


def top_degree_vertices(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` highest-degree vertices: ``pos, id, degree, in_degree, out_degree``."""
    order = [F.col("degree").desc(), F.col("id").asc()]
    top = metrics.degrees(signed_edges(spark, tables_dir)).orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "pos", "id", "degree", "in_degree", "out_degree"
    )


def edge_sign_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of weight and shape counts of the edge list."""
    return verify.edge_profile(signed_edges(spark, tables_dir))


def approx_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct vertices (1% rsd)."""
    e = signed_edges(spark, tables_dir)
    ends = e.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(
        quotient(F.count("*")).alias("n_edges"),
        F.approx_count_distinct("id", 0.01).cast("double").alias("n_vertices_est"),
    )


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile degree (rank error 1e-4) and exact maximum."""
    d = metrics.degrees(signed_edges(spark, tables_dir))
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], 10000)
    return d.agg(
        F.count("*").alias("n_vertices"), q.alias("q"), F.max("degree").alias("max_degree")
    ).select(
        "n_vertices",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_degree").cast("bigint"),
    )


def singleton_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both costs of all-singleton and one-cluster clusterings, in closed form.

    Each row contributes to both of its ends, so per-vertex sums over the
    exploded ends count every row twice and are halved at the end.
    """
    e = signed_edges(spark, tables_dir)
    pos = is_positive("weight")
    self_loop = F.col("src") == F.col("dst")
    flags = e.select(
        "src",
        "dst",
        pos.cast("int").alias("pos"),
        self_loop.cast("int").alias("self"),
    )
    ends = flags.select(
        F.explode(F.array("src", "dst")).alias("id"),
        F.lit(1).alias("row"),
        "pos",
        "self",
        ((F.col("pos") == 1) & (F.col("self") == 0)).cast("int").alias("pos_cross"),
        ((F.col("pos") == 0) & (F.col("self") == 1)).cast("int").alias("neg_self"),
    )
    per_vertex = ends.groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("row", "pos", "self", "pos_cross", "neg_self")]
    )
    t = per_vertex.agg(
        F.count("*").alias("n"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("row", "pos", "self", "pos_cross", "neg_self")]
    )
    n = F.col("n").cast("bigint")
    m = quotient("row")
    return t.select(
        n.alias("n_vertices"),
        m.alias("n_edges"),
        quotient(F.col("pos_cross") + F.col("neg_self")).alias("singletons_listed"),
        (m - quotient("pos")).alias("one_cluster_listed"),
        (m - F.col("self")).cast("bigint").alias("singletons_complete"),
        (quotient(n * (n - 1)) - m).alias("one_cluster_complete"),
    )


_POS = "(weight IS NULL OR (NOT isnan(weight) AND weight >= 0))"
_LINK = "(weight IS NULL OR (NOT isnan(weight) AND weight > 0))"
_H42 = "CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)"

VERTEX_SET_SQL = "SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges"

CANONICAL_EDGES_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, weight FROM signed_edges
"""

EDGE_SIGNS_SQL = f"""
SELECT src, dst, weight, CAST(CASE WHEN {_POS} THEN 1 ELSE -1 END AS INTEGER) AS sign
FROM signed_edges
"""

POSITIVE_NEIGHBORS_SQL = f"""
SELECT src AS id, dst AS neighbor FROM signed_edges WHERE {_LINK}
UNION SELECT dst, src FROM signed_edges WHERE {_LINK}
"""

VERTEX_RANKS_SQL = f"""
SELECT id, {_H42} AS h, {_H42} / 4294967296.0 AS rank,
       CAST(({_H42} * 13) // 8589934592 AS INTEGER) AS bucket
FROM (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges) v
"""

GRAPH_STATS_SQL = """
SELECT (SELECT count(*) FROM (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges))
         AS n_vertices,
       (SELECT count(*) FROM signed_edges) AS n_edges
"""

_DEGREES = """
(SELECT id, count(*) AS degree, sum(i) AS in_degree, sum(o) AS out_degree FROM (
   SELECT src AS id, 0 AS i, 1 AS o FROM signed_edges
   UNION ALL SELECT dst, 1, 0 FROM signed_edges) ends GROUP BY id)
"""

VERTEX_DEGREES_SQL = f"SELECT id, degree FROM {_DEGREES} d"

DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, count(*) AS n_vertices FROM {_DEGREES} d GROUP BY degree
"""

TOP_DEGREE_VERTICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS pos, id, degree,
       CAST(in_degree AS BIGINT) AS in_degree, CAST(out_degree AS BIGINT) AS out_degree
FROM {_DEGREES} d ORDER BY degree DESC, id LIMIT 20
"""

EDGE_SIGN_PROFILE_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE weight IS NULL) AS n_null,
       count(*) FILTER (WHERE NOT isnan(weight) AND weight > 0) AS n_positive,
       count(*) FILTER (WHERE weight = 0) AS n_zero,
       count(*) FILTER (WHERE NOT isnan(weight) AND weight < 0) AS n_negative,
       count(*) FILTER (WHERE isnan(weight)) AS n_nan,
       count(*) FILTER (WHERE src = dst) AS n_self_loops,
       (SELECT count(*) FROM (SELECT least(src, dst), greatest(src, dst) FROM signed_edges
                              GROUP BY 1, 2 HAVING count(*) >= 2)) AS n_repeated_pairs
FROM signed_edges
"""

SINGLETON_BASELINE_SQL = f"""
WITH v AS (SELECT count(*) AS n FROM (SELECT src FROM signed_edges UNION SELECT dst FROM signed_edges)),
     e AS (SELECT count(*) AS m,
                  count(*) FILTER (WHERE {_POS} AND src <> dst) AS pos_cross,
                  count(*) FILTER (WHERE NOT {_POS} AND src = dst) AS neg_self,
                  count(*) FILTER (WHERE NOT {_POS}) AS neg,
                  count(*) FILTER (WHERE src = dst) AS self FROM signed_edges)
SELECT n AS n_vertices, m AS n_edges, pos_cross + neg_self AS singletons_listed,
       neg AS one_cluster_listed, m - 2 * self AS singletons_complete,
       n * (n - 1) // 2 - m AS one_cluster_complete
FROM v, e
"""

SIMPLIFY_GRAPH_JOB_SQL = """
SELECT src, dst, CASE WHEN n_positive >= n_negative THEN 1.0::DOUBLE ELSE -1.0::DOUBLE END AS weight,
       n_positive, n_negative
FROM (SELECT least(src, dst) AS src, greatest(src, dst) AS dst,
             count(*) FILTER (WHERE weight IS NULL OR (weight >= 0 AND NOT isnan(weight))) AS n_positive,
             count(*) FILTER (WHERE weight < 0 OR isnan(weight)) AS n_negative
      FROM signed_edges WHERE src <> dst GROUP BY ALL) p
"""
