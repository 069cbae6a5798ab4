"""Clustering reports over graphs of parts ordered together in bulk (``lineitem``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signet.operators import bucketed, graph, metrics, pivot, verify
from signet.plans.bucketed_sql import bucketed_ctes, trial_costs_select
from signet.plans.order_graphs import (
    COPURCHASE_SQL,
    SIGNED_PAIRS_SQL,
    brand_clustering,
    copurchase,
    signed_pairs,
)
from signet.plans.tables import read_table


def _lineitem(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lineitem")


def copurchase_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-positive graph of parts ordered together in bulk: ``src, dst, weight``."""
    return copurchase(_lineitem(spark, tables_dir))


def signed_pairs_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed signed graph of pairs of bulk order lines: ``src, dst, weight``."""
    return signed_pairs(_lineitem(spark, tables_dir))


def copurchase_top_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest best-of-five bucketed clusters of the copurchase graph: ``pos, cluster_id, size``."""
    c = bucketed.best_clustering(copurchase(_lineitem(spark, tables_dir)))
    return metrics.top_clusters(c, k=10)


def brand_clustering_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and costs of labelling copurchase parts by brand number:
    ``status, n_clusters, listed_cost, complete_cost``."""
    g = copurchase(_lineitem(spark, tables_dir))
    labels = brand_clustering(read_table(spark, tables_dir, "part"), g)
    verdict = verify.verify_clustering(g, graph.vertices(g), labels, key=None)
    passed = verdict.first()["status"] == "ok"
    scores = metrics.clustering_summary(g, labels if passed else labels.limit(0)).select(
        "listed_cost", "complete_cost"
    )
    merged = metrics.combine(
        [],
        [verdict.select("status"), metrics.cluster_count(labels), scores.where(F.lit(passed))],
        {"status": "string", "n_clusters": "bigint", "listed_cost": "bigint",
         "complete_cost": "bigint"},
    )
    return merged.select("status", "n_clusters", "listed_cost", "complete_cost")


def copurchase_pivot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot clustering of the copurchase graph: ``n_clusters, largest, listed_cost, complete_cost``."""
    g = copurchase(_lineitem(spark, tables_dir))
    s = metrics.clustering_summary(g, pivot.pivot_clustering(g))
    return s.select("n_clusters", "largest", "listed_cost", "complete_cost")


def signed_pairs_trial_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucketed trial on the signed order-line graph: ``trial, seed, cost, n_clusters, kept``."""
    return bucketed.run_bucketed_trials(signed_pairs(_lineitem(spark, tables_dir))).costs


COPURCHASE_GRAPH_SQL = COPURCHASE_SQL

SIGNED_PAIRS_GRAPH_SQL = SIGNED_PAIRS_SQL

COPURCHASE_TOP_CLUSTERS_SQL = bucketed_ctes(COPURCHASE_SQL, 5) + """
SELECT CAST(row_number() OVER (ORDER BY size DESC, cluster_id) AS INTEGER) AS pos, cluster_id, size
FROM (SELECT cluster_id, count(*) AS size FROM best GROUP BY cluster_id) s
ORDER BY size DESC, cluster_id LIMIT 10
"""

SIGNED_PAIRS_TRIAL_COSTS_SQL = bucketed_ctes(SIGNED_PAIRS_SQL, 5) + trial_costs_select()

BRAND_CLUSTERING_REPORT_SQL = f"""
WITH g AS ({COPURCHASE_SQL}),
v AS (SELECT src AS id FROM g UNION SELECT dst FROM g),
b AS (SELECT p_partkey AS id, TRY_CAST(regexp_extract(p_brand, '^Brand#(.*)$', 1) AS BIGINT) AS cluster_id
      FROM part WHERE p_partkey IN (SELECT id FROM v)),
r AS (SELECT * FROM b WHERE cluster_id IS NOT NULL),
chk AS (SELECT (SELECT count(*) FROM (SELECT id FROM r GROUP BY id HAVING count(*) > 1)) AS n_dup,
               (SELECT count(*) FROM v WHERE id NOT IN (SELECT id FROM r)) AS n_missing,
               (SELECT count(DISTINCT id) FROM r WHERE id NOT IN (SELECT id FROM v)) AS n_extra),
lab AS (SELECT a.cluster_id = c.cluster_id AS same FROM g JOIN r a ON a.id = g.src JOIN r c ON c.id = g.dst),
st AS (SELECT CASE WHEN n_dup > 0 THEN 'duplicate_vertex' WHEN n_missing + n_extra > 0 THEN 'vertex_mismatch'
                   ELSE 'ok' END AS status FROM chk)
SELECT status, (SELECT count(DISTINCT cluster_id) FROM r) AS n_clusters,
       CASE WHEN status = 'ok' THEN (SELECT count(*) FILTER (WHERE NOT same) FROM lab) END AS listed_cost,
       CASE WHEN status = 'ok' THEN CAST(
         (SELECT sum(n * (n - 1) // 2) FROM (SELECT count(*) AS n FROM r GROUP BY cluster_id))
         + (SELECT count(*) FROM lab) - 2 * (SELECT count(*) FILTER (WHERE same) FROM lab) AS BIGINT) END
         AS complete_cost
FROM st
"""
