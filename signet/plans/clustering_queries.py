"""Clustering jobs over the signed graph ``signed_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signet.operators import bucketed, graph, metrics, pivot
from signet.plans.bucketed_sql import POSITIVE, bucketed_ctes, trial_costs_select
from signet.plans.tables import read_table, signed_edges, unsigned_edges
from signet.session import materialize, scratch_path
from signet.sources.parse import read_clustering
from signet.sources.sinks import write_clustering


def bucket_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gains of bucket 0 of trial 0 (seed 42): ``src_cluster, dst_cluster, n_pos, n_neg, gain``."""
    gains, _, _ = bucketed.first_round(signed_edges(spark, tables_dir), seed=42)
    return gains.select(
        "src_cluster", "dst_cluster",
        F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), F.col("gain").cast("bigint"),
    )


def bucket_best_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen move of each active cluster in bucket 0: ``src_cluster, dst_cluster, gain``."""
    _, moves, _ = bucketed.first_round(signed_edges(spark, tables_dir), seed=42)
    return moves.select("src_cluster", "dst_cluster", F.col("gain").cast("bigint"))


def bucket_apply_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after bucket 0 of trial 0: ``id, cluster_id``."""
    _, _, after = bucketed.first_round(signed_edges(spark, tables_dir), seed=42)
    return after


def bucketed_single_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bucketed trial at seed 42: ``id, cluster_id``."""
    return bucketed.bucketed_clustering(signed_edges(spark, tables_dir), seed=42)


def best_of_trials_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest of five bucketed trials (seeds 42-46): ``id, cluster_id``."""
    return bucketed.best_clustering(signed_edges(spark, tables_dir), trials=5, seed=42)


def skewed_star_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest of five bucketed trials of the star graph, vertices without edges included: ``id, cluster_id``."""
    edges = read_table(spark, tables_dir, "star_edges").select("src", "dst", "weight")
    verts = graph.vertices(edges).union(read_table(spark, tables_dir, "vertex_list").select("id"))
    return bucketed.best_clustering(edges, trials=5, seed=42, verts=verts)


def trial_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial: ``trial, seed, cost, n_clusters, kept``."""
    return bucketed.run_bucketed_trials(signed_edges(spark, tables_dir), trials=5, seed=42).costs


def trial_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both costs of every bucketed trial: ``trial, seed, n_clusters, largest,
    listed_cost, quality, complete_cost, kept``.

    Trials are chosen by the listed-edge cost; the complete-graph cost shows
    whether the kept trial also wins under the verifier's measure.
    """
    e = signed_edges(spark, tables_dir)
    run = bucketed.run_bucketed_trials(e, trials=5, seed=42)
    summary = metrics.clustering_summary(e, run.labels, ["trial"], run.totals)
    return run.costs.select("trial", "seed", "kept").join(summary, "trial", "left").select(
        "trial", "seed", "n_clusters", "largest", "listed_cost", "quality", "complete_cost", "kept"
    )


def pivot_round_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round of the seed-42 parallel pivot method on the graph: new pivots,
    undecided vertices and live arcs left, to watch the round bound."""
    return pivot.round_profile(signed_edges(spark, tables_dir), seed=42)


def pivot_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed-42 pivot clustering honouring weights: ``id, cluster_id``."""
    return pivot.pivot_clustering(signed_edges(spark, tables_dir), seed=42)


def algorithm_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucketed best-of-five against pivot: ``method, n_clusters, largest,
    listed_cost, quality, complete_cost``."""
    e = signed_edges(spark, tables_dir)
    cols = ["n_clusters", "largest", "listed_cost", "quality", "complete_cost"]
    run = bucketed.run_bucketed_trials(e, keep_pairs=True)
    b = run.summary(e).select(F.lit("bucketed").alias("method"), *cols)
    by_pivots = pivot.pivot_clustering(e)
    totals = materialize(run.pairs.totals(by_pivots), "pivot-totals")
    run.pairs.release()
    p = metrics.clustering_summary(e, by_pivots, totals=totals).select(F.lit("pivot").alias("method"), *cols)
    return b.unionByName(p)


def bucketed_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and both costs of the best-of-five clustering, as one row."""
    e = signed_edges(spark, tables_dir)
    s = bucketed.run_bucketed_trials(e).summary(e)
    return metrics.combine(
        [],
        [
            metrics.graph_stats(e),
            s.select("n_clusters", "listed_cost", "complete_cost"),
        ],
        {"n_vertices": "bigint", "n_edges": "bigint", "n_clusters": "bigint",
         "listed_cost": "bigint", "complete_cost": "bigint"},
    )


def run_bucketed_job(
    spark: SparkSession,
    edges: DataFrame,
    out_dir: str,
    trials: int = 5,
    seed: int = 42,
    batch_size: int | None = None,
) -> tuple[DataFrame, int]:
    """Cluster ``edges`` best-of-``trials`` and write ``id,cluster_id`` lines to
    ``out_dir`` (replaced). Returns the clustering and its number of clusters.

    The method is deterministic, so a rerun after a stop writes the same lines.
    """
    run = bucketed.run_bucketed_trials(edges, trials=trials, seed=seed, batch_size=batch_size)
    clustering = run.clustering()
    write_clustering(clustering, out_dir)
    n_clusters = run.costs.where("kept").select("n_clusters").first()
    return clustering, int(n_clusters[0]) if n_clusters else 0


def bucketed_clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the graph, write the labels as text and read them back: ``id, cluster_id``."""
    out = scratch_path(spark, "bucketed-clustering")
    run_bucketed_job(spark, signed_edges(spark, tables_dir), out)
    return read_clustering(spark, out)


def run_pivot_job(spark: SparkSession, edges: DataFrame, out_dir: str, seed: int = 42) -> dict:
    """Pivot-cluster ``edges`` (every row a positive edge, direction ignored),
    write ``id,cluster_id`` lines to exactly one part file in ``out_dir`` and
    return the summary: vertex and edge counts, quality (rows inside a cluster
    over all rows), cluster count and the ten largest clusters.
    """
    positive = edges.select("src", "dst", F.lit(1.0).alias("weight"))
    clustering = pivot.pivot_clustering(positive, seed=seed)
    write_clustering(clustering, out_dir, single_file=True)
    written = read_clustering(spark, out_dir)
    stats = metrics.graph_stats(positive).first()
    summary = metrics.clustering_summary(positive, written).first()
    top = metrics.top_clusters(written, k=10).collect()
    return {
        "n_vertices": stats["n_vertices"],
        "n_edges": stats["n_edges"],
        "quality": summary["quality"],
        "n_clusters": summary["n_clusters"],
        "top_clusters": [(r["cluster_id"], r["size"]) for r in top],
        "clustering": written,
    }


def pivot_clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot-cluster the graph as unsigned, write one label file, return ``id, cluster_id``."""
    out = scratch_path(spark, "pivot-clustering")
    return run_pivot_job(spark, unsigned_edges(spark, tables_dir), out)["clustering"]


_EDGES = "SELECT src, dst, weight FROM signed_edges"

BEST_OF_TRIALS_CLUSTERING_SQL = bucketed_ctes(_EDGES, 5) + "SELECT id, cluster_id FROM best"

SKEWED_STAR_CLUSTERING_SQL = bucketed_ctes("SELECT src, dst, weight FROM star_edges", 5) + """
SELECT id, cluster_id FROM best
UNION ALL SELECT DISTINCT id, id FROM vertex_list WHERE id NOT IN (SELECT id FROM best)
"""

BUCKETED_CLUSTERING_JOB_SQL = BEST_OF_TRIALS_CLUSTERING_SQL

BUCKETED_SINGLE_TRIAL_SQL = bucketed_ctes(_EDGES, 1) + "SELECT id, cluster_id FROM labels"

TRIAL_COSTS_SQL = bucketed_ctes(_EDGES, 5) + trial_costs_select()

BUCKETED_COST_REPORT_SQL = bucketed_ctes(_EDGES, 5) + f"""
, lab AS (SELECT e.src, e.dst, {POSITIVE} AS pos, a.cluster_id = b.cluster_id AS same
          FROM signed_edges e JOIN best a ON a.id = e.src JOIN best b ON b.id = e.dst),
  sz AS (SELECT cluster_id, count(*) AS n FROM best GROUP BY cluster_id)
SELECT (SELECT count(*) FROM best) AS n_vertices,
       (SELECT count(*) FROM signed_edges) AS n_edges,
       (SELECT count(*) FROM sz) AS n_clusters,
       (SELECT count(*) FILTER (WHERE same <> pos) FROM lab) AS listed_cost,
       CAST((SELECT sum(n * (n - 1) // 2) FROM sz) + (SELECT count(*) FROM lab)
            - 2 * (SELECT count(*) FILTER (WHERE same) FROM lab) AS BIGINT) AS complete_cost
"""

_FIRST_ROUND = f"""
WITH e AS (SELECT src, dst, CASE WHEN {POSITIVE} THEN 1 ELSE 0 END AS pos FROM signed_edges),
     a AS (SELECT src, dst, pos,
                  CAST(('0x' || substr(md5('42:' || CAST(src AS VARCHAR)), 1, 8)) AS BIGINT) * 13
                    // 8589934592 AS bucket FROM e),
     g AS (SELECT src AS src_cluster, dst AS dst_cluster, CAST(sum(pos) AS BIGINT) AS n_pos,
                  CAST(sum(1 - pos) AS BIGINT) AS n_neg, CAST(sum(2 * pos - 1) AS BIGINT) AS gain
           FROM a WHERE bucket = 0 GROUP BY src, dst),
     m AS (SELECT src_cluster, dst_cluster, gain FROM (
             SELECT *, row_number() OVER (PARTITION BY src_cluster ORDER BY gain DESC, dst_cluster) AS rn
             FROM g WHERE gain >= 0) r WHERE rn = 1),
     v AS (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges)
"""

BUCKET_GAINS_SQL = _FIRST_ROUND + "SELECT * FROM g"

BUCKET_BEST_MOVES_SQL = _FIRST_ROUND + "SELECT * FROM m"

BUCKET_APPLY_MOVES_SQL = _FIRST_ROUND + """
SELECT v.id, coalesce(m.dst_cluster, v.id) AS cluster_id FROM v LEFT JOIN m ON m.src_cluster = v.id
"""

TRIAL_SCORECARD_SQL = bucketed_ctes(_EDGES, 5) + f"""
, lab AS (SELECT l1.trial, e.weight, l1.cluster_id = l2.cluster_id AS same
          FROM signed_edges e JOIN labels l1 ON l1.id = e.src
          JOIN labels l2 ON l2.trial = l1.trial AND l2.id = e.dst),
  sz AS (SELECT trial, cluster_id, count(*) AS n FROM labels GROUP BY trial, cluster_id),
  st AS (SELECT trial, count(*) AS n_clusters, max(n) AS largest, sum(n * (n - 1) // 2) AS pairs
         FROM sz GROUP BY trial),
  le AS (SELECT trial, count(*) AS m, count(*) FILTER (WHERE same) AS m_in,
                count(*) FILTER (WHERE same <> {POSITIVE}) AS listed,
                count(*) FILTER (WHERE (same AND (weight IS NULL OR (NOT isnan(weight) AND weight > 0)))
                   OR (NOT same AND weight IS NOT NULL AND NOT isnan(weight) AND weight < 0)) AS agree
         FROM lab GROUP BY trial)
SELECT costs.trial, costs.seed, st.n_clusters, st.largest, CAST(le.listed AS BIGINT) AS listed_cost,
       coalesce(CAST(le.agree AS DOUBLE) / nullif(le.m, 0), 0.0) AS quality,
       CAST(st.pairs + le.m - 2 * le.m_in AS BIGINT) AS complete_cost,
       costs.trial = (SELECT trial FROM kept) AS kept
FROM costs JOIN st USING (trial) JOIN le USING (trial)
"""
