"""Checks and scores of submitted clusterings ``solution_rows`` of ``signed_edges``.

Scores are given only for valid submissions: no null label, no id listed
twice, and the listed ids exactly the graph vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signet.operators import graph, metrics, verify
from signet.plans.tables import read_table, signed_edges, solution_rows
from signet.session import materialize, release, scratch_path, store
from signet.sources.sinks import named_by_folder, write_clustering

KEY = ["solution"]


def _inputs(spark: SparkSession, tables_dir: str):
    e = signed_edges(spark, tables_dir)
    return e, graph.vertices(e), solution_rows(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str):
    e, v, rows = _inputs(spark, tables_dir)
    return e, verify.valid_clusterings(v, rows)


def duplicate_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids listed more than once per solution: ``solution, id, n``."""
    return verify.duplicate_assignments(solution_rows(spark, tables_dir))


def vertex_set_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing graph vertices and extra listed ids per solution: ``solution, id, kind``."""
    _, v, rows = _inputs(spark, tables_dir)
    return verify.vertex_set_mismatch(v, rows)


def solution_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split submitted rows into accepted ones and rejected ones with the reason.

    Writes ``clean`` and ``quarantine`` under ``out_dir`` (the scratch folder by
    default) and returns both as one: ``solution, id, cluster_id, reason``.
    """
    e, _, rows = _inputs(spark, tables_dir)
    out = out_dir or scratch_path(spark, "solution-quarantine")
    write_solution_quarantine(spark, e, rows, f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean").withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{out}/quarantine"))


def write_solution_quarantine(
    spark: SparkSession, edges: DataFrame, rows: DataFrame, clean_path: str, quarantine_path: str
) -> None:
    """Write accepted rows to a clean clustering table and rejected rows, with
    their reason, to a quarantine table (both Parquet, replaced)."""
    judged = store(verify.solution_quarantine(graph.vertices(edges), rows), "judged-rows")
    accepted = F.col("reason").isNull()
    judged.df.where(accepted).drop("reason").write.mode("overwrite").parquet(clean_path)
    judged.df.where(~accepted).write.mode("overwrite").parquet(quarantine_path)
    release(judged)


def clustering_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid solution: ``n_clusters, largest, listed_cost, quality, complete_cost``."""
    e, valid = _valid(spark, tables_dir)
    return metrics.clustering_summary(e, valid, KEY).select(
        "solution", "n_clusters", "largest", "listed_cost", "quality", "complete_cost"
    )


def cluster_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of each size per solution: ``solution, size, n_clusters``."""
    return metrics.cluster_size_histogram(solution_rows(spark, tables_dir), KEY)


def cluster_disagreement_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed cost per cluster of each valid solution."""
    e, valid = _valid(spark, tables_dir)
    return metrics.cluster_disagreement_breakdown(e, valid, KEY)


def attach_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every graph vertex with its labels per solution, or its own id: ``solution, id, cluster_id``."""
    _, v, rows = _inputs(spark, tables_dir)
    return graph.attach_clusters_per_key(v, rows, "solution")


def labelled_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge rows with both endpoints' labels per solution."""
    e = signed_edges(spark, tables_dir)
    rows = solution_rows(spark, tables_dir).where(F.col("cluster_id").isNotNull())
    return graph.label_edges(e, rows, KEY)


def verify_clustering_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per solution: ``solution, status, n_duplicate, n_missing, n_extra, disagreements``."""
    e, v, rows = _inputs(spark, tables_dir)
    return verify.verify_clustering(e, v, rows)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per cluster: ``solution, cluster_id, size``."""
    return metrics.cluster_sizes(solution_rows(spark, tables_dir), KEY)


def cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels per solution: ``solution, n_clusters``."""
    return metrics.cluster_count(solution_rows(spark, tables_dir), KEY)


def approx_cluster_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% rsd) of distinct labels: ``solution, n_clusters_est``."""
    return solution_rows(spark, tables_dir).groupBy("solution").agg(
        F.approx_count_distinct("cluster_id", 0.01).cast("double").alias("n_clusters_est")
    )


def top_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest clusters per solution: ``solution, pos, cluster_id, size``."""
    return metrics.top_clusters(solution_rows(spark, tables_dir), KEY, k=10)


def edge_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed-edge cost per valid solution: ``solution, cost``."""
    e, valid = _valid(spark, tables_dir)
    return metrics.edge_disagreements(e, valid, KEY)


def agreement_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of agreeing rows per valid solution: ``solution, agreements, n_edges, quality``."""
    e, valid = _valid(spark, tables_dir)
    return metrics.agreement_ratio(e, valid, KEY)


def internal_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge ends staying inside the cluster: ``solution, id, internal_degree``."""
    e, valid = _valid(spark, tables_dir)
    return metrics.internal_degrees(e, valid, KEY)


def vertex_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-vertex complete-graph disagreements of each valid solution."""
    e, valid = _valid(spark, tables_dir)
    return metrics.vertex_disagreements(e, valid, KEY)


def total_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete-graph cost per valid solution: ``solution, disagreements``."""
    e, valid = _valid(spark, tables_dir)
    return metrics.total_disagreements(e, valid, KEY)


def _written_lines(spark: SparkSession, tables_dir: str, single_file: bool) -> DataFrame:
    out = scratch_path(spark, "clustering-lines")
    write_clustering(solution_rows(spark, tables_dir), out, single_file, partition_by="solution")
    return spark.read.schema("value STRING, solution STRING").text(out).select(
        named_by_folder("solution").alias("solution"), "value")


def write_clustering_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each solution as parallel ``id,cluster_id`` part files; return the lines read back."""
    return _written_lines(spark, tables_dir, single_file=False)


def write_clustering_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each solution as one ``id,cluster_id`` part file; return the lines read back."""
    return _written_lines(spark, tables_dir, single_file=True)


def repair_clustering_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Make every submitted clustering valid: ``solution, id, cluster_id, repair``.

    Writes one folder of ``id,cluster_id`` lines per solution under ``out_dir``,
    the scratch folder by default.
    """
    _, verts, rows = _inputs(spark, tables_dir)
    verts = verts.union(read_table(spark, tables_dir, "vertex_list").select("id"))
    repaired = materialize(verify.repair_clustering(verts, rows), "repaired")
    out = out_dir or scratch_path(spark, "repaired-lines")
    write_clustering(repaired.drop("repair"), out, partition_by="solution")
    return repaired


REPAIR_CLUSTERING_JOB_SQL = """
WITH v AS (SELECT id FROM vertex_list UNION SELECT src FROM signed_edges UNION SELECT dst FROM signed_edges),
r AS (SELECT solution, id, min(cluster_id) AS label, count(DISTINCT cluster_id) AS n FROM solution_rows
      WHERE cluster_id IS NOT NULL GROUP BY solution, id)
SELECT s.solution, v.id, CASE WHEN r.n = 1 THEN r.label ELSE v.id END AS cluster_id,
       CASE WHEN r.n IS NULL THEN 'missing' WHEN r.n > 1 THEN 'conflict' END AS repair
FROM (SELECT DISTINCT solution FROM solution_rows) s CROSS JOIN v
LEFT JOIN r ON r.solution = s.solution AND r.id = v.id
"""

_POS = "(weight IS NULL OR (NOT isnan(weight) AND weight >= 0))"
_LINK = "(weight IS NULL OR (NOT isnan(weight) AND weight > 0))"
_NEG = "(weight IS NOT NULL AND NOT isnan(weight) AND weight < 0)"

_VALID = """
WITH v AS (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges),
valid AS (
  SELECT solution FROM solution_rows GROUP BY solution
  HAVING count(*) FILTER (WHERE cluster_id IS NULL) = 0
     AND count(*) = count(DISTINCT id)
     AND count(DISTINCT id) = (SELECT count(*) FROM v)
     AND count(DISTINCT id) FILTER (WHERE id IN (SELECT id FROM v)) = (SELECT count(*) FROM v)),
vr AS (SELECT solution, id, cluster_id FROM solution_rows WHERE solution IN (SELECT solution FROM valid)),
lab AS (SELECT a.solution, e.src, e.dst, e.weight, a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster
        FROM signed_edges e JOIN vr a ON a.id = e.src JOIN vr b ON b.solution = a.solution AND b.id = e.dst),
sz AS (SELECT solution, cluster_id, count(*) AS size FROM vr GROUP BY solution, cluster_id)
"""

DUPLICATE_ASSIGNMENTS_SQL = """
SELECT solution, id, count(*) AS n FROM solution_rows WHERE cluster_id IS NOT NULL
GROUP BY solution, id HAVING count(*) > 1
"""

VERTEX_SET_MISMATCH_SQL = """
WITH v AS (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges),
r AS (SELECT DISTINCT solution, id FROM solution_rows WHERE cluster_id IS NOT NULL)
SELECT s.solution, v.id, 'missing' AS kind
FROM (SELECT DISTINCT solution FROM solution_rows) s CROSS JOIN v
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.solution = s.solution AND r.id = v.id)
UNION ALL
SELECT solution, id, 'extra' FROM r WHERE id NOT IN (SELECT id FROM v)
"""

SOLUTION_QUARANTINE_SQL = """
WITH v AS (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges),
d AS (SELECT solution, id FROM solution_rows
      WHERE cluster_id IS NOT NULL AND id IN (SELECT id FROM v)
      GROUP BY solution, id HAVING count(*) > 1)
SELECT r.solution, r.id, r.cluster_id,
       CASE WHEN r.cluster_id IS NULL THEN 'null_cluster'
            WHEN r.id NOT IN (SELECT id FROM v) THEN 'not_in_graph'
            WHEN EXISTS (SELECT 1 FROM d WHERE d.solution = r.solution AND d.id = r.id) THEN 'duplicate'
       END AS reason
FROM solution_rows r
"""

CLUSTERING_SCORECARD_SQL = _VALID + f"""
SELECT s.solution, s.n_clusters, s.largest,
       CAST(coalesce(l.listed_cost, 0) AS BIGINT) AS listed_cost,
       coalesce(CAST(l.agreements AS DOUBLE) / nullif(l.m, 0), 0.0) AS quality,
       CAST(s.pairs + coalesce(l.m, 0) - 2 * coalesce(l.m_in, 0) AS BIGINT) AS complete_cost
FROM (SELECT solution, count(*) AS n_clusters, max(size) AS largest,
             sum(size * (size - 1) // 2) AS pairs FROM sz GROUP BY solution) s
LEFT JOIN (SELECT solution, count(*) AS m,
                  count(*) FILTER (WHERE src_cluster = dst_cluster) AS m_in,
                  count(*) FILTER (WHERE (src_cluster = dst_cluster) <> {_POS}) AS listed_cost,
                  count(*) FILTER (WHERE ({_LINK} AND src_cluster = dst_cluster)
                                      OR ({_NEG} AND src_cluster <> dst_cluster)) AS agreements
           FROM lab GROUP BY solution) l USING (solution)
"""

CLUSTER_SIZE_HISTOGRAM_SQL = """
SELECT solution, size, count(*) AS n_clusters FROM (
  SELECT solution, cluster_id, count(DISTINCT id) AS size FROM solution_rows
  WHERE cluster_id IS NOT NULL GROUP BY solution, cluster_id) c
GROUP BY solution, size
"""

CLUSTER_DISAGREEMENT_BREAKDOWN_SQL = _VALID + f"""
, contrib AS (
  SELECT solution, src_cluster AS cluster_id, 1 AS inside, CASE WHEN {_POS} THEN 0 ELSE 1 END AS ineg,
         0 AS boundary, 0 AS bpos FROM lab WHERE src_cluster = dst_cluster
  UNION ALL
  SELECT solution, src_cluster, 0, 0, 1, CASE WHEN {_POS} THEN 1 ELSE 0 END FROM lab
  WHERE src_cluster <> dst_cluster
  UNION ALL
  SELECT solution, dst_cluster, 0, 0, 1, CASE WHEN {_POS} THEN 1 ELSE 0 END FROM lab
  WHERE src_cluster <> dst_cluster)
SELECT sz.solution, sz.cluster_id, sz.size,
       CAST(coalesce(sum(inside), 0) AS BIGINT) AS inside,
       CAST(coalesce(sum(ineg), 0) AS BIGINT) AS inside_negative,
       CAST(coalesce(sum(boundary), 0) AS BIGINT) AS boundary,
       CAST(coalesce(sum(bpos), 0) AS BIGINT) AS boundary_positive
FROM sz LEFT JOIN contrib c ON c.solution = sz.solution AND c.cluster_id = sz.cluster_id
GROUP BY sz.solution, sz.cluster_id, sz.size
"""

ATTACH_CLUSTERS_SQL = """
WITH v AS (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges),
r AS (SELECT solution, id, cluster_id FROM solution_rows
      WHERE cluster_id IS NOT NULL AND id IN (SELECT id FROM v))
SELECT s.solution, v.id, coalesce(r.cluster_id, v.id) AS cluster_id
FROM (SELECT DISTINCT solution FROM solution_rows) s CROSS JOIN v
LEFT JOIN r ON r.solution = s.solution AND r.id = v.id
"""

LABELLED_EDGES_SQL = """
WITH r AS (SELECT solution, id, cluster_id FROM solution_rows WHERE cluster_id IS NOT NULL)
SELECT a.solution, e.src, e.dst, e.weight, a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster
FROM signed_edges e JOIN r a ON a.id = e.src JOIN r b ON b.solution = a.solution AND b.id = e.dst
"""

VERIFY_CLUSTERING_JOB_SQL = """
WITH v AS (SELECT src AS id FROM signed_edges UNION SELECT dst FROM signed_edges),
r AS (SELECT solution, id, cluster_id FROM solution_rows WHERE cluster_id IS NOT NULL),
ids AS (SELECT solution, id, count(*) AS n, id IN (SELECT id FROM v) AS in_graph FROM r GROUP BY solution, id),
chk AS (SELECT s.solution,
          coalesce((SELECT count(*) FROM ids WHERE ids.solution = s.solution AND n > 1), 0) AS n_duplicate,
          (SELECT count(*) FROM v) - coalesce((SELECT count(*) FROM ids
             WHERE ids.solution = s.solution AND in_graph), 0) AS n_missing,
          coalesce((SELECT count(*) FROM ids WHERE ids.solution = s.solution AND NOT in_graph), 0) AS n_extra
        FROM (SELECT DISTINCT solution FROM solution_rows) s),
st AS (SELECT *, CASE WHEN n_duplicate > 0 THEN 'duplicate_vertex'
                      WHEN n_missing + n_extra > 0 THEN 'vertex_mismatch' ELSE 'ok' END AS status FROM chk),
okr AS (SELECT r.* FROM r JOIN st USING (solution) WHERE st.status = 'ok'),
sc AS (SELECT solution,
         (SELECT sum(n * (n - 1) // 2) FROM (SELECT count(*) AS n FROM okr o2
            WHERE o2.solution = s.solution GROUP BY cluster_id)) AS pairs
       FROM (SELECT DISTINCT solution FROM okr) s),
mm AS (SELECT a.solution, count(*) AS m, count(*) FILTER (WHERE a.cluster_id = b.cluster_id) AS m_in
       FROM signed_edges e JOIN okr a ON a.id = e.src JOIN okr b ON b.solution = a.solution AND b.id = e.dst
       GROUP BY a.solution)
SELECT st.solution, st.status, CAST(st.n_duplicate AS BIGINT) AS n_duplicate,
       CAST(st.n_missing AS BIGINT) AS n_missing, CAST(st.n_extra AS BIGINT) AS n_extra,
       CASE WHEN st.status = 'ok'
            THEN CAST(coalesce(sc.pairs, 0) + coalesce(mm.m, 0) - 2 * coalesce(mm.m_in, 0) AS BIGINT)
       END AS disagreements
FROM st LEFT JOIN sc USING (solution) LEFT JOIN mm USING (solution)
"""

CLUSTER_SIZES_SQL = """
SELECT solution, cluster_id, count(DISTINCT id) AS size FROM solution_rows
WHERE cluster_id IS NOT NULL GROUP BY solution, cluster_id
"""

CLUSTER_COUNT_SQL = """
SELECT solution, count(DISTINCT cluster_id) AS n_clusters FROM solution_rows GROUP BY solution
"""

TOP_CLUSTERS_SQL = """
SELECT solution, pos, cluster_id, size FROM (
  SELECT solution, cluster_id, size,
         CAST(row_number() OVER (PARTITION BY solution ORDER BY size DESC, cluster_id) AS INTEGER) AS pos
  FROM (SELECT solution, cluster_id, count(DISTINCT id) AS size FROM solution_rows
        WHERE cluster_id IS NOT NULL GROUP BY solution, cluster_id) c) r
WHERE pos <= 10
"""

EDGE_DISAGREEMENTS_SQL = _VALID + f"""
SELECT solution, count(*) FILTER (WHERE (src_cluster = dst_cluster) <> {_POS}) AS cost
FROM lab GROUP BY solution
"""

AGREEMENT_RATIO_SQL = _VALID + f"""
SELECT solution,
       count(*) FILTER (WHERE ({_LINK} AND src_cluster = dst_cluster)
                           OR ({_NEG} AND src_cluster <> dst_cluster)) AS agreements,
       count(*) AS n_edges,
       coalesce(CAST(count(*) FILTER (WHERE ({_LINK} AND src_cluster = dst_cluster)
                           OR ({_NEG} AND src_cluster <> dst_cluster)) AS DOUBLE) / nullif(count(*), 0), 0.0)
         AS quality
FROM lab GROUP BY solution
"""

_INTERNAL = """
, inside AS (SELECT solution, id, count(*) AS k FROM (
    SELECT solution, src AS id FROM lab WHERE src_cluster = dst_cluster
    UNION ALL SELECT solution, dst FROM lab WHERE src_cluster = dst_cluster) x GROUP BY solution, id)
"""

INTERNAL_DEGREES_SQL = _VALID + _INTERNAL + """
SELECT vr.solution, vr.id, CAST(coalesce(inside.k, 0) AS BIGINT) AS internal_degree
FROM vr LEFT JOIN inside ON inside.solution = vr.solution AND inside.id = vr.id
"""

VERTEX_DISAGREEMENTS_SQL = _VALID + _INTERNAL + """
, deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM signed_edges
          UNION ALL SELECT dst FROM signed_edges) x GROUP BY id)
SELECT vr.solution, vr.id, vr.cluster_id, sz.size, CAST(coalesce(deg.degree, 0) AS BIGINT) AS degree,
       CAST(coalesce(inside.k, 0) AS BIGINT) AS internal_degree,
       CAST((sz.size - 1 - coalesce(inside.k, 0)) + (coalesce(deg.degree, 0) - coalesce(inside.k, 0))
            AS BIGINT) AS disagreements
FROM vr JOIN sz ON sz.solution = vr.solution AND sz.cluster_id = vr.cluster_id
LEFT JOIN deg ON deg.id = vr.id
LEFT JOIN inside ON inside.solution = vr.solution AND inside.id = vr.id
"""

TOTAL_DISAGREEMENTS_SQL = _VALID + """
SELECT s.solution, CAST(s.pairs + coalesce(l.m, 0) - 2 * coalesce(l.m_in, 0) AS BIGINT) AS disagreements
FROM (SELECT solution, sum(size * (size - 1) // 2) AS pairs FROM sz GROUP BY solution) s
LEFT JOIN (SELECT solution, count(*) AS m, count(*) FILTER (WHERE src_cluster = dst_cluster) AS m_in
           FROM lab GROUP BY solution) l USING (solution)
"""

WRITE_CLUSTERING_LINES_SQL = """
SELECT solution, CAST(id AS VARCHAR) || ',' || coalesce(CAST(cluster_id AS VARCHAR), '') AS value
FROM solution_rows
"""
