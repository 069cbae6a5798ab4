"""Checks of submitted matchings ``matched_pairs`` against ``signed_edges``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signet.operators import verify
from signet.plans.tables import matched_pairs, signed_edges


def duplicate_matched_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs listed more than once per matching: ``solution, src, dst, n``."""
    return verify.duplicate_matched_edges(matched_pairs(spark, tables_dir))


def foreign_matched_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched pairs that are not graph edges: ``solution, src, dst``."""
    return verify.foreign_matched_edges(signed_edges(spark, tables_dir), matched_pairs(spark, tables_dir))


def overmatched_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices used two or more times: ``solution, id, degree``."""
    return verify.overmatched_vertices(matched_pairs(spark, tables_dir))


def verify_matching_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per matching: ``solution, status, n_duplicate, n_foreign, n_overmatched, size``."""
    return verify.verify_matching(signed_edges(spark, tables_dir), matched_pairs(spark, tables_dir))


_CANON = "(SELECT solution, least(src, dst) AS src, greatest(src, dst) AS dst FROM matched_pairs)"
_GRAPH = "(SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM signed_edges)"

DUPLICATE_MATCHED_EDGES_SQL = f"""
SELECT solution, src, dst, count(*) AS n FROM {_CANON} c GROUP BY solution, src, dst HAVING count(*) > 1
"""

FOREIGN_MATCHED_EDGES_SQL = f"""
SELECT DISTINCT c.solution, c.src, c.dst FROM {_CANON} c
WHERE NOT EXISTS (SELECT 1 FROM {_GRAPH} g WHERE g.src = c.src AND g.dst = c.dst)
"""

OVERMATCHED_VERTICES_SQL = """
SELECT solution, id, count(*) AS degree FROM (
  SELECT solution, src AS id FROM matched_pairs UNION ALL SELECT solution, dst FROM matched_pairs) x
GROUP BY solution, id HAVING count(*) >= 2
"""

VERIFY_MATCHING_JOB_SQL = f"""
WITH p AS (SELECT solution, src, dst, count(*) AS n FROM {_CANON} c GROUP BY solution, src, dst),
g AS {_GRAPH},
ps AS (SELECT p.solution, count(*) FILTER (WHERE n > 1) AS n_duplicate,
              count(*) FILTER (WHERE g.src IS NULL) AS n_foreign, sum(n) AS n_rows
       FROM p LEFT JOIN g ON g.src = p.src AND g.dst = p.dst GROUP BY p.solution),
vs AS (SELECT solution, count(*) FILTER (WHERE d >= 2) AS n_overmatched FROM (
         SELECT solution, id, count(*) AS d FROM (
           SELECT solution, src AS id FROM matched_pairs UNION ALL SELECT solution, dst FROM matched_pairs) x
         GROUP BY solution, id) y GROUP BY solution),
st AS (SELECT ps.solution, n_duplicate, n_foreign, coalesce(n_overmatched, 0) AS n_overmatched, n_rows,
              CASE WHEN n_duplicate > 0 THEN 'duplicate_edge' WHEN n_foreign > 0 THEN 'not_subset'
                   WHEN coalesce(n_overmatched, 0) > 0 THEN 'not_matching' ELSE 'ok' END AS status
       FROM ps LEFT JOIN vs USING (solution))
SELECT solution, status, CAST(n_duplicate AS BIGINT) AS n_duplicate, CAST(n_foreign AS BIGINT) AS n_foreign,
       CAST(n_overmatched AS BIGINT) AS n_overmatched,
       CASE WHEN status = 'ok' THEN CAST(n_rows AS BIGINT) END AS size
FROM st
"""
