"""Every query with reference SQL returns what the SQL returns, on stored tables.

A query function ``name`` in a plans module is paired with the constant
``NAME_SQL`` in the same module. The SQL runs in DuckDB over views named after
the tables; rows are compared as multisets.
"""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pytest

from signet.plans import (
    graph_queries,
    solution_queries,
)

FOLDERS = ["sf0.001", "odd"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder: Path, sql: str):
    con = duckdb.connect()
    for p in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def exact(folder: Path, sql: str):
    return duck(folder, sql)[1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_counts_within_bounds(spark, data_root, folder):
    tables = data_root / folder
    r = graph_queries.approx_graph_stats(spark, str(tables)).first()
    (n_vertices, n_edges), = exact(tables, graph_queries.GRAPH_STATS_SQL)
    assert r["n_edges"] == n_edges
    assert abs(r["n_vertices_est"] - n_vertices) <= 0.05 * n_vertices
    est = {row["solution"]: row["n_clusters_est"]
           for row in solution_queries.approx_cluster_count(spark, str(tables)).collect()}
    for solution, n in exact(tables, solution_queries.CLUSTER_COUNT_SQL):
        assert abs(est[solution] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_degree_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    tables = data_root / folder
    r = graph_queries.approx_degree_quantiles(spark, str(tables)).first()
    degrees = sorted(d for _, d in exact(tables, graph_queries.VERTEX_DEGREES_SQL))
    n = len(degrees)
    assert r["n_vertices"] == n and r["max_degree"] == degrees[-1]
    for q, d in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        assert d in degrees
        assert sum(1 for x in degrees if x <= d) >= (q - 0.01) * n
        assert sum(1 for x in degrees if x < d) <= (q + 0.01) * n
