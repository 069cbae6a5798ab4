"""Jobs that write outputs: reruns, quarantines and the clustering verdicts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from signet.operators import bucketed, graph, pivot, verify
from signet.plans import clustering_queries, graph_queries, solution_queries
from signet.plans.tables import signed_edges, solution_rows
from signet.sources import parse
from signet.streaming.ingest import write_parsed


def part_lines(folder: Path) -> list[str]:
    lines = []
    for p in sorted(folder.iterdir()):
        if p.name.startswith("part-"):
            lines += p.read_text().splitlines()
    return sorted(lines)


def test_bucketed_job_rerun_writes_the_same_lines(spark, data_root, tmp_path):
    edges = signed_edges(spark, str(data_root / "sf0.001"))
    out = tmp_path / "labels"
    _, n1 = clustering_queries.run_bucketed_job(spark, edges, str(out))
    first = part_lines(out)
    _, n2 = clustering_queries.run_bucketed_job(spark, edges, str(out))
    assert part_lines(out) == first and n1 == n2
    assert len(first) == graph.vertices(edges).count()
    assert n1 == len({line.split(",")[1] for line in first})


def test_pivot_job_writes_one_file_and_reports(spark, data_root, tmp_path):
    edges = signed_edges(spark, str(data_root / "sf0.001"))
    out = tmp_path / "pivot"
    report = clustering_queries.run_pivot_job(spark, edges, str(out))
    assert len([p for p in out.iterdir() if p.name.startswith("part-")]) == 1
    assert report["n_edges"] == edges.count()
    assert report["n_vertices"] == len(part_lines(out))
    assert len(report["top_clusters"]) == min(10, report["n_clusters"])
    sizes = [s for _, s in report["top_clusters"]]
    assert sizes == sorted(sizes, reverse=True)


def test_clustering_methods_pass_the_verifier(spark, data_root):
    edges = signed_edges(spark, str(data_root / "sf0.001"))
    verts = graph.vertices(edges)
    for c in (
        bucketed.best_clustering(edges),
        bucketed.bucketed_clustering(edges),
        pivot.pivot_clustering(edges),
    ):
        r = verify.verify_clustering(edges, verts, c, key=None).first()
        assert r["status"] == "ok"


def test_solution_quarantine_tables(spark, data_root, tmp_path):
    tables = str(data_root / "odd")
    edges, rows = signed_edges(spark, tables), solution_rows(spark, tables)
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    solution_queries.write_solution_quarantine(spark, edges, rows, clean, bad)
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(bad).where(F.col("reason").isNotNull()).count()
    assert n_clean + n_bad == rows.count()
    assert spark.read.parquet(clean).groupBy("solution", "id").count().where("count > 1").count() == 0


def test_simplified_graph_is_stable(spark, edges_of, tmp_path):
    rows = [(2, 1, 1.0), (1, 2, -3.0), (1, 3, float("nan")), (3, 1, -1.0), (3, 1, None), (4, 4, 1.0), (5, 1, -0.0)]
    simple, report = graph_queries.run_simplify_job(edges_of(rows), str(tmp_path / "simple"))
    want = {(1, 2, 1.0, 1, 1), (1, 3, -1.0, 1, 2), (1, 5, 1.0, 1, 0)}
    assert {tuple(r) for r in simple.collect()} == want
    assert report == {"n_self_loops": 1, "n_mixed_pairs": 2}
    again = graph.simplify_graph(parse.read_weighted_edges(spark, str(tmp_path / "simple")))
    assert {tuple(r)[:3] for r in again.collect()} == {r[:3] for r in want}
