"""Command-line jobs over text exports.

    python -m signet bucketed <edges> <out_dir> [--trials 5] [--seed 42] [--batch-size N]
    python -m signet pivot <edges> <out_dir> [--seed 42]
    python -m signet verify-clustering <edges> <clustering>
    python -m signet verify-matching <edges> <matching>
    python -m signet compact <in_dir> <out_dir> [--num-files N]

Inputs are directories (or files) of headerless comma-separated part files;
``bucketed`` reads ``src,dst[,weight]`` lines, the others read two ids per
line. Every job prints its report as one JSON line. The cluster must name a
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from signet.operators import graph, verify
from signet.plans.clustering_queries import run_bucketed_job, run_pivot_job
from signet.session import build_session
from signet.sources.parse import read_clustering, read_edges, read_matching, read_weighted_edges
from signet.sources.sinks import compact_parts
from signet.streaming.ingest import start_edge_ingest


def _bucketed(spark: SparkSession, a) -> dict:
    _, n_clusters = run_bucketed_job(
        spark, read_weighted_edges(spark, a.edges), a.out_dir, trials=a.trials, seed=a.seed,
        batch_size=a.batch_size,
    )
    return {"n_clusters": n_clusters}


def _pivot(spark: SparkSession, a) -> dict:
    report = run_pivot_job(spark, read_edges(spark, a.edges), a.out_dir, seed=a.seed)
    report.pop("clustering")
    return report


def _verify_clustering(spark: SparkSession, a) -> dict:
    edges = read_edges(spark, a.edges)
    rows = read_clustering(spark, a.clustering)
    r = verify.verify_clustering(edges, graph.vertices(edges), rows, key=None).first()
    return {k: r[k] for k in ("status", "n_duplicate", "n_missing", "n_extra", "disagreements")}


def _verify_matching(spark: SparkSession, a) -> dict:
    r = verify.verify_matching(read_edges(spark, a.edges), read_matching(spark, a.matching), key=None).first()
    return {k: r[k] for k in ("status", "n_duplicate", "n_foreign", "n_overmatched", "size")}


def _compact(spark: SparkSession, a) -> dict:
    compact_parts(spark, a.in_dir, a.out_dir, a.num_files)
    return {"out_dir": a.out_dir}


def _ingest(spark: SparkSession, a) -> dict:
    start_edge_ingest(
        spark, a.source, f"{a.out_dir}/edges", f"{a.out_dir}/quarantine", f"{a.out_dir}/checkpoint",
        weighted_dirs=a.weighted_dir,
    ).awaitTermination()
    return {"out_dir": a.out_dir}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="signet", description="Correlation clustering jobs on Spark")
    sub = p.add_subparsers(dest="job", required=True)
    b = sub.add_parser("bucketed", help="rank-bucketed greedy clustering, best of several trials")
    b.add_argument("edges")
    b.add_argument("out_dir")
    b.add_argument("--trials", type=int, default=5)
    b.add_argument("--seed", type=int, default=42)
    b.add_argument("--batch-size", type=int, default=None, help="trials that share rounds")
    b.set_defaults(run=_bucketed)
    v = sub.add_parser("pivot", help="seeded random-pivot clustering")
    v.add_argument("edges")
    v.add_argument("out_dir")
    v.add_argument("--seed", type=int, default=42)
    v.set_defaults(run=_pivot)
    c = sub.add_parser("verify-clustering", help="check a clustering and count its disagreements")
    c.add_argument("edges")
    c.add_argument("clustering")
    c.set_defaults(run=_verify_clustering)
    m = sub.add_parser("verify-matching", help="check that a set of edges is a matching")
    m.add_argument("edges")
    m.add_argument("matching")
    m.set_defaults(run=_verify_matching)
    k = sub.add_parser("compact", help="merge part files in order")
    k.add_argument("in_dir")
    k.add_argument("out_dir")
    k.add_argument("--num-files", type=int, default=None, help="default: as many as the input needs")
    k.set_defaults(run=_compact)
    i = sub.add_parser("ingest", help="add newly arrived edge lines to an edge table and a quarantine")
    i.add_argument("source", help="folder of Parquet line records: path, line_no, value")
    i.add_argument("out_dir", help="keeps both tables and the progress; use it again to go on")
    i.add_argument("--weighted-dir", action="append",
                   help="export directory whose lines carry weights (may repeat; default: all)")
    i.set_defaults(run=_ingest)
    args = p.parse_args(argv)
    spark = build_session(app_name=f"signet-{args.job}")
    print(json.dumps(args.run(spark, args), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
