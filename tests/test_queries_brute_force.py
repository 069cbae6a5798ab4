"""Queries without reference SQL, checked against brute force or round trips."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from signet.plans import clustering_queries, order_queries
from signet.plans.order_graphs import copurchase
from signet.plans.tables import signed_edges
from signet.sources.parse import strict_edges

from models import complete_cost, listed_cost, pivot as pivot_model, positive

FOLDERS = ["sf0.001", "odd"]


def rows_of(df):
    return [(r["src"], r["dst"], r["weight"]) for r in df.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_pivot_clustering_equals_sequential_scan(spark, data_root, folder):
    tables = str(data_root / folder)
    rows = rows_of(signed_edges(spark, tables))
    got = {r["id"]: r["cluster_id"] for r in clustering_queries.pivot_clustering(spark, tables).collect()}
    assert got == pivot_model(rows)


def test_pivot_job_treats_every_row_as_positive(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = [(s, d, 1.0) for s, d, _ in rows_of(signed_edges(spark, tables))]
    got = {r["id"]: r["cluster_id"] for r in clustering_queries.pivot_clustering_job(spark, tables).collect()}
    assert got == pivot_model(rows)


def test_copurchase_pivot_report(spark, data_root):
    tables = str(data_root / "sf0.001")
    g = rows_of(copurchase(spark.read.parquet(f"{tables}/lineitem.parquet")))
    labels = pivot_model(g)
    sizes = Counter(labels.values())
    r = order_queries.copurchase_pivot_report(spark, tables).first()
    assert (r["n_clusters"], r["largest"]) == (len(sizes), max(sizes.values()))
    assert r["listed_cost"] == listed_cost(g, labels)
    assert r["complete_cost"] == complete_cost(g, labels)


def test_algorithm_comparison_pivot_row(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = rows_of(signed_edges(spark, tables))
    labels = pivot_model(rows)
    got = {r["method"]: r for r in clustering_queries.algorithm_comparison(spark, tables).collect()}
    p = got["pivot"]
    assert p["n_clusters"] == len(set(labels.values()))
    assert p["listed_cost"] == listed_cost(rows, labels)
    assert p["complete_cost"] == complete_cost(rows, labels)
    agree = sum(
        1 for s, d, w in rows
        if (labels[s] == labels[d] and (w is None or (not math.isnan(w) and w > 0)))
        or (labels[s] != labels[d] and w is not None and not math.isnan(w) and w < 0)
    )
    assert abs(p["quality"] - agree / len(rows)) < 1e-12
    assert set(got) == {"bucketed", "pivot"}


def test_models_agree_on_positive_rule():
    assert positive(None) and positive(0.0) and positive(-0.0) and not positive(float("nan"))


def test_pivot_round_profile_adds_up(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = rows_of(signed_edges(spark, tables))
    prof = clustering_queries.pivot_round_profile(spark, tables).orderBy("round").collect()
    assert [r["round"] for r in prof] == list(range(1, len(prof) + 1))
    assert sum(r["new_pivots"] for r in prof) == len(set(pivot_model(rows).values()))
    undecided = [r["undecided"] for r in prof]
    assert undecided == sorted(undecided, reverse=True) and undecided[-1] == 0
