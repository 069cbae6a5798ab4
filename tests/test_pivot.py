"""Parallel pivot clustering equals the sequential pivot scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signet.operators import metrics, pivot
from signet.plans.order_graphs import copurchase, signed_pairs

from conftest import labels_of
from models import pivot as pivot_model


def test_late_pivot_assigned_after_last_round(spark, edges_of, monkeypatch):
    rows = [(1, 2), (2, 3), (3, 5), (4, 5)]
    # with ranks equal to the ids, the scan order is by id
    monkeypatch.setattr(pivot, "rank_hash", lambda col, seed: F.col(col))
    got = labels_of(pivot.pivot_clustering(edges_of(rows)))
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 3}


def test_bridge_recovers_both_triangles(spark, edges_of):
    rows = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
    assert labels_of(pivot.pivot_clustering(edges_of(rows))) == {1: 3, 2: 3, 3: 3, 4: 5, 5: 5, 6: 5}


def test_no_pull_through_zero_negative_or_nan(spark, edges_of):
    rows = [(1, 2, 0.0), (2, 3, -1.0), (3, 4, float("nan"))]
    assert labels_of(pivot.pivot_clustering(edges_of(rows))) == {1: 1, 2: 2, 3: 3, 4: 4}


def test_round_limit_raises(spark, edges_of, monkeypatch):
    monkeypatch.setattr(pivot, "rank_hash", lambda col, seed: F.col(col))
    rows = [(i, i + 1) for i in range(1, 8)]
    with pytest.raises(pivot.RoundLimitError):
        pivot.pivot_clustering(edges_of(rows), max_rounds=1)


@pytest.mark.parametrize(
    "graph,expected",
    [(copurchase, (59, 3, 398, 609)), (signed_pairs, (86, 3, 253, 480))],
)
def test_order_graph_known_values(spark, data_root, graph, expected):
    li = spark.read.parquet(str(data_root / "sf0.001" / "lineitem.parquet"))
    g = graph(li)
    pivots, arcs, rounds = pivot.pivot_rounds(g)
    c = pivot.assign_to_pivots(pivots, arcs)
    s = metrics.clustering_summary(g, c).first()
    assert (s["n_clusters"], rounds, s["listed_cost"], s["complete_cost"]) == expected


edge_lists = st.lists(
    st.tuples(
        st.integers(0, 15),
        st.integers(0, 15),
        st.sampled_from([1.0, -1.0, 0.0, 2.0, float("nan"), None]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=edge_lists)
def test_matches_sequential_scan(spark, edges_of, rows):
    assert labels_of(pivot.pivot_clustering(edges_of(rows))) == pivot_model(rows)


def test_star_hub_takes_all_leaves_when_first(spark, edges_of, monkeypatch):
    monkeypatch.setattr(pivot, "rank_hash", lambda col, seed: F.col(col))
    rows = [(0, i) for i in range(1, 200)]
    got = labels_of(pivot.pivot_clustering(edges_of(rows)))
    assert set(got.values()) == {0}
