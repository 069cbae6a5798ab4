"""Scores: both disagreement costs, agreement ratio and per-vertex breakdowns."""

from __future__ import annotations

from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from signet.operators import graph, metrics

BRIDGE = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]


def clustering(spark, labels: dict):
    return spark.createDataFrame(list(labels.items()), "id BIGINT, cluster_id BIGINT")


def summary(spark, edges, labels):
    return metrics.clustering_summary(edges, clustering(spark, labels)).first()


def per_vertex(spark, edges, labels):
    rows = metrics.vertex_disagreements(edges, clustering(spark, labels)).collect()
    return {r["id"]: r["disagreements"] for r in rows}


def test_bridge_two_triangles(spark, edges_of):
    e = edges_of(BRIDGE)
    labels = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
    s = summary(spark, e, labels)
    assert (s["listed_cost"], s["complete_cost"]) == (1, 1)
    assert abs(s["quality"] - 6 / 7) < 1e-12
    assert per_vertex(spark, e, labels) == {1: 0, 2: 0, 3: 1, 4: 1, 5: 0, 6: 0}


def test_bridge_singletons_and_one_cluster(spark, edges_of):
    e = edges_of(BRIDGE)
    single = {v: v for v in range(1, 7)}
    s = summary(spark, e, single)
    assert (s["listed_cost"], s["quality"], s["complete_cost"]) == (7, 0.0, 7)
    assert per_vertex(spark, e, single) == {1: 2, 2: 2, 3: 3, 4: 3, 5: 2, 6: 2}
    one = {v: 0 for v in range(1, 7)}
    s = summary(spark, e, one)
    assert (s["listed_cost"], s["quality"], s["complete_cost"]) == (0, 1.0, 8)
    assert per_vertex(spark, e, one) == {1: 3, 2: 3, 3: 2, 4: 2, 5: 3, 6: 3}


def test_repeats_and_self_loops_can_go_negative(spark, edges_of):
    s = summary(spark, edges_of([(1, 2), (2, 1)]), {1: 0, 2: 0})
    assert (s["listed_cost"], s["quality"], s["complete_cost"]) == (0, 1.0, -1)
    s = summary(spark, edges_of([(1, 1)]), {1: 0})
    assert (s["listed_cost"], s["quality"], s["complete_cost"]) == (0, 1.0, -1)
    assert per_vertex(spark, edges_of([(1, 1)]), {1: 0}) == {1: -2}


def test_zero_and_nan_weights(spark, edges_of):
    s = summary(spark, edges_of([(1, 2, 0.0)]), {1: 0, 2: 0})
    assert (s["listed_cost"], s["quality"], s["complete_cost"]) == (0, 0.0, 0)
    s = summary(spark, edges_of([(1, 2, float("nan"))]), {1: 0, 2: 0})
    assert (s["listed_cost"], s["quality"], s["complete_cost"]) == (1, 0.0, 0)


def test_empty_graph(spark, edges_of):
    s = metrics.clustering_summary(edges_of([]), clustering(spark, {})).first()
    assert (s["listed_cost"], s["quality"], s["complete_cost"]) == (0, 0.0, 0)
    g = metrics.graph_stats(edges_of([])).first()
    assert (g["n_vertices"], g["n_edges"]) == (0, 0)


def test_degrees_count_self_loops_twice(spark, edges_of):
    d = {r["id"]: (r["degree"], r["in_degree"], r["out_degree"])
         for r in metrics.degrees(edges_of([(1, 1), (1, 2), (1, 2)])).collect()}
    assert d == {1: (4, 1, 3), 2: (2, 2, 0)}


def test_breakdown_sums_to_listed_cost(spark, edges_of):
    rows = [(1, 2), (2, 3, -1.0), (3, 4), (4, 1, -2.0), (1, 1, -1.0), (2, 4)]
    labels = {1: 0, 2: 0, 3: 1, 4: 1}
    b = metrics.cluster_disagreement_breakdown(edges_of(rows), clustering(spark, labels)).collect()
    total = sum(r["inside_negative"] for r in b) + sum(r["boundary_positive"] for r in b) / 2
    assert total == summary(spark, edges_of(rows), labels)["listed_cost"]


simple_graphs = st.sets(
    st.tuples(st.integers(0, 9), st.integers(0, 9)).filter(lambda p: p[0] < p[1]), max_size=25
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=simple_graphs, k=st.integers(1, 4))
def test_complete_cost_is_pair_count_on_simple_graphs(spark, edges_of, pairs, k):
    rows = sorted(pairs)
    e = edges_of(rows)
    verts = sorted({v for p in rows for v in p})
    labels = {v: v % k for v in verts}
    s = summary(spark, e, labels)
    edge_set = set(rows)
    brute = 0
    for a, b in combinations(verts, 2):
        linked = (a, b) in edge_set
        same = labels[a] == labels[b]
        brute += int(linked != same)
    assert s["complete_cost"] == brute
    assert sum(per_vertex(spark, e, labels).values()) == 2 * brute
    if rows:
        assert abs(s["quality"] - (1 - s["listed_cost"] / len(rows))) < 1e-12
    single = summary(spark, e, {v: v for v in verts})
    assert single["complete_cost"] == len(rows)


def test_attach_clusters_falls_back_to_own_id(spark):
    verts = spark.createDataFrame([(1,), (2,), (3,)], "id BIGINT")
    labels = spark.createDataFrame([(1, 10), (1, 11), (9, 5)], "id BIGINT, cluster_id BIGINT")
    got = sorted(tuple(r) for r in graph.attach_clusters(verts, labels).collect())
    assert got == [(1, 10), (1, 11), (2, 2), (3, 3)]
