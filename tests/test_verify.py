"""Verifiers of clusterings and matchings on a path graph 1-2-3-4."""

from __future__ import annotations

import pytest

from signet.operators import graph, verify

PATH = [(1, 2), (2, 3), (3, 4)]


def rows_of(spark, pairs):
    return spark.createDataFrame([("s", a, b) for a, b in pairs], "solution STRING, id BIGINT, cluster_id BIGINT")


def verdict(spark, edges, pairs):
    r = verify.verify_clustering(edges, graph.vertices(edges), rows_of(spark, pairs)).first()
    return r["status"], r["disagreements"]


GOOD = [(1, 1), (2, 1), (3, 3), (4, 3)]


@pytest.mark.parametrize(
    "pairs,expected",
    [
        (GOOD, ("ok", 1)),
        (GOOD + [(1, 1)], ("duplicate_vertex", None)),
        (GOOD[:3], ("vertex_mismatch", None)),
        (GOOD + [(9, 1)], ("vertex_mismatch", None)),
        ([(1, 1), (1, 2)], ("duplicate_vertex", None)),
    ],
)
def test_clustering_verdicts(spark, edges_of, pairs, expected):
    assert verdict(spark, edges_of(PATH), pairs) == expected


def test_null_labels_are_dropped_before_checks(spark, edges_of):
    rows = spark.createDataFrame(
        [("s", 1, 1), ("s", 2, 1), ("s", 3, 3), ("s", 4, 3), ("s", 4, None)],
        "solution STRING, id BIGINT, cluster_id BIGINT",
    )
    e = edges_of(PATH)
    assert verify.verify_clustering(e, graph.vertices(e), rows).first()["status"] == "ok"
    assert verify.valid_clusterings(graph.vertices(e), rows).count() == 0


def test_mismatch_rows(spark, edges_of):
    e = edges_of(PATH)
    got = sorted(tuple(r) for r in verify.vertex_set_mismatch(graph.vertices(e), rows_of(spark, GOOD[:3] + [(9, 1), (9, 2)])).collect())
    assert got == [("s", 4, "missing"), ("s", 9, "extra")]


def test_quarantine_reasons(spark, edges_of):
    e = edges_of(PATH)
    rows = spark.createDataFrame(
        [("s", 1, None), ("s", 9, 1), ("s", 2, 1), ("s", 2, 1), ("s", 3, 3)],
        "solution STRING, id BIGINT, cluster_id BIGINT",
    )
    got = sorted((r["id"], r["reason"] or "") for r in verify.solution_quarantine(graph.vertices(e), rows).collect())
    assert got == [(1, "null_cluster"), (2, "duplicate"), (2, "duplicate"), (3, ""), (9, "not_in_graph")]


def match(spark, edges, pairs):
    m = spark.createDataFrame([("m", a, b) for a, b in pairs], "solution STRING, src BIGINT, dst BIGINT")
    r = verify.verify_matching(edges, m).first()
    return (r["status"], r["size"]) if r else None


@pytest.mark.parametrize(
    "pairs,expected",
    [
        ([(2, 1), (3, 4)], ("ok", 2)),
        ([(1, 2)], ("ok", 1)),
        ([(1, 2), (2, 1)], ("duplicate_edge", None)),
        ([(1, 4)], ("not_subset", None)),
        ([(1, 2), (2, 3)], ("not_matching", None)),
    ],
)
def test_matching_verdicts(spark, edges_of, pairs, expected):
    assert match(spark, edges_of(PATH), pairs) == expected


def test_self_pair_is_not_a_matching(spark, edges_of):
    assert match(spark, edges_of(PATH + [(1, 1)]), [(1, 1)]) == ("not_matching", None)


def test_empty_matching_is_ok(spark, edges_of):
    m = spark.createDataFrame([], "src BIGINT, dst BIGINT")
    r = verify.verify_matching(edges_of(PATH), m, key=None).first()
    assert (r["status"], r["size"]) == ("ok", 0)


def test_edge_profile(spark, edges_of):
    rows = [(1, 2, 1.0), (2, 1, -1.0), (3, 3, 0.0), (4, 5, -0.0), (5, 6, float("nan")), (6, 7, None),
            (7, 8, float("inf")), (8, 9, float("-inf"))]
    p = verify.edge_profile(edges_of(rows)).first().asDict()
    assert p == {"n_rows": 8, "n_null": 1, "n_positive": 2, "n_zero": 2, "n_negative": 2, "n_nan": 1,
                 "n_self_loops": 1, "n_repeated_pairs": 1}
