"""Local search, matchings, pieces, bounds and comparisons against plain versions on small random graphs."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from signet.operators.compare import compare_clusterings
from signet.operators.components import connected_pieces, pieces_but_smallest
from signet.operators.consensus import consensus_clustering, split_clusters
from signet.operators.lower_bound import disagreement_bound, disjoint_bad_triangles, pair_nets
from signet.operators.matching import maximal_matching, repair_matchings, repaired_and_sound, submitted_graph
from signet.operators.verify import verify_matching

NAN = float("nan")


def graph(seed: int, n: int, m: int, hub: bool = False) -> list[tuple]:
    pick = random.Random(seed)
    ends = lambda: (0 if hub and pick.random() < 0.4 else pick.randrange(n), pick.randrange(n))
    return [(*ends(), pick.choice([1.0, 2.5, None, 0.0, -0.0, -1.0, -3.0, NAN])) for _ in range(m)]


def positive(w) -> bool:
    return w is None or w >= 0


def cost(edges, labels) -> int:
    return sum((labels[a] == labels[b]) != positive(w) for a, b, w in edges)


def as_dict(df) -> dict:
    return {r[0]: r[1] for r in df.collect()}


@pytest.mark.parametrize("seed,n,m,hub", [(1, 40, 60, False), (2, 80, 300, True), (3, 5, 0, False)])
def test_matching_is_valid_and_maximal(spark, edges_of, seed, n, m, hub):
    rows = graph(seed, n, m, hub)
    edges = edges_of(rows)
    matched = maximal_matching(edges)
    pairs = {tuple(r) for r in matched.collect()}
    used = [v for pair in pairs for v in pair]
    assert len(used) == len(set(used)) and all(a < b for a, b in pairs)
    assert all(a == b or a in used or b in used for a, b, _ in rows)
    assert pairs <= {(min(a, b), max(a, b)) for a, b, _ in rows}
    if pairs:
        assert verify_matching(edges, matched, key=None).first()["status"] == "ok"
    again = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight").union(edges).repartition(6)
    assert {tuple(r) for r in maximal_matching(again).collect()} == pairs


def pieces_of(ids, links) -> dict:
    piece = {v: v for v in ids}
    for _ in ids:
        for a, b in links:
            piece[a] = piece[b] = min(piece[a], piece[b])
    return piece


def test_pieces_match_a_plain_search(spark):
    path = [("path", i, i + 1) for i in range(60)] + [("tree", i, i // 2) for i in range(1, 64)]
    pick = random.Random(1)
    loose = [("loose", pick.randrange(90), pick.randrange(90)) for _ in range(60)]
    links = path + loose + [("star", 1000 - i, 1000) for i in range(50)] + [("self", 3, 3)]
    got = {}
    for k, v, piece in connected_pieces(spark.createDataFrame(links, "k STRING, a INT, b INT"), ["k"]).collect():
        got.setdefault(k, {})[v] = piece
    for k in ("path", "tree", "loose", "star"):
        within = [(a, b) for name, a, b in links if name == k and a != b]
        assert got[k] == pieces_of({v for link in within for v in link}, within)
    assert "self" not in got


def test_ids_that_name_a_piece_are_not_carried_along(spark):
    links = [(2, 1), (2, 3), (2, 3), (7, 8), (9, 9), (5, 4), (4, 6), (6, 1)]
    got = pieces_but_smallest(spark.createDataFrame(links, "a BIGINT, b BIGINT"))
    assert sorted(tuple(r) for r in got.collect()) == [(2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (8, 7)]


def test_clusters_are_split_where_no_positive_row_holds_them(spark, edges_of):
    edges = edges_of([(1, 2, 1.0), (2, 3, -1.0), (3, 4, 0.0), (4, 5, NAN), (6, 1, None), (6, 5, 1.0)])
    rows = [("a", v, 7) for v in (1, 2, 3, 4, 5, 5, 99)] + [("a", 6, 8), ("a", 1, 8), ("b", 1, None), ("b", 2, 1)]
    got = split_clusters(edges, spark.createDataFrame(rows, "solution STRING, id BIGINT, cluster_id BIGINT"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", 7, 1, 1), ("a", 7, 2, 1), ("a", 7, 3, 3), ("a", 7, 4, 3), ("a", 7, 5, 5), ("a", 7, 99, 99),
        ("a", 8, 6, 1), ("a", 8, 1, 1), ("b", 1, 2, 2)}


def test_consensus_keeps_what_most_trials_keep(spark, edges_of):
    labels = {1: [1, 1, 1, 5, 1], 2: [1, 1, 1, 6, 2], 3: [1, 1, 3, 7, 2], 4: [1, 1, 1, 5, 1], 5: [8, 8, 8, 8, 8]}
    rows = [(t, v, c) for v, cs in labels.items() for t, c in enumerate(cs)]
    trials = spark.createDataFrame(rows, "trial INT, id BIGINT, cluster_id BIGINT")
    edges = edges_of([(2, 1, -1.0), (2, 3, 1.0), (3, 4, 1.0), (5, 5, 1.0)])
    assert as_dict(consensus_clustering(edges, trials, 5)) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def cheapest(edges, ids) -> int:
    """The lowest cost over all ways to group a few vertices."""
    def groupings(rest, n):
        if not rest:
            yield {}
            return
        for more in groupings(rest[1:], n):
            for c in range(max(more.values(), default=-1) + 2):
                yield {**more, rest[0]: c}
    return min(cost(edges, g) for g in groupings(list(ids), 0))


@pytest.mark.parametrize("seed", range(4))
def test_bound_never_exceeds_the_best_clustering(edges_of, seed):
    rows = graph(seed, 7, 45, hub=seed % 2 == 1)
    nets = pair_nets(edges_of(rows)).cache()
    triangles = disjoint_bad_triangles(nets)
    found = [tuple(r) for r in triangles.collect()]
    assert disagreement_bound(nets, triangles) <= cheapest(rows, {v for a, b, _ in rows for v in (a, b)})
    net = {(r["a"], r["b"]): r["n_pos"] - r["n_neg"] for r in nets.collect()}
    sides = lambda a, b, c: [tuple(sorted(p)) for p in ((a, b), (a, c), (b, c))]
    used = [p for a, b, c, _ in found for p in sides(a, b, c)]
    assert len(used) == len(set(used))
    for a, b in itertools.combinations(range(7), 2):
        for c in set(range(7)) - {a, b}:
            ab, ac, bc = (net.get(p, 0) for p in sides(a, b, c))
            if ab < 0 < min(ac, bc):
                assert set(sides(a, b, c)) & set(used)
    assert all(v == min(abs(net[p]) for p in sides(a, b, c)) and net[a, b] < 0 for a, b, c, v in found)


def test_comparison_matches_a_count_over_pairs(spark):
    pick = random.Random(6)
    rows = [(s, v, pick.randrange(k) + off) for s, k, off in (("b", 3, 0), ("a", 4, 50), ("C", 1, 9)) for v in range(30)]
    rows += [("a", 1, None), ("a", 2, 777), ("b", 99, 1), ("empty", 1, None), rows[5], rows[5]]
    got = {(r[0], r[1]): r for r in compare_clusterings(
        spark.createDataFrame(rows, "solution STRING, id BIGINT, cluster_id BIGINT")).collect()}
    seen: dict = {}
    for s, v, c in rows:
        seen.setdefault(s, {})
        if c is not None:
            seen[s].setdefault(v, set()).add(c)
    assert set(got) == set(itertools.combinations(sorted(seen), 2))
    for (a, b), r in got.items():
        ids = [v for v in seen[a] if len(seen[a][v]) == 1 and len(seen[b].get(v, ())) == 1]
        both = [(seen[a][x] == seen[a][y], seen[b][x] == seen[b][y]) for x, y in itertools.combinations(ids, 2)]
        counts = [both.count(k) for k in ((True, True), (True, False), (False, True), (False, False))]
        assert list(r)[2:7] == [len(ids), *counts]
        if counts[1] == counts[2] == 0:
            assert r["adjusted_rand"] == 1.0
        else:
            in_a, in_b = counts[0] + counts[1], counts[0] + counts[2]
            chance = in_a * in_b / len(both)
            assert r["adjusted_rand"] == pytest.approx((counts[0] - chance) / ((in_a + in_b) / 2 - chance))


@pytest.mark.parametrize("seed,n,m,hub", [(1, 40, 70, False), (2, 90, 300, True), (5, 60, 75, False)])
def test_repaired_matchings_keep_sound_vertices_and_allow_no_trade(spark, edges_of, seed, n, m, hub):
    rows = graph(seed, n, m, hub)
    links = {(min(a, b), max(a, b)) for a, b, _ in rows if a != b}
    pick = random.Random(seed)
    listed = [("a", *pick.choice(rows)[:2]) for _ in range(25)] + [("b", b, a) for a, b in list(links)[:3]]
    listed += [("none", 1, 1), ("none", 500, 501), listed[0]]
    submitted = spark.createDataFrame(listed, "solution STRING, src BIGINT, dst BIGINT")
    got = [tuple(r) for r in repair_matchings(edges_of(rows), submitted).collect()]
    for name in ("a", "b", "none"):
        pairs = {(a, b) for s, a, b in got if s == name}
        used = {v for pair in pairs for v in pair}
        assert pairs <= links and len(used) == 2 * len(pairs) == 2 * sum(s == name for s, _, _ in got)
        valid = {(min(a, b), max(a, b)) for s, a, b in listed if s == name} & links
        times = [v for pair in valid for v in pair]
        assert all({a, b} <= used for a, b in valid if times.count(a) == times.count(b) == 1)
        free = {v: {w for link in links if v in link for w in link if w != v and w not in used} for v in range(n)}
        assert all(a in used or b in used for a, b in links)
        assert not any(x != y for u, v in pairs for x in free[u] for y in free[v])
    again = repair_matchings(edges_of(rows[::-1]).repartition(5), submitted.union(submitted).repartition(3))
    assert sorted(tuple(r) for r in again.collect()) == sorted(got)


def test_repair_trades_single_pairs_of_paths_for_two(spark, edges_of):
    rows = [(4 * i + k, 4 * i + k + 1, -1.0) for i in range(30) for k in range(3)]
    middle = [("m", 4 * i + 2, 4 * i + 1) for i in range(30)]
    got = repair_matchings(edges_of(rows), spark.createDataFrame(middle, "solution STRING, src BIGINT, dst BIGINT"))
    assert {tuple(r)[1:] for r in got.collect()} == {(4 * i + k, 4 * i + k + 1) for i in range(30) for k in (0, 2)}
    triangle = edges_of([(1, 2), (2, 3), (3, 1)])
    assert repair_matchings(triangle, got.limit(0)).count() == 0
    assert repair_matchings(edges_of([]), got).count() == 0


def test_one_pass_over_the_graph_finds_the_submitted_pairs(spark, edges_of):
    edges = edges_of([(1, 2, 1.0), (2, 1, -1.0), (2, 3, 1.0), (4, 4, 1.0), (5, 6, NAN)])
    listed = [("a", 2, 1), ("a", 1, 2), ("a", 3, 2), ("b", 2, 1), ("b", 6, 5), ("b", 4, 4), ("b", 7, 8)]
    submitted = spark.createDataFrame(listed, "solution STRING, src BIGINT, dst BIGINT")
    marked = {(r["src"], r["dst"]): sorted(r["listed"] or []) for r in submitted_graph(edges, submitted, "solution").collect()}
    assert marked == {(1, 2): ["a", "b"], (2, 3): ["a"], (5, 6): ["b"]}
    _, sound = repaired_and_sound(edges, submitted)
    assert sorted(tuple(r) for r in sound.collect()) == [("b", 1, 2), ("b", 5, 6)]
