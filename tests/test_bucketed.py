"""Bucketed greedy clustering: round semantics, trials and agreement with a model."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from signet.operators import bucketed, metrics
from signet.plans.order_graphs import copurchase

from conftest import labels_of
from models import best_of_trials, bucketed as bucketed_model, listed_cost


def state_edges(edges, state):
    """Pair counts with the buckets that a given state names for the sources."""
    src_bucket = state.selectExpr("trial", "id AS src", "bucket")
    return bucketed.sign_counts(edges).join(src_bucket, "src").select(
        "trial", "bucket", "src", "dst", "n_pos", "n_neg"
    )


def one_trial_with_buckets(spark, edges, buckets):
    state = spark.createDataFrame(
        [(0, v, b, v) for v, b in buckets.items()], "trial INT, id BIGINT, bucket INT, cluster_id BIGINT"
    )
    tedges = state_edges(edges, state)
    final = bucketed.rounds_from_state(
        lambda b: tedges.where(f"bucket = {b}").drop("bucket"), state, max(buckets.values()) + 1
    )
    return labels_of(final.df)


def test_swap_is_simultaneous(spark, edges_of):
    e = edges_of([(1, 2), (2, 1)])
    assert labels_of(bucketed.bucketed_clustering(e, alpha=1)) == {1: 2, 2: 1}


def test_chain_moves_one_hop(spark, edges_of):
    e = edges_of([(1, 2), (2, 3)])
    assert labels_of(bucketed.bucketed_clustering(e, alpha=1)) == {1: 2, 2: 3, 3: 3}


def test_followers_move_with_their_label(spark, edges_of):
    e = edges_of([(1, 2), (2, 3)])
    assert one_trial_with_buckets(spark, e, {1: 0, 2: 1, 3: 2}) == {1: 3, 2: 3, 3: 3}


def test_zero_gain_still_moves(spark, edges_of):
    e = edges_of([(1, 2), (1, 2, -1.0)])
    assert labels_of(bucketed.bucketed_clustering(e, alpha=1)) == {1: 2, 2: 2}


def test_zero_weight_is_positive(spark, edges_of):
    e = edges_of([(1, 2, 0.0)])
    assert labels_of(bucketed.bucketed_clustering(e, alpha=1)) == {1: 2, 2: 2}


def test_only_the_sign_counts_and_ties_go_to_smaller_label(spark, edges_of):
    e = edges_of([(1, 2, 0.1), (1, 3, 100.0)])
    labels = labels_of(bucketed.bucketed_clustering(e, alpha=1))
    assert labels == {1: 2, 2: 2, 3: 3}
    assert metrics.edge_disagreements(e, bucketed.bucketed_clustering(e, alpha=1)).first()[0] == 1


def test_out_star_follows_direction(spark, edges_of):
    e = edges_of([(0, 1), (0, 2), (0, 3)])
    labels = labels_of(bucketed.bucketed_clustering(e, alpha=1))
    assert labels == {0: 1, 1: 1, 2: 2, 3: 3}


def test_in_star_becomes_one_cluster(spark, edges_of):
    e = edges_of([(i, 0) for i in range(1, 11)])
    c = bucketed.bucketed_clustering(e, alpha=1)
    assert set(labels_of(c).values()) == {0}
    assert metrics.total_disagreements(e, c).first()[0] == 45


def test_nan_and_null_weights(spark, edges_of):
    e = edges_of([(1, 2, float("nan")), (3, 4, None)])
    labels = labels_of(bucketed.bucketed_clustering(e, alpha=1))
    assert labels == {1: 1, 2: 2, 3: 4, 4: 4}


def test_bridge_trials(spark, edges_of):
    rows = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
    run = bucketed.run_bucketed_trials(edges_of(rows))
    costs = [r["cost"] for r in run.costs.orderBy("trial").collect()]
    assert costs == [0, 2, 0, 2, 2]
    assert run.best_trial == 0
    assert set(labels_of(run.clustering()).values()) == {6}


def test_empty_graph_keeps_trial_zero(spark, edges_of):
    run = bucketed.run_bucketed_trials(edges_of([]))
    assert run.best_trial == 0
    assert run.clustering().count() == 0
    assert [r["cost"] for r in run.costs.collect()] == [0] * 5


def test_copurchase_known_values(spark, data_root):
    li = spark.read.parquet(str(data_root / "sf0.001" / "lineitem.parquet"))
    run = bucketed.run_bucketed_trials(copurchase(li))
    costs = [r["cost"] for r in run.costs.orderBy("trial").collect()]
    assert costs == [424, 421, 416, 386, 430]
    assert run.best_trial == 3
    c = run.clustering()
    assert metrics.cluster_count(c).first()[0] == 49
    assert metrics.top_clusters(c, k=1).first()["size"] == 19
    assert metrics.total_disagreements(copurchase(li), c).first()[0] == 860


edge_lists = st.lists(
    st.tuples(
        st.integers(-3, 12),
        st.integers(-3, 12),
        st.sampled_from([1.0, -1.0, 0.0, -0.0, 0.5, -2.5, float("nan"), None]),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=edge_lists)
def test_matches_sequential_model(spark, edges_of, rows):
    e = edges_of(rows)
    expected, costs = best_of_trials(rows)
    run = bucketed.run_bucketed_trials(e)
    assert labels_of(run.clustering()) == expected
    got = [r["cost"] for r in run.costs.orderBy("trial").collect()]
    assert got == costs
    assert min(got) == listed_cost(rows, expected)


def test_single_trial_matches_model_with_other_alpha(spark, edges_of):
    rows = [(i, (i * 7) % 23, 1.0 if i % 3 else -1.0) for i in range(60)]
    got = labels_of(bucketed.bucketed_clustering(edges_of(rows), alpha=Fraction(1, 4), seed=7))
    assert got == bucketed_model(rows, seed=7, alpha=Fraction(1, 4))


def test_partition_count_does_not_change_result(spark, edges_of):
    rows = [(i % 17, (i * 5) % 19, 1.0 if i % 4 else -1.0) for i in range(80)]
    a = labels_of(bucketed.best_clustering(edges_of(rows)))
    b = labels_of(bucketed.best_clustering(edges_of(rows).repartition(7)))
    assert a == b


def test_rounds_leave_only_the_last_table(spark, edges_of):
    from pathlib import Path

    from signet.session import checkpoint_root

    root = Path(checkpoint_root(spark).replace("file:", ""))
    before = {p.name for p in root.iterdir()}
    bucketed.bucketed_clustering(edges_of([(1, 2), (2, 3), (3, 1), (4, 5)]))
    made = [p for p in root.iterdir() if p.name not in before]
    assert len([p for p in made if p.name.startswith("signet-labels-")]) == 1
    assert not [p for p in made if p.name.startswith("signet-pair-counts-")]


def test_null_endpoint_raises(spark):
    import pytest

    e = spark.createDataFrame([(1, None, 1.0)], "src BIGINT, dst BIGINT, weight DOUBLE")
    with pytest.raises(Exception, match="null dst"):
        bucketed.best_clustering(e)


def test_hub_holding_a_third_of_rows(spark, edges_of):
    import random

    rng = random.Random(7)
    n = 1500
    rows = [(i, 0, 1.0) for i in range(1, n + 1)]
    rows += [(rng.randint(1, n), rng.randint(1, n), rng.choice([1.0, -1.0, 0.0])) for _ in range(2 * n)]
    expected, costs = best_of_trials(rows)
    run = bucketed.run_bucketed_trials(edges_of(rows).repartition(6))
    assert labels_of(run.clustering()) == expected
    assert [r["cost"] for r in run.costs.orderBy("trial").collect()] == costs


def test_batches_of_trials_give_the_same_result(spark, edges_of):
    rows = [(i % 23, (i * 7) % 29, 1.0 if i % 5 else -1.0) for i in range(120)]
    whole = bucketed.run_bucketed_trials(edges_of(rows))
    batched = bucketed.run_bucketed_trials(edges_of(rows), batch_size=2)
    assert [tuple(r) for r in whole.costs.orderBy("trial").collect()] == [
        tuple(r) for r in batched.costs.orderBy("trial").collect()
    ]
    assert labels_of(whole.clustering()) == labels_of(batched.clustering())


MIXED = [(i % 23, (i * 7) % 29, [1.0, -1.0, 0.0, float("nan"), None][i % 5]) for i in range(120)]


def test_pairs_are_stored_once_for_all_trials(spark, edges_of):
    state, pairs = bucketed.run_rounds(edges_of(MIXED), [42, 43, 44])
    assert pairs.df.count() == len({(a, b) for a, b, _ in MIXED})
    assert state.df.count() == 3 * len({v for a, b, _ in MIXED for v in (a, b)})


def test_trials_are_scored_like_any_clustering(spark, edges_of):
    edges = edges_of(MIXED)
    run = bucketed.run_bucketed_trials(edges, trials=2)
    expected = metrics.edge_agreement_totals(edges, run.labels, ["trial"])
    assert sorted(map(tuple, run.totals.collect())) == sorted(map(tuple, expected.collect()))
    assert run.summary(edges).collect() == metrics.clustering_summary(edges, run.clustering()).collect()


def test_rows_of_a_heavy_source_are_dealt_by_label(spark, edges_of):
    rows = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(1, 300)]
    pairs = bucketed.sign_counts(edges_of(rows))
    spread = bucketed.spread_of(pairs, trials=5, n_buckets=7)
    assert spread.heavy == (0,)
    labelled = pairs.selectExpr("0 AS trial", "src AS src_cluster", "n_pos AS gain", "dst AS dst_cluster")
    parts = bucketed.cluster_gains(labelled, spread).where("src_cluster = 0").select("part").distinct().count()
    assert parts > 10
    moves = [bucketed.best_moves(bucketed.cluster_gains(labelled, s)) for s in (spread, bucketed.Spread(tasks=9))]
    assert sorted(map(tuple, moves[0].collect())) == sorted(map(tuple, moves[1].collect()))


def test_small_rows_are_not_gathered_in_fewer_tasks_than_asked(spark, edges_of):
    pairs = bucketed.sign_counts(edges_of([(i, i + 1) for i in range(300)]))
    labelled = pairs.selectExpr("0 AS trial", "src AS src_cluster", "n_pos AS gain", "dst AS dst_cluster")
    gains = bucketed.cluster_gains(labelled, bucketed.Spread(tasks=3))
    assert gains.select(F.spark_partition_id()).distinct().count() >= 3


def test_the_cost_of_the_kept_trial_is_known_without_another_pass(spark, edges_of):
    edges = edges_of(MIXED)
    run = bucketed.run_bucketed_trials(edges, trials=2)
    assert run.best_cost() == metrics.edge_disagreements(edges, run.clustering()).first()["cost"]
    assert bucketed.run_bucketed_trials(edges_of([]), trials=2).best_cost() == 0


def test_rows_of_a_hub_are_in_many_tasks_and_stay_there(spark, edges_of):
    edges = edges_of([(i, 0) for i in range(1, 300)] + [(i, i + 1) for i in range(1, 300)])
    pairs = bucketed.pairs_of(edges, [42])
    assert pairs.spread.hubs == (0,)
    placed = pairs.df.withColumn("task", F.spark_partition_id())
    assert placed.where("dst = 0").select("task").distinct().count() > 1
    labels = spark.range(0, 301).selectExpr("0 AS trial", "id", "id % 7 AS cluster_id")
    found = bucketed.with_labels(placed, "dst", "src", labels, 1, pairs.spread.pair_tasks, pairs.spread.hubs)
    assert found.where("dst_c0 = dst % 7").count() == 598
    assert found.where(F.spark_partition_id() != F.col("task")).count() == 0
    pairs.release()


def test_kept_pairs_score_any_clustering(spark, edges_of):
    edges = edges_of(MIXED)
    run = bucketed.run_bucketed_trials(edges, trials=2, keep_pairs=True)
    clustering = run.clustering().selectExpr("id", "id % 3 AS cluster_id")
    assert run.pairs.totals(clustering).collect() == metrics.edge_agreement_totals(edges, clustering).collect()
    run.pairs.release()
