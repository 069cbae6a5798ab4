"""After every batch of arriving edges the pivot clusters equal a full run over all edges so far."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from models import pivot
from signet.operators import pivot as pivot_operator
from signet.streaming import pivot_upkeep as upkeep


def random_rows(pick: random.Random, n: int, m: int, hub: int) -> list[tuple]:
    """Edges of all signs over ``n`` vertices, with self-loops and repeats; a third of them start at ``hub``."""
    weights = [1.0, 2.0, None, 1.0, 0.0, -1.0, float("nan")]
    return [(hub if pick.random() < 0.33 else pick.randrange(n), pick.randrange(n), pick.choice(weights))
            for _ in range(m)]


def labels(spark, state) -> dict:
    return {r["id"]: r["cluster_id"] for r in upkeep.cluster_changes(spark, state).collect()}


def deliver(edges_of, rows, folder):
    edges_of(rows).coalesce(1).write.mode("append").parquet(str(folder))


def test_every_batch_equals_a_full_run(spark, edges_of, tmp_path):
    pick, state, arrived = random.Random(4), str(tmp_path / "state"), tmp_path / "arrived"
    rows = random_rows(pick, 60, 60, hub=7)
    upkeep.start_state(edges_of(rows), state)
    before = labels(spark, state)
    assert before == pivot(rows)
    for n, m in ((60, 3), (90, 80), (90, 0)):
        new = random_rows(pick, n, m, hub=61) + rows[:5]
        rows += new
        deliver(edges_of, new, arrived)
        upkeep.start_upkeep(spark, str(arrived), state).awaitTermination()
        assert labels(spark, state) == pivot(rows)
    old = {r["id"]: r["old_cluster_id"] for r in upkeep.cluster_changes(spark, state).collect()}
    assert old == {v: before.get(v) for v in pivot(rows)}


def test_a_stopped_batch_is_taken_up_again(spark, edges_of, tmp_path, monkeypatch):
    state, arrived = str(tmp_path / "state"), tmp_path / "arrived"
    first, later = [(1, 2, 1.0), (2, 3, 1.0)], [(3, 4, 1.0), (4, 1, 1.0), (5, 5, 1.0), (2, 1, 1.0)]
    upkeep.start_state(edges_of(first), state)
    deliver(edges_of, later, arrived)
    whole = upkeep.decide_again

    def stop(*args):
        raise RuntimeError("stopped after the arcs were written")

    monkeypatch.setattr(upkeep, "decide_again", stop)
    with pytest.raises(StreamingQueryException):
        upkeep.start_upkeep(spark, str(arrived), state).awaitTermination()
    monkeypatch.setattr(upkeep, "decide_again", whole)
    upkeep.start_upkeep(spark, str(arrived), state).awaitTermination()
    assert labels(spark, state) == pivot(first + later)


def test_start_finds_the_arcs_once(spark, edges_of, tmp_path, monkeypatch):
    calls = []
    find = pivot_operator.earlier_arcs
    for module in (pivot_operator, upkeep):
        monkeypatch.setattr(module, "earlier_arcs", lambda *args: calls.append(1) or find(*args))
    upkeep.start_state(edges_of([(1, 2), (2, 3), (4, 5)]), str(tmp_path))
    assert len(calls) == 1
    assert spark.read.parquet(f"{tmp_path}/arcs").count() == 3
