"""Seeded random-pivot correlation clustering, run as parallel rounds.

The sequential method scans vertices in a seeded random order ``(h, id)``; an
unassigned vertex becomes a pivot and takes every unassigned positive
neighbour. A vertex is therefore a pivot exactly when no earlier positive
neighbour is a pivot: the pivots are the lexicographically first independent
set of the positive graph in that order, and every other vertex belongs to its
earliest pivot neighbour.

The rounds compute that set in parallel: every undecided vertex with no
earlier undecided neighbour becomes a pivot, and pivots and their neighbours
leave the undecided set. Members are assigned only after the last round,
because a pivot confirmed in a later round can still be the earliest pivot
neighbour of a vertex removed earlier. The number of rounds is logarithmic in
the graph size with high probability, and every round decides at least the
earliest undecided vertex, so the loop always ends. A caller may set a round
limit, which raises instead of returning a partial answer.

Only arcs from a vertex to an *earlier* neighbour are kept (the earliest pivot
neighbour of a non-pivot is always earlier than it), and arcs whose ends are
decided are dropped every round, so later rounds get cheaper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.functions.columns import links, rank_hash
from signet.operators.graph import checked_edges, vertices as vertex_set
from signet.session import Stored, materialize, release, store

DEFAULT_SEED = 42


class RoundLimitError(RuntimeError):
    """Raised when the pivot rounds do not finish within the round limit."""


def _earlier(h_a, id_a, h_b, id_b):
    """True when (h_a, id_a) comes before (h_b, id_b)."""
    return (h_a < h_b) | ((h_a == h_b) & (id_a < id_b))


def earlier_arcs(edges: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Arcs ``(v, u, h_u)`` from each vertex to each earlier positive neighbour.

    Repeated rows are merged first, so each pair is hashed once.
    """
    pairs = edges.where(links("weight") & (F.col("src") != F.col("dst"))).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ranked = pairs.select("a", "b", rank_hash("a", seed).alias("h_a"), rank_hash("b", seed).alias("h_b"))
    a_first = _earlier(F.col("h_a"), F.col("a"), F.col("h_b"), F.col("b"))
    return ranked.select(
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.least("h_a", "h_b").alias("h_u"),
    )


def _within(arcs: DataFrame, ids: DataFrame) -> DataFrame:
    """Arcs whose two ends are both among ``ids``."""
    ids = ids.select("id")
    return arcs.join(ids.withColumnRenamed("id", "v"), "v", "left_semi").join(
        ids.withColumnRenamed("id", "u"), "u", "left_semi"
    )


def _run_rounds(
    edges: DataFrame,
    seed: int,
    verts: DataFrame | None,
    max_rounds: int | None,
    profile: list | None = None,
    known_arcs: Stored | None = None,
) -> tuple[list[Stored], Stored, int]:
    """Find the pivots. Returns the stored pivots of each round, the stored
    earlier-neighbour arcs and the number of rounds.

    Each round stores its new pivots, the undecided vertices and the live arcs,
    and deletes the previous round's undecided and live tables. When
    ``profile`` is a list, each round appends ``(round, new_pivots,
    undecided, live_arcs)`` counted after the round. ``known_arcs`` are the stored
    :func:`earlier_arcs` of all edges, if there are any.
    """
    edges = checked_edges(edges)
    given = verts is not None
    verts = verts.select("id").distinct() if given else vertex_set(edges)
    undecided = store(verts.select("id", rank_hash("id", seed).alias("h")), "pivot-ranks")
    arcs_df = known_arcs.df if known_arcs else earlier_arcs(edges, seed)
    if given or not known_arcs:
        arcs = store(_within(arcs_df, undecided.df) if given else arcs_df, "pivot-arcs")
    else:
        arcs = known_arcs
    live_df = arcs.df.select("v", "u")
    live: Stored | None = None
    pivot_parts: list[Stored] = []
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RoundLimitError(f"pivot rounds did not finish within {max_rounds} rounds")
        rounds += 1
        blocked = live_df.select(F.col("v").alias("id")).distinct()
        new_pivots = store(undecided.df.join(blocked, "id", "left_anti"), f"pivots-r{rounds}")
        pivot_parts.append(new_pivots)
        covered = live_df.join(
            new_pivots.df.select(F.col("id").alias("u")), "u", "left_semi"
        ).select(F.col("v").alias("id")).distinct()
        following = store(
            undecided.df.join(new_pivots.df.select("id"), "id", "left_anti").join(
                covered, "id", "left_anti"
            ),
            f"undecided-r{rounds}",
        )
        done = following.df.isEmpty()
        next_live = None
        if not done:
            next_live = store(_within(live_df, following.df), f"live-arcs-r{rounds}")
        if profile is not None:
            profile.append((
                rounds,
                new_pivots.df.count(),
                following.df.count(),
                next_live.df.count() if next_live else 0,
            ))
        release(undecided)
        if live is not None:
            release(live)
        undecided, live = following, next_live
        if done:
            release(undecided)
            break
        live_df = live.df
    return pivot_parts, arcs, rounds


def _all_pivots(parts: list[Stored]) -> DataFrame:
    return reduce(DataFrame.unionByName, [part.df for part in parts]).select("id", "h")


def pivot_rounds(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    verts: DataFrame | None = None,
    max_rounds: int | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Find the pivots. Returns ``(pivots, arcs, rounds)``.

    ``pivots``: ``id, h`` of every pivot; ``arcs``: the earlier-neighbour arcs.
    Both are scratch tables that stay on storage.
    """
    parts, arcs, rounds = _run_rounds(edges, seed, verts, max_rounds)
    return _all_pivots(parts), arcs.df, rounds


def round_profile(
    edges: DataFrame, seed: int = DEFAULT_SEED, max_rounds: int | None = None
) -> DataFrame:
    """Per round of the parallel pivot method: ``round, new_pivots, undecided,
    live_arcs`` (the last two counted after the round); one small row per
    round."""
    rounds: list = []
    parts, arcs, _ = _run_rounds(edges, seed, None, max_rounds, rounds)
    for table in (*parts, arcs):
        release(table)
    return edges.sparkSession.createDataFrame(
        rounds, "round INT, new_pivots BIGINT, undecided BIGINT, live_arcs BIGINT"
    )


def assign_to_pivots(pivots: DataFrame, arcs: DataFrame) -> DataFrame:
    """Each pivot labels itself; every other vertex joins its earliest pivot neighbour."""
    p = pivots.select(F.col("id").alias("u"))
    members = (
        arcs.join(p, "u", "left_semi")
        .groupBy(F.col("v").alias("id"))
        .agg(F.min_by("u", F.struct("h_u", "u")).alias("cluster_id"))
    )
    own = pivots.select("id", F.col("id").alias("cluster_id"))
    return own.unionByName(members)


def pivot_clustering(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    verts: DataFrame | None = None,
    max_rounds: int | None = None,
    known_arcs: Stored | None = None,
) -> DataFrame:
    """Pivot clustering honouring weights (rows of weight > 0 link): ``id, cluster_id``.

    The labels are stored, so the arcs, which are as large as the graph, are
    deleted before this returns. ``known_arcs``, the :func:`earlier_arcs` of the
    edges, saves finding them again; a table that :func:`store` didn't write stays.
    """
    parts, arcs, _ = _run_rounds(edges, seed, verts, max_rounds, known_arcs=known_arcs)
    labels = materialize(assign_to_pivots(_all_pivots(parts), arcs.df), "pivot-labels")
    for table in (*parts, arcs):
        release(table)
    return labels
