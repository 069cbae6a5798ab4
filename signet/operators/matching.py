"""Maximal matchings of the undirected graph behind an edge list.

Every edge has a pseudo-random place in one order. In each round every vertex
picks its first remaining edge, and edges picked at both ends are matched; all
edges at matched vertices then go. The result is the matching that a scan of
the edges in that order would find, in a number of rounds that grows with the
logarithm of the graph. A hub only picks one edge and takes all its others
along when it is matched.

A submitted matching is repaired by keeping what is sound of it, matching what
is still free, and then trading one pair for two wherever both of its ends have
a free neighbour of their own. Key columns, such as ``solution``, scope several
matchings of one graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.operators.graph import vertices
from signet.session import Stored, materialize, release, store

Keys = Sequence[str]


def simple_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs of different vertices, smaller id first: ``src, dst``."""
    return edges.where("src != dst").select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def without_vertices(pairs: DataFrame, used: DataFrame, keys: Keys = ()) -> DataFrame:
    """Pairs with neither end among the ids ``used``."""
    for end in ("src", "dst"):
        pairs = pairs.join(used.select(*keys, F.col("id").alias(end)), [*keys, end], "left_anti")
    return pairs.select(*keys, "src", "dst")


def ends(pairs: DataFrame, keys: Keys = ()) -> DataFrame:
    """The vertices of a matching: ``*keys, id``."""
    return pairs.select(*keys, F.explode(F.array("src", "dst")).alias("id"))


def first_at_both_ends(pairs: DataFrame, keys: Keys = ()) -> DataFrame:
    """Pairs that come first in the order among all pairs of either end: ``*keys, src, dst``."""
    place = F.struct(F.xxhash64("src", "dst").alias("h"), "src", "dst")
    picks = pairs.select(*keys, F.explode(F.array("src", "dst")).alias("id"), place.alias("place")).groupBy(
        *keys, "id").agg(F.min("place").alias("place"))
    return picks.groupBy(*keys, "place.src", "place.dst").agg(F.count("*").alias("n")).where("n = 2").select(
        *keys, "src", "dst")


def match_pairs(pairs: DataFrame, keys: Keys = ()) -> Stored:
    """Distinct pairs of which no two share an end, and to which none of ``pairs`` can be added.

    ``pairs`` holds ``*keys, src, dst`` without repeats, smaller id first.
    """
    left = store(pairs, "unmatched-pairs", compression="zstd")
    parts = []
    while not left.df.isEmpty():
        parts.append(store(first_at_both_ends(left.df, keys), "matched"))
        following = store(without_vertices(left.df, ends(parts[-1].df, keys), keys), "unmatched-pairs", compression="zstd")
        release(left)
        left = following
    if not parts:
        return left
    matched = store(reduce(DataFrame.union, [part.df for part in parts]), "matching")
    for table in (*parts, left):
        release(table)
    return matched


def maximal_matching(edges: DataFrame) -> DataFrame:
    """A matching to which no edge can be added: ``src, dst``, smaller id first.

    Weights, directions, repeats and self-loops play no part. Row order doesn't
    change the result.
    """
    return match_pairs(simple_pairs(edges)).df


def sound_pairs(pairs: DataFrame, keys: Keys = ()) -> DataFrame:
    """Those of the distinct ``pairs`` that share no end with another one."""
    shared = ends(pairs, keys).groupBy(*keys, "id").agg(F.count("*").alias("n")).where("n > 1")
    return without_vertices(pairs, shared, keys)


def free_neighbours(matched: DataFrame, graph: DataFrame, free: DataFrame, keys: Keys = ()) -> DataFrame:
    """Unmatched vertices next to the ends of matched pairs: ``*keys, src, dst, at_src, x``.

    ``at_src`` says at which end of the pair ``x`` is.
    """
    # Free vertices have few neighbours, so they are looked up before the ends of pairs.
    both_ways = graph.select("src", "dst").union(graph.select("dst", "src")).toDF("end", "x")
    beside_free = both_ways.join(free.select(*keys, F.col("id").alias("x")), "x")
    at_ends = matched.select(*keys, "src", "dst", F.explode(F.array(F.lit(True), F.lit(False))).alias("at_src"))
    at_ends = at_ends.withColumn("end", F.when(F.col("at_src"), F.col("src")).otherwise(F.col("dst")))
    return beside_free.join(at_ends, [*keys, "end"]).select(*keys, "src", "dst", "at_src", "x")


def proposed_trades(near: DataFrame, turn: int, keys: Keys = ()) -> DataFrame:
    """For each pair with two different free neighbours ``x`` and ``y``, one at either end, one such choice.

    The first and the last neighbour at an end, in an order that differs by pair
    and turn, are enough to find two different ones if there are any.
    """
    place = F.struct(F.xxhash64("x", "src", "dst", F.lit(turn)).alias("h"), "x")
    at_src, at_dst = F.when(F.col("at_src"), place), F.when(~F.col("at_src"), place)
    picks = near.groupBy(*keys, "src", "dst").agg(
        F.min(at_src)["x"].alias("x"), F.max(at_src)["x"].alias("last_x"),
        F.min(at_dst)["x"].alias("y"), F.max(at_dst)["x"].alias("last_y"),
    ).where("x IS NOT NULL AND y IS NOT NULL AND NOT (x = y AND last_x = x AND last_y = y)")
    other_y = (F.col("x") == F.col("y")) & (F.col("last_y") != F.col("y"))
    other_x = (F.col("x") == F.col("y")) & (F.col("last_y") == F.col("y"))
    return picks.select(
        *keys, "src", "dst",
        F.when(other_x, F.col("last_x")).otherwise(F.col("x")).alias("x"),
        F.when(other_y, F.col("last_y")).otherwise(F.col("y")).alias("y"))


def agreed_trades(proposed: DataFrame, turn: int, keys: Keys = ()) -> DataFrame:
    """Trades that come first at both of the free vertices they ask for."""
    place = F.struct(F.xxhash64("src", "dst", F.lit(turn)).alias("h"), "src", "dst", "x", "y")
    picks = proposed.select(*keys, F.explode(F.array("x", "y")).alias("id"), place.alias("place")).groupBy(
        *keys, "id").agg(F.min("place").alias("place"))
    return picks.groupBy(*keys, "place").agg(F.count("*").alias("n")).where("n = 2").select(
        *keys, "place.src", "place.dst", "place.x", "place.y")


def trade_up(matched: DataFrame, graph: DataFrame, free: DataFrame, keys: Keys = ()) -> DataFrame:
    """Replace pairs ``u-v`` by two pairs ``x-u`` and ``v-y`` until no such trade is left.

    ``matched`` is a maximal matching of the pairs ``graph`` and ``free`` its
    unmatched vertices. Every matched vertex stays matched. As no two free
    vertices are neighbours, a new pair can never be traded again, so the free
    neighbours are looked up once and only shrink from turn to turn.
    """
    near = store(free_neighbours(matched, graph, free, keys), "free-neighbours")
    trades = []
    while True:
        turn = len(trades)
        proposed = store(proposed_trades(near.df, turn, keys), "proposed-trades")
        if proposed.df.isEmpty():
            break
        trades.append(store(agreed_trades(proposed.df, turn, keys), "trades"))
        done, taken = trades[-1].df, trades[-1].df.select(*keys, F.explode(F.array("x", "y")).alias("x"))
        pair = [*keys, "src", "dst"]
        following = store(
            near.df.join(proposed.df.select(*pair), pair, "left_semi").join(
                done.select(*pair), pair, "left_anti").join(taken, [*keys, "x"], "left_anti").select(near.df.columns),
            "free-neighbours")
        release(near)
        release(proposed)
        near = following
    result = matched
    if trades:
        done = reduce(DataFrame.union, [part.df for part in trades])
        new = done.select(*keys, F.explode(F.array(
            F.struct(F.least("x", "src").alias("src"), F.greatest("x", "src").alias("dst")),
            F.struct(F.least("y", "dst").alias("src"), F.greatest("y", "dst").alias("dst")))).alias("pair"))
        result = matched.join(done, [*keys, "src", "dst"], "left_anti").select(*keys, "src", "dst").union(
            new.select(*keys, "pair.src", "pair.dst"))
    result = materialize(result, "traded-matching")
    for table in (near, proposed, *trades):
        release(table)
    return result


def submitted_graph(edges: DataFrame, matching: DataFrame, key: str) -> DataFrame:
    """The graph's distinct pairs with the matchings that list them: ``src, dst, listed``, null if none does."""
    pairs = matching.where("src != dst").select(key, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    return simple_pairs(edges).join(pairs.groupBy("src", "dst").agg(F.collect_set(key).alias("listed")), ["src", "dst"], "left")


def repaired_and_sound(edges: DataFrame, matching: DataFrame, key: str = "solution") -> tuple[DataFrame, DataFrame]:
    """The result of :func:`repair_matchings` and the sound pairs of each submission, both as ``key, src, dst``."""
    keys = [key]
    graph = store(submitted_graph(edges, matching, key), "graph-pairs", compression="zstd")
    valid = materialize(graph.df.where("listed IS NOT NULL").select(F.explode("listed").alias(key), "src", "dst"), "valid-pairs")
    kept = match_pairs(valid, keys)
    every = vertices(graph.df).crossJoin(matching.select(key).distinct())
    free = store(every.join(ends(kept.df, keys), [*keys, "id"], "left_anti"), "free-vertices", compression="zstd")
    free_pairs = graph.df.select("src", "dst").join(free.df.withColumnRenamed("id", "src"), "src").join(
        free.df.withColumnRenamed("id", "dst"), [*keys, "dst"])
    added = match_pairs(free_pairs.select(*keys, "src", "dst"), keys)
    still_free = free.df.join(ends(added.df, keys), [*keys, "id"], "left_anti")
    result = trade_up(kept.df.union(added.df), graph.df, still_free, keys)
    for table in (graph, kept, free, added):
        release(table)
    return result, sound_pairs(valid, keys)


def repair_matchings(edges: DataFrame, matching: DataFrame, key: str = "solution") -> DataFrame:
    """Turn every submitted matching into a valid one that no small change enlarges: ``key, src, dst``.

    Pairs that are no edges go; of pairs that share an end, those first in a
    fixed pseudo-random order stay. Then free edges are added while there are
    any, and single pairs are traded for two. Every vertex of a pair that shared
    no end with another is still matched at the end. A submission without any
    valid pair gets a matching from scratch. Neither order nor repeats of rows
    change the result.
    """
    return repaired_and_sound(edges, matching, key)[0]
