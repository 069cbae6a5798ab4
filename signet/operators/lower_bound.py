"""How few disagreements any clustering of a graph must have, with proof.

Three vertices whose pairs have two positive nets and one negative can't be
clustered without a disagreement, whichever way they are grouped. Triangles of
this kind that share no pair each cost at least their smallest absolute net, so
their values add up to a bound. Rows of both signs on one pair and negative
self-loops cost something in every clustering too.

The triangles are found in rounds. Every negative pair looks for a common
positive neighbour from its end with fewer positive neighbours, so hubs don't
multiply the work, and picks one of them. Triangles that come first at both of
their positive pairs are kept and their pairs are used up. The rounds end when
no triangle of unused pairs is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.functions.columns import is_positive
from signet.session import Stored, materialize, release, store


def pair_nets(edges: DataFrame) -> DataFrame:
    """Per unordered pair its positive and negative rows: ``a, b, n_pos, n_neg`` with ``a <= b``."""
    positive = is_positive("weight")
    return edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count_if(positive).alias("n_pos"), F.count_if(~positive).alias("n_neg"))


def _arcs(positive: DataFrame) -> DataFrame:
    """Positive pairs from both of their ends: ``u, c, w``."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("c")),
                             F.struct(F.col("b").alias("u"), F.col("a").alias("c"))))
    return positive.select(ends.alias("e"), "w").select("e.u", "e.c", "w")


def candidate_triangles(negative: DataFrame, positive: DataFrame, round_no: int) -> DataFrame:
    """One bad triangle per negative pair that has any: ``a, b, c, value``."""
    arcs = _arcs(positive)
    degrees = arcs.groupBy("u").agg(F.count("*").alias("d"))
    sides = [degrees.select(F.col("u").alias(end), F.col("d").alias(f"d_{end}")) for end in ("a", "b")]
    fewer = F.col("d_a") <= F.col("d_b")
    walked = negative.join(sides[0], "a").join(sides[1], "b").select(
        "a", "b", F.col("w").alias("w_ab"),
        F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("other"),
    ).join(arcs.withColumnRenamed("w", "w_near"), "u")
    closing = arcs.select(F.col("u").alias("other"), "c", F.col("w").alias("w_far"))
    value = F.least(-F.col("w_ab"), "w_near", "w_far")
    return walked.join(closing, ["other", "c"]).groupBy("a", "b").agg(
        F.min(F.struct(F.xxhash64("a", "b", "c", F.lit(round_no)).alias("h"), "c", value.alias("value"))).alias("t")
    ).select("a", "b", "t.c", "t.value")


def _uses(triangles: DataFrame) -> DataFrame:
    """The positive pairs of triangles: ``x, y`` and the triangle's place in the order."""
    place = F.struct(F.xxhash64("a", "b", "c").alias("h"), "a", "b", "c", "value")
    pair = F.explode(F.array(*(
        F.struct(F.least(end, "c").alias("x"), F.greatest(end, "c").alias("y")) for end in ("a", "b"))))
    return triangles.select(pair.alias("p"), place.alias("place")).select("p.x", "p.y", "place")


def disjoint_bad_triangles(nets: DataFrame) -> DataFrame:
    """Bad triangles without common pairs, to which none can be added: ``a, b, c, value``.

    ``nets`` are the pairs from :func:`pair_nets`. ``a < b`` are the ends of the
    negative pair.
    """
    w = F.col("n_pos") - F.col("n_neg")
    signed = nets.where("a < b").select("a", "b", w.alias("w"))
    positive, negative = store(signed.where("w > 0"), "positive"), store(signed.where("w < 0"), "negative")
    parts: list[Stored] = []
    while True:
        found = store(candidate_triangles(negative.df, positive.df, len(parts)), "triangles")
        if found.df.isEmpty():
            break
        firsts = _uses(found.df).groupBy("x", "y").agg(F.min("place").alias("place"))
        kept = store(firsts.groupBy("place").agg(F.count("*").alias("n")).where("n = 2").select(
            "place.a", "place.b", "place.c", "place.value"), "kept-triangles")
        used = _uses(kept.df).select(F.col("x").alias("a"), F.col("y").alias("b"))
        next_positive = store(positive.df.join(used, ["a", "b"], "left_anti"), "positive")
        hopeful = found.df.join(kept.df, ["a", "b"], "left_anti").select("a", "b")
        next_negative = store(negative.df.join(hopeful, ["a", "b"], "left_semi"), "negative")
        for table in (positive, negative, found):
            release(table)
        positive, negative = next_positive, next_negative
        parts.append(kept)
    result = found.df if not parts else materialize(
        reduce(DataFrame.union, [part.df for part in parts]), "bad-triangles")
    for table in (positive, negative, *parts):
        release(table)
    return result


def disagreement_bound(nets: DataFrame, triangles: DataFrame) -> int:
    """The listed-edge cost that no clustering can go below."""
    least = F.when(F.col("a") == F.col("b"), F.col("n_neg")).otherwise(F.least("n_pos", "n_neg"))
    total = nets.select(least.alias("cost")).unionAll(triangles.select("value")).agg(F.sum("cost")).first()[0]
    return int(total or 0)
