"""Connected components, also within groups: pieces held together by links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.session import Stored, release, store


def _ties_to_least(links: DataFrame, keys: list[str]) -> DataFrame:
    """Each vertex that has a smaller neighbour, tied to the smallest one: ``keys, id, root``."""
    return links.groupBy(*keys, F.col("b").alias("id")).agg(F.min("a").alias("root"))


def _ends_of_ties(ties: DataFrame, keys: list[str]) -> Stored:
    """Ties followed to their ends, which halves chains each time: ``keys, id, root``.

    An id without a tie of its own is an end. Ties that have reached one rest.
    """
    roots = store(ties.withColumn("open", F.lit(True)), "roots", compression="zstd")
    while not roots.df.where("open").isEmpty():
        up = roots.df.select(*keys, F.col("id").alias("root"), F.col("root").alias("above"))
        followed = roots.df.where("open").join(up, [*keys, "root"], "left").select(
            *keys, "id", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("open"))
        higher = store(followed.union(roots.df.where("NOT open")), "roots", compression="zstd")
        release(roots)
        roots = higher
    return roots


def pieces_but_smallest(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The piece of every linked id that isn't its piece's smallest: ``keys, id, piece``.

    ``links`` has the columns ``a`` and ``b``; with ``keys``, links only count
    within rows of equal keys. Repeated links do no harm.

    Each round ties every id to its smallest neighbour and follows these ties to
    their ends. The groups so found then become the vertices of the next, much
    smaller round, until no link is left.
    """
    keys = list(keys)
    left = store(links.where("a != b").select(*keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
                 "links", compression="zstd")
    pieces = None
    while pieces is None or not left.df.isEmpty():
        roots = _ends_of_ties(_ties_to_least(left.df, keys), keys)
        found = roots.df.select(*keys, "id", "root")
        following_pieces = found.withColumnRenamed("root", "piece")
        if pieces is not None:
            up = found.select(*keys, F.col("id").alias("piece"), "root")
            following_pieces = following_pieces.union(pieces.df.join(up, [*keys, "piece"], "left").select(
                *keys, "id", F.coalesce("root", "piece").alias("piece")))
        following_pieces = store(following_pieces, "pieces", compression="zstd")
        if pieces is not None:
            release(pieces)
        pieces = following_pieces
        ends = left.df
        for end in ("a", "b"):
            up = found.select(*keys, F.col("id").alias(end), F.col("root").alias(f"{end}_root"))
            ends = ends.join(up, [*keys, end], "left").withColumn(end, F.coalesce(f"{end}_root", end)).drop(f"{end}_root")
        following = store(ends.where("a != b").select(
            *keys, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links", compression="zstd")
        release(left)
        release(roots)
        left = following
    release(left)
    return pieces.df


def connected_pieces(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The piece of every linked id, named by its smallest id: ``keys, id, piece``.

    ``links`` and ``keys`` are as in :func:`pieces_but_smallest`. Ids without a
    link to another one don't appear.
    """
    others = pieces_but_smallest(links, keys)
    return others.union(others.select(*keys, F.col("piece").alias("id"), "piece").distinct())
