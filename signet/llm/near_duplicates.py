"""Group documents whose word shingles overlap, by an exact Jaccard join.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; groups are what links connect. The search has two
levels.

*Cells.* In any fixed order of shingles, linked documents share one among the
first quarter (and one more) of their sets. Rare shingles come first, so
unrelated documents hardly ever share one there. Documents that do form a cell,
and links never leave a cell.

*Count-vector trees.* In a cell, shingles are hashed into groups and each
document is a point: its count per group. An R-tree packs the points into
nodes with the largest count per group. The overlap of two sets is at most the
sum of the smaller counts, for points and for nodes, which leaves few pairs to
compare exactly.

*Equal sets and large cells.* Documents with equal sets are linked by a digest
of the set, and one of them is searched. A cell larger than a block is dealt
out in blocks, and a few of its documents, the pivots, go to every block. Near
copies of one text come together over the pivots, so only documents outside
the cell's largest group are then compared with all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signet.llm.batches import IdFilter, text_slices
from signet.llm.components import connected_components
from signet.llm.hashing import hash_words, mix
from signet.session import materialize

SHINGLE = 5
SIMILARITY = Fraction(3, 4)
#: Share of all shingles, by hash, whose frequency is counted. It must exceed the
#: quarter that the order needs; the rest makes room for repeated shingles.
COUNTED = 0.4
GROUPS = 128
LEAF = 16
BLOCK = 4000
#: About how many documents of a large cell meet all its others.
PIVOTS = 16


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    words = hash_words(texts, fold_case=True)
    windows = words.windows(size)
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - start >= size:
            yield np.unique(windows[start:end - size + 1])
        else:
            few = words.hashes[start:end] * np.arange(1, end - start + 1, dtype=np.uint64)
            yield mix(few.sum(keepdims=True)) if len(few) else few


def least_overlap(a, b, similarity: Fraction = SIMILARITY):
    """The smallest overlap at which sets of ``a`` and ``b`` elements link."""
    top, bottom = similarity.numerator, similarity.numerator + similarity.denominator
    return -(-(a + b) * top // bottom)


def prefix_length(n: int, similarity: Fraction = SIMILARITY) -> int:
    """How many first elements of a set of ``n`` must hold one of any linked set."""
    return n - -(-n * similarity.numerator // similarity.denominator) + 1


def _digest(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def set_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest`` of every row; equal sets have equal digests."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=4 << 20):
            found = [(len(s), _digest(s)) for s in shingle_sets(batch.column(1))]
            sizes, marks = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary())],
                ["doc_id", "n_shingles", "digest"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        digests, "doc_id BIGINT, n_shingles BIGINT, digest BINARY")


def candidate_cells(docs: DataFrame) -> DataFrame:
    """``id, component`` of the documents that share a necessary shingle with another."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = np.uint64(int(COUNTED * 2**64))
        for batch in text_slices(batches, size=4 << 20):
            hashes, ids, spare = [], [], []
            for doc, found in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                if len(found):
                    needed = prefix_length(len(found))
                    taken = max(needed, int(np.searchsorted(found, limit)))
                    hashes.append(found[:taken])
                    ids.append(np.full(taken, doc))
                    spare.append(np.full(taken, taken - needed, np.int32))
            if hashes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate(spare))], ["shingle", "doc_id", "spare"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        keys, "shingle BIGINT, doc_id BIGINT, spare INT")
    # Shingles of one document alone come first in the order, so only as many
    # repeated ones matter as the single ones leave places for.
    repeated = rows.withColumn("n_docs", F.count("*").over(Window.partitionBy("shingle"))).where("n_docs > 1")
    of_doc = Window.partitionBy("doc_id")
    needed = repeated.withColumn("n", F.count("*").over(of_doc)).where("n > spare").withColumn(
        "place", F.row_number().over(of_doc.orderBy("n_docs", "shingle"))
    ).where("place <= n - spare").select("shingle", "doc_id")
    needed = materialize(needed, "shingles")
    first = needed.groupBy("shingle").agg(F.min("doc_id").alias("a"))
    return connected_components(needed.join(first, "shingle").select("a", F.col("doc_id").alias("b")))


class CountTree:
    """An R-tree over count vectors, packed bottom-up, for overlap searches."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        points = np.zeros((len(sets), GROUPS), np.int32)
        for point, found in zip(points, sets):
            point += np.bincount(found.astype(np.int64) & (GROUPS - 1), minlength=GROUPS)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [
            (points, self.size, self.size)
        ]
        while len(self.levels[-1][0]) > LEAF:
            most, low, high = self.levels[-1]
            cuts = np.arange(0, len(most), LEAF)
            self.levels.append((np.maximum.reduceat(most, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts)))

    def search(self, i: int, after: int) -> np.ndarray:
        """Points from ``after`` on whose overlap with point ``i`` may suffice."""
        point, n = self.levels[0][0][i], self.size[i]
        at = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            most, low, high = self.levels[level]
            at = at[(at + 1) * LEAF**level > after]
            top, bottom = SIMILARITY.numerator, SIMILARITY.denominator
            at = at[(high[at] * bottom >= n * top) & (low[at] * top <= n * bottom)]
            bound = np.minimum(most[at], point).sum(axis=1)
            at = at[bound >= least_overlap(n, low[at])]
            if level:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[level - 1][0])]
        return at


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], known: np.ndarray) -> list[tuple[int, int]]:
    """Links between documents that connect what all their links connect.

    Sets are ordered by their sizes and smallest hashes, which brings similar
    ones together. A pair that earlier links connect, or that has the same
    ``known`` group, isn't compared.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]) // 16, *sets[i][:4].tolist()))
    ids, sets, group = ids[order], [sets[i] for i in order], known[order]
    tree, links = CountTree(sets), []
    for i in range(len(sets)):
        near = tree.search(i, i + 1)
        near = near[group[near] != group[i]]
        while len(near):
            j = near[0]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if shared >= least_overlap(len(sets[i]), len(sets[j])):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
            near = near[1:]
            near = near[group[near] != group[i]]
    return links


def _links_within(docs: DataFrame, dealt: DataFrame) -> DataFrame:
    """Links ``a, b`` inside each ``component, part, other`` of ``dealt``.

    ``dealt`` has a row for each place where the set ``digest`` of a ``doc_id``
    is compared, and the ``known`` group of the document.
    """
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=4 << 20):
            sets = list(shingle_sets(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "digest", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = IdFilter(dealt.select("doc_id")).likely(texts, "doc_id").mapInArrow(
        sets_of, "doc_id BIGINT, digest BINARY, shingles BINARY")

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["doc_id", "digest"])
        sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
        links = spanning_links(frame["doc_id"].to_numpy(), sets, frame["known"].to_numpy())
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.join(found, ["doc_id", "digest"]).groupBy("component", "part", "other").applyInPandas(
        link, "a BIGINT, b BIGINT")


def _block(blocks: Column) -> Column:
    """The block, of so many, that a set belongs to."""
    return F.pmod(F.xxhash64("digest"), blocks).cast("int")


def _up_to(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def linked_documents(docs: DataFrame, sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``id, component`` of every document that links with another.

    ``sets`` are the stored :func:`set_digests` of ``docs``.
    """
    sets = sets.where("doc_id is not null and n_shingles > 0").select("doc_id", "digest")
    firsts = materialize(sets.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "firsts")
    copies = sets.join(firsts, "digest").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))

    cells = candidate_cells(docs).withColumnRenamed("id", "doc_id")
    members = materialize(cells.join(sets, "doc_id").join(firsts, "digest", "left").where(
        "first is null or first = doc_id").select("doc_id", "digest", "component").distinct(), "members")
    # At most one row for every block of members.
    large = materialize(members.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > block), "large")
    blocks = F.coalesce(F.ceil(F.col("n") / block), F.lit(1)).cast("int")
    pivot = F.pmod(F.xxhash64("digest", F.lit("pivot")), F.col("n")) < PIVOTS
    dealt = members.join(large, "component", "left").select(
        "doc_id", "digest", "component", F.col("doc_id").alias("known"), F.lit(0).alias("other"),
        F.explode(F.when(pivot, _up_to(blocks)).otherwise(F.array(_block(blocks)))).alias("part"))
    links = materialize(_links_within(docs, dealt).unionAll(copies), "links")
    groups = connected_components(links)
    if large.isEmpty():
        return groups

    groups = materialize(groups, "groups")
    grouped = materialize(members.join(large, "component", "left_semi").join(
        groups.select(F.col("id").alias("doc_id"), F.col("component").alias("group")), "doc_id", "left"
    ).withColumn("known", F.coalesce("group", "doc_id")).drop("group"), "grouped")
    apart = materialize(grouped.groupBy("component", "known").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max_by("known", F.struct("n", "known")).alias("largest"), F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("n_apart")).where("n_apart > 0"), "apart")
    # Half a block of all members meets half a block of those apart.
    parts, others = (F.ceil(F.col(n) * 2 / block).cast("int") for n in ("n", "n_apart"))
    both = grouped.join(apart, "component")
    columns = ["doc_id", "digest", "component", "known"]
    dealt = both.select(*columns, _block(parts).alias("part"), F.explode(_up_to(others)).alias("other")).unionAll(
        both.where("known != largest").select(
            *columns, F.explode(_up_to(parts)).alias("part"), _block(others).alias("other")))
    return connected_components(_links_within(docs, dealt).unionAll(groups.select("id", "component")))


def near_duplicate_groups(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    ``component_id`` is the smallest document that links lead to. Null, empty
    and blank texts have no shingles and link with nothing. Rows that repeat a
    ``doc_id`` belong to one group; a null ``doc_id`` is a group of its own.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sets = materialize(set_digests(docs), "sets")
    groups = linked_documents(docs, sets, block).withColumnRenamed("id", "doc_id")
    return sets.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its group.

    Of rows that repeat a ``doc_id`` one stays; rows without one all stay.
    """
    sets = materialize(set_digests(docs), "sets")
    later = materialize(linked_documents(docs, sets).where("id != component").select("id"), "later")
    maybe = IdFilter(later)
    kept = maybe.surely_not(docs, "doc_id").unionAll(
        maybe.likely(docs, "doc_id").join(later, F.col("doc_id") == later["id"], "left_anti"))
    repeats = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeats.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))
