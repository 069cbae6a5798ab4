"""Fingerprints of documents from the words that follow common words.

Prose is full of short common words, while menus, tables and adverts hardly
have any. Each common word that other words follow is an anchor. It and the
next content words after it make one signature, and a text's fingerprint is the
set of its signatures. An edit changes only the signatures near it.

Two fingerprints are as alike as their sets: common signatures over all
signatures. Sets whose sizes differ too much can't be alike, so a search deals
fingerprints into partitions by size and compares neighbouring partitions only.
Within them, two sets can only be alike if they share one of their rarest
signatures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signet.llm.expressions import let, positions, words

#: The most common function words of English, French, German and Spanish.
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was were which will with you
au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sur un une
als am auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in ist mit nicht noch sich
sie sind so und von war wie wird zu zum zur
al como con de del el en es esta este la las lo los más no para pero por que se su sus un una y
""".split()
#: Content words in a signature.
CHAIN = 2
#: In texts with fewer words, every word is an anchor.
SHORT_TEXT = 60
LEAST_ALIKE = 0.5


def signatures(text: Column) -> Column:
    """The set of a text's signatures as sorted 32-bit numbers.

    Case and punctuation don't matter. A text without words has an empty set;
    every other text has one signature or more.
    """
    def marked(w: Column) -> Column:
        content = let(
            F.filter(positions(0, F.size(w) - 1), lambda i: ~F.get(w, i).isin(COMMON_WORDS)),
            lambda c: F.when(F.size(c) > 0, c).otherwise(positions(0, F.size(w) - 1)))
        return let(content, lambda c: F.transform(
            F.filter(
                F.transform(c, lambda at, k: F.struct(at.alias("at"), k.alias("k"))),
                lambda s: (F.size(w) < SHORT_TEXT) | (F.size(c) == F.size(w)) | (s["k"] == 0) | (F.get(c, s["k"] - 1) != s["at"] - 1)),
            lambda s: F.hash(F.get(w, s["at"] - 1), *(F.get(w, F.get(c, s["k"] + j)) for j in range(CHAIN))),
        ))

    return F.array_sort(F.array_distinct(let(words(F.lower(text), r"[^\p{L}\p{N}]+"), marked)))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Common signatures over all signatures of two sets, from 0 to 1.

    Two empty sets are equal. With ``least``, sets whose sizes alone keep them
    below it aren't compared and give 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0)
        .when(small < least * large, 0.0)
        .otherwise(let(shared, lambda n: n / (F.size(a) + F.size(b) - n)))
    )


def size_partition(signature_set: Column, least: float = LEAST_ALIKE) -> Column:
    """The number of a set's size partition: alike sets lie in the same or in neighbouring ones."""
    size = F.greatest(F.size(signature_set), F.lit(1)).cast("double")
    return F.floor(F.log(size) / -math.log(least) + 1e-9).cast("int")


def find_alike(queries: DataFrame, docs: DataFrame, least: float = LEAST_ALIKE) -> DataFrame:
    """All documents at least ``least`` alike to each query: ``query_id, doc_id, likeness``.

    Both tables need ``doc_id`` and ``text``; ``doc_id`` is unique in each.
    Texts without words match nothing. Equal fingerprints are compared once.
    Each set sends only its rarest signatures to the join: a set alike to it
    must hold one of them.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")

    def sets(table: DataFrame) -> DataFrame:
        return table.select("doc_id", signatures(F.col("text")).alias("marks")).where(F.size("marks") > 0)

    asked, held = sets(queries), sets(docs)
    asked_sets, held_sets = (t.select("marks").distinct().withColumn("set_id", F.xxhash64("marks")) for t in (asked, held))
    counts = held_sets.select(F.explode("marks").alias("mark")).groupBy("mark").agg(F.count("*").alias("n"))

    def rarest(table: DataFrame) -> DataFrame:
        needed = F.size("marks") - F.ceil(F.size("marks") * F.lit(least) - 1e-9) + 1
        spread = table.select("set_id", F.size("marks").alias("size"), needed.cast("int").alias("needed"),
                              size_partition(F.col("marks"), least).alias("part"), F.explode("marks").alias("mark"))
        ranked = spread.join(counts, "mark", "left").groupBy("set_id", "size", "needed", "part").agg(
            F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "mark"))).alias("order"))
        first = F.slice("order", F.lit(1), F.col("needed"))["mark"]
        return ranked.select("set_id", "size", "part", F.explode(first).alias("mark"))

    left = rarest(asked_sets).withColumn("part", F.explode(F.array(*(F.col("part") + d for d in (-1, 0, 1)))))
    right = rarest(held_sets)
    pairs = left.alias("q").join(right.alias("d"), ["mark", "part"]).where(
        F.least("q.size", "d.size") >= F.greatest("q.size", "d.size") * F.lit(least)
    ).select(F.col("q.set_id").alias("asked_set"), F.col("d.set_id").alias("held_set")).distinct()
    compared = (
        pairs.join(asked_sets.select(F.col("set_id").alias("asked_set"), F.col("marks").alias("a")), "asked_set")
        .join(held_sets.select(F.col("set_id").alias("held_set"), F.col("marks").alias("b")), "held_set")
        .select("asked_set", "held_set", likeness(F.col("a"), F.col("b"), least).alias("likeness"))
        .where(F.col("likeness") >= least)
    )
    return (
        compared
        .join(asked.select(F.col("doc_id").alias("query_id"), F.xxhash64("marks").alias("asked_set")), "asked_set")
        .join(held.select("doc_id", F.xxhash64("marks").alias("held_set")), "held_set")
        .select("query_id", "doc_id", "likeness")
    )


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text."""
    return F.array_join(signature_set.cast("array<string>"), ",")


def edit_report(texts: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    Each row has ``doc_id``, ``text``, its ``edited`` version and ``next_marks``,
    the signature set of another document. Null texts are empty.
    """
    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited", F.lit(""))
    marked = texts.select(
        "doc_id", F.length(text).cast("bigint").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        "marks", signatures(edited).alias("edited_marks"), "next_marks")
    return marked.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("marks")).alias("fingerprint"),
        fingerprint(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
