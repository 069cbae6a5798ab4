"""Signature sets and the search for alike texts, against sets built in Python; all texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from signet.llm.spot_signatures import COMMON_WORDS, edit_report, find_alike, likeness, signatures


def prose(pick: random.Random, n: int) -> str:
    return " ".join(
        pick.choice(COMMON_WORDS) if pick.random() < 0.4 else f"word{pick.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    base = prose(pick, 200)
    texts = [None, "", " \n", "the", "the of and", "one", "ONE!", "漢字", "menu | home | shop", base, base.upper() + " !",
             prose(pick, 4000)]
    for changed in range(0, 200, 20):
        texts.append(" ".join(base.split()[changed:]) + " " + prose(pick, changed))
    texts += [prose(pick, pick.randint(1, 300)) for _ in range(30)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, marks STRING").repartition(3).cache()


def test_anchor_and_chain_make_a_signature(spark):
    filler = " ".join(["is menu"] * 40)
    text = f"The cat, at a house of red STONE {filler}"
    chains = [(None, "the", "cat", "house"), ("at", "a", "house", "red"), (None, "of", "red", "stone")]
    got = set(spark.createDataFrame([(text,)], "text STRING").select(signatures(F.col("text"))).first()[0])
    want = spark.createDataFrame([c[1:] for c in chains], "a STRING, b STRING, c STRING").select(F.hash("a", "b", "c"))
    assert {r[0] for r in want.collect()} <= got


def test_equal_words_give_equal_sets(docs):
    marks = {r[0]: r[1] for r in docs.select("doc_id", signatures(F.coalesce("text", F.lit("")))).collect()}
    assert marks[0] == marks[1] == marks[2] == []
    assert marks[5] == marks[6] and marks[9] == marks[10]
    assert all(marks[d] for d in marks if d > 2)


def test_search_matches_all_pairs(docs):
    marks = {r[0]: set(r[1]) for r in docs.select("doc_id", signatures(F.coalesce("text", F.lit("")))).collect()}
    for least in (0.3, 0.5, 0.7):
        want = {
            (a, b): len(marks[a] & marks[b]) / len(marks[a] | marks[b])
            for a in marks if a % 2 for b in marks if marks[a] & marks[b]}
        got = {(r[0], r[1]): r[2] for r in find_alike(docs.where("doc_id % 2 = 1"), docs, least).collect()}
        assert got == pytest.approx({k: v for k, v in want.items() if v >= least})
    assert find_alike(docs.limit(0), docs).collect() == []
    with pytest.raises(ValueError):
        find_alike(docs, docs, 0.0)


def test_edits_stay_near_and_other_texts_far(docs, spark):
    pick = random.Random(9)
    rows = []
    for i in range(60):
        text, other = prose(pick, 150), prose(pick, 150)
        rows.append((i, text, text[:len(text) * 3 // 4] + other[:len(text) // 4], other))
    texts = spark.createDataFrame(rows + [(99, None, None, None)], "doc_id INT, text STRING, edited STRING, other STRING")
    got = edit_report(texts.select(
        "*", signatures(F.coalesce("text", F.lit(""))).alias("marks"),
        signatures(F.coalesce("other", F.lit(""))).alias("next_marks"))).collect()
    assert all(r["near_edited"] > 0.4 and r["near_next"] < 0.1 for r in got if r["doc_id"] != 99)
    assert [r["near_edited"] for r in got if r["doc_id"] == 99] == [1.0]


def test_sizes_prune_the_comparison(spark):
    row = spark.createDataFrame([([1, 2], [1, 2, 3, 4, 5])], "a ARRAY<INT>, b ARRAY<INT>")
    a, b = F.col("a"), F.col("b")
    assert row.select(likeness(a, b), likeness(a, b, 0.3), likeness(a, b, 0.5)).first()[:] == (0.4, 0.4, 0.0)
