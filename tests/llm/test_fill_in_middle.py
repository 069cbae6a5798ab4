"""Fill-in-the-middle examples against plain cuts of Python strings; all texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from signet.llm.fill_in_middle import BoundarySet, example_report, fill_in_middle, restored_text

TEXTS = [
    None, "", "a", "é", "plain ascii text\nof two lines", "mixed 漢字 and é and 🎈 signs", "<", "P>", "a <P> b", "x<S>",
    "<M>", "<P", "><><P<S><", " leading blanks  and\ttabs \n\n", "語" * 40000, "word " * 30000, "á" * 100,
]


@pytest.mark.parametrize("share", [0.0, 0.001, 0.3, 0.97, 1.0])
def test_boundary_set_finds_places_and_ranks(share):
    member = np.random.default_rng(1).random(200_001) < share
    member[-1] = True
    places, held = np.flatnonzero(member), BoundarySet(member)
    assert (held.select(np.arange(len(places))) == places).all()
    asked = np.arange(0, len(member), 7)
    assert (held.rank(asked) == np.searchsorted(places, asked)).all()


def plain_example(doc: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(2)
    texts = TEXTS + ["".join(pick.choice("ab <>PSM\né漢") for _ in range(pick.randint(1, 60))) for _ in range(400)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(4, TEXTS[4], "clash")]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, form STRING").repartition(3).cache()


def test_examples_match_plain_cuts(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = fill_in_middle(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        assert tuple(row)[1:] == plain_example(row["doc_id"], texts[row["doc_id"]])
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_texts_are_restored(docs, unit):
    made = fill_in_middle(docs, seed=8, unit=unit).select("doc_id", restored_text(F.col("example"), F.col("form")))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for doc, text in made.collect():
        assert text == texts[doc]


def test_words_and_lines_stay_whole(spark):
    text = "".join(f"word{i} \n" if i % 5 == 0 else f"word{i} " for i in range(200))
    docs = spark.createDataFrame([(i, text) for i in range(60)], "doc_id BIGINT, text STRING")
    for unit, size in (("words", 200), ("lines", 41)):
        for row in fill_in_middle(docs, unit=unit, plain_percent=0).collect():
            parts = row["example"].replace("<P>", "\0").replace("<S>", "\0").replace("<M>", "\0").split("\0")[1:]
            assert row["n_units"] == size
            assert all(not p or p[0] == "w" for p in parts)
    with pytest.raises(ValueError):
        fill_in_middle(docs, unit="pages")


def test_report_digests(docs):
    for row in example_report(docs).collect():
        source = docs.where(f"doc_id = {row['doc_id']}").first()["text"] if row["doc_id"] < 12 else None
        if source is not None:
            assert row["restored_sha256"] == hashlib.sha256(source.encode()).hexdigest()
    assert example_report(docs.limit(0)).collect() == []
