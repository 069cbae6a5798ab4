"""Every pipeline stage on small documents with nulls, repeats and clashing columns; all texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id BIGINT, text STRING, n_chars BIGINT, failed_rules STRING, component STRING, id BIGINT, "
          "contaminated STRING, redacted_text STRING, n_words STRING, `a.b` STRING")
CLASHES = ("f", "c", None, "x", "r", None, "d")


def prose(seed: int, n: int = 120) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(3, 8))) for _ in range(n)) + "."


ITEM = prose(99, 20)
COPY = prose(1)
TEXTS = {
    1: COPY, 2: COPY + " end", 3: prose(3), 4: prose(4, 60) + " " + ITEM + " " + prose(5, 60),
    5: prose(6) + " Write to jo@mail.example now.", 6: "too short", 7: "", 8: None, 9: "again " * 300,
}


def table(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), *CLASHES) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = list(TEXTS.items())
    table(spark, rows + rows[2:4]).write.parquet(f"{folder}/documents.parquet")
    items = [(1, ITEM), (2, None), (3, ""), (1, ITEM)]
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def kept(spark, tables, stage, texts) -> list[tuple]:
    docs = table(spark, texts)
    result = stage(spark, docs, tables)
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(tuple(r)[3:] == CLASHES for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_quality_rules_reject_short_and_repeating_texts(spark, tables):
    rows = [*TEXTS.items(), (None, COPY), (3, TEXTS[3])]
    got = kept(spark, tables, corpus_pipeline.passing_quality_rules, rows)
    assert got == sorted([(i, t) for i, t in rows if i not in (6, 7, 8, 9)], key=str)


def test_one_of_each_group_of_copies_stays(spark, tables):
    rows = [*TEXTS.items(), (None, COPY), (None, None), (3, TEXTS[3]), (20, COPY)]
    got = kept(spark, tables, corpus_pipeline.without_near_duplicates, rows)
    assert got == sorted([(i, t) for i, t in TEXTS.items() if i != 2] + [(None, COPY), (None, None)], key=str)


def test_documents_with_benchmark_passages_go(spark, tables):
    rows = [*TEXTS.items(), (None, ITEM), (None, COPY), (3, TEXTS[3])]
    got = kept(spark, tables, corpus_pipeline.without_benchmark_passages, rows)
    assert got == sorted([(i, t) for i, t in rows if i != 4 and t != ITEM], key=str)


def test_private_data_is_replaced_in_place(spark, tables):
    got = kept(spark, tables, corpus_pipeline.without_private_data, [*TEXTS.items(), (None, TEXTS[5]), (3, TEXTS[3])])
    assert len(got) == len(TEXTS) + 2
    for doc, text in got:
        assert "jo@mail.example" not in (text or "")
        assert doc in (None, 5) or (text or "") == (TEXTS[doc] or "")
    lengths = corpus_pipeline.without_private_data(spark, table(spark, TEXTS.items()), tables)
    assert all(r["n_chars"] == len(r["text"] or "") for r in lengths.collect() if r["text"] is not None)


def test_the_whole_pipeline_packs_what_every_stage_kept(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert sorted(r["doc_id"] for r in pieces) == [1, 3, 5]
    assert len({r["sequence_id"] for r in pieces}) == 1


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, tables, name, stage):
    assert stage(spark, table(spark, []), tables).count() == 0
