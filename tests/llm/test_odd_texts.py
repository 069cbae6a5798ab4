"""Pages, numbers and white space that real corpora hold; all of them are made up."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pytest

from signet.llm import chat, main_text, private_data, tokens


def text_of(html: str) -> str:
    return main_text.main_text(main_text.parse(html))


def test_a_head_without_an_end_keeps_the_page():
    assert text_of("<html><head><title>T</title><meta charset=utf-8><body><p>The story.</p>") == "The story."
    assert text_of("<head><title>T</title><p>The story.") == "The story."
    assert text_of("<head>\n<style>x</style>\nThe story.") == "The story."
    assert text_of("<head><title>T</title></head><header>Menu</header><p>Story") == "Story"


@pytest.mark.parametrize("attributes,seen", [
    ("title='the hidden cost'", True), ('class="col hidden md:block"', True), ("data-x='display: none'", True),
    ("hidden", False), ('id="a" hidden=""', False), ("aria-hidden='true'", False), ('style="color:red; display:none"', False),
])
def test_hidden_is_an_attribute_not_a_word(attributes, seen):
    assert text_of(f"<p>One.</p><p {attributes}>Two.</p>") == ("One.\n\nTwo." if seen else "One.")


def test_a_teaser_beside_the_story_does_not_replace_it():
    story = "<p>" + "A long story. " * 20 + "</p>"
    assert text_of(f"<main><article>Teaser.</article>{story}</main>").endswith("A long story.")
    assert text_of(f"<main><p>Beside.</p><article>{story}</article></main>").startswith("A long story.")


def test_passages_that_recur_inside_articles_stay(spark):
    steps = "<ul><li>Salt</li><li>Water</li></ul><div>Mix well.</div>"
    menu = "<div><a href=a>Home of all recipes</a> <a href=b>More</a></div>"
    rows = [(i, "https://cook.example/x", f"<body><div>Cook Example Site</div><article><p>Recipe {i} for you.</p>{steps}{menu}"
             "</article></body>") for i in range(6)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        i: f"Recipe {i} for you.\n\nSalt\n\nWater\n\nMix well." for i in range(6)}


def test_long_numbers_are_read_in_time():
    start = time.monotonic()
    zeros = "0" * 5000
    assert private_data.plain_spans(f"{zeros}1.2.3.4 ")[0][:2] == (0, 1)
    for text in ("1" * 2_000_000, "12 " * 300_000, "1." * 500_000):
        private_data.plain_spans(text)
    assert time.monotonic() - start < 60


def test_long_white_space_is_encoded():
    encoder = tokens.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a b", " " * 1_000_000, None, "x" + "\n" * 1_000_000 + "y", "\t" * 300_000, "c  d"]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert (ids == np.array(encoder.whole.encode(text or "", add_special_tokens=False).ids, np.uint32)).all()


def test_null_parts_are_no_content_and_attachments_are_told_from_text():
    part = lambda kind, text=None: {"kind": kind, "text": text, "ref": "r", "tokens": 5}
    turn = chat.format_turn("user", [None, part(None, "a"), part("image"), part("text", "<image 0>")])
    assert chat.read_parts(turn["formatted"]) == [("text", "a"), ("image", 0), ("text", "<image 0>")]
    assert len(turn["attachments"]) == 1
