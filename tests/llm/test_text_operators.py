"""Each text operator against a plain version of its rule, on small rows with odd ones among them.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from signet.llm import chat, decontaminate, licenses, main_text, near_duplicates, packing
from signet.llm import private_data, quality_model, quality_rules, repeated_passages, tokens
from signet.llm.batches import IdFilter
from signet.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id BIGINT, text STRING, n_words STRING, shingle STRING, run STRING"


def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, and null, empty, blank and long texts."""
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    base, passage = text(120), text(30)
    texts = [None, "", " \t\n ", "One two", "one TWO", "word", "a " * 300, base, base, base.upper(), passage]
    for i in range(12):
        words = base.split()
        for at in pick.sample(range(120), i):
            words[at] = "changed"
        texts.append("  ".join(words))
    texts += [f"{text(60)} {passage} {text(60)}" for _ in range(6)] + [text(9000), f"x\n\n{passage}\n"]
    rows = [(i * 3 % 101, t, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[7], rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicate_groups_match_all_pairs(docs, no_docs):
    sets = {}
    for doc, text, *_ in corpus():
        w = WORD.findall(fold(text))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    want = sorted(((d, len(sets[d]), group[d]) for d, *_ in corpus()), key=str)
    assert rows(near_duplicates.near_duplicate_groups(docs)) == want
    assert rows(near_duplicates.near_duplicate_groups(docs, block=4)) == want
    kept = [r["doc_id"] for r in near_duplicates.one_per_group(docs).collect()]
    assert sorted(kept) == sorted(set(group.values()))
    assert rows(near_duplicates.near_duplicate_groups(no_docs)) == []


def test_large_cells_keep_links_that_no_pivot_has(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIVOTS", 1)
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words)]
    for _ in range(40):  # a chain: each text is near the one before it, and far from the first
        words = words[2:] + [f"n{pick.random()}" for _ in range(2)]
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    got = near_duplicates.near_duplicate_groups(table, block=6)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_components_equal_a_plain_search(spark):
    pick = random.Random(8)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(500, i) for i in range(400, 600)]
    least = {i: i for link in links for i in link if link[0] != link[1]}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT"))
    assert rows(got) == sorted(least.items(), key=str)


def test_id_filter_lets_all_its_ids_pass(spark):
    table = spark.range(-3000, 3000).selectExpr("if(id = 0, null, id) as doc_id", "id as filter_bits")
    ids = IdFilter(spark.range(-3000, 3000, 3))
    likely = {r["doc_id"] for r in ids.likely(table, "doc_id").collect()}
    surely_not = [r["doc_id"] for r in ids.surely_not(table, "doc_id").collect()]
    assert {i for i in range(-3000, 3000, 3) if i} <= likely and len(likely) < 2100
    assert None in surely_not and len(likely) + len(surely_not) == 6000


def test_repeated_passages_match_a_scan(docs, no_docs):
    texts, first = {d: WORD.findall(t or "") for d, t, *_ in corpus()}, {}
    for doc in sorted(texts):
        for s in range(len(texts[doc]) - 19):
            first.setdefault(tuple(texts[doc][s:s + 20]), (doc, s))
    want = []
    for doc, *_ in corpus():
        w, gone = texts[doc], set()
        for s in range(len(w) - 19):
            if first[tuple(w[s:s + 20])] != (doc, s):
                gone.update(range(s, s + 20))
        want.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    assert rows(repeated_passages.remove_repeated_passages(docs)) == sorted(want, key=str)
    assert rows(repeated_passages.remove_repeated_passages(no_docs)) == []


def test_windows_under_one_key_are_compared_by_their_whole_hash(monkeypatch):
    def windows(self, size):
        n = np.arange(len(self.hashes) - size + 1, dtype=np.uint64)
        return n << np.uint64(40) if size == 20 else np.zeros(len(n), np.uint64)

    monkeypatch.setattr(repeated_passages.hash_words.__globals__["Words"], "windows", windows)
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["a " * 30, "b " * 30])], ["doc_id", "text"])
    runs = repeated_passages._window_runs(batch, 20)
    full = pa.Table.from_batches(repeated_passages._extend(iter([runs]))).sort_by(
        [(c, "ascending") for c in ("level_key", "full", "doc_id", "start")]).combine_chunks()
    assert sum(b.num_rows for b in repeated_passages._later(iter(full.to_batches()))) == 0


def test_passages_over_many_batches_give_the_same(spark, docs):
    want = rows(repeated_passages.remove_repeated_passages(docs))
    passage = corpus()[10][1]
    many = spark.createDataFrame([(i, f"a{i} {passage} b{i}") for i in range(50)], "doc_id BIGINT, text STRING").repartition(9)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert rows(repeated_passages.remove_repeated_passages(docs)) == want
        kept = {r["doc_id"]: r["kept_text"] for r in repeated_passages.remove_repeated_passages(many).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert kept == {i: f"a{i} b{i}" if i else f"a0 {passage} b0" for i in range(50)}


@pytest.mark.parametrize("block", [200_000, 5])
def test_contamination_matches_a_scan(spark, docs, no_docs, block):
    passage = corpus()[10][1]
    items = [(1, passage), (2, "One, two!"), (3, None), (4, "..."), (1, passage), (5, passage[4:])]
    table = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12)):
            windows[tuple(w[i:i + 13])].add(str(item))
    windows.pop((), None)
    want = []
    for doc, text, *_ in corpus():
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        want.append((doc, len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w)))
    got = decontaminate.mark_contamination(docs, table, block_windows=block)
    assert "shingle" in got.columns
    assert rows(got.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")) == sorted(want, key=str)
    assert rows(decontaminate.contamination_report(no_docs, table)) == []
    assert not any(r["contaminated"] for r in decontaminate.mark_contamination(docs, table.limit(0)).collect())


def test_quality_measures_match_a_count(docs, no_docs):
    want = []
    for doc, text, *_ in corpus():
        w = WORD.findall(text or "")
        triples = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if triples[tuple(w[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want.append((doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                     len(lines) - len(set(lines)), len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w)))
    report = quality_rules.quality_report(docs)
    assert rows(report.select(*report.columns[:7])) == sorted(want, key=str)
    assert rows(quality_rules.quality_report(no_docs)) == []
    ledger = quality_rules.rule_ledger(docs)
    for rule, failed, only in rows(quality_rules.ablation(ledger)):
        bit = 1 << quality_rules.RULES[rule][0]
        bits = [r["failed_rules"] for r in ledger.select("failed_rules").collect()]
        assert (failed, only) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


def test_licences_are_found_anywhere_and_only_where_they_are(spark):
    filler = " ".join(f"f{i}" for i in range(3000))
    notices = licenses.NOTICES
    texts = [(i, f"{filler[:i * 700]} {notice} {filler}") for i, notice in enumerate(notices.values())]
    texts += [(100, filler), (101, None), (102, ""), (103, "under the license of the sun and the moon")]
    got = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id BIGINT, text STRING"),
                                 licenses.notice_templates(spark)).collect()
    found = {(r["doc_id"], r["license"]) for r in got}
    assert found >= set(enumerate(notices)) and not [d for d, _ in found if d >= 100]


def test_whole_licences_and_common_notices_are_told_apart(spark):
    whole = {name: text for name, text in licenses.known_texts() if len(text) > 500}
    assert {"AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "ISC", "MIT", "Unlicense"} <= set(whole)
    texts = [*whole.items(), ("MIT", "It is licensed under the MIT License."), ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-only"),
             ("EPL-2.0", "made available under the Eclipse Public License 2.0"), ("LGPL-3.0", "under the terms of the GNU LGPL, version 3 of the GNU Lesser General Public License v3")]
    table = spark.createDataFrame([(i, f"some words {t} more words") for i, (_, t) in enumerate(texts)], "doc_id BIGINT, text STRING")
    found = collections.defaultdict(set)
    for r in licenses.scan_licenses(table, licenses.notice_templates(spark)).collect():
        found[r["doc_id"]].add(r["license"])
    parts = {"MIT text", "Apache-2.0 text", "BSD"}
    assert [found[i] - parts for i in range(len(texts))] == [{name} for name, _ in texts]


def test_a_template_of_any_length_is_found(spark):
    text = " ".join(f"t{i}" for i in range(20_000))
    table = spark.createDataFrame([(1, f"{'x ' * 9000}{text} y"), (2, text[:60_000])], "doc_id BIGINT, text STRING")
    got = licenses.scan_licenses(table, licenses.notice_templates(spark, {"long": text})).collect()
    assert [tuple(r) for r in got] == [(1, "long", 1.0, 9000)]


def test_token_ids_match_the_tokenizer():
    bpe = tokens.ByteBpe(packing.tokenizer_file())
    texts = [None, "", " ", "\n", "a\n", "a  b", "a \nb", "a\n b", "\n\na", "a\n\n\nb", " a", "it's don't", "\xa0 \xa0",
             "x <|endoftext|> y", *(t for _, t, *_ in corpus() if t)]
    for text, ids in zip(texts, bpe.encode(pa.array(texts, pa.string()))):
        assert ids.tolist() == bpe.whole.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, no_docs):
    limits = packing.Limits(tokens=256, documents=3, attention=256 * 256)
    got = packing.pack_documents(docs, limits=limits, keep_ids=True).toPandas()
    bpe = packing.document_pieces(docs, packing.tokenizer_file(), 10**9, keep_ids=True).toPandas()
    assert got["length"].sum() == bpe["length"].sum()
    for _, one in got.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == [0, *np.cumsum(one["length"])[:-1]]
        assert one["length"].sum() <= 256 and len(one) <= 3
    whole = {d: list(i) for d, i in zip(bpe["doc_id"], bpe["ids"])}
    for doc, one in got.drop_duplicates(["doc_id", "piece"]).sort_values("piece").groupby("doc_id"):
        assert np.concatenate(one["ids"].tolist()).tolist() == whole[doc]
    assert rows(packing.pack_documents(no_docs)) == []


def test_packing_weighs_attention_and_documents_too():
    bins, _ = packing.best_fit(np.array([1500, 1000, 600, 200]), packing.Limits())
    assert bins.tolist() == [0, 1, 1, 0]  # by tokens alone, the last one would fit best in 1


def test_chat_round_trip(spark):
    tricky = "\\<turn user>\\\\</turn>\n<image 0> ok\\"
    turns = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "assistant", None), (2, 0, None, "hi"), (2, None, "a>b", "")]
    table = spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    for r in chat.format_turns(table).collect():
        text = next(t for c, n, _, t in turns if (c, n) == (r["conv_id"], r["turn"]))
        assert chat.read_turn(r["formatted"]) == (r["role"], text or "")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(table)).collect()}
    said = f"user\n{tricky}\nassistant\n{tricky}\nassistant\n\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest() and got[1]["loss_chars"] == len(tricky)
    assert got[2]["loss_chars"] == 0 and rows(chat.conversation_digests(chat.format_turns(table.limit(0)))) == []


def test_chat_parts_leave_placeholders_and_attachments():
    part = lambda kind, **more: {"kind": kind, "text": None, "ref": None, "tokens": None} | more
    turn = chat.format_turn("user", [part("text", text="see "), part("image", ref="a.png", tokens=64), part("audio", ref="b", tokens=9)])
    assert turn["formatted"] == "<turn user>see <image 0><audio 1></turn>\n"
    assert [(a["ref"], a["tokens"]) for a in turn["attachments"]] == [("a.png", 64), ("b", 9)]
    with pytest.raises(ValueError, match="unknown"):
        chat.format_turn("user", [part("smell")])


def test_private_data_in_fixed_and_loose_formats(spark):
    text = "é a.b@c.example.org, 10.0.0.1 300.1.1.1 4539 1488 0343 6467 4539 1488 0343 6468, tel. (030) 123-4567, +1 (017) 555-7713"
    table = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "", 5)], "doc_id BIGINT, text STRING, spans INT")
    got = {r["doc_id"]: r for r in private_data.find_private_data(table).collect()}
    one = got[1]
    assert (one["n_email"], one["n_ip"], one["n_phone"]) == (1, 1, 1)
    assert one["plain_spans"].startswith("email:2:19,ip:21:29")
    at = text.index("(030)")
    assert f"phone:{at}:{at + 14}" in one["spans"].split(",")
    assert "example.org" not in one["redacted_text"] and "300.1.1.1" in one["redacted_text"]
    assert got[2]["redacted_text"] is None and got[3]["spans"] == ""


def test_quality_model_learns_from_labelled_rows(spark, data_root):
    read = lambda name: spark.read.parquet(str(data_root / "sf0.01" / f"{name}.parquet"))
    scored = quality_model.quality_scores(read("documents"), read("labels"))
    known = scored.join(read("labels"), "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in known) >= 0.9 * len(known)
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id BIGINT, text STRING")
    none = quality_model.quality_scores(empty, read("labels").limit(0)).collect()
    assert len(none) == 2 and all(0 <= r["score"] <= 1 for r in none)


def test_main_text_without_what_the_site_repeats(spark):
    page = ("<html><head><title>t</title></head><body><div class='x1'><div>Our site</div><a>Home</a></div>"
            "<div id='c'><h1>Head {0}</h1><p>One &amp; two<br>lines {0}<p>The same line</div><script>var a='</p>';</script>"
            "<div class='comments'><p>reader {0}</p></div></body></html>")
    pages = [(i, f"http://Host.example/{i}", page.format(i)) for i in range(8)]
    pages += [(90, None, None), (91, "x", ""), (92, "//h/", "plain <b>text</b> <"), pages[0]]
    got = {r["page_id"]: r for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert got[3]["text"] == "Head 3\n\nOne & two lines 3\n\nThe same line" and got[3]["n_chars"] == len(got[3]["text"])
    assert (got[90]["text"], got[91]["text"], got[92]["text"]) == ("", "", "plain text <")


def test_names_that_only_contain_a_word_keep_their_text():
    text = lambda html: main_text.main_text(main_text.parse(html))
    assert text("<div class='content-sidebar-wrap has-sidebar'><article><p>The story</article></div>") == "The story"
    assert text("<article><p>One<section id='discussion'><p>Two</section><div class='side-by-side'>Three</div>"
                "<h2 id=search>Four</h2></article>") == "One\n\nTwo\n\nThree\n\nFour"
    assert text("<div class='widget'><article>A long enough story</article></div>"
                "<ol class='comments'><li><article>me too</article></ol>") == "A long enough story"
    assert text("<div id='overlay'><p>Nearly all of the page</div><div class='sidebar'>Links</div>") == "Nearly all of the page"


@pytest.mark.parametrize("most_sent", [1000, 0])
def test_a_section_menu_on_few_pages_of_a_large_host_goes(spark, most_sent):
    menu = "<div><a>Sports</a><a>Chess</a></div>"
    pages = [(i, f"http://host.example/{i}", f"<body>{menu if i < 4 else ''}<div>Story {i}</div></body>") for i in range(60)]
    pages += [(90, "http://other.example/", f"<body>{menu}<div>Story</div></body>"), (91, None, None), pages[0]]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    got = [(r["page_id"], r["text"]) for r in main_text.extract_main_text(table, most_sent).collect()]
    assert sorted(got) == sorted([(i, f"Story {i}") for i in range(60)] + [(0, "Story 0"), (90, "SportsChess\n\nStory"), (91, "")])
