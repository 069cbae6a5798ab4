"""Periodic runs against a scan of every period, on made-up word sequences."""

from __future__ import annotations

import random
import re

import numpy as np

from signet.llm.periodic_runs import collapse_runs, find_runs, run_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run as ``start, length, period``, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for j in range(len(words) - q + 1):
            if j == len(words) - q or words[j] != words[j + q]:
                length = j + q - start
                if length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def sequences() -> list[list[int]]:
    pick = random.Random(5)
    made = [[], [1], [1] * 23, [1] * 24, [1] * 300, [1, 2] * 12, [1, 2, 3] * 8, [1, 1, 2] * 40]
    morse = [bin(i).count("1") % 2 for i in range(1 << 13)]
    fibonacci = "a"
    longer = "ab"
    while len(longer) < 1500:
        fibonacci, longer = longer, longer + fibonacci
    made += [morse, [ord(c) for c in longer]]
    for _ in range(250):
        words = []
        while len(words) < pick.choice([30, 120, 500]):
            unit = [pick.randrange(pick.choice([1, 2, 3, 50])) for _ in range(pick.choice([1, 2, 5, 7, 8, 9, 16, 17, 40]))]
            if pick.random() < 0.4:
                unit = unit * pick.randint(2, 5) + unit[:1]
            words += (unit * pick.randint(1, 6))[:pick.randint(1, 200)]
        made.append(words)
    return made


def test_runs_match_a_scan_of_every_period():
    made = sequences()
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in made])])
    runs = find_runs(np.array(sum(made, []), np.int64), bounds)
    text = np.searchsorted(bounds, runs[:, 0], "right") - 1
    for i, words in enumerate(made):
        got = [(s - bounds[i], e - s, q) for s, e, q in runs[text == i].tolist()]
        assert got == plain_runs(words), (i, words[:60])


def test_collapsed_texts_keep_first_periods(spark):
    names = ["a", "b,", "é", "漢字", "x y"]
    made = [w for w in sequences() if len(w) < 700][:80]
    texts = [None, "", " \t\n", *("\n ".join(names[x % 5] + str(x) for x in w) + " " for w in made)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash", "clash")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, runs STRING, collapsed STRING").repartition(3)
    got = collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = WORD.findall(texts[row["doc_id"]] or "")
        runs = plain_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row["n_words"] == len(words)


def test_report_names_the_run_repeated_most(spark):
    a, b = " ".join(["x y"] * 12), " ".join(f"w{i % 3}" for i in range(36))
    docs = spark.createDataFrame(
        [(1, f"{a} . {b}"), (2, b), (3, None), (4, "x " * 1000)], "doc_id BIGINT, text STRING")
    got = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert [got[1][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 24, 2, 12000]
    assert [got[3][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
    assert [got[4][c] for c in ("start", "length", "period")] == [0, 1000, 1]
    assert run_report(docs.limit(0)).collect() == []
