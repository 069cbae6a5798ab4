"""Text sources and sinks: parsing rules, strict readers, writers and compaction."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from signet.sources import parse
from signet.sources.lines import read_lines

LINE_SCHEMA = "path STRING, line_no BIGINT, value STRING"


def lines_df(spark, values, path="/x/part-00000"):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA)


def parsed(spark, values, weighted=True):
    out = parse.parse_lines(lines_df(spark, values), weighted).orderBy("line_no").collect()
    return [(r["src"], r["dst"], r["weight"], r["error"]) for r in out]


NAN = "nan"

WEIGHTED_CASES = {
    "1,2": (1, 2, 1.0, None),
    "1,2\r": (1, 2, 1.0, None),
    "3,4,-0.5": (3, 4, -0.5, None),
    "5,6,": (5, 6, 1.0, None),
    "7,8,1,x": (7, 8, 1.0, None),
    "1,2,abc": (None, None, None, "bad_weight"),
    "src,dst": (None, None, None, "bad_id"),
    "1.5,2": (None, None, None, "bad_id"),
    "1": (None, None, None, "too_few_fields"),
    ",,,": (None, None, None, "too_few_fields"),
    " 9 , 10 ,+.5e1 ": (9, 10, 5.0, None),
    "11,12,,7": (11, 12, 1.0, None),
    "+13,-14,NaN": (13, -14, NAN, None),
    "15,16,-Infinity": (15, 16, float("-inf"), None),
    "\ufeff17,18": (None, None, None, "bad_id"),
    "\uff11,2": (None, None, None, "bad_id"),
    "1;2": (None, None, None, "too_few_fields"),
    "1\t2": (None, None, None, "too_few_fields"),
    "99999999999999999999,1": (None, None, None, "bad_id"),
    "-9223372036854775808,9223372036854775807,1e-3": (-9223372036854775808, 9223372036854775807, 1e-3, None),
    "19,\u00a020": (None, None, None, "bad_id"),
    "21,22,1.": (21, 22, 1.0, None),
    "23,24,1e": (None, None, None, "bad_weight"),
}


def test_weighted_rules(spark):
    lines = list(WEIGHTED_CASES) + ["", " \t ", "\r"]
    got = parsed(spark, lines)
    norm = [tuple(NAN if isinstance(x, float) and math.isnan(x) else x for x in r) for r in got]
    assert norm == list(WEIGHTED_CASES.values())


def test_unweighted_ignores_later_fields(spark):
    assert parsed(spark, ["3,4,-0.5", "1,2,abc", "5,6,,"], weighted=False) == [
        (3, 4, 1.0, None), (1, 2, 1.0, None), (5, 6, 1.0, None)]


def test_negative_zero_weight_keeps_sign(spark):
    (_, _, w, _), = parsed(spark, ["1,2,-0"])
    assert w == 0.0 and math.copysign(1.0, w) == -1.0


def test_strict_reader_names_the_bad_line(spark):
    lines = lines_df(spark, ["1,2", "", "3,4,x", "5"], path="/exports/g/part-00007")
    with pytest.raises(parse.MalformedLineError, match=r"line 3 of /exports/g/part-00007: bad_weight"):
        parse.strict_edges(lines)


def test_line_report_adds_up(spark):
    lines = lines_df(spark, ["1,2", "", "1", "a,b", "1,2,zz", "  "])
    r = parse.line_report(lines).first().asDict()
    assert r == {"path": "/x/part-00000", "n_lines": 6, "n_blank": 2, "n_parsed": 1,
                 "n_too_few_fields": 1, "n_bad_id": 1, "n_bad_weight": 1}


def write(path: Path, text: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text)


@pytest.fixture
def export_dir(tmp_path):
    d = tmp_path / "export"
    write(d / "part-00000", b"1,2\r\n\r\n3,4,-0.5\r\n5,6")
    write(d / "part-00001", b"7,8\n9,10,2\n")
    write(d / "part-00002.crc", b"\x00\x01junk\n")
    write(d / "_SUCCESS", b"")
    write(d / "other", b"11,12\n")
    write(d / "sub" / "part-00009", b"13,14\n")
    return d


def test_read_lines_numbers_each_file(spark, export_dir):
    got = sorted((Path(r["path"]).name, r["line_no"], r["value"]) for r in read_lines(spark, str(export_dir)).collect())
    assert got == [("part-00000", 1, "1,2"), ("part-00000", 2, ""), ("part-00000", 3, "3,4,-0.5"),
                   ("part-00000", 4, "5,6"), ("part-00001", 1, "7,8"), ("part-00001", 2, "9,10,2")]


def test_read_weighted_edges(spark, export_dir):
    got = sorted(tuple(r) for r in parse.read_weighted_edges(spark, str(export_dir)).collect())
    assert got == [(1, 2, 1.0), (3, 4, -0.5), (5, 6, 1.0), (7, 8, 1.0), (9, 10, 2.0)]
    got = sorted(tuple(r) for r in parse.read_edges(spark, str(export_dir)).collect())
    assert got == [(1, 2, 1.0), (3, 4, 1.0), (5, 6, 1.0), (7, 8, 1.0), (9, 10, 1.0)]


def test_single_file_is_read_whatever_its_name(spark, tmp_path):
    f = tmp_path / "clustering.csv"
    f.write_bytes(b"0,1\r\n1,1\r\n2,2\r\n")
    got = sorted(tuple(r) for r in parse.read_clustering(spark, str(f)).collect())
    assert got == [(0, 1), (1, 1), (2, 2)]


def test_lines_with_foreign_characters_are_recovered(spark):
    lines = ["\ufeff1;2;-0.5", "３\t４", "5,6,7;8", "1,x", "\u00a0", "9,\u00a010", "", "5;6,x"]
    got = parse.parse_or_recover(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [(r["src"], r["dst"], r["weight"], r["error"], r["recovered"]) for r in got] == [
        (1, 2, -0.5, None, True), (3, 4, 1.0, None, True), (5, 6, 7.0, None, True), (None, None, None, "bad_id", False),
        (None, None, None, "too_few_fields", False), (9, 10, 1.0, None, True), (None, None, None, "bad_weight", False)]
    assert [r["value"] for r in got] == [line for line in lines if line]
