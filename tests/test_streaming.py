"""Streaming ingest survives restarts without losing or repeating lines."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from signet.streaming import ingest
from signet.streaming.ingest import read_ingested, start_edge_ingest

LINE_SCHEMA = "path STRING, line_no BIGINT, value STRING"


def drop(spark, folder, rows, name):
    table = pa.table(
        {
            "path": pa.array([r[0] for r in rows], pa.string()),
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "value": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def test_restart_resumes_without_repeats(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    out = tmp_path / "out"
    args = dict(
        edges_path=str(out / "edges"),
        quarantine_path=str(out / "quarantine"),
        checkpoint=str(out / "checkpoint"),
        dirs=["/g/signed", "/g/plain"],
        weighted_dirs=["/g/signed"],
    )
    drop(spark, src, [("/g/signed/part-00000", 1, "1,2,-1"), ("/g/signed/part-00000", 2, "x,y"),
                      ("/g/signed/part-00000.crc", 1, "junk"), ("/g/plain/part-00001", 1, "3,4,abc")], "b1")
    start_edge_ingest(spark, str(src), **args).awaitTermination()
    # the second delivery repeats a line already ingested and adds new ones
    drop(spark, src, [("/g/signed/part-00000", 1, "1,2,-1"), ("/g/signed/part-00000", 3, ""),
                      ("/g/signed/part-00000", 4, "5,6"), ("/g/other/part-00000", 1, "7,8")], "b2")
    start_edge_ingest(spark, str(src), **args).awaitTermination()
    got = sorted(
        (r["path"], r["line_no"], r["src"], r["dst"], r["weight"], r["error"])
        for r in read_ingested(spark, args["edges_path"], args["quarantine_path"]).collect()
    )
    assert got == [
        ("/g/plain/part-00001", 1, 3, 4, 1.0, None),
        ("/g/signed/part-00000", 1, 1, 2, -1.0, None),
        ("/g/signed/part-00000", 2, None, None, None, "bad_id"),
        ("/g/signed/part-00000", 4, 5, 6, 1.0, None),
    ]


def test_failure_between_the_two_writes_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    src, out = tmp_path / "incoming", tmp_path / "out"
    src.mkdir()
    paths = [str(out / name) for name in ("edges", "quarantine", "checkpoint")]
    drop(spark, src, [("/g/part-00000", 1, "1,2"), ("/g/part-00000", 2, "bad")], "b1")
    whole = ingest.write_parsed

    def edges_only(parsed, edges_path, quarantine_path):
        parsed.where("error IS NULL").select("path", "line_no", "src", "dst", "weight").write.parquet(edges_path)
        raise RuntimeError("stopped between the writes")

    monkeypatch.setattr(ingest, "write_parsed", edges_only)
    with pytest.raises(StreamingQueryException):
        start_edge_ingest(spark, str(src), *paths).awaitTermination()
    monkeypatch.setattr(ingest, "write_parsed", whole)
    drop(spark, src, [("/g/part-00000", 2, "bad"), ("/g/part-00000", 3, "3,4")], "b2")
    start_edge_ingest(spark, str(src), *paths).awaitTermination()
    rows = read_ingested(spark, *paths[:2]).collect()
    assert sorted((r["line_no"], r["error"]) for r in rows) == [(1, None), (2, "too_few_fields"), (3, None)]
