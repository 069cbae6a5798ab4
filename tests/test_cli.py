"""The command-line jobs run end to end on text exports."""

from __future__ import annotations

import json

from signet.__main__ import main


def test_cli_jobs(spark, tmp_path, capsys):
    edges = tmp_path / "graph"
    edges.mkdir()
    (edges / "part-00000").write_text("1,2\n1,3\n2,3\n3,4\n4,5\n4,6\n5,6\n")
    main(["bucketed", str(edges), str(tmp_path / "bucketed")])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"n_clusters": 1}
    main(["pivot", str(edges), str(tmp_path / "pivot")])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["n_vertices"] == 6 and report["n_clusters"] == 2
    assert abs(report["quality"] - 6 / 7) < 1e-12
    assert len([p for p in (tmp_path / "pivot").iterdir() if p.name.startswith("part-")]) == 1
    main(["verify-clustering", str(edges), str(tmp_path / "pivot")])
    verdict = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert verdict["status"] == "ok" and verdict["disagreements"] == 1
    matching = tmp_path / "matching"
    matching.mkdir()
    (matching / "part-00000").write_text("2,1\n3,4\n5,6\n")
    main(["verify-matching", str(edges), str(matching)])
    verdict = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert verdict == {"status": "ok", "n_duplicate": 0, "n_foreign": 0, "n_overmatched": 0, "size": 3}
    main(["compact", str(edges), str(tmp_path / "merged")])
    capsys.readouterr()
    merged = [p for p in (tmp_path / "merged").iterdir() if p.name.startswith("part-")]
    assert merged[0].read_text() == (edges / "part-00000").read_text()
