"""Counts beyond 2^53, odd line endings, small alphas, many solutions, and paths that differ in form."""

from __future__ import annotations

import os
import subprocess
import sys
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from signet.functions.columns import alpha_fraction, quotient
from signet.operators import graph, verify
from signet.sources import parse
from signet.sources.lines import strip_final_cr


def test_pairs_of_huge_clusters_are_exact(spark):
    sizes = [200_000_003, 300_000_001]
    df = spark.createDataFrame([(n,) for n in sizes], "size BIGINT")
    got = df.agg(F.sum(quotient(F.col("size") * (F.col("size") - 1)))).first()[0]
    assert got == sum(n * (n - 1) // 2 for n in sizes)


def test_one_final_carriage_return_goes(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",), ("\ra",)], "v STRING")
    assert [r[0] for r in df.select(strip_final_cr("v")).collect()] == ["a\r", "a", "a", "\ra"]


@pytest.mark.parametrize("end", ["\x85", "\u2028"])
def test_weight_before_a_line_separator_is_bad(spark, end):
    lines = spark.createDataFrame([("p", 1, f"1,2,3.5{end}")], "path STRING, line_no BIGINT, value STRING")
    assert parse.parse_lines(lines, F.lit(True)).first()["error"] == "bad_weight"


def test_alpha_is_exact_or_refused_for_its_reason():
    assert alpha_fraction(2 / 13) == Fraction(2, 13)
    assert alpha_fraction(1e-7) == Fraction(1, 10**7)
    with pytest.raises(ValueError, match="denominator"):
        alpha_fraction(1e-12)


def test_any_number_of_solutions(spark):
    verts = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    rows = spark.range(10_001).select(
        F.concat(F.lit("s"), "id").alias("solution"), F.lit(1).cast("bigint").alias("id"),
        F.lit(7).cast("bigint").alias("cluster_id"))
    assert graph.attach_clusters_per_key(verts, rows).count() == 20_002
    missing = verify.vertex_set_mismatch(verts, rows)
    assert missing.count() == 10_001 and {r[0] for r in missing.select("id").distinct().collect()} == {2}


def test_iterative_jobs_run_on_stock_settings(tmp_path):
    """A fresh process without any configuration folder clusters a triangle both ways."""
    code = (
        "from signet.session import build_session\n"
        "from signet.operators import bucketed, pivot\n"
        "spark = build_session(master='local[2]', shuffle_partitions=2)\n"
        "edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (1, 3, 1.0)], 'src BIGINT, dst BIGINT, weight DOUBLE')\n"
        "print('rows', bucketed.run_bucketed_trials(edges, trials=1, seed=42).clustering().count(),"
        " pivot.pivot_clustering(edges).count())\n"
    )
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    assert "rows 3 3" in done.stdout, done.stderr[-2000:]
