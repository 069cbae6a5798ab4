"""Validators for submitted clusterings and matchings.

Checks return DataFrames: the offending rows, or one report row per
submission. Clustering checks run in the order duplicates, then vertex set,
then the score; matching checks in the order repeated pairs, pairs outside the
graph, then vertices used twice. Submissions are scoped by a key column such
as ``solution``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.operators.graph import canonical_edges
from signet.operators.metrics import clustering_summary, combine, degrees
from signet.session import materialize, release, store

KEY = "solution"


def _non_null(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("cluster_id").isNotNull())


def duplicate_assignments(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Ids listed more than once per key, even under the same cluster: ``key, id, n``.

    Rows with a null cluster_id are dropped first.
    """
    return (
        _non_null(rows)
        .groupBy(key, "id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )


def _listed_ids(rows: DataFrame, verts: DataFrame, key: str | None) -> DataFrame:
    """Distinct listed ``key, id`` with ``n`` rows and whether the id is a graph vertex."""
    keys = [key] if key else []
    marked = verts.select("id", F.lit(True).alias("in_graph"))
    return (
        _non_null(rows)
        .groupBy(*keys, "id")
        .agg(F.count("*").alias("n"))
        .join(marked, "id", "left")
        .select(*keys, "id", "n", F.coalesce("in_graph", F.lit(False)).alias("in_graph"))
    )


def vertex_set_mismatch(verts: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Graph vertices a submission leaves out (``missing``) and listed ids outside
    the graph (``extra``): ``key, id, kind``.

    Only submissions that list fewer graph vertices than there are get compared
    with the whole vertex set.
    """
    listed = _listed_ids(rows, verts, key)
    extra = listed.where(~F.col("in_graph")).select(key, "id", F.lit("extra").alias("kind"))
    names = rows.select(key).where(F.col(key).isNotNull()).distinct()
    complete = listed.where("in_graph").groupBy(key).agg(F.count("*").alias("n")).where(
        F.col("n") == verts.count()
    )
    expected = verts.select("id").crossJoin(names.join(complete, key, "left_anti"))
    missing = expected.join(listed.select(key, "id"), [key, "id"], "left_anti").select(
        key, "id", F.lit("missing").alias("kind")
    )
    return missing.unionByName(extra)


def _grouped(df: DataFrame, keys: list[str]):
    return df.groupBy(*keys) if keys else df.groupBy()


def clustering_checks(verts: DataFrame, rows: DataFrame, key: str | None = KEY) -> DataFrame:
    """Per submission: ``key, n_rows, n_null, n_duplicate, n_missing, n_extra``.

    Null-label rows are counted and then dropped; ``n_duplicate`` counts
    distinct ids listed more than once, ``n_missing`` graph vertices not
    listed and ``n_extra`` distinct listed ids outside the graph. With
    ``key=None`` all rows form one submission. The table (one row per
    submission) is stored once, so plans that filter rows by it do not
    repeat the checks.
    """
    keys = [key] if key else []
    held = store(verts.select("id"), "vertices")
    verts, n_vertices = held.df, held.df.count()
    per_row = _grouped(rows, keys).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("cluster_id").isNull()).alias("n_null")
    )
    per_id = _grouped(_listed_ids(rows, verts, key), keys).agg(
        F.count_if(F.col("n") > 1).alias("n_duplicate"),
        F.count_if("in_graph").alias("n_in_graph"),
        F.count_if(~F.col("in_graph")).alias("n_extra"),
    )
    merged = combine(
        keys,
        [per_row, per_id],
        {"n_rows": "bigint", "n_null": "bigint", "n_duplicate": "bigint",
         "n_in_graph": "bigint", "n_extra": "bigint"},
    )
    z = F.lit(0)
    checks = merged.select(
        *keys,
        F.coalesce("n_rows", z).cast("bigint").alias("n_rows"),
        F.coalesce("n_null", z).cast("bigint").alias("n_null"),
        F.coalesce("n_duplicate", z).cast("bigint").alias("n_duplicate"),
        (F.lit(n_vertices) - F.coalesce("n_in_graph", z)).cast("bigint").alias("n_missing"),
        F.coalesce("n_extra", z).cast("bigint").alias("n_extra"),
    )
    stored = materialize(checks, "clustering-checks")
    release(held)
    return stored


def valid_clusterings(verts: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of the submissions that are valid clusterings of the graph.

    Valid: no null label, no id listed twice and the listed ids are exactly
    the graph vertices. Output: ``key, id, cluster_id``.
    """
    checks = clustering_checks(verts, rows, key)
    ok = checks.where(
        (F.col("n_null") == 0)
        & (F.col("n_duplicate") == 0)
        & (F.col("n_missing") == 0)
        & (F.col("n_extra") == 0)
    ).select(key)
    return rows.join(ok, key, "left_semi").select(key, "id", "cluster_id")


def _status() -> F.Column:
    return (
        F.when(F.col("n_duplicate") > 0, F.lit("duplicate_vertex"))
        .when(F.col("n_missing") + F.col("n_extra") > 0, F.lit("vertex_mismatch"))
        .otherwise(F.lit("ok"))
    )


def verify_clustering(
    edges: DataFrame, verts: DataFrame, rows: DataFrame, key: str | None = KEY
) -> DataFrame:
    """Verdict per submission: ``key, status, n_duplicate, n_missing, n_extra,
    disagreements``.

    Every edge row is a positive edge (weights ignored). ``status`` is
    ``duplicate_vertex``, else ``vertex_mismatch``, else ``ok``; the
    complete-graph disagreement count is null unless ``ok``, and is computed
    only for submissions that pass. With ``key=None`` all rows form one
    submission.
    """
    keys = [key] if key else []
    checks = clustering_checks(verts, rows, key)
    verdict = checks.select(*keys, _status().alias("status"), "n_duplicate", "n_missing", "n_extra")
    if keys:
        ok_rows = _non_null(rows).join(verdict.where(F.col("status") == "ok"), key, "left_semi")
    else:
        passed = verdict.first()["status"] == "ok"
        ok_rows = _non_null(rows) if passed else _non_null(rows).limit(0)
    scores = clustering_summary(edges, ok_rows, keys).select(
        *keys, F.col("complete_cost").alias("disagreements")
    )
    if not keys:
        scores = scores.where(F.lit(passed))
    merged = combine(
        keys,
        [verdict, scores],
        {"status": "string", "n_duplicate": "bigint", "n_missing": "bigint", "n_extra": "bigint",
         "disagreements": "bigint"},
    )
    return merged.where(F.col("status").isNotNull()).select(
        *keys, "status", "n_duplicate", "n_missing", "n_extra",
        F.when(F.col("status") == "ok", F.coalesce("disagreements", F.lit(0)))
        .cast("bigint").alias("disagreements"),
    )


def solution_quarantine(verts: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """Every submitted row with the reason it is rejected, or null when accepted.

    Reasons in order: ``null_cluster``, ``not_in_graph``, then ``duplicate``
    when another remaining row of the same submission lists the same id (all
    such rows are rejected). Output: ``key, id, cluster_id, reason``.
    """
    marked = verts.select("id", F.lit(True).alias("in_graph"))
    staged = rows.join(marked, "id", "left").select(
        key, "id", "cluster_id", F.coalesce("in_graph", F.lit(False)).alias("in_graph")
    )
    remaining = staged.where(F.col("cluster_id").isNotNull() & F.col("in_graph"))
    dup_ids = (
        remaining.groupBy(key, "id")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select(key, "id", F.lit(True).alias("dup"))
    )
    reason = (
        F.when(F.col("cluster_id").isNull(), F.lit("null_cluster"))
        .when(~F.col("in_graph"), F.lit("not_in_graph"))
        .when(F.col("dup"), F.lit("duplicate"))
    )
    return staged.join(dup_ids, [key, "id"], "left").select(
        key, "id", "cluster_id", reason.alias("reason")
    )


def repair_clustering(verts: DataFrame, rows: DataFrame, key: str = KEY) -> DataFrame:
    """A valid clustering from each submission: ``key, id, cluster_id, repair``.

    Rows without a label or outside the graph are dropped. A vertex keeps its
    label if its other rows agree on it; else it gets its own id, and ``repair``
    says ``missing`` or ``conflict``.
    """
    labels = _non_null(rows).groupBy(key, "id").agg(
        F.min("cluster_id").alias("label"), F.max("cluster_id").alias("other"))
    every = verts.select("id").distinct().crossJoin(F.broadcast(rows.select(key).distinct()))
    agreed = F.col("label") == F.col("other")
    return every.join(labels, [key, "id"], "left").select(
        key, "id",
        F.when(agreed, F.col("label")).otherwise(F.col("id")).alias("cluster_id"),
        F.when(F.col("label").isNull(), "missing").when(~agreed, "conflict").alias("repair"),
    )


def _k(key: str | None) -> list[str]:
    return [key] if key else []


def canonical_pairs(matching: DataFrame, key: str | None = KEY) -> DataFrame:
    """Matched pairs with the smaller id first: ``key, src, dst``."""
    return matching.select(
        *_k(key), F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )


def duplicate_matched_edges(matching: DataFrame, key: str | None = KEY) -> DataFrame:
    """Pairs listed more than once, reversed pairs colliding: ``key, src, dst, n``."""
    return (
        canonical_pairs(matching, key)
        .groupBy(*_k(key), "src", "dst")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
    )


def graph_pairs(edges: DataFrame) -> DataFrame:
    """Distinct unordered pairs of the graph, whatever the weight: ``src, dst``."""
    return canonical_edges(edges).select("src", "dst").distinct()


def _marked_pairs(edges: DataFrame, matching: DataFrame, key: str | None) -> DataFrame:
    g = graph_pairs(edges).withColumn("in_graph", F.lit(True))
    return (
        canonical_pairs(matching, key)
        .groupBy(*_k(key), "src", "dst")
        .agg(F.count("*").alias("n"))
        .join(g, ["src", "dst"], "left")
        .select(*_k(key), "src", "dst", "n",
                F.coalesce("in_graph", F.lit(False)).alias("in_graph"))
    )


def foreign_matched_edges(
    edges: DataFrame, matching: DataFrame, key: str | None = KEY
) -> DataFrame:
    """Distinct matched pairs that are not graph edges: ``key, src, dst``.

    Direction and weight are ignored; a self-pair is an edge only if the graph
    has that self-loop.
    """
    marked = _marked_pairs(edges, matching, key)
    return marked.where(~F.col("in_graph")).select(*_k(key), "src", "dst")


def matching_degrees(matching: DataFrame, key: str | None = KEY) -> DataFrame:
    """Rows per vertex and submission, a self-pair counting 2: ``key, id, degree``."""
    return (
        matching.select(*_k(key), F.explode(F.array("src", "dst")).alias("id"))
        .groupBy(*_k(key), "id")
        .agg(F.count("*").alias("degree"))
    )


def overmatched_vertices(matching: DataFrame, key: str | None = KEY) -> DataFrame:
    """Vertices a matching uses two or more times: ``key, id, degree``."""
    return matching_degrees(matching, key).where(F.col("degree") >= 2)


def verify_matching(edges: DataFrame, matching: DataFrame, key: str | None = KEY) -> DataFrame:
    """Verdict per matching: ``key, status, n_duplicate, n_foreign, n_overmatched, size``.

    ``status`` is ``duplicate_edge``, else ``not_subset``, else
    ``not_matching``, else ``ok``; ``size`` (rows) is null unless ``ok``.
    Maximality is not checked. With ``key=None`` the whole input is one
    matching and an empty one is ``ok`` with size 0.
    """
    keys = _k(key)
    marked = _marked_pairs(edges, matching, key)
    pair_stats = (marked.groupBy(*keys) if keys else marked.groupBy()).agg(
        F.count_if(F.col("n") > 1).alias("n_duplicate"),
        F.count_if(~F.col("in_graph")).alias("n_foreign"),
        F.sum("n").alias("n_rows"),
    )
    degs = matching_degrees(matching, key)
    vertex_stats = (degs.groupBy(*keys) if keys else degs.groupBy()).agg(
        F.count_if(F.col("degree") >= 2).alias("n_overmatched")
    )
    merged = combine(
        keys,
        [pair_stats, vertex_stats],
        {"n_duplicate": "bigint", "n_foreign": "bigint", "n_rows": "bigint",
         "n_overmatched": "bigint"},
    )
    z = F.lit(0)
    filled = merged.select(
        *keys,
        F.coalesce("n_duplicate", z).cast("bigint").alias("n_duplicate"),
        F.coalesce("n_foreign", z).cast("bigint").alias("n_foreign"),
        F.coalesce("n_overmatched", z).cast("bigint").alias("n_overmatched"),
        F.coalesce("n_rows", z).cast("bigint").alias("n_rows"),
    )
    status = (
        F.when(F.col("n_duplicate") > 0, F.lit("duplicate_edge"))
        .when(F.col("n_foreign") > 0, F.lit("not_subset"))
        .when(F.col("n_overmatched") > 0, F.lit("not_matching"))
        .otherwise(F.lit("ok"))
    )
    return filled.select(
        *keys,
        status.alias("status"),
        "n_duplicate",
        "n_foreign",
        "n_overmatched",
        F.when(status == "ok", F.col("n_rows")).cast("bigint").alias("size"),
    )


def edge_profile(edges: DataFrame) -> DataFrame:
    """One row profiling weights and shape of an edge list.

    ``n_rows, n_null, n_positive, n_zero, n_negative, n_nan, n_self_loops,
    n_repeated_pairs`` (distinct unordered pairs with two or more rows).
    """
    w = F.col("weight")
    finite = w.isNotNull() & ~F.isnan(w)
    per_pair = canonical_edges(edges).groupBy("src", "dst").agg(
        F.count("*").alias("n"),
        F.count_if(w.isNull()).alias("n_null"),
        F.count_if(finite & (w > 0)).alias("n_positive"),
        F.count_if(finite & (w == 0)).alias("n_zero"),
        F.count_if(finite & (w < 0)).alias("n_negative"),
        F.count_if(w.isNotNull() & F.isnan(w)).alias("n_nan"),
        F.count_if(F.col("src") == F.col("dst")).alias("n_self"),
    )
    return per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum("n_positive"), F.lit(0)).cast("bigint").alias("n_positive"),
        F.coalesce(F.sum("n_zero"), F.lit(0)).cast("bigint").alias("n_zero"),
        F.coalesce(F.sum("n_negative"), F.lit(0)).cast("bigint").alias("n_negative"),
        F.coalesce(F.sum("n_nan"), F.lit(0)).cast("bigint").alias("n_nan"),
        F.coalesce(F.sum("n_self"), F.lit(0)).cast("bigint").alias("n_self_loops"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("n_repeated_pairs"),
    )
