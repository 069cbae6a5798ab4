"""Reference SQL (DuckDB) for the bucketed greedy method, with its rounds unrolled.

The text is fixed once the number of trials is fixed: one materialised step
per bucket round, shared by all trials through a ``trial`` column. It defines
``labels(trial, id, cluster_id)``, ``costs(trial, seed, cost)``,
``nc(trial, n_clusters)`` and ``kept(trial)`` for a final SELECT.
"""

from __future__ import annotations

POSITIVE = "(weight IS NULL OR (NOT isnan(weight) AND weight >= 0))"


def _bucket(seed: str, vid: str) -> str:
    h = (
        f"CAST(('0x' || substr(md5(CAST({seed} AS VARCHAR) || ':' || CAST({vid} AS VARCHAR)),"
        " 1, 8)) AS BIGINT)"
    )
    return f"CAST(({h} * 13) // 8589934592 AS INTEGER)"


def bucketed_ctes(edges_sql: str, trials: int, seed: int = 42, n_buckets: int = 7) -> str:
    """``WITH`` clause computing every trial of the method over ``edges_sql``."""
    parts = [
        f"e AS (SELECT src, dst, CASE WHEN {POSITIVE} THEN 1 ELSE 0 END AS pos FROM ({edges_sql}) x)",
        "c AS (SELECT src, dst, CAST(sum(pos) AS BIGINT) AS n_pos, "
        "CAST(sum(1 - pos) AS BIGINT) AS n_neg FROM e GROUP BY src, dst)",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        f"t AS (SELECT CAST(range AS INTEGER) AS trial, CAST(range + {seed} AS BIGINT) AS seed "
        f"FROM range({trials}))",
        f"s0 AS MATERIALIZED (SELECT t.trial, v.id, {_bucket('t.seed', 'v.id')} AS bucket, "
        "v.id AS cluster_id FROM v CROSS JOIN t)",
        f"te AS MATERIALIZED (SELECT t.trial, c.src, c.dst, c.n_pos, c.n_neg, "
        f"{_bucket('t.seed', 'c.src')} AS bucket FROM c CROSS JOIN t)",
    ]
    for b in range(n_buckets):
        parts.append(
            f"g{b} AS (SELECT te.trial, te.src AS sc, s.cluster_id AS dc, "
            f"sum(te.n_pos) - sum(te.n_neg) AS gain FROM te JOIN s{b} s "
            f"ON s.trial = te.trial AND s.id = te.dst WHERE te.bucket = {b} GROUP BY 1, 2, 3)"
        )
        parts.append(
            f"m{b} AS (SELECT trial, sc, dc FROM (SELECT *, row_number() OVER "
            f"(PARTITION BY trial, sc ORDER BY gain DESC, dc) AS rn FROM g{b} WHERE gain >= 0) r "
            "WHERE rn = 1)"
        )
        parts.append(
            f"s{b + 1} AS MATERIALIZED (SELECT s.trial, s.id, s.bucket, "
            f"coalesce(m.dc, s.cluster_id) AS cluster_id FROM s{b} s LEFT JOIN m{b} m "
            "ON m.trial = s.trial AND m.sc = s.cluster_id)"
        )
    parts += [
        f"labels AS (SELECT trial, id, cluster_id FROM s{n_buckets})",
        "costs AS (SELECT t.trial, t.seed, CAST(coalesce(x.cost, 0) AS BIGINT) AS cost FROM t "
        "LEFT JOIN (SELECT te.trial, sum(CASE WHEN a.cluster_id = b.cluster_id THEN te.n_neg "
        "ELSE te.n_pos END) AS cost FROM te JOIN labels a ON a.trial = te.trial AND a.id = te.src "
        "JOIN labels b ON b.trial = te.trial AND b.id = te.dst GROUP BY te.trial) x "
        "ON x.trial = t.trial)",
        "nc AS (SELECT trial, count(DISTINCT cluster_id) AS n_clusters FROM labels GROUP BY trial)",
        "kept AS (SELECT trial FROM costs ORDER BY cost, trial LIMIT 1)",
        "best AS (SELECT id, cluster_id FROM labels WHERE trial = (SELECT trial FROM kept))",
    ]
    return "WITH " + ",\n".join(parts) + "\n"


def trial_costs_select() -> str:
    """Final SELECT of the per-trial report."""
    return (
        "SELECT costs.trial, costs.seed, costs.cost, "
        "CAST(coalesce(nc.n_clusters, 0) AS BIGINT) AS n_clusters, "
        "costs.trial = (SELECT trial FROM kept) AS kept "
        "FROM costs LEFT JOIN nc USING (trial)"
    )
