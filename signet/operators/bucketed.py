"""Rank-bucketed greedy correlation clustering, best of several seeded trials.

Each trial ranks vertices by a seeded hash and splits them into
``ceil(1 / alpha)`` buckets. Labels start as the vertices' own ids. For each
bucket in ascending order, every vertex of the bucket sums, per label held by
the destinations of its *outgoing* rows, positive minus negative rows; if the
best sum is >= 0 (ties to the smaller label), every vertex carrying the
source's label takes that label. All moves of a round apply at once and are
never chained. The trial with the fewest listed-edge disagreements wins, the
earliest on ties.

A vertex keeps its own id as label until its own bucket's round (only labels
of that bucket's vertices can move in a round), so the active vertices of a
round are exactly the bucket's vertices and each one's label is its id.

Scale notes
-----------
* Trials share rounds through a ``trial`` column: one pass of
  ``ceil(1/alpha)`` rounds serves every trial.
* Repeated rows are pre-aggregated into ``(src, dst, n_pos, n_neg)`` once; the
  gain of a label is a sum over these counts, so the result is unchanged.
* The pair counts are kept on the executors' disks for all trials, with the buckets
  of their sources under every seed. A round picks its rows as it scans them.
* They are dealt to tasks by destination, so looking up the labels of destinations
  moves only labels, one row per vertex, and no pairs.
* A round sends each row to its source once; gains and best moves are both found
  there. The rows of a source with a large share of the graph go to many tasks.
* The labels that moved are written to the shared scratch folder after every
  round, which cuts the lineage and keeps Catalyst's size estimates honest.
* The rows of a hub are dealt to many tasks by their other end, and its labels go
  to each of them. A giant cluster skews the relabel join on ``cluster_id``, a
  sort-merge join that adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signet.functions.columns import bucket_count, bucket_of, is_positive, rank_hash
from signet.operators.graph import checked_edges, vertices as vertex_set
from signet.operators.metrics import clustering_summary
from signet.session import Stored, materialize, release, store

DEFAULT_ALPHA = Fraction(2, 13)
DEFAULT_SEED = 42
DEFAULT_TRIALS = 5
#: The rows of a vertex with this share of them all are dealt to several tasks.
HEAVY_SHARE = 0.01
HEAVY_PARTS = 64
#: Rows are dealt so that a task counts the gains, or the signs, of about this many.
ROWS_A_TASK = 500_000


def _trial_column(seeds: list[int]):
    return F.explode(
        F.array(*[F.struct(F.lit(t).alias("trial"), F.lit(s).cast("bigint").alias("seed"))
                  for t, s in enumerate(seeds)])
    ).alias("t")


def dealt(rows: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Rows with equal ``columns`` brought together in at least that many tasks.

    A given number of tasks isn't merged to fewer later, so the memory of a task
    doesn't grow with the input.
    """
    spark = rows.sparkSession
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(max(tasks, usual), *columns)


def heavy_vertices(rows: DataFrame, end: str, n_rows: int) -> tuple[int, ...]:
    """The vertices at one end, ``src`` or ``dst``, of at least ``HEAVY_SHARE`` of the rows."""
    likely = rows.stat.freqItems([end], HEAVY_SHARE).first()[0] or []
    counts = rows.where(F.col(end).isin(likely)).groupBy(end).agg(F.count("*").alias("n"))
    return tuple(r[end] for r in counts.where(F.col("n") >= HEAVY_SHARE * n_rows).collect())


def part_of(end: str, other: str, heavy: tuple[int, ...]) -> Column:
    """Which part of its vertex's rows a row is in: one of ``HEAVY_PARTS`` for heavy ones, else 0."""
    parts = F.when(F.col(end).isin(*heavy), HEAVY_PARTS).otherwise(1)
    return F.pmod(F.xxhash64(other), parts).cast("int").alias("part")


def with_labels(
    rows: DataFrame, end: str, other: str, labels: DataFrame, trials: int, tasks: int, heavy: tuple[int, ...]
) -> DataFrame:
    """Rows with the labels of one end in every trial: ``{end}_c0, {end}_c1, ...``, null where ``labels`` has none.

    Rows that are dealt by that end and their ``part`` already stay where they are.
    """
    if "part" not in rows.columns:
        rows = dealt(rows.select("*", part_of(end, other, heavy)), tasks, end, "part")
    last = F.when(F.col("id").isin(*heavy), HEAVY_PARTS - 1).otherwise(0)
    copies = labels.select("trial", F.col("id").alias(end), "cluster_id", F.explode(F.sequence(F.lit(0), last)).alias("part"))
    wide = dealt(copies, tasks, end, "part").groupBy(end, "part").agg(
        *[F.max(F.when(F.col("trial") == t, F.col("cluster_id"))).alias(f"{end}_c{t}") for t in range(trials)])
    return rows.join(wide, [end, "part"], "left").drop("part")


def sign_counts(edges: DataFrame, *others: str) -> DataFrame:
    """Rows per directed pair by sign: ``src, dst, n_pos, n_neg, n_zero, n_nan``.

    Zeros are among the positive rows and NaNs among the negative ones. ``others``
    are columns that depend on the pair only and are kept.
    """
    pos, weight = is_positive("weight"), F.col("weight")
    return edges.groupBy("src", "dst", *others).agg(
        F.count_if(pos).alias("n_pos"), F.count_if(~pos).alias("n_neg"),
        F.count_if(weight == 0).alias("n_zero"), F.count_if(F.isnan(weight)).alias("n_nan"),
    )


def initial_state(
    verts: DataFrame, seeds: list[int], alpha: float | Fraction = DEFAULT_ALPHA
) -> DataFrame:
    """One row per trial and vertex: ``trial, id, bucket, cluster_id = id``."""
    return (
        verts.select("id", _trial_column(seeds))
        .select(
            F.col("t.trial").alias("trial"),
            "id",
            bucket_of(rank_hash("id", F.col("t.seed")), alpha).alias("bucket"),
            F.col("id").alias("cluster_id"),
        )
    )


def bucketed_pairs(counts: DataFrame, seeds: Sequence[int], alpha: float | Fraction = DEFAULT_ALPHA) -> DataFrame:
    """Pair counts with the bucket of the source under each seed: ``bucket_0, bucket_1, ...``."""
    return counts.select("*", *[
        bucket_of(rank_hash("src", s), alpha).alias(f"bucket_{t}") for t, s in enumerate(seeds)])


def active_pairs(pairs: DataFrame, bucket: int) -> DataFrame:
    """Pairs whose source is in the bucket, once for each trial that puts it there.

    Output: ``trial, src, dst, n_pos, n_neg`` and ``part``, if the pairs have it.
    """
    kept = [c for c in ("src", "dst", "n_pos", "n_neg", "part") if c in pairs.columns]
    buckets = F.array(*[F.col(c) for c in pairs.columns if c.startswith("bucket_")])
    return (
        pairs.where(F.array_contains(buckets, bucket))
        .select(*kept, F.posexplode(buckets).alias("trial", "bucket"))
        .where(F.col("bucket") == bucket)
        .select("trial", *kept)
    )


@dataclass
class Spread:
    """How rows are dealt: the least number of tasks for a round and for all pairs, and
    the sources and destinations whose rows are too many for one."""

    tasks: int = 1
    heavy: tuple[int, ...] = ()
    pair_tasks: int = 1
    hubs: tuple[int, ...] = ()


def spread_of(
    pairs: DataFrame, trials: int, n_buckets: int, pair_tasks: int = 1, hubs: tuple[int, ...] = ()
) -> Spread:
    """Tasks for about ``ROWS_A_TASK`` rows of a round each, and the sources of at least ``HEAVY_SHARE`` of all pairs."""
    n_pairs = pairs.count()
    tasks = 1 + n_pairs * trials // (n_buckets * ROWS_A_TASK)
    return Spread(tasks, heavy_vertices(pairs, "src", n_pairs), pair_tasks, hubs)


@dataclass
class Pairs:
    """The pair counts of a graph, dealt by destination and kept on the executors' disks."""

    df: DataFrame
    spread: Spread

    def together(self, labels: DataFrame, trials: int) -> DataFrame:
        """Pair counts of pairs whose ends share a label in some trial, with ``same_0, same_1, ...``.

        ``labels`` has ``trial, id, cluster_id`` for trials ``0 .. trials - 1``. Each
        end of a pair is looked up once for all trials.
        """
        s, counts = self.spread, ["src", "dst", "n_pos", "n_neg", "n_zero", "n_nan"]
        one_end = with_labels(self.df.select(*counts, "part"), "dst", "src", labels, trials, s.pair_tasks, s.hubs)
        both = with_labels(one_end, "src", "dst", labels, trials, s.pair_tasks, s.heavy)
        same = [F.col(f"src_c{t}") == F.col(f"dst_c{t}") for t in range(trials)]
        return both.where(reduce(Column.__or__, same)).select(*counts, *[c.alias(f"same_{t}") for t, c in enumerate(same)])

    def totals(self, clustering: DataFrame) -> DataFrame:
        """How the edge rows fare under a clustering of all vertices: ``m, m_in, listed_cost, agreements``."""
        labels = clustering.select(F.lit(0).alias("trial"), "id", "cluster_id")
        return trial_scores(self, self.together(labels, 1), 1).select(
            "m", "m_in", F.col("cost").alias("listed_cost"), "agreements")

    def release(self) -> None:
        """Free the disks."""
        self.df.unpersist()


def current_labels(active: DataFrame, moved: DataFrame | None, trials: int = 1, spread: Spread = Spread()) -> DataFrame:
    """Active pairs with the label of their destination: ``trial, src_cluster, gain, dst_cluster``.

    ``moved`` holds the labels of the vertices that moved before this round, if
    any did. All others carry their own id.
    """
    columns = ["trial", F.col("src").alias("src_cluster"), (F.col("n_pos") - F.col("n_neg")).alias("gain")]
    if moved is None:  # every label has one row, so others can't win
        return active.select(*columns, F.col("dst").alias("dst_cluster")).where("gain >= 0")
    labelled = with_labels(active, "dst", "src", moved, trials, spread.pair_tasks, spread.hubs)
    label = F.get(F.array(*[f"dst_c{t}" for t in range(trials)]), F.col("trial"))
    return labelled.select(*columns, F.coalesce(label, "dst").alias("dst_cluster"))


def cluster_gains(labelled: DataFrame, spread: Spread = Spread()) -> DataFrame:
    """Gain of each active source towards each label its destinations hold.

    Output: ``trial, src_cluster, dst_cluster, gain`` and, if there are heavy
    sources, ``part``; a self-loop gives ``src_cluster = dst_cluster``. The rows of
    a source are in one task, those of a heavy one in a task per part.
    """
    place = ["src_cluster"]
    if spread.heavy:
        labelled = labelled.select("*", part_of("src_cluster", "dst_cluster", spread.heavy))
        place.append("part")
    return dealt(labelled, spread.tasks, *place).groupBy("trial", *place, "dst_cluster").agg(F.sum("gain").alias("gain"))


_TWO_64 = Decimal(2**64)
_MAX_LONG = Decimal(2**63 - 1)


def _dec(c) -> Column:
    return c.cast("decimal(38,0)")


def best_moves(gains: DataFrame) -> DataFrame:
    """Per source label, the destination with the highest gain >= 0.

    Ties go to the smaller destination label; a gain of 0 still moves.
    Output: ``trial, src_cluster, dst_cluster, gain``.

    The choice maximises ``(gain, -dst_cluster)``. Both parts fit in one
    decimal key, ``gain * 2^64 + (2^63 - 1 - dst_cluster)``, so a plain
    ``max`` runs as a hash aggregate with map-side partial aggregation
    instead of a sort-based aggregate over a struct.
    """
    two64 = _dec(F.lit(_TWO_64))
    key = _dec(F.col("gain")) * two64 + (_dec(F.lit(_MAX_LONG)) - _dec(F.col("dst_cluster")))
    best = gains.where(F.col("gain") >= 0).withColumn("k", key)
    if "part" in gains.columns:
        best = best.groupBy("trial", "src_cluster", "part").agg(F.max("k").alias("k"))
    best = best.groupBy("trial", "src_cluster").agg(F.max("k").alias("k"))
    low = F.pmod(F.col("k"), two64)
    return best.select(
        "trial",
        "src_cluster",
        (_dec(F.lit(_MAX_LONG)) - low).cast("bigint").alias("dst_cluster"),
        ((F.col("k") - low) / two64).cast("bigint").alias("gain"),
    )


def apply_moves(state: DataFrame, moves: DataFrame) -> DataFrame:
    """Relabel every vertex whose current label has a move, all at once, one hop."""
    m = moves.select(
        "trial", F.col("src_cluster").alias("cluster_id"), F.col("dst_cluster").alias("to")
    )
    others = [c for c in state.columns if c not in ("trial", "cluster_id")]
    return state.join(m, ["trial", "cluster_id"], "left").select(
        "trial", *others, F.coalesce("to", "cluster_id").alias("cluster_id")
    )


def trial_scores(pairs: Pairs, together: DataFrame, trials: int) -> DataFrame:
    """How the edge rows fare under each trial: ``trial, m, m_in, cost, agreements``.

    ``cost`` is the listed-edge cost, negative rows inside plus positive rows
    across; rows of weight zero or NaN never agree. All rows are counted as if they
    were across first, and then those of the pairs ``together`` are moved inside.
    """
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    inside = n_pos - F.col("n_zero")
    across = n_neg - F.col("n_nan")
    every = pairs.df.agg(
        F.sum(n_pos + n_neg).alias("m"), F.sum(n_pos).alias("cost"), F.sum(across).alias("agreements")).first()

    def total(name: str, moved: Column) -> Column:
        start = F.lit(every[name] if name in every else 0).cast("bigint")
        return F.array(*[
            start + F.coalesce(F.sum(F.when(F.col(f"same_{t}"), moved)), F.lit(0)) for t in range(trials)]).alias(name)

    sums = together.agg(
        total("m", F.lit(0)), total("m_in", n_pos + n_neg), total("cost", n_neg - n_pos),
        total("agreements", inside - across))
    figures = ["m", "m_in", "cost", "agreements"]
    return sums.select(F.posexplode(F.arrays_zip(*figures)).alias("trial", "s")).select(
        "trial", *[F.col(f"s.{c}").alias(c) for c in figures])


@dataclass
class TrialRun:
    """The outcome of a batch of bucketed trials.

    ``labels``: ``trial, id, cluster_id`` for every trial (partitioned by
    trial). ``costs``: ``trial, seed, cost, n_clusters, kept``. ``totals``:
    ``trial, m, m_in, listed_cost, agreements`` as in
    :func:`~signet.operators.metrics.edge_agreement_totals`. ``pairs``: the graph's
    pair counts, and ``together`` those of them whose ends share a label in some
    trial, if they were to be kept.
    """

    labels: DataFrame
    costs: DataFrame
    totals: DataFrame
    best_trial: int
    pairs: Pairs | None = None
    together: DataFrame | None = None

    def clustering(self) -> DataFrame:
        """The kept trial's clustering: ``id, cluster_id``."""
        return self.labels.where(F.col("trial") == self.best_trial).select("id", "cluster_id")

    def best_cost(self) -> int:
        """The listed-edge cost of the kept trial."""
        return int(self.costs.where(F.col("trial") == self.best_trial).first()["cost"])

    def summary(self, edges: DataFrame) -> DataFrame:
        """The kept clustering's size and costs, from the edge totals of its trial."""
        totals = self.totals.where(F.col("trial") == self.best_trial).drop("trial")
        return clustering_summary(edges, self.clustering(), totals=totals)


def _check_params(trials: int, alpha) -> None:
    if trials < 1:
        raise ValueError("trials must be at least 1")
    bucket_count(alpha)


def move_labels(moved: DataFrame | None, moves: DataFrame, can_move: Column | None = None) -> DataFrame:
    """The labels of all vertices that moved so far: ``trial, id, cluster_id``.

    A vertex carries its own id until it moves, so each move adds its vertex, and
    those that took its id as their label before go with it. ``can_move`` tells the
    rows whose label may be among the moves, if that is known.
    """
    new = moves.select("trial", F.col("src_cluster").alias("id"), F.col("dst_cluster").alias("cluster_id"))
    if moved is None:
        return new
    if can_move is None:
        return apply_moves(moved, moves).unionByName(new)
    return apply_moves(moved.where(can_move), moves).unionByName(moved.where(~can_move)).unionByName(new)


def rounds_from_state(
    active_of, state: DataFrame, n_buckets: int, final_partition_by: str | None = None, spread: Spread = Spread(),
    trials: int = 1, label_bucket: Column | None = None,
) -> Stored:
    """Run bucket rounds ``0 .. n_buckets-1`` from a given labelling.

    ``active_of(b)`` gives the ``trial, src, dst, n_pos, n_neg`` rows whose source
    lies in bucket ``b``, once per pair and trial, and ``part`` if they are dealt;
    ``state``: ``trial, id, cluster_id`` with every label equal to its id.
    ``label_bucket`` is the bucket of the vertex that ``cluster_id`` names, if it can
    be told; only labels of the round's bucket move. Only labels that differ from it are written to the scratch folder, and the previous
    round's table is deleted once the next one is stored. Returns the stored
    final state.
    """
    current = None
    for b in range(n_buckets):
        moved = None if current is None else current.df
        moves = best_moves(cluster_gains(current_labels(active_of(b), moved, trials, spread), spread)).where("src_cluster != dst_cluster")
        # Both the moved vertices and their followers need the moves.
        chosen = store(moves.select("trial", "src_cluster", "dst_cluster"), f"moves-b{b}", compression="zstd")
        can_move = None if label_bucket is None else label_bucket == b
        following = store(move_labels(moved, chosen.df, can_move), f"moved-b{b}", compression="zstd")
        release(chosen)
        if current is not None:
            release(current)
        current = following
    labels = state.select("trial", "id").join(current.df, ["trial", "id"], "left").select(
        "trial", "id", F.coalesce("cluster_id", "id").alias("cluster_id"))
    final = store(labels, "labels", final_partition_by, "zstd")
    release(current)
    return final


def pairs_of(edges: DataFrame, seeds: Sequence[int] = (), alpha: float | Fraction = DEFAULT_ALPHA) -> Pairs:
    """The pair counts of a graph, with the buckets of their sources under the given seeds."""
    n_rows = edges.count()
    tasks, hubs = 1 + n_rows // ROWS_A_TASK, heavy_vertices(edges, "dst", n_rows)
    # Most pairs have one row, so counting them before they meet would fill memory for little.
    # Only signs count, and they take less room on the way than weights.
    rows = checked_edges(edges).select("src", "dst", F.signum("weight").alias("weight"), part_of("dst", "src", hubs))
    rows = dealt(rows, tasks, "dst", "part")
    counts = bucketed_pairs(sign_counts(rows, "part"), seeds, alpha).persist(StorageLevel.DISK_ONLY)
    return Pairs(counts, spread_of(counts, len(seeds), bucket_count(alpha), tasks, hubs))


def run_rounds(
    edges: DataFrame,
    seeds: list[int],
    alpha: float | Fraction = DEFAULT_ALPHA,
    verts: DataFrame | None = None,
) -> tuple[Stored, Pairs]:
    """Run every bucket round for the given seeds (one trial per seed).

    Returns ``(labels, pairs)``: the stored final ``trial, id, cluster_id``
    table and the pair counts; the caller releases them when done.
    """
    pairs = pairs_of(edges, seeds, alpha)
    verts = vertex_set(pairs.df) if verts is None else verts.select("id").distinct()
    seed = F.get(F.array(*[F.lit(s).cast("bigint") for s in seeds]), F.col("trial"))
    state = rounds_from_state(
        lambda b: active_pairs(pairs.df, b),
        initial_state(verts, seeds, alpha),
        bucket_count(alpha),
        final_partition_by="trial",
        spread=pairs.spread,
        trials=len(seeds),
        label_bucket=bucket_of(rank_hash("cluster_id", seed), alpha),
    )
    return state, pairs


def run_bucketed_trials(
    edges: DataFrame,
    trials: int = DEFAULT_TRIALS,
    alpha: float | Fraction = DEFAULT_ALPHA,
    seed: int = DEFAULT_SEED,
    verts: DataFrame | None = None,
    batch_size: int | None = None,
    keep_pairs: bool = False,
) -> TrialRun:
    """Run ``trials`` trials with seeds ``seed + t`` and score each one.

    Trials of one batch share their rounds; ``batch_size`` (all trials by
    default) bounds the label table at ``batch_size`` rows per vertex when
    memory or scratch space is tight. The result does not depend on it. With
    ``keep_pairs`` the result has the graph's pair counts, which the caller releases;
    that needs all trials in one batch.
    """
    _check_params(trials, alpha)
    batch = batch_size or trials
    if batch < 1:
        raise ValueError("batch_size must be at least 1")
    if keep_pairs and batch < trials:
        raise ValueError("pairs can only be kept if all trials are in one batch")
    label_parts: list[DataFrame] = []
    cost_parts: list[DataFrame] = []
    for first in range(0, trials, batch):
        seeds = [seed + t for t in range(first, min(trials, first + batch))]
        state, pairs = run_rounds(edges, seeds, alpha, verts)
        trial = F.col("trial") + first if first else F.col("trial")
        together = pairs.together(state.df, len(seeds))
        if keep_pairs:
            together = store(together, "pairs-together", compression="zstd").df
        costs_of = trial_scores(pairs, together, len(seeds)).withColumn("trial", trial)
        labels = state.df.select(trial.cast("int").alias("trial"), "id", "cluster_id")
        part = (
            labels.sparkSession.range(len(seeds))
            .select(
                (F.col("id") + first).cast("int").alias("trial"),
                (F.col("id") + first + seed).alias("seed"),
            )
            .join(costs_of, "trial", "left")
            .join(
                labels.groupBy("trial").agg(F.count_distinct("cluster_id").alias("n_clusters")),
                "trial",
                "left",
            )
        )
        cost_parts.append(materialize(part.coalesce(1), "trial-costs-batch"))
        if not keep_pairs:
            pairs.release()
        label_parts.append(labels)
    costs = cost_parts[0]
    for part in cost_parts[1:]:
        costs = costs.unionByName(part)
    costs = costs.select(
        "trial",
        "seed",
        F.coalesce("cost", F.lit(0)).cast("bigint").alias("cost"),
        F.coalesce("n_clusters", F.lit(0)).cast("bigint").alias("n_clusters"),
        "m", "m_in", "agreements",
    ).withColumn("kept", F.row_number().over(Window.orderBy("cost", "trial")) == 1)
    costs = materialize(costs.coalesce(1), "trial-costs")
    labels = label_parts[0]
    for part in label_parts[1:]:
        labels = labels.unionByName(part)
    best = costs.where("kept").select("trial").first()
    return TrialRun(
        labels=labels, costs=costs.select("trial", "seed", "cost", "n_clusters", "kept"),
        totals=costs.where("m IS NOT NULL").select("trial", "m", "m_in", F.col("cost").alias("listed_cost"), "agreements"),
        best_trial=int(best[0]) if best else 0, pairs=pairs if keep_pairs else None,
        together=together if keep_pairs else None)


def best_clustering(
    edges: DataFrame,
    trials: int = DEFAULT_TRIALS,
    alpha: float | Fraction = DEFAULT_ALPHA,
    seed: int = DEFAULT_SEED,
    verts: DataFrame | None = None,
) -> DataFrame:
    """Cheapest of ``trials`` bucketed trials: ``id, cluster_id``."""
    return run_bucketed_trials(edges, trials, alpha, seed, verts).clustering()


def bucketed_clustering(
    edges: DataFrame,
    alpha: float | Fraction = DEFAULT_ALPHA,
    seed: int = DEFAULT_SEED,
    verts: DataFrame | None = None,
) -> DataFrame:
    """One bucketed trial with ``seed``: ``id, cluster_id`` after the last bucket."""
    _check_params(1, alpha)
    state, pairs = run_rounds(edges, [seed], alpha, verts)
    pairs.release()
    return state.df.select("id", "cluster_id")


def first_round(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    alpha: float | Fraction = DEFAULT_ALPHA,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Gains, moves and relabelled state of bucket 0 of a single trial.

    Labels start as own ids. Returns ``(gains, moves, state)`` without the
    ``trial`` column; nothing is materialised.
    """
    state = initial_state(vertex_set(edges), [seed], alpha)
    active = active_pairs(bucketed_pairs(sign_counts(edges), [seed], alpha), 0)
    gains = active.select(
        "trial", F.col("src").alias("src_cluster"), F.col("dst").alias("dst_cluster"), "n_pos", "n_neg",
        (F.col("n_pos") - F.col("n_neg")).alias("gain"))
    moves = best_moves(gains)
    after = apply_moves(state, moves)
    return gains.drop("trial"), moves.drop("trial"), after.select("id", "cluster_id")
