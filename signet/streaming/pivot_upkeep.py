"""Pivot clusters kept up to date while edges arrive as a stream.

A vertex is a pivot when no earlier neighbour, in the seeded order, is one. So
new edges can only change the decisions of their later ends, and a changed
decision only matters to the later neighbours of its vertex. Each batch decides
those vertices again, wave by wave, until no decision changes. In a random
order few vertices change per new edge, however large the graph is.

The state is a folder with two tables that only grow: ``arcs``, from vertices
to earlier neighbours, and ``labels``, with the vertices whose cluster changed.
Every batch writes its own ``batch_id=N`` folder of both, with overwrite, and
reads what earlier batches wrote. A batch that is run again after a failure
thus replaces its partial output, and arcs delivered before are recognised.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signet.operators.graph import checked_edges, vertices
from signet.operators.pivot import DEFAULT_SEED, earlier_arcs, pivot_clustering
from signet.session import Stored, release, store

EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight DOUBLE"
ARC_SCHEMA = "v BIGINT, u BIGINT, h_u BIGINT, batch_id BIGINT"
LABEL_SCHEMA = "id BIGINT, cluster_id BIGINT, batch_id BIGINT"

#: The batch number of the graph that was clustered before the stream began.
START = -1


def _before(spark: SparkSession, state: str, table: str, schema: str, batch_id: int) -> DataFrame:
    """The rows of a state table that batches before ``batch_id`` wrote."""
    return spark.read.schema(schema).parquet(f"{state}/{table}").where(F.col("batch_id") < batch_id)


def _write(df: DataFrame, state: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{state}/{table}/batch_id={batch_id}")


def start_state(edges: DataFrame, state: str, seed: int = DEFAULT_SEED) -> None:
    """Cluster the graph known so far and write it as the start of a new state folder."""
    _write(earlier_arcs(checked_edges(edges), seed), state, "arcs", START)
    path = f"{state}/arcs/batch_id={START}"
    arcs = Stored(edges.sparkSession.read.schema("v BIGINT, u BIGINT, h_u BIGINT").parquet(path), path)
    _write(pivot_clustering(edges, seed, known_arcs=arcs), state, "labels", START)


def latest_labels(labels: DataFrame) -> DataFrame:
    """Each vertex with the label that the last batch gave it: ``id, cluster_id``."""
    return labels.groupBy("id").agg(F.max_by("cluster_id", "batch_id").alias("cluster_id"))


def decide_again(again: DataFrame, arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels of the vertices ``again`` from what is now known of their earlier neighbours.

    Output: ``id, cluster_id, flipped``; ``flipped`` says that the vertex became
    a pivot or stopped being one. ``labels`` holds ``id, cluster_id, batch_id``,
    of which the last batch counts.
    """
    near = arcs.join(again.withColumnRenamed("id", "v"), "v", "left_semi")
    needed = near.select(F.col("u").alias("id")).union(again).distinct()
    known = latest_labels(labels.join(needed, "id", "left_semi"))
    pivots = known.where("id = cluster_id").select(F.col("id").alias("u"))
    taken = near.join(pivots, "u", "left_semi").groupBy(F.col("v").alias("id")).agg(
        F.min_by("u", F.struct("h_u", "u")).alias("pivot"))
    was_pivot = F.coalesce(F.col("cluster_id") == F.col("id"), F.lit(False))
    return again.join(taken, "id", "left").join(known, "id", "left").select(
        "id", F.coalesce("pivot", "id").alias("cluster_id"), (was_pivot != F.col("pivot").isNull()).alias("flipped"))


def apply_batch(edges: DataFrame, batch_id: int, state: str, seed: int = DEFAULT_SEED) -> None:
    """Add edges to the state and decide again every vertex whose cluster they can change."""
    spark = edges.sparkSession
    rows = store(checked_edges(edges), "arrived-edges")
    key = ["v", "u"]
    earlier = _before(spark, state, "arcs", ARC_SCHEMA, batch_id)
    _write(earlier_arcs(rows.df, seed).join(earlier.select(*key), key, "left_anti").select("v", "u", "h_u"),
           state, "arcs", batch_id)
    arcs = _before(spark, state, "arcs", ARC_SCHEMA, batch_id + 1)
    labels = _before(spark, state, "labels", LABEL_SCHEMA, batch_id)

    unseen = vertices(rows.df).join(labels, "id", "left_anti")
    later_ends = arcs.where(F.col("batch_id") == batch_id).select(F.col("v").alias("id"))
    again = store(unseen.union(later_ends).distinct(), "to-decide")
    waves: list[Stored] = []
    known = labels
    while not again.df.isEmpty():
        turn = F.lit(batch_id + len(waves)).cast("bigint").alias("batch_id")
        waves.append(store(decide_again(again.df, arcs, known).select("id", "cluster_id", turn, "flipped"), "decided"))
        flipped = waves[-1].df.where("flipped").select(F.col("id").alias("u"))
        following = store(arcs.join(flipped, "u", "left_semi").select(F.col("v").alias("id")).distinct(), "to-decide")
        release(again)
        again = following
        known = known.union(waves[-1].df.drop("flipped"))

    decided = reduce(DataFrame.union, [wave.df.drop("flipped") for wave in waves], labels.limit(0))
    now = latest_labels(decided)
    old = latest_labels(labels.join(now, "id", "left_semi"))
    _write(now.join(old, ["id", "cluster_id"], "left_anti").select("id", "cluster_id"), state, "labels", batch_id)
    for table in (rows, again, *waves):
        release(table)


def start_upkeep(
    spark: SparkSession,
    source: str,
    state: str,
    seed: int = DEFAULT_SEED,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet edge files that match ``source``.

    ``state`` is a folder that :func:`start_state` began; it also keeps the
    stream's progress, so a restart goes on where the last run stopped.
    """
    reader = spark.readStream.schema(EDGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.option("checkpointLocation", f"{state}/progress").foreachBatch(
        lambda batch, batch_id: apply_batch(batch, batch_id, state, seed))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cluster_changes(spark: SparkSession, state: str) -> DataFrame:
    """Every vertex with its cluster now and before the stream: ``id, cluster_id, old_cluster_id``.

    The old one is null for vertices that the first graph didn't have.
    """
    at_start = F.when(F.col("batch_id") == START, F.col("cluster_id"))
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{state}/labels").groupBy("id").agg(
        F.max_by("cluster_id", "batch_id").alias("cluster_id"), F.max(at_start).alias("old_cluster_id"))
