"""Session settings and the shared scratch folder used to cut lineage.

Iterative jobs write each round's state as Parquet under the folder the cluster
names in ``spark.checkpoint.dir``. A written table survives the loss of
executors and gives Catalyst honest size estimates for the next round, which a
chain of in-memory rounds does not.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "signet",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` is applied only when the cluster does not already name
    one; production clusters should set ``spark.checkpoint.dir`` to a shared
    folder.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` for this session.

    A session in local mode without the setting gets a fresh folder of its
    own; on a cluster the setting must name shared storage.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and required and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="signet-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root and required:
        raise RuntimeError(
            "signet needs a shared scratch folder: set spark.checkpoint.dir "
            "to a folder every executor can read and write"
        )
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared scratch folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/signet-{label}-{uuid.uuid4().hex}"


_MADE: set[str] = set()


@dataclass
class Stored:
    """A scratch table written by this process: its scan and its path."""

    df: DataFrame
    path: str


def store(df: DataFrame, label: str, partition_by: str | None = None, compression: str | None = None) -> Stored:
    """Write ``df`` to a fresh scratch table and return it with its path.

    This cuts the lineage of iterative plans and keeps the result on shared
    storage, so a lost executor does not force recomputing earlier rounds. Large
    tables take less room with the ``compression`` "zstd" than with Spark's default.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    _MADE.add(path)
    return Stored(spark.read.schema(df.schema).parquet(path), path)


def materialize(df: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh scratch table and return a scan of it."""
    return store(df, label, partition_by).df


def release(stored: Stored) -> None:
    """Delete a scratch table this process wrote, once nothing reads it.

    Iterative jobs call this for a round's table after the next round is on
    storage, so scratch space stays at about two rounds. Paths not written by
    :func:`store` in this process are never touched.
    """
    if stored.path not in _MADE:
        return
    spark = stored.df.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(stored.path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _MADE.discard(stored.path)
