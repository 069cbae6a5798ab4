"""Streaming ingest of part-file lines into an edge table and a quarantine.

Line records (``path, line_no, value``) arrive as files in a source folder, in
any order and batches. The stream keeps the lines of contributing part files,
drops a line already stored (keyed by ``path, line_no``), parses the rest and
appends parsed edges to one table and rejected lines with their reason to
another.

Restarts resume from the checkpoint without loss or repeats: each micro-batch
writes into its own ``batch_id=N`` folder of both tables with overwrite, so a
batch replayed after a failure replaces its own earlier partial output. Lines
delivered before are found in the tables that earlier batches wrote, so the
stream keeps no state that grows with the lines seen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signet.session import release, store
from signet.sources.lines import LINE_SCHEMA, contributing_lines
from signet.sources.parse import parse_lines

PARSED_COLUMNS = ["path", "line_no", "src", "dst", "weight", "error"]


def parsed_line_stream(
    lines: DataFrame,
    dirs: Sequence[str] | None,
    weighted: Column | bool,
    select_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Parsed stream of contributing lines (``PARSED_COLUMNS``).

    ``select_lines`` picks the contributing lines (adding ``dir``); by default
    the part files directly inside ``dirs``.
    """
    chosen = select_lines(lines) if select_lines else contributing_lines(lines, dirs)
    return parse_lines(chosen.select("path", "line_no", "value", "dir"), weighted).select(
        *PARSED_COLUMNS, "value"
    )


EDGE_SCHEMA = "path STRING, line_no BIGINT, src BIGINT, dst BIGINT, weight DOUBLE"
QUARANTINE_SCHEMA = "path STRING, line_no BIGINT, value STRING, error STRING"


def _new_lines(batch: DataFrame, batch_id: int, tables: Sequence[str]) -> DataFrame:
    """One row per line of the batch that no earlier batch stored.

    Only stored lines of the batch's own files are compared, and only by key.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(["path", "line_no"])
    paths = batch.select("path").distinct()
    for table in tables:
        stored = _table(spark, table, "path STRING, line_no BIGINT, batch_id BIGINT")
        earlier = stored.where(F.col("batch_id") < batch_id).join(paths, "path", "left_semi")
        fresh = fresh.join(earlier.select("path", "line_no"), ["path", "line_no"], "left_anti")
    return fresh


def _writer(edges_path: str, quarantine_path: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = store(_new_lines(batch, batch_id, [edges_path, quarantine_path]), "ingest-batch")
        write_parsed(
            rows.df, f"{edges_path}/batch_id={batch_id}", f"{quarantine_path}/batch_id={batch_id}"
        )
        release(rows)

    return write_batch


def write_parsed(parsed: DataFrame, edges_path: str, quarantine_path: str) -> None:
    """Write parsed edges to one Parquet table, and rejected lines with their
    text and reason to another; both are replaced. ``parsed`` has ``value`` too."""
    good = parsed.where(F.col("error").isNull())
    bad = parsed.where(F.col("error").isNotNull())
    good.select("path", "line_no", "src", "dst", "weight").write.mode("overwrite").parquet(edges_path)
    bad.select("path", "line_no", "value", "error").write.mode("overwrite").parquet(quarantine_path)


def start_edge_ingest(
    spark: SparkSession,
    source: str,
    edges_path: str,
    quarantine_path: str,
    checkpoint: str,
    dirs: Sequence[str] | None = None,
    weighted_dirs: Sequence[str] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    select_lines: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the ingest stream over Parquet line records under ``source``.

    ``dirs`` limits the export directories read; lines of ``weighted_dirs``
    carry a weight field, the others are read as two ids of weight 1.0.
    With ``available_now`` the stream processes what has arrived and stops.
    ``source`` may be a pattern, which matches files and folders of files alike.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source)
    weighted = (
        F.col("dir").isin(list(weighted_dirs)) if weighted_dirs is not None else F.lit(True)
    )
    parsed = parsed_line_stream(lines, dirs, weighted, select_lines)
    writer = (
        parsed.writeStream.foreachBatch(_writer(edges_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_ingested(spark: SparkSession, edges_path: str, quarantine_path: str) -> DataFrame:
    """Union of the edge and quarantine tables as ``PARSED_COLUMNS``."""
    edges = _table(spark, edges_path, EDGE_SCHEMA)
    bad = _table(spark, quarantine_path, QUARANTINE_SCHEMA)
    return edges.select(*PARSED_COLUMNS[:-1], F.lit(None).cast("string").alias("error")).unionByName(
        bad.select(
            "path",
            "line_no",
            F.lit(None).cast("bigint").alias("src"),
            F.lit(None).cast("bigint").alias("dst"),
            F.lit(None).cast("double").alias("weight"),
            "error",
        )
    )
