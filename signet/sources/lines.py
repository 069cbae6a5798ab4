"""Lines of exported part files as a DataFrame ``path, line_no, value``.

Exports are directories of ``part-NNNNN`` text files written in parallel, next
to checksums (``*.crc``), markers such as ``_SUCCESS`` and other files. Only
top-level files whose name starts with ``part-`` and does not end with ``.crc``
contribute to a directory's content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "path STRING, line_no BIGINT, value STRING"


def split_path(lines: DataFrame) -> DataFrame:
    """Add ``dir`` (parent folder) and ``name`` (file name) columns from ``path``."""
    return lines.withColumn("dir", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).withColumn(
        "name", F.regexp_extract("path", r"([^/]*)$", 1)
    )


def is_part_file(name) -> F.Column:
    """True for names that start with ``part-`` and do not end with ``.crc``."""
    name = F.col(name) if isinstance(name, str) else name
    return name.startswith("part-") & ~name.endswith(".crc")


def contributing_lines(lines: DataFrame, dirs: Sequence[str] | None = None) -> DataFrame:
    """Lines of the part files directly inside ``dirs`` (all directories if None).

    Output adds ``dir`` and ``name`` to the input columns.
    """
    out = split_path(lines).where(is_part_file("name"))
    if dirs is not None:
        out = out.where(F.col("dir").isin(list(dirs)))
    return out


def dirs_below(lines: DataFrame, root: str, depth: int) -> DataFrame:
    """Contributing lines of directories exactly ``depth`` levels below ``root``."""
    root = root.rstrip("/")
    pattern = "^" + root.replace(".", r"\.") + "(/[^/]+)" + "{" + str(depth) + "}$"
    return split_path(lines).where(is_part_file("name") & F.col("dir").rlike(pattern))


def strip_final_cr(value) -> F.Column:
    """The line without one final carriage return."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(value, r"\r\z", "")


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a directory on its filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_values(spark: SparkSession, path: str, part_files_only: bool = True) -> DataFrame:
    """Lines as they are read, without numbers: ``path, block, row, value``.

    For a directory only its top-level ``part-*`` files (not ``*.crc``) are
    read unless ``part_files_only`` is False; a single file is read whatever
    its name. ``row`` grows within a file split, which starts at ``block``.
    """
    part_files_only = part_files_only and is_directory(spark, path)
    reader = spark.read
    if part_files_only:
        reader = reader.option("pathGlobFilter", "part-*")
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    if part_files_only:
        raw = raw.where(is_part_file("name"))
    return raw.drop("name")


def read_lines(spark: SparkSession, path: str, part_files_only: bool = True) -> DataFrame:
    """Read the files of :func:`read_values` as ``path, line_no, value``.

    ``line_no`` is the 1-based line number within each file. Lines of one file
    split are read in order, so the number is the split's offset in the file
    (a running sum over a small per-split table) plus the row's place in the
    split. Numbering costs a second scan and a join, so jobs that need the
    values alone should read those.
    """
    raw = read_values(spark, path, part_files_only)
    splits = raw.groupBy("path", "block").agg(
        F.min("row").alias("first_row"), F.count("*").alias("n")
    )
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)))
    return raw.join(offsets, ["path", "block"]).select(
        "path",
        (F.col("offset") + F.col("row") - F.col("first_row") + 1).alias("line_no"),
        "value",
    )
