"""Parsing exported text lines into typed edges, clusterings and matchings.

Rules, applied to every line:

* A line that is empty or holds only code points up to 32 is blank and skipped.
* Otherwise the line is trimmed, split on ``,``, each field trimmed of code
  points up to 32, and trailing empty fields are dropped.
* Fewer than two fields: ``too_few_fields``. The first two fields must be an
  optional sign and ASCII digits within the signed 64-bit range, else
  ``bad_id``. For weighted inputs a non-empty third field must be a decimal
  number with an optional exponent, ``NaN`` or ``Infinity``, optionally
  signed, else ``bad_weight``; without it the weight is 1.0. Later fields are
  ignored.

Parsing is all built-in column expressions, so it runs inside whole-stage
code generation. Lenient parsers return every line with an ``error`` column
(a quarantine); strict readers fail on the first bad line, naming its file and
line number, before anything is returned or written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signet.functions.columns import is_blank, trim_control
from signet.operators.metrics import combine
from signet.sources.lines import read_lines, read_values

ID_PATTERN = r"^[+-]?[0-9]+\z"
WEIGHT_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
BAD_WEIGHT = "bad_weight"

# Characters that stand for others in damaged lines, and what they stand for:
# no-break space, full-width digits, tab and semicolon. The byte-order mark
# comes last, without a counterpart, so it is removed.
FOREIGN_CHARACTERS = "\u00a0０１２３４５６７８９\t;\ufeff"
PLAIN_CHARACTERS = " 0123456789,,"


class MalformedLineError(ValueError):
    """Raised by the strict readers when a line does not parse."""


def _fields(value: Column) -> Column:
    return F.transform(F.split(trim_control(value), ",", -1), trim_control)


def _n_fields(fields: Column) -> Column:
    """Field count once trailing empty fields are dropped."""
    last_nonempty = F.array_position(F.reverse(F.transform(fields, lambda x: x != "")), True)
    return F.when(last_nonempty == 0, F.lit(0)).otherwise(F.size(fields) - last_nonempty + 1)


def _id(text: Column) -> Column:
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_lines(lines: DataFrame, weighted: Column | bool = True) -> DataFrame:
    """Parse every non-blank line: input columns plus ``src, dst, weight, error``.

    ``weighted`` says, per line, whether a third field is a weight (else the
    weight is always 1.0). On error ``src``, ``dst`` and ``weight`` are null
    and ``error`` names the first failed check.
    """
    weighted_col = F.lit(weighted) if isinstance(weighted, bool) else weighted
    staged = (
        lines.where(~is_blank("value"))
        .withColumn("_f", _fields(F.col("value")))
        .withColumn("_n", _n_fields(F.col("_f")))
        .withColumn("_src", _id(F.get("_f", 0)))
        .withColumn("_dst", _id(F.get("_f", 1)))
        .withColumn(
            "_w", F.when(weighted_col & (F.col("_n") >= 3), F.get("_f", 2))
        )
        .withColumn(
            "_has_w", F.col("_w").isNotNull() & (F.col("_w") != "")
        )
    )
    error = (
        F.when(F.col("_n") < 2, F.lit(TOO_FEW_FIELDS))
        .when(F.col("_src").isNull() | F.col("_dst").isNull(), F.lit(BAD_ID))
        .when(F.col("_has_w") & ~F.col("_w").rlike(WEIGHT_PATTERN), F.lit(BAD_WEIGHT))
    )
    staged = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    weight = F.when(F.col("_has_w"), F.col("_w").try_cast("double")).otherwise(F.lit(1.0))
    keep = [c for c in lines.columns]
    return staged.select(
        *keep,
        F.when(ok, F.col("_src")).alias("src"),
        F.when(ok, F.col("_dst")).alias("dst"),
        F.when(ok, weight).alias("weight"),
        "error",
    )


def parse_or_recover(lines: DataFrame, weighted: Column | bool = True) -> DataFrame:
    """:func:`parse_lines`, reading rejected lines once more with plain separators and digits.

    ``recovered`` is true for lines that only the second reading parses. Lines
    that parse as they stand are left as they are, and ``value`` always keeps the
    stored text. A line rejected twice has the error of the second reading.
    """
    columns = lines.columns
    first = parse_lines(lines, weighted)
    plain = F.translate("value", FOREIGN_CHARACTERS, PLAIN_CHARACTERS)
    rejected = F.col("error").isNotNull()
    again = first.select(
        *[c for c in columns if c != "value"], F.col("value").alias("_stored"), rejected.alias("_rejected"),
        F.when(rejected & ~is_blank(plain), plain).otherwise(F.col("value")).alias("value"))
    return parse_lines(again, weighted).withColumn("value", F.col("_stored")).select(
        *columns, "src", "dst", "weight", "error", (F.col("_rejected") & F.col("error").isNull()).alias("recovered"))


def line_report(lines: DataFrame, weighted: Column | bool = True) -> DataFrame:
    """Per file: ``path, n_lines, n_blank, n_parsed, n_too_few_fields, n_bad_id,
    n_bad_weight``; the last five add up to ``n_lines``."""
    weighted_col = F.lit(weighted) if isinstance(weighted, bool) else weighted
    marked = lines.select("path", "value", weighted_col.alias("_weighted"))
    blank = marked.where(is_blank("value")).groupBy("path").agg(
        F.count("*").alias("n_blank")
    )
    parsed = parse_lines(marked, F.col("_weighted")).groupBy("path").agg(
        F.count_if(F.col("error").isNull()).alias("n_parsed"),
        F.count_if(F.col("error") == TOO_FEW_FIELDS).alias("n_too_few_fields"),
        F.count_if(F.col("error") == BAD_ID).alias("n_bad_id"),
        F.count_if(F.col("error") == BAD_WEIGHT).alias("n_bad_weight"),
    )
    cols = ["n_blank", "n_parsed", "n_too_few_fields", "n_bad_id", "n_bad_weight"]
    merged = combine(["path"], [blank, parsed], {c: "bigint" for c in cols})
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
    out = merged.select("path", *filled)
    total = sum((F.col(c) for c in cols), F.lit(0))
    return out.select("path", total.cast("bigint").alias("n_lines"), *cols)


def require_parsed(parsed: DataFrame) -> None:
    """Raise :class:`MalformedLineError` naming the first bad line, if any."""
    bad = (
        parsed.where(F.col("error").isNotNull())
        .agg(F.min(F.struct("path", "line_no", "error")).alias("first"))
        .first()
    )
    first = bad["first"] if bad is not None else None
    if first is not None:
        raise MalformedLineError(
            f"malformed line {first['line_no']} of {first['path']}: {first['error']}"
        )


def strict_edges(lines: DataFrame, weighted: bool = True) -> DataFrame:
    """Typed edges ``src, dst, weight`` of lines that must all parse.

    Raises :class:`MalformedLineError` on the first bad line; blank lines are
    skipped. Unweighted input gets weight 1.0 whatever its later fields.
    """
    parsed = parse_lines(lines.select("path", "line_no", "value"), weighted)
    require_parsed(parsed)
    return parsed.select("src", "dst", "weight")


def _as_clustering(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("cluster_id"))


def _as_matching(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))


def strict_clustering(lines: DataFrame) -> DataFrame:
    """``id, cluster_id`` of ``vertex,cluster`` lines that must all parse; repeats kept."""
    return _as_clustering(strict_edges(lines, weighted=False))


def strict_matching(lines: DataFrame) -> DataFrame:
    """``src, dst`` (smaller id first) of ``u,v`` lines that must all parse."""
    return _as_matching(strict_edges(lines, weighted=False))


def _read_strict(spark: SparkSession, path: str, weighted: bool) -> DataFrame:
    """Edges of files whose lines must all parse; lines are numbered only to report a bad one."""
    parsed = parse_lines(read_values(spark, path).select("value"), weighted)
    if not parsed.where(F.col("error").isNotNull()).isEmpty():
        require_parsed(parse_lines(read_lines(spark, path), weighted))
    return parsed.select("src", "dst", "weight")


def read_weighted_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src,dst[,weight]`` part files; a missing weight is 1.0."""
    return _read_strict(spark, path, weighted=True)


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src,dst`` part files as edges of weight 1.0; later fields ignored."""
    return _read_strict(spark, path, weighted=False)


def read_clustering(spark: SparkSession, path: str) -> DataFrame:
    """Read ``vertex,cluster`` part files, keeping repeated vertices."""
    return _as_clustering(_read_strict(spark, path, weighted=False))


def read_matching(spark: SparkSession, path: str) -> DataFrame:
    """Read ``u,v`` part files as pairs with the smaller id first."""
    return _as_matching(_read_strict(spark, path, weighted=False))
