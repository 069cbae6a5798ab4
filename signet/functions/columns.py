"""Column expressions for signs, ranks and text handling.

Spark SQL orders NaN above every number, so ``NaN >= 0`` is true in SQL. The
clustering semantics treat NaN as negative and never as a link, so every
comparison on weights here guards NaN explicitly. A null weight means the row
gave no weight and reads as 1.0.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 1 << 32
#: A 32-bit hash times this stays below 2^63, and so does 2^32 times the numerator.
MOST_ALPHA_DENOMINATOR = 2**30

# Code points up to and including the space character count as white space
# when parsing exported text lines.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_weight(weight: Column | str) -> Column:
    """The weight with a missing value read as 1.0."""
    return F.coalesce(_col(weight), F.lit(1.0))


def is_positive(weight: Column | str) -> Column:
    """True when a row counts as a positive edge for the bucketed method.

    ``weight >= 0`` is positive (0.0 and -0.0 included), anything else negative,
    NaN included; null reads as 1.0.
    """
    w = _col(weight)
    return F.when(w.isNull(), F.lit(True)).when(F.isnan(w), F.lit(False)).otherwise(w >= 0)


def sign_of(weight: Column | str) -> Column:
    """+1 for a positive row, -1 otherwise (see :func:`is_positive`)."""
    return F.when(is_positive(weight), F.lit(1)).otherwise(F.lit(-1)).cast("int")


def links(weight: Column | str) -> Column:
    """True when a row links its ends for the pivot method: weight strictly above 0.

    0.0, -0.0, NaN and negative weights never link; null reads as 1.0.
    """
    w = _col(weight)
    return F.when(w.isNull(), F.lit(True)).when(F.isnan(w), F.lit(False)).otherwise(w > 0)


def agrees(weight: Column | str, same_cluster: Column) -> Column:
    """True when a row agrees with a clustering: w > 0 inside, or w < 0 across.

    Rows of weight 0.0, -0.0 or NaN never agree.
    """
    w = effective_weight(weight)
    strictly_negative = (~F.isnan(w)) & (w < 0)
    return (links(weight) & same_cluster) | (strictly_negative & ~same_cluster)


def rank_hash(vertex: Column | str, seed: Column | int) -> Column:
    """Seeded pseudo-random 32-bit hash of a vertex id.

    The first 8 hex digits of the MD5 of the text ``'<seed>:<id>'`` (both in
    decimal), read as an unsigned number, so the value lies in [0, 2^32).
    """
    seed_text = F.lit(str(seed)) if isinstance(seed, int) else _col(seed).cast("string")
    key = F.concat(seed_text, F.lit(":"), _col(vertex).cast("string"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def alpha_fraction(alpha: float | Fraction) -> Fraction:
    """Bucket width as a fraction that equals ``alpha`` exactly.

    A float stands for the simplest fraction that it prints as, such as 2/13.
    Bucket numbers are computed in 64-bit integers, which bounds its denominator.
    """
    frac = Fraction(alpha)
    if isinstance(alpha, float):
        simple = frac.limit_denominator(1_000_000)
        frac = simple if float(simple) == alpha else Fraction(repr(alpha))
    if not (0 < frac <= 1):
        raise ValueError(f"alpha must satisfy 0 < alpha <= 1, got {alpha}")
    if frac.denominator > MOST_ALPHA_DENOMINATOR:
        raise ValueError(
            f"alpha {alpha} is {frac}; its denominator may be at most {MOST_ALPHA_DENOMINATOR}"
        )
    return frac


def bucket_count(alpha: float | Fraction) -> int:
    """Number of rank buckets, ``ceil(1 / alpha)``."""
    frac = alpha_fraction(alpha)
    return -(-frac.denominator // frac.numerator)


def bucket_of(h: Column | str, alpha: float | Fraction) -> Column:
    """``floor(rank / alpha)`` computed exactly in integers from the hash ``h``.

    With alpha = p/q and rank = h / 2^32 the bucket is ``(h * q) div (p * 2^32)``.
    Both stay below 2^63.
    """
    frac = alpha_fraction(alpha)
    num = _col(h).cast("bigint") * F.lit(frac.denominator)
    den = F.lit(frac.numerator * TWO_32)
    return quotient(num, den).cast("int")


def quotient(total: Column | str, parts: Column | int = 2) -> Column:
    """Integer quotient of two counts, exact at any size; by default a count's half."""
    return F.call_function("div", _col(total).cast("bigint"), parts if isinstance(parts, Column) else F.lit(parts))


def trim_control(text: Column | str) -> Column:
    """Strip leading and trailing code points up to 32 (space and controls)."""
    return F.regexp_replace(_col(text), _CONTROL_EDGES, "")


def is_blank(text: Column | str) -> Column:
    """True when a line is empty or holds only code points up to 32."""
    return ~_col(text).rlike(r"[^\x00-\x20]")


def weight_text(weight: Column | str) -> Column:
    """Decimal text for a double that reads back to the same value.

    NaN is written 'NaN', infinities 'Infinity' and '-Infinity', and -0.0
    keeps its sign.
    """
    return _col(weight).cast("string")
