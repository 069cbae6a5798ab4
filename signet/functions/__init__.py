"""Column expressions shared by the operators (all built-in, codegen friendly)."""

from signet.functions.columns import (
    agrees,
    bucket_of,
    links,
    is_positive,
    rank_hash,
    sign_of,
    trim_control,
    weight_text,
)

__all__ = [
    "agrees",
    "bucket_of",
    "links",
    "is_positive",
    "rank_hash",
    "sign_of",
    "trim_control",
    "weight_text",
]
