"""Pack documents into training sequences by vector best-fit.

A document's token ids end with a separator id. Documents longer than a
sequence are cut into full pieces, with the remainder first. Each piece asks
for three things: tokens, one document slot and attention cost (its length
squared). It goes to the open sequence that can hold all three and fits best,
longest pieces first.

Pieces are dealt by hash into groups of a bounded size that are packed in
parallel; a group leaves at most a few unfilled sequences among thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.llm.batches import text_slices
from signet.session import materialize

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
PLACED = f"{PIECES}, sequence_id BIGINT, offset BIGINT"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds, and how a bin is chosen.

    ``attention`` bounds the sum of squared piece lengths; the default can
    never bind. ``choose`` is ``norm`` (smallest weighted residual) or ``dot``
    (largest weighted product of demand and residual).
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    choose: str = "norm"


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: the remainder first, then full ones."""
    first = n_tokens % size or size
    starts = [0, *range(first, n_tokens, size)]
    return [(s, (starts[i + 1] if i + 1 < len(starts) else n_tokens) - s)
            for i, s in enumerate(starts)]


def document_pieces(
    docs: DataFrame, tokenizer: str, size: int = 2048, separator: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Token pieces of every document; with ``keep_ids`` also their ids.

    A null text is empty and yields one piece with the separator alone.
    Repeated rows yield repeated pieces.
    """
    end = np.array([separator], np.uint32)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from signet.llm.tokens import ByteBpe

        bpe = ByteBpe(tokenizer)
        for batch in text_slices(batches):
            out = []
            for doc, ids in zip(batch.column(0).to_pylist(), bpe.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                for k, (start, length) in enumerate(cut(len(ids), size)):
                    part = ids[start:start + length]
                    row = (doc, k, start, length, zlib.crc32(part.astype("<u4").tobytes()))
                    out.append((*row, part.tolist()) if keep_ids else row)
            columns = list(zip(*out)) or [[]] * (5 + keep_ids)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names[:len(columns)]
            )

    schema = PIECES + (", ids ARRAY<BIGINT>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, schema)


def best_fit(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; ``lengths`` must be in descending order."""
    n = len(lengths)
    room = np.zeros((n, 3))
    whole = np.array([limits.tokens, limits.documents, limits.attention], dtype=float)
    weight = np.array(limits.weights)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    least, open_bins, made = int(lengths[-1]) if n else 0, np.zeros(0, np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1.0, float(length) ** 2])
        if (need > whole).any():
            raise ValueError(f"a piece of {length} tokens exceeds an empty sequence's limits")
        chosen = -1
        if len(open_bins):
            left = room[open_bins]
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                after = (left[fits] - need) / whole
                score = ((after**2) @ weight if limits.choose == "norm"
                         else -((left[fits] / whole) * (need / whole)) @ weight)
                chosen = int(open_bins[fits[np.argmin(score)]])
        if chosen < 0:
            chosen, made = made, made + 1
            room[chosen] = whole
            if length + least <= limits.tokens:
                open_bins = np.append(open_bins, chosen)
        bins[i], offsets[i] = chosen, limits.tokens - room[chosen, 0]
        room[chosen] -= need
        if room[chosen, 0] < least or room[chosen, 1] < 1:
            open_bins = open_bins[open_bins != chosen]
    return bins, offsets


def place_pieces(pieces: DataFrame, limits: Limits = Limits(), group_size: int = 20_000) -> DataFrame:
    """Sequence and offset of every piece.

    ``pieces`` must be a stored table: it is counted before it is packed.
    Repeated pieces each get a place of their own.
    """
    groups = max(1, -(-pieces.count() // group_size))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = best_fit(frame["length"].to_numpy(), limits)
        group = frame.pop("pack_group").to_numpy(dtype=np.int64)
        return frame.assign(sequence_id=(group << 32) + bins, offset=offsets)

    dealt = pieces.withColumn(
        "pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInPandas(
        place, f"{schema}, sequence_id BIGINT, offset BIGINT"
    )


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits(), keep_ids: bool = False
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``limits.tokens``.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``
    (and ``ids`` with ``keep_ids``, which a trainer concatenates by offset).
    An empty table gives no rows; other columns of ``docs`` are ignored.
    """
    pieces = document_pieces(docs, tokenizer or tokenizer_file(), limits.tokens, keep_ids=keep_ids)
    return place_pieces(materialize(pieces, "pieces"), limits)
