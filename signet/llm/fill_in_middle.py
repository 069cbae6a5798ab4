"""Fill-in-the-middle examples: each text cut in three, with its middle moved to the end.

A text is cut at two boundaries between units, which are characters, words or
lines. A model then learns to write the middle from what stands around it. The
boundaries of a batch of texts are kept in a compressed set of byte offsets, so
the place of the k-th boundary is found without decoding any text.

The cuts of a document follow from a hash of the seed and its id, so a rerun
gives the same examples in any order and on any number of machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signet.llm.batches import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("characters", "words", "lines")
EXAMPLES = (
    "doc_id BIGINT, n_units BIGINT, form STRING, prefix_units BIGINT, middle_units BIGINT, example STRING"
)
_CHUNK = 1 << 16


class _Sparse:
    """Few offsets, each stored in two bytes."""

    def __init__(self, member: np.ndarray):
        self.values = np.flatnonzero(member).astype(np.uint16)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.values[k].astype(np.int64)

    def rank(self, offset: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.values, offset)


class _Bitmap:
    """One bit per offset, with the number of members before each 64 bits."""

    def __init__(self, member: np.ndarray):
        bits = np.zeros(_CHUNK, bool)
        bits[:len(member)] = member
        self.blocks = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)])

    def select(self, k: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, k, "right") - 1
        bits = np.unpackbits(self.blocks[block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        wanted = (k - self.before[block] + 1)[:, None]
        return block * 64 + np.argmax(np.cumsum(bits, axis=1) == wanted, axis=1)

    def rank(self, offset: np.ndarray) -> np.ndarray:
        block, bit = offset >> 6, (offset & 63).astype(np.uint64)
        below = self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[block] + np.bitwise_count(below)


class _Runs:
    """Stretches of consecutive offsets, with the number of members before each."""

    def __init__(self, member: np.ndarray):
        edges = np.flatnonzero(np.diff(member.astype(np.int8), prepend=0, append=0))
        self.starts = edges[::2]
        self.before = np.concatenate([[0], np.cumsum(edges[1::2] - self.starts)])

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, "right") - 1
        return self.starts[run] + k - self.before[run]

    def rank(self, offset: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, offset, "right") - 1
        inside = np.minimum(self.before[run] + offset - self.starts[run], self.before[run + 1])
        return np.where(run < 0, 0, inside)


class BoundarySet:
    """A set of offsets in containers of 65,536 offsets each.

    Each container takes the smallest of three forms. The number of members
    before every container leads a search to the right one, which then answers
    for itself.
    """

    def __init__(self, member: np.ndarray):
        self.containers = []
        sizes = []
        for start in range(0, len(member), _CHUNK):
            part = member[start:start + _CHUNK]
            size = int(np.count_nonzero(part))
            n_runs = int(part[0]) + int(np.count_nonzero(part[1:] & ~part[:-1]))
            _, form = min((2 * size, 0), (4 * n_runs, 1), (_CHUNK // 8, 2))
            self.containers.append((_Sparse, _Runs, _Bitmap)[form](part))
            sizes.append(size)
        self.before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64)

    def _ask(self, which: np.ndarray, answer) -> np.ndarray:
        result = np.zeros(len(which), np.int64)
        for c in np.unique(which):
            asked = which == c
            result[asked] = answer(int(c), asked)
        return result

    def select(self, k: np.ndarray) -> np.ndarray:
        """The offset of each ``k``-th member, counted from 0."""
        which = np.searchsorted(self.before, k, "right") - 1
        return self._ask(which, lambda c, asked: (
            c * _CHUNK + self.containers[c].select(k[asked] - self.before[c])))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """How many members are smaller than each offset; offsets lie within the set's range."""
        return self._ask(offsets // _CHUNK, lambda c, asked: (
            self.before[c] + self.containers[c].rank(offsets[asked] % _CHUNK)))


def _boundaries(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Where a unit starts, as one flag per byte; the end of the data counts as a start.

    A word takes the white space after it along, a line its line feed. White
    space before the first word is a unit of its own.
    """
    member = np.ones(len(data) + 1, bool)
    if unit == "characters":
        member[:-1] = (data & 0xC0) != 0x80
    elif unit == "words":
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        member[1:-1] = blank[:-1] & ~blank[1:]
    else:
        member[1:-1] = data[:-1] == 10
    member[offsets] = True
    return member


def _examples(plain_percent: int, suffix_first_percent: int, unit: str):
    signs = [s.encode() for s in (PREFIX, SUFFIX, MIDDLE)]

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        places = BoundarySet(_boundaries(data, offsets, unit))
        first = places.rank(offsets)
        n = np.diff(first)
        draw = [batch.column(2 + k).to_numpy() for k in range(4)]
        cuts = np.sort(np.stack([draw[0] % (n + 1), draw[1] % (n + 1)]), axis=0)
        ends = [places.select(first[:-1] + cut) for cut in cuts]
        whole, moved = draw[2] % 100 >= 100 - plain_percent, draw[3] % 100 < suffix_first_percent
        forms, results = [], []
        view = memoryview(data)
        for i, (start, a, b, end) in enumerate(zip(offsets[:-1], *ends, offsets[1:])):
            text = bytes(view[start:end])
            if whole[i] or not text or any(sign in text for sign in signs):
                forms.append("plain")
                results.append(text)
                continue
            prefix, middle, suffix = text[:a - start], text[a - start:b - start], text[b - start:]
            forms.append("spm" if moved[i] else "psm")
            parts = [(signs[0], prefix), (signs[1], suffix)]
            results.append(b"".join(
                piece for part in [*(reversed(parts) if moved[i] else parts), (signs[2], middle)] for piece in part
            ))
        plain = np.array([form == "plain" for form in forms], bool)
        return pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array(n),
            pa.array(forms, pa.string()),
            pa.array(cuts[0], mask=plain),
            pa.array(cuts[1] - cuts[0], mask=plain),
            pa.array(results, pa.binary()).cast(pa.string()),
        ], names=[field.split()[0] for field in EXAMPLES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(convert, text_slices(batches))

    return run


def fill_in_middle(
    docs: DataFrame, seed: int = 1, unit: str = "characters", plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """One training example per document; reads ``doc_id`` and ``text``, ignores other columns.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, the unchanged text. About ``plain_percent`` of the texts stay
    plain, and so do empty and null ones and those that hold a control string.
    ``prefix_units`` and ``middle_units`` are null there. Repeated rows give
    repeated examples.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint").alias(f"draw{k}") for k in range(4)]
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", *draws).mapInArrow(
        _examples(plain_percent, suffix_first_percent, unit), EXAMPLES)


def restored_text(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", example)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def example_report(docs: DataFrame) -> DataFrame:
    """Each document's example as lengths and digests, with that of the text rebuilt from it."""
    made = fill_in_middle(docs)
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("example", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"),
    )
