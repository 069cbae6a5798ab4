"""Find stretches of words that repeat with a fixed period, and collapse them.

A run is a stretch whose words equal those one period later, with at least
``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, and which no neighbouring
word extends. Runs may overlap and nest.

All texts of a batch are searched at once:

1. Suffixes are sorted by their first 1, 2, 4, ... words. Suffixes that begin
   alike then lie side by side, so a block of words has its occurrences in one
   range of the sorted order.
2. At each of these lengths, every aligned block asks for its occurrences in
   the window after it. A wavelet tree over the sorted order gives the number of
   them and the nearest ones.
3. Occurrences closer than a block's length form an arithmetic progression. One
   or two give their distances as candidate periods. In a longer progression
   the block itself is periodic, and only the distances that bring both ends of
   its own periodic stretch in line can be the period of a larger run.
4. Each candidate is extended as far as the period holds.

A run of period ``q`` holds an aligned block of more than ``q / 2`` words that
occurs again one period later, so no run is missed. Words are compared exactly
while sorting; extending compares two 31-bit checksums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.llm.batches import text_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUNS = (
    "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, "
    "collapsed STRING"
)
#: Blocks of this many words find all runs of shorter periods, as a run has 24 words or more.
_FIRST_BLOCK = 8
_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 69069069)


class TextWords:
    """The words of several texts between ASCII white space, as numbers and as byte ranges."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        blank = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        after = np.ones(len(blank) + 1, bool)
        after[1:] = blank
        after[self.offsets] = True
        self.starts = np.flatnonzero(after[:-1] & ~blank)
        after[:-1] |= blank
        self.ends = np.flatnonzero(after[1:] & ~blank) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        places = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [
            None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(self.data[~blank])])
        self.ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's words flagged in ``kept``, joined by one space."""
        change = np.zeros(len(self.data) + 1, np.int8)
        change[self.starts[kept]] = 1
        change[self.ends[kept]] -= 1
        stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
        chosen = np.flatnonzero(kept)
        text_of = np.searchsorted(self.bounds, chosen, "right")
        follows = np.append(text_of[1:] == text_of[:-1], False)[:len(chosen)]
        spaces = self.ends[chosen[follows]]
        stays[spaces] = True
        data = self.data.copy()
        data[spaces] = 32
        before = np.concatenate([[0], np.cumsum(stays, dtype=np.int64)])
        return pa.Array.from_buffers(pa.large_string(), len(self.offsets) - 1, [
            None, pa.py_buffer(before[self.offsets]), pa.py_buffer(data[stays])]).cast(pa.string())


class _Bits:
    """Bits packed by 64, with the number of ones before each pack."""

    def __init__(self, ones: np.ndarray):
        padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
        padded[:len(ones)] = ones
        self.packs = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.cumsum(np.bitwise_count(self.packs), dtype=np.int64)
        self.before = np.concatenate([[0], counts[:-1]])

    def rank(self, i: np.ndarray) -> np.ndarray:
        below = self.packs[i >> 6] & ((np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[i >> 6] + np.bitwise_count(below)


class WaveletTree:
    """Answers, for ranges of a sequence, how many values are small and which come next in order."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []
        for bit in reversed(range(int(limit).bit_length())):
            one = (values >> bit) & 1 == 1
            self.levels.append((bit, _Bits(one), int(len(one) - np.count_nonzero(one))))
            values = np.concatenate([values[~one], values[one]])

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the elements ``low .. high - 1`` are smaller than ``value``."""
        total = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones.rank(low), ones.rank(high)
            up = (value >> bit) & 1 == 1
            total += np.where(up, (high - b) - (low - a), 0)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return total

    def in_order(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The ``k``-th smallest of the elements ``low .. high - 1``, counted from 0."""
        value = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            a, b = ones.rank(low), ones.rank(high)
            small = (high - b) - (low - a)
            up = k >= small
            value += np.where(up, 1 << bit, 0)
            k = np.where(up, k - small, k)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return value


class _Extender:
    """How far two places of one text go on alike, found by halving over running checksums."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        n = len(ids)
        self.sums, self.powers = [], []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(1, np.int64)
            step = base
            while len(powers) <= n:
                powers = np.concatenate([powers, powers * step % prime])
                step = step * step % prime
            sums = np.zeros(n + 1, np.int64)
            np.cumsum((ids + 1) * powers[:n] % prime, out=sums[1:])
            self.powers.append(powers)
            self.sums.append(sums)
        self.bounds = bounds

    def _alike(self, i: np.ndarray, q: np.ndarray, size: int) -> np.ndarray:
        equal = np.ones(len(i), bool)
        for prime, sums, powers in zip(_PRIMES, self.sums, self.powers):
            here = (sums[i + size] - sums[i]) % prime
            there = (sums[i + q + size] - sums[i + q]) % prime
            equal &= here * powers[q] % prime == there
        return equal

    def stretch(self, i: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around ``i`` with period ``q``, within its text."""
        text = np.searchsorted(self.bounds, i, "right")
        first, last = self.bounds[text - 1], self.bounds[text]
        start, end = i.copy(), i.copy()
        steps = [1 << b for b in reversed(range(int((last - first).max(initial=1)).bit_length()))]
        for step in steps:
            fits = np.flatnonzero(end + q + step <= last)
            end[fits[self._alike(end[fits], q[fits], step)]] += step
            fits = np.flatnonzero(start - step >= first)
            start[fits[self._alike(start[fits] - step, q[fits], step)]] -= step
        return start, end + q


def _sorted_blocks(ids: np.ndarray, bounds: np.ndarray):
    """Suffixes in order, and each aligned block that occurs again, with the range of its occurrences.

    Returns the sorted suffixes that share their first words with another one
    of their text, and ``(size, block, low, high)`` per length.
    """
    n, longest = len(ids), int(np.diff(bounds).max(initial=0))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    key = text * (int(ids.max(initial=0)) + 1) + ids
    slots, order, rank = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    members, size, blocks, shared = slots, 1, [], None
    while True:
        by = np.argsort(key)
        members, key = members[by], key[by]
        order[slots] = members
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        counts = np.diff(np.append(first, len(key)))
        rank[members] = np.repeat(slots[first], counts)
        again = np.repeat(counts > 1, counts)
        count = np.repeat(counts, counts)[again]
        slots, members = slots[again], members[again]
        if size >= _FIRST_BLOCK:
            if shared is None:
                shared = slots
            aligned = members % size == 0
            low = np.searchsorted(shared, rank[members[aligned]])
            blocks.append((size, members[aligned], low, low + count[aligned]))
        if not len(slots) or 2 * size * LEAST_PERIODS > max(longest, LEAST_PERIODS * _FIRST_BLOCK):
            break
        following = members + size
        key = rank[members] * (n + 1) + np.where(following < n, rank[np.minimum(following, n - 1)] + 1, 0)
        size *= 2
    return (order[shared] if shared is not None else order[:0]), blocks


def _candidates(tree: WaveletTree, extend: _Extender, size: int, block, low, high, begin: int, end: int):
    """Blocks and periods suggested by the occurrences ``begin .. end - 1`` words after each block."""
    skipped = tree.count_below(low, high, block + begin)
    found = tree.count_below(low, high, block + end) - skipped
    hit = found > 0
    block, low, high, skipped, found = (x[hit] for x in (block, low, high, skipped, found))
    nearest = tree.in_order(low, high, skipped)
    yield block, nearest - block
    if begin < size:
        return
    more = found > 1
    block, nearest, found = block[more], nearest[more], found[more]
    second = tree.in_order(low[more], high[more], skipped[more] + 1)
    yield block[found == 2], (second - block)[found == 2]
    many = found > 2
    block, nearest, step = block[many], nearest[many], (second - nearest)[many]
    for mine, other in zip(extend.stretch(block, step), extend.stretch(nearest, step)):
        yield block[other > mine], (other - mine)[other > mine]


def find_runs(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The runs of texts given as word numbers: rows ``start, end, period``, by start and period.

    Text ``i`` has the words ``bounds[i] .. bounds[i + 1] - 1``.
    """
    order, blocks = _sorted_blocks(ids, bounds)
    if not len(order):
        return np.zeros((0, 3), np.int64)
    n = len(ids)
    tree, extend = WaveletTree(order, n), _Extender(ids, bounds)
    runs = []
    for size, block, low, high in blocks:
        windows = [(size, 2 * size)] + ([(1, size)] if size == _FIRST_BLOCK else [])
        for begin, end in windows:
            end = np.minimum(end, n - block)
            for at, period in _candidates(tree, extend, size, block, low, high, begin, end):
                first, last = extend.stretch(at, period)
                long = last - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
                runs.append(np.stack([first, last, period], axis=1)[long])
    runs = np.unique(np.concatenate(runs), axis=0)
    runs = runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _convert(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TextWords(batch.column(1))
    runs = find_runs(words.ids, words.bounds)
    start, end, period = runs.T
    change = np.zeros(len(words.ids) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    text = np.searchsorted(words.bounds, start, "right") - 1
    places = np.searchsorted(text, np.arange(len(words.bounds))).astype(np.int32)
    found = pa.StructArray.from_arrays(
        [pa.array(start - words.bounds[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays([
        batch.column(0),
        pa.array(np.diff(words.bounds)),
        pa.ListArray.from_arrays(pa.array(places), found),
        words.joined(np.cumsum(change[:-1]) == 0),
    ], names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs and its text without their repetitions: ``doc_id, n_words, runs, collapsed``.

    Runs are sorted by start and period; starts count words from 0. Of every
    run only the first period stays, so a word goes if any run holds it later
    on. The words that stay are joined by one space. Null and empty texts have
    no words, no runs and an empty ``collapsed``. Other columns are ignored and
    repeated rows give repeated results.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_convert, text_slices(batches))

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the run repeated most often, and digests of all runs and of the collapsed text.

    The first run with the greatest ratio of length to period is reported, the
    one of the smaller period if two start together. Without a run, its columns
    are null.
    """
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))), F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id",
        "n_words",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
