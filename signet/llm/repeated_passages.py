"""Remove passages that occur earlier in the corpus, by doubling window lengths.

A window of 20 words can only repeat if each 10-word window in it does. So the
first level looks at 10-word windows, and of each 20-word window only at the one
with the smallest hash: both occurrences choose the same. Runs of 20-word
windows that share that choice travel under its hash. Where it occurs once, the
run is dropped; where it repeats, its windows are extended to their full length
and the earliest occurrence of each is found. Longer windows add levels.

Most choices have few rows, which one batch holds and decides. Only where a
choice goes on over several batches, its windows are dealt out again, by their
own hash, so a very common one is spread over all tasks.

Within a slice of documents, later occurrences are found before the shuffle, so
a passage that very many documents share sends one row per slice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.llm.batches import SLICE_BYTES, text_slices
from signet.llm.hashing import hash_words
from signet.llm.tokens import gather

WINDOW = 20
_RUNS = "level_key BIGINT, doc_id BIGINT, start INT, n INT, windows BINARY"
_FULL = "level_key BIGINT, full BIGINT, doc_id BIGINT, start INT, n INT"


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling spans."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs; ``same[i]`` tells whether ``i`` goes on from ``i - 1``."""
    starts = np.flatnonzero(~same)
    return starts, np.diff(np.append(starts, len(same)))


def _window_runs(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Rows for a slice: runs of first occurrences, and runs found to repeat here."""
    batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
    docs, words = batch.column(0).to_numpy(), hash_words(batch.column(1))
    count = np.maximum(0, np.diff(words.bounds) - size + 1)
    at = gather(words.bounds[:-1], count)
    doc = np.repeat(docs, count)
    start = at - np.repeat(words.bounds[:-1], count)
    if not len(at):
        return pa.RecordBatch.from_pylist([], pa.schema([
            ("level_key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("n", pa.int32()),
            ("windows", pa.binary())]))
    half = size // 2
    key = smallest_within(words.windows(half), size - half + 1)[at]
    full = words.windows(size)[at]
    _, first, which = np.unique(full, return_index=True, return_inverse=True)
    first = first[which]
    later = (doc[first] != doc) | (start[first] != start)

    follows = np.zeros(len(at), bool)
    follows[1:] = (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + 1) & (later[1:] == later[:-1])
    follows[1:] &= later[1:] | (key[1:] == key[:-1])
    starts, lengths = _runs(follows)
    sent = full.tobytes()
    windows = [None if gone else sent[8 * s:8 * (s + n)]
               for s, n, gone in zip(starts.tolist(), lengths.tolist(), later[starts].tolist())]
    # Runs that are settled only pass through: any key will do, so they spread by document.
    keys = np.where(later[starts], doc[starts], key[starts].view(np.int64))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(doc[starts]), pa.array(start[starts].astype(np.int32)),
         pa.array(lengths.astype(np.int32)), pa.array(windows, pa.binary())],
        ["level_key", "doc_id", "start", "n", "windows"])


def _extended(batch: pa.RecordBatch, repeats: np.ndarray, goes_on: np.ndarray) -> pa.RecordBatch:
    """Runs of places whose window occurs earlier in the batch, and settled runs as they are.

    For keys that go on in other batches, also one row with the first place of each full window.
    """
    key, doc, start, n = (batch.column(i).to_numpy() for i in range(4))
    settled = batch.column(4).is_null().to_numpy(zero_copy_only=False)
    open_runs = np.flatnonzero(repeats & ~settled)
    count = n[open_runs].astype(np.int64)
    run = np.repeat(open_runs, count)
    full = np.frombuffer(b"".join(batch.column(4).take(pa.array(open_runs)).to_pylist()), np.int64)
    at = start[run] + gather(np.zeros(len(count), np.int64), count)
    order = np.lexsort((at, doc[run], full, key[run]))
    run, full, at = run[order], full[order], at[order]
    place = doc[run]

    new = np.ones(len(run), bool)
    new[1:] = (key[run][1:] != key[run][:-1]) | (full[1:] != full[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = np.flatnonzero((place != place[first]) | (at != at[first]))
    later = later[np.lexsort((at[later], place[later]))]
    follows = np.zeros(len(later), bool)
    follows[1:] = (place[later][1:] == place[later][:-1]) & (at[later][1:] == at[later][:-1] + 1)
    starts, lengths = _runs(follows)
    later, sent, done = later[starts], np.flatnonzero(new & goes_on[run]), np.flatnonzero(settled)
    columns = [
        np.concatenate([key[run][sent], place[later], doc[done]]),
        np.concatenate([full[sent], np.full(len(later) + len(done), -1)]),
        np.concatenate([place[sent], place[later], doc[done]]),
        np.concatenate([at[sent], at[later], start[done]]).astype(np.int32),
        np.concatenate([np.zeros(len(sent)), lengths, n[done]]).astype(np.int32),
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(c) for c in columns], ["level_key", "full", "doc_id", "start", "n"])


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the full windows of runs with a shared key settle; rows come sorted by key.

    The last row of each batch is held back until the next row's key is known.
    """
    held, held_repeats = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        key = batch.column(0).to_numpy()
        equal = key[1:] == key[:-1]
        repeats = np.append(False, equal) | np.append(equal, False)
        goes_on = (key == key[0]) & held_repeats | (key == key[-1])
        repeats[0] |= held_repeats
        held, held_repeats = batch.slice(len(key) - 1), bool(repeats[-1])
        yield _extended(batch.slice(0, len(key) - 1), repeats[:-1], goes_on[:-1])
    if held is not None:
        yield _extended(held, np.array([held_repeats]), np.array([True]))


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places whose window occurs earlier; rows come sorted by window and place."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(5)])
        if before is not None:
            rows = np.concatenate([before, rows], axis=1)
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        settled = rows[4] > 0
        later = settled | (rows[2] != rows[2, first]) | (rows[3] != rows[3, first])
        if before is not None:
            later[0] = False
        before = rows[:, first[-1:]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[2, later]), pa.array(rows[3, later] << 32 | np.maximum(1, rows[4, later]))],
            ["doc_id", "run"])


def repeated_runs(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document, the runs of window starts whose words occur earlier: ``doc_id, runs``.

    A run is one number: its first start times 2**32, plus its length.
    """
    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=4 << 20):
            yield _window_runs(batch, size)

    runs = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(slices, _RUNS)
    full = runs.repartition("level_key").sortWithinPartitions("level_key").mapInArrow(_extend, _FULL)
    later = full.repartition("level_key", "full").sortWithinPartitions("level_key", "full", "doc_id", "start").mapInArrow(
        _later, "doc_id BIGINT, run BIGINT")
    return later.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every row of ``docs``.

    A word goes if any window of ``size`` words over it also starts earlier: in
    a smaller ``doc_id``, or before in the same text. Windows are judged on the
    texts as they come. Kept words are joined by one space. Null texts have no
    words; rows that repeat a ``doc_id`` count as one document, and rows without
    one keep everything. Other columns are ignored.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [None if t is None else zlib.compress(t, 1) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "packed"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, length, done = [], 0, 0
            for i, (text, runs) in enumerate(zip(batch.column(1), batch.column(2)), 1):
                text = zlib.decompress(text.as_py()) if text.is_valid else b""
                words = text.split()
                kept = words
                if runs.is_valid:
                    runs = np.asarray(runs.values)
                    start = runs >> 32
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + (runs & 0xFFFFFFFF) + size - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
                length += len(text)
                if length >= SLICE_BYTES or i == batch.num_rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(done, len(out)), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])
                    out, length, done = [], 0, i

    # Texts are shuffled to meet their runs; packed, they take less disk.
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(packed, "doc_id BIGINT, packed BINARY")
    return texts.join(repeated_runs(docs, size), "doc_id", "left").mapInArrow(
        keep, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept_text STRING")


def passage_report(docs: DataFrame) -> DataFrame:
    """One digest row per document, with the hash of its kept words."""
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
