"""Score the quality of texts with boosted trees over document statistics.

The model is fitted on a bounded sample of labelled documents; every document
is scored. Statistics come from whole texts, a batch at a time, and neither the
labels nor any other column takes part in a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signet.llm.batches import text_slices
from signet.llm.hashing import hash_words
from signet.llm.trees import Trees, fit_trees

SAMPLE = 20_000
THRESHOLD = 0.3
FOLDS = 5
#: Bytes counted apart: each group's share of a text is one statistic.
BYTE_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&<>", "|", "!", "?", ".", ",", "\n",
               "{}[]()=;_/\\", "\"'", "aeiou", "@:-")


def _distinct(values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct values each owner has, and how often its commonest occurs."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    most = np.zeros(n)
    np.maximum.at(most, owner[starts], np.diff(np.append(starts, len(values))))
    return np.bincount(owner[starts], minlength=n), most


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a null or empty text gives zeros."""
    n = len(texts)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    size = pc.binary_length(texts).to_numpy().astype(float)
    owner = np.repeat(np.arange(n), size.astype(np.int64))
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    group = np.zeros(256, np.int64)
    for k, characters in enumerate(BYTE_GROUPS):
        group[list(characters.encode())] = k + 1
    group[128:] = len(BYTE_GROUPS) + 1
    kinds = len(BYTE_GROUPS) + 2
    counts = np.bincount(owner * kinds + group[data], minlength=n * kinds).reshape(n, kinds)[:, 1:]

    words = hash_words(texts, fold_case=True)
    n_words = np.diff(words.bounds).astype(float)
    word_owner = np.repeat(np.arange(n), np.diff(words.bounds))
    distinct, commonest = _distinct(words.hashes, word_owner, n)
    windows = words.windows(3)
    inside = word_owner[:len(windows)] == word_owner[len(word_owner) - len(windows):]
    triples, repeated = _distinct(windows[inside], word_owner[:len(windows)][inside], n)
    lines = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    n_lines = pc.list_value_length(lines).to_numpy().astype(float)
    new_lines = np.array([len(set(x)) for x in lines.to_pylist()], float)

    share = lambda part, whole: part / np.maximum(whole, 1)
    return np.column_stack([
        share(counts, size[:, None]), np.log1p(n_words), share(size, n_words), share(distinct, n_words),
        share(commonest, n_words), share(triples, n_words), share(repeated, n_words),
        share(n_lines - new_lines, n_lines), share(n_words, n_lines),
    ])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one fold of its id's checksum."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """Fit on up to ``sample`` labelled documents that aren't held out.

    The sample is the labelled documents with the smallest hashes of their ids.
    Labels that are null or contradict each other are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("top"))
    known = known.where("quality = top").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=4 << 20):
            x = statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(x.tolist(), pa.list_(pa.float64()))], ["quality", "x"])

    # The sample's ids and labels are bounded, so they may go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id", "quality")), "doc_id").select(
        F.col("quality").cast("int"), "text").mapInArrow(measure, "quality INT, x ARRAY<DOUBLE>").toArrow()
    y = rows.column("quality").to_numpy().astype(float)
    x = np.array(rows.column("x").to_pylist(), float) if len(y) else np.zeros((0, 1))
    order = np.lexsort((*x.T, y))
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: Trees, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row of ``docs``.

    Null texts are scored as empty ones; equal texts get equal scores. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=4 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(statistics(batch.column(1))))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id BIGINT, score DOUBLE")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score all of them."""
    return score_quality(docs, fit_quality(docs, labels))
