"""Find documents that repeat passages of evaluation items.

An item's text is cut into windows of consecutive words (the whole text when
it is shorter). A window occurs in a document only if all its words do, in
order, so a prefix of one word is enough to find it: the window's rarest word,
counted over all documents. Documents are joined to windows on that word, the
word's place in the window bounds where the window would have to start, and
the words there are compared exactly.

Windows are processed in blocks of a bounded number, so the benchmark may have
any size: each block costs one more pass over the documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signet.llm.batches import text_slices
from signet.session import materialize

WINDOW_WORDS = 13
BLOCK_WINDOWS = 200_000

#: Bytes of UTF-8 text: letters a-z, digits and everything beyond ASCII stay,
#: A-Z become lower case, all else separates words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: ``words`` (joined by spaces) and ``item_ids``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                found = sorted({b" ".join(words[i:i + size])
                                for i in range(max(1, len(words) - size + 1))} - {b""})
                yield pa.RecordBatch.from_pydict(
                    {"words": pa.array(found, pa.binary()), "item_id": pa.array([item] * len(found), pa.string())}
                )

    rows = items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        windows, "words BINARY, item_id STRING"
    )
    return rows.groupBy("words").agg(F.collect_set(F.coalesce("item_id", F.lit(""))).alias("item_ids"))


def document_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each word of a bounded vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())}
        )

    counts = docs.select("text").mapInArrow(count, "word BINARY, n BIGINT")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


class WindowIndex:
    """Windows found by their rarest word and its place in the window."""

    def __init__(self, windows: dict[bytes, list[str]], counts: dict[bytes, int]):
        self.items = windows
        places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for window in windows:
            words = window.split(b" ")
            at = min(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i]))
            places[words[at]].add((at, len(words)))
        self.places = {word: sorted(at) for word, at in places.items()}
        self.prefix = frozenset(places)

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """(start, end, items) of every occurrence of a window."""
        if self.prefix.isdisjoint(words):
            return
        for i, word in enumerate(words):
            if word in self.prefix:
                for at, length in self.places[word]:
                    start = i - at
                    if start >= 0 and start + length <= len(words):
                        items = self.items.get(b" ".join(words[start:start + length]))
                        if items:
                            yield start, start + length, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    size: int = WINDOW_WORDS,
    least_share: tuple[int, int] = (1, 20),
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """``docs`` with what each text shares with the items.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``item_ids`` (sorted, as strings), ``hit_spans`` (word ranges, start and end
    in turn) and ``contaminated``: hit words are at least ``least_share`` of all
    words. ``docs`` must have a ``text`` column; its other columns stay, but for
    those with the added names, which are replaced. Null texts have no words,
    and repeated rows get equal results. Without items nothing is contaminated.
    """
    part, whole = least_share
    added = [("n_words", "bigint"), ("n_hit", "bigint"), ("item_ids", "array<string>"),
             ("hit_spans", "array<bigint>"), ("contaminated", "boolean")]
    docs = docs.drop(*(name for name, _ in added))
    marked = docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added))
    windows = materialize(item_windows(items, size), "windows")
    blocks = max(1, -(-windows.count() // block_windows))
    at = docs.columns.index("text")

    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        found = {bytes(r["words"]): r["item_ids"] for r in rows}
        vocabulary = {word for window in found for word in window.split(b" ")}
        index = WindowIndex(found, document_counts(docs, vocabulary) if found else {})
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in text_slices(batches, at):
                old = [batch.column(batch.num_columns - 3), batch.column(batch.num_columns - 2)]
                out = []
                for i, text in enumerate(batch.column(at)):
                    words = words_of(text.as_py())
                    hits = list(index.hits(words))
                    spans, ids = old[1][i].as_py() or [], set(old[0][i].as_py() or [])
                    spans = merged([*zip(spans[::2], spans[1::2]), *((s, e) for s, e, _ in hits)])
                    ids.update(*(items for *_, items in hits))
                    n_hit = sum(e - s for s, e in spans)
                    out.append((len(words), n_hit, sorted(ids), [x for s in spans for x in s],
                                n_hit > 0 and whole * n_hit >= part * len(words)))
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.bool_()]
                kept = batch.columns[:-len(kinds)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], batch.schema.names
                )

        marked = marked.mapInArrow(mark, nullable(marked.schema))
        if block < blocks - 1:
            marked = materialize(marked, "marked")
    return marked


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with every column allowed to hold nulls."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One digest row per document; ``items_sha256`` is over the comma-joined item ids."""
    marked = mark_contamination(docs.select("doc_id", "text"), items)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
    )


