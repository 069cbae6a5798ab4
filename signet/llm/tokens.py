"""Byte-level BPE token ids of whole texts, with every distinct word encoded once.

A byte-level BPE splits a text into words before it merges anything, and a new
word starts at every single space and at every single line feed. So a batch of
texts is cut there, the distinct parts are encoded in one go, and each text's
ids are gathered from its parts. Texts where white space meets white space, or
that spell out a special token, are encoded whole instead.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


#: The fast encoder gives up on more white space in a row; such texts go to the slower one.
MOST_BLANKS = 100_000
_MANY_BLANKS = re.compile(rf"(?<!\s)\s{{{MOST_BLANKS}}}")


def _byte_characters() -> dict[str, int]:
    """The printable character that the vocabulary file writes for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class ByteBpe:
    """Encoder over a ``tokenizers`` JSON file of a byte-level BPE."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        byte_of = _byte_characters()
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in vocabulary.items()
            if token not in self.special
        }
        self.plain = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.width[i] = len(token)

    def encode_whole(self, text: str) -> np.ndarray:
        """Ids of one text, with special tokens recognised."""
        if any(token in text for token in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.plain.encode_ordinary(text), np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; nulls count as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        blank = {int(i): text for i in np.flatnonzero(pc.binary_length(texts).to_numpy() >= MOST_BLANKS)
                 if _MANY_BLANKS.search(text := texts[i].as_py())}
        if blank:
            short = iter(self.encode(pa.array(
                [text for i, text in enumerate(texts.to_pylist()) if i not in blank], pa.large_string()))
                if len(blank) < len(texts) else [])
            return [np.array(self.whole.encode(blank[i], add_special_tokens=False).ids, np.uint32)
                    if i in blank else next(short) for i in range(len(texts))]
        led = [pa.scalar(s, pa.large_string()) for s in ("\n", "")]
        marked = pc.binary_join_element_wise(
            led[0], pc.replace_substring(texts, "\n", " \n"), led[1])
        cut = pc.split_pattern(marked, " ")
        parts = cut.flatten().dictionary_encode()
        words, which = parts.dictionary.to_pylist(), parts.indices.to_numpy()
        ids = np.array(self.plain.encode_ordinary(
            (" " + " ".join(words)).replace(" \n", "\n")), np.uint32)
        size = pc.binary_length(parts.dictionary).to_numpy() + np.array(
            [w[:1] != "\n" for w in words], np.int64)
        edges = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(size)) + 1
        first = np.concatenate([[0], edges[:-1]])
        count = edges - first
        blank = np.array([len(b := w[w[:1] == "\n":]) == 0 or b[0].isspace() or b[-1].isspace()
                          for w in words])
        bounds = cut.offsets.to_numpy()
        odd = np.add.reduceat(blank[which], bounds[:-1]) > 0
        for token in self.special:
            odd |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(count[which])])[bounds]
        flat = ids[gather(first[which], count[which])]
        return [self.encode_whole(texts[i].as_py()) if odd[i] else flat[ends[i] + 1:ends[i + 1]]
                for i in range(len(texts))]
