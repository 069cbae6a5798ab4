"""Find personal data: fixed formats, and candidates that boosted trees accept.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain
formats are always found. Looser patterns propose further spans, which may
overlap: numbers with other separators, national phone numbers, spelled-out
addresses. Trees judge them by format and context, and each kind has its own
threshold, set for precision on examples held back from training.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signet.llm.batches import text_slices
from signet.llm.decontaminate import nullable
from signet.llm.trees import Trees, fit_trees

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
EXAMPLES = 12_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match never starts inside a number, which spares trying each digit of a long one.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Looser patterns, each anchored on a digit or a spelled-out sign.
_PROPOSED = (
    ("email", re.compile(r"[\w.+-]{1,64} ?(?:\(at\)|\[at\]|\{at\}) ?[\w-]+(?: ?(?:\.|\(dot\)|\[dot\]|\{dot\}) ?[\w-]+)+", re.I)),
    ("ip", re.compile(r"(?<![\w.])[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}(?![\w.])")),
    ("ip", re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){4,7}(?![\w:])")),
    ("card", re.compile(r"(?<![\w.])[0-9]{4}([./_|])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![\w.])")),
    ("phone", re.compile(r"(?<![\w.+])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,3}[0-9]{2,8}){1,5}(?![\w.])")),
)
_CUES = (
    ("email", re.compile(r"mail|contact|write|schreib|écri|escrib", re.I)),
    ("ip", re.compile(r"\bip\b|addr|host|server|client", re.I)),
    ("card", re.compile(r"card|visa|carte|karte|tarjeta|pay", re.I)),
    ("phone", re.compile(r"phone|\btel|call|fax|mobile|\bfon|móvil", re.I)),
    (None, re.compile(r"order|invoice|version|isbn|part|item|date|\bid\b|ref|total|serial", re.I)),
)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed formats, leftmost first within each kind."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append((start, 0, last := domain.end()))
        at = text.find("@", max(at + 1, last))
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for kind, pattern, low, high in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                if m.end() - m.start() >= low:
                    digits = _NOT_DIGIT.sub("", m[0])
                    if low <= len(digits) <= high and (kind == 3 or passes_luhn(digits)):
                        found.append((m.start(), kind, m.end()))
    return sorted(found)


def proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of everything that might be personal data; spans may overlap."""
    patterns = _PROPOSED if _DIGIT.search(text) else _PROPOSED[:1]
    for kind, pattern in patterns:
        if kind == "email" and not re.search(r"[(\[{]at[)\]}]", text, re.I):
            continue
        for m in pattern.finditer(text):
            yield m.start(), KINDS.index(kind), m.end()


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a span."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 8]
    digits = _NOT_DIGIT.sub("", span)
    groups = [len(g) for g in _NOT_DIGIT.split(span) if g]
    return [
        float(kind), len(span), len(digits), len(groups), max(groups, default=0), min(groups, default=0),
        len(set(span) - set("0123456789")), float(bool(digits) and passes_luhn(digits)), len(set(digits)),
        span.count("."), span.count("-"), span.count(" "), span.count("/"), span.count("("), span.count(":"),
        float(max((int(g) for g in _NOT_DIGIT.split(span) if g and len(g) < 6), default=0)),
        float(digits[:1] == "0"), float(digits[:2] in ("19", "20")),
        *(float(bool(cue.search(before))) for _, cue in _CUES),
        float(before[-1:].isspace() or not before), float(after[:1].isdigit() or before[-1:].isdigit()),
        float(bool(re.match(r"\s*[0-9]", after))), float(bool(re.search(r"[0-9]\s*$", before))),
    ]


def made_up_examples(n: int = EXAMPLES, seed: int = 7) -> Iterator[tuple[str, int, int, int, int]]:
    """Invented sentences with one span each: text, start, kind, end, and whether it is personal.

    All numbers and addresses are random; they train the trees and name nobody.
    """
    pick = random.Random(seed)
    number = lambda k: "".join(pick.choice("0123456789") for _ in range(k))
    name = lambda: "".join(pick.choice("abcdefghiklmnoprstuvw") for _ in range(pick.randint(3, 9)))

    def card(good: bool) -> str:
        digits = number(16)
        while passes_luhn(digits) != good:
            digits = number(16)
        return pick.choice("./_|").join(digits[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        sep = pick.choice(" -./")
        return pick.choice((f"({number(3)}) {number(3)}-{number(4)}", f"0{number(2)}{sep}{number(3)}{sep}{number(4)}",
                            f"0{number(3)} / {number(6)}", f"{number(3)}{sep}{number(3)}{sep}{number(4)}"))

    def number_like() -> str:
        return pick.choice((
            f"{pick.randint(1900, 2099)}-{pick.randint(1, 12):02}-{pick.randint(1, 31):02}",
            f"{pick.randint(1, 31):02}.{pick.randint(1, 12):02}.{pick.randint(1900, 2099)}",
            f"{number(2)} {number(2)} {number(2)}", f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
            f"{pick.randint(1900, 2099)} - {pick.randint(1900, 2099)}", f"{number(3)} {number(3)}", f"{number(4)}/{number(2)}",
            f"{number(5)} {number(4)} {number(5)} {number(3)}"))

    good = {
        0: lambda: f"{name()}.{name()}{pick.choice(('(at)', '[at]', ' (at) ', ' [at] '))}{name()}{pick.choice(('.', ' (dot) ', '[dot]'))}{pick.choice(('com', 'org', 'net', 'de'))}",
        1: lambda: pick.choice(("[.]".join(str(pick.randint(1, 255)) for _ in range(4)),
                                ":".join(f"{pick.randint(0, 65535):x}" for _ in range(8)))),
        2: lambda: card(True), 3: phone,
    }
    bad = {
        0: lambda: f"{name()} (at) {name()}. {name().title()}",
        1: lambda: pick.choice(("[.]".join(str(pick.randint(256, 999)) for _ in range(4)),
                                ":".join(number(2) for _ in range(5)))),
        2: lambda: card(False), 3: number_like,
    }
    cue = {0: ("mail", "contact"), 1: ("IP", "server"), 2: ("card", "visa"), 3: ("phone", "tel.", "call", "fax")}
    no_cue = ("order", "invoice", "version", "ISBN", "item", "date", "ref", "total", "serial", name())
    for _ in range(n):
        kind, personal = pick.randrange(4), pick.random() < 0.5
        said = pick.choice(cue[kind]) if pick.random() < (0.8 if personal else 0.1) else pick.choice(no_cue)
        span = (good if personal else bad)[kind]()
        before = f"{name()} {name()} {said}{pick.choice((' ', ': '))}"
        yield f"{before}{span}{pick.choice((' ', '. ', ', '))}{name()}", len(before), kind, len(before) + len(span), int(personal)


@dataclass
class Detector:
    """Trees with the score that each kind must reach."""

    trees: Trees
    thresholds: np.ndarray

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """All spans: the fixed formats, and accepted proposals that overlap no other."""
        found = plain_spans(text)
        others = sorted(set(proposals(text)) - set(found))
        if not others:
            return found
        scores = self.trees.score(np.array([features(text, *span) for span in others]))
        taken = [(s, e) for s, _, e in found]
        for i in np.argsort(-scores, kind="stable"):
            start, kind, end = others[i]
            if scores[i] >= self.thresholds[kind] and all(end <= s or start >= e for s, e in taken):
                taken.append((start, end))
                found.append(others[i])
        return sorted(found)


def fit_detector(n: int = EXAMPLES, precision: float = PRECISION) -> Detector:
    """Train on made-up examples; every fourth sets the thresholds instead."""
    rows = list(made_up_examples(n))
    x = np.array([features(*row[:4]) for row in rows])
    y = np.array([row[4] for row in rows], float)
    held = np.arange(n) % 4 == 0
    trees = fit_trees(x[~held], y[~held], trees=60)
    scores, thresholds = trees.score(x[held]), np.full(len(KINDS), 2.0)
    for kind in range(len(KINDS)):
        own = x[held][:, 0] == kind
        order = np.argsort(-scores[own])
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        enough = np.flatnonzero(right >= precision)
        if len(enough):
            thresholds[kind] = max(0.5, scores[own][order][enough[-1]])
    return Detector(trees, thresholds)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind; overlapping spans by the first's."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def named(spans: list[tuple[int, int, int]]) -> str:
    """``kind:start:end`` of every span, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_private_data(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """``docs`` with the personal data in each text.

    Adds ``plain_spans`` and ``spans`` (``kind:start:end`` in code points, end
    exclusive, comma-joined), ``n_email, n_ip, n_card, n_phone`` (fixed formats)
    and ``redacted_text``, replacing columns so named; other columns stay. Null
    texts are empty, but stay null when redacted. Repeated rows get equal results.
    """
    added = [("plain_spans", "string"), ("spans", "string"), *((f"n_{k}", "bigint") for k in KINDS),
             ("redacted_text", "string")]
    docs = docs.drop(*(name for name, _ in added))
    out = docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in added))
    shared = docs.sparkSession.sparkContext.broadcast(detector or fit_detector())
    return out.mapInArrow(partial(_find, shared, docs.columns.index("text"), len(added)), nullable(out.schema))


def _find(shared, at: int, n_added: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, at):
        rows = []
        for value in batch.column(at):
            text = value.as_py()
            plain, spans = plain_spans(text or ""), shared.value.spans(text or "")
            counts = [sum(kind == k for _, kind, _ in plain) for k in range(len(KINDS))]
            rows.append((named(plain), named(spans), *counts, text and redact(text, spans)))
        kinds = [pa.string(), pa.string(), *[pa.int64()] * len(KINDS), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-n_added], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], batch.schema.names)


def private_data_report(docs: DataFrame) -> DataFrame:
    """One digest row per document."""
    return find_private_data(docs.select("doc_id", "text")).select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
