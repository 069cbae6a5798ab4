"""Format conversations for training, with typed content parts and a loss mask.

Each turn becomes ``<turn role>content</turn>``. In every text and role the
characters ``\\``, ``<`` and ``>`` get a backslash before them, so an unescaped
``<`` always starts a control string and the texts can be read back exactly.

A turn's content is a list of parts. A visitor flattens them in order: text as
it is, and images, audio and documents as numbered placeholders, with the
attachment's reference and the number of tokens that it will expand to.

Turns are formatted one by one and ordered by a sort that can spill, so a
conversation may have any number of turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "STRUCT<kind: STRING, text: STRING, ref: STRING, tokens: BIGINT>"
FORMATTED = (
    "conv_id BIGINT, turn BIGINT, role STRING, formatted STRING, loss_start BIGINT, loss_end BIGINT, "
    "attachments ARRAY<STRUCT<kind: STRING, ref: STRING, tokens: BIGINT>>"
)
DIGEST = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT"
)
_CONTROL = re.compile(r"[\\<>]")
_ESCAPED = re.compile(r"\\(.)", re.S)
_PART = re.compile(r"<(\w+) (\d+)>|(?:[^\\<>]|\\.)+", re.S)
_TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.|<\w+ \d+>)*)</turn>\n", re.S)


def escape(text: str) -> str:
    """The text with a backslash before each character that control strings use."""
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits content parts and keeps what they leave: text and attachments."""

    def __init__(self):
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        """Add one part; a null part adds nothing, and one without a kind is text."""
        if part:
            getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def visit_attachment(self, part: dict) -> None:
        self.text.append(f"<{part['kind']} {len(self.attachments)}>")
        self.attachments.append({k: part[k] for k in ("kind", "ref", "tokens")})

    visit_image = visit_audio = visit_document = visit_attachment

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part {part['kind']!r}")


def format_turn(role: str, parts: list[dict], trained: str = "assistant") -> dict:
    """One formatted turn; the loss range covers the content of trained roles."""
    content = Flattener()
    for part in parts:
        content.visit(part)
    head, body = f"<turn {escape(role)}>", "".join(content.text)
    start = len(head)
    return {
        "formatted": f"{head}{body}</turn>\n",
        "loss_start": start,
        "loss_end": start + len(body) if role == trained else start,
        "attachments": content.attachments,
    }


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, unescaped."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError("not a formatted turn")
    return unescape(found[1]), unescape(found[2])


def read_parts(formatted: str) -> list[tuple[str, str | int]]:
    """The parts of a formatted turn: texts, and the kind and number of each attachment."""
    found = _TURN.fullmatch(formatted)
    if not found:
        raise ValueError("not a formatted turn")
    return [(part[1], int(part[2])) if part[1] else ("text", unescape(part[0]))
            for part in _PART.finditer(found[2])]


def format_turns(rows: DataFrame) -> DataFrame:
    """Each turn formatted: a conversation's text is its turns' in turn order.

    ``rows`` has ``conv_id, turn, role`` and either ``parts`` (an array of
    ``kind, text, ref, tokens``) or ``text``. Null texts and roles are empty;
    null parts are no content. Other columns are ignored.
    """
    text_part = F.array(F.struct(F.lit("text").alias("kind"), F.col("text") if "text" in rows.columns
                                 else F.lit(None).cast("string").alias("text"),
                                 F.lit(None).cast("string").alias("ref"),
                                 F.lit(None).cast("bigint").alias("tokens")))
    parts = F.col("parts") if "parts" in rows.columns else text_part

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [row | format_turn(row["role"], row.pop("parts") or []) for row in batch.to_pylist()]
            names = ["conv_id", "turn", "role", "formatted", "loss_start", "loss_end", "attachments"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.list_(
                pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[n] for r in out], k) for n, k in zip(names, kinds)], names)

    return rows.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
        F.coalesce("role", F.lit("")).alias("role"), parts.cast(f"ARRAY<{PART}>").alias("parts"),
    ).mapInArrow(form, FORMATTED)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and return one digest row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn in
    order; ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss
    mask. Turns with the same number follow in the order of their text. Rows
    without a ``conv_id`` form one conversation. Digests are updated turn by
    turn, so memory doesn't grow with a conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def row():
            return pa.RecordBatch.from_pylist([{
                "conv_id": state[0], "n_turns": state[1], "turns_sha256": state[2].hexdigest(),
                "loss_chars": state[3], "loss_sha256": state[4].hexdigest(), "formatted_chars": state[5],
            }], pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                           ("formatted_chars", pa.int64())]))

        for batch in batches:
            for conv, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or state[0] != conv:
                    if state:
                        yield row()
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(formatted)
                loss = unescape(formatted[start:end])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(formatted)
        if state:
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(digest, DIGEST)
