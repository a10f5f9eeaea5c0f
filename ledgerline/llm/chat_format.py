"""Conversations of typed parts as one text for training, and the way back.

A turn has parts: text, images, audio and documents. A visitor turns each part
into text: words are escaped, attachments become numbered placeholders, and the
reference and the number of tokens that the placeholder expands to are recorded.
The template marks turns as ``<s>role``, a line break, the content and ``</s>``.

Texts may hold strings that look like the template's own. A backslash is put
behind the first character of each, and one more where there already are some,
so reading back takes exactly one away and restores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<s>", "</s>"
#: What may not appear unescaped: the marks of turns and instructions, and placeholders.
_CONTROL = r"(?=/?s>|(?:image|audio|document):\d+>|/?INST\])"
_TO_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)
_TO_RESTORE = re.compile(r"([<\[]\\*)\\" + _CONTROL)

PART = "struct<kind: string, text: string, reference: string, amount: double>"
TURN = (
    "conv_id bigint, turn_number bigint, formatted string, loss_start bigint, loss_end bigint, "
    "attachments array<struct<kind: string, reference: string, tokens: bigint>>"
)


class Attachment(NamedTuple):
    kind: str
    reference: str | None
    tokens: int


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: m[1] + "\\", text)


def restore(text: str) -> str:
    return _TO_RESTORE.sub(r"\1", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def joined_texts(parts: list[dict | None]) -> Iterator[dict]:
    """The parts, with neighbouring texts as one, so no control string can hide across them."""
    for is_text, run in groupby((p for p in parts if p), lambda p: p["kind"] in (None, "text")):
        if is_text:
            yield {"kind": "text", "text": "".join(p["text"] or "" for p in run)}
        else:
            yield from run


class PartVisitor:
    """Flattens the parts of a conversation; ``amount`` is pixels, seconds or pages."""

    def __init__(self) -> None:
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> str:
        kind = part["kind"] or "text"
        if kind not in ("text", "image", "audio", "document"):
            raise ValueError(f"unknown kind of part: {kind}")
        return getattr(self, kind)(part)

    def text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def _attach(self, kind: str, part: dict, tokens: float) -> str:
        self.attachments.append(Attachment(kind, part["reference"], max(1, round(tokens))))
        return f"<{kind}:{len(self.attachments)}>"

    def image(self, part: dict) -> str:
        return self._attach("image", part, (part["amount"] or 0) / (28 * 28))

    def audio(self, part: dict) -> str:
        return self._attach("audio", part, (part["amount"] or 0) * 25)

    def document(self, part: dict) -> str:
        return self._attach("document", part, (part["amount"] or 0) * 800)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn, whose ``formatted`` pieces in order are the conversation's text.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``parts``, an
    array of structs with ``kind``, ``text``, ``reference`` and ``amount``;
    other columns are ignored. Rows are put in the order of ``turn``, nulls last,
    and ties in that of role and content. The result numbers them from 0, gives
    the characters of each piece that the loss counts (assistant content, as
    ``loss_start`` to ``loss_end``) and the attachments. Null roles, texts and
    parts are empty. A conversation is streamed, so it may have any number of
    turns. Rows without ``conv_id`` form one conversation. An empty table gives
    no rows.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, number, visitor, begun = None, 0, PartVisitor(), False
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if not begun or row["conv_id"] != conversation:
                    conversation, number, visitor, begun = row["conv_id"], 0, PartVisitor(), True
                earlier = len(visitor.attachments)
                content = "".join(visitor.visit(p) for p in joined_texts(row["parts"] or []))
                role = row["role"] or ""
                head = f"{TURN_START}{escape_role(role)}\n"
                new = [a._asdict() for a in visitor.attachments[earlier:]]
                end = len(head) + len(content)
                rows.append(
                    {
                        "conv_id": conversation,
                        "turn_number": number,
                        "formatted": head + content + TURN_END,
                        "loss_start": len(head) if role == "assistant" else end,
                        "loss_end": end,
                        "attachments": new,
                    }
                )
                number += 1
            yield pa.RecordBatch.from_pylist(rows, schema=_TURN_SCHEMA)

    turns = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", F.col("parts").cast(f"array<{PART}>").alias("parts"))
    order = ["conv_id", F.col("turn").asc_nulls_last(), "role", F.to_json("parts")]
    return turns.repartition("conv_id").sortWithinPartitions(*order).drop("turn").mapInArrow(pieces, TURN)


_TURN_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn_number", pa.int64()),
        ("formatted", pa.string()),
        ("loss_start", pa.int64()),
        ("loss_end", pa.int64()),
        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())]))),
    ]
)

READ = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn; placeholders stay in the content."""
    if not formatted.startswith(TURN_START) or not formatted.endswith(TURN_END):
        raise ValueError("not a formatted turn")
    role, _, content = formatted[len(TURN_START) : -len(TURN_END)].partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return restore(role), restore(content)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations, one row each.

    Takes the result of ``format_conversations``. ``turns_sha256`` covers role,
    line break, content and line break of each turn, and ``loss_sha256`` the text
    under the loss mask, both as read back and unescaped. Turns are streamed.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []

        def result():
            conversation, n, turns, chars, loss, size = current
            return (conversation, n, turns.hexdigest(), chars, loss.hexdigest(), size)

        for batch in batches:
            for row in batch.to_pylist():
                if current is None or current[0] != row["conv_id"]:
                    if current:
                        out.append(result())
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(row["formatted"])
                counted = restore(row["formatted"][row["loss_start"] : row["loss_end"]])
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode())
                current[3] += len(counted)
                current[4].update(counted.encode())
                current[5] += len(row["formatted"])
            yield _digest_batch(out)
            out = []
        if current:
            yield _digest_batch([result()])

    return (
        formatted.select("conv_id", "turn_number", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn_number")
        .mapInArrow(digests, READ)
    )


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
