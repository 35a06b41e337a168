"""Conversations as training text, with a loss mask and references to attachments.

A turn's content is a list of typed parts. A visitor writes text as it is, with the
template's control strings escaped, and puts a placeholder where an image, a
recording or a document stood; what it referred to and the tokens it will expand to are recorded.

Turns reach a task in order, and each conversation leaves it in pieces of bounded length,
so a conversation may be longer than memory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters after which a conversation goes on in a new piece, and rows or characters sent on at once.
PIECE_CHARACTERS, BATCH_ROWS, BATCH_CHARACTERS = 1_000_000, 5000, 8_000_000

PART_TYPE = "struct<kind:string,text:string,reference:string,amount:double>"
PIECE_TYPE = (
    "piece int, text string, loss array<struct<start:int,end:int>>, "
    "attachments array<struct<kind:string,reference:string,start:int,tokens:long>>"
)

START, END = "<|im_start|>", "<|im_end|>"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")
_PLACEHOLDER = re.compile(r"<\|([a-z]+)\|>")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


_SUMMARY_FIELDS = [
    ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
]


def escape(text: str) -> str:
    """Texts contain no '<|' afterwards, which every control string starts with."""
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class PartVisitor:
    """Writes the parts of one turn; positions count from the start of the piece."""

    at: int
    learned: bool
    tokens: dict[str, float]
    text: list[str] = field(default_factory=list)
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def _write(self, text: str) -> int:
        self.text.append(text)
        self.at += len(text)
        return self.at

    def visit(self, parts: list[dict]) -> None:
        # Neighbouring texts are joined first: a control string may begin in one and end in the next.
        for is_text, run in groupby(parts, lambda p: p["kind"] not in self.tokens):
            if is_text:
                self.visit_text("".join(p["text"] or "" for p in run))
            else:
                for part in run:
                    self.visit_attachment(part)

    def visit_text(self, text: str) -> None:
        start = self.at
        end = self._write(escape(text))
        if self.learned and end > start:
            self.loss.append({"start": start, "end": end})

    def visit_attachment(self, part: dict) -> None:
        tokens = ceil(self.tokens[part["kind"]] * (part["amount"] or 0))
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "start": self.at, "tokens": tokens})
        self._write(f"<|{part['kind']}|>")


def _format(tokens: dict[str, float], learned: str, piece_characters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(turns: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, rows in groupby(turns, lambda t: t[0]):
            number, at, text, loss, attachments = 0, 0, [], [], []
            for _, role, parts in rows:
                if at > piece_characters:
                    yield conversation, number, "".join(text), loss, attachments
                    number, at, text, loss, attachments = number + 1, 0, [], [], []
                head = f"{START}{_escape_role(role or '')}\n"
                visitor = PartVisitor(at + len(head), role == learned, tokens, [head])
                visitor.visit(parts or [])
                at = visitor._write(f"{END}\n")
                text += visitor.text
                loss += visitor.loss
                attachments += visitor.attachments
            yield conversation, number, "".join(text), loss, attachments

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def turns() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = schema or _piece_schema(batch.schema.field(0))
                yield from zip(*(c.to_pylist() for c in batch.columns))

        waiting, size = [], 0
        for piece in pieces(turns()):
            waiting.append(piece)
            size += len(piece[2])
            if len(waiting) >= BATCH_ROWS or size >= BATCH_CHARACTERS:
                yield _batch(waiting, schema)
                waiting, size = [], 0
        if waiting:
            yield _batch(waiting, schema)

    return run


def _piece_schema(conversation: pa.Field) -> pa.Schema:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    attachment = pa.struct([("kind", pa.string()), ("reference", pa.string()), ("start", pa.int32()), ("tokens", pa.int64())])
    fields = [("piece", pa.int32()), ("text", pa.string()), ("loss", pa.list_(span)), ("attachments", pa.list_(attachment))]
    return pa.schema([conversation, *fields])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text."""
    none = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("reference"), none.alias("amount"))
    return F.array(part.cast(PART_TYPE))


def format_chats(
    turns: DataFrame,
    content: Column | None = None,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    learned_role: str = "assistant",
    image_tokens: float = 1 / 784,
    audio_tokens: float = 25.0,
    document_tokens: float = 600.0,
    piece_characters: int = PIECE_CHARACTERS,
) -> DataFrame:
    """Conversations as text, one row for each piece: the conversation's id, piece (from 0),
    text, loss and attachments.

    content: an array of parts (kind, text, reference, amount); by default the column `text`
    alone. Kinds are text, image (amount in pixels), audio (seconds) and document
    (pages); any other kind counts as text. The settings give the tokens for one unit of amount.

    Turns are written as <|im_start|>role, a line break, the content and <|im_end|>. In texts and
    roles, '<|' is written '<\\|', and '<\\|' as '<\\\\|' and so on, which `unescape` takes back. loss
    has the places of the learned role's texts, attachments those of the placeholders,
    both in code points of the piece. Pieces end between turns.

    NULL texts and roles count as empty. Turns that share a number are ordered by role, then
    content; a NULL number comes first. Repeated rows stay repeated turns. Turns with
    a NULL conversation id form one conversation. Other columns are ignored.
    """
    parts = text_part(F.col("text")) if content is None else content.cast(f"array<{PART_TYPE}>")
    rows = turns.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), parts.alias("parts")
    )
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "parts").drop("turn")
    tokens = {"image": image_tokens, "audio": audio_tokens, "document": document_tokens}
    kind = turns.schema[conversation_column].dataType.simpleString()
    formatted = ordered.mapInArrow(_format(tokens, learned_role, piece_characters), f"conversation {kind}, {PIECE_TYPE}")
    return formatted.withColumnRenamed("conversation", conversation_column)


def read_piece(text: str) -> list[tuple[str, list[tuple[str, str]]]]:
    """(role, parts) of each turn in a piece; parts are (kind, text), without text for placeholders."""
    turns = []
    for role, content in _TURN.findall(text):
        texts = _PLACEHOLDER.split(content)  # texts and the kinds between them, in turn
        parts = [(t, "") if k % 2 else ("text", unescape(t)) for k, t in enumerate(texts)]
        turns.append((_unescape_role(role), [p for p in parts if p != ("text", "")]))
    return turns


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, rows = None, []

    def pieces() -> Iterator[tuple]:
        nonlocal schema
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field(0), *_SUMMARY_FIELDS])
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for conversation, own in groupby(pieces(), lambda p: p[0]):
        turns, learned, n_turns, learned_characters, characters = sha256(), sha256(), 0, 0, 0
        for _, text, loss in own:
            characters += len(text)
            for role, parts in read_piece(text):
                n_turns += 1
                turns.update(f"{role}\n{''.join(t for _, t in parts)}\n".encode())
            for span in loss:
                words = unescape(text[span["start"] : span["end"]])
                learned_characters += len(words)
                learned.update(words.encode())
        rows.append((conversation, n_turns, turns.hexdigest(), learned_characters, learned.hexdigest(), characters))
        if len(rows) >= BATCH_ROWS:
            yield _batch(rows, schema)
            rows = []
    if rows:
        yield _batch(rows, schema)


def summarize_chats(formatted: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """What a reader finds in formatted conversations, one row each, to compare with their source.

    n_turns; turns_sha256, the digest of role, line break, text, line break of all turns;
    loss_chars and loss_sha256, length and digest of all text under the loss mask; and
    formatted_chars. Lengths are code points; texts are unescaped and placeholders left out.
    """
    kind = formatted.schema[conversation_column].dataType.simpleString()
    pieces = formatted.repartition(conversation_column).sortWithinPartitions(conversation_column, "piece")
    pieces = pieces.select(F.col(conversation_column).alias("conversation"), "text", "loss")
    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return pieces.mapInArrow(_summaries, f"conversation {kind}, {columns}").withColumnRenamed("conversation", conversation_column)
