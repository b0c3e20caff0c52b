"""Conversations as training text with a loss mask.

Every conversation is rendered by a compiled template (``chat_template``).  Control
strings mark where turns begin and end; the same strings inside a turn's text are
escaped reversibly, so no text can forge a turn.  The mask covers what the assistant
wrote and nothing else.  Turns stream through in order: a conversation of any length
needs the memory of a few turns, and comes out in several parts.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.chat_template import compile_template

BEGIN, TEXT, END = "<s>", "<|text|>", "</s>"
ASK, ANSWER = "[INST] ", " [/INST]"
TEMPLATE = (
    "{% for message in messages %}"
    f"{BEGIN}{{{{ message.role | escape }}}}{TEXT}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    f"{{% else %}}{ASK}{{{{ message.text | escape }}}}{ANSWER}{{% endif %}}"
    f"{END}"
    "{% endfor %}"
)
PART_CHARS = 1 << 20

_CONTROL = re.compile(r"\\|<(?=/?s>|\|text\|>)|\[(?=/?INST\])")
_ESCAPED = re.compile(r"\\(\\?)")
_TURN = re.compile(f"{re.escape(BEGIN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)


def escape(text: str) -> str:
    """Break up control strings with a backslash behind their first character, and double backslashes."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def turns(formatted: str) -> Iterator[tuple[str, str, int]]:
    """Read ``(role, text, end position)`` of the whole turns back from formatted text."""
    for turn in _TURN.finditer(formatted):
        text = turn[2]
        if text.startswith(ASK) and text.endswith(ANSWER):
            text = text[len(ASK) : -len(ANSWER)]
        yield unescape(turn[1]), unescape(text), turn.end()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id, part, text, trained`` from rows ``conv_id, turn, role, text``.

    The parts of a conversation, numbered from 0, make up its text; all but very long ones
    have one part.  ``trained`` lists the spans of a part that the loss covers.  Turns are
    ordered by ``turn`` (nulls first), then role and text; repeated rows are turns of their
    own.  A null role or text counts as empty, and rows without ``conv_id`` make one
    conversation.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        formatter = compile_template(template, {"escape": escape})
        for conv_id, messages in itertools.groupby(_rows(batches), key=lambda r: r["conv_id"]):
            part, pieces, spans, length = 0, [], [], 0
            for text, trained in formatter({"messages": messages}):
                if length >= part_chars:
                    yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "trained": spans}
                    part, pieces, spans, length = part + 1, [], [], 0
                pieces.append(text)
                if trained:
                    spans.append({"start": length, "end": length + len(text)})
                length += len(text)
            yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "trained": spans}

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for row in parts(batches):
            rows.append(row)
            chars += len(row["text"])
            if chars >= part_chars:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("part", pa.int64()),
            ("text", pa.string()),
            ("trained", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ]
    )
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *filled)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(render, "conv_id long, part long, text string, trained array<struct<start:long,end:long>>")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, read back from their text and mask alone.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask, unescaped.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (read(conv_id, parts) for conv_id, parts in itertools.groupby(_rows(batches), key=lambda r: r["conv_id"]))
        while rows := list(itertools.islice(found, 5000)):
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def read(conv_id: Any, parts: Iterable[dict[str, Any]]) -> tuple:
        said, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        rest = ""
        for part in parts:
            chars += len(part["text"])
            for span in part["trained"]:
                text = unescape(part["text"][span["start"] : span["end"]])
                loss_chars += len(text)
                learned.update(text.encode())
            rest, end = rest + part["text"], 0
            for role, text, end in turns(rest):
                n_turns += 1
                said.update(f"{role}\n{text}\n".encode())
            rest = rest[end:]
        return conv_id, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(digest, schema)
