"""Packing of tokenised documents into training sequences, balanced by attention cost.

Each task tokenises its documents once and packs them in blocks of about a thousand
sequences, so no text is shuffled and memory stays bounded.  A document's tokens are
cut into full sequences, and the rests of a block go, longest first, to the sequence
with the lowest cost that still has room.  The cost of a piece is linear plus quadratic
in its length, as attention stays inside a document.  Rests that fit nowhere whole are
cut to fill the room that is left, so a block pads less than one sequence in all.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.byte_tokenizer import byte_tokenizer

SEQUENCE_TOKENS = 1024
BLOCK_TOKENS = 1 << 20
#: Length at which the quadratic part of a piece's cost equals the linear part.
EVEN_COST_TOKENS = 1024
END_OF_DOCUMENT = np.zeros(1, "<u4").tobytes()
TOKENIZER_FILE = "byte_bpe_50k.json"


def place(lengths: np.ndarray, room: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack pieces of ``lengths`` into as few sequences of ``room`` tokens as can hold them.

    Yields ``(piece, start, length, sequence, offset)``; a piece that was cut is yielded
    once for each part.
    """
    sequences = -(-int(lengths.sum()) // room)
    free, cost = np.full(sequences, room), np.zeros(sequences)

    def put(piece: int, start: int, length: int, at: int) -> tuple[int, int, int, int, int]:
        offset = room - int(free[at])
        free[at] -= length
        cost[at] += length + length * length / EVEN_COST_TOKENS
        return piece, start, length, at, offset

    uncut = []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = int(np.argmin(np.where(free >= length, cost, np.inf)))
        if free[at] >= length:
            yield put(piece, 0, length, at)
        else:
            uncut.append((piece, length))
    for piece, length in uncut:
        start = 0
        while start < length:
            at = int(np.argmax(free))
            part = min(length - start, int(free[at]))
            yield put(piece, start, part, at)
            start += part


def _pack(documents: Iterable[tuple[Any, bytes]], first_sequence: int) -> Iterator[tuple]:
    """Rows of pieces for documents given as ``(doc_id, token ids)``."""
    sequence, block, tokens = first_sequence, [], 0

    def row(doc_id: Any, ids: bytes, start: int, shift: int, length: int, total: int, at: int, offset: int) -> tuple:
        crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
        return doc_id, shift + start, length, crc, total, at, offset

    def flush() -> Iterator[tuple]:
        nonlocal sequence, tokens
        lengths = np.array([len(ids) // 4 for _, ids, _, _ in block], np.int64)
        for piece, start, length, at, offset in place(lengths, SEQUENCE_TOKENS):
            doc_id, ids, shift, total = block[piece]
            yield row(doc_id, ids, start, shift, length, total, sequence + at, offset)
        sequence += -(-tokens // SEQUENCE_TOKENS)
        tokens = 0
        block.clear()

    for doc_id, ids in documents:
        total = len(ids) // 4
        whole = total - total % SEQUENCE_TOKENS
        for start in range(0, whole, SEQUENCE_TOKENS):
            yield row(doc_id, ids, start, 0, SEQUENCE_TOKENS, total, sequence, 0)
            sequence += 1
        if total > whole:
            block.append((doc_id, ids[4 * whole :], whole, total))
            tokens += total - whole
        if tokens >= BLOCK_TOKENS:
            yield from flush()
    yield from flush()


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pieces of all documents in sequences of at most ``SEQUENCE_TOKENS`` tokens.

    A document's tokens are the ids of its text (null: none) and an end token.  Columns:
    ``doc_id``; ``start``, ``length`` and ``ids_crc32`` of the piece; ``doc_tokens``;
    ``sequence_id`` and the piece's ``offset`` there.  Rows that repeat an id are packed
    each on their own; an empty table gives no rows.  Every worker needs the tokenizer file.
    """
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        types: list[pa.DataType] = []

        def documents() -> Iterator[tuple[Any, bytes]]:
            for batch in batches:
                types[:] = [batch.schema.field(0).type, *[pa.int64()] * len(names)]
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    yield doc_id.as_py(), tokenizer.ids(text.as_py() or "") + END_OF_DOCUMENT

        rows: list[tuple] = []

        def batch_of_rows() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

        # Each task numbers its sequences in a range of its own.
        for piece in _pack(documents(), TaskContext.get().partitionId() << 40):
            rows.append(piece)
            if len(rows) >= 10_000:
                yield batch_of_rows()
        if rows:
            yield batch_of_rows()

    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names)
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` packed with the tokenizer file in the folder ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
