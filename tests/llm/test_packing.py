from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortkit.llm.packing import SEQUENCE_TOKENS, TOKENIZER_FILE, pack_documents, place
from cohortkit.llm.byte_tokenizer import ByteTokenizer
from tests.llm.helpers import documents, words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


PLAIN = Tokenizer.from_file(PATH)
FAST = ByteTokenizer(PATH)
#: Words, marks, and code points that libraries disagree on as white space or letters.
PARTS = st.sampled_from(
    ["the", "Haus", "don't", "'s", "x", " ", "  ", "\n", "\t", "\N{NO-BREAK SPACE}", "\N{THIN SPACE}", "\x1c", "\x85"]
    + ["é", "ß.", "12", "3,4", "²", "漢字", "🙂", "<|endoftext|>", "!?", ".", ",", "\N{COMBINING ACUTE ACCENT}", "_"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS, max_size=12).map("".join))
def test_ids_equal_those_of_the_tokenizers_library(text):
    assert np.frombuffer(FAST.ids(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids


def test_a_special_token_in_a_text_has_its_own_id():
    marker = "<|endoftext|>"
    for text in (marker, f"One.{marker}Two", f"One {marker} two", f"One\n{marker}"):
        assert np.frombuffer(FAST.ids(text), "<u4").tolist().count(PLAIN.token_to_id(marker)) == 1


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 99), min_size=1, max_size=60))
def test_place_uses_the_fewest_sequences(lengths):
    parts = list(place(np.array(lengths), 100))
    assert len({p[3] for p in parts}) == -(-sum(lengths) // 100)
    for i, length in enumerate(lengths):
        at = 0
        for _, start, part, _, _ in sorted(p for p in parts if p[0] == i):
            assert start == at
            at += part
        assert at == length


def test_costs_are_balanced():
    # Eight long and many short pieces: every sequence gets one long piece.
    parts = list(place(np.array([60] * 8 + [10] * 32), 100))
    assert {sum(1 for p in parts if p[3] == s and p[2] == 60) for s in range(8)} == {1}


def test_every_token_lies_in_one_piece(spark):
    texts = [(1, " ".join(words(1, 5000))), (2, None), (3, ""), (4, "One."), (4, "One."), (None, "No id."), *[(i, " ".join(words(i, i))) for i in range(5, 60)]]
    pieces = pack_documents(documents(spark, texts).repartition(3), PATH).collect()
    tokens = {i: np.array([*PLAIN.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts}
    seen = {i: 0 for i in tokens}
    by_sequence = {}
    for p in pieces:
        ids = tokens[p.doc_id]
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
        seen[p.doc_id] += p.length
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert seen == {i: len(t) * (2 if i == 4 else 1) for i, t in tokens.items()}
    for found in by_sequence.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= SEQUENCE_TOKENS
    assert len(by_sequence) <= sum(seen.values()) / SEQUENCE_TOKENS + 3


def test_empty_table(spark):
    assert pack_documents(documents(spark, []), PATH).collect() == []
