"""Token ids of texts under a byte-level BPE tokenizer file, computed by ``tiktoken``.

The file is a ``tokenizers`` JSON whose vocabulary is numbered in order of its merges, as that of
GPT-2 is.  The ids equal those of ``tokenizers`` at less than half the time.
"""

from __future__ import annotations

import functools
import json

import tiktoken

#: How such tokenizers part a text before merging.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter by which the file writes each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}


class ByteTokenizer:
    """The tokenizer in the file ``path``."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("file", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers; special tokens in it have their own id."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@functools.lru_cache(maxsize=1)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of this Python worker, kept from task to task."""
    return ByteTokenizer(path)
