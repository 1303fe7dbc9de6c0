"""Byte-level tokenizers: the bytes behind each entry, and fast encoding of texts."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from .token_counts import WORD_PATTERN

# Bytes that a byte-level vocabulary writes as themselves; the others follow from U+0100 on, in order.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    hidden = [b for b in range(256) if b not in _VISIBLE]
    return {chr(b): b for b in _VISIBLE} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Ids by token bytes, and ids by the strings of special tokens."""

    ids: dict[bytes, int]
    special: dict[str, int]

    def tables(self) -> tuple[dict[bytes, int], dict[str, int]]:
        """Both tables as plain data, which executors can read without this package."""
        return self.ids, self.special

    def encoder(self):
        """An encoding whose results equal those of the tokenizers library on the same file."""
        import tiktoken

        return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=self.ids, special_tokens=self.special)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Vocabulary of a tokenizer file; ``path`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    entries = spec["model"]["vocab"].items()
    return Vocabulary({bytes(map(alphabet.__getitem__, e)): i for e, i in entries if e not in special}, special)
