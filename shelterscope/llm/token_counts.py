"""Token counts that follow edits without encoding the whole text again.

A text is cut into segments at places where the tokenizer always starts a new
word, so the tokens of the text are those of its segments.  A segment tree over
them holds characters and tokens of every subtree.  An edit re-encodes the
segments it touches, and their neighbours where the cut between them is no
longer one, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

SEGMENT_CHARS = 256
# How the byte-level vocabulary splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two words: every word pattern ends before it, whatever stands around.
_CUT = re.compile(r"(?<=\S) (?=\S)")

TREE = "chars array<int>, tokens array<int>"


def read_encoding(path: str | None = None):
    """A byte-pair encoding from a file of ranks.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names.
    """
    import tiktoken

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in f if line.strip())}
    return _encoding(ranks)


def _encoding(ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut(text: str) -> list[str]:
    """Segments of about SEGMENT_CHARS; a stretch without single spaces stays whole."""
    out, start = [], 0
    while start < len(text):
        m = _CUT.search(text, start + SEGMENT_CHARS)
        end = m.start() if m else len(text)
        out.append(text[start:end])
        start = end
    return out


def joins_cleanly(left: str, right: str) -> bool:
    """Whether the place between two neighbouring pieces of a text is a cut."""
    return not left or not right or (
        right[0] == " " and not left[-1].isspace() and len(right) > 1 and not right[1].isspace()
    )


def tree(leaves: list[int]) -> np.ndarray:
    """Sums of all subtrees: the root at 1, the children of i at 2i and 2i + 1."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    out = np.zeros(2 * width, np.int32)
    out[width : width + len(leaves)] = leaves
    while width > 1:
        level = out[width : 2 * width]
        width //= 2
        out[width : 2 * width] = level[::2] + level[1::2]
    return out


def set_leaf(sums: np.ndarray, leaf: int, value: int) -> None:
    i = len(sums) // 2 + leaf
    change = value - sums[i]
    while i:
        sums[i] += change
        i //= 2


def edit(text: str, chars: np.ndarray, tokens: np.ndarray, edits: list[tuple[int, int, str]], count) -> tuple[str, int]:
    """Apply edits (start, end, new text) and bring both trees up to date; the new text and the characters encoded.

    Offsets refer to the text before all edits.  Edits must not overlap.
    """
    sizes = chars[len(chars) // 2 :]
    starts = np.cumsum(sizes) - sizes
    used = int(np.count_nonzero(sizes.cumsum() < len(text))) + 1
    parts = [text[a : a + n] for a, n in zip(starts[:used].tolist(), sizes[:used].tolist())]
    owner = list(range(used))  # the leaf that now holds the text of each leaf

    def find(i: int) -> int:
        while owner[i] != i:
            i = owner[i]
        return i

    def merge(i: int, j: int) -> None:
        parts[i] += "".join(parts[i + 1 : j + 1])
        for k in range(i + 1, j + 1):
            parts[k], owner[k] = "", i

    touched = set()
    leaf_at = lambda p: find(min(int(np.searchsorted(starts[:used], p, "right")) - 1, used - 1))
    for start, end, new in sorted(edits, reverse=True):  # from the end, so that earlier offsets stay right
        i, j = leaf_at(start), leaf_at(max(start, end - 1))
        merge(i, j) if j > i else None
        a = start - int(starts[i])
        parts[i] = parts[i][:a] + new + parts[i][a + end - start :]
        touched.add(i)

    encoded = 0
    for i in sorted(touched):
        i = find(i)
        while True:
            before = next((k for k in range(i - 1, -1, -1) if parts[k]), None)
            after = next((k for k in range(i + 1, used) if parts[k]), None)
            if before is not None and not joins_cleanly(parts[before], parts[i] or (parts[after] if after else "")):
                merge(before, i)
                i = before
            elif after is not None and not joins_cleanly(parts[i], parts[after]):
                merge(i, after)
            else:
                break
        touched.add(i)
    for i in range(used):
        if i in touched or owner[i] != i:
            set_leaf(chars, i, len(parts[i]))
            set_leaf(tokens, i, count(parts[i]) if parts[i] else 0)
            encoded += len(parts[i])
    return "".join(parts), encoded


def _counter(ranks):
    encoding = _encoding(ranks)
    return lambda text: len(encoding.encode_ordinary(text))


def _schema(docs: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in names)


def count_tokens(docs: DataFrame, encoding: str | None = None) -> DataFrame:
    """One row per document: doc_id, text, and its trees ``chars`` and ``tokens``.

    The second entry of ``tokens`` is the document's count.  NULL counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_encoding(encoding)._mergeable_ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(shared.value)
        for b in batches:
            parts = [cut(t or "") for t in b["text"]]
            b["chars"] = [tree([len(x) for x in p]) for p in parts]
            b["tokens"] = [tree([count(x) for x in p]) for p in parts]
            yield b

    return docs.select("doc_id", "text").mapInPandas(run, f"{_schema(docs, ['doc_id'])}, text string, {TREE}")


def recount(counted: DataFrame, encoding: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``edits`` to counted documents and update their trees.

    ``counted`` holds the columns of ``count_tokens`` and ``edits``, an array of
    (start, end, text) with 0-based character offsets that do not overlap.
    Gives doc_id, the expressions ``keep``, text and both trees after the edits,
    and ``encoded``, the characters that had to be encoded again.  Without edits
    nothing is encoded.
    """
    shared = counted.sparkSession.sparkContext.broadcast(read_encoding(encoding)._mergeable_ranks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = _counter(shared.value)
        for b in batches:
            out = []
            for text, chars, tokens, edits in zip(*(b.pop(c) for c in ("_text", "_chars", "_tokens", "_edits"))):
                encoded = 0
                if edits is not None and len(edits):
                    chars, tokens = np.array(chars, np.int32), np.array(tokens, np.int32)
                    changes = [(e["start"], e["end"], e["text"]) for e in edits]
                    text, encoded = edit(text or "", chars, tokens, changes, count)
                out.append((text, chars, tokens, encoded))
            new = pd.DataFrame(out, columns=["text", "chars", "tokens", "encoded"])
            yield pd.concat([b.reset_index(drop=True), new], axis=1)

    kept = counted.selectExpr("doc_id", *keep)
    state = [f"{c} AS _{c}" for c in ("text", "chars", "tokens", "edits")]
    return counted.selectExpr("doc_id", *keep, *state).mapInPandas(
        run, f"{_schema(kept, kept.columns)}, text string, {TREE}, encoded int"
    )
