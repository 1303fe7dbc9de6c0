"""Byte-pair encoding of a corpus through a table of its distinct words.

A tokenizer that merges within words gives a word the same ids wherever it
stands, so every distinct word of the corpus is encoded once:

1. texts are split into words where they are read; a block of documents keeps
   its word list once and each document as positions in that list;
2. the words of all lists meet in one table of distinct words, which the
   tokenizer encodes;
3. the ids go back to the lists by word, and to the documents by position.

Word lists travel packed, a row for each list and part of the word table.
Decoding joins ids with the pieces of the vocabulary.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text whose words share one list; a longer text has a block of its own.
BLOCK_CHARS = 6_000_000
# Ids decoded at a time; Spark hands over thousands of texts at once, whatever their length.
DECODED_IDS = 500_000
# Below this code point, white space, case and letters are settled by the short rules in ``Splitter``.
_SIMPLE = "\u0180"


def read_tokenizer(path: str | None = None) -> str:
    """Contents of a tokenizer file; ``path`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class Splitter:
    """Words of a text, each to be encoded on its own by the tokenizer.

    The words are the tokenizer's own: its normaliser and its pre-tokeniser
    decide.  Texts of Latin letters only take an equal but faster way.
    Added tokens written out in a text are words of their own.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = set(added)
        self.special = re.compile(f"({'|'.join(map(re.escape, added))})") if added else None
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        chars = [chr(i) for i in range(ord(_SIMPLE))]
        classes = {
            r"\p{L}": "".join(re.escape(c) for c in chars if unicodedata.category(c)[0] == "L"),
            r"\p{N}": "".join(re.escape(c) for c in chars if unicodedata.category(c)[0] == "N"),
            r"\s": r"\x09-\x0d \x85\xa0",
        }
        for name, members in classes.items():
            split = split.replace(name, members)
        self.words = re.compile(split).findall

    def __call__(self, text: str) -> list[str]:
        if self.special is None or "<" not in text or not self.special.search(text):
            return self._split(text)
        out = []
        for part in self.special.split(text):
            out += [part] if part in self.added else self._split(part)
        return out

    def _split(self, text: str) -> list[str]:
        if text.isascii() or max(text, default="") < _SIMPLE:
            return self.words(text.lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _pack(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpack(packed: bytes, size: int, kind=np.int32) -> np.ndarray:
    size *= np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True) if size else b"", kind)


def _blocks(definition: str, want: str, parts: int = 1):
    """Split documents into blocks; give their word lists (``want`` = words) or the documents (``documents``).

    Both ways make the same blocks, each named by a digest of its place and its word list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter(definition)
        number: dict[str, int] = {}
        rows: list[pa.RecordBatch] = []
        texts: list[tuple[int, bytes]] = []
        chars = done = 0

        def close() -> pa.RecordBatch:
            # Copies of one text may fill several blocks with the same words; each is a group of its own.
            name = "\n".join([f"{TaskContext.get().partitionId()} {done}", *number])
            block = hashlib.sha256(name.encode()).digest()[:16]
            if want == "words":
                words: list[list[str]] = [[] for _ in range(parts)]
                places: list[list[int]] = [[] for _ in range(parts)]
                for word, at in number.items():
                    part = zlib.crc32(word.encode()) % parts
                    words[part].append(word)
                    places[part].append(at)
                used = [i for i in range(parts) if words[i]]
                lists = ["\n".join(words[i]).encode() for i in used]  # words hold no white space
                return pa.RecordBatch.from_pylist(
                    [
                        {
                            "part": i,
                            "block": block,
                            "n": len(words[i]),
                            "places": _pack(np.diff(np.array(places[i], np.int32), prepend=np.int32(0))),
                            "n_bytes": len(x),
                            "words": pa.compress(x, "zstd", asbytes=True),
                        }
                        for i, x in zip(used, lists)
                    ],
                    _LISTS,
                )
            kept = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
            sizes, packed = zip(*texts)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([block] * len(texts), pa.binary()),
                    pa.array(sizes, pa.int32()),
                    pa.array(packed, pa.binary()),
                    *kept.columns,
                ],
                ["_block", "_size", "_words", *kept.schema.names],
            )

        for b in batches:
            start = 0
            for i, text in enumerate(b.column(0)):
                words = split(text.as_py() or "")
                at = [number.setdefault(w, len(number)) for w in words]
                if want == "documents":
                    texts.append((len(at), _pack(np.array(at, np.int32))))
                chars += 50 + sum(map(len, words))
                if chars >= BLOCK_CHARS:
                    rows.append(b.slice(start, i + 1 - start).select(b.schema.names[1:]))
                    yield close()
                    number, rows, texts, chars, start, done = {}, [], [], 0, i + 1, done + 1
            if start < b.num_rows:
                rows.append(b.slice(start).select(b.schema.names[1:]))
        if rows:
            yield close()

    return run


_LISTS = pa.schema(
    [("part", pa.int32()), ("block", pa.binary()), ("n", pa.int32()), ("places", pa.binary()), ("n_bytes", pa.int32()), ("words", pa.binary())]
)
_ENCODED = pa.schema(
    [("block", pa.binary()), ("n", pa.int32()), ("places", pa.binary()), ("sizes", pa.binary()), ("n_ids", pa.int32()), ("ids", pa.binary())]
)


def _encode_words(definition: str):
    """Encode one part of the table of distinct words, and give each list the ids of its words."""

    def run(lists: pa.Table) -> pa.Table:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        read = lambda r: pa.decompress(r["words"], r["n_bytes"], "zstd", asbytes=True).decode().split("\n")
        rows = lists.to_pylist()
        distinct = list({w for r in rows for w in read(r)})
        ids: dict[str, list[int]] = {}
        for i in range(0, len(distinct), 10_000):
            some = distinct[i : i + 10_000]
            ids.update((w, e.ids) for w, e in zip(some, tokenizer.encode_batch(some, add_special_tokens=False)))
        out = []
        for r in rows:
            found = [ids[w] for w in read(r)]
            flat = np.array([i for x in found for i in x], np.int32)
            sizes = _pack(np.array([len(x) for x in found], np.int32))
            out.append({"block": r["block"], "n": r["n"], "places": r["places"], "sizes": sizes, "n_ids": len(flat), "ids": _pack(flat)})
        return pa.Table.from_pylist(out, _ENCODED)

    return run


def _assemble(documents: pa.Table, lists: pa.Table) -> pa.Table:
    """Replace positions in a block's word list by the ids of the words."""
    places, sizes, ids = [np.empty(0, np.int32)], [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    for r in lists.to_pylist():
        places.append(np.cumsum(_unpack(r["places"], r["n"]), dtype=np.int32))
        sizes.append(_unpack(r["sizes"], r["n"]))
        ids.append(_unpack(r["ids"], r["n_ids"]))
    places, sizes, ids = map(np.concatenate, (places, sizes, ids))
    length = np.zeros(int(places.max(initial=-1)) + 1, np.int64)
    first = np.zeros_like(length)
    length[places], first[places] = sizes, np.cumsum(sizes) - sizes
    found = [np.empty(0, np.int32)]
    for n, packed in zip(documents["_size"].to_pylist(), documents["_words"]):
        at = _unpack(packed.as_py(), n)
        taken = length[at]
        begin = np.cumsum(taken) - taken
        found.append(ids[np.repeat(first[at] - begin, taken) + np.arange(taken.sum())])
    digests = pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in found[1:]], pa.string())
    offsets = np.cumsum([len(x) for x in found], dtype=np.int64)
    column = pa.LargeListArray.from_arrays(offsets, pa.array(np.concatenate(found), pa.int32()))
    out = documents.drop_columns(["_block", "_size", "_words"])
    return out.append_column("ids", column.cast(pa.list_(pa.int32()))).append_column("ids_sha256", digests)


def encode(
    docs: DataFrame, tokenizer: str | None = None, keep: tuple[str, ...] = ("doc_id",), parts: int | None = None
) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, ``ids`` (array<int>) and ``ids_sha256``.

    No special tokens are added.  The digest is that of the ids as little-endian
    32-bit integers, in lowercase hex.

    The ids equal those of the tokenizers library on the whole text.
    ``tokenizer`` is the path of a tokenizer file whose merges stay within words.
    A NULL text counts as empty and has no ids.  Rows need no unique id.
    ``docs`` is read twice and must give the same rows both times, as a table does.
    ``parts`` is the number of tasks that share the table of distinct words.
    """
    definition = read_tokenizer(tokenizer)
    texts = docs.select(F.col("text").alias("_text"), *keep)
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    documents = texts.mapInArrow(_blocks(definition, "documents"), f"_block binary, _size int, _words binary, {kept}")
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = texts.mapInArrow(
        _blocks(definition, "words", parts), "part int, block binary, n int, places binary, n_bytes int, words binary"
    )
    encoded = lists.groupBy("part").applyInArrow(
        _encode_words(definition), "block binary, n int, places binary, sizes binary, n_ids int, ids binary"
    )
    return (
        documents.groupBy("_block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(_assemble, f"{kept}, ids array<int>, ids_sha256 string")
    )


def _portions(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Rows of a batch, some at a time: all but the last of them hold fewer than ``size`` ids."""
    portion = batch.column("ids").offsets.to_numpy()[:-1] // size
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(start, end - start)


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with ``text``, the decoded ``ids``: their pieces in order, separated by spaces.

    This is what the tokenizers library gives for tokenizers without a decoder,
    special tokens included.  The vocabulary is a table of fixed size, which
    every task joins with its ids.
    """
    spec = json.loads(read_tokenizer(tokenizer))
    if spec.get("decoder"):
        raise ValueError("the tokenizer has a decoder of its own")
    vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        pieces[i] = piece
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.string())
        for b in batches:
            for some in _portions(b, DECODED_IDS):
                ids = some.column("ids")
                first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
                used = pieces.take(ids.values.slice(first, last - first))
                joined = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), used), " ")
                yield some.append_column("text", pc.if_else(ids.is_valid(), joined, None))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, text string")
