"""Alignment of two tokenizers on the same texts.

Both cut a text's bytes into tokens.  Where a token of each ends at the same
byte, the texts read so far agree, so these places cut the tokens into the
smallest groups that cover the same bytes.  They are found by galloping: the
shorter list of ends is looked up in the longer one, each search starting where
the last one ended and doubling its reach before it bisects.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_level import Vocabulary, read_vocabulary

# Ends that are looked up together; a search then costs two steps in NumPy, not in Python.
_BLOCK = 1024
# Rows that are handled at a time, which bounds memory.
_ROWS = 1000


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices in ``a`` and in ``b`` of the values that both hold; both must rise strictly."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found = np.zeros(len(a), np.int64)
    low = 0
    for start in range(0, len(a), _BLOCK):
        block = a[start : start + _BLOCK]
        high, reach = low, len(block)
        while high < len(b) and b[high] < block[-1]:
            high, reach = high + reach, 2 * reach
        found[start : start + _BLOCK] = low + np.searchsorted(b[low : high + 1], block)
        low = int(found[start + len(block) - 1])
    hit = np.flatnonzero(b[np.minimum(found, len(b) - 1)] == a) if len(a) else found
    return hit, found[hit]


def piece_bytes(model) -> list[bytes]:
    """Bytes of every piece of a sentencepiece model, its space sign read as a space."""
    return [
        bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


_ALIGNED = "n_a long, n_b long, n_groups long, tokens binary"


def _unpack(row: tuple[int, int, int, bytes]) -> list[np.ndarray]:
    """Ids and group sizes of a text's tokens, as ``align`` packs them."""
    n_a, n_b, n_groups, packed = row
    size = 4 * (n_a + n_b + 2 * n_groups)
    values = np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True) if size else b"", "<i4")
    return np.split(values, np.cumsum([n_a, n_b, n_groups]))


def align(
    docs: DataFrame, bytes_file: str | None = None, pieces_file: str | None = None, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Tokens of every text by a byte-level tokenizer (``a``) and a sentencepiece model (``b``), in common groups.

    Both read the text behind a space, which the second adds by itself; special
    tokens written out in a text are plain text.  Gives the columns ``keep``, the
    numbers of tokens and groups, and the tokens themselves in packed form, which
    ``groups`` and ``score_links`` read.  There are no tokens for a text that is
    NULL or empty, or that one of the tokenizers doesn't give back byte for byte.
    Rows need no unique id; repeated rows stay.

    The files default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(bytes_file).tables()
    with open(pieces_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, f.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        tables, model = shared.value
        vocabulary = Vocabulary(*tables)
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        encode = vocabulary.encoder().encode_to_numpy
        a_bytes = [b""] * (max(vocabulary.ids.values()) + 1)
        for token, i in vocabulary.ids.items():
            a_bytes[i] = token
        b_bytes = piece_bytes(pieces)
        a_length, b_length = (np.array([len(t) for t in x], np.int64) for x in (a_bytes, b_bytes))

        def grouped(text: str | None) -> tuple[int, int, int, bytes]:
            if not text:
                return 0, 0, 0, b""
            a = encode(" " + text, disallowed_special=())
            b = pieces.encode(text, num_threads=1)
            whole = (" " + text).encode()
            if b"".join(map(a_bytes.__getitem__, a.tolist())) != whole or b"".join(map(b_bytes.__getitem__, b)) != whole:
                return 0, 0, 0, b""
            a_ends, b_ends = common_ends(np.cumsum(a_length[a]), np.cumsum(b_length[b]))
            values = np.concatenate([a, b, np.diff(a_ends, prepend=-1), np.diff(b_ends, prepend=-1)]).astype("<i4")
            return len(a), len(b), len(a_ends), pa.compress(values.tobytes(), "zstd", asbytes=True)

        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                rows = whole.slice(at, _ROWS)
                *numbers, packed = zip(*(grouped(t.as_py()) for t in rows.column(0)))
                new = [*(pa.array(x, pa.int64()) for x in numbers), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], *new], [*rows.schema.names[1:], "n_a", "n_b", "n_groups", "tokens"]
                )

    return docs.select(F.col("text").alias("_text"), *keep).mapInArrow(run, _columns(docs, keep) + _ALIGNED)


def _columns(df: DataFrame, names: tuple[str, ...]) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.select(*names).schema)


class _Rows:
    """The groups of several texts, laid end to end."""

    def __init__(self, batch: pa.RecordBatch):
        columns = [batch.column(c) for c in ("n_a", "n_b", "n_groups", "tokens")]
        self.n_a, self.n_b, self.n_groups = (c.to_numpy() for c in columns[:3])
        texts = map(_unpack, zip(*(c.to_pylist() for c in columns)))
        self.a, self.b, self.a_sizes, self.b_sizes = map(np.concatenate, zip(*texts))
        self.a_ends, self.b_ends = (np.cumsum(x, dtype=np.int64) for x in (self.a_sizes, self.b_sizes))
        self.links = self.a[self.a_ends - 1].astype(np.int64) << 32 | self.b[self.b_ends - 1]


def groups(aligned: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``groups``: for each group the ids ``a`` and ``b`` that cover the same bytes.

    A token overlaps only tokens of its own group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                b = whole.slice(at, _ROWS)
                rows = _Rows(b)
                lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)
                sides = [lists(rows.a_ends, pa.array(rows.a)), lists(rows.b_ends, pa.array(rows.b))]
                found = lists(np.cumsum(rows.n_groups), pa.StructArray.from_arrays(sides, ["a", "b"]))
                yield pa.RecordBatch.from_arrays([*b.columns[4:], found], [*b.schema.names[4:], "groups"])

    return aligned.select("n_a", "n_b", "n_groups", "tokens", *keep).mapInArrow(
        run, _columns(aligned, keep) + "groups array<struct<a: array<int>, b: array<int>>>"
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each token ``a`` ends together with each token ``b``: columns ``link`` (a << 32 | b) and ``count``.

    One of two such tokens is the end of the other, so there are never more
    pairs than the two vocabularies have bytes, however large the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in batches:
            for start in range(0, b.num_rows, _ROWS):
                new, n = np.unique(_Rows(b.slice(start, _ROWS)).links, return_counts=True)
                links, at = np.unique(np.concatenate([links, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "count"])

    parts = aligned.select("n_a", "n_b", "n_groups", "tokens").mapInArrow(run, "link long, count long")
    return parts.groupBy("link").agg(F.sum("count").alias("count"))


def _written(size: int) -> pa.Array:
    """The numbers below ``size`` as text, behind each the mark that may follow it."""
    return pa.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], pa.large_string())


def _digests(rows: _Rows, written: pa.Array) -> list[str]:
    """SHA-256 of each row's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    size = len(written) // 3
    out = np.empty(len(rows.a) + len(rows.b), np.int64)
    a, b = rows.a.astype(np.int64), rows.b.astype(np.int64)
    a[rows.a_ends - 1] += size
    b[rows.b_ends - 1] += 2 * size
    out[np.arange(len(a)) + np.repeat(rows.b_ends - rows.b_sizes, rows.a_sizes)] = a
    out[np.arange(len(b)) + np.repeat(rows.a_ends, rows.b_sizes)] = b
    text = written.take(pa.array(out))
    _, offsets, data = text.buffers()
    offsets, data = np.frombuffer(offsets, np.int64), memoryview(data or b"")
    ends = offsets[np.cumsum([0, *(rows.n_a + rows.n_b)])]
    return [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])]


def score_links(aligned: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per aligned text, its tokens, groups and links, and how usual its links are in all texts.

    A link is a pair of tokens that end together.  ``n_best`` counts the links
    whose pair is the most frequent one, ties included, of its ``b``; ``count_sum``
    adds up the frequencies.  ``groups_sha256`` is a digest of the groups, written
    as ``a1,a2|b1;a3|b2,b3``.  A text without tokens has zeros and an empty
    digest.  ``aligned`` is read twice.
    """
    table = link_counts(aligned).toArrow()  # bounded by the vocabularies
    shared = aligned.sparkSession.sparkContext.broadcast([table.column(c).to_numpy() for c in ("link", "count")])
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, count = shared.value
        order = np.argsort(links)
        links, count = links[order], count[order]
        second = links & 0xFFFFFFFF
        most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, second, count)
        best = count == most[second]
        written = _written(0)
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                b = whole.slice(at, _ROWS)
                rows = _Rows(b)
                top = 1 + max(rows.a.max(initial=0), rows.b.max(initial=0))
                if 3 * top > len(written):
                    written = _written(int(top))
                found = np.searchsorted(links, rows.links)
                sums = [np.concatenate([[0], np.cumsum(x[found], dtype=np.int64)]) for x in (best, count)]
                ends = np.cumsum([0, *rows.n_groups])
                totals = [np.diff(x[ends]) for x in sums]
                columns = [rows.n_a, rows.n_b, rows.n_groups, rows.n_groups, *totals]
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[4:], *map(pa.array, columns), pa.array(_digests(rows, written), pa.string())],
                    [*b.schema.names[4:], *names, "groups_sha256"],
                )

    columns = ", ".join(f"{c} long" for c in names)
    return aligned.select("n_a", "n_b", "n_groups", "tokens", *keep).mapInArrow(
        run, f"{_columns(aligned, keep)}{columns}, groups_sha256 string"
    )
