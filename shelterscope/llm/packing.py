"""Packing of documents into training sequences of a fixed number of tokens.

How documents share sequences depends on their lengths alone, so it is decided
on the histogram of lengths, whose size is bounded by the capacity:

1. every pattern of up to three lengths that fills a sequence exactly is
   enumerated, and non-negative least squares fits how often each is repeated
   so that together they use up the histogram;
2. the repeats are rounded, and what they leave over, short pieces above all,
   is packed by best fit, longest first, many equal sequences at a time.

Spark then numbers the pieces of each length, and each number has its place in
the repeats of a pattern.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .byte_level import Vocabulary, read_vocabulary
from .common import fresh

CAPACITY = 2048
# Pieces below this part of the capacity stay out of the patterns: they fill the gaps that rounding leaves.
_FILLER = 8
_FIT_STEPS = 200

# Lengths of the pieces in a sequence, and how many sequences look like this.
Plan = list[tuple[tuple[int, ...], int]]


def full_patterns(counts: np.ndarray) -> np.ndarray:
    """All (a, b, c) with a >= b >= c that add up to the capacity; ``counts`` says which lengths exist, c may be 0."""
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    a, b = (x.ravel() for x in np.meshgrid(lengths, lengths, indexing="ij"))
    c = capacity - a - b
    kept = (a >= b) & (c >= 0) & (c <= b)
    a, b, c = a[kept], b[kept], c[kept]
    kept = (c == 0) | (counts[c] > 0)
    return np.stack([a[kept], b[kept], c[kept]], axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 of the patterns that minimise the squared difference between their lengths and ``counts``.

    Accelerated projected gradient; each pattern has a step of its own, small
    enough for all patterns that share its lengths.
    """
    target = counts.astype(float)
    uses = np.bincount(patterns.ravel(), minlength=len(counts)).astype(float)
    target[0] = uses[0] = 0
    step = 1 / uses[patterns].sum(axis=1)
    x = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(_FIT_STEPS):
        surplus = np.bincount(patterns.ravel(), np.repeat(ahead, 3), len(counts)) - target
        surplus[0] = 0
        new = np.maximum(ahead - step * surplus[patterns].sum(axis=1), 0)
        if (ahead - new) @ (new - x) > 0:  # overshot: start gaining speed again
            speed, ahead = 1.0, new
        else:
            faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
            ahead = new + (speed - 1) / faster * (new - x)
            speed = faster
        x = new
    return x


def _best_fit(counts: np.ndarray) -> Plan:
    """Longest pieces first, each into the sequence with the least room that takes it; equal sequences move together."""
    capacity = len(counts) - 1
    open_: list[Plan] = [[] for _ in range(capacity + 1)]
    filled = np.zeros(capacity + 1, bool)

    def put(room: int, lengths: tuple[int, ...], n: int) -> None:
        open_[room].append((lengths, n))
        filled[room] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(filled[length:].argmax())
            if filled[room]:
                lengths, n = open_[room].pop()
                filled[room] = bool(open_[room])
            else:
                room, lengths, n = capacity, (), max(left // (capacity // length), 1)
            each = min(room // length, left)
            taking = min(n, left // each)
            put(room - each * length, lengths + (length,) * each, taking)
            if n > taking:
                put(room, lengths, n - taking)
            left -= each * taking
    return [group for groups in open_ for group in groups]


def plan_sequences(counts: np.ndarray) -> Plan:
    """Sequences for ``counts[n]`` pieces of every length n up to the capacity, ``len(counts) - 1``."""
    left = counts.astype(np.int64)
    left[0] = 0
    plan: Plan = [((len(left) - 1,), int(left[-1]))] if left[-1] else []
    left[-1] = 0
    fitted = left.copy()
    fitted[: len(left) // _FILLER] = 0
    patterns = full_patterns(fitted)
    if len(patterns):
        # Neighbouring patterns differ by a token or two; rounding their running sum keeps small fractions.
        order = np.lexsort((patterns[:, 1], patterns[:, 0]))[::-1]
        repeats = np.diff(np.floor(np.cumsum(fit_repeats(patterns, fitted)[order]) + 0.5).astype(np.int64), prepend=0)
        for at in np.flatnonzero(repeats):
            lengths = tuple(n for n in patterns[order[at]].tolist() if n)
            times = min(int(repeats[at]), *(int(left[n]) // k for n, k in Counter(lengths).items()))
            if times > 0:
                plan.append((lengths, times))
                for n in lengths:
                    left[n] -= times
    return plan + _best_fit(left)


def _slots(plan: Plan, capacity: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: from ``first`` on, ``each`` to a sequence, beginning at ``sequence``."""
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length, each in Counter(lengths).items():
            rows.append((length, each * times, each, sequence, offset))
            offset += each * length
        sequence += times
    length, n, each, begin, offset = np.array(rows, np.int64).reshape(-1, 5).T
    order = np.argsort(length, kind="stable")
    length, n = length[order], n[order]
    total = np.cumsum(n) - n
    first = total - total[np.searchsorted(length, length)]
    return {"length": length, "first": first, "each": each[order], "sequence": begin[order], "offset": offset[order]}


def _schema(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def cut_pieces(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer: str | None = None,
    end: int = 0,
    keep: tuple[str, ...] = ("doc_id",),
    with_ids: bool = True,
) -> DataFrame:
    """Token ids of every text, cut into pieces that fit a sequence.

    A document is its text's ids, with special tokens written out in the text
    taken as such, and the id ``end``.  Longer ones than ``capacity`` are cut so
    that all pieces but the first are full.  Gives the columns ``keep``, and
    ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit integers) and, if asked for, ``ids``.

    A NULL or empty text is a document of the id ``end`` alone.  Repeated rows
    are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer).tables())
    texts = docs.select(F.col("text").alias(fresh(docs, "_text")), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Vocabulary(*shared.value).encoder().encode_to_numpy
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                b = whole.slice(at, 1000)
                rows, piece, start, length, digest, ids = [], [], [], [], [], []
                for row, text in enumerate(b.column(0)):
                    found = np.append(encode(text.as_py() or "", allowed_special="all"), end).astype("<u4")
                    first = (len(found) - 1) % capacity + 1
                    cuts = [0, *range(first, len(found) + 1, capacity)]
                    for i, (a, z) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        piece.append(i)
                        start.append(a)
                        length.append(z - a)
                        digest.append(zlib.crc32(found[a:z].tobytes()))
                        if with_ids:
                            ids.append(found[a:z])
                kept = b.take(pa.array(rows, pa.int32())).select(b.schema.names[1:])
                new = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, digest))]
                if with_ids:
                    new.append(pa.array(ids, pa.list_(pa.int32())))
                names = ["piece", "start", "length", "ids_crc32", "ids"][: len(new)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *new], [*kept.schema.names, *names])

    columns = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return texts.mapInArrow(run, _schema(docs.select(*keep)) + columns)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` in it that each one gets, by its ``length``.

    Pieces follow each other without gaps, and no sequence holds more than
    ``capacity``.  Which of several equally long pieces gets which place is left
    to the order they are read in.  A length that is NULL or 0 takes no place:
    both columns are NULL.  A length above ``capacity`` or below 0 is an error.
    Columns of ``pieces`` named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    task, nth, before = (fresh(pieces, c) for c in ("_task", "_nth", "_before"))
    at = pieces.columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for b in batches:
            lengths = b.column(at).fill_null(0).to_numpy(zero_copy_only=False)
            if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
                raise ValueError(f"pieces must have lengths from 0 to {capacity}")
            order = np.argsort(lengths, kind="stable")
            ranked = lengths[order]
            place = np.empty(len(lengths), np.int64)
            place[order] = np.arange(len(lengths)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(lengths, minlength=capacity + 1)
            where = pa.array(np.full(len(lengths), TaskContext.get().partitionId(), np.int32))
            yield pa.RecordBatch.from_arrays([*b.columns, where, pa.array(place)], [*b.schema.names, task, nth])

    numbered = stored(pieces.mapInArrow(number, f"{_schema(pieces)}`{task}` int, `{nth}` long"))
    by_task = numbered.where("length > 0").groupBy("length", task).count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count")).collect():  # at most a row for each length
        counts[row[0]] = row[1]
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(counts), capacity))

    earlier = Window.partitionBy("length").orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    begins = by_task.select("length", task, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    ranked = numbered.join(begins, ["length", task], "left").select(
        *(f"`{c}`" for c in pieces.columns), (F.col(nth) + F.col(before)).alias(nth)
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = slots.value
        keys = s["length"] << 48 | s["first"]
        for b in batches:
            rank = b.column(b.num_columns - 1)
            none = rank.is_null().to_numpy(zero_copy_only=False)
            rank = rank.fill_null(0).to_numpy(zero_copy_only=False)
            lengths = b.column(at).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            slot = np.searchsorted(keys, lengths << 48 | rank, "right") - 1
            if len(keys) == 0:
                sequence = offset = np.zeros(len(rank), np.int64)
            else:
                nth_there = rank - s["first"][slot]
                sequence = s["sequence"][slot] + nth_there // s["each"][slot]
                offset = s["offset"][slot] + nth_there % s["each"][slot] * lengths
            new = [pa.array(sequence, mask=none), pa.array(offset, mask=none)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], *new], [*b.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(place, _schema(pieces) + "sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces' ``ids`` as one array for each ``sequence_id``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(
        F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids")
    )
