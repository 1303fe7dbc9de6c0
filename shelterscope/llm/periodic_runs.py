"""Runs of words that repeat with a period, in every text.

A run is a stretch of words that equal the word one period before them, over
two periods at least, and that no neighbouring word continues.  Every run holds
a Lyndon word of its period's length that is the longest one to start at its
place, under the alphabet's order or under the reverse.  So the search

1. finds the longest Lyndon word at every place, in both orders, by the grouping
   phase of Baier's suffix sorter, which needs no suffix array;
2. extends each of them, as long as the words one period apart stay equal.

Only stretches of text whose words recur in the same text are searched; a run
lies within one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import shingles

# Shortest run that counts, in words.
MIN_WORDS = 12
# Different words that a task remembers.
_MEMORY = 1_000_000
_ROWS = 500


class _Numbers(dict):
    """A number for every word, given in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def lyndon_lengths(word: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place of ``word``.

    Places are grouped by the beginning of their Lyndon word that is known so
    far, at first its first letter, and groups are ordered like these words.
    From the greatest group down, every place of a group is final.  The nearest
    place before it that isn't final goes on with the group's word, once for
    each place of the group that it is nearest to, and so moves up to a new
    group right above its own.
    """
    n = len(word)
    length = [1] * n
    letters = {c: g for g, c in enumerate(sorted(set(word)))}
    group = [letters[c] for c in word]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(letters) - 1))
    above = list(range(1, len(letters) + 1))
    before = list(range(-1, n - 1))  # a place before each one, with final places only in between
    final = [False] * n
    top = len(letters) - 1
    while top >= 0:
        places = [i for i in members[top] if group[i] == top]
        for i in places:
            final[i] = True
        pointed: dict[int, int] = {}
        for i in places:
            j = before[i]
            while j >= 0 and final[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if pointed:
            size = length[places[0]]
            moves: dict[tuple[int, int], list[int]] = {}
            for j, times in pointed.items():
                moves.setdefault((times, group[j]), []).append(j)
            for times, old in sorted(moves, reverse=True):
                new = len(members)
                moved = moves[times, old]
                members.append(moved)
                for j in moved:
                    group[j] = new
                    length[j] += times * size
                up = above[old]
                below.append(old)
                above.append(up)
                above[old] = new
                if up < len(below) - 1:
                    below[up] = new
        top = below[top]
    return length


class _Extensions:
    """How far two places of a text agree, read off numbers for its blocks of 1, 2, 4 ... words."""

    def __init__(self, word: np.ndarray):
        self.n = len(word)
        self.blocks = [word.astype(np.int64)]
        size = 1
        while 2 * size <= self.n:
            last = self.blocks[-1]
            pairs = last[: len(last) - size] * (self.n + 1) + last[size:]
            distinct, names = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                break  # no longer block recurs
            self.blocks.append(names)
            size *= 2

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and from ``j`` > ``i`` on."""
        return self._extend(i, j, 1)

    def backward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words before ``i`` and before ``j`` > ``i``."""
        return self._extend(i, j, -1)

    def _extend(self, i: np.ndarray, j: np.ndarray, way: int) -> np.ndarray:
        done = np.zeros(len(i), np.int64)
        for k in reversed(range(len(self.blocks))):
            names, size = self.blocks[k], 1 << k
            while True:
                a, b = (x + way * done - (size if way < 0 else 0) for x in (i, j))
                inside = (a >= 0) & (b < len(names))
                same = inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)])
                if not same.any():
                    break
                done[same] += size
                if k < len(self.blocks) - 1:
                    break  # twice this size was tried before
        return done


def _runs_within(word: np.ndarray, min_words: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of a stretch."""
    n = len(word)
    letters, word = np.unique(word, return_inverse=True)
    extend = _Extensions(word)
    found = []
    for order in (word, len(letters) - 1 - word):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        start = np.arange(n)
        end = start + period
        # A root that is repeated at all is continued on one side.
        inner = np.minimum(end, n - 1)
        kept = ((end < n) & (word == word[inner])) | ((start > 0) & (word[start - 1] == word[end - 1]))
        start, end, period = start[kept], end[kept], period[kept]
        left, right = extend.backward(start, end), extend.forward(start, end)
        length = left + period + right
        kept = length >= np.maximum(min_words, 2 * period)
        found.append(np.stack([start - left, length, period], axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``min_words`` or more, by start and period; words are numbers."""
    none = np.empty((0, 3), np.int64)
    if len(words) < max(min_words, 2):
        return none
    # All words of a run lie in passages of this size that stand twice in the text.
    size = max(min_words // 2, 1)
    codes = shingles(words.astype(np.uint64), size)
    order = np.argsort(codes)
    twice = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
    if not len(twice):
        return none
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[twice], order[twice + 1]]))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False, append=False))
    found = [none]
    for a, z in zip(edges[::2], edges[1::2]):
        if z - a >= min_words:
            found.append(_runs_within(words[a:z], min_words) + [a, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_words: int = MIN_WORDS) -> DataFrame:
    """The runs of every text, and the text with one period left of each.

    Words are separated by ASCII white space.  Gives the columns ``keep``;
    ``runs``, an array of (start, length, period) in words, ordered by start and
    period, where period is the smallest one; and ``collapsed``, the words that
    don't lie in any run behind its first period, joined by single spaces.

    A NULL or empty text has no runs and an empty ``collapsed``.  Repeated rows
    stay, and rows need no unique id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers()
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                b = whole.slice(at, _ROWS)
                runs, collapsed = [], []
                for text in b.column(0):
                    words = (text.as_py() or b"").split()  # bytes split at ASCII white space only
                    if len(numbers) > _MEMORY:
                        numbers.clear()
                    found = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_words)
                    if len(found):
                        repeats = np.zeros(len(words) + 1, np.int64)
                        np.add.at(repeats, found[:, 0] + found[:, 2], 1)
                        np.add.at(repeats, found[:, 0] + found[:, 1], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
                    runs.append(found)
                    collapsed.append(b" ".join(words))
                columns = np.concatenate(runs).T
                flat = pa.StructArray.from_arrays(list(map(pa.array, columns)), ["start", "length", "period"])
                offsets = pa.array(np.cumsum([0, *map(len, runs)], dtype=np.int32))
                new = [pa.ListArray.from_arrays(offsets, flat), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*b.columns[1:], *new], [*b.schema.names[1:], "runs", "collapsed"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(F.col("text").cast("binary").alias("_text"), *keep).mapInArrow(
        run, kept + "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_report(found: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per text, the number of its runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    Without a run its columns are NULL.  ``exponent_milli`` is how often the
    period fits into the run, in thousandths.  ``runs_sha256`` digests a line
    ``start,length,period`` for each run.
    """
    best = F.expr("array_max(transform(runs, r -> struct(r.length AS n, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select(*keep, "runs", "collapsed", best.alias("_best")).select(
        *keep,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_best.start")).alias("start"),
        F.col("_best.n").alias("length"),
        (-F.col("_best.period")).alias("period"),
        F.expr("_best.n * 1000 div -_best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
