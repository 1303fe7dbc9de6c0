"""Passages that several documents share, by a sparse suffix array over words.

Every window of ``LENGTH`` words has a minimiser, its smallest run of eight
words, chosen by content alone.  Only the suffixes that start at a minimiser are
kept: equal windows have equal minimisers at the same place, so every repeated
window is found from the suffix inside it.

1. A suffix whose run stands nowhere else is dropped.  Of suffixes whose
   surroundings (the windows they stand for) are all equal, only the first goes on.
2. Spark sorts the others by the words that follow.  Suffixes that share a
   beginning lie together; within such an interval the words before are sorted and
   compared in the same way.  So matches are extended to both sides, and nothing
   that sorts in between hides one.
3. The first of equal windows stays, the others are later occurrences, and the
   windows of a document merge into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .common import Scratch
from .words import WORD, WordCodes, mix, shingles

LENGTH = 50
RUN = 8
WINDOW = LENGTH - RUN + 1  # runs per window: every LENGTH words hold one whole window
# Different surroundings of one run that a task compares at once; beyond, windows meet one by one.
CROWDED = 20_000
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_INVERSES = tuple(pow(base, -1, 2**64) for base in _BASES)


def minimisers(runs: np.ndarray) -> np.ndarray:
    """Place of the smallest run of every window, the first of equals."""
    if len(runs) < WINDOW:
        return np.empty(0, np.int64)
    # A run's place stands in its low bits, so that the minimum tells where it is.
    low = np.uint64(2 ** len(runs).bit_length() - 1)
    least = (runs & ~low) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width < WINDOW:  # windows of twice the width, until WINDOW is reached
        step = min(width, WINDOW - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & low).astype(np.int64)


def span_codes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Two codes for the words of each span; together they tell any two spans apart."""
    out = []
    for base, inverse in zip(_BASES, _INVERSES):
        # Sums of words times powers; the power of a span's start is taken out again.
        power = np.full(len(codes) + 1, base, np.uint64)
        power[0] = 1
        back = np.full(len(codes) + 1, inverse, np.uint64)
        back[0] = 1
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * np.multiply.accumulate(power)[:-1], out=total[1:])
        out.append(mix((total[end] - total[start]) * np.multiply.accumulate(back)[start] + (end - start).astype(np.uint64)))
    return out


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The suffixes at minimisers.

    The windows of a suffix start ``low`` to ``high`` words before it; ``a`` and
    ``b`` are codes of all their words.
    """
    words = WordCodes()
    for b in batches:
        sizes, found = [], []
        for text in b["text"]:
            codes = words.codes(text)
            runs = shingles(codes, RUN)
            at, first, n = np.unique(minimisers(runs), return_index=True, return_counts=True)
            last = first + n - 1
            codes &= np.uint64(2**32 - 1)  # as the words are compared later
            high, low = at - first, at - last
            one, two = span_codes(codes, first, last + LENGTH)
            sizes.append(len(at))
            found.append((at, runs[at].view(np.int64), low, high, mix(one + high.astype(np.uint64)).view(np.int64), two.view(np.int64)))
        out = b[["doc_id", "text_key"]].iloc[np.repeat(np.arange(len(b)), sizes)]
        if len(out):
            yield out.assign(**dict(zip(["at", "run", "low", "high", "a", "b"], map(np.concatenate, zip(*found)))))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words after and before each wanted suffix, those before it in reverse."""
    words = WordCodes()
    for b in batches:
        out, kind = [], b["doc_id"].dtype
        for doc_id, key, text, wanted in b.itertuples(index=False):
            codes = words.codes(text).astype(np.uint32)
            for s in wanted:
                at, start = s["at"], s["at"] - s["high"]
                after, before = codes[at : at - s["low"] + LENGTH], codes[start:at][::-1]
                out.append((doc_id, key, *s.values(), after.tobytes(), before.tobytes()))
        names = ["doc_id", "text_key", "at", "run", "low", "high", "a", "b", "again", "crowded", "after", "before"]
        yield pd.DataFrame(out, columns=names).astype({"doc_id": kind})


def _shared(rows: pd.Series, run: np.ndarray, size: int) -> np.ndarray:
    """How many words each row shares with the row before it; -1 where another run begins."""
    table = np.frombuffer(b"".join(x.ljust(4 * size, b"\0") for x in rows), np.uint32).reshape(-1, size)
    out = np.full(len(table), -1)
    same = np.ones((len(table) - 1, size + 1), bool)
    same[:, :size] = table[1:] == table[:-1]
    same[:, size] = False
    out[1:] = np.where(run[1:] == run[:-1], same.argmin(axis=1), -1)
    return out


def compare(suffixes: pd.DataFrame) -> pd.DataFrame:
    """The repeated windows of sorted suffixes: for each suffix, ranges of windows with their first occurrence.

    ``suffixes`` are ordered by run and the words after, and hold every suffix of their runs.
    """
    f = suffixes.drop_duplicates(["a", "b"]).reset_index(drop=True)
    n, run, low, high, again = len(f), *(f[c].to_numpy() for c in ("run", "low", "high", "again"))
    after = _shared(f["after"], run, LENGTH)
    order = f.sort_values(["run", "before"]).index.to_numpy()
    before = _shared(f["before"].iloc[order], run[order], WINDOW - 1)
    rank = np.empty(n, np.int64)
    rank[f.assign(last=f["doc_id"].isna()).sort_values(["last", "doc_id", "text_key", "at"]).index] = np.arange(n)

    first = np.full((n, WINDOW + 2), -1)  # the columns at both ends stay empty
    left = np.empty(n, np.int64)
    for back in range(WINDOW):
        # Equal windows share the words after and the words before: one interval in both orders.
        right = np.cumsum(after < LENGTH - back)
        left[order] = np.cumsum(before < back)
        some = np.flatnonzero((low <= back) & (back <= high))
        if len(some):
            window = right[some] * (n + 1) + left[some]
            by = np.lexsort((rank[some], window))
            some, window = some[by], window[by]
            new = np.append(True, window[1:] != window[:-1])
            size = np.diff(np.append(np.flatnonzero(new), len(some)))
            lead = np.repeat(some[new], size)
            first[some, back + 1] = np.where((np.repeat(size, size) > 1) | again[some], lead, -1)
    i, begin = np.nonzero((first[:, 1:] != first[:, :-1]) & (first[:, 1:] >= 0))
    _, end = np.nonzero((first[:, 1:] != first[:, :-1]) & (first[:, :-1] >= 0))
    lead = f.iloc[first[i, begin + 1]]
    return pd.DataFrame(
        {
            "a": f["a"].to_numpy()[i],
            "b": f["b"].to_numpy()[i],
            "low": begin,
            "high": end - 1,
            "first_id": lead["doc_id"].array,
            "first_key": lead["text_key"].to_numpy(),
            "first_at": lead["at"].to_numpy(),
        }
    )


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rest = None
    for b in batches:
        b = b if rest is None else pd.concat([rest, b], ignore_index=True)
        whole = (b["run"] != b["run"].iloc[-1]).to_numpy()  # the last run may go on in the next batch
        if whole.any():
            yield compare(b[whole])
        rest = b[~whole]
    if rest is not None:
        yield compare(rest)


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of the suffixes by itself, named by codes of its words."""
    for b in batches:
        words = [np.append(np.frombuffer(y, np.uint32)[::-1], np.frombuffer(x, np.uint32)) for x, y in zip(b["after"], b["before"])]
        n = (b["high"] - b["low"] + 1).to_numpy()
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begin = np.cumsum([0, *map(len, words)])[:-1]
        start = np.repeat(begin, n) + step
        one, two = span_codes(np.concatenate(words).astype(np.uint64), start, start + LENGTH)
        out = b[["doc_id", "text_key", "at", "a", "b", "again"]].iloc[np.repeat(np.arange(len(b)), n)]
        yield out.assign(back=np.repeat(b["high"].to_numpy(), n) - step, one=one.view(np.int64), two=two.view(np.int64))


def _merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join overlapping stretches of a document, first and later occurrences apart."""
    for b in batches:
        out = []
        for doc_id, key, found in b.itertuples(index=False):
            merged: list[list] = []
            for later, start, end in sorted((s["later"], s["start"], s["end"]) for s in found):
                if merged and merged[-1][0] == later and start <= merged[-1][2]:
                    merged[-1][2] = max(end, merged[-1][2])
                else:
                    merged.append([later, start, end])
            out += [(doc_id, key, start, end, later) for later, start, end in merged]
        yield pd.DataFrame(out, columns=["doc_id", "text_key", "start_word", "end_word", "later"])


def repeated_passages(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """One row per repeated passage and document: doc_id, text_key, start_word, end_word, later.

    A passage is at least LENGTH words (lowercase, without punctuation) that
    also stand elsewhere in the corpus; words count from 0, ``end_word`` is
    exclusive.  ``later`` is false for the first occurrence, by document id and
    place; a document can hold both kinds, which may overlap, and every word of
    a later one also stands further ahead in the corpus.  ``text_key`` is a
    hash of the text.  Rows that repeat id and text are one document; documents
    with a NULL id count as the last.  Shorter and NULL texts have no passages.

    Runs with more than ``crowded`` different surroundings are shared out by
    single windows, which gives the same result.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {kind}, text_key long"
    with Scratch(docs.sparkSession) as keep:
        suffixes = keep(texts.mapInPandas(_suffixes, f"{key}, at int, run long, low int, high int, a long, b long"))
        # Tables are stored before they are joined, so that Spark can split a frequent key.
        repeated = keep(suffixes.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run"))
        suffixes = keep(suffixes.join(repeated, "run"))

        place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key", "at")
        equal = suffixes.groupBy("run", "low", "high", "a", "b").agg(F.min(place).alias("first"), F.max(place).alias("final"))
        # Rows that repeat id and text have equal places, so they alone make no passage.
        equal = keep(equal.select("run", "low", "high", "a", "b", "first", (F.col("first") < F.col("final")).alias("again")))
        several = keep(equal.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        first = [F.col(f"first.{c}").alias(f"first_{n}") for c, n in (("doc_id", "id"), ("text_key", "key"), ("at", "at"))]
        alone = equal.where("again").join(several, "run", "left_anti").select("a", "b", "low", "high", *first)

        suffix = F.struct("first.at", "run", "low", "high", "a", "b", "again", (F.col("n") > crowded).alias("crowded"))
        wanted = equal.join(several, "run").groupBy(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"))
        wanted = wanted.agg(F.collect_list(suffix).alias("wanted"))
        around = texts.join(wanted, texts["doc_id"].eqNullSafe(F.col("_id")) & (texts["text_key"] == F.col("_key")))
        around = keep(
            around.select("doc_id", "text_key", "text", "wanted").mapInPandas(
                _surroundings,
                f"{key}, at int, run long, low int, high int, a long, b long, again boolean, crowded boolean, after binary, before binary",
            )
        )
        ranges = f"a long, b long, low int, high int, first_id {kind}, first_key long, first_at int"
        compared = around.where("NOT crowded").repartition("run").sortWithinPartitions("run", "after").mapInPandas(_compare, ranges)

        windows = around.where("crowded").mapInPandas(_windows, f"{key}, at int, a long, b long, again boolean, back int, one long, two long")
        windows = keep(windows)
        meet = windows.groupBy("one", "two").agg(F.min(place).alias("first"), F.max(place).alias("final"), F.max("again").alias("any"))
        meet = keep(meet.where("any OR first < final").select("one", "two", "first"))
        single = windows.join(meet, ["one", "two"]).select("a", "b", F.col("back").alias("low"), F.col("back").alias("high"), *first)

        found = keep(alone.union(compared).union(single))
        same_text = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
        stretch = F.struct(
            (~(same_text & (F.col("at") < F.col("first_at") + LENGTH))).alias("later"),
            (F.col("at") - found["high"]).alias("start"),
            (F.col("at") - found["low"] + LENGTH).alias("end"),
        )
        passages = (
            suffixes.drop("low", "high")
            .join(found, ["a", "b"])
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set(stretch).alias("found"))
            .mapInPandas(_merge, f"{key}, start_word int, end_word int, later boolean")
        )
        return stored(passages)


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        out = []
        for text, spans in zip(b["text"], b["spans"]):
            if spans is not None:
                at = [m.span() for m in WORD.finditer(text)]
                for s in sorted(spans, key=lambda s: -s["start_word"]):
                    text = text[: at[s["start_word"]][0]] + text[at[s["end_word"] - 1][1] :]
            out.append(text)
        yield pd.DataFrame({"doc_id": b["doc_id"], "text": out})


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its text without the later occurrences of repeated passages."""
    spans = (
        repeated_passages(docs)
        .where("later")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
        .toDF("_id", "_key", "spans")
    )
    texts = docs.select("doc_id", "text")
    match = texts["doc_id"].eqNullSafe(spans["_id"]) & (F.xxhash64(texts["text"]) == spans["_key"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, match, "left").select("doc_id", "text", "spans").mapInPandas(
        _cut_out, f"doc_id {kind}, text string"
    )
