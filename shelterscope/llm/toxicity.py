"""Toxic passages by maximum-scoring segment search.

Training: every term gets the log-odds of occurring in toxic against clean
documents, with a Dirichlet prior.  Terms whose log-odds stand out from chance
form the lexicon; all other words share one slightly negative score, the
log-odds of not being in the lexicon.  Scores that are log-odds have an
extreme-value law with decay 1: in a clean text of n words, a segment scores
above S with probability about 1 - exp(-K * n * exp(-S)); K is measured on the
clean training texts.

Scoring: one linear scan per text finds all maximal segments.  Those too high
to be chance are its toxic passages.  What they score above chance is summed
and turned into a probability by a logistic curve fitted on the training rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import cut_lineage
from .common import training_row
from .words import WordCodes, shingles

# A word stands for itself and for its beginnings, so that inflected forms share evidence.
STEMS = (5, 4)
_WORD = re.compile(r"[^\W\d_]+")
# Words whose score a task remembers.
_MEMORY = 500_000


def terms(word: str) -> list[str]:
    """A word and its stems, longest first; stems end in ``*``."""
    return [word] + [word[:n] + "*" for n in STEMS if len(word) > n]


@dataclass
class ToxicityModel:
    """Lexicon scores, the score of any other word, and the logistic curve from evidence to probability."""

    lexicon: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    intercept: float = -3.0
    slope: float = 0.0
    log_k: float = 0.0
    significance: float = 0.05

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -30, 30)))


class _Scores(dict):
    """Score of each word, worked out when first seen; 0 for words outside the lexicon."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= _MEMORY:
            self.clear()
        self[word] = s = max((self.lexicon.get(t, 0.0) for t in terms(word)), default=0.0)
        return s


def segments(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) in linear time.

    ``hits`` are the positions and positive scores of lexicon words; each word
    between them scores ``other`` (negative).
    """
    # Each entry: first and last word, total score before and up to the end of the segment,
    # and the nearest earlier entry with less before it, where a search can go on.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in hits:
        start, low = at, total + other * (at - last - 1)
        total, last = low + score, at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, at, low, total, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def passages(words: list[str], scores: _Scores, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """Segments unlikely in a clean text of this length, with their score above chance."""
    hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s]
    if not hits:
        return []
    usual = model.log_k + log(len(words))
    least = usual - log(-log(1 - model.significance))
    return [(a, b, s - usual) for a, b, s in segments(hits, model.other) if s > least]


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(b["text"], b["toxic"]):
            # Once per document: a text that repeats a word is no further evidence.
            counts[toxic].update({t for w in set(_WORD.findall(text.lower())) for t in terms(w)})
            counts[toxic][""] += 1  # all documents
        out = [(t, counts[1][t], counts[0][t]) for t in counts[0].keys() | counts[1].keys()]
        yield pd.DataFrame(out, columns=["term", "toxic", "clean"])


@F.pandas_udf(LongType())
def _copy_key(text: pd.Series) -> pd.Series:
    """A code of the three smallest runs of five words, which copies of a text mostly share.

    Texts that only share a notice hardly ever do.
    """
    words = WordCodes()

    def key(t: str) -> int:
        runs = np.unique(shingles(words.codes(t), 5))[:3]
        return int(shingles(runs, 3)[0] >> np.uint64(1)) if len(runs) else 0

    return text.map(key)


def train(
    docs: DataFrame,
    labels: DataFrame,
    usable: Callable[[Column], Column] = training_row,
    max_documents: int = 50_000,
    prior: float = 1.0,
    min_odds: float = 2.5,
    min_z: float = 3.5,
) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents whose id is ``usable``, picked by a hash of their id.

    ``prior`` is the Dirichlet prior's count per term; a term enters the lexicon
    when its log-odds are at least ``min_odds``, and ``min_z`` standard errors.
    Copies of a text, near copies too, count once, or their words would pass
    for evidence.  NULL labels and texts are left out; an id labelled twice is toxic if
    one label says so.  Without both labels the model calls nothing toxic.
    """
    sample = (
        labels.where(F.col("toxic").isNotNull() & usable(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = cut_lineage(
        docs.select("doc_id", "text")
        .where("text IS NOT NULL")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("key", _copy_key("text"))
        .groupBy("key")
        .agg(F.max(F.struct("toxic", "text")).alias("x"))
        .select("x.*")
        .select("text", "toxic")
    )
    counts = cut_lineage(
        texts.mapInPandas(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    totals = counts.where("term = ''").first()
    if not totals or not totals["toxic"] or not totals["clean"]:
        return ToxicityModel()
    n1, n0 = totals["toxic"], totals["clean"]
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (n1 + prior - F.col("toxic"))) - F.log(b / (n0 + prior - F.col("clean")))
    # The sample bounds the lexicon: each of its terms needs several occurrences in toxic texts.
    rows = (
        counts.where("term <> ''")
        .select("term", "toxic", "clean", odds.alias("odds"))
        .where(F.col("odds") > F.greatest(F.lit(min_odds), min_z * F.sqrt(1 / a + 1 / b)))
        .collect()
    )
    model = ToxicityModel({r["term"]: r["odds"] for r in rows})
    # How much rarer words outside the lexicon are in toxic texts, and how often clean texts have one from it.
    passed = texts.mapInPandas(_other_words(model), "toxic int, words long, other long").groupBy("toxic")
    sums = {r["toxic"]: r for r in passed.agg(F.sum("words").alias("n"), F.sum("other").alias("other")).collect()}
    if len(sums) == 2 and sums[0]["n"] and sums[1]["n"]:
        ratio = (sums[1]["other"] + 1) / (sums[1]["n"] + 1) * (sums[0]["n"] + 1) / (sums[0]["other"] + 1)
        model.other = min(-1e-4, log(ratio))
        model.log_k = _fit_chance(texts.where("toxic = 0"), model)

    # Evidence of the training texts in tenths, so that one small table holds them all.
    evidence = score_texts(texts.select(F.monotonically_increasing_id().alias("doc_id"), "text", "toxic"), model, ("toxic",))
    table = evidence.groupBy(F.least(F.round("evidence", 1), F.lit(100.0)).alias("x"), "toxic").count().toPandas()
    model.intercept, model.slope = _logistic(table["x"].to_numpy(float), table["toxic"].to_numpy(float), table["count"].to_numpy(float))
    return model


def _other_words(model: ToxicityModel):
    """Per text, its words and those outside the lexicon."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model.lexicon)
        for b in batches:
            out = []
            for text, toxic in zip(b["text"], b["toxic"]):
                words = _WORD.findall(text.lower())
                out.append((toxic, len(words), sum(not scores[w] for w in words)))
            yield pd.DataFrame(out, columns=["toxic", "words", "other"])

    return run


def _fit_chance(clean: DataFrame, model: ToxicityModel) -> float:
    """Logarithm of K, from the best segment of every clean text.

    The law is laid through the score, less the logarithm of the text's length,
    that only a share ``significance`` of the clean texts exceeds.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model.lexicon)
        for b in batches:
            out = []
            for text in b["text"]:
                words = _WORD.findall(text.lower())
                hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, words)) if s]
                out.append(max((s for *_, s in segments(hits, model.other)), default=0.0) - log(max(len(words), 1)))
            yield pd.DataFrame({"best": out})

    bests = clean.select("text").mapInPandas(run, "best double")
    return bests.agg(F.percentile("best", 1 - model.significance)).first()[0] + log(-log(1 - model.significance))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve by Newton's method, lightly held towards 0."""
    design, w = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ design, -30, 30)))
        gradient = design @ (n * (y - p)) - 0.01 * w
        step = np.linalg.solve((design * (n * p * (1 - p))) @ design.T + 0.01 * np.eye(2), gradient)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(max(w[1], 0.0))


def score_texts(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the columns ``keep``, score, evidence, passages.

    ``passages`` lists start and end (character offsets) and score above chance
    of every toxic passage.  NULL and empty texts have none and get the score of
    a text without evidence.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ToxicityModel(**shared.value)
        scores = _Scores(model.lexicon)
        for b in batches:
            found, evidence = [], []
            for text in b.pop("text"):
                text = text or ""
                spans = passages(_WORD.findall(text.lower()), scores, model)
                evidence.append(sum(s for _, _, s in spans))
                if spans:
                    # Lower case can change the length of a text, so places come from the text itself.
                    at = [m.span() for m in _WORD.finditer(text)]
                    last = len(at) - 1
                    spans = [{"start": at[min(i, last)][0], "end": at[min(j, last)][1], "score": s} for i, j, s in spans] if at else []
                found.append(spans)
            b["score"] = model.probability(np.array(evidence, float))
            b["evidence"], b["passages"] = evidence, found
            yield b

    kept = docs.select("doc_id", *keep, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInPandas(
        run, f"{schema}, score double, evidence double, passages array<struct<start:int,end:int,score:double>>"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, from_score: float) -> DataFrame:
    """``docs`` without the documents that score ``from_score`` or more, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        scores = _Scores(model.lexicon)
        for b in batches:
            words = (_WORD.findall((t.as_py() or "").lower()) for t in b.column(column))
            evidence = [sum(s for _, _, s in passages(w, scores, model)) for w in words]
            yield b.filter(pa.array(model.probability(np.array(evidence, float)) < from_score))

    return docs.mapInArrow(run, docs.schema)
