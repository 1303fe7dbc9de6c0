"""Language identification by unigrams over word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, computed
by the forward algorithm; a text's is the product over its words.  Piece
probabilities are fitted by expectation maximisation on distinct words.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import training_row

# Runs of letters; longer ones are cut so that their probability stays within doubles.
# Number signs such as \u00bd count as word characters but are no letters.
_SIGNS = frozenset(c for c in map(chr, range(0x110000)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_WORD = re.compile(r"[^\W\d_]{1,32}")
_START = "▁"  # marks the start of a word in the vocabulary
_PLACES = 64  # more than a word has letters
# Probability, in every language, of a letter that the vocabulary lacks.
_UNKNOWN = 1e-4
# Words whose score a task remembers.
_MEMORY = 400_000


def read_pieces(path: str | None = None) -> list[str]:
    """Lowercase pieces of letters from a vocabulary file (``.model``, ``.json`` or ``.tiktoken``).

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    elif path.endswith(".tiktoken"):
        import base64

        with open(path, "rb") as f:
            raw = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
        pieces = [x.decode("utf-8", "ignore").replace(" ", _START) for x in raw]
    else:
        with open(path, encoding="utf-8") as f:
            pieces = [p.replace("</w>", "") for p in json.load(f)["model"]["vocab"]]
    pieces = {p.lower() for p in pieces}
    return sorted({_START} | {p for p in pieces if words_of(p.removeprefix(_START)) == [p.removeprefix(_START)]})


def words_of(text: str | None) -> list[str]:
    """Lowercase runs of letters; number signs part them."""
    text = (text or "").lower()
    # Taken out beforehand: a pattern that names every sign tries all of them at each character.
    if not text.isascii() and not _SIGNS.isdisjoint(text):
        text = "".join(" " if c in _SIGNS else c for c in text)
    return _WORD.findall(text)


@dataclass
class LanguageModel:
    """Piece probabilities (a row per piece, a column per language) and language shares.

    The last row is for letters that the vocabulary lacks.
    """

    languages: list[str]
    pieces: list[str]
    probability: np.ndarray
    share: np.ndarray


class Lattice:
    """All ways to cut a batch of words into pieces: one edge per word, start, end and piece."""

    def __init__(self, words: list[str], pieces: dict[str, int]):
        """``pieces`` numbers every piece, and holds -1 for beginnings of pieces that are none themselves."""
        unknown, n = max(pieces.values(), default=-1) + 1, len(words)
        self.size = np.array([len(w) + 1 for w in words])
        edges = []
        add, get = edges.append, pieces.get
        for w, word in enumerate(words):
            word = _START + word
            for i in range(len(word)):
                start = i * (unknown + 1)
                if get(word[i], -1) < 0:
                    add(((i + 1) * n + w) * _PLACES * (unknown + 1) + start + unknown)
                for j in range(i + 1, len(word) + 1):
                    piece = get(word[i:j])
                    if piece is None:
                        break
                    if piece >= 0:
                        add((j * n + w) * _PLACES * (unknown + 1) + start + piece)
        # One number holds end, word, start and piece of an edge, in this order.
        rest, self.piece = np.divmod(np.sort(np.array(edges, np.int64)), unknown + 1)
        rest, self.start = np.divmod(rest, _PLACES)
        self.end, self.word = np.divmod(rest, max(n, 1))
        self.piece[self.piece == unknown] = -1
        self.cuts = np.searchsorted(self.end, np.arange(1, self.size.max(initial=0) + 2))

    def forward(self, p: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations up to each position; ``p`` holds a row per edge."""
        sums = np.zeros((len(self.cuts), len(self.size), p.shape[1]))
        sums[0] = 1
        for end, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:]), 1):
            if a < b:
                words = self.word[a:b]
                first = np.flatnonzero(np.diff(words, prepend=-1))
                sums[end, words[first]] = np.add.reduceat(sums[self.start[a:b], words] * p[a:b], first)
        return sums

    def backward(self, p: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations from each position on; ``p`` holds a number per edge."""
        sums = np.zeros((len(self.cuts), len(self.size)))
        sums[self.size, np.arange(len(self.size))] = 1
        for end in range(len(self.cuts) - 1, 0, -1):
            a, b = self.cuts[end - 1], self.cuts[end]
            np.add.at(sums, (self.start[a:b], self.word[a:b]), sums[end, self.word[a:b]] * p[a:b])
        return sums

    def totals(self, sums: np.ndarray) -> np.ndarray:
        return sums[self.size, np.arange(len(self.size))]


def beginnings(pieces: list[str]) -> dict[str, int]:
    """Numbers of all pieces, and -1 for their beginnings."""
    out = {p[:n]: -1 for p in pieces for n in range(1, len(p))}
    out.update({p: i for i, p in enumerate(pieces)})
    return out


def word_scores(words: list[str], model: LanguageModel, known: dict[str, int]) -> np.ndarray:
    """Log-probability of each word in each language, over all its segmentations."""
    lattice = Lattice(words, known)
    return np.log(np.maximum(lattice.totals(lattice.forward(model.probability[lattice.piece])), 1e-300))


def _expected_pieces(model: LanguageModel):
    """Expected uses of each piece, by forward and backward sums over each distinct word."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(model.probability.shape)
        known = beginnings(model.pieces)
        for b in batches:
            lang = pd.Categorical(b["lang"], model.languages).codes
            x = Lattice(b["word"].tolist(), known)
            p = model.probability[x.piece, lang[x.word]]
            before, after = x.forward(p[:, None])[:, :, 0], x.backward(p)
            share = before[x.start, x.word] * p * after[x.end, x.word] / np.maximum(x.totals(before), 1e-300)[x.word]
            np.add.at(uses, (x.piece, lang[x.word]), share * b["n"].to_numpy()[x.word])
        piece, lang = np.nonzero(uses[:-1] > 1e-6)
        yield pd.DataFrame({"piece": piece, "lang": lang, "uses": uses[piece, lang]})

    return run


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        counts: dict[str, Counter] = {}
        for text, lang in zip(b["text"], b["lang"]):
            counts.setdefault(lang, Counter()).update(words_of(text))
        yield pd.DataFrame([(w, x, n) for x, c in counts.items() for w, n in c.items()], columns=["word", "lang", "n"])


def train(
    docs: DataFrame,
    vocabulary: str | None = None,
    usable: Callable[[Column], Column] = training_row,
    max_documents: int = 10_000,
    rounds: int = 3,
) -> LanguageModel:
    """Fit on about ``max_documents`` documents with a language and a ``usable`` id, picked by a hash of their id.

    Every language has an equal part of them, or all its documents if it has
    fewer, so that none gets lost in a large table; how common each one is
    follows from all documents.  NULL texts and languages are left out, and
    repeated rows count each.  ``vocabulary`` is a file for ``read_pieces``.
    """
    pieces = read_pieces(vocabulary)
    rows = docs.select("doc_id", "text", "lang").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & usable(F.col("doc_id"))
    )
    shares = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) * F.lit(len(shares) / 2**40) * F.col("n")
    counts = docs.sparkSession.createDataFrame([*shares.items()], "lang string, n long")
    rows = cut_lineage(rows.join(F.broadcast(counts), "lang").where(drawn < max_documents).select("text", "lang"))
    languages = sorted(shares)
    share = np.array([shares[x] for x in languages], float)
    model = LanguageModel(
        languages,
        pieces,
        np.full((len(pieces) + 1, len(languages)), 1 / max(len(pieces), 1)),
        share / max(share.sum(), 1),
    )
    if not languages:
        return model
    words = cut_lineage(
        rows.mapInPandas(_count_words, "word string, lang string, n long").groupBy("word", "lang").agg(F.sum("n").alias("n"))
    )
    for _ in range(rounds):
        # The result is no larger than the vocabulary times the languages.
        uses = (
            words.mapInPandas(_expected_pieces(model), "piece int, lang int, uses double")
            .groupBy("piece", "lang")
            .agg(F.sum("uses").alias("uses"))
            .toPandas()
        )
        counts = np.full((len(pieces), len(languages)), 0.01)
        counts[uses["piece"], uses["lang"]] += uses["uses"]
        model.probability = np.vstack([counts / counts.sum(0), np.full(len(languages), _UNKNOWN)])
    return model


def _groups(texts, chars: int = 1_000_000) -> Iterator[list[list[str]]]:
    """Words of each text, some texts at a time."""
    group, size = [], 0
    for text in texts:
        group.append(words_of(text))
        size += len(text or "")
        if size > chars:
            yield group
            group, size = [], 0
    yield group


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (posterior probability of the language).

    ``lang_pred`` is ``und`` with score 0 for texts that are NULL or have no
    letter, or when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(**shared.value)
        known, prior = beginnings(model.pieces), np.log(model.share)
        rows: dict[str, int] = {}
        table = np.empty((0, len(model.languages)))
        for b in batches:
            langs, scores = [], []
            for group in _groups(b["text"]):
                if len(rows) > _MEMORY:
                    rows, table = {}, table[:0]
                new = list({w for words in group for w in words} - rows.keys())
                if new and model.languages:
                    rows.update(zip(new, range(len(rows), len(rows) + len(new))))
                    table = np.concatenate([table, *(word_scores(new[i : i + 5000], model, known) for i in range(0, len(new), 5000))])
                for words in group:
                    if not words or not model.languages:
                        langs.append("und")
                        scores.append(0.0)
                        continue
                    total = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(0) + prior
                    top = int(total.argmax())
                    langs.append(model.languages[top])
                    scores.append(float(1 / np.exp(total - total[top]).sum()))
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": langs, "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, lang_pred string, score double")
