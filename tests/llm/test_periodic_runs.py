"""Runs of words against a search over all periods and stretches."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelterscope.llm import periodic_runs as runs


def longest_lyndon(word, i):
    return max(j - i for j in range(i + 1, len(word) + 1) if all(word[i:j] < word[k:j] for k in range(i + 1, j)))


def plain_runs(word, min_words):
    out = []
    for p in range(1, len(word) // 2 + 1):
        start = 0
        while start + p < len(word):
            end = start + p
            while end < len(word) and word[end] == word[end - p]:
                end += 1
            length = end - start
            smaller = any(all(word[i] == word[i + q] for i in range(start, end - q)) for q in range(1, p))
            if length >= max(min_words, 2 * p) and not smaller:
                out.append((start, length, p))
            start = max(end - p, start) + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def some_words(rng, n, letters):
    out = []
    while len(out) < n:
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
        out += part * rng.choice([1, 1, 2, 3, 7])
    return out[:n]


def test_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(400):
        word = some_words(rng, rng.randint(1, 24), rng.choice([1, 2, 3, 8]))
        assert runs.lyndon_lengths(word) == [longest_lyndon(word, i) for i in range(len(word))], word


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_equal_a_search_over_all_periods(min_words):
    rng = random.Random(min_words)
    for _ in range(400):
        word = some_words(rng, rng.randint(0, 70), rng.choice([1, 2, 3, 8, 500]))
        got = [tuple(r) for r in runs.find_runs(np.array(word, np.int64), min_words).tolist()]
        assert got == plain_runs(word, min_words), word


def test_texts_and_odd_rows(make_docs, prose):
    again = " ".join(["keep calm and"] * 5)
    texts = [None, "", " \n ", f"so {again} keep going", "a\u00a0b " * 13, "no run here", prose(3000), again, again]
    docs = make_docs(texts).withColumn("runs", F.lit("other")).repartition(3)
    found = runs.periodic_runs(docs).cache()
    got = {r.doc_id: r for r in found.collect()}
    assert [tuple(r) for r in got[3].runs] == [(1, 16, 3)] and got[3].collapsed == "so keep calm and going"
    assert [tuple(r) for r in got[4].runs] == [(0, 13, 1)] and got[4].collapsed == "a\u00a0b"
    assert got[6].runs == [] and got[6].collapsed == texts[6]
    assert got[7].runs == got[8].runs != [] and all(got[i].collapsed == "" for i in range(3))
    report = {r.doc_id: r for r in runs.run_report(found).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    r = report[3]
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (1, 1, 16, 3, 5333)
    assert (r.runs_sha256, r.collapsed_sha256) == (digest("1,16,3\n"), digest("so keep calm and going"))
    r = report[0]
    assert (r.n_runs, r.start, r.period, r.runs_sha256, r.collapsed_sha256) == (0, None, None, digest(""), digest(""))
    assert runs.run_report(runs.periodic_runs(make_docs([]))).count() == 0


@pytest.mark.parametrize("period", [1, 7, 70_000])
def test_very_long_texts_end_soon(period):
    word = np.resize(np.random.default_rng(1).permutation(period), 300_000)
    begun = time.monotonic()
    assert runs.find_runs(word).tolist() == [[0, 300_000, period]]
    assert time.monotonic() - begun < 30
