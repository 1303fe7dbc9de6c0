"""Rows that the corpus tests build for themselves."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (id, text) pairs; source and language as given for all."""

    def make(texts, source="a", lang="en"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], DOCS)

    return make


@pytest.fixture
def prose():
    """Made-up words in random order: prose(n) gives n of them."""
    rng = random.Random(5)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))
