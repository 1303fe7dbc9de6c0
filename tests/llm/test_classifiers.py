"""Toxicity and language models: parts against plain Python, whole models on held-out rows."""

import re
import time
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from shelterscope.llm import language_id, toxicity


def test_segments_hold_the_best_one():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randint(1, 25)
        hits = [(i, rng.random() * 3) for i in sorted(rng.sample(range(n), rng.randint(1, n)))]
        values = [-1.0] * n
        for i, s in hits:
            values[i] = s
        found = toxicity.segments(hits, -1.0)
        best = max(sum(values[a : b + 1]) for a in range(n) for b in range(a, n))
        assert max(s for *_, s in found) == np.float64(best).round(12) or abs(max(s for *_, s in found) - best) < 1e-9
        assert all(abs(sum(values[a : b + 1]) - s) < 1e-9 for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_toxicity_of_held_out_documents(spark, make_docs, prose):
    """Made-up insults stand for real ones."""
    rng = random.Random(2)
    insults = ["zugglat", "vorpish", "mubbergrot"]
    toxic = [int(i % 5 == 0) for i in range(900)]
    texts = [" ".join([prose(60), *rng.sample(insults, 2 * t), prose(60)]) for t in toxic]
    docs = make_docs(texts + ["", None, prose(3)]).withColumn("score", F.lit(1))
    labels = spark.createDataFrame([*enumerate(toxic), (3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    rows = {r.doc_id: r for r in toxicity.score_texts(docs, model).collect()}
    assert len(rows) == 903 and all(0 <= r.score <= 1 for r in rows.values())
    assert [int(rows[i].score >= 0.7) for i in range(900)] == toxic
    assert rows[900].score < 0.5 and rows[901].passages == []
    spans = rows[0].passages
    assert any(w in texts[0][spans[0].start : spans[-1].end] for w in insults)
    assert toxicity.drop_toxic(docs, model, 0.7).columns == docs.columns
    assert toxicity.drop_toxic(docs, model, 0.7).count() == 903 - sum(toxic)


def test_toxicity_without_labels(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(make_docs(["a"]), labels)
    assert toxicity.score_texts(make_docs(["a", None]), model).where("score < 0.5").count() == 2
    assert toxicity.score_texts(make_docs([]), model).count() == 0


def test_word_probability_sums_all_segmentations():
    pieces = ["a", "ab", "abc", "b", "bc", "▁", "▁a"]
    p = np.random.default_rng(0).random((len(pieces) + 1, 2))
    model = language_id.LanguageModel(["x", "y"], pieces, p, np.array([0.5, 0.5]))
    words = ["abc", "b", "abzb"]
    got = np.exp(language_id.word_scores(words, model, language_id.beginnings(pieces)))
    for word, g in zip(words, got):
        text, total = "▁" + word, np.zeros(2)
        for cuts in product([0, 1], repeat=len(text) - 1):
            parts, start = [], 0
            for i, c in enumerate([*cuts, 1], 1):
                if c:
                    parts.append(text[start:i])
                    start = i
            index = [pieces.index(x) if x in pieces else -1 if len(x) == 1 else None for x in parts]
            if None not in index:
                total += p[index].prod(0)
        assert np.allclose(g, total)


def test_languages_of_held_out_documents(make_docs):
    rng = random.Random(6)
    words = {"en": "the of and that with from they were".split(), "de": "der die und nicht mit sich auf wird".split()}
    docs = make_docs([])
    for k, (lang, w) in enumerate(words.items()):
        docs = docs.union(make_docs([(1000 * k + i, " ".join(rng.choices(w, k=8))) for i in range(120)], lang=lang))
    docs = docs.union(make_docs([(5000, None), (5001, "12 !"), (5002, "")], lang=None)).withColumn("score", F.lit(0))
    model = language_id.train(docs)
    rows = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(rows[i].lang_pred == ("en" if i < 1000 else "de") for i in rows if i < 5000)
    assert [rows[i].lang_pred for i in (5000, 5001, 5002)] == ["und"] * 3
    assert language_id.identify(make_docs(["a"]), language_id.train(make_docs([]))).first().lang_pred == "und"


def test_number_signs_are_no_language(make_docs, prose):
    model = language_id.train(make_docs([prose(50)]), usable=lambda doc_id: F.lit(True))
    got = [r.lang_pred for r in language_id.identify(make_docs(["½ ²", "Ⅷ ①", "½ word", None]), model).collect()]
    assert got == ["und", "und", "en", "und"]


def test_words_are_found_about_as_fast_as_letters(prose):
    assert language_id.words_of("Été½x ②ab Ⅷ" + "y" * 40) == ["été", "x", "ab", "y" * 32, "y" * 8]
    assert language_id.words_of(None) == []
    text = "é " + prose(200_000)
    begun = time.perf_counter()
    letters = re.findall(r"[^\W\d_]+", text.lower())
    between = time.perf_counter()
    assert language_id.words_of(text) == letters
    assert time.perf_counter() - between < 5 * (between - begun)


def test_rare_languages_stay_in_the_sample(make_docs, prose):
    docs = make_docs([prose(8) for _ in range(400)]).union(make_docs([(1000, "zzyx qwrp vvlk")], lang="xx"))
    model = language_id.train(docs, usable=lambda doc_id: F.lit(True), max_documents=20)
    assert model.languages == ["en", "xx"] and model.share[0] > 0.99


def test_many_hits_take_linear_time():
    begun = time.monotonic()
    rising = toxicity.segments([(10 * i, 1.0) for i in range(200_000)], -0.2)
    assert len(rising) == 200_000 and time.monotonic() - begun < 10


def test_clean_texts_rarely_have_passages(make_docs, prose):
    # Made-up words stand for toxic ones; they turn up in clean texts now and then.
    rng = random.Random(8)
    bad = [f"bad{c}" for c in "abcdefgh"]
    text = lambda n, p: " ".join(rng.choice(bad) if rng.random() < p else w for w in prose(n).split())
    toxic = [rng.random() < 0.3 for _ in range(1500)]
    texts = [text(rng.randint(30, 200), 0.15 if t else 0.002) for t in toxic]
    docs = make_docs(texts)
    labels = docs.sparkSession.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, usable=lambda doc_id: doc_id % 2 == 0)
    found = {r.doc_id: len(r.passages) for r in toxicity.score_texts(docs, model).collect()}
    held = range(1, 1500, 2)
    alarms = [found[i] > 0 for i in held if not toxic[i]]
    assert sum(alarms) / len(alarms) < 2 * model.significance
    caught = [found[i] > 0 for i in held if toxic[i]]
    assert sum(caught) / len(caught) > 0.9
