"""Near-duplicates and repeated passages against comparisons of all texts."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelterscope.llm import near_duplicates, repeated_passages
from shelterscope.llm.words import WordCodes


def edited(text, n, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = f"new{rng.random()}".replace(".", "")
    return " ".join(words)


def plain_components(texts, least):
    codes = [WordCodes().codes(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(codes[i]) and near_duplicates.similarity(codes[i], codes[j], least) >= least:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in range(len(texts))}


def test_groups_equal_comparing_all_pairs(make_docs, prose):
    rng = random.Random(4)
    texts = [prose(rng.randint(1, 300)) for _ in range(60)]
    notice = prose(40)
    texts += [edited(texts[i], len(texts[i].split()) // 50, rng) for i in range(40) for _ in range(2)]
    texts += [f"{prose(60)} {notice} {prose(60)}" for _ in range(30)]
    base = prose(400)
    texts += [edited(base, 6, rng) for _ in range(60)] + [base, base, "", "", "?!"]
    got = near_duplicates.near_duplicates(make_docs(texts).repartition(5)).collect()
    assert {r.doc_id: r.group_id for r in got} == plain_components(texts, 0.8)
    assert all(r.kept == (r.doc_id == r.group_id) for r in got)


def test_near_copies_on_a_common_template(make_docs, prose):
    template = prose(250)
    # The two texts of a pair share some words of their own besides the template.
    texts = [f"{template} {own} {prose(28)}" for own in [prose(20) for _ in range(100)] for _ in range(2)]
    expected = plain_components(texts, 0.8)
    assert len(set(expected.values())) == 100
    got = near_duplicates.near_duplicates(make_docs(texts).repartition(5)).collect()
    assert {r.doc_id: r.group_id for r in got} == expected


def test_copies_edited_too_much_are_not_compared_in_pairs(spark, prose):
    rng = random.Random(6)
    base, pair = prose(300), prose(300)
    texts = [edited(base, 15, rng) for _ in range(50)] + [pair, edited(pair, 3, rng)]
    words = next(near_duplicates._read_words([pd.DataFrame({"doc_id": range(len(texts)), "text": texts})]))
    members = [(i, i, 296, signature) for i in range(len(texts)) for signature in (1, 2)]
    left = near_duplicates.comparable(
        spark.createDataFrame(members, "doc_id long, group_id long, length int, signature long"),
        spark.createDataFrame(words[["doc_id", "words"]], "doc_id long, words binary"),
        0.8,
    )
    assert sorted((r.doc_id, r.signature) for r in left.collect()) == [(50, 1), (50, 2), (51, 1), (51, 2)]


def test_copies_leave_without_moving_texts(spark):
    texts = spark.createDataFrame([], "doc_id long, content array<long>, words binary")
    signed = near_duplicates.signed_texts(texts, texts.select("doc_id", "content"))
    plan = signed._jdf.queryExecution().optimizedPlan().toString()
    # A plan lists what is done last first: the join reads signatures, not words.
    assert 0 <= plan.index("Join LeftAnti") < plan.index("MapInPandas")


def test_near_duplicates_of_an_id_with_two_texts(make_docs, prose):
    first, second = prose(200), prose(200)
    docs = make_docs([(1, first), (5, first), (5, second), (7, edited(second, 2, random.Random(7))), (9, prose(200))])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == {1: 1, 5: 1, 7: 1, 9: 9}


def test_near_duplicates_of_odd_rows(make_docs, prose):
    text = prose(100)
    docs = make_docs([(None, text), (None, None), (3, text), (3, text), (5, text), (6, None)]).withColumn("group_id", F.lit(0))
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (5, 3, False), (6, 6, True),
    ]
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 5
    assert near_duplicates.near_duplicates(make_docs([])).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.doc_id: r.group_id for r in near_duplicates.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


def covered(rows):
    out = {}
    for r in rows:
        out.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    return out


@pytest.mark.parametrize("crowded", [0, repeated_passages.CROWDED])
def test_repeated_passages_equal_a_comparison_of_all_places(make_docs, prose, crowded):
    shared = [prose(n) for n in (49, 50, 51, 90, 300)]
    texts = [f"{prose(30)} {s} {prose(25)}" for s in shared for _ in range(3)]
    texts += [prose(400), prose(20), "", None, shared[4], f"{shared[3]} {prose(5)}"]
    texts += [" ".join(prose(30).split() * 4), "again " * 200]
    expected = {}
    where = {}
    for i, t in enumerate(texts):
        words = (t or "").split()
        for at in range(len(words) - 49):
            where.setdefault(" ".join(words[at : at + 50]), []).append((i, at))
    for places in where.values():
        if len(places) > 1:
            for i, at in places:
                expected.setdefault(i, set()).update(range(at, at + 50))
    rows = repeated_passages.repeated_passages(make_docs(texts).repartition(6), crowded).collect()
    assert covered(rows) == expected
    assert {r.doc_id for r in rows if not r.later} == {3, 6, 9, 12, 21, 22}


def test_later_passages_are_cut_out(make_docs, prose):
    passage, start, end = prose(80), prose(10), prose(10)
    docs = make_docs([(1, passage), (2, f"{start} {passage} {end}"), (2, None), (None, passage), (1, passage)])
    got = sorted((r.doc_id or 9, r.text) for r in repeated_passages.drop_repeated_passages(docs).collect() if r.text is not None)
    assert got == [(1, passage), (1, passage), (2, f"{start}  {end}"), (9, "")]
    assert repeated_passages.repeated_passages(make_docs([])).count() == 0


def test_passages_are_whole_where_others_quote_their_end(make_docs, prose):
    passages = [prose(60) for _ in range(40)]
    texts = [f"{prose(20)} {p} {prose(60)}" for p in passages for _ in range(2)]
    texts += [f"{prose(50)} {' '.join(p.split()[30:])} {prose(50)}" for p in passages for _ in range(30)]
    found = covered(repeated_passages.repeated_passages(make_docs(texts).repartition(4)).collect())
    assert found.keys() == set(range(80))
    assert all(words >= set(range(20, 80)) for words in found.values())


def test_a_copy_of_every_word_stays(make_docs):
    texts = []
    for n in range(10):
        words = [f"w{n}x{i}" for i in range(70)]
        texts += [" ".join(words[:55]), " ".join(words), " ".join(words[12:])]
    left = [r.text for r in repeated_passages.drop_repeated_passages(make_docs(texts)).collect()]
    assert sorted(" ".join(left).split()) == sorted({w for t in texts for w in t.split()})


def test_repeated_rows_make_no_passages(make_docs, prose):
    alone, end = prose(120), prose(70)
    again = f"{prose(30)} {end}"
    docs = make_docs([(1, alone), (1, alone), (2, f"{prose(9)} {end}"), (3, again), (3, again)])
    rows = repeated_passages.repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word, r.later) for r in rows) == [(2, 9, 79, False), (3, 30, 100, True)]
    assert repeated_passages.drop_repeated_passages(docs).count() == 5
