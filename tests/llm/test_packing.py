"""Packing: every token in one place, and hardly more sequences than the tokens need."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelterscope.llm import packing


def library():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.no_truncation()
    t.no_padding()
    return t


def check_plan(counts, plan):
    used = np.zeros_like(counts)
    for lengths, times in plan:
        assert times > 0 and sum(lengths) <= len(counts) - 1
        np.add.at(used, list(lengths), times)
    assert (used == counts).all()
    return sum(times for _, times in plan)


@pytest.mark.parametrize("seed", range(8))
def test_plans_use_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 60))
    counts = rng.integers(0, [1, 3, 40, 10_000][seed % 4] + 1, capacity + 1) * (rng.random(capacity + 1) < 0.6)
    counts[0] = 0
    n = check_plan(counts, packing.plan_sequences(counts))
    tokens = int(counts @ np.arange(capacity + 1))
    large = int(counts[capacity // 2 + 1 :].sum())  # no two of these share a sequence
    assert n <= 1.23 * max(-(-tokens // capacity), large) + 1


def test_typical_lengths_waste_almost_nothing():
    lengths = np.clip(np.random.default_rng(1).lognormal(6.5, 0.9, 50_000).astype(int), 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    n = check_plan(counts, packing.plan_sequences(counts))
    assert n <= 1.001 * lengths.sum() / 2048 + 1


def test_repeats_fit_a_histogram_made_of_patterns():
    counts = np.zeros(101, np.int64)
    for lengths, times in [((60, 40), 500), ((50, 30, 20), 300), ((34, 33, 33), 200)]:
        np.add.at(counts, list(lengths), times)
    patterns = packing.full_patterns(counts)
    assert (patterns.sum(axis=1) == 100).all() and (counts[patterns[patterns > 0]] > 0).all()
    fitted = np.bincount(patterns.ravel(), np.repeat(packing.fit_repeats(patterns, counts), 3), 101)
    assert np.abs(fitted - counts)[1:].max() < 5
    assert check_plan(counts, packing.plan_sequences(counts)) == 1000


def test_pieces_lie_end_to_end_and_hold_the_library_s_ids(make_docs, prose):
    rng = random.Random(2)
    texts = [None, "", "x", "stop <|endoftext|> here", "日本語 🙂", prose(900), prose(900)]
    texts += [prose(rng.randint(1, 60)) for _ in range(60)] + ["the same text"] * 40
    docs = make_docs(texts).withColumn("offset", F.lit("other")).repartition(5)
    pieces = packing.cut_pieces(docs, capacity=64)
    packed = packing.pack(pieces, capacity=64).cache()
    tokenizer = library()
    rows = {}
    for r in packed.collect():
        rows.setdefault(r.doc_id, []).append(r)
    filled = {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(rows.pop(i), key=lambda r: r.piece)
        assert [x for r in parts for x in r.ids] == ids
        assert [r.piece for r in parts] == list(range(-(-len(ids) // 64)))
        assert all(r.length == 64 for r in parts[1:])
        for r in parts:
            assert r.ids == ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            filled.setdefault(r.sequence_id, []).append((r.offset, r.length, r.ids))
    assert not rows
    whole = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for sequence, parts in filled.items():
        parts.sort()
        assert [o for o, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts)])[:-1].tolist()
        assert whole[sequence] == [x for *_, ids in parts for x in ids] and len(whole[sequence]) <= 64
    packed.unpersist()


def test_lengths_without_a_place(spark, make_docs):
    rows = spark.createDataFrame([(1, 3, "a"), (2, None, "b"), (3, 0, "c"), (4, 7, "d")], "id long, length int, _task string")
    got = {r.id: (r.sequence_id, r.offset) for r in packing.pack(rows, capacity=10).collect()}
    assert got[2] == got[3] == (None, None) and got[1][0] == got[4][0]
    assert packing.pack(packing.cut_pieces(make_docs([]))).count() == 0
    with pytest.raises(Exception, match="lengths from 0 to 5"):
        packing.pack(rows, capacity=5).collect()
