"""Encoding, decoding and token counts against the tokenizer libraries."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelterscope.llm import bpe, token_counts

TEXTS = [
    "Hello, World's best  café!", None, "", "  ", "don't <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "ΑΣ ΣΑΣ ß İstanbul é",
    "日本語のテキスト 123 ٣ ½²", "a\u0085b c\x1cd\x1fe", "🙂🙂 ok!?''s 'S", "x" * 20_000, "1,234.5 'll'd", "Ж ж Ǆ ǆ ŉ ﬁ",
]


def library():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.no_truncation()
    t.no_padding()
    return t


def test_encoding_and_decoding_equal_the_library(make_docs, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 400)  # several blocks
    rng = random.Random(1)
    letters = [chr(i) for i in range(0x250)]
    texts = TEXTS + ["".join(rng.choice(letters) for _ in range(200)) for _ in range(40)]
    docs = make_docs(texts + TEXTS).withColumn("ids", F.lit("other")).repartition(3).cache()
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs)).collect()}
    tokenizer = library()
    assert len(got) == len(texts + TEXTS)
    for i, t in enumerate(texts + TEXTS):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids, t
        assert got[i].text == tokenizer.decode(ids, skip_special_tokens=False)


def test_long_texts_are_decoded_in_portions(make_docs, monkeypatch):
    ids = [[5] * 40, None, [], [7] * 3, [8] * 90, [9]]
    rows = pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.list_(pa.int32()))}).slice(1)
    portions = [p.column("ids").to_pylist() for p in bpe._portions(rows, 50)]
    assert portions == [[None, [], [7] * 3, [8] * 90], [[9]]]

    monkeypatch.setattr(bpe, "DECODED_IDS", 3)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(make_docs(TEXTS).coalesce(1).cache())).collect()}
    assert all(r.text == library().decode(r.ids, skip_special_tokens=False) for r in got.values()) and len(got) == len(TEXTS)


def test_encoding_needs_no_unique_ids(make_docs):
    docs = make_docs([(None, "a b"), (None, "c"), (1, "d d"), (1, "e")]).cache()
    got = sorted(len(r.ids) for r in bpe.encode(docs, keep=("doc_id", "source")).collect())
    assert got == [1, 1, 2, 2]
    assert bpe.encode(make_docs([])).count() == 0


def test_blocks_of_copies_stay_apart(make_docs, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 400)
    docs = make_docs(["one text many times over"] * 200).repartition(2).cache()
    blocks = docs.select("text", "doc_id").mapInArrow(
        bpe._blocks(bpe.read_tokenizer(), "documents"), "_block binary, _size int, _words binary, doc_id long"
    )
    assert max(r["count"] for r in blocks.groupBy("_block").count().collect()) <= 6
    ids = library().encode("one text many times over", add_special_tokens=False).ids
    got = bpe.encode(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(200)) and all(r.ids == ids for r in got)


def test_counts_follow_random_edits(monkeypatch):
    encoding = token_counts.read_encoding()
    count = lambda t: len(encoding.encode_ordinary(t))
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 12)
    rng = random.Random(3)
    piece = lambda n: "".join(rng.choice(["a", "be", " ", "  ", "\n", "'s", "7", "é", "!", " the", " of"]) for _ in range(n))
    for _ in range(400):
        text = piece(rng.randint(0, 60))
        parts = token_counts.cut(text)
        assert "".join(parts) == text
        chars, tokens = (token_counts.tree([f(p) for p in parts]) for f in (len, count))
        assert tokens[1] == count(text)
        for _ in range(2):  # edits of an edited text, too
            places = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 2 * rng.randint(1, 3)) // 2 * 2))
            edits = [(a, b, piece(rng.randint(0, 4))) for a, b in zip(places[::2], places[1::2])]
            expected = text
            for a, b, new in reversed(edits):
                expected = expected[:a] + new + expected[b:]
            text, _ = token_counts.edit(text, chars, tokens, edits, count)
            assert text == expected
            assert (chars[1], tokens[1]) == (len(text), count(text))


def test_only_touched_parts_are_encoded_again(make_docs, prose):
    docs = make_docs([prose(5000), None, ""]).withColumn("tokens", F.lit(1))
    counted = token_counts.count_tokens(docs)
    edits = F.expr("IF(doc_id = 0, array(named_struct('start', 700, 'end', 710, 'text', 'new')), NULL)")
    out = {r.doc_id: r for r in token_counts.recount(counted.withColumn("edits", edits)).collect()}
    assert 0 < out[0].encoded < 1200
    assert out[0].tokens[1] == len(token_counts.read_encoding().encode_ordinary(out[0].text))
    assert (out[1].tokens[1], out[2].encoded) == (0, 0)
    assert token_counts.count_tokens(make_docs([])).count() == 0
