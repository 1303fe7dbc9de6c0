"""Alignment of two tokenizers against a plain version over all bytes."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelterscope.llm import alignment


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_common_ends_are_the_intersection(block, monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK", block)
    rng = np.random.default_rng(block)
    for _ in range(300):
        a, b = (np.unique(rng.integers(1, 60, rng.integers(0, 40))) for _ in range(2))
        both, i, j = np.intersect1d(a, b, return_indices=True)
        got = alignment.common_ends(a, b)
        assert got[0].tolist() == i.tolist() and got[1].tolist() == j.tolist()


def plain_tokens(text, bytes_tokenizer, pieces):
    """(id, end) of the tokens of both, or nothing where their bytes differ from the text's."""
    shown = {c: b for b, c in bytes_to_characters().items()}
    whole = (" " + (text or "")).encode()
    a = [(i, bytes(shown[c] for c in bytes_tokenizer.id_to_token(i))) for i in bytes_tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text or ""):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in x) != whole for x in (a, b)):
        return [], []
    ends = lambda x: list(zip([i for i, _ in x], np.cumsum([len(t) for _, t in x]).tolist()))
    return ends(a), ends(b)


def bytes_to_characters():
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    rest = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(rest)) for b in range(256)}


def test_groups_and_links_equal_the_plain_version(make_docs, prose):
    rng = random.Random(4)
    parts = ["the", " of", "ing", " ", "  ", "\n", "é", "日本", "🙂", "</s>", "<|endoftext|>", "12", "'s", "Wörter"]
    texts = [None, "", " ", "a ▁ sign", "<0x41>", prose(2000), "x" * 3000]
    texts += ["".join(rng.choice(parts) for _ in range(30)) for _ in range(40)] + [prose(20)] * 3
    docs = make_docs(texts).withColumn("a", F.lit("other")).repartition(3).cache()
    aligned = alignment.align(docs).cache()
    got = {r.doc_id: r for r in alignment.score_links(aligned).collect()}
    listed = {r.doc_id: r.groups for r in alignment.groups(aligned).collect()}

    folder = os.environ["TOKENIZER_DIR"]
    bytes_tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bytes_tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tokens = [plain_tokens(t, bytes_tokenizer, pieces) for t in texts]
    links = [[(i, j) for i, x in a for j in [dict((y, j) for j, y in b).get(x)] if j is not None] for a, b in tokens]
    counts = Counter(x for found in links for x in found)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    assert len(got) == len(texts) and sum(map(bool, links)) > 20
    for i, ((a, b), found) in enumerate(zip(tokens, links)):
        cuts = sorted({x for _, x in a} & {x for _, x in b})
        groups, start = [], 0
        for end in cuts:
            inside = lambda x: ",".join(str(i) for i, e in x if start < e <= end)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = end
        written = [f"{','.join(map(str, g.a))}|{','.join(map(str, g.b))}" for g in listed[i]]
        assert written == groups
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        sums = len([x for x in found if counts[x] == best[x[1]]]), sum(counts[x] for x in found)
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == (
            len(a), len(b), len(cuts), len(found), *sums, digest
        ), texts[i]


def test_no_texts(make_docs):
    assert alignment.score_links(alignment.align(make_docs([]))).count() == 0
    (row,) = alignment.score_links(alignment.align(make_docs([(None, None)]))).collect()
    assert (row.doc_id, row.n_links, row.groups_sha256) == (None, 0, "")
