"""Exact groups, line deduplication and source mixing against plain Python."""

import hashlib
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from shelterscope.llm import exact_dedup, line_dedup, mixing

ODD_TEXTS = ["a  b", "a b", "a\t\nb", "a b ", None, "", " ", "a b", "x" * 100_000, "c"] + ["hot copy"] * 60


def plain_groups(rows):
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    groups = {}
    for i, t in rows:
        groups.setdefault(digest(t), []).append(i)
    return sorted((i, min(g), len(g), i == min(g), d) for d, g in groups.items() for i in g)


def test_exact_groups_equal_plain_python_and_sql(make_docs):
    rows = list(enumerate(ODD_TEXTS))
    docs = make_docs(rows).repartition(5)
    got = sorted(map(tuple, exact_dedup.exact_groups(docs, support=0.05).collect()))
    assert got == plain_groups(rows)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert sorted(con.sql(exact_dedup.EXACT_GROUPS_SQL).fetchall()) == got


def test_exact_groups_of_odd_rows(make_docs):
    got = exact_dedup.exact_groups(make_docs([(None, "a"), (3, "a"), (None, "b"), (7, "c"), (7, "c")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 3, 2, False), (3, 3, 2, True), (7, 7, 2, True), (7, 7, 2, True),
    ]
    assert exact_dedup.exact_groups(make_docs([])).count() == 0


def test_drop_exact_copies_keeps_columns_and_one_row_each(make_docs):
    docs = make_docs([(2, "a"), (1, "a"), (1, "a"), (None, None), (5, "b")]).withColumn("text_sha256", F.lit(1))
    out = exact_dedup.drop_exact_copies(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in out.collect()) == [(0, None), (1, "a"), (5, "b")]


def plain_line_dedup(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        lines = text.split("\n")
        covered = set()
        for at in range(len(lines) - 2):
            window = tuple(x.strip() for x in lines[at : at + 3])
            if any(window):
                covered |= set(range(at, at + 3)) if window in seen else set()
                seen.add(window)
        out[i] = ("\n".join(x for k, x in enumerate(lines) if k not in covered), len(covered))
    return out


def test_line_dedup_equals_plain_python(make_docs):
    rows = [
        (1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\nd\ny"), (3, "a\nb\nc\nd\ne"), (4, "z\nz\nz\nz\nz\nz"), (5, "a\nb"),
        (6, ""), (7, "\n\n\n\n"), (8, "q\n\n\nr\n\n\nr"), (9, " b \nc\nd\r\nnew"),
    ]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(make_docs(rows).repartition(4)).collect()}
    assert got == plain_line_dedup(rows)


def test_line_dedup_of_odd_rows(make_docs):
    docs = make_docs([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (2, None)]).withColumn("windows", F.lit("x"))
    got = sorted(((r.doc_id or 0), r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(docs).collect() if r.text is not None)
    assert got == [(0, "", 3), (1, "a\nb\nc", 0), (1, "a\nb\nc", 0)]
    assert line_dedup.drop_repeated_lines(make_docs([])).count() == 0


def test_mixing_reaches_target_shares_and_repeats(spark, make_docs):
    docs = make_docs([(i, f"t{i}") for i in range(9000)], source="big").union(
        make_docs([(i, f"t{i}") for i in range(9000, 10_000)], source="small")
    ).union(make_docs([(i, f"t{i}") for i in range(10_000, 10_500)], source=None))
    weights = {"big": 2.0, "small": 1.0, None: 1.0}
    mixed = mixing.mix_sources(docs, weights, copy_column="copy")
    rows = mixed.collect()
    shares = Counter(r.source for r in rows)
    assert shares["big"] == pytest.approx(5250, rel=0.06)
    assert shares["small"] == pytest.approx(2625, rel=0.08)
    assert shares[None] == pytest.approx(2625, rel=0.1)
    # Repetitions of the small source follow a Poisson distribution of mean 2.625.
    counts = Counter(Counter(r.doc_id for r in rows if r.source == "small").values())
    assert (1000 - sum(counts.values())) / 1000 == pytest.approx(0.0724, abs=0.025)
    assert counts[2] / 1000 == pytest.approx(0.2496, abs=0.04)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(3), weights, copy_column="copy").collect()))
    ids = [r.doc_id for r in rows]
    assert abs(sum(ids[: len(ids) // 2]) / sum(ids) - 0.5) < 0.03  # no half holds one part of the input


def test_mixing_odd_rows(make_docs):
    docs = make_docs([(None, None), (None, "a"), (1, "b"), (1, "b")]).withColumn("_copy", F.lit(7))
    out = mixing.mix_sources(docs, size=50)
    assert out.columns == docs.columns and out.count() > 50
    assert mixing.mix_sources(docs, {"a": 0.0}).count() == 0
    assert mixing.mix_sources(make_docs([])).count() == 0
