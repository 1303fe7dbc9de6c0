"""Near-duplicate documents by Order MinHash and alignment.

Texts are compared as runs of five words, each labelled with how often the same
run came before.  Each of several hash functions picks the few smallest runs of
a text; these, in the order in which they stand in the text, are a signature.
Texts that share most runs in the same order share signatures, texts that only
hold a common passage hardly ever do.  Where a signature is shared, an alignment
of the two texts decides.

Among many copies of one text hardly any pair has to be compared: first, the
texts of each signature are compared with one leader, the one whose signatures
are shared most, which among edited copies is the text itself.  Then all pairs
that share a signature and still stand in different groups are compared, except
those that can't match: runs that stand in no other text are never matched, and
a copy edited a little too much has many of these.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import Scratch, fresh
from .words import WordCodes, mix, shingles

RUN = 5
# Rows of links a task handles at least; fewer tasks write fewer small files.
LINKS = 100_000
LEADERS = 2  # comparisons with one leader, before those of all pairs left
# Times the runs of single texts are counted; texts that leave turn runs of others into such runs.
COUNTS = 3
# Signatures of a text, and runs in each.  Two texts at a similarity of 0.8 share a signature with a
# probability of 0.8 ** 5, so about 2 in 1,000 such pairs share none of them.
SIGNATURES = 16
PICKED = 5
_SLACK = 1e-6  # for rounding where lengths are compared
_FACTORS = np.random.default_rng(20).integers(2**63, 2**64, SIGNATURES, np.uint64) | np.uint64(1)


def labelled(codes: np.ndarray) -> np.ndarray:
    """Runs of words, told apart by occurrence when a text repeats them."""
    h = shingles(codes, RUN)
    order = np.argsort(h, kind="stable")
    ordered = h[order]
    new = np.ones(len(h), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if not new.all():
        place = np.arange(len(h))
        occurrence = np.empty(len(h), np.uint64)
        occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        h = np.where(occurrence > 0, mix(h + occurrence * np.uint64(0x9E3779B97F4A7C15)), h)
    return h


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of labelled runs that an alignment of two texts matches, out of all runs of both.

    Runs too far apart in the two texts cannot be part of an alignment that
    reaches ``least``; only the band between is looked at.
    """
    a, b = labelled(a), labelled(b)
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = total * (1 - least) / (1 + least) + 1
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if (np.diff(j) > 0).all():
        matched = len(j)
    else:
        ends: list[int] = []  # smallest last place of an alignment of each length
        for x in j.tolist():
            at = bisect_left(ends, x)
            ends[at : at + 1] = [x]
        matched = len(ends)
    return matched / (total - matched)


def _read_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = WordCodes()
    for b in batches:
        out = []
        for doc_id, text in b.itertuples(index=False):
            codes = words.codes(text)
            if len(codes):
                # Two sums over all words and their places name equal texts.
                place = np.arange(1, len(codes) + 1, dtype=np.uint64)
                content = [int(mix(codes + place * np.uint64(k)).sum(dtype=np.uint64)) for k in (3, 5)]
                # Half of each code tells the words of two texts apart and halves what the joins move.
                out.append((doc_id, np.array(content, np.uint64).view(np.int64), codes.astype(np.uint32).tobytes()))
        yield pd.DataFrame(out, columns=["doc_id", "content", "words"])


def _codes(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint32).astype(np.uint64)


def signatures(runs: np.ndarray) -> np.ndarray:
    """For each hash function, a code of the text's smallest runs in text order."""
    places = [np.argpartition(runs * f, PICKED)[:PICKED] if len(runs) > PICKED else range(len(runs)) for f in _FACTORS]
    code = np.arange(len(_FACTORS), dtype=np.uint64)
    for picked in runs[np.sort(places, axis=1)].T:
        code = mix(code * np.uint64(0x9E3779B97F4A7C15) + picked)
    return code


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        runs = [labelled(_codes(words)) for words in b["words"]]
        signed = [signatures(r).view(np.int64) for r in runs]
        yield pd.DataFrame({"doc_id": b["doc_id"], "content": b["content"], "length": list(map(len, runs)), "signatures": signed})


def signed_texts(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """A row (doc_id, length, signature) for every signature of ``texts`` without ``copies`` (doc_id, content).

    Signatures are far smaller than texts, so copies leave after signing: the join for it moves no text.
    """
    signed = texts.mapInPandas(_sign, "doc_id long, content array<long>, length int, signatures array<long>")
    own = signed.join(copies, ["doc_id", "content"], "left_anti")
    return own.select("doc_id", "length", F.explode("signatures").alias("signature"))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        for at in range(0, len(b), 500):
            part = b.iloc[at : at + 500]
            runs = [labelled(_codes(words)) for words in part["words"]]
            doc_id = np.repeat(part["doc_id"].to_numpy(), list(map(len, runs)))
            yield pd.DataFrame({"doc_id": doc_id, "run": np.concatenate(runs).view(np.int64)})


def comparable(members: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """``members`` (doc_id, group_id, length, signature) that may match another group's text of their signature.

    Adds ``longest``, the length that a text matched by this one can have at most:
    of two texts of lengths a and b, at least (a + b) * least / (1 + least) runs
    must match, and runs that no other text here has can't.
    """
    # Rows that repeat an id may have other texts, so nothing is taken off their lengths.
    repeated = words.groupBy("doc_id").count().where("count > 1")
    for _ in range(COUNTS):
        texts = words.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        by_run = texts.mapInPandas(_runs, "doc_id long, run long").groupBy("run")
        alone = by_run.agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
        own = alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own")).join(repeated, "doc_id", "left_anti")
        longest = (F.col("length") - F.coalesce("own", F.lit(0))) * ((1 + least) / least) - F.col("length") + _SLACK
        members = members.drop("longest").join(own, "doc_id", "left").withColumn("longest", longest).drop("own")
        partners = members.groupBy("signature").agg(
            F.min("length").alias("least_length"),
            F.max("longest").alias("most_length"),
            F.min("group_id").alias("low"),
            F.max("group_id").alias("high"),
        ).where("low < high").drop("low", "high")
        shortest = F.greatest("least_length", F.col("length") * least - _SLACK)
        fitting = members.join(partners, "signature").where((shortest <= F.col("longest")) & (F.col("length") <= F.col("most_length")))
        members = cut_lineage(fitting.drop("least_length", "most_length"))
    return members


def _verify(least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            pairs = zip(b["words"], b["other_words"])
            close = [similarity(_codes(x), _codes(y), least) >= least for x, y in pairs]
            yield b.loc[close, ["doc_id", "other"]]

    return run


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): every linked node with the smallest node of its component.

    Alternates two steps that hang nodes onto smaller ones until nothing
    changes; a node with many links is handled by aggregates and joins.  The
    number of tasks follows the number of links.
    """

    def state(edges):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while before != (now := tuple(state(edges))):
        before, tasks = now, now[0] // LINKS + 1
        both = edges.union(edges.select("b", "a")).toDF("a", "b").coalesce(tasks)
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = larger.where("a <> b").coalesce(tasks).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(low, "a")
        hung = joined.select("a", F.col("low").alias("b")).union(joined.select("b", "low").where("b <> low"))
        edges = cut_lineage(hung.coalesce(tasks).distinct().coalesce(tasks))
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group_id"))


def _linked(signed: DataFrame, words: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """Groups of ``links`` and of all close texts that share a signature."""
    groups = connected(links)
    other = {"doc_id": "other", "group_id": "other_group", "length": "other_length"}
    # Texts whose lengths differ more can't match in so large a part.
    alike = F.least("length", "other_length") >= F.greatest("length", "other_length") * least - _SLACK
    for turn in range(LEADERS + 1):
        members = signed.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
        # Every turn takes its leaders from other groups.
        chosen = F.lit(0) if turn == 0 else F.xxhash64("group_id", F.lit(turn))
        leader = F.struct(chosen.alias("chosen"), (-F.col("company")).alias("alone"), *(F.col(a).alias(b) for a, b in other.items()))
        split = members.groupBy("signature").agg(
            F.min(leader).alias("x"), F.min("group_id").alias("low"), F.max("group_id").alias("high")
        ).where("low < high")
        if turn < LEADERS:
            others, apart = split.select("signature", "x.*"), F.col("group_id") != F.col("other_group")
        else:
            members = cut_lineage(members.join(split.select("signature"), "signature", "left_semi"))
            members = comparable(members, words, least)
            others = members.select("signature", F.col("longest").alias("other_longest"), *(F.col(a).alias(b) for a, b in other.items()))
            apart = F.col("group_id") < F.col("other_group")
            alike &= (F.col("length") <= F.col("other_longest")) & (F.col("other_length") <= F.col("longest"))
        pairs = members.join(others, "signature").where(apart & alike).select("doc_id", "other").distinct()
        compared = pairs.join(words, "doc_id").join(
            words.select(F.col("doc_id").alias("other"), F.col("words").alias("other_words")), "other"
        )
        found = cut_lineage(compared.mapInPandas(_verify(least), "doc_id long, other long").toDF("a", "b"))
        if not found.isEmpty():
            known = groups.select(F.col("doc_id").alias("a"), F.col("group_id").alias("b"))
            groups = connected(known.union(found))
    return groups


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row per document: doc_id, group_id, kept.

    Two texts are near-duplicates when an alignment matches at least ``least``
    of their five-word runs.  Groups are the connected components; ``group_id``
    is the smallest doc_id, and that document is kept.  Texts without words and
    documents with a NULL id stay alone.  Rows that repeat an id are one
    document and give one row.
    """
    with Scratch(docs.sparkSession) as keep:
        known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        known = keep(known.mapInPandas(_read_words, "doc_id long, content array<long>, words binary"))

        # Equal texts need no comparison: only the first of them goes on.
        first = keep(known.groupBy("content").agg(F.min("doc_id").alias("first")))
        copies = known.select("doc_id", "content").join(first, "content").where("doc_id <> first").distinct()
        copies = keep(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"), "content"))
        again = copies.select(F.col("a").alias("doc_id"), "content")

        signed = keep(signed_texts(known, again))
        shared = keep(signed.groupBy("signature").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        signed = keep(signed.join(shared, "signature"))
        company = keep(signed.groupBy("doc_id").agg(F.sum("n").alias("company")))
        signed = keep(signed.drop("n").join(company, "doc_id"))
        # Copies whose id another text has, too; hardly any, so they are sent to the texts.
        again = keep(again.join(company, "doc_id", "left_semi"))
        words = known.join(company, "doc_id", "left_semi").join(again, ["doc_id", "content"], "left_anti")
        words = keep(words.select("doc_id", "words"))
        groups = _linked(signed, words, copies.select("a", "b"), least)

    groups = groups.withColumnRenamed("doc_id", "_id")
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    known = ids.join(groups, ids["doc_id"] == groups["_id"], "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id")
    )
    unnamed = docs.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("group_id"))
    return known.union(unnamed).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged."""
    name = fresh(docs, "_dropped")
    dropped = near_duplicates(docs, least).where("NOT kept").select(F.col("doc_id").alias(name))
    return docs.join(dropped, docs["doc_id"] == dropped[name], "left_anti")
