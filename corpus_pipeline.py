"""Training corpus from raw documents: clean, deduplicate, mix and encode.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which
is written as Parquet and read again as the next stage's documents.  A
stopped run can go on from the last stage written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelterscope.llm import bpe, exact_dedup, mixing, near_duplicates, toxicity
from shelterscope.llm.queries import TOXIC_FROM
from shelterscope.session import scratch_path
from shelterscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; it learns from the folder's labels."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that every source has an equal share, in random order."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    return bpe.encode(docs, keep=tuple(c for c in docs.columns if c != "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def _finished(spark: SparkSession, folder: str) -> str | None:
    """The complete result of a stage among those begun under ``folder``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = mark.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(mark)
    return min((str(f.getPath().getParent()) for f in found or []), default=None)


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Results go to ``folder``, a shared folder, by default a new one below the
    checkpoint folder.  A run that was stopped goes on behind its last complete
    stage when it is started again with the same ``folder`` and tables.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for n, (name, stage) in enumerate(STAGES):
        begun = f"{folder}/{n}-{name.replace(' ', '-')}"
        path = _finished(spark, begun)
        if path is None:
            path = f"{begun}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
