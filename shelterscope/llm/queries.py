"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from ..session import stored
from ..sources.tables import read_table
from . import alignment, bpe, exact_dedup, language_id, line_dedup, mixing, near_duplicates, packing, repeated_passages
from . import token_counts, top_k_search, toxicity
from .common import training_row

TOXIC_FROM = 0.7


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents with every source at an equal share, repeated and in random order."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"), copy_column="copy")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the group of equal texts it belongs to and whether it stays."""
    return exact_dedup.exact_groups(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_k_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several places, per document."""
    return repeated_passages.repeated_passages(read_table(spark, base_dir, "documents")).drop("text_key")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the probability that it is toxic and its toxic passages."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.train(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id",
        (~training_row(F.col("doc_id"))).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages",
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its most probable language."""
    docs = read_table(spark, base_dir, "documents")
    found = language_id.identify(docs, language_id.train(docs))
    return found.select("doc_id", (~training_row(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")


# An address starts where its run of characters does, so a long word is read once.
_PRIVATE = re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+\.[\w.]+|\+?\d[\d ()-]{7,}\d")


_EDIT = StructType().add("start", IntegerType()).add("end", IntegerType()).add("text", StringType())


@F.pandas_udf(ArrayType(_EDIT))
def _redactions(text):
    """Edits that take e-mail addresses and long numbers out of a text."""
    return text.map(
        lambda t: [
            {"start": m.start(), "end": m.end(), "text": "[address]" if "@" in m[0] else "[number]"}
            for m in _PRIVATE.finditer(t or "")
        ]
    )


def redacted_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its tokens before and after private details are taken out, and the characters encoded again."""
    counted = token_counts.count_tokens(read_table(spark, base_dir, "documents"))
    before = counted.withColumn("edits", _redactions("text"))
    tokens = F.col("tokens")[1]
    after = token_counts.recount(before, keep=("tokens AS before", "size(edits) AS n_edits"))
    return after.select(
        "doc_id", F.col("before")[1].alias("n_tokens"), "n_edits", tokens.alias("n_tokens_after"), "encoded"
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its group of near-duplicates and whether it stays."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number of its tokens and digests of its ids and of the text decoded from them."""
    decoded = bpe.decode(bpe.encode(read_table(spark, base_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage of three lines."""
    return line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of every document and their places in training sequences of 2048 tokens."""
    pieces = packing.cut_pieces(read_table(spark, base_dir, "documents"), with_ids=False)
    return packing.pack(pieces)


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and a sentencepiece tokenizer line up."""
    return alignment.score_links(stored(alignment.align(read_table(spark, base_dir, "documents"))))
