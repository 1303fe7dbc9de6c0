"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def same(pairs: list[tuple[Column, Column]]) -> Column:
    """Join condition under which NULL equals NULL."""
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs])


def training_row(doc_id: Column) -> Column:
    """True for the two thirds of the ids that models may learn labels from; NULL ids are never among them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1, F.lit(False))


class Scratch:
    """Tables in the shared checkpoint folder for the length of a ``with`` block.

    ``keep(df)`` writes a frame and gives the table; when the block ends, all its
    tables are deleted.  What outlives the block must not read them.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, scratch_path(spark, f"tables-{uuid.uuid4().hex}")

    def __enter__(self) -> Scratch:
        return self

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
