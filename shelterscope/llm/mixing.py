"""Mixing sources to target weights by Poisson replication.

Every document of source *s* is repeated K times, where K follows a Poisson
distribution whose mean is the rate at which the source must be repeated to
reach its target share.  K is found by inverting the distribution at a number
hashed from the document's id and a seed, so it needs no coordination between
tasks and is the same on every run and after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, cut_lineage
from .common import fresh


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, size: float = 1.0) -> DataFrame:
    """Per source: its documents, target share and mean repetitions.

    ``weights`` are relative target shares by source (NULL is a source too);
    sources left out get 0.  Without ``weights`` all sources get equal shares.
    The mixture is expected to hold ``size`` times as many documents as ``docs``.
    """
    counted = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weighed = counted.withColumn("weight", F.lit(1.0))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("target weights must not be negative")
        table = docs.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in weights.items()], "_source string, weight double"
        )
        weighed = counted.join(
            F.broadcast(table), counted["source"].eqNullSafe(table["_source"]), "left"
        ).select("source", "documents", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    weighed = cut_lineage(weighed)  # a row per source, read again for the totals
    total, documents = weighed.agg(F.sum("weight"), F.sum("documents")).first()
    share = F.col("weight") / F.lit(float(total or 1.0))
    return weighed.select(
        "source",
        "documents",
        share.alias("share"),
        (share * F.lit(size * (documents or 0)) / F.col("documents")).alias("rate"),
    )


def _cumulative(rate):
    """P(K <= k) for k = 0, 1, ... up to where the rest is below double precision, in log space."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30)
    start = F.struct(
        F.lit(0.0).alias("log_factorial"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("cdf")
    )

    def step(acc, k):
        log_factorial = acc["log_factorial"] + F.log(k.cast("double"))
        total = acc["sum"] + F.exp(k * F.log(rate) - rate - log_factorial)
        return F.struct(
            log_factorial.alias("log_factorial"), total.alias("sum"), F.concat(acc["cdf"], F.array(total)).alias("cdf")
        )

    cdf = F.aggregate(F.sequence(F.lit(1), last.cast("int")), start, step, lambda acc: acc["cdf"])
    return F.when(rate > 0, cdf).otherwise(F.array(F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    size: float = 1.0,
    seed: int = 17,
    copy_column: str | None = None,
) -> DataFrame:
    """``docs`` with every document repeated to bring its source to its target share, in random order.

    A document may appear no, one or several times; its columns are unchanged.
    ``copy_column`` adds the number of the copy, from 1.  Documents with a NULL
    id draw by their text.  Rows that repeat an id draw the same count.  An
    empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, size).select(
        F.col("source").alias("_source"), _cumulative(F.col("rate")).alias("_cdf")
    )
    draw, copy, order = (fresh(docs, n) for n in ("_draw", copy_column or "_copy", "_order"))
    key = F.coalesce(F.xxhash64(F.lit(seed), F.when(F.col("doc_id").isNull(), F.col("text")), F.col("doc_id")), F.lit(0))
    uniform = F.shiftrightunsigned(key, 11) * F.lit(2.0**-53)
    drawn = docs.withColumn(draw, uniform)
    counted = drawn.join(broadcast_if_small(rates), drawn["source"].eqNullSafe(rates["_source"]), "inner")
    times = F.size(F.filter("_cdf", lambda p: p <= F.col(draw)))
    copies = counted.withColumn(draw, times).where(F.col(draw) > 0)
    copies = copies.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(draw))))
    mixed = copies.withColumn(order, F.xxhash64(F.lit(seed + 1), F.col(draw), F.col(copy), F.col("doc_id"), F.col("text")))
    out = docs.columns + ([copy] if copy_column else [])
    return mixed.select(*out, order).repartition(order).sortWithinPartitions(order).select(*out)
