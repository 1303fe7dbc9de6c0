"""Scenario metrics maintained by a Structured Streaming query over finished output files.

Both the trajectory rows and the file manifest arrive as file streams.  The
two streams are mapped to one schema and unioned into a single query whose
``foreachBatch`` handler

1. stores the batch's rows and manifest entries under ``bronze/.../batch=<id>``
   (overwritten on a replay of the same batch, so nothing is appended twice),
2. runs the incremental refresh over everything stored so far, forcing the
   scenarios whose rows arrived in this batch to be recomputed.

The streaming checkpoint records which source files each batch covered, so a
restarted query resumes at the first unfinished batch; the refresh commit log
makes the table update itself idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import run_key
from ..sources.tables import TABLE_SCHEMAS
from .refresh import refresh_metrics, stored_metrics


def _ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in TABLE_SCHEMAS[name])


def run_metrics_stream(
    spark: SparkSession,
    rows_source: str,
    files_source: str,
    edges: DataFrame,
    states: DataFrame,
    policies: DataFrame,
    state_path: str,
    checkpoint_location: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start (and with ``available_now`` run to completion) the metrics stream; returns the query."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.schema(_ddl("trajectories")).parquet(rows_source).withColumn("kind", F.lit("rows"))
    files = spark.readStream.schema(_ddl("trajectory_files")).parquet(files_source).withColumn("kind", F.lit("file"))
    events = rows.unionByName(files, allowMissingColumns=True)
    row_cols = [c for c, _ in TABLE_SCHEMAS["trajectories"]]
    file_cols = [c for c, _ in TABLE_SCHEMAS["trajectory_files"]]

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        rows = b.where("kind = 'rows'")
        # Rows are stored in the order they came in: a folder per scenario would have every task sort all
        # of its rows.  A refresh skips parts without the files it recomputes by their src_file statistics.
        rows.select(*row_cols).write.mode("overwrite").parquet(f"{state_path}/bronze/rows/batch={batch_id}")
        b.where("kind = 'file'").select(*file_cols).write.mode("overwrite").parquet(
            f"{state_path}/bronze/files/batch={batch_id}"
        )
        s, p = run_key("src_file")
        touched = rows.select("src_file").distinct().select(s.alias("state_id"), p.alias("policy_id")).where(
            F.col("state_id").isNotNull()
        ).distinct()
        # Declared schemas, as either kind may arrive before there is anything of the other.
        # Batches stored in a folder per scenario, as older versions did, are read along with the others.
        every_file = spark.read.schema(_ddl("trajectories")).option("recursiveFileLookup", "true")
        all_rows = every_file.parquet(f"{state_path}/bronze/rows")
        all_files = spark.read.schema(_ddl("trajectory_files")).parquet(f"{state_path}/bronze/files").select(*file_cols)
        refresh_metrics(f"{state_path}/gold", all_rows, all_files, edges, states, policies, touched)
        b.unpersist()

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def streamed_metrics(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The metrics table the stream maintains."""
    return stored_metrics(spark, f"{state_path}/gold")
