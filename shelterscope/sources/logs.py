"""Read raw simulator trajectory logs (CSV files) into the trajectory tables.

Spark's CSV reader binds a schema by position, so files whose header lists
the columns in another order would be silently mixed.  Here every line is
read as text cells, each file's header line is located (it is the line that
names the columns), and cells are picked by the position its header gives.
Files are listed with their size and modification time to form the file
manifest, including header-only files, which have no data rows.

A log is readable as a whole or not at all: one cell that is no whole number
makes its run a failed one (``log_catalog``), and the other logs go on.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small, cut_lineage, stored
from .runs import KEY, LOG_COLUMNS, counted_files

BOM = "\ufeff"
# A comma with an even number of quotes after it stands between two cells.
_CELL_END = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def name_below(path: str, root: str) -> Column:
    """The path of a file below the folder ``root``."""
    plain = F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))
    return F.substring_index(plain, root.rstrip("/") + "/", -1)


def read_log_manifest(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """(src_file, n_bytes, written_at) for every file under ``root`` matching ``glob``."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return listed.select(
        F.col("path").alias("src_file"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("written_at"),
    )


def read_trajectory_logs(
    spark: SparkSession, root: str, glob: str = "*.csv", below_root: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Rows (src_file, vehID, linkID, seq, enterTime, leaveTime) and per-file parse problems.

    ``src_file`` is a file's full path, or with ``below_root`` its path below ``root``.
    The logs are read twice: for their headers, and to parse the lines into a
    table in the shared checkpoint folder.  Rows and problems both come from there.

    Lines may hold any number of cells.  A cell that holds no whole number is
    NULL in the rows; a file with such cells is listed in the problems table
    (src_file, reason).  A file whose header lacks one of the five columns, or
    that has lines but no header, is listed there too and contributes no rows.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select("value", F.col("_metadata.file_path").alias("src_file"))
        .where(F.trim("value") != "")
    )
    clean = lambda c: F.regexp_replace(F.trim(F.regexp_replace(c, f"[{BOM}\r]", "")), '^"|"$', "")
    # Most lines hold nothing to clean, and then a plain split gives the same cells far faster.
    plain = F.transform(F.split("value", ","), lambda c: F.trim(c))
    special = F.greatest(*[F.col("value").contains(c) for c in ('"', "\r", BOM)])
    cells = F.when(special, F.transform(F.split("value", _CELL_END), clean)).otherwise(plain)
    lines = raw.select("src_file", cells.alias("cells"))
    is_header = F.arrays_overlap("cells", F.array(*[F.lit(c) for c in LOG_COLUMNS]))
    headers = lines.groupBy("src_file").agg(
        *[F.max(F.when(is_header, F.array_position("cells", c))).alias(f"p_{c}") for c in LOG_COLUMNS]
    )
    missing = F.concat_ws(", ", *[F.when(F.coalesce(F.col(f"p_{c}"), F.lit(0)) == 0, F.lit(c)) for c in LOG_COLUMNS])
    name = name_below("src_file", root) if below_root else F.col("src_file")
    headers = cut_lineage(headers.withColumns({"missing": missing, "name": name}))
    header_ok = broadcast_if_small(headers.where(F.col("missing") == "").drop("missing"))
    data = lines.where(~is_header).join(header_ok, "src_file")
    picked = {c: F.get("cells", F.col(f"p_{c}").cast("int") - 1) for c in LOG_COLUMNS}
    whole = {c: F.when(picked[c].rlike(r"^[+-]?\d+$"), picked[c].try_cast("bigint")) for c in LOG_COLUMNS}
    rows = stored(data.select(F.col("name").alias("src_file"), *[whole[c].alias(c) for c in LOG_COLUMNS]))
    unreadable = rows.where(reduce(or_, [F.col(c).isNull() for c in LOG_COLUMNS])).groupBy("src_file").agg(
        F.format_string("%d rows with a value that is no whole number", F.count(F.lit(1))).alias("reason")
    )
    no_columns = headers.where(F.col("missing") != "").select(
        F.col("name").alias("src_file"), F.concat(F.lit("header lacks columns: "), F.col("missing")).alias("reason")
    )
    return rows, unreadable.unionByName(no_columns)


class NoLogsError(ValueError):
    """No file name says which scenario it belongs to."""


def log_catalog(spark: SparkSession, root: str, files: DataFrame, problems: DataFrame) -> DataFrame:
    """The counted log of each scenario, whether its run ``failed``, and the ``reason``.

    ``files`` lists the logs by their path below ``root``, and ``problems`` names
    those that can't be read.  A counted log that isn't there, or is empty, has
    failed, too.  Without any file name that fits a scenario this is an error.
    """
    counted = counted_files(files).select(*KEY, "src_file")
    if counted.isEmpty():
        raise NoLogsError(f"no file name under {root} ends simrun_<state>_<policy>_trajectory.csv")
    there = read_log_manifest(spark, root, "*_trajectory.csv").select(
        name_below("src_file", root).alias("src_file"), F.lit(True).alias("there")
    )
    reason = F.coalesce("reason", F.when(F.col("there").isNull(), "the log is missing or empty"))
    return (
        counted.join(there, "src_file", "left")
        .join(problems, "src_file", "left")
        .select(*KEY, "src_file", F.lit(0).alias("n_bad_rows"), reason.isNotNull().alias("failed"), reason.alias("reason"))
    )
