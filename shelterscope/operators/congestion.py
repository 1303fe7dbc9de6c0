"""When the fleet is safe, which shelters run over, and where vehicles lose time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_if_small
from ..sources.runs import KEY, LOG_COLUMNS, counted_rows, run_catalog
from ..sources.tables import SHELTERS
from .arrivals import healthy_vehicles, terminal_link_shelters

CLEARED_PERCENT = (25, 50, 75, 90)

# Size of the logs whose rows one task sorts for the link loads: about half a million rows, at some 300 bytes each.
LOG_BYTES_PER_TASK = 16_000_000


def _arrivals_by_time(vehicles: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and arrival second, the vehicles that have arrived by then (``so_far``).

    The window runs over distinct seconds, which the simulated time bounds.
    """
    counted = vehicles.groupBy(*keys, "arrive").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("so_far", F.sum("n").over(Window.partitionBy(*keys).orderBy("arrive")))


def _time_of(nth: Column) -> Column:
    """Arrival time of the ``nth`` vehicle; NULL if fewer arrived or ``nth`` is below 1."""
    return F.min(F.when((nth >= 1) & (F.col("so_far") >= nth), F.col("arrive")))


def clearance_times(trajectories: DataFrame, files: DataFrame, edges: DataFrame, states: DataFrame) -> DataFrame:
    """Per scenario and share of the fleet, when that share had reached a shelter (NULL: never)."""
    catalog = run_catalog(trajectories, files)
    percent = F.explode(F.array(*[F.lit(p) for p in CLEARED_PERCENT])).alias("pct")
    needed = F.ceil(F.col("pct") * F.col("N_total") / F.lit(100)).cast("bigint")
    wanted = (
        catalog.where(~F.col("failed"))
        .select(*KEY)
        .join(states.select("state_id", "N_total"), "state_id")
        .select(*KEY, "N_total", percent)
        .select(*KEY, "pct", needed.alias("n_needed"))
    )
    arrived = healthy_vehicles(trajectories, files, edges, catalog).where("arrived")
    return (
        wanted.join(_arrivals_by_time(arrived, KEY), KEY, "left")
        .groupBy(*KEY, "pct", "n_needed")
        .agg(_time_of(F.col("n_needed")).cast("bigint").alias("clear_time"))
    )


def shelter_overflow(trajectories: DataFrame, files: DataFrame, edges: DataFrame) -> DataFrame:
    """Per scenario and shelter: arrived vehicles, capacity, vehicles too many, and when it was full."""
    catalog = run_catalog(trajectories, files)
    links = broadcast_if_small(terminal_link_shelters(edges), bound=edges)
    arrived = healthy_vehicles(trajectories, files, edges, catalog).where("arrived")
    housed = arrived.join(links, F.col("last_link") == F.col("link_id"))
    by_time = _arrivals_by_time(housed, [*KEY, "shelter_id"])
    capacity = edges.groupBy("shelter_id").agg(F.max("capacity_vehicles").alias("capacity"))
    shelter = F.explode(F.array(*[F.lit(s).cast("bigint") for s in SHELTERS])).alias("shelter_id")
    scenarios = catalog.where(~F.col("failed")).select(*KEY, shelter)
    count = F.coalesce(F.max("so_far"), F.lit(0)).cast("bigint")
    return (
        scenarios.join(broadcast_if_small(capacity, bound=edges), "shelter_id", "left")
        .join(by_time, [*KEY, "shelter_id"], "left")
        .groupBy(*KEY, "shelter_id", "capacity")
        .agg(count.alias("arrived_vehicles"), _time_of(F.col("capacity")).cast("bigint").alias("full_at"))
        .select(
            *KEY,
            "shelter_id",
            "arrived_vehicles",
            "capacity",
            F.when(F.col("capacity").isNotNull(), F.greatest(F.col("arrived_vehicles") - F.col("capacity"), F.lit(0)))
            .cast("bigint")
            .alias("overflow"),
            "full_at",
        )
    )


def policy_bottlenecks(trajectories: DataFrame, files: DataFrame, k: int = 10) -> DataFrame:
    """Per policy, the ``k`` links with the most time lost against the link's fastest traversal.

    Log lines written twice count once.  Times are summed where the rows are
    before they meet per policy and link, so a busy link is no hot key.
    """
    # A scenario has one counted file, so its two ids stand for the long file name.  Rows are shuffled before
    # repeated ones are looked for: hardly any repeat, so doing it where they are read would only fill memory.
    rows = counted_rows(trajectories, files).select(*KEY, *LOG_COLUMNS).repartition(*KEY, "linkID").distinct()
    per_link = rows.groupBy("policy_id", "linkID").agg(
        F.count(F.lit(1)).alias("n_traversals"),
        F.sum(F.col("leaveTime") - F.col("enterTime")).alias("time"),
        F.min(F.col("leaveTime") - F.col("enterTime")).alias("fastest"),
    )
    free = F.min("fastest").over(Window.partitionBy("linkID"))  # a row per policy
    delay = per_link.withColumn("free_time", free).withColumn(
        "delay_total", F.col("time") - F.col("n_traversals") * F.col("free_time")
    )
    rank = F.row_number().over(Window.partitionBy("policy_id").orderBy(F.desc("delay_total"), "linkID"))
    return (
        delay.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select(
            "policy_id",
            "rank",
            "linkID",
            "n_traversals",
            "free_time",
            "delay_total",
            (F.col("delay_total") / F.col("n_traversals")).alias("delay_mean"),
        )
    )


def peak_link_load(trajectories: DataFrame, files: DataFrame) -> DataFrame:
    """Per scenario and link, the most vehicles on it at one second, the first such second, and all its vehicles.

    A vehicle is on a link from ``enterTime`` until just before ``leaveTime``.
    Of each row only the time that the vehicle's earlier rows for the link leave
    free counts, so repeated and overlapping rows change nothing.  The rows are
    shuffled once, by scenario and link, which all steps share; a scenario's fleet
    bounds those of its busiest link.  The number of partitions follows the size of
    the logs: shuffled rows are packed so well that partitions merged by their size
    would be too large to sort in memory.
    """
    link = [*KEY, "linkID"]
    earlier = Window.partitionBy(*link, "vehID").orderBy("enterTime", "leaveTime").rowsBetween(Window.unboundedPreceding, -1)
    log_bytes = files.agg(F.sum("n_bytes")).first()[0] or 0
    partitions = max(files.sparkSession.sparkContext.defaultParallelism, -(-log_bytes // LOG_BYTES_PER_TASK))
    stays = (
        counted_rows(trajectories, files)
        .where("leaveTime > enterTime")
        .select(*link, "vehID", "enterTime", "leaveTime")
        .repartition(partitions, *link)
        .withColumn("left", F.max("leaveTime").over(earlier))
        .withColumn("start", F.greatest("enterTime", "left"))
        .where("start < leaveTime")
    )
    change = lambda second, by, new: F.struct(F.col(second).alias("second"), F.lit(by).alias("by"), new.alias("new"))
    changes = F.inline(F.array(change("start", 1, F.col("left").isNull().cast("int")), change("leaveTime", -1, F.lit(0))))
    # The frame ends with the last change of the same second, so each change sees the load after all of them.
    by_second = Window.partitionBy(*link).orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        stays.select(*link, changes)
        .withColumn("load", F.sum("by").over(by_second))
        .groupBy(*link)
        .agg(F.max(F.struct("load", (-F.col("second")).alias("before"))).alias("peak"), F.sum("new").alias("n_vehicles"))
        .select(*link, F.col("peak.load").alias("peak_vehicles"), (-F.col("peak.before")).alias("peak_at"), "n_vehicles")
    )
