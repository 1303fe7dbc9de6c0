"""Per-scenario outcome metrics over arrived vehicles, on the full state x policy grid.

Every (state_id, policy_id) pair of the demand and policy tables gets a row:
no counted file -> every non-key column NULL; a failed run -> keys, src_file,
fleet size and error set, the rest NULL; a run with no rows or no arrivals ->
0 arrived, rate 0 and NULL statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import broadcast_if_small, cut_lineage
from ..sources.logs import log_catalog, read_trajectory_logs
from ..sources.runs import KEY, run_catalog
from .arrivals import healthy_vehicles

# The fourteen per-scenario outcome targets, in table order.
TARGETS = [
    "n_evac_arrived",
    "arrival_rate",
    "tt_mean",
    "tt_median",
    "tt_p90",
    "tt_max",
    "tt_min",
    "depart_mean",
    "arrive_mean",
    "arrive_p90",
    "links_mean",
    "links_p90",
    "maxseq_mean",
    "maxseq_p90",
]
STAT_COLUMNS = TARGETS[2:]
METRIC_COLUMNS = ["state_id", "policy_id", "n_evac_vehicles", *TARGETS, "src_file", "error"]


# Policy ids handed to a task as one array.
GRID_ARRAY_MAX = 100_000


def scenario_grid(states: DataFrame, policies: DataFrame, max_array: int = GRID_ARRAY_MAX) -> DataFrame:
    """Every demand state with every policy, carrying the state's fleet size N_total.

    The distinct policy ids are dealt into arrays of about ``max_array`` ids (a
    single one for the usual short list).  Each state row meets every array by
    its number and explodes it, so no task holds the whole grid of a long list.
    """
    ids = policies.select("policy_id").distinct()
    arrays = -(-policies.count() // max_array) or 1
    number = F.pmod(F.xxhash64("policy_id"), F.lit(arrays)).cast("int").alias("_b")
    dealt = ids.groupBy(number).agg(F.collect_list("policy_id").alias("ids"))
    s = states.select("state_id", "N_total", F.explode(F.sequence(F.lit(0), F.lit(arrays - 1))).alias("_b"))
    return s.join(broadcast_if_small(dealt, max_rows=10, bound=arrays), "_b").select(
        "state_id", "N_total", F.explode("ids").alias("policy_id")
    )


def scenario_outcomes(vehicles: DataFrame) -> DataFrame:
    """Per scenario, statistics over arrived vehicles (one hash/object aggregate).

    ``percentile`` is exact with linear interpolation; its buffer holds one
    count per distinct value, and travel times, arrival times and route
    lengths have few distinct values per scenario however many vehicles run.
    """
    a = vehicles.where("arrived").withColumn("tt", F.col("arrive") - F.col("depart"))
    tt_q = F.percentile("tt", [0.5, 0.9])
    return a.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_arrived"),
        F.avg("tt").alias("tt_mean"),
        tt_q[0].alias("tt_median"),
        tt_q[1].alias("tt_p90"),
        F.max("tt").cast("double").alias("tt_max"),
        F.min("tt").cast("double").alias("tt_min"),
        F.avg("depart").alias("depart_mean"),
        F.avg("arrive").alias("arrive_mean"),
        F.percentile("arrive", 0.9).alias("arrive_p90"),
        F.avg("links").alias("links_mean"),
        F.percentile("links", 0.9).alias("links_p90"),
        F.avg("max_seq").alias("maxseq_mean"),
        F.percentile("max_seq", 0.9).alias("maxseq_p90"),
    )


def assemble_metrics(grid: DataFrame, catalog: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left-join runs and outcomes onto the grid and apply the absent/failed/empty rules.

    A catalog may give the ``reason`` why a run failed.
    """
    told = F.format_string("failed run: %d rows with NULL enterTime or leaveTime", F.col("n_bad_rows"))
    catalog = catalog.withColumn("reason", F.col("reason") if "reason" in catalog.columns else told)
    g = grid.join(catalog.select(*KEY, "src_file", "failed", "reason"), KEY, "left").join(outcomes, KEY, "left")
    has_file = F.col("src_file").isNotNull()
    ok = has_file & ~F.col("failed")
    arrived = F.when(ok, F.coalesce(F.col("n_arrived"), F.lit(0)))
    return g.select(
        F.col("state_id").cast("bigint").alias("state_id"),
        F.col("policy_id").cast("bigint").alias("policy_id"),
        F.when(has_file, F.col("N_total")).cast("bigint").alias("n_evac_vehicles"),
        arrived.cast("bigint").alias("n_evac_arrived"),
        F.when(ok, F.try_divide(arrived.cast("double"), F.col("N_total").cast("double"))).alias(
            "arrival_rate"
        ),
        *[F.when(ok, F.col(c)).cast("double").alias(c) for c in STAT_COLUMNS],
        "src_file",
        F.when(F.col("failed"), F.col("reason")).alias("error"),
    )


def scenario_metrics(
    trajectories: DataFrame,
    files: DataFrame,
    edges: DataFrame,
    states: DataFrame,
    policies: DataFrame,
) -> DataFrame:
    """The per-scenario metrics table keyed by (state_id, policy_id)."""
    catalog = run_catalog(trajectories, files)
    outcomes = scenario_outcomes(healthy_vehicles(trajectories, files, edges, catalog))
    return assemble_metrics(scenario_grid(states, policies), catalog, outcomes)


def metrics_from_logs(root: str, files: DataFrame, edges: DataFrame, states: DataFrame, policies: DataFrame) -> DataFrame:
    """The metrics table from the simulator's CSV logs under ``root``.

    ``files`` lists the logs by their path below ``root``, with the time each
    was written (``written_at``).  The lines are parsed once, into a table in the
    shared checkpoint folder.  A log that can't be read is a failed run with its
    reason as ``error``; it stops no other log.
    """
    spark = files.sparkSession
    rows, problems = read_trajectory_logs(spark, root, "*_trajectory.csv", below_root=True)
    catalog = cut_lineage(log_catalog(spark, root, files, problems))
    outcomes = scenario_outcomes(healthy_vehicles(rows, files, edges, catalog))
    return assemble_metrics(scenario_grid(states, policies), catalog, outcomes)


def retention_report(trajectories: DataFrame, files: DataFrame, edges: DataFrame) -> DataFrame:
    """Per healthy counted run with rows: rows and vehicles in total and kept by the arrived filter.

    One aggregate over the per-vehicle summaries; no row is joined back.
    """
    v = healthy_vehicles(trajectories, files, edges)
    return v.groupBy(*KEY).agg(
        F.sum("links").cast("bigint").alias("rows_total"),
        F.coalesce(F.sum(F.when(F.col("arrived"), F.col("links"))), F.lit(0)).cast("bigint").alias("rows_kept"),
        F.count(F.lit(1)).alias("vehicles_total"),
        F.count_if("arrived").alias("vehicles_arrived"),
    ).withColumn("kept_share", F.col("rows_kept") / F.col("rows_total"))


# Quantile levels reported by the dashboard job and the rank accuracy asked of them.
DASHBOARD_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 1000


def approx_travel_time_quantiles(trajectories: DataFrame, files: DataFrame, edges: DataFrame) -> DataFrame:
    """Per run with arrivals: exact count and approximate travel-time quantiles.

    ``percentile_approx`` keeps a bounded sketch per scenario (rank error
    1/accuracy of n) and merges sketches across tasks, for dashboards that do
    not need the exact statistics of the metrics table.
    """
    a = healthy_vehicles(trajectories, files, edges).where("arrived")
    q = F.percentile_approx(F.col("arrive") - F.col("depart"), DASHBOARD_QUANTILES, QUANTILE_ACCURACY)
    out = a.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_arrived"), q.alias("q"))
    names = [f"tt_q{round(p * 100)}" for p in DASHBOARD_QUANTILES]
    return out.select(*KEY, "n_arrived", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def scenario_preview(metrics: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` scenarios with a counted file in key order, with core metrics."""
    return (
        metrics.where(F.col("src_file").isNotNull())
        .orderBy(*KEY)
        .limit(n)
        .select(*KEY, "n_evac_arrived", "arrival_rate", "tt_mean", "links_mean")
    )
