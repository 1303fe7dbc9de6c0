"""Reports that combine simulated outcomes with planned allocations and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.arrivals import healthy_vehicles, terminal_link_shelters
from ..operators.features import distance_features
from ..session import broadcast_if_small
from ..sources.runs import KEY, run_catalog
from ..sources.tables import SHELTERS


def policy_summary(metrics: DataFrame) -> DataFrame:
    """Per policy, how its simulated (counted, non-failed) scenarios fared across states."""
    m = metrics.where(F.col("n_evac_arrived").isNotNull())
    return m.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("n_scenarios"),
        F.avg("arrival_rate").alias("mean_arrival_rate"),
        F.avg("tt_mean").alias("mean_tt_mean"),
        F.avg("links_mean").alias("mean_links_mean"),
        F.min("arrival_rate").alias("worst_arrival_rate"),
    )


def best_policy_per_state(metrics: DataFrame) -> DataFrame:
    """Per state, the simulated policy with the smallest links_mean (ties: smaller policy_id)."""
    m = metrics.where(F.col("links_mean").isNotNull())
    best = m.groupBy("state_id").agg(
        F.min(F.struct("links_mean", "policy_id", "arrival_rate")).alias("b"),
        F.count(F.lit(1)).alias("n_policies"),
    )
    return best.select(
        "state_id",
        F.col("b.policy_id").alias("policy_id"),
        F.col("b.links_mean").alias("links_mean"),
        F.col("b.arrival_rate").alias("arrival_rate"),
        "n_policies",
    )


def tradeoff_table(metrics: DataFrame, alloc: DataFrame, dist: DataFrame) -> DataFrame:
    """Per simulated scenario: mean assigned distance against mean route length and arrivals."""
    d = distance_features(alloc, dist, validate=False).select(*KEY, "dist_to_assigned_shelter_mean")
    m = metrics.where(F.col("links_mean").isNotNull()).select(*KEY, "links_mean", "n_evac_arrived")
    return m.join(d, KEY, "left").select(*KEY, "dist_to_assigned_shelter_mean", "links_mean", "n_evac_arrived")


def shelter_arrivals(
    trajectories: DataFrame, files: DataFrame, edges: DataFrame, alloc: DataFrame
) -> DataFrame:
    """Per healthy counted scenario and shelter 0-5: vehicles that reached it against vehicles sent.

    Arrivals are attributed through the (link, shelter) edge list, broadcast
    after a size check; an edge listed for two shelters counts for both.
    """
    catalog = run_catalog(trajectories, files)
    vehicles = healthy_vehicles(trajectories, files, edges, catalog).where("arrived")
    pairs = broadcast_if_small(terminal_link_shelters(edges), bound=edges)
    reached = (
        vehicles.join(pairs, vehicles["last_link"] == pairs["link_id"])
        .groupBy(*KEY, "shelter_id")
        .agg(F.count(F.lit(1)).alias("arrived_vehicles"))
    )
    planned = (
        alloc.where(F.col("assigned_vehicles").isNotNull())
        .groupBy(*KEY, "shelter_id")
        .agg(F.sum("assigned_vehicles").alias("assigned_vehicles"))
    )
    shelters = F.explode(F.array(*[F.lit(s).cast("bigint") for s in SHELTERS])).alias("shelter_id")
    base = catalog.where(~F.col("failed")).select(*KEY, shelters)
    out = base.join(reached, [*KEY, "shelter_id"], "left").join(planned, [*KEY, "shelter_id"], "left")
    arrived = F.coalesce("arrived_vehicles", F.lit(0)).cast("bigint")
    assigned = F.coalesce("assigned_vehicles", F.lit(0.0)).cast("double")
    return out.select(
        *KEY,
        "shelter_id",
        arrived.alias("arrived_vehicles"),
        assigned.alias("assigned_vehicles"),
        F.when(assigned != 0, arrived / assigned).alias("arrived_share_of_assigned"),
    )
