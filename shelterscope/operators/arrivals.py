"""Shelter edges, per-vehicle summaries and the keep-arrived filter.

A vehicle counts as arrived when its last logged link (greatest seq, then
enterTime, then linkID) is a shelter edge.  Passing over a shelter edge
mid-route does not count.  Vehicles are always keyed by
(state_id, policy_id, vehID): the same vehicle number recurs in every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import clean_edge_id, edge_as_link
from ..functions.ordering import is_packable, packed_row, plain_row, unpacked
from ..session import broadcast_if_small
from ..sources.runs import KEY, counted_rows, run_catalog

VEHICLE = [*KEY, "vehID"]


def terminal_links(edges: DataFrame) -> DataFrame:
    """Distinct cleaned shelter edge ids with how often each is listed and by which shelters."""
    cleaned = edges.where(F.col("edge_id").isNotNull()).select(
        clean_edge_id("edge_id").alias("edge_id"), "shelter_id"
    )
    return cleaned.groupBy("edge_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.array_sort(F.collect_set("shelter_id")).alias("shelter_ids"),
    )


def terminal_link_shelters(edges: DataFrame) -> DataFrame:
    """Distinct (link_id, shelter_id) pairs for edges that name a numeric link."""
    link = edge_as_link(clean_edge_id("edge_id"))
    return (
        edges.select(link.alias("link_id"), "shelter_id")
        .where(F.col("link_id").isNotNull())
        .distinct()
    )


def terminal_link_ids(edges: DataFrame) -> DataFrame:
    """Distinct BIGINT link ids at which a vehicle counts as arrived."""
    return terminal_link_shelters(edges).select("link_id").distinct()


def vehicle_summaries(rows: DataFrame, keys=tuple(VEHICLE)) -> DataFrame:
    """One row per vehicle (``keys``, by default state_id, policy_id, vehID), in one hash aggregate.

    depart/arrive are min enterTime / max leaveTime, links counts rows
    (repeats included), max_seq is the greatest seq and last_link the link of
    the last row.  Rows with values too large for the packed order, or negative
    ones, are ranked apart; the filter for them reaches the scan, which
    skips files without such values.
    """
    vehicles = rows.groupBy(*keys).agg(
        F.min("enterTime").alias("depart"),
        F.max("leaveTime").alias("arrive"),
        F.count(F.lit(1)).alias("links"),
        F.max("seq").alias("max_seq"),
        F.max(packed_row()).alias("_packed"),
    )
    last_first = Window.partitionBy(*keys).orderBy(F.desc("_plain"))
    others = rows.where(~is_packable()).select(*keys, plain_row().alias("_plain"))
    others = others.withColumn("_place", F.row_number().over(last_first)).where("_place = 1").drop("_place")
    return (
        vehicles.join(others, list(keys), "left")
        .withColumn("last_link", F.greatest(unpacked("_packed"), F.col("_plain"))["linkID"])
        .drop("_packed", "_plain")
    )


def mark_arrived(vehicles: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``arrived``: the vehicle's last link is a shelter edge.

    The shelter edge list is typed by hand and tiny; it is broadcast after a
    row-count check, so the per-vehicle side is never shuffled for this join.
    """
    terminals = broadcast_if_small(
        terminal_link_ids(edges).withColumn("is_terminal", F.lit(True)), bound=edges
    )
    joined = vehicles.join(terminals, vehicles["last_link"] == terminals["link_id"], "left")
    return joined.withColumn("arrived", F.coalesce(F.col("is_terminal"), F.lit(False))).drop(
        "link_id", "is_terminal"
    )


def healthy_vehicles(
    trajectories: DataFrame, files: DataFrame, edges: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Vehicle summaries of counted, non-failed runs with the ``arrived`` flag.

    ``catalog`` is :func:`~shelterscope.sources.runs.run_catalog` of the
    inputs when the caller already has it.
    """
    return mark_arrived(vehicle_summaries(counted_rows(trajectories, files, catalog)), edges)


def vehicle_last_link(trajectories: DataFrame, files: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vehicle of counted, non-failed runs: last seq, last link and whether it is a shelter edge."""
    return healthy_vehicles(trajectories, files, edges).select(
        *VEHICLE,
        F.col("max_seq").alias("last_seq"),
        "last_link",
        "arrived",
    )


def vehicle_trips(trajectories: DataFrame, files: DataFrame, edges: DataFrame) -> DataFrame:
    """Per arrived vehicle: depart, arrive, travel time, route length (rows) and greatest seq."""
    return (
        healthy_vehicles(trajectories, files, edges)
        .where("arrived")
        .select(
            *VEHICLE,
            "depart",
            "arrive",
            (F.col("arrive") - F.col("depart")).alias("travel_time"),
            "links",
            "max_seq",
        )
    )


def keep_arrived(trajectories: DataFrame, files: DataFrame, edges: DataFrame) -> DataFrame:
    """Every logged row (repeats included) of each arrived vehicle of a counted, non-failed run.

    The arrived vehicles are found with the per-vehicle hash aggregate, then
    the counted rows are semi-joined on the full vehicle key (never vehID
    alone), so a vehicle number arriving in one scenario keeps no rows of
    another.  Applying it to its own output changes nothing.
    """
    catalog = run_catalog(trajectories, files)
    arrived = healthy_vehicles(trajectories, files, edges, catalog).where("arrived").select(*VEHICLE)
    rows = counted_rows(trajectories, files, catalog)
    return rows.join(arrived, VEHICLE, "left_semi").select(
        *KEY, "vehID", "linkID", "seq", "enterTime", "leaveTime"
    )
