"""Scenario features from demand states, policies, allocations and distances.

All features are keyed by scenario (state_id, policy_id) or by one of its
parts.  Allocation tables are long (scenario x zone x shelter); they are
aggregated before any join, and pivots use explicit domains so the schema
does not depend on which pairs happen to occur.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import entropy, gini, max_share
from ..session import broadcast_if_small
from ..sources.policy_files import read_policy_shares
from ..sources.tables import SHELTER_COLUMNS, SHELTERS, ZONE_COLUMNS, ZONES

KEY = ["state_id", "policy_id"]

# Compass sectors: sector i groups zones i, i+8, i+16 and i+24.
SECTOR_NAMES = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


# ---------------------------------------------------------------- policies


def policy_features(policies: DataFrame) -> DataFrame:
    """Every policy column copied as ``policy_{column}``, values unchanged, keyed by policy_id.

    The table holds one row per policy, so this is a projection: no shuffle.
    """
    return policies.select(
        F.col("policy_id").cast("bigint").alias("policy_id"),
        *[F.col(c).alias(f"policy_{c}") for c in policies.columns if c != "policy_id"],
    )


def policy_shares_long(policies: DataFrame) -> DataFrame:
    """Unpivot shelter0 ... shelter5 into (policy_id, shelter_id, ratio)."""
    long = policies.unpivot("policy_id", list(SHELTER_COLUMNS), "shelter", "ratio")
    return long.select(
        "policy_id",
        F.regexp_extract("shelter", r"(\d+)$", 1).cast("bigint").alias("shelter_id"),
        F.col("ratio").cast("double").alias("ratio"),
    )


def policy_share_stats_long(shares: DataFrame, value: str = "ratio") -> DataFrame:
    """Per policy from a long (policy_id, shelter_id, value) table: mean share per shelter,
    entropy and largest share over the six shelters (missing shelters count as 0).

    ``value`` names the column that holds the shares.
    """
    wide = shares.groupBy("policy_id").pivot("shelter_id", list(SHELTERS)).agg(F.avg(value))
    cols = [F.col(str(s)) for s in SHELTERS]
    x = F.array(*[F.coalesce(c, F.lit(0.0)) for c in cols])
    return wide.select(
        F.col("policy_id").cast("bigint").alias("policy_id"),
        *[F.col(str(s)).alias(f"policy_shelter_ratio_{s}") for s in SHELTERS],
        entropy(x).alias("policy_ratio_entropy"),
        max_share(x).alias("policy_ratio_max_share"),
    )


def policy_share_stats(policies: DataFrame) -> DataFrame:
    """Per policy of the wide policy table: shelter shares and how concentrated they are."""
    return policy_share_stats_long(policy_shares_long(policies))


def policies_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Per policy of a planners' CSV file, wide or long: its note, shelter shares and how concentrated they are."""
    shares = read_policy_shares(spark, path)
    notes = shares.groupBy("policy_id").agg(F.max("note").alias("note"))
    return notes.join(policy_share_stats_long(shares), "policy_id")


# -------------------------------------------------------------- allocations


def whole_vehicles(c: str = "assigned_vehicles"):
    """Planned vehicles as a whole number: NULL and NaN as 0, fractions truncated."""
    d = F.col(c).cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0)).cast("bigint")


def alloc_features(alloc: DataFrame) -> DataFrame:
    """Per scenario: whole vehicles per shelter, spread of the six loads, and zone load statistics.

    Two aggregation levels: (scenario, zone) first, whose output is at most 32
    rows per scenario, then scenario.  Shelter ids outside 0-5 count towards
    zone totals but not towards shelter loads.
    """
    v = whole_vehicles()
    per_zone = alloc.groupBy(*KEY, "zone32_id").agg(
        F.sum(v).alias("zone_total"),
        *[F.sum(F.when(F.col("shelter_id") == s, v).otherwise(F.lit(0))).alias(f"s{s}") for s in SHELTERS],
    )
    per_scn = per_zone.groupBy(*KEY).agg(
        *[F.sum(f"s{s}").alias(f"alloc_shelter_{s}_veh") for s in SHELTERS],
        F.avg("zone_total").alias("alloc_zone_mean"),
        F.coalesce(F.stddev_samp("zone_total"), F.lit(0.0)).alias("alloc_zone_std"),
        F.max("zone_total").cast("double").alias("alloc_zone_max"),
        F.min("zone_total").cast("double").alias("alloc_zone_min"),
    )
    x = F.array(*[F.col(f"alloc_shelter_{s}_veh").cast("double") for s in SHELTERS])
    total = reduce(lambda a, b: a + b, [F.col(f"alloc_shelter_{s}_veh") for s in SHELTERS])
    return per_scn.select(
        *[F.col(k).cast("bigint").alias(k) for k in KEY],
        *[F.col(f"alloc_shelter_{s}_veh").cast("bigint").alias(f"alloc_shelter_{s}_veh") for s in SHELTERS],
        entropy(x).alias("alloc_shelter_entropy"),
        gini(x).alias("alloc_shelter_gini"),
        max_share(x).alias("alloc_shelter_max_share"),
        total.cast("bigint").alias("alloc_total_assigned"),
        "alloc_zone_mean",
        F.when(F.isnan("alloc_zone_std"), F.lit(0.0)).otherwise(F.col("alloc_zone_std")).alias("alloc_zone_std"),
        "alloc_zone_max",
        "alloc_zone_min",
    )


def allocation_vs_policy(alloc: DataFrame, policies: DataFrame) -> DataFrame:
    """Per scenario and shelter 0-5: planned share of vehicles against the policy's share."""
    w = F.col("assigned_vehicles")
    sums = alloc.groupBy(*KEY).agg(
        F.sum(w).alias("T"),
        *[F.sum(F.when(F.col("shelter_id") == s, w)).alias(f"a{s}") for s in SHELTERS],
    )
    shares = F.stack(
        F.lit(len(SHELTERS)),
        *[x for s in SHELTERS for x in (F.lit(s).cast("bigint"), F.col(f"a{s}"))],
    ).alias("shelter_id", "a")
    long = sums.select(*KEY, "T", shares)
    pol = policy_shares_long(policies).withColumnRenamed("ratio", "policy_share")
    assigned = F.when(F.col("T") != 0, F.coalesce(F.col("a"), F.lit(0.0)) / F.col("T"))
    return long.join(pol, ["policy_id", "shelter_id"], "left").select(
        F.col("state_id").cast("bigint").alias("state_id"),
        F.col("policy_id").cast("bigint").alias("policy_id"),
        "shelter_id",
        assigned.alias("assigned_share"),
        "policy_share",
        (assigned - F.col("policy_share")).alias("gap"),
    )


def allocation_zones(states: DataFrame) -> list[int]:
    """Zones that hold demand in any state (a 32-value aggregate read on the driver)."""
    row = states.agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ZONE_COLUMNS]).first()
    return [z for z, c in zip(ZONES, ZONE_COLUMNS) if row[c]]


def pair_label(zone, shelter) -> str:
    """Column name of the vehicles sent from a zone to a shelter."""
    return f"al_{zone}_to_{shelter}"


def allocation_matrix(alloc: DataFrame, zones, shelters=SHELTERS) -> DataFrame:
    """Per scenario: summed vehicles for every zone-to-shelter pair of the given domains, 0 if none.

    A pivot with an explicit value list is one aggregate with conditional sums.
    """
    labels = [pair_label(z, s) for z in zones for s in shelters]
    lab = F.format_string("al_%d_to_%d", F.col("zone32_id"), F.col("shelter_id"))
    w = F.coalesce(F.col("assigned_vehicles"), F.lit(0.0))
    wide = (
        alloc.select(*KEY, lab.alias("pair"), w.alias("w"))
        .groupBy(*KEY)
        .pivot("pair", labels)
        .agg(F.sum("w"))
    )
    return wide.selectExpr(
        *[f"CAST({k} AS BIGINT) AS {k}" for k in KEY],
        *[f"coalesce({c}, 0D) AS {c}" for c in labels],
    )


# ---------------------------------------------------------------- distances


def distances_long(dist: DataFrame) -> DataFrame:
    """Unpivot the zone x shelter distance table to (zone32_id, shelter_id, distance)."""
    long = dist.unpivot("zone32_id", list(SHELTER_COLUMNS), "shelter", "distance")
    return long.select(
        F.col("zone32_id").cast("bigint").alias("zone32_id"),
        F.regexp_extract("shelter", r"(\d+)$", 1).cast("bigint").alias("shelter_id"),
        F.col("distance").cast("double").alias("distance"),
    )


def unmatched_zones(alloc: DataFrame, dist: DataFrame) -> DataFrame:
    """Allocated zones without a full row of six shelter distances."""
    nulls = reduce(
        lambda a, b: a + b, [F.when(F.col(c).isNull(), 1).otherwise(0) for c in SHELTER_COLUMNS]
    )
    d = dist.select(F.col("zone32_id").cast("bigint").alias("zone32_id"), nulls.alias("n_null"), F.lit(True).alias("has_row"))
    counts = alloc.groupBy(F.col("zone32_id").cast("bigint").alias("zone32_id")).agg(
        F.count(F.lit(1)).alias("n_alloc_rows")
    )
    j = counts.join(d, "zone32_id", "left")
    missing = F.col("has_row").isNull()
    return j.where(missing | (F.col("n_null") > 0)).select(
        "zone32_id",
        "n_alloc_rows",
        missing.alias("missing_row"),
        F.when(missing, F.lit(6)).otherwise(F.col("n_null")).cast("bigint").alias("n_null_distances"),
    )


class UnmatchedZonesError(ValueError):
    """Allocated zones lack distances to some shelter."""


def check_distances(alloc: DataFrame, dist: DataFrame, examples: int = 10) -> None:
    """Raise, listing up to ``examples`` zones, when an allocated zone lacks a distance.

    Reads at most ``examples`` rows on the driver.
    """
    bad = unmatched_zones(alloc, dist).orderBy("zone32_id").limit(examples).collect()
    if bad:
        listed = ", ".join(
            f"zone {r.zone32_id} ({'no distance row' if r.missing_row else f'{r.n_null_distances} NULL distances'})"
            for r in bad
        )
        raise UnmatchedZonesError(f"allocated zones without all six shelter distances: {listed}")


def distance_features(alloc: DataFrame, dist: DataFrame, validate: bool = True) -> DataFrame:
    """Per scenario: vehicles assigned and their mean distance to the assigned shelter, overall and per shelter.

    One conditional aggregate computes the overall and six per-shelter means
    in a single pass.  The distance table (32 zones x 6 shelters) is joined in
    long form and broadcast by Spark.
    """
    if validate:
        check_distances(alloc, dist)
    rows = alloc.where(F.col("assigned_vehicles").isNotNull()).select(
        *KEY,
        F.col("zone32_id").cast("bigint").alias("zone32_id"),
        F.col("shelter_id").cast("bigint").alias("shelter_id"),
        F.col("assigned_vehicles").cast("double").alias("w"),
    )
    j = rows.join(broadcast_if_small(distances_long(dist), bound=dist.count() * len(SHELTERS)),
                  ["zone32_id", "shelter_id"], "left")
    wd = F.col("w") * F.col("distance")
    out = j.groupBy(*KEY).agg(
        F.sum("w").alias("sw"),
        F.sum(wd).alias("swd"),
        *[F.sum(F.when(F.col("shelter_id") == s, F.col("w"))).alias(f"sw{s}") for s in SHELTERS],
        *[F.sum(F.when(F.col("shelter_id") == s, wd)).alias(f"swd{s}") for s in SHELTERS],
    )

    def mean(num, den):
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return out.select(
        *[F.col(k).cast("bigint").alias(k) for k in KEY],
        F.col("sw").alias("total_assigned"),
        mean("swd", "sw").alias("dist_to_assigned_shelter_mean"),
        *[mean(f"swd{s}", f"sw{s}").alias(f"dist_to_shelter{s}_mean") for s in SHELTERS],
    )


# ------------------------------------------------------------------- states


def sector_totals(states: DataFrame) -> DataFrame:
    """Per state: vehicles in each of the eight compass sectors (NULL zones count as 0).

    Sector i sums zones i, i + 8, i + 16 and i + 24; the projection is sent as
    SQL text in one call.
    """
    def total(i: int) -> str:
        return " + ".join(f"coalesce(zone{i + 8 * k}, 0)" for k in range(4))

    return states.selectExpr(
        "CAST(state_id AS BIGINT) AS state_id",
        *[f"CAST({total(i)} AS BIGINT) AS sector_{name}_total" for i, name in enumerate(SECTOR_NAMES)],
    )


def state_zone_alloc(states: DataFrame) -> DataFrame:
    """Per state: the vehicles in each zone as ``state_zone{z}_alloc`` (NULL if every value is NULL)."""
    return states.groupBy(F.col("state_id").cast("bigint").alias("state_id")).agg(
        *[F.expr(f"CAST(sum({c}) AS BIGINT) AS state_zone{z}_alloc") for z, c in zip(ZONES, ZONE_COLUMNS)]
    )


STATE_STATS = ("sum", "mean", "std", "max", "min")


def state_features(states: DataFrame, columns: list[str]) -> DataFrame:
    """Per state: sum, mean, sample std, max and min of each of ``columns``.

    Works for the wide table (one row per state) and for long tables (one row
    per state and zone).  Results are named ``state_{column}_{stat}``; the std of
    a single row and the sum of NULLs are 0.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        stats = (F.coalesce(F.sum(x), F.lit(0.0)), F.avg(x), F.coalesce(F.stddev_samp(x), F.lit(0.0)), F.max(x), F.min(x))
        aggs += [stat.alias(f"state_{c}_{name}") for name, stat in zip(STATE_STATS, stats)]
    return states.groupBy(F.col("state_id").cast("bigint").alias("state_id")).agg(*aggs)
