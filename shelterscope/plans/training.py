"""The wide scenario table used to train and apply surrogates.

Scenario features are built from the planning inputs only (demand states,
policies, allocations, distances), so any (state, policy) pair can be scored
before it is simulated.  Outcomes from the trajectories are joined on as
labels.  Each feature family is aggregated first and joined by key; the
state-level tables (one row per demand state) are small and broadcast by
Spark.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import quoted, zero_filled, zero_if_missing_sql
from ..operators import features as feat
from ..operators.planning import unplanned_allocations
from ..operators.scenario import TARGETS, scenario_grid
from ..sources.tables import SHELTERS, ZONES

KEY = ["state_id", "policy_id"]

# Feature families of the surrogates, in input order, by column-name prefix.
SURROGATE_PREFIXES = ("alloc_", "total_assigned", "dist_", "state_zone", "sector_", "al_")
# The neural preset also reads the policy columns.
MLP_PREFIXES = ("total_assigned", "sector_", "alloc_", "dist_", "policy", "state_zone", "al_")
ROUTE_TARGETS = ["links_mean", "links_p90"]
LINEAR_TARGETS = ["n_evac_arrived", "arrival_rate", "links_mean", "links_p90"]


@dataclass
class PlanningInputs:
    states: DataFrame
    policies: DataFrame
    alloc: DataFrame
    dist: DataFrame


def scenario_features(inp: PlanningInputs, zones=None) -> DataFrame:
    """Per scenario of the allocation table: allocation, distance, state and zone-to-shelter features.

    ``zones`` fixes the zone domain of the ``al_{zone}_to_{shelter}`` columns;
    by default the zones that hold demand in any state.
    """
    zones = list(zones) if zones is not None else feat.allocation_zones(inp.states)
    a = feat.alloc_features(inp.alloc)
    d = feat.distance_features(inp.alloc, inp.dist, validate=False)
    m = feat.allocation_matrix(inp.alloc, zones)
    z = feat.state_zone_alloc(inp.states)
    s = feat.sector_totals(inp.states)
    return a.join(d, KEY, "left").join(m, KEY, "left").join(z, "state_id", "left").join(s, "state_id", "left")


def policy_columns(policies: DataFrame) -> DataFrame:
    """Policy columns and share statistics keyed by policy_id."""
    return feat.policy_features(policies).join(feat.policy_share_stats(policies), "policy_id", "left")


def build_training_table(metrics: DataFrame, inp: PlanningInputs, zones=None) -> DataFrame:
    """One row per scenario of the metrics grid: outcomes, then policy and scenario features."""
    f = scenario_features(inp, zones)
    p = policy_columns(inp.policies)
    return metrics.join(p, "policy_id", "left").join(f, KEY, "left").select(
        *KEY, *[c for c in metrics.columns if c not in KEY],
        *[c for c in p.columns if c != "policy_id"],
        *[c for c in f.columns if c not in KEY],
    )


def select_features(df: DataFrame, prefixes, exclude=()) -> list[str]:
    """Numeric columns whose names start with one of ``prefixes``, in table order."""
    numeric = {"double", "float", "bigint", "int", "smallint", "tinyint"}
    skip = set(exclude) | set(KEY) | set(TARGETS)
    return [
        c
        for c, t in df.dtypes
        if c not in skip and (t in numeric or t.startswith("decimal")) and any(c.startswith(p) for p in prefixes)
    ]


def model_input_matrix(table: DataFrame, prefixes=MLP_PREFIXES, exclude=()) -> DataFrame:
    """The ordered model inputs chosen by prefix, NULL and NaN as 0, keyed by scenario."""
    cols = select_features(table, prefixes, exclude)
    return zero_filled(table, KEY, cols)


def align_features(df: DataFrame, inputs) -> tuple[DataFrame, list[str]]:
    """Bring ``df`` to a model's input list: missing inputs as 0.0, extras dropped, trained order.

    The scenario's keys come first; a key that is an input, too, is not repeated.
    Returns the aligned frame and the list of inputs that were missing.
    """
    present = set(df.columns)
    missing = [c for c in inputs if c not in present]
    keys = [quoted(k) for k in KEY if k in present]
    cols = [
        f"{zero_if_missing_sql(c)} AS {quoted(c)}" if c in present else f"0D AS {quoted(c)}"
        for c in inputs
        if quoted(c) not in keys
    ]
    return df.selectExpr(*keys, *cols), missing


def labelled(metrics: DataFrame) -> DataFrame:
    """Scenarios with a route-length outcome: a counted, healthy run with at least one arrival."""
    return metrics.where(F.col("links_mean").isNotNull())


def training_frame(metrics: DataFrame, inp: PlanningInputs, prefixes=SURROGATE_PREFIXES, zones=None):
    """Labelled scenarios with their features (NULL and NaN as 0) and all outcome columns.

    Returns (frame, feature names).
    """
    f = scenario_features(inp, zones)
    lab = labelled(metrics).select(*KEY, *TARGETS)
    joined = lab.join(f, KEY, "left")
    cols = select_features(joined, prefixes)
    return zero_filled(joined, [*KEY, *TARGETS], cols), cols


def neural_frame(metrics: DataFrame, inp: PlanningInputs, zones=None):
    """The training frame with the policy's own columns and its id as further inputs, text that is no number as 0.

    Returns (frame, feature names).
    """
    frame, cols = training_frame(metrics, inp, SURROGATE_PREFIXES, zones)
    policy = feat.policy_features(inp.policies)
    own = [c for c in policy.columns if c != "policy_id"]
    joined = frame.join(policy, "policy_id", "left")
    return zero_filled(joined, [*KEY, *TARGETS], [*own, *cols]), ["policy_id", *own, *cols]


def grid_features(inp: PlanningInputs, zones=None) -> DataFrame:
    """Every state x policy pair with all planning features, for screening before simulation.

    Pairs that were never planned get the allocation their policy's shares imply.
    """
    zones = list(zones) if zones is not None else feat.allocation_zones(inp.states)
    dealt = unplanned_allocations(inp.states, inp.policies, inp.alloc)
    f = scenario_features(replace(inp, alloc=inp.alloc.select(*dealt.columns).unionByName(dealt)), zones)
    grid = scenario_grid(inp.states, inp.policies).select(*KEY)
    g = grid.join(f, KEY, "left").join(policy_columns(inp.policies), "policy_id", "left")
    return zero_filled(g, KEY, [c for c in g.columns if c not in KEY])
