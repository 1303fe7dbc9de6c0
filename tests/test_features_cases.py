"""Hand-worked feature cases: zone load spread, distance means and compass sectors."""

from __future__ import annotations

import pytest

from shelterscope.operators import features
from shelterscope.sources.tables import SHELTER_COLUMNS, ZONE_COLUMNS

ALLOC = "state_id bigint, policy_id bigint, zone32_id bigint, shelter_id bigint, assigned_vehicles double"


def test_zone_std_and_truncation(spark):
    # Made-up allocations: zone totals 10 and 30 in one scenario, a single zone in the other.
    rows = [(0, 0, 1, 0, 10.5), (0, 0, 2, 1, 30.0), (0, 1, 1, 0, 5.0), (0, 1, 1, 9, None)]
    out = {r.policy_id: r for r in features.alloc_features(spark.createDataFrame(rows, ALLOC)).collect()}
    assert out[0].alloc_zone_std == pytest.approx(14.142136, abs=1e-6)
    assert out[0].alloc_shelter_0_veh == 10 and out[0].alloc_total_assigned == 40
    assert out[1].alloc_zone_std == 0.0 and out[1].alloc_shelter_0_veh == 5


def test_distance_means(spark):
    alloc = spark.createDataFrame([(0, 0, 3, 0, 10.0), (0, 0, 4, 0, 30.0), (0, 0, 3, 1, 0.0)], ALLOC)
    dist_rows = [(z, *[1.0 if z == 3 else 0.5] * 6) for z in range(32)]
    dist = spark.createDataFrame(dist_rows, "zone32_id bigint, " + ", ".join(f"{c} double" for c in SHELTER_COLUMNS))
    r = features.distance_features(alloc, dist).first()
    assert r.total_assigned == 40 and r.dist_to_assigned_shelter_mean == pytest.approx(0.625)
    assert r.dist_to_shelter0_mean == pytest.approx(0.625) and r.dist_to_shelter1_mean is None
    assert r.dist_to_shelter2_mean is None


def test_sector_totals(spark):
    states = spark.createDataFrame(
        [(0, *range(32))], "state_id bigint, " + ", ".join(f"{c} bigint" for c in ZONE_COLUMNS)
    )
    r = features.sector_totals(states).first()
    assert [r[f"sector_{n}_total"] for n in features.SECTOR_NAMES] == [48, 52, 56, 60, 64, 68, 72, 76]
