"""The keep-arrived filter, last-row ordering and per-vehicle trips on small made-up runs."""

from __future__ import annotations

import datetime as dt

from shelterscope.operators import arrivals

TRAJ = "src_file string, vehID bigint, linkID bigint, seq bigint, enterTime bigint, leaveTime bigint"
EDGES = "shelter_id bigint, shelter_name string, capacity_vehicles bigint, edge_id string"


def files_df(spark, names):
    return spark.createDataFrame(
        [(n, 1, dt.datetime(2026, 1, 1)) for n in names], "src_file string, n_bytes bigint, written_at timestamp"
    )


def test_last_link_decides_arrival(spark):
    a = "x/simrun_0_0_trajectory.csv"
    b = "x/simrun_0_1_trajectory.csv"
    # Made-up routes: v1 ends on 9, v2 passes 9 and ends on 2, v3 is only 9;
    # vehicle 1 of the second run ends elsewhere.
    rows = [
        (a, 1, 1, 0, 0, 5), (a, 1, 9, 1, 5, 9),
        (a, 2, 9, 0, 0, 4), (a, 2, 2, 1, 4, 8),
        (a, 3, 9, 0, 0, 3),
        (b, 1, 9, 0, 0, 2), (b, 1, 4, 1, 2, 6),
    ]
    traj = spark.createDataFrame(rows, TRAJ)
    edges = spark.createDataFrame([(0, "A", None, "9")], EDGES)
    kept = arrivals.keep_arrived(traj, files_df(spark, [a, b]), edges)
    got = sorted((r.policy_id, r.vehID, r.linkID) for r in kept.collect())
    assert got == [(0, 1, 1), (0, 1, 9), (0, 3, 9)]
    # Applying the filter to its own output changes nothing.
    again_rows = kept.selectExpr(
        "format_string('x/simrun_%d_%d_trajectory.csv', state_id, policy_id) AS src_file",
        "vehID", "linkID", "seq", "enterTime", "leaveTime",
    )
    again = arrivals.keep_arrived(again_rows, files_df(spark, [a, b]), edges)
    assert sorted((r.policy_id, r.vehID, r.linkID) for r in again.collect()) == got


def test_last_row_tie_breaks_and_wide_values(spark):
    # Made-up rows that tie on seq, on seq and time, or fall outside the compact key range.
    f = "simrun_1_1_trajectory.csv"
    big = 2**40 + 5  # a link id beyond the compact range
    rows = [
        (f, 1, 5, 3, 10, 11), (f, 1, 6, 3, 12, 13),  # same seq: greater enterTime wins -> 6
        (f, 2, 7, 3, 10, 11), (f, 2, 8, 3, 10, 11),  # same seq and time: greater link -> 8
        (f, 3, 7, 1, 10, 11), (f, 3, big, 4, 2, 3),  # wide link id on the last row
        (f, 4, big, 2, 5, 6), (f, 4, 3, 2, 5, 6),  # tie between a wide and a compact row
        (f, 5, 1, 5000, 1, 2), (f, 5, 2, 4999, 9, 9),  # seq beyond the compact range
        (f, 6, 1, 2_000_000, 1, 2), (f, 6, 2, 1_999_999, 9, 9),
        (f, 7, 1, 3, -5, 2), (f, 7, 2, 3, -9, 9), (f, 7, 4, 2, 70, 80),  # negative times
        (f, 8, 1, 3, -5, 2), (f, 8, 2, 3, 0, 9), (f, 8, 3, -1, 2**62, 2**62),
    ]
    traj = spark.createDataFrame(rows, TRAJ)
    edges = spark.createDataFrame([(0, "A", None, "1")], EDGES)
    got = {r.vehID: (r.last_link, r.last_seq) for r in arrivals.vehicle_last_link(traj, files_df(spark, [f]), edges).collect()}
    assert got == {1: (6, 3), 2: (8, 3), 3: (big, 4), 4: (big, 2), 5: (1, 5000), 6: (1, 2_000_000), 7: (1, 3), 8: (2, 3)}


def test_vehicle_trip_statistics(spark):
    f = "simrun_2_3_trajectory.csv"
    rows = [(f, 7, 1, 0, 5, 8), (f, 7, 2, 1, 8, 20), (f, 7, 9, 4, 25, 30), (f, 7, 9, 4, 25, 30)]
    traj = spark.createDataFrame(rows, TRAJ)
    edges = spark.createDataFrame([(0, "A", None, " 9.0 ")], EDGES)
    r = arrivals.vehicle_trips(traj, files_df(spark, [f]), edges).first()
    assert (r.depart, r.arrive, r.travel_time, r.links, r.max_seq) == (5, 30, 25, 4, 4)
