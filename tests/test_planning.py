"""Allocations for unplanned scenarios, and the screening that uses them."""

import math

import pytest

from shelterscope import jobs

from tables import data_dir

ZONES = [f"zone{z}" for z in range(32)]
SHELTERS = [f"shelter{s}" for s in range(6)]


@pytest.mark.parametrize("size", [0.1, 0.5])
def test_validation_part_has_its_exact_size(spark, size):
    folder = data_dir("sf0.01")
    split = {(r.state_id, r.policy_id): r.is_valid for r in jobs.train_valid_split(spark, folder, size).collect()}
    train = {(r.state_id, r.policy_id) for r in jobs.holdout_split(spark, folder).where("NOT is_test").collect()}
    assert set(split) == train and sum(split.values()) == math.ceil(len(train) * size)
