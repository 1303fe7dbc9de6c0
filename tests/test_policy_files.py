"""Policy files in both layouts, made up for these tests."""

import pytest

from shelterscope.operators.features import policies_from_file
from shelterscope.sources.tables import MissingColumnsError


@pytest.fixture
def load(spark, tmp_path):
    def run(text):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes(text.encode())
        return {r.policy_id: tuple(r)[1:] for r in policies_from_file(spark, str(path)).collect()}

    return run


def test_both_layouts_give_equal_policies(load):
    note = '" two ""halves"", é\n避難 "'
    wide = f"﻿policy_id,note,shelter0,shelter1,shelter2,shelter3,shelter4,shelter5\r\n7,{note},0.5,0.5,0,0,0,0\r\n8,,1.0,0,0,0,0,0\r\n"
    lines = [f"{note if p == 7 else ''},1,{w},{s},{p}" for p in (7, 8) for s, w in enumerate((0.5, 0.5) if p == 7 else (1, 0))]
    lines += [f",1,0,{s},{p}" for p in (7, 8) for s in range(2, 6)]
    long = "﻿note,value,weight,shelter_id,policy_id\r\n" + "\r\n".join(lines)
    got = load(wide)
    assert got == load(long)
    assert got[7] == (' two "halves", é\n避難 ', 0.5, 0.5, 0, 0, 0, 0, pytest.approx(0.6931471805599453), 0.5)
    assert got[8][0] is None and got[8][-2:] == (pytest.approx(0, abs=1e-9), 1.0)


def test_missing_columns_are_errors(load):
    with pytest.raises(MissingColumnsError, match="policy_id"):
        load("policy,shelter_id,weight\n1,0,1\n")
    with pytest.raises(MissingColumnsError, match="shelter5"):
        load("policy_id,shelter0,shelter1,shelter2,shelter3,shelter4\n1,1,0,0,0,0\n")
    with pytest.raises(Exception, match="NULL key"):
        load("policy_id,shelter_id,weight\n,0,1\n")
