"""Scenario keys from run file names and canonical shelter-edge ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A simulator run writes one trajectory log named simrun_{state}_{policy}_trajectory.csv.
RUN_FILE_PATTERN = r"simrun_(\d+)_(\d+)_trajectory\.csv$"

# A whole number written with a decimal point and only zeros after it, e.g. "123.0".
WHOLE_NUMBER_WITH_ZEROS = r"^(-?\d+)\.0+$"


def run_key(src_file: Column | str) -> tuple[Column, Column]:
    """(state_id, policy_id) parsed from a run file name; both NULL when it does not match.

    Digits that overflow a BIGINT count as a non-matching name.
    """
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    state = F.regexp_extract(c, RUN_FILE_PATTERN, 1).try_cast("bigint")
    policy = F.regexp_extract(c, RUN_FILE_PATTERN, 2).try_cast("bigint")
    ok = c.rlike(RUN_FILE_PATTERN) & state.isNotNull() & policy.isNotNull()
    return F.when(ok, state), F.when(ok, policy)


def clean_edge_id(edge: Column | str) -> Column:
    """Trim blanks and write a whole number given as ``123.0`` as ``123``; other text is kept."""
    c = F.col(edge) if isinstance(edge, str) else edge
    return F.regexp_replace(F.trim(c), WHOLE_NUMBER_WITH_ZEROS, "$1")


def edge_as_link(clean_edge: Column | str) -> Column:
    """The BIGINT link id a cleaned edge id names, or NULL.

    An edge matches a link when the link's decimal text equals the edge id,
    so only canonical integer text (no leading zeros or plus sign) maps to a
    link id.  Comparing as BIGINT keeps the join key numeric.
    """
    c = F.col(clean_edge) if isinstance(clean_edge, str) else clean_edge
    as_long = c.try_cast("bigint")
    return F.when(as_long.cast("string") == c, as_long)
