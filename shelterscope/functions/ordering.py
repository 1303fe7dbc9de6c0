"""The last row of a vehicle: greatest ``seq``, then ``enterTime``, then ``linkID``.

``max(struct(...))`` expresses that directly, but a struct aggregation buffer
forces Spark onto a sort-based aggregate that sorts every trajectory row.  Rows
with 0 <= seq < 2**11 and 0 <= enterTime, linkID < 2**26 (routes of up to 2,048
links, two years of simulated seconds, link ids up to 67 million) are therefore
packed into one orderable BIGINT, ``seq * 2**52 + enterTime * 2**26 + linkID``,
which keeps the per-vehicle aggregate a hash aggregate with map-side combine.
All other rows are compared as structs and ranked on their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEQ_BITS, _BITS = 11, 26
_LIMIT = 2**_BITS


def is_packable() -> Column:
    """True for rows whose values fit the packed key; NULL if a value is."""
    return F.col("seq").between(0, 2**_SEQ_BITS - 1) & F.col("enterTime").between(0, _LIMIT - 1) & F.col("linkID").between(0, _LIMIT - 1)


def packed_row() -> Column:
    """``seq``, ``enterTime`` and ``linkID`` as one BIGINT; NULL for rows that do not fit."""
    packed = F.shiftleft("seq", 2 * _BITS) + F.shiftleft("enterTime", _BITS) + F.col("linkID")
    return F.when(is_packable(), packed)


def plain_row() -> Column:
    """``seq``, ``enterTime`` and ``linkID`` as a struct, which orders any values."""
    return F.struct(*[F.col(c).cast("bigint").alias(c) for c in ("seq", "enterTime", "linkID")])


def unpacked(key: str) -> Column:
    """The struct of :func:`plain_row` from a packed row; NULL stays NULL."""
    part = lambda shift: F.shiftright(key, shift).bitwiseAND(F.lit(_LIMIT - 1))
    row = F.struct(
        F.shiftright(key, 2 * _BITS).alias("seq"), part(_BITS).alias("enterTime"), part(0).alias("linkID")
    )
    return F.when(F.col(key).isNotNull(), row)
