"""Array statistics for shelter-share features, and missing-value handling for model inputs.

The statistics take an ``array<double>`` column and return a double column,
so they run inside whole-stage code generation with no Python worker.  The
``*_sql`` helpers write the same kind of expressions as SQL text, for
projections over hundreds of feature columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def entropy(values: Column) -> Column:
    """-sum(p * ln p) over p = x / sum(x) for p > 0; 0 when sum(x) <= 0 (natural log, not normalised)."""
    total = _total(values)
    shares = F.filter(F.transform(values, lambda x: x / total), lambda p: p > 0)
    h = F.lit(0.0) - F.aggregate(shares, F.lit(0.0), lambda acc, p: acc + p * F.log(p))
    return F.when(total > 0, h).otherwise(F.lit(0.0))


def max_share(values: Column) -> Column:
    """max(x) / sum(x); 0 when sum(x) <= 0."""
    total = _total(values)
    return F.when(total > 0, F.array_max(values) / total).otherwise(F.lit(0.0))


def gini(values: Column) -> Column:
    """Gini coefficient: 2 * sum(i * x_(i)) / (n * sum(x)) - (n + 1) / n, x ascending, i from 1.

    Non-finite values are dropped and a negative minimum is subtracted first;
    the result is 0 for empty or zero-sum input.
    """
    finite = F.filter(
        values,
        lambda x: x.isNotNull() & ~F.isnan(x) & (x != float("inf")) & (x != float("-inf")),
    )
    lo = F.array_min(finite)
    shifted = F.when(lo < 0, F.transform(finite, lambda x: x - lo)).otherwise(finite)
    ordered = F.array_sort(shifted)
    n = F.size(ordered).cast("double")
    total = _total(ordered)
    weighted = F.aggregate(
        F.transform(ordered, lambda x, i: (i + 1).cast("double") * x), F.lit(0.0), lambda acc, v: acc + v
    )
    g = F.lit(2.0) * weighted / (n * total) - (n + 1) / n
    return F.when((n > 0) & (total > 0), g).otherwise(F.lit(0.0))


def quoted(name: str) -> str:
    """A column name as a back-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def zero_filled(df, keep, cols):
    """``keep`` columns as they are, then ``cols`` with NULL and NaN as 0.0, in one projection.

    Sent as SQL text in a single call, so a selection of a few hundred
    features costs one JVM round trip rather than several per column.
    """
    return df.selectExpr(*[quoted(c) for c in keep], *[f"{zero_if_missing_sql(c)} AS {quoted(c)}" for c in cols])


def zero_if_missing_sql(name: str) -> str:
    """SQL text of :func:`zero_if_missing` for column ``name``.

    Wide expressions (a linear model over a hundred features) are sent to
    Spark as one SQL string: built from Column objects they would cost
    several JVM round trips per term.
    """
    return f"coalesce(nanvl(try_cast({quoted(name)} as double), 0D), 0D)"


def string_literal_sql(text: str) -> str:
    """A STRING literal in Spark SQL text (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal_sql(value: float) -> str:
    """A DOUBLE literal in Spark SQL text (a bare 0.5 would be DECIMAL)."""
    v = float(value)
    if math.isnan(v) or math.isinf(v):
        return f"CAST('{v}' AS DOUBLE)"
    return f"({v!r}D)"


def zero_if_missing(c: Column | str) -> Column:
    """NULL, NaN and text that is no number as 0.0 (features for learners)."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.try_cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))
