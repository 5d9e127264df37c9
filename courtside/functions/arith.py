"""Null-safe arithmetic for rating formulas.

Real division in which a zero denominator or a null operand gives null, never
an error, infinity or NaN, so a player without free-throw attempts simply has
no free-throw share instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def div(numerator, denominator) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))


def square(x) -> Column:
    c = _c(x)
    return c * c


# Doubles are summed as decimals with 18 fractional digits: decimal addition is
# exact, so a sum or mean does not depend on the order in which partial
# aggregates meet, and reruns reproduce the same value to the last bit.
_EXACT = "decimal(38,18)"


def exact_sum(x) -> Column:
    """Sum of a double column, independent of partitioning and task order.
    Values too large for the decimal type are added as doubles."""
    exact = _c(x).try_cast(_EXACT)
    rest = F.sum(F.when(exact.isNull(), _c(x).cast("double")))
    total = F.sum(exact).cast("double")
    return F.coalesce(total + rest, total, rest)


def exact_avg(x) -> Column:
    """Mean of a double column (nulls skipped), independent of partitioning and
    task order."""
    return F.try_divide(exact_sum(x), F.count(_c(x)))
