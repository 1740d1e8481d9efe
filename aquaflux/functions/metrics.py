"""Aggregate expressions of the rollups: alert counts and exact rounding.

Means are summed as decimals and rounded half away from zero, so that a mean
sitting exactly on a rounding tie rounds the same way on every engine and
every partitioning; a floating-point mean may land on either side of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquaflux.schemas import NORMAL_STATUS

# Exact decimal used to sum measures: six fractional digits, and enough integer
# digits that a sum over a very large group cannot overflow.
SUM_DECIMAL = "decimal(18,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alert_flag(status: str | Column = "status_sistema", normal: str = NORMAL_STATUS) -> Column:
    """True when the status is non-null and not exactly the normal status.

    Case and spaces count: 'normal' and 'Normal ' are alerts; null is not.
    """
    s = _col(status)
    return s.isNotNull() & (s != F.lit(normal))


def count_alerts(status: str | Column = "status_sistema", normal: str = NORMAL_STATUS) -> Column:
    """Number of alert rows in a group; 0, never null, when there are none."""
    return F.count_if(alert_flag(status, normal))


def rounded_mean(value: str | Column, scale: int = 2) -> Column:
    """Mean of the non-null values rounded half away from zero; null when there are none.

    The sum is exact, so the result does not depend on the order in which
    partial sums are merged. A group with a value that the exact sum cannot
    hold (1e12 and above, NaN, infinities) gets its floating-point mean.
    """
    v = _col(value)
    d = v.try_cast(SUM_DECIMAL)
    exact = F.round(F.try_divide(F.sum(d), F.count(d)), scale).cast("double")
    return F.when(F.count(d) == F.count(v), exact).otherwise(F.round(F.avg(v), scale))


def rounded_pct(part: str, whole: str) -> Column:
    """part / whole x 100 rounded half away from zero to 2 places.

    Both arguments name non-negative integer columns; null when whole is 0 or
    null. Integer arithmetic keeps the rounding exact at any size.
    """
    return F.when(
        F.col(whole) > 0,
        F.expr(f"(`{part}` * 20000 + `{whole}`) div (`{whole}` * 2)") / F.lit(100.0),
    )
