"""Exact means and their display form.

Means are kept as an exact sum and a count. The display value rounds the exact
quotient half to even to one decimal using integer arithmetic on tenths, so a
mean that sits exactly on a half-tenth never depends on binary or truncated
decimal division, however many reviews a beer has.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_TYPE = "decimal(4,1)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths(c) -> Column:
    """A score as a whole number of tenths: decimal(2,1) 4.5 -> 45, int 4 -> 40."""
    c = _col(c)
    return (c * 10).cast("bigint")


def half_even_tenths(total_tenths, count) -> Column:
    """Round ``total_tenths / count`` half to even to a whole number of tenths and
    return it as decimal(4,1). NULL when ``count`` is 0 or NULL. A mean that does
    not fit the display type (|mean| >= 1000) fails the job, naming sum and count:
    NULL would say that there is no review."""
    s, n = _col(total_tenths), _col(count)
    r = F.pmod(s, n)
    q = (s - r).cast("decimal(38,0)") / n.cast("decimal(38,0)")
    q = q.cast("bigint")
    up = (2 * r > n) | ((2 * r == n) & (F.pmod(q, F.lit(2)) == 1))
    rounded = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    shown = (rounded.cast("decimal(20,0)") / F.lit(10).cast("decimal(20,0)")).try_cast(DISPLAY_TYPE)
    too_large = F.raise_error(F.concat(F.lit("mean too large to show: tenths "), s.cast("string"),
                                       F.lit(", count "), n.cast("string")))
    return F.when(n > 0, F.coalesce(shown, too_large.cast(DISPLAY_TYPE)))


def exact_mean(total, count) -> Column:
    """The mean ``total / count`` as a double; NULL for an empty group.

    ``total`` has at most one decimal. Whole tenths are divided by ten times the count: both
    are exact as doubles, so equal means give equal doubles and ranks keep their ties."""
    s, n = _col(total), _col(count)
    return F.when(n > 0, (s * 10).cast("bigint").cast("double") / (n.cast("double") * 10.0))
