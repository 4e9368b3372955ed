"""Safe ratios, the two rounding rules and exact money sums.

Spark's ``round`` rounds half away from zero and ``bround`` half to even.  On
doubles both work on the shortest decimal form of the value, so a ratio whose
exact value is a tie (``100 * 201 / 20000 = 1.005``) rounds as exact
arithmetic would.  Money is summed as ``decimal(18,2)``, so totals do not
depend on row order, and is cast to double only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    return _col(c).cast("double")


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def exact_mean(total, count) -> Column:
    """``total / count`` as a decimal of 15 places, so that rounding it sees true ties; NULL for no rows.

    ``total`` has at most two places.
    """
    total, count = _col(total).cast("decimal(24,2)"), _col(count).cast("decimal(12,0)")
    return F.when(count != 0, total / count)


def pct(num, den) -> Column:
    """``100 * num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero (SQL ``ROUND``); decimals round exactly."""
    return F.round(_col(c), places)


def round_half_even(c, places: int) -> Column:
    """Round half to even (R's ``round``)."""
    return F.bround(_col(c), places)


def money_sum(c) -> Column:
    """Exact sum of a money column; NULL when every value is NULL."""
    return F.sum(_col(c).cast("decimal(18,2)"))
