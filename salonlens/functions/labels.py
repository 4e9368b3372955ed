"""Display labels of the dashboard: signed percentages, euros, counts.

``n.v.t.`` ("not applicable") is the shop's label for a missing figure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label shown for a figure that has no value.
MISSING_LABEL = "n.v.t."


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def plain_number(c) -> Column:
    """A number rounded to at most one decimal, written without trailing zeros.

    ``100.0`` gives ``100``, ``-25.0`` gives ``-25`` and ``12.5`` gives ``12.5``.
    """
    text = F.bround(_col(c), 1).cast("decimal(38,1)").cast("string")
    return F.regexp_replace(text, r"\.0$", "")


def signed_pct_label(c, plus_at_zero: bool = True) -> Column:
    """``+12.5%`` / ``-25%``: a ``+`` for positive values (and zero by default)."""
    c = _col(c)
    sign = F.when(c >= 0, "+") if plus_at_zero else F.when(c > 0, "+")
    return F.when(c.isNotNull(), F.concat(F.coalesce(sign, F.lit("")), plain_number(c), F.lit("%")))


def thousands_label(c) -> Column:
    """A whole number with ``.`` between thousands (``12.345``)."""
    return F.translate(F.format_number(F.bround(_col(c), 0), 0), ",", ".")


def euro_label(c) -> Column:
    """Euros rounded half to even to whole units: ``€ 1.234``."""
    return F.concat(F.lit("€ "), thousands_label(c))
