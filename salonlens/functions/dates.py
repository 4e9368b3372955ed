"""Date handling for the shop's exports.

Exports write dates day first (``7-5-2025`` and ``07-05-2025`` alike).  A value
is a date only when it is exactly one or two digits of day, one or two digits
of month and four digits of year, separated by ``-``, and names a real calendar
day.  Anything else (ISO dates, two-digit years, ``31-02-2026``, ``n.v.t.``,
surrounding blanks) becomes NULL instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a day-month-year date as the exports write it.
DMY_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(c) -> Column:
    """Parse day-month-year text to a date; NULL when it is not a valid date."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d-M-yyyy"))


def is_dmy_failure(c) -> Column:
    """True for a cell that is not blank after trimming but is no valid date."""
    c = _col(c)
    return (F.btrim(c, F.lit(" \t")) != "") & parse_dmy(c).isNull()


def month_of(c) -> Column:
    """First day of the calendar month of a date (or of day-first text)."""
    c = _col(c)
    return F.trunc(c, "month")
