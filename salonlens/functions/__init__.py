"""Shared column expressions used by the reports."""

from salonlens.functions.dates import month_of, parse_dmy, is_dmy_failure
from salonlens.functions.numbers import (
    pct,
    exact_mean,
    ratio,
    round_half_up,
    round_half_even,
    money_sum,
    to_double,
)
from salonlens.functions.labels import (
    signed_pct_label,
    plain_number,
    thousands_label,
    euro_label,
)

__all__ = [
    "month_of",
    "parse_dmy",
    "is_dmy_failure",
    "pct",
    "exact_mean",
    "ratio",
    "round_half_up",
    "round_half_even",
    "money_sum",
    "to_double",
    "signed_pct_label",
    "plain_number",
    "thousands_label",
    "euro_label",
]
