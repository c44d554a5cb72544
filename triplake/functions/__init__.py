"""Column expressions: wall-clock time handling, exact rounding and parameter parsing."""
from triplake.functions.rounding import cents, int_div, mean_half_up, round_half_up
from triplake.functions.timecols import (
    cut_to_hour,
    cut_to_second,
    ntz_literal,
    pickup_hour,
    pickup_month,
    pickup_year,
    utc_text,
    wallclock,
    wallclock_text,
)

__all__ = [
    "cents",
    "cut_to_hour",
    "cut_to_second",
    "int_div",
    "mean_half_up",
    "ntz_literal",
    "pickup_hour",
    "pickup_month",
    "pickup_year",
    "round_half_up",
    "utc_text",
    "wallclock",
    "wallclock_text",
]
