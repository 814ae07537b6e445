"""Column expressions shared by the operators; all are built-in Spark functions."""

from kpiforge.functions.codes import band_level_col, recode_rating_col, round_half_away
from kpiforge.functions.text import (
    WHITESPACE_CHARS,
    cost_value_col,
    is_valid_cost,
    lstrip_ws,
    strip_ws,
)
from kpiforge.functions.times import (
    duration_minutes,
    parse_utc_timestamp,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "WHITESPACE_CHARS",
    "band_level_col",
    "cost_value_col",
    "duration_minutes",
    "is_valid_cost",
    "lstrip_ws",
    "parse_utc_timestamp",
    "recode_rating_col",
    "round_half_away",
    "strip_ws",
    "utc_date",
    "utc_hour_start",
]
