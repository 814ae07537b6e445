"""Text handling for purchase lines: stripping and the numeric-cost rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as white space when a line or key is stripped:
# the Unicode white-space characters plus the separators U+001C to U+001F.
WHITESPACE_CODEPOINTS = [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009,
    0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# A cost is a number when, stripped, it is a decimal with optional sign, point
# and exponent, or one of inf, infinity, nan in any case.
VALID_COST_PATTERN = (
    r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))$"
)


def strip_ws(col: Column) -> Column:
    """Remove white space (see WHITESPACE_CHARS) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def lstrip_ws(col: Column) -> Column:
    """Remove white space (see WHITESPACE_CHARS) from the start only."""
    return F.ltrim(col, F.lit(WHITESPACE_CHARS))


def is_valid_cost(cost: Column) -> Column:
    """True when the stripped cost text is a number under the cost rule, false otherwise."""
    return F.coalesce(strip_ws(cost).rlike(VALID_COST_PATTERN), F.lit(False))


def cost_value_col(cost: Column) -> Column:
    """The cost as a double, or null when it is not a valid cost.

    For text that passes the rule, Spark's cast gives the number, the
    infinities in every case and sign, and NaN; the only accepted spellings it
    refuses are signed NaN (such as ``-nan``), which are NaN as well.
    """
    s = strip_ws(cost)
    return F.when(is_valid_cost(cost), F.coalesce(s.try_cast("double"), F.lit(float("nan"))))
