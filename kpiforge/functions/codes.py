"""Recodes and rounding used by the game KPIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age rating codes and their names; any other value, null included, is NoRating.
RATING_NAMES = {"E": "Everyone", "T": "Teen", "M": "Mature"}
NO_RATING = "NoRating"

# Level bands: below 30, strictly between 30 and 60, above 60; the rest is Unknown.
BEGINNER_BELOW = 30
ADVANCED_ABOVE = 60


def recode_rating_col(rating: Column) -> Column:
    """Exact, case-sensitive rating recode."""
    expr = None
    for code, name in RATING_NAMES.items():
        expr = (F.when if expr is None else expr.when)(rating == F.lit(code), F.lit(name))
    return expr.otherwise(F.lit(NO_RATING))


def band_level_col(
    level: Column, beginner_below: int = BEGINNER_BELOW, advanced_above: int = ADVANCED_ABOVE
) -> Column:
    """Band a numeric level; the two thresholds themselves and null are Unknown."""
    return (
        F.when(level < beginner_below, F.lit("Beginner"))
        .when((level > beginner_below) & (level < advanced_above), F.lit("Mid-Level"))
        .when(level > advanced_above, F.lit("Advanced"))
        .otherwise(F.lit("Unknown"))
    )


def round_half_away(col: Column) -> Column:
    """Round to a whole number with halves away from zero, keeping a double."""
    return F.round(col, 0).cast("double")
