"""Cleaning, joining and KPI aggregation for the game catalog and session records.

The catalog is a small dimension (one row per delivered game line); session
records are the fact table and grow with the data.  Cleaning recodes columns in
place, so each table must be cleaned exactly once: cleaning a clean table would
turn every band into Unknown and every rating into NoRating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.codes import (
    ADVANCED_ABOVE,
    BEGINNER_BELOW,
    band_level_col,
    recode_rating_col,
    round_half_away,
)
from kpiforge.functions.times import duration_minutes, parse_utc_timestamp
from kpiforge.schemas import GAME_CATALOG, SESSION_METRICS_COLUMNS

CATALOG_COLUMNS = [f.name for f in GAME_CATALOG.fields]


# ---------------------------------------------------------------- catalog


def recode_rating(games: DataFrame) -> DataFrame:
    """Replace rating codes with names: E Everyone, T Teen, M Mature, else NoRating."""
    return games.withColumn("Rating", recode_rating_col(F.col("Rating")))


def dedupe_games(games: DataFrame, order_by: list | None = None) -> DataFrame:
    """One row per GameID.

    Without ``order_by`` any copy may survive when copies differ; with it, the
    first copy in that order survives.
    """
    if not order_by:
        return games.dropDuplicates(["GameID"])
    w = Window.partitionBy("GameID").orderBy(*order_by)
    return games.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_games(games: DataFrame) -> DataFrame:
    """One row per GameID, then ratings recoded."""
    return recode_rating(dedupe_games(games))


def smallest_copy_per_game(games: DataFrame) -> DataFrame:
    """One row per GameID: the copy that is smallest column by column, nulls last.

    Unlike ``dedupe_games`` the survivor is fixed, so results built on it do not
    depend on which copy Spark meets first.
    """
    return dedupe_games(games, [F.col(c).asc_nulls_last() for c in CATALOG_COLUMNS if c != "GameID"])


def conflicting_game_copies(games: DataFrame) -> DataFrame:
    """GameIDs delivered more than once, with their number of copies and distinct versions.

    Versions compare all six columns with two nulls counting as equal, which a
    struct comparison gives.
    """
    return (
        games.groupBy("GameID")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*CATALOG_COLUMNS)).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


# ---------------------------------------------------------------- sessions


def band_level(
    sessions: DataFrame, beginner_below: int = BEGINNER_BELOW, advanced_above: int = ADVANCED_ABOVE
) -> DataFrame:
    """Replace the numeric Level with its band (Beginner, Mid-Level, Advanced, Unknown)."""
    return sessions.withColumn("Level", band_level_col(F.col("Level"), beginner_below, advanced_above))


def parse_session_times(sessions: DataFrame) -> DataFrame:
    """Replace StartTime and EndTime texts with UTC timestamps; invalid texts become null."""
    return sessions.withColumn("StartTime", parse_utc_timestamp(F.col("StartTime"))).withColumn(
        "EndTime", parse_utc_timestamp(F.col("EndTime"))
    )


def session_duration(sessions: DataFrame) -> DataFrame:
    """Add SessionDuration: minutes from parsed start to end, each cut to the whole second."""
    return sessions.withColumn(
        "SessionDuration", duration_minutes(F.col("StartTime"), F.col("EndTime"))
    )


def clean_activities(sessions: DataFrame) -> DataFrame:
    """Band the level, parse both times and add the duration; no row is dropped."""
    return session_duration(parse_session_times(band_level(sessions)))


def join_sessions_games(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """Inner equi-join on exact GameID; sessions of unknown or null games drop out.

    The catalog side has one row per GameID, so no session is multiplied.  It is
    a fixed-size dimension; Spark broadcasts it when its size is under the
    broadcast threshold and falls back to a shuffled join otherwise.
    """
    return clean_sessions.join(clean_catalog, on="GameID", how="inner")


def unknown_game_sessions(sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Session records whose GameID is null or in no catalog row, counted per GameID."""
    known = games.select("GameID").distinct()
    return (
        sessions.join(known, on="GameID", how="left_anti")
        .groupBy("GameID")
        .agg(F.count(F.lit(1)).alias("session_rows"), F.count_distinct("PlayerID").alias("players"))
    )


# ---------------------------------------------------------------- KPIs


def session_metrics(clean_sessions: DataFrame) -> DataFrame:
    """KPI 1: one row of rounded means over every record, nulls skipped per column."""
    measures = [
        "SessionDuration",
        "ExperiencePoints",
        "AchievementsUnlocked",
        "CurrencyEarned",
        "CurrencySpent",
        "QuestsCompleted",
    ]
    return clean_sessions.agg(
        *[round_half_away(F.avg(m)).alias(name) for m, name in zip(measures, SESSION_METRICS_COLUMNS)]
    )


def genre_aggregates(joined: DataFrame, *keys: str) -> DataFrame:
    """Rounded mean duration, total quests and session-weighted rounded mean game length."""
    return joined.groupBy(*keys).agg(
        round_half_away(F.avg("SessionDuration")).alias("Avg_SessionDuration_minutes"),
        F.sum("QuestsCompleted").cast("long").alias("Total_QuestsCompleted"),
        round_half_away(F.avg("Game_Length")).alias("Avg_Game_Length_minutes"),
    )


def game_genre_metrics(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """KPI 2: per Genre over sessions of catalog games; a null Genre is its own row."""
    return genre_aggregates(join_sessions_games(clean_sessions, clean_catalog), "Genre")


def level_aggregates(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        round_half_away(F.avg("EnemiesDefeated")).alias("Avg_EnemiesDefeated"),
        round_half_away(F.avg("QuestsCompleted")).alias("Avg_QuestsCompleted"),
    )


def player_level_metrics(clean_sessions: DataFrame) -> DataFrame:
    """KPI 3: per level band, rounded means of enemies defeated and quests completed."""
    return level_aggregates(clean_sessions, "Level")


def genre_metrics_by_rating(clean_sessions: DataFrame, games: DataFrame) -> DataFrame:
    """KPI 2 split by recoded rating, over a catalog reduced to its smallest copy per game."""
    catalog = recode_rating(smallest_copy_per_game(games))
    return genre_aggregates(join_sessions_games(clean_sessions, catalog), "Genre", "Rating")


def publisher_session_metrics(clean_sessions: DataFrame, games: DataFrame) -> DataFrame:
    """Per publisher: records, distinct players, total minutes and currency spent."""
    catalog = smallest_copy_per_game(games).select("GameID", "Publisher")
    return (
        join_sessions_games(clean_sessions, catalog)
        .groupBy("Publisher")
        .agg(
            F.count(F.lit(1)).alias("session_rows"),
            F.count_distinct("PlayerID").alias("players"),
            F.sum("SessionDuration").alias("total_minutes"),
            F.sum("CurrencySpent").alias("total_currency_spent"),
        )
    )


def level_band_by_genre(clean_sessions: DataFrame, clean_catalog: DataFrame) -> DataFrame:
    """KPI 3 split by genre: records and rounded means per (Genre, level band)."""
    joined = join_sessions_games(clean_sessions, clean_catalog.select("GameID", "Genre"))
    return joined.groupBy("Genre", "Level").agg(
        F.count(F.lit(1)).alias("session_rows"),
        round_half_away(F.avg("EnemiesDefeated")).alias("Avg_EnemiesDefeated"),
        round_half_away(F.avg("QuestsCompleted")).alias("Avg_QuestsCompleted"),
    )


def play_mode_metrics(clean_sessions: DataFrame) -> DataFrame:
    """Per PlayMode as spelled: records, distinct players and unrounded means."""
    return clean_sessions.groupBy("PlayMode").agg(
        F.count(F.lit(1)).alias("session_rows"),
        F.count_distinct("PlayerID").alias("players"),
        F.avg("SessionDuration").alias("avg_minutes"),
        F.avg("EnemiesDefeated").alias("avg_enemies"),
        F.avg("Deaths").alias("avg_deaths"),
    )


def activity_type_metrics(clean_sessions: DataFrame) -> DataFrame:
    """Per ActivityType as spelled: records, distinct players, mean minutes and total experience."""
    return clean_sessions.groupBy("ActivityType").agg(
        F.count(F.lit(1)).alias("session_rows"),
        F.count_distinct("PlayerID").alias("players"),
        F.avg("SessionDuration").alias("avg_minutes"),
        F.sum("ExperiencePoints").alias("total_xp"),
    )


def daily_session_metrics(clean_sessions: DataFrame) -> DataFrame:
    """KPI 1 per UTC day of parsed start: records and the six rounded means, for trend charts.

    Records whose start does not parse have no day and are left out.
    """
    from kpiforge.functions.times import utc_date

    measures = [
        "SessionDuration",
        "ExperiencePoints",
        "AchievementsUnlocked",
        "CurrencyEarned",
        "CurrencySpent",
        "QuestsCompleted",
    ]
    return (
        clean_sessions.where(F.col("StartTime").isNotNull())
        .groupBy(utc_date(F.col("StartTime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("session_rows"),
            *[round_half_away(F.avg(m)).alias(name) for m, name in zip(measures, SESSION_METRICS_COLUMNS)],
        )
    )
