"""Distributed, reproducible generators for a games catalog and session records.

Every value is drawn from a 64-bit hash of (seed, column name, row id), so the
same parameters give the same rows whatever the partition count, and each
executor generates its own slice of ``spark.range``: nothing passes through the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.ranking import global_rank

# Value domains of the generated columns.
PUBLISHERS = [
    "Electronic Arts", "Activision", "Ubisoft", "Nintendo",
    "Sony Interactive Entertainment", "Microsoft Studios",
    "Take-Two Interactive", "Rockstar Games", "Square Enix",
    "Capcom", "Sega", "Bethesda Softworks",
    "Bandai Namco Entertainment", "Konami", "2K Games",
]
RATINGS = ["E", "T", "M"]
GENRES = ["MMO", "FPS", "RPG", "Adventure", "Strategy"]
ACTIVITY_TYPES = ["Playing", "AFK", "In-Queue"]
PLAY_MODES = ["Solo", "Co-op", "PvP"]

# Inclusive integer ranges of the session measures.
SESSION_RANGES = {
    "Level": (1, 100),
    "ExperiencePoints": (100, 10000),
    "AchievementsUnlocked": (0, 10),
    "CurrencyEarned": (100, 5000),
    "CurrencySpent": (0, 3000),
    "QuestsCompleted": (0, 20),
    "EnemiesDefeated": (0, 50),
    "ItemsCollected": (0, 100),
    "Deaths": (0, 10),
    "DistanceTraveled": (1, 10000),
    "ChatMessagesSent": (0, 100),
    "TeamEventsParticipated": (0, 5),
    "SkillLevelUp": (0, 10),
}
DOUBLE_MEASURES = {"ExperiencePoints", "CurrencyEarned", "CurrencySpent", "DistanceTraveled"}
SESSION_MINUTES = (30, 300)


def _draw(seed: int, name: str, lo: int, hi: int) -> Column:
    """A uniform integer in [lo, hi] from the hash of (seed, name, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(name), F.col("id"))
    return F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))


def _choice(seed: int, name: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _draw(seed, name, 1, len(values)).cast("int"))


def _uuid4(seed: int, name: str) -> Column:
    """A version-4 UUID text built from md5 of (seed, name, id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), F.col("id").cast("string")))
    variant = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1),
    )
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def generate_games(spark: SparkSession, n: int = 50, seed: int = 0, as_of: dt.date | None = None) -> DataFrame:
    """``n`` games: UUID key, publisher, rating, genre, length 0-99 and a release day
    within the ten years before ``as_of``."""
    as_of = as_of or dt.date.today()
    # Ten years back; 29 February falls back to the 28th in a non-leap year.
    start = as_of.replace(year=as_of.year - 10, day=min(as_of.day, 28) if as_of.month == 2 else as_of.day)
    span = (as_of - start).days
    return spark.range(n).select(
        _uuid4(seed, "GameID").alias("GameID"),
        _choice(seed, "Publisher", PUBLISHERS).alias("Publisher"),
        _choice(seed, "Rating", RATINGS).alias("Rating"),
        _choice(seed, "Genre", GENRES).alias("Genre"),
        _draw(seed, "Game_Length", 0, 99).cast("int").alias("Game_Length"),
        F.date_add(F.lit(start), _draw(seed, "ReleaseDate", 0, span).cast("int")).alias("ReleaseDate"),
    )


def generate_activities(
    spark: SparkSession,
    game_ids: DataFrame,
    n: int = 100_000,
    seed: int = 0,
    as_of: dt.date | None = None,
) -> DataFrame:
    """``n`` session records over the distinct GameIDs of ``game_ids``.

    Each record is a new player.  StartTime lies in the calendar month of
    ``as_of`` and EndTime follows it by 30 to 300 whole minutes.  Games are
    numbered by a distributed rank and each record draws a number, which is then
    joined back to its GameID; the games table is one row per game.
    """
    as_of = as_of or dt.date.today()
    month_start = as_of.replace(day=1)
    next_month = (month_start + dt.timedelta(days=32)).replace(day=1)
    month_seconds = (next_month - month_start).days * 86400
    games = global_rank(
        game_ids.select("GameID").where(F.col("GameID").isNotNull()).distinct(),
        [F.col("GameID").asc()],
        out_col="_game_no",
        method="row_number",
    )
    n_games = games.count()
    if n_games == 0:
        raise ValueError("generate_activities needs at least one game")
    start = F.timestamp_seconds(
        F.lit(int(dt.datetime(month_start.year, month_start.month, 1, tzinfo=dt.timezone.utc).timestamp()))
        + _draw(seed, "StartTime", 0, month_seconds - 1)
    )
    minutes = _draw(seed, "Minutes", *SESSION_MINUTES)
    measures = []
    for name, (lo, hi) in SESSION_RANGES.items():
        c = _draw(seed, name, lo, hi)
        measures.append(c.cast("double" if name in DOUBLE_MEASURES else "int").alias(name))
    rows = spark.range(n).select(
        "id",
        _uuid4(seed, "PlayerID").alias("PlayerID"),
        _draw(seed, "GameID", 1, n_games).alias("_game_no"),
        _uuid4(seed, "SessionID").alias("SessionID"),
        start.alias("StartTime"),
        (start + F.make_dt_interval(mins=minutes.cast("int"))).alias("EndTime"),
        _choice(seed, "ActivityType", ACTIVITY_TYPES).alias("ActivityType"),
        *measures,
        _choice(seed, "PlayMode", PLAY_MODES).alias("PlayMode"),
    )
    order = ["PlayerID", "GameID", "SessionID", "StartTime", "EndTime", "ActivityType",
             *SESSION_RANGES.keys(), "PlayMode"]
    return rows.join(games, "_game_no").select(*order)
