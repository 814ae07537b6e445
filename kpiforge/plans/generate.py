"""Generate a games catalog and session records and write both as headed CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from kpiforge.sources.synthetic import generate_activities, generate_games
from kpiforge.sources.formats import write_csv_table


def run_generate_datasets(
    spark: SparkSession,
    out_dir: str,
    n_games: int = 50,
    n_sessions: int = 100_000,
    seed: int = 0,
    as_of: dt.date | None = None,
) -> dict[str, str]:
    """Write ``games`` and ``activities`` CSV folders with matching GameIDs."""
    out_dir = out_dir.rstrip("/")
    games_path, sessions_path = f"{out_dir}/games", f"{out_dir}/activities"
    write_csv_table(generate_games(spark, n_games, seed, as_of), games_path)
    games = spark.read.option("header", "true").csv(games_path).select("GameID")
    write_csv_table(generate_activities(spark, games, n_sessions, seed, as_of), sessions_path)
    return {"games": games_path, "activities": sessions_path}
