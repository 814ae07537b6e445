"""A daily record of who played each game, kept from session exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators.journeys import active_days
from kpiforge.plans.sessions_table import merge_into_sessions_table, read_sessions_table
from kpiforge.sources.formats import refuse_existing


def load_player_days(spark: SparkSession, exports: DataFrame, sessions_table: str, out_path: str) -> DataFrame:
    """Merge ``exports`` into the sessions table and write its daily record to the new folder ``out_path``.

    The record has one row per game, player and day with a session start, and a null GameID
    for all games together.  It is made from the whole merged table, so a corrected session
    leaves no trace of what it was before, and loading an export again gives the same record.
    Distinct players over any range of days follow from it with ``active_players``.
    """
    refuse_existing(spark, out_path)
    merge_into_sessions_table(spark, exports, sessions_table)
    latest = read_sessions_table(spark, sessions_table).select("SessionID", "GameID", "PlayerID", "StartTime")
    active_days(latest).hint("rebalance", "day").write.partitionBy("day").parquet(out_path)
    return spark.read.schema("GameID string, PlayerID string, day date").parquet(out_path)
