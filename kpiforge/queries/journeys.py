"""Queries over what players do in their whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import journeys, sessions
from kpiforge.plans.player_days import load_player_days
from kpiforge.queries.sql_parts import LATEST_CTE, parse_time
from kpiforge.session import scratch_path
from kpiforge.sources.tables import read_player_sessions


def _latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return sessions.latest_records(read_player_sessions(spark, tables_dir), list(columns))


def play_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's visits: sessions less than 30 minutes apart."""
    return journeys.play_visits(_latest(spark, tables_dir, "PlayerID", "StartTime", "EndTime"))


def player_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a player still plays n weeks after the first session."""
    return journeys.player_survival_curve(_latest(spark, tables_dir, "PlayerID", "StartTime"))


def game_destination_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games scored by the flow of players who switch to them."""
    return journeys.game_destination_rank(sessions.game_switches(_latest(spark, tables_dir, "PlayerID", "GameID", "StartTime")))


def common_game_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of games that at least 2% of all players went through."""
    return journeys.common_game_paths(journeys.game_paths(_latest(spark, tables_dir, "PlayerID", "GameID", "StartTime")))


def run_active_player_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exports into a daily record of players, and count distinct ones over 7 and 28 days from it."""
    run = scratch_path(spark, "player-days")
    days = load_player_days(spark, read_player_sessions(spark, tables_dir), f"{run}/sessions", f"{run}/days")
    return journeys.active_players(days, {"players_7": 7, "players_28": 28})


_TIMED = f"""WITH {LATEST_CTE.strip()},
timed AS (SELECT *, {parse_time('StartTime')} AS st, {parse_time('EndTime')} AS en FROM latest)"""

PLAY_VISITS_SQL = f"""
{_TIMED},
before AS (
    SELECT *, max(en) OVER (PARTITION BY PlayerID ORDER BY st, SessionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
    FROM timed WHERE en >= st
),
numbered AS (
    SELECT *, count(*) FILTER (ended IS NULL OR st - ended >= INTERVAL 30 MINUTE)
        OVER (PARTITION BY PlayerID ORDER BY st, SessionID ROWS UNBOUNDED PRECEDING) AS visit
    FROM before
)
SELECT PlayerID, min(st) AS visit_start, max(en) AS visit_end, count(*) AS sessions FROM numbered GROUP BY PlayerID, visit
"""

PLAYER_SURVIVAL_CURVE_SQL = f"""
{_TIMED},
players AS (SELECT epoch_us(min(st)) AS first, epoch_us(max(st)) AS last FROM timed WHERE st IS NOT NULL GROUP BY PlayerID),
lifetimes AS (
    SELECT (last - first) // 604800000000 AS week, max(last) OVER () - last > 28 * 86400000000 AS gone FROM players
),
weeks AS (SELECT week, count(*) AS players, count(*) FILTER (gone) AS departed FROM lifetimes GROUP BY week),
risk AS (SELECT week, CAST(sum(players) OVER (ORDER BY week DESC) AS BIGINT) AS at_risk, departed FROM weeks)
SELECT week, at_risk, departed, product(1 - departed / at_risk) OVER (ORDER BY week) AS survival FROM risk
"""

RUN_ACTIVE_PLAYER_RANGES_SQL = f"""
{_TIMED},
played AS (SELECT GameID, PlayerID, CAST(timezone('UTC', st) AS DATE) AS day FROM timed WHERE st IS NOT NULL),
days AS (
    SELECT DISTINCT GameID, PlayerID, day FROM played WHERE GameID IS NOT NULL
    UNION ALL SELECT DISTINCT NULL, PlayerID, day FROM played
),
active AS (SELECT DISTINCT GameID, day FROM days)
SELECT a.GameID, a.day, count(DISTINCT PlayerID) FILTER (d.day > a.day - 7) AS players_7, count(DISTINCT PlayerID) AS players_28
FROM active a JOIN days d ON d.GameID IS NOT DISTINCT FROM a.GameID AND d.day BETWEEN a.day - 27 AND a.day
GROUP BY a.GameID, a.day
"""
