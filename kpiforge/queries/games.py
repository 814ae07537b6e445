"""Game analytics queries over ``game_catalog`` and ``player_sessions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import games, sessions
from kpiforge.queries.sql_parts import CLEAN_CTE, LATEST_CTE, duration, rating_case, parse_time
from kpiforge.sources.tables import read_game_catalog, read_player_sessions


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_game_catalog(spark, tables_dir)


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_player_sessions(spark, tables_dir)


def _clean_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.clean_activities(_sessions(spark, tables_dir))


def _clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.clean_games(_catalog(spark, tables_dir))


def recode_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.recode_rating(_catalog(spark, tables_dir))


def dedupe_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.dedupe_games(_catalog(spark, tables_dir))


def clean_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_catalog(spark, tables_dir)


def conflicting_game_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.conflicting_game_copies(_catalog(spark, tables_dir))


def band_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.band_level(_sessions(spark, tables_dir)).select("SessionID", "ExportedAt", "Level")


def parse_session_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.parse_session_times(_sessions(spark, tables_dir)).select(
        "SessionID", "ExportedAt", "StartTime", "EndTime"
    )


def session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.session_duration(games.parse_session_times(_sessions(spark, tables_dir))).select(
        "SessionID", "ExportedAt", "SessionDuration"
    )


def clean_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_sessions(spark, tables_dir)


def join_sessions_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.join_sessions_games(
        _clean_sessions(spark, tables_dir), _clean_catalog(spark, tables_dir)
    ).select("SessionID", "ExportedAt", "GameID", "SessionDuration", "QuestsCompleted", "Genre", "Game_Length")


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.session_metrics(_clean_sessions(spark, tables_dir))


def game_genre_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.game_genre_metrics(_clean_sessions(spark, tables_dir), _clean_catalog(spark, tables_dir))


def player_level_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.player_level_metrics(_clean_sessions(spark, tables_dir))


def unknown_game_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.unknown_game_sessions(_sessions(spark, tables_dir), _catalog(spark, tables_dir))


def genre_metrics_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.genre_metrics_by_rating(_clean_sessions(spark, tables_dir), _catalog(spark, tables_dir))


def publisher_session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.publisher_session_metrics(_clean_sessions(spark, tables_dir), _catalog(spark, tables_dir))


def level_band_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.level_band_by_genre(_clean_sessions(spark, tables_dir), _clean_catalog(spark, tables_dir))


def play_mode_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.play_mode_metrics(_clean_sessions(spark, tables_dir))


def activity_type_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.activity_type_metrics(_clean_sessions(spark, tables_dir))


def daily_session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games.daily_session_metrics(_clean_sessions(spark, tables_dir))


# ----------------------------------------------------------- session history


def upsert_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all exports into a new sessions table and read the table back."""
    from kpiforge.plans.sessions_table import merge_into_sessions_table, read_sessions_table
    from kpiforge.session import scratch_path

    path = scratch_path(spark, "sessions-table")
    exports = _sessions(spark, tables_dir)
    merge_into_sessions_table(spark, exports, path)
    return read_sessions_table(spark, path)


def late_session_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.late_session_exports(_sessions(spark, tables_dir))


def daily_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.daily_active_players(_sessions(spark, tables_dir))


def daily_game_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.daily_game_rank(_sessions(spark, tables_dir))


def _latest(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return sessions.latest_records(_sessions(spark, tables_dir), list(columns))


def player_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir, "PlayerID", "StartTime", "EndTime", "CurrencyEarned", "CurrencySpent")
    return sessions.player_lifetime_summary(latest)


def top_players_by_experience(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return sessions.top_players_by_experience(_latest(spark, tables_dir, "PlayerID", "ExperiencePoints"), k)


def player_currency_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = _latest(spark, tables_dir, "PlayerID", "StartTime", "CurrencyEarned", "CurrencySpent")
    return sessions.player_currency_running_balance(latest)


def weekly_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.weekly_retention_by_cohort(_latest(spark, tables_dir, "PlayerID", "StartTime"))


def weekly_game_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.weekly_game_churn(_latest(spark, tables_dir, "GameID", "PlayerID", "StartTime"))


def concurrent_sessions_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.concurrent_sessions_peak(_latest(spark, tables_dir, "GameID", "StartTime", "EndTime"))


# ------------------------------------------------------------ reference SQL

DEDUPED_CATALOG_CTE = """
deduped AS (
    SELECT * FROM game_catalog
    QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY Publisher, Rating, Genre, Game_Length, ReleaseDate) = 1
)"""

SMALLEST_COPY_CTE = """
smallest AS (
    SELECT * FROM game_catalog
    QUALIFY row_number() OVER (PARTITION BY GameID ORDER BY Publisher ASC NULLS LAST, Rating ASC NULLS LAST,
        Genre ASC NULLS LAST, Game_Length ASC NULLS LAST, ReleaseDate ASC NULLS LAST) = 1
)"""

RECODE_RATING_SQL = f"""
SELECT GameID, Publisher, {rating_case('Rating')} AS Rating, Genre, Game_Length, ReleaseDate FROM game_catalog
"""

CONFLICTING_GAME_COPIES_SQL = """
SELECT GameID, count(*)::BIGINT AS copies,
       count(DISTINCT (Publisher, Rating, Genre, Game_Length, ReleaseDate))::BIGINT AS versions
FROM game_catalog GROUP BY GameID HAVING count(*) > 1
"""

BAND_LEVEL_SQL = """
SELECT SessionID, ExportedAt,
       CASE WHEN Level < 30 THEN 'Beginner' WHEN Level > 30 AND Level < 60 THEN 'Mid-Level'
            WHEN Level > 60 THEN 'Advanced' ELSE 'Unknown' END AS Level
FROM player_sessions
"""

PARSE_SESSION_TIMES_SQL = f"""
SELECT SessionID, ExportedAt, {parse_time('StartTime')} AS StartTime, {parse_time('EndTime')} AS EndTime
FROM player_sessions
"""

SESSION_DURATION_SQL = f"""
WITH {CLEAN_CTE.strip()}
SELECT SessionID, ExportedAt, SessionDuration FROM clean_activities
"""

CLEAN_ACTIVITIES_SQL = f"""
WITH {CLEAN_CTE.strip()}
SELECT PlayerID, GameID, SessionID, StartTime, EndTime, ActivityType, Level, ExperiencePoints,
       AchievementsUnlocked, CurrencyEarned, CurrencySpent, QuestsCompleted, EnemiesDefeated,
       ItemsCollected, Deaths, DistanceTraveled, ChatMessagesSent, TeamEventsParticipated,
       SkillLevelUp, PlayMode, ExportedAt, SessionDuration
FROM clean_activities
"""

SESSION_METRICS_SQL = f"""
WITH {CLEAN_CTE.strip()}
SELECT round(avg(SessionDuration))::DOUBLE AS Avg_SessionDuration_minutes,
       round(avg(ExperiencePoints))::DOUBLE AS Avg_ExperiencePoints,
       round(avg(AchievementsUnlocked))::DOUBLE AS Avg_AchievementsUnlocked,
       round(avg(CurrencyEarned))::DOUBLE AS Avg_CurrencyEarned,
       round(avg(CurrencySpent))::DOUBLE AS Avg_CurrencySpent,
       round(avg(QuestsCompleted))::DOUBLE AS Avg_QuestsCompleted
FROM clean_activities
"""

# Genre and Game_Length of copies of one GameID may differ in the data; the
# reference SQL takes the smallest copy, so it states the result exactly only
# where copies agree on those columns.
GAME_GENRE_METRICS_SQL = f"""
WITH {CLEAN_CTE.strip()}, {DEDUPED_CATALOG_CTE.strip()}
SELECT g.Genre,
       round(avg(a.SessionDuration))::DOUBLE AS Avg_SessionDuration_minutes,
       sum(a.QuestsCompleted)::BIGINT AS Total_QuestsCompleted,
       round(avg(g.Game_Length))::DOUBLE AS Avg_Game_Length_minutes
FROM clean_activities a JOIN deduped g ON a.GameID = g.GameID
GROUP BY g.Genre
"""

PLAYER_LEVEL_METRICS_SQL = f"""
WITH {CLEAN_CTE.strip()}
SELECT Level, round(avg(EnemiesDefeated))::DOUBLE AS Avg_EnemiesDefeated,
       round(avg(QuestsCompleted))::DOUBLE AS Avg_QuestsCompleted
FROM clean_activities GROUP BY Level
"""

UNKNOWN_GAME_SESSIONS_SQL = """
SELECT GameID, count(*)::BIGINT AS session_rows, count(DISTINCT PlayerID)::BIGINT AS players
FROM player_sessions s
WHERE NOT EXISTS (SELECT 1 FROM game_catalog g WHERE g.GameID = s.GameID)
GROUP BY GameID
"""

GENRE_METRICS_BY_RATING_SQL = f"""
WITH {CLEAN_CTE.strip()}, {SMALLEST_COPY_CTE.strip()}
SELECT g.Genre, {rating_case('g.Rating')} AS Rating,
       round(avg(a.SessionDuration))::DOUBLE AS Avg_SessionDuration_minutes,
       sum(a.QuestsCompleted)::BIGINT AS Total_QuestsCompleted,
       round(avg(g.Game_Length))::DOUBLE AS Avg_Game_Length_minutes
FROM clean_activities a JOIN smallest g ON a.GameID = g.GameID
GROUP BY 1, 2
"""

PUBLISHER_SESSION_METRICS_SQL = f"""
WITH {CLEAN_CTE.strip()}, {SMALLEST_COPY_CTE.strip()}
SELECT g.Publisher, count(*)::BIGINT AS session_rows, count(DISTINCT a.PlayerID)::BIGINT AS players,
       sum(a.SessionDuration) AS total_minutes, sum(a.CurrencySpent) AS total_currency_spent
FROM clean_activities a JOIN smallest g ON a.GameID = g.GameID
GROUP BY 1
"""

PLAY_MODE_METRICS_SQL = f"""
WITH {CLEAN_CTE.strip()}
SELECT PlayMode, count(*)::BIGINT AS session_rows, count(DISTINCT PlayerID)::BIGINT AS players,
       avg(SessionDuration) AS avg_minutes, avg(EnemiesDefeated) AS avg_enemies, avg(Deaths) AS avg_deaths
FROM clean_activities GROUP BY PlayMode
"""

ACTIVITY_TYPE_METRICS_SQL = f"""
WITH {CLEAN_CTE.strip()}
SELECT ActivityType, count(*)::BIGINT AS session_rows, count(DISTINCT PlayerID)::BIGINT AS players,
       avg(SessionDuration) AS avg_minutes, sum(ExperiencePoints) AS total_xp
FROM clean_activities GROUP BY ActivityType
"""

UPSERT_SESSIONS_SQL = f"""
WITH {LATEST_CTE.strip()}
SELECT SessionID, PlayerID, GameID, StartTime, EndTime, ActivityType, Level, ExperiencePoints,
       AchievementsUnlocked, CurrencyEarned, CurrencySpent, QuestsCompleted, EnemiesDefeated,
       ItemsCollected, Deaths, DistanceTraveled, ChatMessagesSent, TeamEventsParticipated,
       SkillLevelUp, PlayMode, ExportedAt
FROM latest
"""

JOIN_SESSIONS_GAMES_SQL = f"""
WITH {CLEAN_CTE.strip()}, {DEDUPED_CATALOG_CTE.strip()}
SELECT a.SessionID, a.ExportedAt, a.GameID, a.SessionDuration, a.QuestsCompleted, g.Genre, g.Game_Length
FROM clean_activities a JOIN deduped g ON a.GameID = g.GameID
"""

LEVEL_BAND_BY_GENRE_SQL = f"""
WITH {CLEAN_CTE.strip()}, {DEDUPED_CATALOG_CTE.strip()}
SELECT g.Genre, a.Level, count(*)::BIGINT AS session_rows,
       round(avg(a.EnemiesDefeated))::DOUBLE AS Avg_EnemiesDefeated,
       round(avg(a.QuestsCompleted))::DOUBLE AS Avg_QuestsCompleted
FROM clean_activities a JOIN deduped g ON a.GameID = g.GameID
GROUP BY 1, 2
"""

LATE_SESSION_EXPORTS_SQL = f"""
WITH e AS (SELECT ExportedAt, {parse_time('EndTime')} AS end_ts FROM player_sessions)
SELECT CAST(timezone('UTC', end_ts) AS DATE) AS end_date, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE epoch_us(ExportedAt) - epoch_us(end_ts) > 86400000000)::BIGINT AS late_records,
       max((epoch_us(ExportedAt) - epoch_us(end_ts)) / 3600000000.0) AS max_delay_hours
FROM e WHERE end_ts IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVE_PLAYERS_SQL = f"""
WITH s AS (SELECT PlayerID, SessionID, {parse_time('StartTime')} AS start_ts FROM player_sessions)
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, count(DISTINCT PlayerID)::BIGINT AS players,
       count(DISTINCT SessionID)::BIGINT AS sessions
FROM s WHERE start_ts IS NOT NULL GROUP BY 1
"""

DAILY_GAME_RANK_SQL = f"""
WITH s AS (SELECT PlayerID, GameID, {parse_time('StartTime')} AS start_ts FROM player_sessions),
g AS (
    SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, GameID,
           count(DISTINCT PlayerID)::BIGINT AS players, count(*)::BIGINT AS session_rows
    FROM s WHERE start_ts IS NOT NULL AND GameID IS NOT NULL GROUP BY 1, 2
)
SELECT day, GameID, players, session_rows,
       (rank() OVER (PARTITION BY day ORDER BY players DESC))::INTEGER AS rank
FROM g
"""

PLAYER_LIFETIME_SUMMARY_SQL = f"""
WITH {LATEST_CTE.strip()},
t AS (
    SELECT *, {parse_time('StartTime')} AS s_ts, {parse_time('EndTime')} AS e_ts FROM latest
)
SELECT PlayerID, count(*)::BIGINT AS sessions, min(s_ts) AS first_start, max(e_ts) AS last_end,
       sum({duration('s_ts', 'e_ts')}) AS total_minutes,
       sum(CurrencyEarned) AS earned, sum(CurrencySpent) AS spent,
       coalesce(sum(CurrencyEarned), 0) - coalesce(sum(CurrencySpent), 0) AS net
FROM t GROUP BY PlayerID
"""

TOP_PLAYERS_BY_EXPERIENCE_SQL = f"""
WITH {LATEST_CTE.strip()},
totals AS (
    SELECT PlayerID, sum(ExperiencePoints) AS total_xp FROM latest GROUP BY PlayerID
    HAVING sum(ExperiencePoints) IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY total_xp DESC, PlayerID))::INTEGER AS pos, PlayerID, total_xp
FROM totals ORDER BY pos LIMIT 100
"""

PLAYER_CURRENCY_RUNNING_BALANCE_SQL = f"""
WITH {LATEST_CTE.strip()},
t AS (
    SELECT PlayerID, SessionID, {parse_time('StartTime')} AS StartTime,
           coalesce(CurrencyEarned, 0) - coalesce(CurrencySpent, 0) AS delta
    FROM latest
)
SELECT PlayerID, SessionID, StartTime,
       sum(delta) OVER (PARTITION BY PlayerID ORDER BY StartTime, SessionID
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM t WHERE StartTime IS NOT NULL
"""

CONCURRENT_SESSIONS_PEAK_SQL = f"""
WITH {LATEST_CTE.strip()},
s AS (
    SELECT GameID, {parse_time('StartTime')} AS s_ts, {parse_time('EndTime')} AS e_ts FROM latest
),
ok AS (SELECT * FROM s WHERE GameID IS NOT NULL AND s_ts IS NOT NULL AND e_ts IS NOT NULL AND e_ts > s_ts),
ev AS (
    SELECT GameID, s_ts AS t, 1 AS d FROM ok UNION ALL SELECT GameID, e_ts, -1 FROM ok
),
inst AS (SELECT GameID, t, sum(d) AS d FROM ev GROUP BY 1, 2),
lv AS (
    SELECT GameID, t, sum(d) OVER (PARTITION BY GameID ORDER BY t ROWS UNBOUNDED PRECEDING) AS level FROM inst
)
SELECT GameID, max(level)::BIGINT AS peak, arg_min(t, (-level, t)) AS peak_at
FROM lv GROUP BY GameID
"""

DAILY_SESSION_METRICS_SQL = f"""
WITH {CLEAN_CTE.strip()}
SELECT CAST(timezone('UTC', StartTime) AS DATE) AS day, count(*)::BIGINT AS session_rows,
       round(avg(SessionDuration))::DOUBLE AS Avg_SessionDuration_minutes,
       round(avg(ExperiencePoints))::DOUBLE AS Avg_ExperiencePoints,
       round(avg(AchievementsUnlocked))::DOUBLE AS Avg_AchievementsUnlocked,
       round(avg(CurrencyEarned))::DOUBLE AS Avg_CurrencyEarned,
       round(avg(CurrencySpent))::DOUBLE AS Avg_CurrencySpent,
       round(avg(QuestsCompleted))::DOUBLE AS Avg_QuestsCompleted
FROM clean_activities WHERE StartTime IS NOT NULL GROUP BY 1
"""

WEEKLY_RETENTION_BY_COHORT_SQL = f"""
WITH {LATEST_CTE.strip()},
w AS (
    SELECT DISTINCT PlayerID, CAST(date_trunc('week', timezone('UTC', {parse_time('StartTime')})) AS DATE) AS week
    FROM latest WHERE {parse_time('StartTime')} IS NOT NULL
),
c AS (SELECT PlayerID, min(week) AS cohort_week FROM w GROUP BY 1),
sizes AS (SELECT cohort_week, count(*)::BIGINT AS cohort_players FROM c GROUP BY 1),
a AS (
    SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*)::BIGINT AS players
    FROM w JOIN c USING (PlayerID) GROUP BY 1, 2
)
SELECT a.cohort_week, a.week_offset, a.players, s.cohort_players, a.players / s.cohort_players AS retention
FROM a JOIN sizes s USING (cohort_week)
"""

WEEKLY_GAME_CHURN_SQL = f"""
WITH {LATEST_CTE.strip()},
a AS (
    SELECT DISTINCT GameID, PlayerID,
           CAST(date_trunc('week', timezone('UTC', {parse_time('StartTime')})) AS DATE) AS week
    FROM latest WHERE GameID IS NOT NULL AND {parse_time('StartTime')} IS NOT NULL
),
flagged AS (
    SELECT a.*, NOT EXISTS (
        SELECT 1 FROM a b WHERE b.GameID = a.GameID AND b.PlayerID = a.PlayerID AND b.week = a.week + 7
    ) AS churned
    FROM a
)
SELECT GameID, week, count(*)::BIGINT AS active_players,
       count(*) FILTER (WHERE churned)::BIGINT AS churned_players,
       count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM flagged WHERE week < (SELECT max(week) FROM a)
GROUP BY 1, 2
"""


def game_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often players go from one game to another, per pair of games."""
    return sessions.game_switches(sessions.upsert_sessions(_sessions(spark, tables_dir)))


_STARTS_CTE = f"""{LATEST_CTE.strip()},
starts AS (
    SELECT PlayerID, GameID, SessionID, {parse_time('StartTime')} AS st FROM latest
    WHERE GameID IS NOT NULL AND {parse_time('StartTime')} IS NOT NULL
)"""

GAME_SWITCHES_SQL = f"""
WITH {_STARTS_CTE},
pairs AS (
    SELECT PlayerID, lag(GameID) OVER (PARTITION BY PlayerID ORDER BY st, SessionID) AS from_game, GameID AS to_game
    FROM starts
)
SELECT from_game, to_game, count(*)::BIGINT AS switches, count(DISTINCT PlayerID)::BIGINT AS players
FROM pairs WHERE from_game <> to_game GROUP BY 1, 2
"""


def game_churn_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose gaps between sessions of a game grow week over week."""
    return sessions.game_churn_signals(sessions.upsert_sessions(_sessions(spark, tables_dir)))


GAME_CHURN_SIGNALS_SQL = f"""
WITH {_STARTS_CTE},
gaps AS (
    SELECT GameID, PlayerID, st, lag(st) OVER (PARTITION BY GameID, PlayerID ORDER BY st, SessionID) AS before FROM starts
),
weekly AS (
    SELECT GameID, PlayerID, CAST(date_trunc('week', timezone('UTC', st)) AS DATE) AS week,
           sum(epoch_us(st) - epoch_us(before))::DOUBLE / count(*) / 3.6e9 AS gap
    FROM gaps WHERE before IS NOT NULL GROUP BY 1, 2, 3
),
steps AS (
    SELECT *, coalesce(gap > lag(gap) OVER w, false) AS rises, row_number() OVER w AS n,
           count(*) OVER (PARTITION BY GameID, PlayerID) AS weeks
    FROM weekly WINDOW w AS (PARTITION BY GameID, PlayerID ORDER BY week)
)
SELECT GameID, PlayerID, max(week) AS last_week, max_by(gap, week) AS gap_hours,
       (max(weeks) - max(n) FILTER (WHERE NOT rises))::BIGINT AS rising_weeks
FROM steps GROUP BY 1, 2 HAVING max(weeks) > max(n) FILTER (WHERE NOT rises)
"""


def overlapping_player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who are in several sessions at the same time, and for how long."""
    return sessions.overlapping_player_sessions(sessions.upsert_sessions(_sessions(spark, tables_dir)))


OVERLAPPING_PLAYER_SESSIONS_SQL = f"""
WITH {LATEST_CTE.strip()},
s AS (
    SELECT PlayerID, SessionID, {parse_time('StartTime')} AS st, {parse_time('EndTime')} AS en
    FROM latest WHERE {parse_time('EndTime')} > {parse_time('StartTime')}
),
flagged AS (
    SELECT PlayerID, EXISTS (
        SELECT 1 FROM s b WHERE b.PlayerID = s.PlayerID AND b.SessionID <> s.SessionID AND b.st < s.en AND b.en > s.st
    ) AS with_another
    FROM s
),
instants AS (SELECT PlayerID, st AS t FROM s UNION SELECT PlayerID, en FROM s),
pieces AS (SELECT PlayerID, t, lead(t) OVER (PARTITION BY PlayerID ORDER BY t) AS upto FROM instants),
shared AS (
    SELECT p.PlayerID, epoch_us(p.upto) - epoch_us(p.t) AS us FROM pieces p
    JOIN s ON s.PlayerID = p.PlayerID AND s.st <= p.t AND s.en > p.t GROUP BY p.PlayerID, p.t, p.upto HAVING count(*) > 1
),
minutes AS (SELECT PlayerID, sum(us) / 6e7 AS overlap_minutes FROM shared GROUP BY 1)
SELECT PlayerID, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE with_another)::BIGINT AS overlapping_sessions,
       any_value(overlap_minutes)::DOUBLE AS overlap_minutes
FROM flagged JOIN minutes USING (PlayerID) GROUP BY 1
"""
