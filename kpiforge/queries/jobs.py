"""Queries that run a whole job or a sink and return what was written, read back.

Outputs go to a fresh folder under the session's checkpoint root (the shared
folder named by ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import games, retail
from kpiforge.plans import retail_reports
from kpiforge.plans.game_kpis import run_game_kpis as run_game_kpis_job
from kpiforge.plans.game_kpis import stack_kpis
from kpiforge.plans.figures_history import FIGURES, publish_daily_figures
from kpiforge.plans.name_master import write_name_master
from kpiforge.plans.session_snapshots import take_snapshots
from kpiforge.plans.session_facts import load_session_facts, stack_facts
from kpiforge.session import scratch_path
from kpiforge.sources import synthetic
from kpiforge.sources.tables import read_game_catalog, read_player_sessions, read_purchase_log, table_path
from kpiforge.sources.formats import read_csv_table, read_tsv, write_csv_table, write_parquet, write_tsv
from kpiforge.queries import games as game_queries
from kpiforge.queries import retail as retail_queries
from kpiforge.queries.sql_parts import LATEST_CTE, PARSED_CTE, WS, duration, parse_time

# Fixed parameters of the generator query, so its output is reproducible.
GENERATOR_SEED = 42
GENERATOR_AS_OF = dt.date(2026, 12, 1)
GENERATOR_ROWS = 100_000


def run_game_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the game KPI job on the folder's tables and stack the three written outputs."""
    out = scratch_path(spark, "game-kpis")
    written = run_game_kpis_job(
        spark, table_path(tables_dir, "game_catalog"), table_path(tables_dir, "player_sessions"), out
    )
    return stack_kpis(spark, written)


def run_session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the exports into a table of sessions with their games, and return it with those set aside."""
    run = scratch_path(spark, "session-facts")
    exports, catalog = read_player_sessions(spark, tables_dir), read_game_catalog(spark, tables_dir)
    return stack_facts(spark, load_session_facts(spark, exports, catalog, f"{run}/sessions", f"{run}/facts"))


def order_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four retail answers in key order and read them back with each line's position."""
    written = retail_reports.run_retail_reports(spark, read_purchase_log(spark, tables_dir), scratch_path(spark, "ordered-reports"))
    return retail_reports.stack_answers(spark, written, ordered=True)


def write_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the genre KPI twice to one path (the second replaces the first) and read it back."""
    path = scratch_path(spark, "genre-kpi")
    result = game_queries.game_genre_metrics(spark, tables_dir)
    write_parquet(result, path)
    write_parquet(result, path)
    return spark.read.parquet(path)


def write_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write parsed session times as headed CSV and read them back by header name."""
    path = scratch_path(spark, "session-times-csv")
    times = games.parse_session_times(read_player_sessions(spark, tables_dir)).select(
        "SessionID", "ExportedAt", "StartTime", "EndTime"
    )
    write_csv_table(times, path)
    return read_csv_table(spark, path, times.schema)


def write_tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the mean sale per store as headerless TSV to a new folder and read it back."""
    path = scratch_path(spark, "avg-sale-tsv")
    result = retail.avg_sale_by_store(retail.parse_purchases(read_purchase_log(spark, tables_dir)))
    write_tsv(result, path)
    return read_tsv(spark, path, result.schema)


def run_generate_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate a synthetic catalog and sessions as large as the folder's tables, as CSV.

    The sizes come from the tables (distinct catalog games, session records), so
    the synthetic copy matches the real volumes.  Returns the generated session
    records read back from their CSV by header name.
    """
    from kpiforge import schemas
    from kpiforge.plans.generate import run_generate_datasets as generate_job

    n_sessions = read_player_sessions(spark, tables_dir).count()
    n_games = read_game_catalog(spark, tables_dir).select("GameID").distinct().count()
    written = generate_job(
        spark, scratch_path(spark, "generated"), max(n_games, 1), n_sessions, GENERATOR_SEED, GENERATOR_AS_OF
    )
    return read_csv_table(spark, written["activities"], schemas.SESSION_RECORD)


def generate_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate session records for the catalog's games with fixed seed and month."""
    return synthetic.generate_activities(
        spark,
        read_game_catalog(spark, tables_dir),
        n=GENERATOR_ROWS,
        seed=GENERATOR_SEED,
        as_of=GENERATOR_AS_OF,
    )


def run_name_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the map from store and item names to their master names, and return it."""
    return write_name_master(spark, retail.parse_purchases(read_purchase_log(spark, tables_dir)), scratch_path(spark, "name-master"))


def run_daily_figures_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the session figures of every day of exports, and return all their versions."""
    versions = publish_daily_figures(spark, read_player_sessions(spark, tables_dir), scratch_path(spark, "daily-figures"))
    return versions.select("day", "published_on", *FIGURES)


def run_sessions_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a snapshot of the sessions table per week of exports, and return their sizes."""
    return take_snapshots(spark, read_player_sessions(spark, tables_dir), scratch_path(spark, "snapshots")).drop("path")


# ------------------------------------------------------------ reference SQL

def _stack(report: str, grp: str | None, sql: str, metrics: list[str]) -> str:
    group = grp if grp else "NULL::VARCHAR"
    return "\nUNION ALL\n".join(
        f"SELECT '{report}' AS report, {group} AS grp, '{m}' AS metric, {m}::DOUBLE AS value FROM ({sql})"
        for m in metrics
    )


RUN_GAME_KPIS_SQL = "\nUNION ALL\n".join(
    [
        _stack(
            "session_metrics",
            None,
            game_queries.SESSION_METRICS_SQL,
            [
                "Avg_SessionDuration_minutes",
                "Avg_ExperiencePoints",
                "Avg_AchievementsUnlocked",
                "Avg_CurrencyEarned",
                "Avg_CurrencySpent",
                "Avg_QuestsCompleted",
            ],
        ),
        _stack(
            "game_genre_metrics",
            "Genre",
            game_queries.GAME_GENRE_METRICS_SQL,
            ["Avg_SessionDuration_minutes", "Total_QuestsCompleted", "Avg_Game_Length_minutes"],
        ),
        _stack(
            "player_level_metrics",
            "Level",
            game_queries.PLAYER_LEVEL_METRICS_SQL,
            ["Avg_EnemiesDefeated", "Avg_QuestsCompleted"],
        ),
    ]
)

ORDER_REPORT_FILES_SQL = f"""
SELECT report, row_number() OVER (PARTITION BY report ORDER BY coalesce(store, item)) AS pos, store, item, value FROM (
    SELECT 'q1' AS report, NULL::VARCHAR AS store, item, total_sales AS value FROM ({retail_queries.REVENUE_BY_ITEM_SQL})
    UNION ALL SELECT 'q2', NULL, item, total_sales FROM ({retail_queries.TOP_ITEM_BY_REVENUE_SQL})
    UNION ALL SELECT 'q3', store, NULL, avg_sale FROM ({retail_queries.AVG_SALE_BY_STORE_SQL})
    UNION ALL SELECT 'q4', store, item, sales_count::DOUBLE FROM ({retail_queries.TOP_ITEM_PER_STORE_SQL})
)
"""

RUN_SESSION_FACTS_SQL = f"""
WITH {LATEST_CTE.strip()},
games AS (SELECT GameID, any_value(Genre) AS Genre FROM game_catalog GROUP BY 1),
timed AS (SELECT *, {parse_time('StartTime')} AS st, {parse_time('EndTime')} AS en FROM latest)
SELECT SessionID,
       CASE WHEN st IS NULL THEN 'bad_start' WHEN g.GameID IS NULL THEN 'unknown_game' ELSE 'loaded' END AS status,
       CAST(timezone('UTC', st) AS DATE) AS day, PlayerID, t.GameID,
       CASE WHEN Level < 30 THEN 'Beginner' WHEN Level > 30 AND Level < 60 THEN 'Mid-Level'
            WHEN Level > 60 THEN 'Advanced' ELSE 'Unknown' END AS Level,
       {duration('st', 'en')} AS SessionDuration, Genre
FROM timed t LEFT JOIN games g ON g.GameID = t.GameID
"""

RUN_NAME_MASTER_SQL = f"""
WITH {PARSED_CTE.strip()},
named AS (
    SELECT 'store' AS kind, ltrim(store, {WS}) AS name, cost_value FROM valid
    UNION ALL SELECT 'item', ltrim(item, {WS}), cost_value FROM valid
),
names AS (
    SELECT kind, name, lower(regexp_replace(trim(name, {WS}), '[' || {WS} || ']+', ' ', 'g')) AS plain,
           count(*) AS lines, sum(cost_value) AS revenue
    FROM named WHERE name <> '' GROUP BY kind, name
)
SELECT kind, name, first_value(name) OVER (PARTITION BY kind, plain ORDER BY lines DESC, name) AS master_name,
       lines, revenue, sum(revenue) OVER (PARTITION BY kind, plain) AS master_revenue
FROM names
"""

RUN_DAILY_FIGURES_HISTORY_SQL = f"""
WITH dates AS (SELECT DISTINCT CAST(timezone('UTC', ExportedAt) AS DATE) AS published_on FROM player_sessions),
latest AS (
    SELECT published_on, {parse_time('StartTime')} AS st, {parse_time('EndTime')} AS en, QuestsCompleted
    FROM dates JOIN player_sessions ON CAST(timezone('UTC', ExportedAt) AS DATE) <= published_on
    QUALIFY row_number() OVER (PARTITION BY published_on, SessionID ORDER BY ExportedAt DESC) = 1
),
counted AS (
    SELECT CAST(timezone('UTC', st) AS DATE) AS day, published_on, count(*) AS sessions,
           CAST(sum(coalesce(floor(epoch(en)) - floor(epoch(st)), 0)) AS BIGINT) AS seconds,
           CAST(sum(coalesce(QuestsCompleted, 0)) AS BIGINT) AS quests
    FROM latest WHERE st IS NOT NULL GROUP BY 1, 2
),
filled AS (
    SELECT day, published_on, coalesce(sessions, 0) AS sessions, coalesce(seconds, 0) AS seconds, coalesce(quests, 0) AS quests
    FROM (SELECT DISTINCT day FROM counted) CROSS JOIN dates LEFT JOIN counted USING (day, published_on)
)
SELECT * FROM filled
QUALIFY (sessions, seconds, quests) <> lag((sessions, seconds, quests), 1, (0::BIGINT, 0::BIGINT, 0::BIGINT)) OVER (PARTITION BY day ORDER BY published_on)
"""

RUN_SESSIONS_SNAPSHOTS_SQL = """
WITH exports AS (SELECT DISTINCT SessionID, CAST(date_trunc('week', timezone('UTC', ExportedAt)) AS DATE) AS week FROM player_sessions),
numbered AS (SELECT week, row_number() OVER (PARTITION BY SessionID ORDER BY week) = 1 AS is_new FROM exports),
weeks AS (SELECT week, count(*) FILTER (is_new) AS new_sessions, count(*) FILTER (NOT is_new) AS changed_sessions FROM numbered GROUP BY week)
SELECT week, CAST(sum(new_sessions) OVER (ORDER BY week) AS BIGINT) AS sessions, new_sessions, changed_sessions FROM weeks
"""
