"""The game analytics job: clean the catalog and the sessions, write three KPI outputs.

The session table is scanned once.  That scan is folded into a small table of
sums and counts per (level band, GameID); all three KPIs follow from it, with
means taken from exact totals and rounded only at the end.  The partial table
is written next to the outputs, which also cuts the lineage, so rewriting the
three outputs never rescans the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge import schemas
from kpiforge.functions.codes import round_half_away
from kpiforge.operators import games
from kpiforge.plans.concurrent import write_concurrently
from kpiforge.sources.tables import conform
from kpiforge.sources.formats import read_csv_table, write_parquet

OUTPUT_NAMES = {
    "session_metrics": "Session_metrics.parquet",
    "game_genre_metrics": "Games_genre_metrics.parquet",
    "player_level_metrics": "Player_level_metrics.parquet",
}
PARTIALS_NAME = "_session_partials.parquet"

# Measures of the three KPIs, each kept as a sum and a count of non-null values.
KPI_MEASURES = [
    "SessionDuration",
    "ExperiencePoints",
    "AchievementsUnlocked",
    "CurrencyEarned",
    "CurrencySpent",
    "QuestsCompleted",
    "EnemiesDefeated",
]


def read_input(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    """Read an input by column name into declared types; a missing column fails."""
    if fmt == "csv":
        return read_csv_table(spark, path, schema)
    return conform(spark.read.format(fmt).load(path), schema, path)


def session_partials(clean_sessions: DataFrame) -> DataFrame:
    """Sums and non-null counts of every KPI measure per (Level band, GameID), plus row counts.

    The group count is bounded by bands times games, whatever the number of records.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in KPI_MEASURES:
        aggs.append(F.sum(F.col(m).cast("double")).alias(f"sum_{m}"))
        aggs.append(F.count(m).alias(f"n_{m}"))
    # QuestsCompleted is also kept as an exact integer total.
    aggs.append(F.sum("QuestsCompleted").cast("long").alias("total_QuestsCompleted"))
    return clean_sessions.groupBy("Level", "GameID").agg(*aggs)


def _mean(measure: str) -> F.Column:
    return F.sum(f"sum_{measure}") / F.sum(f"n_{measure}")


def kpis_from_partials(partials: DataFrame, clean_catalog: DataFrame) -> dict[str, DataFrame]:
    """The three KPIs from the partial table and the cleaned catalog."""
    session = partials.agg(
        *[
            round_half_away(_mean(m)).alias(name)
            for m, name in zip(KPI_MEASURES[:6], schemas.SESSION_METRICS_COLUMNS)
        ]
    )
    catalog = clean_catalog.select("GameID", "Genre", "Game_Length")
    genre = (
        partials.join(catalog, "GameID", "inner")
        .groupBy("Genre")
        .agg(
            round_half_away(_mean("SessionDuration")).alias("Avg_SessionDuration_minutes"),
            F.sum("total_QuestsCompleted").cast("long").alias("Total_QuestsCompleted"),
            # Session-weighted: each game's length counts once per session record.
            round_half_away(
                F.sum(F.col("Game_Length") * F.col("rows"))
                / F.sum(F.when(F.col("Game_Length").isNotNull(), F.col("rows")))
            ).alias("Avg_Game_Length_minutes"),
        )
    )
    level = partials.groupBy("Level").agg(
        round_half_away(_mean("EnemiesDefeated")).alias("Avg_EnemiesDefeated"),
        round_half_away(_mean("QuestsCompleted")).alias("Avg_QuestsCompleted"),
    )
    return {"session_metrics": session, "game_genre_metrics": genre, "player_level_metrics": level}


def run_game_kpis(
    spark: SparkSession,
    games_path: str,
    sessions_path: str,
    out_dir: str,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Read, clean once, aggregate once, and write the three KPI outputs (replacing old ones).

    Returns the path of each written output.
    """
    catalog = games.clean_games(read_input(spark, games_path, schemas.GAME_CATALOG, fmt))
    records = read_input(spark, sessions_path, schemas.SESSION_RECORD, fmt)
    partials_path = f"{out_dir.rstrip('/')}/{PARTIALS_NAME}"
    write_parquet(session_partials(games.clean_activities(records)), partials_path)
    partials = spark.read.parquet(partials_path)
    kpis = kpis_from_partials(partials, catalog)
    written = {report: f"{out_dir.rstrip('/')}/{OUTPUT_NAMES[report]}" for report in kpis}
    write_concurrently({written[report]: df for report, df in kpis.items()}, write_parquet)
    return written


def stack_kpis(spark: SparkSession, outputs: dict[str, str]) -> DataFrame:
    """The written KPI outputs read back as rows of (report, grp, metric, value)."""
    parts = []
    for report, path in outputs.items():
        df = spark.read.parquet(path)
        group = {"session_metrics": None, "game_genre_metrics": "Genre", "player_level_metrics": "Level"}[report]
        metrics = [c for c in df.columns if c != group]
        grp = F.col(group) if group else F.lit(None).cast("string")
        wide = df.select(grp.alias("grp"), *[F.col(m).cast("double").alias(m) for m in metrics])
        long = wide.unpivot("grp", metrics, "metric", "value")
        parts.append(long.select(F.lit(report).alias("report"), "grp", "metric", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
