"""Load session exports and the catalog into one table of sessions with their games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.times import utc_date
from kpiforge.operators.games import clean_activities, clean_games
from kpiforge.plans.concurrent import write_concurrently
from kpiforge.plans.sessions_table import merge_into_sessions_table, read_sessions_table
from kpiforge.sources.formats import refuse_existing

FACT_COLUMNS = ["SessionID", "status", "day", "PlayerID", "GameID", "Level", "SessionDuration", "Genre"]


def session_facts(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned sessions with their game's columns, a ``status`` and the UTC ``day`` of their start.

    The status is ``bad_start`` if the start does not parse, else ``unknown_game`` if the
    catalog lacks the game, else ``loaded``.  The times as delivered stay in ``StartText``
    and ``EndText``.
    """
    texts = latest.withColumns({"StartText": F.col("StartTime"), "EndText": F.col("EndTime")})
    games = clean_games(catalog).withColumn("_known", F.lit(True))
    status = (
        F.when(F.col("StartTime").isNull(), "bad_start").when(F.col("_known").isNull(), "unknown_game").otherwise("loaded")
    )
    joined = clean_activities(texts).join(games, "GameID", "left")
    return joined.withColumns({"status": status, "day": utc_date(F.col("StartTime"))}).drop("_known")


def load_session_facts(
    spark: SparkSession, exports: DataFrame, catalog: DataFrame, sessions_table: str, out_dir: str
) -> dict[str, str]:
    """Merge ``exports`` into the sessions table and write its facts to the new folder ``out_dir``.

    ``loaded`` is divided by day; ``quarantine`` holds the other sessions with their time
    texts.  Both are made from the whole merged table and the catalog as it is now, so a
    corrected session or a game listed later is in its right place whatever came before.
    Returns the path of each.
    """
    out_dir = out_dir.rstrip("/")
    refuse_existing(spark, out_dir)
    merge_into_sessions_table(spark, exports, sessions_table)
    facts = session_facts(read_sessions_table(spark, sessions_table), catalog)
    # Rebalancing gives each day few files and splits a day that is too large for one task.
    loaded = facts.where("status = 'loaded'").drop("StartText", "EndText").hint("rebalance", "day")
    quarantine = facts.where("status <> 'loaded'").select(*FACT_COLUMNS, "StartText", "EndText")
    written = {"loaded": f"{out_dir}/loaded", "quarantine": f"{out_dir}/quarantine"}

    def write(df: DataFrame, path: str) -> None:
        (df.write.partitionBy("day") if path == written["loaded"] else df.write).parquet(path)

    write_concurrently({written["loaded"]: loaded, written["quarantine"]: quarantine}, write)
    return written


def stack_facts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """Both written tables as one, with the columns they share."""
    schema = "SessionID string, status string, day date, PlayerID string, GameID string, Level string, SessionDuration double, Genre string"
    loaded, quarantine = (spark.read.schema(schema).parquet(written[name]).select(*FACT_COLUMNS) for name in ("loaded", "quarantine"))
    return loaded.unionByName(quarantine)
