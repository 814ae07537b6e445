"""Approximate and sampled queries over the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.operators import games, retail, sketches
from kpiforge.sources.tables import read_game_catalog, read_player_sessions, read_purchase_log

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def approx_distinct_players_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_players_by_game(read_player_sessions(spark, tables_dir))


def approx_distinct_items_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_items_by_store(retail.parse_purchases(read_purchase_log(spark, tables_dir)))


def approx_session_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = games.join_sessions_games(
        games.clean_activities(read_player_sessions(spark, tables_dir)),
        games.clean_games(read_game_catalog(spark, tables_dir)),
    )
    return sketches.approx_session_duration_quantiles(joined)


def approx_median_sale_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = retail.filter_valid_cost(retail.parse_purchases(read_purchase_log(spark, tables_dir)))
    return sketches.approx_median_sale_by_store(valid)


def approx_heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitter_items(retail.parse_purchases(read_purchase_log(spark, tables_dir)))


def sampled_session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI 1 on a 1% sample; a row is known by its session, export time and copy number."""
    copies = Window.partitionBy("SessionID", "ExportedAt").orderBy(F.lit(1))
    sessions = read_player_sessions(spark, tables_dir).withColumn("_copy", F.row_number().over(copies))
    identity = [F.col("SessionID"), F.unix_micros("ExportedAt"), F.col("_copy")]
    return sketches.sampled_session_metrics(
        games.clean_activities(sessions), identity, fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED
    )
