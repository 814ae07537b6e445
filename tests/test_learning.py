"""Models on data built here: held-out accuracy, recovered groups, unplayed recommendations."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kpiforge.operators import games, sketches
from kpiforge.sources import synthetic

LATEST = (
    "SessionID string, PlayerID string, GameID string, StartTime string, EndTime string, ExportedAt timestamp, "
    "QuestsCompleted int, EnemiesDefeated int, CurrencySpent double, ChatMessagesSent int, TeamEventsParticipated int"
)


def session(i, player, game, minutes, quests=1, enemies=1, spent=1.0, chat=1, team=0):
    start = dt.datetime(2026, 10, 1) + dt.timedelta(hours=i % 500)
    end = start + dt.timedelta(minutes=minutes)
    return (f"s{i}", player, game, start.isoformat(), end.isoformat(), end, quests, enemies, spent, chat, team)


def test_sample_meets_its_bounds_on_a_large_table(spark):
    acts = synthetic.generate_activities(
        spark, spark.createDataFrame([("g1",), ("g2",)], "GameID string"), n=120_000, seed=9, as_of=dt.date(2026, 10, 1)
    )
    acts = acts.withColumn("StartTime", F.date_format("StartTime", "yyyy-MM-dd'T'HH:mm:ss")).withColumn(
        "EndTime", F.date_format("EndTime", "yyyy-MM-dd'T'HH:mm:ss")
    )
    clean = games.clean_activities(acts).cache()
    sample = sketches.sampled_session_metrics(clean, [F.col("SessionID")], fraction=0.01, seed=1).collect()[0]
    full = clean.agg(F.avg("SessionDuration"), F.avg("ExperiencePoints"), F.avg("QuestsCompleted")).collect()[0]
    assert abs(sample.sampled_rows - 1200) <= 120
    assert abs(sample.avg_minutes - full[0]) <= 0.03 * full[0]
    assert abs(sample.avg_xp - full[1]) <= 0.03 * full[1]
    assert abs(sample.avg_quests - full[2]) <= 0.03 * full[2]
    clean.unpersist()
