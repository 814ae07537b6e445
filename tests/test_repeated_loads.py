"""Jobs that run again and again: later exports add to what is there, repeated ones change nothing."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kpiforge.operators.journeys import active_players, play_visits
from kpiforge.operators.sessions import upsert_sessions
from kpiforge.plans.figures_history import daily_figures_versions, publish_daily_figures
from kpiforge.plans.player_days import load_player_days
from kpiforge.plans.session_snapshots import current_sessions, read_snapshots, take_snapshots
from kpiforge.sources.tables import read_player_sessions
from kpiforge.streaming.runner import run_to_end
from kpiforge.streaming.sessions import run_visits_stream
from tests.conftest import tables_dir
from tests.frames import assert_same_rows
from tests.test_plans import plan


@pytest.fixture(scope="module")
def records(spark):
    return read_player_sessions(spark, tables_dir("sf0.001"))


def until(records, day):
    return records.where(F.col("ExportedAt") < F.lit(day).cast("timestamp"))


def same(a, b):
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_figures_are_published_day_by_day(spark, records, scratch):
    path = f"{scratch}/figures"
    first = publish_daily_figures(spark, until(records, "2026-11-10"), path).collect()
    assert set(first) < set(publish_daily_figures(spark, records, path).collect())
    same(publish_daily_figures(spark, records, path), daily_figures_versions(records))


def test_snapshots_are_complete_and_taken_once(spark, records, scratch):
    # The exports of whole weeks.
    early = take_snapshots(spark, until(records, "2026-11-16"), scratch).collect()
    assert early[0].week == dt.date(2026, 9, 28) or early[0].week.weekday() == 0
    same(current_sessions(spark, records, scratch), upsert_sessions(records))
    late = take_snapshots(spark, records, scratch)
    assert set(early) < set(late.collect())
    taken = late.collect()
    assert sorted(take_snapshots(spark, records, scratch).collect()) == sorted(taken)
    for row in taken[::5]:
        monday = row.week + dt.timedelta(days=7)
        same(spark.read.parquet(row.path), upsert_sessions(until(records, str(monday))))
    assert read_snapshots(spark, f"{scratch}/nothing").isEmpty()


def test_sessions_are_sorted_once_for_all_missing_snapshots(spark, records, scratch, monkeypatch):
    write, sorts = DataFrameWriter.parquet, []

    def watched(self, path, *args, **options):
        sorts.append("Window" in plan(self._df))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    assert take_snapshots(spark, until(records, "2026-10-26"), scratch).count() == 4
    assert sum(sorts) == 1


def test_player_days_do_not_depend_on_how_exports_are_loaded(spark, records, scratch):
    table = f"{scratch}/sessions"
    load_player_days(spark, records.where("ExportedAt >= '2026-11-10'"), table, f"{scratch}/a")
    parts = load_player_days(spark, until(records, "2026-11-20"), table, f"{scratch}/b")
    again = load_player_days(spark, records, table, f"{scratch}/c")
    same(parts, again)
    same(again, load_player_days(spark, records, f"{scratch}/other", f"{scratch}/d"))
    daily = active_players(again, {"players_1": 1}).where("GameID is null").select("day", "players_1")
    same(daily, again.where("GameID is null").groupBy("day").agg(F.count_distinct("PlayerID")))


def test_late_records_join_split_and_end_visits(spark, records, scratch):
    def export(number, *rows):
        made = [
            (player, session, f"2026-10-01T{start}:00", f"2026-10-01T{end}:00", dt.datetime(2026, 10, 2, number))
            for player, session, start, end in rows
        ]
        frame = spark.createDataFrame(made, "PlayerID string, SessionID string, StartTime string, EndTime string, ExportedAt timestamp")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in records.schema if f.name not in frame.columns]
        frame.select("*", *missing).select(records.columns).coalesce(1).write.mode("append").parquet(f"{scratch}/exports")

    def visits():
        found = run_visits_stream(spark, f"{scratch}/exports", f"{scratch}/out", f"{scratch}/checkpoint", run=run_to_end)
        return sorted((r.PlayerID, f"{r.visit_start:%H:%M}", f"{r.visit_end:%H:%M}", r.sessions) for r in found.collect())

    export(1, ("p", "a", "10:00", "10:20"), ("p", "b", "11:00", "11:30"), ("q", "c", "10:00", "10:01"))
    assert visits() == [("p", "10:00", "10:20", 1), ("p", "11:00", "11:30", 1), ("q", "10:00", "10:01", 1)]
    # A late session joins two visits; a correction leaves the other player without any.
    export(2, ("p", "d", "10:30", "10:35"), ("q", "c", "10:00", "09:00"))
    assert visits() == [("p", "10:00", "11:30", 3)]
    # It belongs to the other player after all, and the visit falls apart again.
    export(3, ("q", "d", "10:30", "10:35"))
    assert visits() == [("p", "10:00", "10:20", 1), ("p", "11:00", "11:30", 1), ("q", "10:30", "10:35", 1)]
    same(play_visits(upsert_sessions(spark.read.parquet(f"{scratch}/exports"))), spark.createDataFrame(
        [("p", dt.datetime(2026, 10, 1, 10), dt.datetime(2026, 10, 1, 10, 20), 1), ("p", dt.datetime(2026, 10, 1, 11), dt.datetime(2026, 10, 1, 11, 30), 1), ("q", dt.datetime(2026, 10, 1, 10, 30), dt.datetime(2026, 10, 1, 10, 35), 1)],
        "PlayerID string, visit_start timestamp, visit_end timestamp, sessions long",
    ))
