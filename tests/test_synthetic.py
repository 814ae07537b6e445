import datetime as dt

from pyspark.sql import functions as F

from kpiforge.sources import synthetic


def test_generated_sessions_hold_their_domains_and_join(spark):
    games = synthetic.generate_games(spark, 7, seed=3, as_of=dt.date(2026, 12, 1))
    acts = synthetic.generate_activities(spark, games, n=3000, seed=3, as_of=dt.date(2026, 12, 1))
    rows = acts.collect()
    assert len(rows) == 3000
    assert len({r.SessionID for r in rows}) == 3000 and len({r.PlayerID for r in rows}) == 3000
    assert {r.GameID for r in rows} <= {r.GameID for r in games.collect()}
    for r in rows:
        assert r.StartTime.year == 2026 and r.StartTime.month == 12
        minutes = (r.EndTime - r.StartTime).total_seconds() / 60
        assert 30 <= minutes <= 300 and minutes == int(minutes)
        assert 1 <= r.Level <= 100 and 0 <= r.QuestsCompleted <= 20 and 100 <= r.ExperiencePoints <= 10000
        assert r.ActivityType in synthetic.ACTIVITY_TYPES and r.PlayMode in synthetic.PLAY_MODES
        assert r.SessionID[14] == "4" and r.SessionID[19] in "89ab"
    assert acts.where(F.greatest(*[F.col(c).isNull().cast("int") for c in acts.columns]) > 0).count() == 0


def test_generation_ignores_partitioning(spark):
    games = synthetic.generate_games(spark, 5, seed=1, as_of=dt.date(2026, 1, 31))
    a = synthetic.generate_activities(spark, games, n=500, seed=1, as_of=dt.date(2026, 1, 31))
    b = synthetic.generate_activities(spark, games.repartition(3), n=500, seed=1, as_of=dt.date(2026, 1, 31)).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
