import pytest

from kpiforge.operators import games

# A catalog and session records made up for the test.
CATALOG = [
    ("g1", "Acme", "E", "RPG", 10, "2020-01-01"),
    ("g1", "Acme", "E", "RPG", 10, "2020-01-01"),
    ("g2", "Acme", "T", "RPG", 50, "2021-06-15"),
    ("g3", "Borealis", "M", "FPS", 0, "2019-03-09"),
    ("g4", "Borealis", "e", "MMO", 99, "2018-12-31"),
    ("g5", "Cirrus", None, None, 20, "2022-02-02"),
]
SESSIONS = [
    ("s1", "g1", "2024-03-01T10:00:00", "2024-03-01T10:30:00", 29, 100.0, 1, 100.0, 0.0, 2, 10),
    ("s2", "g1", "2024-03-01T10:00:00", "2024-03-01T11:00:00", 30, 200.0, 2, 200.0, 10.0, 3, 20),
    ("s3", "g2", "2024-03-01T23:30:00", "2024-03-02T01:00:00", 31, 300.0, 3, 300.0, 20.0, 4, 2),
    ("s4", "g3", "2024-03-01T10:00:00.900000", "2024-03-01T10:01:30.100000", 59, 400.0, 4, 400.0, 30.0, 5, 3),
    ("s5", "g3", "2024-03-01T10:00:00", "not-a-time", 60, 500.0, 5, 500.0, 40.0, 6, 30),
    ("s6", "g9", "2024-03-01T10:00:00", "2024-03-01T12:00:00", 61, 600.0, 0, 600.0, 50.0, 7, 50),
    ("s7", "g5", "2024-03-01T10:10:00", "2024-03-01T10:00:00", None, None, 6, 700.0, 60.0, None, 40),
]
SESSION_SCHEMA = (
    "SessionID string, GameID string, StartTime string, EndTime string, Level int, ExperiencePoints double, "
    "AchievementsUnlocked int, CurrencyEarned double, CurrencySpent double, QuestsCompleted int, EnemiesDefeated int"
)


@pytest.fixture()
def catalog(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(CATALOG, "GameID string, Publisher string, Rating string, Genre string, Game_Length int, ReleaseDate string")
    return df.withColumn("ReleaseDate", F.to_date("ReleaseDate"))


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(SESSIONS, SESSION_SCHEMA)


def keyed(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_recode_and_dedupe(catalog):
    clean = games.clean_games(catalog)
    assert keyed(clean, "GameID", "Rating") == [
        ("g1", "Everyone"), ("g2", "Teen"), ("g3", "Mature"), ("g4", "NoRating"), ("g5", "NoRating")
    ]
    # Cleaning twice would recode the names themselves.
    assert {r.Rating for r in games.recode_rating(clean).collect()} == {"NoRating"}


def test_clean_activities(records):
    clean = games.clean_activities(records)
    assert clean.count() == 7
    assert keyed(clean, "SessionID", "Level") == [
        ("s1", "Beginner"), ("s2", "Unknown"), ("s3", "Mid-Level"), ("s4", "Mid-Level"),
        ("s5", "Unknown"), ("s6", "Advanced"), ("s7", "Unknown"),
    ]
    assert keyed(clean, "SessionID", "SessionDuration") == [
        ("s1", 30.0), ("s2", 60.0), ("s3", 90.0), ("s4", 1.5), ("s5", None), ("s6", 120.0), ("s7", -10.0)
    ]


def test_kpis(records, catalog):
    clean = games.clean_activities(records)
    cat = games.clean_games(catalog)
    assert [tuple(r) for r in games.session_metrics(clean).collect()] == [(49.0, 350.0, 3.0, 400.0, 30.0, 5.0)]
    genre = sorted((tuple(r) for r in games.game_genre_metrics(clean, cat).collect()), key=lambda t: (t[0] is None, t[0] or ""))
    assert genre == [("FPS", 2.0, 11, 0.0), ("RPG", 60.0, 9, 23.0), (None, -10.0, None, 20.0)]
    assert keyed(games.player_level_metrics(clean), "Level", "Avg_EnemiesDefeated", "Avg_QuestsCompleted") == [
        ("Advanced", 50.0, 7.0), ("Beginner", 10.0, 2.0), ("Mid-Level", 3.0, 5.0), ("Unknown", 30.0, 5.0)
    ]


def test_partials_give_the_same_kpis(records, catalog):
    from kpiforge.plans.game_kpis import kpis_from_partials, session_partials

    clean = games.clean_activities(records)
    cat = games.clean_games(catalog)
    derived = kpis_from_partials(session_partials(clean), cat)
    assert derived["session_metrics"].collect() == games.session_metrics(clean).collect()
    assert sorted(map(tuple, derived["game_genre_metrics"].collect()), key=str) == sorted(
        map(tuple, games.game_genre_metrics(clean, cat).collect()), key=str
    )
    assert sorted(map(tuple, derived["player_level_metrics"].collect())) == sorted(
        map(tuple, games.player_level_metrics(clean).collect())
    )


def test_empty_sessions(spark, catalog):
    clean = games.clean_activities(spark.createDataFrame([], SESSION_SCHEMA))
    assert [tuple(r) for r in games.session_metrics(clean).collect()] == [(None,) * 6]
    assert games.game_genre_metrics(clean, games.clean_games(catalog)).count() == 0
    assert games.player_level_metrics(clean).count() == 0


def test_unknown_and_conflicting(spark, records, catalog):
    from pyspark.sql import functions as F

    more = records.unionByName(records.limit(1).withColumn("GameID", F.lit(None).cast("string")))
    unknown = {(r.GameID, r.session_rows) for r in games.unknown_game_sessions(more.withColumn("PlayerID", F.col("SessionID")), catalog).collect()}
    assert unknown == {("g9", 1), (None, 1)}
    upper = catalog.unionByName(catalog.where(F.col("GameID") == "g2").withColumn("Publisher", F.lit("Acme ")))
    conflicts = {(r.GameID, r.copies, r.versions) for r in games.conflicting_game_copies(upper).collect()}
    assert conflicts == {("g1", 2, 1), ("g2", 2, 2)}
