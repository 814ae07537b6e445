"""Bucketed running computations against brute force, on rows built here (with odd rows)."""

import datetime as dt
import random

from kpiforge.operators import sessions

COLUMNS = "SessionID string, PlayerID string, GameID string, StartTime string, EndTime string, CurrencyEarned double, CurrencySpent double, ExportedAt timestamp"


def make_rows(n=400, seed=5):
    """Session records made up for the test: a hot player and a hot game, bad start texts, zero,
    negative and long sessions, and sessions that touch or start together."""
    rng = random.Random(seed)
    base = dt.datetime(2026, 10, 1)
    rows = []
    for i in range(n):
        start = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 3))
        length = rng.choice([0, 30, 45, 90, 300, -10, 600])
        end = start + dt.timedelta(minutes=length)
        player = "hot" if rng.random() < 0.4 else f"p{rng.randrange(20)}"
        game = "hotgame" if rng.random() < 0.5 else rng.choice(["g1", "g2", None])
        st = start.isoformat() if rng.random() > 0.05 else rng.choice(["N/A", "", None])
        et = end.isoformat(sep=rng.choice(["T", " "]))
        earned = rng.choice([None, float(rng.randrange(100, 500))])
        spent = rng.choice([None, float(rng.randrange(0, 300))])
        rows.append((f"s{i:04d}", player, game, st, et, earned, spent, base))
    # Sessions touching exactly at their ends, and equal start times (ties by SessionID).
    rows.append(("t1", "hot", "hotgame", "2026-10-01T10:00:00", "2026-10-01T11:00:00", 1.0, 0.0, base))
    rows.append(("t2", "hot", "hotgame", "2026-10-01T11:00:00", "2026-10-01T12:00:00", 2.0, 0.0, base))
    rows.append(("t0", "hot", "hotgame", "2026-10-01T11:00:00", "2026-10-01T11:30:00", 3.0, 1.0, base))
    return rows


def parse(t):
    if not t or t == "N/A":
        return None
    return dt.datetime.fromisoformat(t.replace(" ", "T"))


def test_running_balance_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r.SessionID: r.balance for r in sessions.player_currency_running_balance(df, bucket_seconds=1800).collect()}
    expected = {}
    by_player = {}
    for r in rows:
        if parse(r[3]) is not None:
            by_player.setdefault(r[1], []).append(r)
    for player, rs in by_player.items():
        total = 0.0
        for r in sorted(rs, key=lambda r: (parse(r[3]), r[0])):
            total += (r[5] or 0.0) - (r[6] or 0.0)
            expected[r[0]] = total
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in expected)


def test_concurrency_peak_matches_brute_force(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r.GameID: (r.peak, r.peak_at) for r in sessions.concurrent_sessions_peak(df, bucket_seconds=1800).collect()}
    by_game = {}
    for r in rows:
        s, e = parse(r[3]), parse(r[4])
        if r[2] is not None and s is not None and e is not None and e > s:
            by_game.setdefault(r[2], []).append((s, e))
    expected = {}
    for game, spans in by_game.items():
        best = (0, None)
        for t in sorted({s for s, _ in spans}):
            level = sum(1 for s, e in spans if s <= t < e)
            if level > best[0]:
                best = (level, t)
        expected[game] = best
    assert got == expected


def test_upsert_is_order_and_batch_independent(spark):
    base = dt.datetime(2026, 10, 1)
    rows = [
        ("a", "p", "g", "x", "y", 1.0, 1.0, base),
        ("a", "p", "g", "x", "z", 1.0, 1.0, base + dt.timedelta(hours=1)),
        ("a", "p", "g", "x", "z", 1.0, 1.0, base + dt.timedelta(hours=1)),
        ("b", "q", None, None, None, None, None, base),
    ]
    df = spark.createDataFrame(rows, COLUMNS)
    once = sorted(map(tuple, sessions.upsert_sessions(df).collect()))
    batch1, batch2 = df.limit(2), spark.createDataFrame(rows[2:], COLUMNS)
    merged = sessions.merge_sessions(sessions.upsert_sessions(batch2), batch1)
    twice = sessions.merge_sessions(merged, batch1)
    assert sorted(map(tuple, twice.collect())) == once
    assert len(once) == 2 and [r for r in once if r[0] == "a"][0][4] == "z"


def test_sessions_table_merges_idempotently(spark, scratch):
    from kpiforge.plans.sessions_table import merge_into_sessions_table, read_sessions_table

    base = dt.datetime(2026, 10, 1)
    first = spark.createDataFrame(
        [("a", "p", "g", "x", "y", 1.0, 1.0, base), ("b", "q", None, None, None, None, None, base)], COLUMNS
    )
    later = spark.createDataFrame(
        [("a", "p", "g", "x", "z", 1.0, 1.0, base + dt.timedelta(hours=1)), ("b", "q", "old", None, None, None, None, base - dt.timedelta(hours=1))],
        COLUMNS,
    )
    path = f"{scratch}/sessions"
    merge_into_sessions_table(spark, first, path)
    merge_into_sessions_table(spark, later, path)
    once = sorted(map(tuple, read_sessions_table(spark, path).collect()))
    merge_into_sessions_table(spark, later, path)
    assert sorted(map(tuple, read_sessions_table(spark, path).collect())) == once
    by_id = {r[0]: r for r in once}
    assert by_id["a"][4] == "z" and by_id["b"][2] is None


def test_retention_is_independent_of_the_session_time_zone(spark):
    base = dt.datetime(2026, 10, 1)
    # Made-up sessions: p1 starts Sunday 23:30 UTC, so its cohort is the week of Monday 2026-09-28.
    rows = [
        ("a", "p1", "g", "2026-10-04T23:30:00", None, None, None, base),
        ("b", "p1", "g", "2026-10-05T00:30:00", None, None, None, base),
        ("c", "p2", "g", "2026-10-05T10:00:00", None, None, None, base),
    ]
    df = spark.createDataFrame(rows, COLUMNS)
    results = []
    for zone in ("UTC", "Pacific/Auckland"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(sorted((str(r.cohort_week), r.week_offset, r.players, r.cohort_players) for r in sessions.weekly_retention_by_cohort(df).collect()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == [("2026-09-28", 0, 1, 1), ("2026-09-28", 1, 1, 1), ("2026-10-05", 0, 1, 1)]


def test_sessions_table_keeps_all_merges_without_success_markers(spark, scratch):
    from kpiforge.plans.sessions_table import compact_sessions_table, merge_into_sessions_table, read_sessions_table

    base = dt.datetime(2026, 10, 1)
    path = f"{scratch}/sessions"
    assert read_sessions_table(spark, path) is None
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for session_id, marked in (("a", "false"), ("b", "false"), ("c", "true")):
        hadoop.set(marker, marked)
        merge_into_sessions_table(spark, spark.createDataFrame([(session_id, "p", "g", "x", "y", 1.0, 1.0, base)], COLUMNS), path)
    assert sorted(r[0] for r in read_sessions_table(spark, path).collect()) == ["a", "b", "c"]
    later = spark.createDataFrame([("a", "p", "g", "x", "z", 1.0, 1.0, base + dt.timedelta(hours=1))], COLUMNS)
    merge_into_sessions_table(spark, later, path)
    compact_sessions_table(spark, path, f"{scratch}/compact")
    assert spark.read.parquet(f"{scratch}/compact").count() == 3
    assert sorted(read_sessions_table(spark, f"{scratch}/compact").collect()) == sorted(read_sessions_table(spark, path).collect())


def test_weekly_churn_by_hand(spark):
    base = dt.datetime(2026, 10, 1)
    # Made-up sessions in the weeks of 28 September and 5 and 12 October.
    days = {"p1": ("09-29", "10-06", "10-13"), "p2": ("09-30",), "p3": ("10-05", "10-05"), "p4": ("09-28", "10-12")}
    rows = [(f"{p}{i}", p, "g", f"2026-{d}T10:00:00", None, None, None, base) for p, ds in days.items() for i, d in enumerate(ds)]
    found = sessions.weekly_game_churn(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((str(r.week), r.active_players, r.churned_players) for r in found) == [("2026-09-28", 3, 2), ("2026-10-05", 2, 1)]


def test_overlapping_sessions_by_hand(spark):
    base = dt.datetime(2026, 10, 1)
    # Made-up sessions.  p1: three at once over two hours, then one that only touches.  p2: one after another.
    # p3: one session spans two apart, over midnight.
    times = {
        "p1": [("01T10:00:00", "01T12:30:00"), ("01T10:00:00", "01T10:30:00"), ("01T10:15:00", "01T11:00:00"), ("01T12:30:00", "01T13:00:00")],
        "p2": [("01T10:00:00", "01T11:00:00"), ("01T11:00:00", "01T12:00:00")],
        "p3": [("01T20:00:00", "02T08:00:00"), ("01T21:00:00", "01T21:10:00"), ("02T07:59:30", "02T09:00:00")],
    }
    rows = [(f"{p}{i}", p, "g", f"2026-10-{a}", f"2026-10-{b}", None, None, base) for p, ts in times.items() for i, (a, b) in enumerate(ts)]
    schema = "SessionID string, PlayerID string, GameID string, StartTime string, EndTime string, x int, y int, ExportedAt timestamp"
    found = sessions.overlapping_player_sessions(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [("p1", 4, 3, 60.0), ("p3", 3, 3, 10.5)]
