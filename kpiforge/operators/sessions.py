"""Session history: latest record per session, daily activity and per-player summaries.

Two computations are sequential within a key (a player's running balance, a
game's concurrency curve).  One key may hold a large share of all rows, so they
are never run as one window over the key.  Rows are split into (key, hour)
buckets instead: a small window over per-bucket totals gives each bucket its
starting value, and the fine-grained window runs inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.times import SECONDS_PER_DAY, duration_minutes, parse_utc_timestamp, utc_date
from kpiforge.operators.sequence import with_previous
from kpiforge.session import checkpoint_root

BUCKET_SECONDS = 3600


def upsert_sessions(records: DataFrame) -> DataFrame:
    """One row per SessionID: its record with the greatest ExportedAt.

    Records equal in SessionID and ExportedAt are copies, so the pick is fixed.
    Merging in any batches, or a batch twice, gives the same table because the
    result depends only on the set of records.  The pick is a top-1 per
    session, for which Spark keeps one row per session in each task before the
    shuffle; columns not used later are pruned from the scan.
    """
    w = Window.partitionBy("SessionID").orderBy(F.col("ExportedAt").desc())
    cols = ["SessionID"] + [c for c in records.columns if c != "SessionID"]
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*cols)


def latest_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """``upsert_sessions`` over only the given columns (plus SessionID and ExportedAt).

    The latest record projected equals the projection of the latest record, and
    projecting first lets the scan read only those columns.
    """
    keep = ["SessionID", "ExportedAt"] + [c for c in columns if c not in ("SessionID", "ExportedAt")]
    return upsert_sessions(records.select(*keep))


def merge_sessions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of records into a sessions table keyed by SessionID, latest export wins."""
    return upsert_sessions(current.unionByName(batch))


def with_times(sessions: DataFrame) -> DataFrame:
    """Parsed start and end (``start_ts``, ``end_ts``) and ``minutes``, keeping the raw texts."""
    return (
        sessions.withColumn("start_ts", parse_utc_timestamp(F.col("StartTime")))
        .withColumn("end_ts", parse_utc_timestamp(F.col("EndTime")))
        .withColumn("minutes", duration_minutes(F.col("start_ts"), F.col("end_ts")))
    )


def late_session_exports(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session end: records, those exported over 24 h after the end, max delay."""
    end = parse_utc_timestamp(F.col("EndTime"))
    delay_us = F.unix_micros(F.col("ExportedAt")) - F.unix_micros(F.col("_end"))
    return (
        sessions.select(F.col("ExportedAt"), end.alias("_end"))
        .where(F.col("_end").isNotNull())
        .select(
            utc_date(F.col("_end")).alias("end_date"),
            (delay_us > F.lit(24 * 3600 * 1_000_000)).alias("_late"),
            (delay_us / F.lit(3600.0 * 1_000_000)).alias("_delay_h"),
        )
        .groupBy("end_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_late"), F.lit(1))).alias("late_records"),
            F.max("_delay_h").alias("max_delay_hours"),
        )
    )


def daily_active_players(sessions: DataFrame) -> DataFrame:
    """Per UTC day of parsed start: distinct players and distinct sessions."""
    start = parse_utc_timestamp(F.col("StartTime"))
    return (
        sessions.select("PlayerID", "SessionID", start.alias("_start"))
        .where(F.col("_start").isNotNull())
        .groupBy(utc_date(F.col("_start")).alias("day"))
        .agg(
            F.count_distinct("PlayerID").alias("players"),
            F.count_distinct("SessionID").alias("sessions"),
        )
    )


def daily_game_rank(sessions: DataFrame) -> DataFrame:
    """Games ranked each day by distinct players starting a session; ties share a rank."""
    start = parse_utc_timestamp(F.col("StartTime"))
    per_game = (
        sessions.select("PlayerID", "GameID", start.alias("_start"))
        .where(F.col("GameID").isNotNull() & F.col("_start").isNotNull())
        .groupBy(utc_date(F.col("_start")).alias("day"), "GameID")
        .agg(F.count_distinct("PlayerID").alias("players"), F.count(F.lit(1)).alias("session_rows"))
    )
    # Ranked over the aggregated (day, game) rows: at most one row per game per day.
    w = Window.partitionBy("day").orderBy(F.col("players").desc())
    return per_game.withColumn("rank", F.rank().over(w).cast("int"))


def player_lifetime_summary(latest: DataFrame) -> DataFrame:
    """Per player over the latest record of each session: counts, span, minutes and currency."""
    s = with_times(latest)
    return (
        s.groupBy("PlayerID")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("start_ts").alias("first_start"),
            F.max("end_ts").alias("last_end"),
            F.sum("minutes").alias("total_minutes"),
            F.sum("CurrencyEarned").alias("earned"),
            F.sum("CurrencySpent").alias("spent"),
        )
        .withColumn("net", F.coalesce(F.col("earned"), F.lit(0.0)) - F.coalesce(F.col("spent"), F.lit(0.0)))
    )


def top_players_by_experience(latest: DataFrame, k: int = 100) -> DataFrame:
    """The k players with the most experience; ties by PlayerID; ``pos`` is 1-based.

    Spark keeps a top-k per partition and merges them, so only k rows per
    partition travel; the final numbering runs over k rows.
    """
    totals = (
        latest.groupBy("PlayerID")
        .agg(F.sum("ExperiencePoints").alias("total_xp"))
        .where(F.col("total_xp").isNotNull())
    )
    top = totals.orderBy(F.col("total_xp").desc(), F.col("PlayerID").asc()).limit(k)
    w = Window.orderBy(F.col("total_xp").desc(), F.col("PlayerID").asc())
    return top.select(F.row_number().over(w).cast("int").alias("pos"), "PlayerID", "total_xp")


def _bucket(ts: F.Column, seconds: int) -> F.Column:
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("long")


def player_currency_running_balance(latest: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Running (earned - spent) per player after each session, in start order.

    Sessions are ordered by parsed start, ties by SessionID; nulls count as 0.
    The running sum is split in two: per (player, hour-bucket) totals get a
    cumulative sum over the player's buckets (one row per bucket), and rows get a
    cumulative sum inside their bucket.  The two add up to the player's balance.
    """
    rows = (
        latest.select(
            "PlayerID",
            "SessionID",
            parse_utc_timestamp(F.col("StartTime")).alias("StartTime"),
            (F.coalesce(F.col("CurrencyEarned"), F.lit(0.0)) - F.coalesce(F.col("CurrencySpent"), F.lit(0.0))).alias(
                "_delta"
            ),
        )
        .where(F.col("StartTime").isNotNull())
        .withColumn("_bucket", _bucket(F.col("StartTime"), bucket_seconds))
    )
    # Both branches below read these few columns from the checkpoint, so the latest
    # record per session is picked once.
    checkpoint_root(latest.sparkSession)
    rows = rows.checkpoint()
    per_bucket = rows.groupBy("PlayerID", "_bucket").agg(F.sum("_delta").alias("_bucket_sum"))
    earlier = Window.partitionBy("PlayerID").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        "PlayerID", "_bucket", F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0.0)).alias("_carry")
    )
    inside = (
        Window.partitionBy("PlayerID", "_bucket")
        .orderBy("StartTime", "SessionID")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The in-bucket sums come first; their sort order also serves the join.
    local = rows.withColumn("_local", F.sum("_delta").over(inside))
    return local.join(carried, ["PlayerID", "_bucket"]).select(
        "PlayerID", "SessionID", "StartTime", (F.col("_carry") + F.col("_local")).alias("balance")
    )


def concurrent_sessions_peak(latest: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per game, the most sessions in progress at one instant and the first instant it happens.

    A session is in progress on [start, end).  Starts add one and ends take one
    away, and an end and a start at the same instant cancel before the level is
    read.  Events are split into (game, hour-bucket) pieces: inside a bucket a
    running sum over instants gives the level relative to the bucket's start,
    and each bucket keeps only its highest relative level (earliest instant
    first) and its total change.  A window over
    those per-bucket rows adds the level carried in from earlier buckets, so
    the instants themselves are never joined or sorted per game.
    """
    s = (
        latest.select(
            "GameID",
            parse_utc_timestamp(F.col("StartTime")).alias("_s"),
            parse_utc_timestamp(F.col("EndTime")).alias("_e"),
        )
        .where(F.col("GameID").isNotNull() & F.col("_s").isNotNull() & F.col("_e").isNotNull())
        .where(F.col("_e") > F.col("_s"))
    )
    events = s.select(
        "GameID",
        F.explode(
            F.array(
                F.struct(F.col("_s").alias("t"), F.lit(1).alias("d")),
                F.struct(F.col("_e").alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("ev"),
    ).select("GameID", F.col("ev.t").alias("t"), F.col("ev.d").alias("d"))
    # One shuffle of the events: the in-bucket window and the per-bucket summary
    # both run on this partitioning.  A range frame gives every event at an
    # instant the level after all of that instant's deltas, so ends and starts
    # at the same instant cancel without a separate per-instant sum.
    inside = (
        Window.partitionBy("GameID", "_bucket")
        .orderBy("t")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_bucket = (
        events.withColumn("_bucket", _bucket(F.col("t"), bucket_seconds))
        .repartition("GameID", "_bucket")
        .withColumn("_local", F.sum("d").over(inside))
        .groupBy("GameID", "_bucket")
        .agg(
            F.sum("d").cast("long").alias("_bucket_sum"),
            F.max(
                F.struct(
                    F.col("_local").cast("long").alias("_local"),
                    (-F.unix_micros(F.col("t"))).alias("neg_t"),
                )
            ).alias("_best"),
        )
    )
    earlier = Window.partitionBy("GameID").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    candidates = per_bucket.select(
        "GameID",
        (F.coalesce(F.sum("_bucket_sum").over(earlier), F.lit(0)) + F.col("_best._local")).alias("level"),
        F.col("_best.neg_t").alias("neg_t"),
    )
    # The peak and its first instant: max of (level, -time) per game.
    best = candidates.groupBy("GameID").agg(F.max(F.struct("level", "neg_t")).alias("_peak"))
    return best.select(
        "GameID",
        F.col("_peak.level").cast("long").alias("peak"),
        F.timestamp_micros(-F.col("_peak.neg_t")).alias("peak_at"),
    )


def weekly_retention_by_cohort(latest: DataFrame) -> DataFrame:
    """Share of each weekly cohort that plays again in each later week.

    A player's cohort is the UTC week (Monday start) of their first parsed
    session start; a player is active in a week when a session starts in it.
    One row per (cohort_week, week_offset) with active players, the cohort's
    size and their ratio.  Work is on distinct (player, week) pairs.
    """
    start = parse_utc_timestamp(F.col("StartTime"))
    weeks = (
        latest.select("PlayerID", F.trunc(utc_date(start), "week").alias("week"))
        .where(F.col("week").isNotNull())
        .distinct()
    )
    cohorts = weeks.groupBy("PlayerID").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_players"))
    active = (
        weeks.join(cohorts, "PlayerID")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("players"))
    )
    return active.join(sizes, "cohort_week").withColumn(
        "retention", F.col("players") / F.col("cohort_players")
    )


def weekly_game_churn(latest: DataFrame) -> DataFrame:
    """Per game and UTC week (Monday start): active players and those not back the next week.

    A player is active for a game in a week when a session of that game starts
    in it.  Churned players are active in the week and not in the following one.
    The last week present has no following week to judge and is left out.
    The sessions are shuffled once, into the set of weeks of each (game, player).
    """
    start = parse_utc_timestamp(F.col("StartTime"))
    played = (
        latest.select("GameID", "PlayerID", F.trunc(utc_date(start), "week").alias("week"))
        .where(F.col("GameID").isNotNull() & F.col("week").isNotNull())
        .groupBy("GameID", "PlayerID")
        .agg(F.collect_set("week").alias("weeks"))
    )
    per_week = (
        played.select("GameID", "weeks", F.explode("weeks").alias("week"))
        .groupBy("GameID", "week")
        .agg(
            F.count(F.lit(1)).alias("active_players"),
            F.count_if(~F.array_contains("weeks", F.date_add("week", 7))).alias("churned_players"),
        )
    )
    # One row per game and week.
    last_week = F.max("week").over(Window.partitionBy())
    return (
        per_week.withColumn("_last", last_week)
        .where(F.col("week") < F.col("_last"))
        .drop("_last")
        .withColumn("churn_rate", F.col("churned_players") / F.col("active_players"))
    )


def known_game_starts(latest: DataFrame) -> DataFrame:
    """Sessions of a known game with a valid start."""
    start = parse_utc_timestamp(F.col("StartTime"))
    return latest.select("PlayerID", "GameID", "SessionID", start.alias("start")).where(
        F.col("GameID").isNotNull() & F.col("start").isNotNull()
    )


def game_switches(latest: DataFrame) -> DataFrame:
    """Per pair of games, how often a player's next session is in the other game."""
    played = with_previous(
        known_game_starts(latest), ["PlayerID"], ["start", "SessionID"], _bucket(F.col("start"), SECONDS_PER_DAY), ["GameID"]
    )
    return (
        played.select(F.col("previous.GameID").alias("from_game"), F.col("GameID").alias("to_game"), "PlayerID")
        .where(F.col("from_game") != F.col("to_game"))
        # Counted per player first, so that distinct players need no second pass over the switches.
        .groupBy("from_game", "to_game", "PlayerID")
        .count()
        .groupBy("from_game", "to_game")
        .agg(F.sum("count").alias("switches"), F.count(F.lit(1)).alias("players"))
    )


def game_churn_signals(latest: DataFrame) -> DataFrame:
    """Per game, the players whose mean gap between sessions grew in their latest week.

    A gap belongs to the week (Monday start, UTC) of the later session; weeks without a gap
    are passed over.  ``rising_weeks`` counts the increases in a row that end with the latest.
    """
    pair = ["GameID", "PlayerID"]
    day = _bucket(F.col("start"), SECONDS_PER_DAY)
    gaps = with_previous(known_game_starts(latest), pair, ["start", "SessionID"], day, ["start"]).where("previous is not null")
    weekly = gaps.groupBy(*pair, F.trunc(utc_date(F.col("start")), "week").alias("week")).agg(
        (F.sum(F.unix_micros("start") - F.unix_micros("previous.start")) / F.count(F.lit(1)) / 3.6e9).alias("gap")
    )
    weeks = weekly.groupBy(*pair).agg(F.array_sort(F.collect_list(F.struct("week", "gap"))).alias("weeks"))
    rising = F.aggregate(
        "weeks",
        F.struct(F.lit(float("inf")).alias("gap"), F.lit(0).cast("long").alias("run")),
        lambda seen, w: F.struct(
            w["gap"].alias("gap"), F.when(w["gap"] > seen["gap"], seen["run"] + 1).otherwise(F.lit(0).cast("long")).alias("run")
        ),
    )
    latest_week = F.element_at("weeks", -1)
    return weeks.select(
        *pair, latest_week["week"].alias("last_week"), latest_week["gap"].alias("gap_hours"), rising["run"].alias("rising_weeks")
    ).where("rising_weeks > 0")


def overlapping_player_sessions(latest: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Players who are in several sessions at once: their sessions, those that overlap, and for how long.

    Each session is in progress from its start up to its end.  Starts and ends are put in
    time order, ends first, with the number of sessions in progress after each.  A session
    overlaps another if one is in progress at its start, or if the next event comes
    before its own end.  Events are sorted per (player, hour) only; what an hour needs
    from the others is the level it starts with and the next hour's first event.
    """
    checkpoint_root(latest.sparkSession)
    start, end = F.unix_micros(parse_utc_timestamp(F.col("StartTime"))), F.unix_micros(parse_utc_timestamp(F.col("EndTime")))
    spans = latest.select("PlayerID", start.alias("start"), end.alias("end")).where("end > start")
    starts = F.struct(F.col("start").alias("t"), F.lit(1).alias("d"), F.col("end").alias("until"))
    ends = F.struct(F.col("end").alias("t"), F.lit(-1).alias("d"), F.lit(None).cast("long").alias("until"))
    events = spans.select("PlayerID", F.inline(F.array(starts, ends)))
    events = events.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000))).checkpoint()

    buckets = Window.partitionBy("PlayerID").orderBy("bucket")
    around = events.groupBy("PlayerID", "bucket").agg(F.sum("d").alias("change"), F.min("t").alias("first")).select(
        "PlayerID",
        "bucket",
        F.coalesce(F.sum("change").over(buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(buckets).alias("after"),
    )
    inside = Window.partitionBy("PlayerID", "bucket").orderBy("t", "d")
    local = events.withColumn("level", F.sum("d").over(inside.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next", F.lead("t").over(inside)
    )
    timeline = local.join(around, ["PlayerID", "bucket"]).select(
        "PlayerID", "t", "until", (F.col("level") + F.col("before")).alias("level"), F.coalesce("next", "after").alias("next")
    )
    shared = F.col("level") >= 2
    return (
        timeline.groupBy("PlayerID")
        .agg(
            F.count("until").alias("sessions"),
            F.count_if(F.col("until").isNotNull() & (shared | (F.col("next") < F.col("until")))).alias("overlapping_sessions"),
            (F.sum(F.when(shared, F.col("next") - F.col("t")).otherwise(0)) / 60e6).alias("overlap_minutes"),
        )
        .where("overlapping_sessions > 0")
    )
