"""What players do over their whole history: visits, lifetimes, and the games they move through."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.times import SECONDS_PER_DAY, parse_utc_timestamp, utc_date
from kpiforge.operators.sequence import with_previous
from kpiforge.operators.sessions import known_game_starts
from kpiforge.session import checkpoint_root

VISIT_GAP_MINUTES = 30
LEFT_AFTER_DAYS = 28
DAMPING = 0.85
"""Share of players who go on to another game from a game they end up in."""
SCORE_ERROR = 5e-5
"""Relative error of the game scores."""
PATH_SUPPORT = 0.02


def _day(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(SECONDS_PER_DAY * 1_000_000))


def _joined(spans: DataFrame, keys: list[str], gap_minutes: float) -> DataFrame:
    """Join spans of the same ``keys`` that overlap or lie less than the gap apart.

    A span begins a new one if it starts at least the gap after all earlier ones have ended.
    """
    order = Window.partitionBy(*keys).orderBy("start")
    ended = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("_ended").isNull() | (F.col("start") - F.col("_ended") >= int(gap_minutes * 60_000_000))
    first = F.max(F.when(begins, F.col("start"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("_ended", ended)
        .withColumn("_first", first)
        .groupBy(*keys, F.col("_first").alias("start"))
        .agg(F.max("end").alias("end"), F.sum("sessions").alias("sessions"), F.max("changed").alias("changed"))
    )


def changed_visits(sessions: DataFrame, gap_minutes: float = VISIT_GAP_MINUTES) -> DataFrame:
    """The visits of all players who have a row that is marked as ``changed``.

    A row without valid times, or that ends before it starts, is in no visit.  It gives its
    player a row without a ``visit_start``, so that players who have no visit are seen too.
    Sessions are joined within each day first.  That leaves few spans per player and day, so
    the second step can take all days of a player together.
    """
    start, end = (F.unix_micros(parse_utc_timestamp(F.col(c))) for c in ("StartTime", "EndTime"))
    valid = F.coalesce(end >= start, F.lit(False))
    spans = sessions.select(
        "PlayerID", F.when(valid, start).alias("start"), F.when(valid, end).alias("end"), valid.cast("long").alias("sessions"), "changed"
    )
    daily = _joined(spans.withColumn("_day", _day("start")), ["PlayerID", "_day"], gap_minutes)
    visits = _joined(daily.drop("_day"), ["PlayerID"], gap_minutes)
    return visits.withColumn("changed", F.max("changed").over(Window.partitionBy("PlayerID"))).where("changed").select(
        "PlayerID", F.timestamp_micros("start").alias("visit_start"), F.timestamp_micros("end").alias("visit_end"), "sessions"
    )


def play_visits(latest: DataFrame, gap_minutes: float = VISIT_GAP_MINUTES) -> DataFrame:
    """Per player, the visits: sessions that overlap or lie less than ``gap_minutes`` apart.

    Sessions without valid times, or that end before they start, are left out.
    """
    return changed_visits(latest.withColumn("changed", F.lit(True)), gap_minutes).where("visit_start is not null")


def player_survival_curve(latest: DataFrame, left_after_days: int = LEFT_AFTER_DAYS) -> DataFrame:
    """Kaplan-Meier estimate of the chance that a player still plays after a number of weeks.

    A player's lifetime runs from the first to the last start.  Players whose last start is
    within ``left_after_days`` of the latest one of all may still go on, so they count as at
    risk up to their lifetime, but never as departed.
    """
    start = F.unix_micros(parse_utc_timestamp(F.col("StartTime")))
    players = (
        latest.select("PlayerID", start.alias("start"))
        .where("start is not null")
        .groupBy("PlayerID")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    day = SECONDS_PER_DAY * 1_000_000
    newest = players.agg(F.max("last").alias("newest"))
    lifetimes = players.crossJoin(newest).select(
        F.floor((F.col("last") - F.col("first")) / F.lit(7 * day)).cast("long").alias("week"),
        (F.col("newest") - F.col("last") > left_after_days * day).alias("left"),
    )
    # One row per week from here on.
    weeks = lifetimes.groupBy("week").agg(F.count(F.lit(1)).alias("players"), F.count_if("left").alias("departed"))
    up_to = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.orderBy("week").rowsBetween(0, Window.unboundedFollowing)
    at_risk = weeks.select("week", F.sum("players").over(later).alias("at_risk"), "departed")
    return at_risk.withColumn("survival", F.product(1 - F.col("departed") / F.col("at_risk")).over(up_to))


def game_destination_rank(switches: DataFrame, damping: float = DAMPING, error: float = SCORE_ERROR) -> DataFrame:
    """Score games by the flow of switches to them, weighted by the score of the game that is left.

    ``switches`` has ``from_game``, ``to_game`` and ``switches``.  The scores are PageRank's:
    they add up to 1, and games that nobody leaves pass their score on to all games alike.
    Each round is written to the checkpoint folder; rounds end when no score can still
    change by more than ``error`` of itself.
    """
    checkpoint_root(switches.sparkSession)
    flow = switches.select("from_game", "to_game", "switches")
    out = flow.groupBy("from_game").agg(F.sum("switches").alias("all"))
    shares = flow.join(out, "from_game").select("from_game", "to_game", (F.col("switches") / F.col("all")).alias("share")).checkpoint()
    games = shares.select(F.col("from_game").alias("GameID")).union(shares.select("to_game")).distinct().checkpoint()
    n = games.count()
    if not n:
        return games.select("GameID", F.lit(0.0).alias("score"))
    scores = games.withColumn("score", F.lit(1.0 / n))
    change = float("inf")
    # The changes still to come add up to no more than this one times damping / (1 - damping).
    while change * damping / (1 - damping) > error * (1 - damping) / n:
        inflow = (
            shares.join(scores, shares.from_game == scores.GameID)
            .groupBy(F.col("to_game").alias("GameID"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("inflow"))
        )
        moved = scores.join(inflow, "GameID", "left").select("GameID", F.col("score").alias("old"), F.coalesce("inflow", F.lit(0.0)).alias("inflow"))
        # What does not flow along a switch comes from games that nobody leaves.
        spread = (1 - damping) / n + damping * (1 - F.sum("inflow").over(Window.partitionBy())) / n
        new = moved.withColumn("score", spread + damping * F.col("inflow")).checkpoint()
        change = new.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
        scores = new.select("GameID", "score")
    return scores


def game_paths(latest: DataFrame) -> DataFrame:
    """Per player, the games of their sessions in start order, successive equal ones written once."""
    order = ["start", "SessionID"]
    day = F.floor(F.unix_seconds("start") / F.lit(SECONDS_PER_DAY))
    played = with_previous(known_game_starts(latest), ["PlayerID"], order, day, ["GameID"])
    moves = played.where("previous is null or previous.GameID != GameID")
    steps = moves.groupBy("PlayerID").agg(F.array_sort(F.collect_list(F.struct(*order, "GameID"))).alias("steps"))
    return steps.select("PlayerID", F.col("steps.GameID").alias("games"))


def common_game_paths(paths: DataFrame, support: float = PATH_SUPPORT) -> DataFrame:
    """Sequences of two or more games that at least ``support`` of all players, and two, went through.

    Other games may lie between those of a sequence.  PrefixSpan grows the sequences one
    game at a time, each over only what follows it in the players' paths.
    """
    from pyspark.ml.fpm import PrefixSpan

    checkpoint_root(paths.sparkSession)
    paths = paths.select(F.transform("games", lambda g: F.array(g)).alias("sequence")).checkpoint()
    players = paths.count()
    least = max(2, ceil(round(support * players, 6)))
    # Half a player less, so that rounding cannot lose sequences that just reach the limit.
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(players, 1)), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(paths)
    return found.where((F.size("sequence") > 1) & (F.col("freq") >= least)).select(F.flatten("sequence").alias("games"), F.col("freq").alias("players"))


def active_days(latest: DataFrame) -> DataFrame:
    """Distinct (GameID, PlayerID, day) with a session start, and the same over all games as a null GameID."""
    day = utc_date(parse_utc_timestamp(F.col("StartTime")))
    days = latest.select("GameID", "PlayerID", day.alias("day")).where("day is not null").distinct()
    # A session without a game counts only among all games together.
    return days.where("GameID is not null").union(days.select(F.lit(None).cast("string"), "PlayerID", "day").distinct())


def active_players(days: DataFrame, ranges: dict[str, int]) -> DataFrame:
    """Exact distinct players in the last k days, per game and active day, for each named k.

    ``days`` is the table of :func:`active_days`.  A player counts from an active day on until
    k days later or until their next active day, whichever comes first; so each active day
    adds one player once and takes one away once, and running sums give the distinct players.
    """
    following = F.lead("day").over(Window.partitionBy("GameID", "PlayerID").orderBy("day"))
    spans = days.withColumn("next", following)
    changes = [F.struct(F.col("day").alias("at"), F.lit(1).alias("active"), *[F.lit(1).alias(name) for name in ranges])]
    for name, k in ranges.items():
        # ``least`` passes over a missing next day.
        until = F.least(F.date_add("day", k), F.col("next"))
        changes.append(F.struct(until.alias("at"), F.lit(0).alias("active"), *[F.lit(-int(other == name)).alias(other) for other in ranges]))
    daily = (
        spans.select("GameID", F.inline(F.array(*changes)))
        .groupBy("GameID", F.col("at").alias("day"))
        .agg(*[F.sum(c).alias(c) for c in ("active", *ranges)])
    )
    # One row per game and day.
    so_far = Window.partitionBy("GameID").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("GameID", "day", "active", *[F.sum(c).over(so_far).alias(c) for c in ranges]).where("active > 0").drop("active")
