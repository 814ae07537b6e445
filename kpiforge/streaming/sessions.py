"""Session KPIs, session upserts and hourly starts from a stream of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge import schemas
from kpiforge.functions.times import parse_utc_timestamp, utc_hour_start
from kpiforge.operators import games
from kpiforge.operators.journeys import VISIT_GAP_MINUTES, changed_visits
from kpiforge.operators.sessions import upsert_sessions
from kpiforge.plans import game_kpis
from kpiforge.sources.formats import write_parquet
from kpiforge.streaming.runner import Run, UpdateLog, overwrite_sink, run_available, run_to_end


def session_exports(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Export files under ``folder`` as a stream of session records, oldest file first."""
    return (
        spark.readStream.schema(schemas.PLAYER_SESSIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def kpi_stream(exports: DataFrame, kpi: str, catalog: DataFrame | None = None) -> DataFrame:
    """One KPI as a streaming aggregation.  State holds exact sums and counts; the
    means are rounded only in the emitted result, so batch boundaries never matter."""
    clean = games.clean_activities(exports)
    if kpi == "session_metrics":
        return games.session_metrics(clean)
    if kpi == "player_level_metrics":
        return games.player_level_metrics(clean)
    if kpi == "game_genre_metrics":
        # Stream-static join with the catalog as it stands, one row per GameID.
        return games.game_genre_metrics(clean, games.clean_games(catalog))
    raise ValueError(f"unknown KPI {kpi}")


def run_kpi_stream(
    spark: SparkSession,
    exports_folder: str,
    kpi: str,
    out_path: str,
    checkpoint: str,
    catalog: DataFrame | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep one KPI current over the export files; returns the result after the last file."""
    stream = kpi_stream(session_exports(spark, exports_folder, files_per_batch), kpi, catalog)
    run_available(stream, overwrite_sink(out_path), checkpoint, "complete")
    return spark.read.parquet(out_path)


def run_session_kpis(
    spark: SparkSession,
    exports_folder: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    run: Run = run_to_end,
) -> dict[str, str]:
    """The three KPIs as one long-running stream that may be stopped and restarted at any time.

    State is the per (level band, GameID) table of sums and counts; every batch
    rewrites it and the three KPI outputs from it, so a replayed batch after a
    stop rewrites the same files.
    """
    out_dir = out_dir.rstrip("/")
    clean_catalog = games.clean_games(catalog)
    outputs = {r: f"{out_dir}/{name}" for r, name in game_kpis.OUTPUT_NAMES.items()}

    def write(batch: DataFrame, batch_id: int) -> None:
        partials_path = f"{out_dir}/{game_kpis.PARTIALS_NAME}"
        write_parquet(batch, partials_path)
        partials = batch.sparkSession.read.parquet(partials_path)
        for report, df in game_kpis.kpis_from_partials(partials, clean_catalog).items():
            write_parquet(df, outputs[report])

    def factory() -> DataFrame:
        exports = session_exports(spark, exports_folder, files_per_batch)
        return game_kpis.session_partials(games.clean_activities(exports))

    run(factory, write, checkpoint, "complete")
    return outputs


UPSERT_COLUMNS = ["SessionID", "PlayerID", "GameID", "StartTime", "EndTime", "ExportedAt", "QuestsCompleted"]


def run_upsert_stream(
    spark: SparkSession,
    exports_folder: str,
    table_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    run: Run = run_to_end,
) -> DataFrame:
    """Merge each batch of exports into a sessions table keyed by SessionID.

    A batch is reduced to its latest record per session and written as one
    partition of the table's update log; reading the table takes, per session,
    the record with the latest ExportedAt.  A replayed batch overwrites its own
    partition, and a record that is not later than the stored one never wins.
    """
    log = UpdateLog(table_path, ["SessionID"], [F.col("ExportedAt").desc()])

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(upsert_sessions(batch.select(*UPSERT_COLUMNS)), batch_id)

    run(lambda: session_exports(spark, exports_folder, files_per_batch), write, checkpoint, "append")
    schema = T.StructType([schemas.PLAYER_SESSIONS[c] for c in UPSERT_COLUMNS])
    return log.read(spark, schema).select(*UPSERT_COLUMNS)


HOURLY_STATE = "session_rows long, players array<string>, deadline_ms long"
HOURLY_OUTPUT = "window_start timestamp, slice int, session_rows long, players long"
HOURLY_LOG_SCHEMA = (
    "window_start timestamp, slice int, session_rows long, players long, window_end timestamp"
)
# Each window's players are split over this many slices by a hash of PlayerID, so
# no single state row holds all of a busy hour's players.  Raise it with the number of
# players an hour may have; a running stream keeps the number it was started with.
PLAYER_SLICES = 8
# How far behind the newest ExportedAt a record may arrive.  Spark drops records at or
# before the watermark, so without a delay a batch would lose those that share the time
# of the last one.
ARRIVAL_DELAY_MINUTES = 60


def _hourly_state(key, batches, state):
    """Per (hour window, player slice): count records and keep the slice's players until the deadline."""
    import pandas as pd

    window_start, slice_no = key
    if state.hasTimedOut:
        state.remove()
        return
    rows, players, deadline_ms = state.get if state.exists else (0, [], None)
    seen = set(players)
    for pdf in batches:
        rows += len(pdf)
        seen.update(pdf["PlayerID"].tolist())
        deadline_ms = int(pdf["deadline_ms"].iloc[0])
    state.update((rows, sorted(seen), deadline_ms))
    # In ExportedAt order the watermark never passes a window that still gets
    # records; the clamp only keeps out-of-order input from failing the query.
    state.setTimeoutTimestamp(max(deadline_ms, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(
        {"window_start": [window_start], "slice": [slice_no], "session_rows": [rows], "players": [len(seen)]}
    )


def hourly_starts(
    exports: DataFrame,
    allowed_lateness_hours: float = 6.0,
    player_slices: int = PLAYER_SLICES,
    arrival_delay_minutes: int = ARRIVAL_DELAY_MINUTES,
) -> DataFrame:
    """Records and distinct players per (UTC hour of parsed start, player slice), as a stateful stream.

    A record counts only when its ExportedAt is at most the allowed lateness after
    its window's end; the rule depends on the record alone, so batching cannot
    change the answer.  The watermark follows ExportedAt (the arrival order) at
    ``arrival_delay_minutes``, and
    a window's state is dropped once the watermark passes its deadline, after
    which no record can count for it.  A player always falls in the same slice,
    so a window's distinct players are the sum over its slices.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    from kpiforge.session import ship_package

    ship_package(exports.sparkSession)
    lateness_s = int(allowed_lateness_hours * 3600)
    start = parse_utc_timestamp(F.col("StartTime"))
    rows = (
        exports.select("PlayerID", "ExportedAt", utc_hour_start(start).alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .withColumn("deadline_ms", F.unix_millis(F.col("window_start")) + F.lit((3600 + lateness_s) * 1000))
        .where(F.unix_millis(F.col("ExportedAt")) <= F.col("deadline_ms"))
        .withColumn("slice", F.pmod(F.xxhash64(F.col("PlayerID")), F.lit(player_slices)).cast("int"))
        .withWatermark("ExportedAt", f"{arrival_delay_minutes} minutes")
    )
    counted = rows.groupBy("window_start", "slice").applyInPandasWithState(
        _hourly_state, HOURLY_OUTPUT, HOURLY_STATE, "update", GroupStateTimeout.EventTimeTimeout
    )
    return counted.withColumn("window_end", F.col("window_start") + F.make_dt_interval(hours=F.lit(1)))


def run_hourly_starts_stream(
    spark: SparkSession,
    exports_folder: str,
    out_path: str,
    checkpoint: str,
    allowed_lateness_hours: float = 6.0,
    files_per_batch: int = 1,
) -> DataFrame:
    """Hourly starts over the export files; returns the final count per window."""
    log = UpdateLog(out_path, ["window_start", "slice"])
    stream = hourly_starts(session_exports(spark, exports_folder, files_per_batch), allowed_lateness_hours)
    run_available(stream, log.write, checkpoint, "update")
    return (
        log.read(spark, HOURLY_LOG_SCHEMA)
        .groupBy("window_start", "window_end")
        .agg(F.sum("session_rows").alias("session_rows"), F.sum("players").alias("players"))
    )


VISIT_COLUMNS = ["SessionID", "PlayerID", "StartTime", "EndTime", "ExportedAt"]
VISITS_SCHEMA = "PlayerID string, visit_start timestamp, visit_end timestamp, sessions long, batch_id long"


def run_visits_stream(
    spark: SparkSession,
    exports_folder: str,
    out_dir: str,
    checkpoint: str,
    gap_minutes: float = VISIT_GAP_MINUTES,
    files_per_batch: int = 1,
    run: Run = run_to_end,
) -> DataFrame:
    """Keep each player's visits current as exports arrive; returns them after the last file.

    Every batch is added to a log of session records.  The visits of all players it touches are
    then made anew from that log and written together, so however late a record comes, it can
    extend, join or split visits, and those that are gone leave no row.  Reading takes each
    player's visits from the last batch that touched the player.
    """
    out_dir = out_dir.rstrip("/")
    records, visits = UpdateLog(f"{out_dir}/sessions"), UpdateLog(f"{out_dir}/visits")

    def write(batch: DataFrame, batch_id: int) -> None:
        records.write(batch.select(*VISIT_COLUMNS), batch_id)
        session = Window.partitionBy("SessionID")
        newest = F.row_number().over(session.orderBy(F.col("ExportedAt").desc(), F.col("batch_id").desc())) == 1
        changed = F.max("batch_id").over(session) == batch_id
        # A correction may also move a session to another player.  Both are touched, so its
        # replaced records stay, without times.
        known = batch.sparkSession.read.parquet(records.path).withColumns({"newest": newest, "changed": changed})
        times = {c: F.when(F.col("newest"), F.col(c)) for c in ("StartTime", "EndTime")}
        visits.write(changed_visits(known.where("newest or changed").withColumns(times), gap_minutes), batch_id)

    run(lambda: session_exports(spark, exports_folder, files_per_batch), write, checkpoint, "append")
    written = spark.read.schema(VISITS_SCHEMA).parquet(visits.path)
    last = F.max("batch_id").over(Window.partitionBy("PlayerID"))
    return written.withColumn("last", last).where("batch_id = last and visit_start is not null").drop("batch_id", "last")
