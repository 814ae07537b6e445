"""Write a complete snapshot of the sessions table per week of exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.times import utc_date
from kpiforge.operators.sessions import merge_sessions, upsert_sessions
from kpiforge.session import scratch_path

CATALOG = "week date, sessions long, new_sessions long, changed_sessions long, path string"


def _week() -> Column:
    return F.trunc(utc_date(F.col("ExportedAt")), "week")


def _versions(records: DataFrame) -> DataFrame:
    """Each session's latest record of each week, with the week of the next one as ``_until``."""
    following = F.lead(_week()).over(Window.partitionBy("SessionID").orderBy("ExportedAt"))
    columns = ["SessionID", *[c for c in records.columns if c != "SessionID"]]
    return records.select(*columns, following.alias("_until")).where(F.col("_until").isNull() | (F.col("_until") > _week()))


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The finished snapshots in ``folder``: week (its Monday), counts, and the path of the table."""
    try:
        return spark.read.schema(CATALOG).parquet(f"{folder.rstrip('/')}/catalog")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CATALOG)


def take_snapshots(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """Write the snapshots that are missing, one per week with exports, and return all of them.

    A week's snapshot has each session's latest record up to the end of that week.  The snapshot
    before the missing ones and the exports since are sorted by session once, whatever the number
    of weeks; each record then knows in which snapshots it stands.  A snapshot is listed once it
    is complete, so a stop midway leaves nothing half-written in the list.
    """
    folder = folder.rstrip("/")
    done = read_snapshots(spark, folder).orderBy(F.col("week").desc()).first()
    if done:
        records = records.where(_week() > F.lit(done.week))
    weeks = [r.week for r in records.select(_week().alias("week")).distinct().orderBy("week").collect()]
    if not weeks:
        return read_snapshots(spark, folder)
    versions = _versions(spark.read.parquet(done.path).unionByName(records) if done else records)
    if len(weeks) > 1:
        kept = scratch_path(spark, "session-versions")
        versions.write.option("compression", "zstd").parquet(kept)
        versions = spark.read.parquet(kept)
    for week in weeks:
        table = versions.where((_week() <= F.lit(week)) & (F.col("_until").isNull() | (F.col("_until") > F.lit(week))))
        path = f"{folder}/tables/{week:%Y-%m-%d}-{uuid.uuid4().hex[:8]}"
        table.drop("_until").write.option("compression", "zstd").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("all"), F.count_if(_week() == F.lit(week)).alias("exported")).first()
        new = written["all"] - (done.sessions if done else 0)
        row = (week, written["all"], new, written.exported - new, path)
        listed = spark.createDataFrame([row], CATALOG)
        listed.coalesce(1).write.mode("append").parquet(f"{folder}/catalog")
        done = listed.first()
    return read_snapshots(spark, folder)


def current_sessions(spark: SparkSession, records: DataFrame, folder: str) -> DataFrame:
    """The sessions table as it is now: the latest snapshot and the exports after its week."""
    done = read_snapshots(spark, folder).orderBy(F.col("week").desc()).first()
    if not done:
        return upsert_sessions(records)
    after = done.week + dt.timedelta(days=7)
    return merge_sessions(spark.read.parquet(done.path), records.where(_week() >= F.lit(after)))
