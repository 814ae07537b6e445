"""Publish session figures per day, keeping every version that late or corrected records made."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.times import parse_utc_timestamp, utc_date

FIGURES = ["sessions", "seconds", "quests"]
VERSIONS = "day date, sessions long, seconds long, quests long, published_on date"


def daily_figures_versions(records: DataFrame) -> DataFrame:
    """Per day and date of publication, the figures where they differ from the day's version before.

    On each date of export a session counts with its latest record so far.  A record that
    replaces another takes the old one's figures from the old one's day and adds its own, so
    versions are running sums of what changed, and no date is computed from all records.
    """
    start, end = (parse_utc_timestamp(F.col(c)) for c in ("StartTime", "EndTime"))
    timed = records.select("SessionID", "ExportedAt", start.alias("start"), end.alias("end"), "QuestsCompleted")
    figures = F.struct(
        utc_date(F.col("start")).alias("day"),
        F.lit(1).cast("long").alias("sessions"),
        F.coalesce(F.unix_seconds("end") - F.unix_seconds("start"), F.lit(0)).alias("seconds"),
        F.coalesce(F.col("QuestsCompleted"), F.lit(0)).cast("long").alias("quests"),
    )
    latest = timed.groupBy("SessionID", utc_date(F.col("ExportedAt")).alias("published_on")).agg(F.max_by(figures, "ExportedAt").alias("new"))
    before = F.lag("new").over(Window.partitionBy("SessionID").orderBy("published_on"))
    gone = F.struct("old.day", *[(-F.col(f"old.{c}")).alias(c) for c in FIGURES])
    changes = latest.withColumn("old", before).select("published_on", F.inline(F.array("new", gone))).where("day is not null")
    # One row per day and date of publication from here on.
    daily = changes.groupBy("day", "published_on").agg(*[F.sum(c).alias(c) for c in FIGURES])
    changed = daily.where(" or ".join(f"{c} <> 0" for c in FIGURES))
    so_far = Window.partitionBy("day").orderBy("published_on").rowsBetween(Window.unboundedPreceding, 0)
    return changed.select("day", *[F.sum(c).over(so_far).alias(c) for c in FIGURES], "published_on")


def publish_daily_figures(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Add the versions of all dates of export after the last one published to the table at ``path``.

    ``records`` are all session records so far.  Versions already published never change, and
    publishing the same records again adds nothing.  Returns the whole table.
    """
    new = daily_figures_versions(records)
    try:
        last = spark.read.schema(VERSIONS).parquet(path).agg(F.max("published_on")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last:
        new = new.where(F.col("published_on") > F.lit(last))
    # A date whose writing was cut short is written whole by the next run.
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("published_on").parquet(path)
    return spark.read.schema(VERSIONS).parquet(path)
