"""A sessions table keyed by SessionID, merged from export batches.

A merge only appends: the latest record of each session in the batch is added to the
table, and reading takes the latest per session.  So the order and number of merges do not
matter, and after a merge that died half-way its retry adds the records that are missing.
``compact_sessions_table`` writes the resolved table to a new place when the replaced
records have become many.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators.sessions import upsert_sessions


def read_sessions_table(spark: SparkSession, path: str) -> DataFrame | None:
    """One row per session, or None if nothing exists at ``path``.  Any other error is raised."""
    try:
        records = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return upsert_sessions(records)


def merge_into_sessions_table(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge a batch of session records into the table; each session keeps its latest export.

    Merging the same batch again changes nothing that a reader sees.
    """
    upsert_sessions(batch).write.mode("append").parquet(path)


def compact_sessions_table(spark: SparkSession, path: str, target: str) -> None:
    """Write the table without its replaced records to the new folder ``target``."""
    table = read_sessions_table(spark, path)
    if table is None:
        raise FileNotFoundError(f"no sessions table at {path}")
    table.write.mode("errorifexists").parquet(target)
