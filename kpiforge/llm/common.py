"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import scratch_path, ship_package
from kpiforge.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor, and nothing
    upstream runs twice.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def executors_ready(df: DataFrame) -> None:
    """Ship this package to the executors before a plan that runs its Python there."""
    ship_package(df.sparkSession)


def utf8(text: Column | str) -> Column:
    """The text's UTF-8 bytes; null counts as the empty text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.cast("string"), F.lit("")).cast("binary")


def only(df: DataFrame, **columns: str) -> DataFrame:
    """Select just the named columns under the given names, so others cannot clash."""
    return df.select(*[F.col(f"`{source}`").alias(name) for name, source in columns.items()])
