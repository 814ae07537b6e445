"""Give store and item names that differ only in spelling one master name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.text import WHITESPACE_CHARS, strip_ws
from kpiforge.operators.retail import project_sales


def name_master(parsed: DataFrame) -> DataFrame:
    """Each store and item name with its master name, lines and revenue.

    Names are spellings of one if they are equal without outer white space, with each inner
    run of white space as one space, and in lower case.  The spelling with the most lines is
    the master, ties going to the smallest.
    """
    sales = project_sales(parsed).where("question in ('q1', 'q3')")
    names = (
        sales.groupBy(F.when(F.col("question") == "q1", "item").otherwise("store").alias("kind"), F.coalesce("item", "store").alias("name"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))
    )
    spaces = F.regexp_replace(strip_ws(F.col("name")), f"[{WHITESPACE_CHARS}]+", " ")
    # One row per spelling from here on.
    alike = Window.partitionBy("kind", "plain")
    best = F.max_by("name", "rank").over(alike)
    ranked = Window.partitionBy("kind", "plain").orderBy(F.col("lines"), F.col("name").desc())
    return (
        names.withColumn("plain", F.lower(spaces))
        .withColumn("rank", F.row_number().over(ranked))
        .select("kind", "name", best.alias("master_name"), "lines", "revenue", F.sum("revenue").over(alike).alias("master_revenue"))
    )


def write_name_master(spark: SparkSession, parsed: DataFrame, path: str) -> DataFrame:
    """Write the map from names to master names to the new folder ``path`` and return it."""
    name_master(parsed).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
