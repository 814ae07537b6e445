"""Read the raw tables by column name with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge import schemas


class MissingColumnError(ValueError):
    """An input lacks a column that its declared schema names."""


def conform(df: DataFrame, schema: T.StructType, what: str = "input") -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to the declared types.

    Fails when a named column is missing instead of binding columns by position.
    """
    fields = df.schema.fields
    present = {f.name: f.dataType for f in fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks column(s) {missing}; has {list(present)}")
    if [(f.name, f.dataType) for f in fields] == [(f.name, f.dataType) for f in schema.fields]:
        return df
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if present[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_parquet_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, what: str = "table"
) -> DataFrame:
    """Read a Parquet table; with a schema, conform it by column name."""
    df = spark.read.parquet(path)
    return conform(df, schema, what) if schema is not None else df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_game_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(
        spark, table_path(folder, "game_catalog"), schemas.GAME_CATALOG, "game_catalog"
    )


def read_player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(
        spark, table_path(folder, "player_sessions"), schemas.PLAYER_SESSIONS, "player_sessions"
    )


def read_purchase_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(
        spark, table_path(folder, "purchase_log"), schemas.PURCHASE_LOG, "purchase_log"
    )
