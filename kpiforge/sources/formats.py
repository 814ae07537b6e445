"""Sinks: Parquet, headerless tab-separated text and headed CSV, with readers to match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in CSV: ISO text with six fraction digits and the zone, always in UTC.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Fail if anything exists at ``path``, in whatever file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target):
        raise FileExistsError(f"output folder {path} exists")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing any earlier output at ``path`` (Snappy, Spark's default)."""
    df.write.mode("overwrite").parquet(path)


def _tsv_field(c: F.Column) -> F.Column:
    # Doubles become text such as 1.23456789E7, NaN, Infinity or -Infinity, all of
    # which read back as the same value.
    return F.coalesce(c.cast("string"), F.lit(""))


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as headerless tab-separated text, one line per row.

    Null fields are written as empty text so they never shift the other fields.
    By default an existing output folder is refused, as a batch job's output
    folder must be new.
    """
    line = F.concat_ws("\t", *[_tsv_field(F.col(f.name)) for f in df.schema.fields])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless tab-separated text written by ``write_tsv`` back into typed columns.

    An empty field reads back as null.  Numbers are parsed with Spark's cast,
    which understands NaN, Infinity and -Infinity.
    """
    # A carriage return inside a field does not end its line.
    return spark.read.text(path, lineSep="\n").select(*tsv_fields("value", schema))


def tsv_fields(line: str, schema: T.StructType) -> list[F.Column]:
    """The typed fields of a tab-separated line column."""
    parts = F.split(F.col(line), "\t", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        text = F.get(parts, i)
        text = F.when(text != "", text)
        cols.append(text.try_cast(field.dataType).alias(field.name))
    return cols


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headed CSV with no row-number column; timestamps keep microseconds, in UTC.

    Quotes inside fields are doubled, and spaces at either end of a field are kept.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timeZone", "UTC")
        .csv(path)
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV by header name into the declared column types.

    The header is read first; the declared schema is laid out in the file's
    column order and then enforced, so a reordered file reads correctly and a
    missing or misnamed column fails instead of binding by position.  Without a
    schema the types are inferred, which costs an extra pass over the file.
    """
    if schema is None:
        return (
            spark.read.option("header", "true")
            .option("escape", '"')
            .option("inferSchema", "true")
            .option("timeZone", "UTC")
            .csv(path)
        )
    header = spark.read.option("header", "true").option("escape", '"').csv(path).columns
    declared = {f.name: f for f in schema.fields}
    missing = [name for name in declared if name not in header]
    if missing:
        from kpiforge.sources.tables import MissingColumnError

        raise MissingColumnError(f"CSV at {path} lacks column(s) {missing}; header is {header}")
    file_schema = T.StructType(
        [declared.get(name, T.StructField(name, T.StringType())) for name in header]
    )
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timeZone", "UTC")
        .schema(file_schema)
        .csv(path)
    )
    return df.select(*[f.name for f in schema.fields])
