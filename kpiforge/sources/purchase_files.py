"""The purchase log as text files: one row per line of every file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import scratch_path, ship_package


def _relative_name(spark: SparkSession, uri: Column, root: str) -> Column:
    """The file's path below ``root`` as it is on disk, from the encoded URI that Spark reports."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    prefix = system.makeQualified(folder).toUri().getPath().rstrip("/") + "/"
    path = F.regexp_replace(uri, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    # Decoding reads a plus sign as a space, but in a path it stands for itself.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def read_purchase_lines(
    spark: SparkSession, path: str, with_file_name: bool = True
) -> DataFrame:
    """Read every line of every text file under ``path``; no line is trimmed or dropped.

    Spark's line reader splits large files across tasks, so this scales with the
    log.  With ``with_file_name`` the file's path relative to ``path`` is kept.
    Empty and blank lines give rows; the only thing removed is the newline.
    """
    df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).withColumnRenamed("value", "line")
    if with_file_name:
        df = df.select(_relative_name(spark, F.col("_metadata.file_path"), path).alias("file_name"), "line")
    return df


PLACED_SCHEMA = "file_name string, split bigint, at bigint, line string"


def _place_lines(batches):
    """Add ``at``, the bytes before each line in its split; lines come in the order of the file."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    last, held = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        name, split, line = batch.columns
        sizes = pc.binary_length(line).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        ends = np.cumsum(sizes)
        changed = pc.or_(pc.not_equal(name[1:], name[:-1]), pc.not_equal(split[1:], split[:-1]))
        firsts = np.flatnonzero(np.append(True, changed.to_numpy(zero_copy_only=False)))
        before = (ends - sizes)[firsts]
        if last == (name[0].as_py(), split[0].as_py()):
            before[0] -= held
        at = ends - sizes - np.repeat(before, np.diff(np.append(firsts, len(sizes))))
        last, held = (name[-1].as_py(), split[-1].as_py()), int(at[-1] + sizes[-1])
        yield pa.RecordBatch.from_arrays([name, split, pa.array(at), line], ["file_name", "split", "at", "line"])


def place_lines(text: DataFrame, root: str) -> DataFrame:
    """Lines as Spark's text source reads them, with their place in their split of the file."""
    spark = text.sparkSession
    ship_package(spark)
    name = _relative_name(spark, F.col("_metadata.file_path"), root)
    lines = text.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"))
    return lines.mapInArrow(_place_lines, PLACED_SCHEMA)


def with_byte_offsets(placed: DataFrame) -> DataFrame:
    """(file_name, byte_offset, line) from the lines of :func:`place_lines`.

    A split starts after the bytes of the file's earlier splits.  Those totals are written
    first, one row per later split of a large file, so that Spark knows their size
    and can leave the lines where they are for the join.  Offsets are UTF-8 bytes with one
    byte per newline; a byte order mark at the start of a file is not counted.
    """
    spark = placed.sparkSession
    totals = placed.groupBy("file_name", "split").agg(F.max(F.col("at") + F.octet_length("line") + 1).alias("size"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file_name", "split", F.sum("size").over(earlier).alias("start")).where("start is not null")
    path = scratch_path(spark, "split-starts")
    starts.write.parquet(path)
    starts = spark.read.schema(starts.schema).parquet(path)
    return placed.join(starts, ["file_name", "split"], "left").select(
        "file_name", (F.col("at") + F.coalesce("start", F.lit(0))).alias("byte_offset"), "line"
    )


def read_purchase_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` with its file and byte offset.

    Large files are read in splits.  The log is read once here, for the totals of the
    splits, and again by whatever uses the result.
    """
    return with_byte_offsets(place_lines(spark.read.text(path, lineSep="\n", recursiveFileLookup=True), path))
