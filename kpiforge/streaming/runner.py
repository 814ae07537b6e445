"""Running a streaming query to the end of its input, and exactly-once sinks.

Sinks are written through ``foreachBatch`` so a replayed batch (after a stop or
a lost executor) rewrites the same output instead of adding to it:

* ``overwrite_sink``: the batch holds the whole current result (complete mode);
  it replaces the output folder.
* ``UpdateLog``: the batch holds changed rows; they are written to a partition
  named after the batch id with dynamic partition overwrite, and readers take
  the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def overwrite_sink(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


class UpdateLog:
    """An append-only log of keyed updates, one partition per micro-batch.

    Reads resolve the newest row per key.  ``snapshot`` writes the resolved
    table to a new folder; a log opened with that snapshot as its base reads the
    snapshot plus only the batches written after it, so read cost stops growing
    with the log's history.  Nothing is deleted.  Without keys no row replaces
    another, and reading takes all rows.
    """

    def __init__(
        self,
        path: str,
        keys: list[str] | None = None,
        newest_first: list | None = None,
        base_path: str | None = None,
        base_batch: int | None = None,
    ):
        self.path = path.rstrip("/")
        self.keys = keys or []
        self.newest_first = newest_first or []
        self.base_path = base_path
        self.base_batch = base_batch

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The newest row per key: by the given ordering, then by the latest batch.

        With ``schema``, a log that has no batch yet reads as an empty table.
        """
        try:
            log = spark.read.parquet(self.path)
        except Exception as err:
            missing = "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)
            if (schema is None and self.base_path is None) or not missing:
                raise
            log = None
        if self.base_path is not None:
            base = spark.read.parquet(self.base_path)
            if log is None:
                return base.drop("batch_id")
            log = base.unionByName(log.where(F.col("batch_id") > F.lit(self.base_batch)))
        elif log is None:
            return spark.createDataFrame([], schema)
        if not self.keys:
            return log.drop("batch_id")
        order = list(self.newest_first) + [F.col("batch_id").desc()]
        w = Window.partitionBy(*self.keys).orderBy(*order)
        return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


STATE_PARTITIONS = "spark.kpiforge.statePartitions"


@contextmanager
def state_partitions(spark: SparkSession):
    """Start a stateful query with as many state partitions as the setting ``STATE_PARTITIONS`` says.

    Set it for the largest state and cluster that the query will ever have.  Without it
    the cores present at the first start decide, which may be few under dynamic allocation.

    A streaming query fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint; batch-sized defaults such as 200 would give every micro-batch
    hundreds of near-empty state tasks.  The session setting is restored after
    the query has started.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, spark.conf.get(STATE_PARTITIONS, str(spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def snapshot(spark: SparkSession, log: UpdateLog, target: str) -> UpdateLog:
    """Write ``log``'s resolved table to ``target`` and return a log based on it.

    The returned log reads the snapshot plus the batches after the last one the
    snapshot holds; the stream keeps writing to the same log folder.
    """
    current = spark.read.parquet(log.path)
    if log.base_path is not None:
        current = spark.read.parquet(log.base_path).unionByName(
            current.where(F.col("batch_id") > F.lit(log.base_batch))
        )
    last = current.agg(F.max("batch_id")).first()[0]
    order = list(log.newest_first) + [F.col("batch_id").desc()]
    w = Window.partitionBy(*log.keys).orderBy(*order)
    resolved = current.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    resolved.write.mode("errorifexists").parquet(target)
    return UpdateLog(log.path, log.keys, log.newest_first, base_path=target, base_batch=last)


def run_available(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "complete",
    query_name: str | None = None,
) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    with state_partitions(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


Run = Callable[[Callable[[], DataFrame], Callable[[DataFrame, int], None], str, str], None]
"""Runs a stream: (makes the stream, sink, checkpoint folder, output mode)."""


def run_to_end(
    make_stream: Callable[[], DataFrame], sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str
) -> None:
    """Process everything available now; started again, it goes on from the checkpoint."""
    run_available(make_stream(), sink, checkpoint, output_mode)
