"""Retail answers and line ingest from purchase-log files as they land."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import retail
from kpiforge.sources.purchase_files import place_lines, with_byte_offsets
from kpiforge.streaming.runner import Run, UpdateLog, overwrite_sink, run_available, run_to_end


PARSED_SCHEMA = (
    "file_name string, byte_offset bigint, date string, time string, store string, item string, "
    "cost string, payment string"
)
SALES_SCHEMA = (
    "file_name string, byte_offset bigint, sale_date date, store string, item string, cost string, "
    "cost_value double, payment string"
)
REJECTS_SCHEMA = "file_name string, byte_offset bigint, line string"
# Spark forgets files this much older than the newest one, and then skips them if they land late.
MAX_FILE_AGE = "36500d"


def purchase_line_stream(spark: SparkSession, files_glob: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of newly landed log files, one row per line, newline removed."""
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("lineSep", "\n")
        .load(files_glob)
        .withColumnRenamed("value", "line")
    )


def revenue_by_item_stream(lines: DataFrame) -> DataFrame:
    """Q1 as a streaming aggregation: exact running sums per item."""
    return retail.revenue_by_item(retail.parse_purchases(lines))


def avg_sale_by_store_stream(lines: DataFrame) -> DataFrame:
    """Q3 as a streaming aggregation: the state keeps running sums and counts."""
    return retail.avg_sale_by_store(retail.parse_purchases(lines))


def run_retail_stream(
    spark: SparkSession,
    files_glob: str,
    question: str,
    out_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep Q1, Q3 or Q4 current as files land; returns the answer after the last file.

    Q1 and Q3 are streaming aggregations written whole each batch.  Q4 keeps the
    running line count per (store, item) as streaming state; each batch adds only
    the counts it changed to an update log, and reading ranks the newest ones.
    """
    lines = purchase_line_stream(spark, files_glob, files_per_batch)
    if question == "q1":
        run_available(revenue_by_item_stream(lines), overwrite_sink(out_path), checkpoint)
    elif question == "q3":
        run_available(avg_sale_by_store_stream(lines), overwrite_sink(out_path), checkpoint)
    elif question == "q4":
        counts = retail.sales_count_by_store_item(retail.parse_purchases(lines))
        log = UpdateLog(out_path, ["store", "item"])
        run_available(counts, log.write, checkpoint, "update")
        return retail.top_per_group(log.read(spark, counts.schema))
    else:
        raise ValueError(f"no streaming form for {question}")
    return spark.read.parquet(out_path)


def purchase_file_stream(spark: SparkSession, files_glob: str, root: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of newly landed files with their place in the file, for ``with_byte_offsets``.

    A file counts as new by its name alone: one that lands late with an old date is read too.
    """
    text = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("lineSep", "\n")
        .load(files_glob)
    )
    return place_lines(text, root)


def _ingest(
    spark: SparkSession,
    files_glob: str,
    root: str,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    checkpoint: str,
    files_per_batch: int,
    run: Run,
) -> None:
    """Send every line of every landed file once through each output's function to its table.

    The stream's checkpoint records which files were taken in which batch; each
    batch's rows go to the table partition of that batch id with dynamic
    overwrite, so a stop and restart replays a cut-off batch onto the same
    partition and no line appears twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines = with_byte_offsets(batch)
        for path, rows in outputs.items():
            UpdateLog(path).write(rows(lines), batch_id)
        batch.unpersist()

    run(lambda: purchase_file_stream(spark, files_glob, root, files_per_batch), write, checkpoint, "append")


def run_file_ingest(
    spark: SparkSession,
    files_glob: str,
    root: str,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    files_per_batch: int = 1,
    run: Run = run_to_end,
) -> DataFrame:
    """Parse every landed file once into a table of purchase fields, rejects aside.

    Returns the table after the last file.
    """
    outputs = {table_path: retail.parse_purchases, rejects_path: retail.purchase_line_rejects}
    _ingest(spark, files_glob, root, outputs, checkpoint, files_per_batch, run)
    return UpdateLog(table_path).read(spark, PARSED_SCHEMA)


def load_purchases(
    spark: SparkSession, files_glob: str, root: str, out_dir: str, files_per_batch: int = 1000, run: Run = run_to_end
) -> tuple[DataFrame, DataFrame]:
    """Load log files into typed sales, with the lines that are no sale kept aside unchanged.

    Writes ``out_dir/sales`` and ``out_dir/rejects`` and returns both.  Files that an earlier
    load took are left alone, so loading them again changes nothing.
    """
    out_dir = out_dir.rstrip("/")
    sales, rejects = f"{out_dir}/sales", f"{out_dir}/rejects"
    outputs = {sales: retail.typed_sales, rejects: retail.unparsed_lines}
    _ingest(spark, files_glob, root, outputs, f"{out_dir}/progress", files_per_batch, run)
    return UpdateLog(sales).read(spark, SALES_SCHEMA), UpdateLog(rejects).read(spark, REJECTS_SCHEMA)
