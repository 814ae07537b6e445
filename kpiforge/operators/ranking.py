"""Global ranks and positions without moving all rows into one partition.

A window with no ``partitionBy`` makes Spark gather every row in one task.  Here
rows are range-partitioned on the ordering instead, so equal values share a
partition and partitions hold consecutive ranges.  After a reliable checkpoint
fixes that layout, each partition's row count gives its starting offset (a table
of one row per partition, broadcast back), and the rank inside a partition plus
that offset is the global rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    order: list[Column],
    out_col: str = "rank",
    method: str = "rank",
    parts: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the 1-based rank of each row under ``order`` over the whole frame.

    ``method="rank"`` gives ties the same rank (1 plus the rows strictly before);
    ``method="row_number"`` numbers rows consecutively, for unique orderings.
    The layout is checkpointed under the session's checkpoint directory
    (``spark.checkpoint.dir``).
    """
    from kpiforge.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    # Materialise the input first: range partitioning samples its input in a
    # separate job, which would otherwise recompute everything upstream.
    df = df.checkpoint(eager=True)
    # Without an explicit count, adaptive execution may merge neighbouring ranges,
    # which keeps them contiguous.
    spread = df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)
    ranged = spread.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    fn = F.rank() if method == "rank" else F.row_number()
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, (F.col("_offset") + fn.over(local)).cast("long"))
        .drop("_part", "_offset")
    )


def order_report(totals: DataFrame, key: str = "item") -> DataFrame:
    """Number rows by ascending key (code-point order) as ``pos`` and deliver them in that order."""
    positioned = global_rank(totals, [F.col(key).asc()], out_col="pos", method="row_number")
    return positioned.select("pos", *[c for c in totals.columns]).orderBy("pos")


def revenue_share(totals: DataFrame, key: str = "item", value: str = "total_sales") -> DataFrame:
    """Each key's share of the finite total and its rank by value (ties share a rank).

    Rows whose value is NaN or infinite are left out of both the total and the output.
    """
    v = F.col(value)
    finite = totals.where(~F.isnan(v) & (v != float("inf")) & (v != float("-inf")))
    ranked = global_rank(finite, [v.desc()], out_col="rank", method="rank")
    # The grand total is one row, taken from the ranked (checkpointed) rows.
    grand = ranked.agg(F.sum(value).alias("_total"))
    return (
        ranked.crossJoin(F.broadcast(grand))
        .select(
            key,
            value,
            F.when(F.col("_total") != 0, v / F.col("_total")).alias("share"),
            "rank",
        )
    )
