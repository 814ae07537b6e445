"""The row before each row of a key, when one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import checkpoint_root


def with_previous(rows: DataFrame, keys: list[str], order: list[str], bucket: Column, values: list[str]) -> DataFrame:
    """Add ``previous``: a struct of the ``values`` columns of the row before, per key; null for the first.

    ``bucket`` must not fall as ``order`` rises.  Rows are sorted inside their (key, bucket)
    only; the first row of a bucket takes the last one of the key's bucket before, found on
    one row per bucket.
    """
    checkpoint_root(rows.sparkSession)
    # Both parts below read the rows; the checkpoint computes them once.
    rows = rows.withColumn("_bucket", bucket).checkpoint()
    value = F.struct(*values)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    last = rows.groupBy(*keys, "_bucket").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    buckets = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(buckets).alias("_carried"))
    local = rows.withColumn("_local", F.lag(value).over(inside))
    return (
        local.join(carried, [*keys, "_bucket"])
        .withColumn("previous", F.coalesce("_local", "_carried"))
        .drop("_bucket", "_local", "_carried")
    )
