"""Contiguous shards of near-equal byte size.

Documents are put in id order.  Each range partition's total size gives its start in
the global prefix sum, and the prefix sum is cut at equal targets.  Only ids, sizes and
checksums move; the texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.common import only, stored

SHARDS = 24
ROW_BYTES = 8
"""Bytes each document adds besides its text."""


def byte_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to one of ``shards`` runs of consecutive ids with near-equal bytes.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` from 0, and ``slot``, the document's position in its shard
    without gaps.  A document belongs to the shard in which its middle byte falls, so
    one longer than a shard leaves neighbouring shards short or empty.  Null ids come
    first; equal rows get slots of their own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = only(docs, doc_id=id_col, text=text_col).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        # Tells equal rows apart, so that no number of copies has to share a partition.
        F.monotonically_increasing_id().alias("copy"),
    )
    order = ["doc_id", "size", "text_crc32", "copy"]
    sized = stored(sized, "document-bytes")
    ranged = stored(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranged-bytes")

    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order)
    placed = (
        ranged.join(starts, "part")
        .withColumn("upto", F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
    )
    middle = (2 * F.col("upto") - F.col("size")).cast("decimal(38,0)")
    cut = placed.withColumn("shard", F.floor(middle * shards / (2 * F.col("all_bytes"))).cast("int"))
    cut = stored(cut.select("doc_id", "size", "text_crc32", "shard", "row"), "placed")
    first = cut.groupBy("shard").agg(F.min("row").alias("first"))
    return cut.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
