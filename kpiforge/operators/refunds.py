"""Find the sale behind each refund."""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.text import lstrip_ws
from kpiforge.operators.retail import filter_valid_cost, sale_date
from kpiforge.session import checkpoint_root, scratch_path, ship_package

TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
INPUT = ["store", "item", "day", "time", "file_name", "byte_offset", "cost"]
MATCHES = (
    "store string, item string, file_name string, byte_offset long, day date, refund double, "
    "sale_file string, sale_offset long, sale_day date, sale_cost double, range int, place int, open boolean"
)


def _match_range(schema: pa.Schema):
    """Match the refunds of one range of rows, sorted by store, item and time.

    The sales that can still be matched are kept with falling costs: a later sale that costs
    as much replaces those before it.  A refund takes the last one that costs enough.  What
    is left for the last item of the range is handed on, as the item may go on in the next.
    """

    def run(batches):
        key = first_key = place_in_order = None
        costs: list[float] = []  # negative, so that they rise
        sales: list[tuple] = []
        for batch in batches:
            found = []
            for store, item, day, _, file_name, offset, cost, place_in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if (store, item) != key:
                    key, costs, sales = (store, item), [], []
                    first_key = first_key or key
                if cost > 0:
                    while costs and -costs[-1] <= cost:
                        costs.pop()
                        sales.pop()
                    costs.append(-cost)
                    sales.append((file_name, offset, day, cost))
                    continue
                at = bisect_right(costs, cost)
                sale = sales[at - 1] if at else (None,) * 4
                is_open = not at and key == first_key
                found.append((store, item, file_name, offset, day, -cost, *sale, place_in_order, None, is_open))
            yield _rows(found, schema)
        if key:
            yield _rows([(*key, None, None, None, None, *s, place_in_order, i, None) for i, s in enumerate(sales)], schema)

    return run


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != float("inf"))


def _usable(parsed: DataFrame) -> DataFrame:
    """The lines that can be a refund or a sale, with trimmed keys, their day and their cost."""
    return (
        filter_valid_cost(parsed)
        .where(_finite(F.col("cost_value")) & (F.col("cost_value") != 0) & F.col("time").rlike(TIME_PATTERN))
        .select(lstrip_ws(F.col("store")).alias("store"), lstrip_ws(F.col("item")).alias("item"), sale_date().alias("day"), "time", "file_name", "byte_offset", F.col("cost_value").alias("cost"))
        .where("store != '' and item != '' and day is not null")
    )


def _of_returned_items(parsed: DataFrame) -> DataFrame:
    """The parsed lines whose store and item have a refund, with both trimmed.

    The returned items are written first, so that Spark knows their size: if they are few,
    the lines are not shuffled to find theirs.
    """
    spark = parsed.sparkSession
    # Only a cost with a minus sign can be negative, which spares the other lines all further checks.
    refunds = _usable(parsed.where(F.col("cost").contains("-"))).where("cost < 0")
    path = scratch_path(spark, "returned-items")
    refunds.select("store", "item").distinct().write.option("compression", "none").parquet(path)
    returned = spark.read.schema("store string, item string").parquet(path)
    keys = {c: lstrip_ws(F.col(c)) for c in ("store", "item")}
    return parsed.drop("payment").withColumns(keys).join(returned, ["store", "item"], "left_semi")


def refund_matches(parsed: DataFrame) -> DataFrame:
    """Each refund (a negative cost) with the last sale before it of the same store and item.

    The sale must have cost at least the refunded amount; its columns are null if there is
    none.  Lines are ordered by their date, time, file and offset, and one without a valid
    date or time is left out, as is one with a blank store or item.  The lines are sorted in
    ranges that may cut through an item, so an item with very many lines is no burden.
    """
    spark = parsed.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    # Few items are ever returned, so most sales need no sorting.  Dates, times and costs are checked
    # after the checkpoint: before it, Spark would split each line again for every check.
    lines = _usable(_of_returned_items(parsed).checkpoint()).select(*INPUT)
    ranged = lines.repartitionByRange(*INPUT).sortWithinPartitions(*INPUT).withColumn("range", F.spark_partition_id())
    schema = pa.schema(
        [(n, pa.string()) for n in ("store", "item", "file_name")]
        + [("byte_offset", pa.int64()), ("day", pa.date32()), ("refund", pa.float64()), ("sale_file", pa.string()), ("sale_offset", pa.int64())]
        + [("sale_day", pa.date32()), ("sale_cost", pa.float64()), ("range", pa.int32()), ("place", pa.int32()), ("open", pa.bool_())]
    )
    matched = ranged.mapInArrow(_match_range(schema), MATCHES).checkpoint()

    sale = ["sale_file", "sale_offset", "sale_day"]
    handed_on = matched.where("place is not null").select(
        "store", "item", "sale_cost", F.struct("range", "place", *sale).alias("sale")
    )
    refunds = matched.where("open is not null").select("store", "item", "file_name", "byte_offset", "day", "refund", *sale, "range", "open")
    late = refunds.where("open").drop(*sale)
    earlier = (late.store == handed_on.store) & (late.item == handed_on.item) & (handed_on.sale.range < late.range) & (handed_on.sale_cost >= late.refund)
    # Structs compare field by field: the last range counts, in it the last sale.
    found = late.join(handed_on.select("store", "item", "sale_cost", "sale"), earlier).groupBy("file_name", "byte_offset").agg(F.max("sale").alias("sale"))
    mended = late.join(found, ["file_name", "byte_offset"], "left").select(
        late.store, late.item, "file_name", "byte_offset", "day", "refund", *[F.col(f"sale.{c}") for c in sale]
    )
    columns = ["file_name", "byte_offset", "store", "item", "refund", "sale_file", "sale_offset"]
    return refunds.where("not open").unionByName(mended, allowMissingColumns=True).select(*columns, F.datediff("day", "sale_day").alias("days_between"))
