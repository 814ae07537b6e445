"""Patterns in the retail log: subtotals at every level, items sold together, lasting changes."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.text import lstrip_ws
from kpiforge.operators.retail import daily_revenue_by_store, filter_valid_cost
from kpiforge.session import checkpoint_root, ship_package

SEGMENT_DAYS = 7


def revenue_cube(parsed: DataFrame) -> DataFrame:
    """Lines and revenue per store, item and payment, with all subtotals; null means all values.

    The cube is built from one row per combination, not from the lines.
    """
    keys = ["store", "item", "payment"]
    combinations = (
        filter_valid_cost(parsed)
        .select(lstrip_ws(F.col("store")).alias("store"), lstrip_ws(F.col("item")).alias("item"), "payment", "cost_value")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("cost_value").alias("revenue"))
    )
    # Without any line there is no grand total either.
    return combinations.cube(*keys).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")).where("lines > 0")


def items_bought_together(parsed: DataFrame) -> DataFrame:
    """Pairs of items that share a purchase, how often they do, and how much more often than by chance.

    Sales lines of one store, date, time and payment are one purchase.  An item counts once
    per purchase.  ``lift`` is 1 for items that are bought independently of each other.
    """
    checkpoint_root(parsed.sparkSession)
    cost = F.col("cost_value")
    sales = (
        filter_valid_cost(parsed)
        .where((cost > 0) & (cost < float("inf")))
        .select(lstrip_ws(F.col("store")).alias("store"), "date", "time", "payment", lstrip_ws(F.col("item")).alias("item"))
        .where("store != '' and item != ''")
    )
    baskets = sales.groupBy("store", "date", "time", "payment").agg(F.array_sort(F.collect_set("item")).alias("items")).select("items").checkpoint()
    sold = baskets.select(F.explode("items").alias("item")).groupBy("item").count()
    pairs = (
        baskets.select("items", F.posexplode("items").alias("at", "item_a"))
        .select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    a, b = (sold.select(F.col("item").alias(f"item_{x}"), F.col("count").cast("double").alias(f"sold_{x}")) for x in "ab")
    total = baskets.agg(F.count(F.lit(1)).alias("total"))
    return pairs.join(a, "item_a").join(b, "item_b").crossJoin(total).select(
        "item_a", "item_b", "purchases", (F.col("purchases") * F.col("total") / (F.col("sold_a") * F.col("sold_b"))).alias("lift")
    )


def level_breaks(values: np.ndarray, least: int = SEGMENT_DAYS) -> list[int]:
    """Where a series moves to a new level: the first place of each segment but the first.

    The segments, of at least ``least`` values, have the smallest sum of squared distances
    from their means plus a penalty per break that grows with the noise from one value to
    the next.  Of equally good divisions the one with fewer breaks counts, then the one
    with earlier ones.
    """
    n = len(values)
    if n < 2 * least:
        return []
    values = values - values.mean()
    penalty = np.mean(np.diff(values) ** 2) * log(n)
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    rounding = 1e-9 * squares[-1]
    loss = np.full(n + 1, np.inf)
    loss[0] = -penalty
    breaks: list[list[int]] = [[] for _ in range(n + 1)]
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = loss[starts] + inside + penalty
        best = total.min()
        choices = [[*breaks[i], int(i)] if i else [] for i in np.flatnonzero(total <= best + rounding)]
        loss[end], breaks[end] = best, min(choices, key=lambda c: (len(c), c))
    return breaks[n]


def store_revenue_breaks(parsed: DataFrame, least: int = SEGMENT_DAYS) -> DataFrame:
    """Days on which a store's daily revenue moved to a lasting new level, with the means around them.

    Only daily totals are brought together per store.
    """
    ship_package(parsed.sparkSession)

    def find(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("sale_date", ignore_index=True)
        revenue = days["revenue"].to_numpy()
        at = level_breaks(revenue, least)
        means = [float(part.mean()) for part in np.split(revenue, at)]
        return pd.DataFrame(
            {"store": days["store"][at], "break_date": days["sale_date"][at], "mean_before": means[:-1], "mean_after": means[1:]}
        )

    finite = ~F.isnan("revenue") & (F.abs("revenue") != float("inf"))
    days = daily_revenue_by_store(parsed).where(finite).select("store", "sale_date", "revenue")
    return days.groupBy("store").applyInPandas(find, "store string, break_date date, mean_before double, mean_after double")
