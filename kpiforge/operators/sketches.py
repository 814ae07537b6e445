"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters, samples.

* Distinct counts use Spark's DataSketches HLL (``hll_sketch_agg``): small
  groups stay in an exact list of hashes, large ones use 2^14 four-bit
  registers (about 0.8% standard error).  Sketches are binary and mergeable,
  so per-export sketches can be kept and combined later.
* Quantiles use Spark's ``percentile_approx``: each answer is a value of the
  group whose rank is within 1/accuracy of the group's size from the exact rank.
* Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
  ``ceil(1/eps)`` counters over its rows; the summaries are added per item in a
  small shuffle.  A count is never over-estimated and is under-estimated by at
  most eps times the number of rows.
* Samples keep a row when a hash of (seed, row identity) falls below the
  fraction, so the same seed keeps the same rows at any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.text import lstrip_ws

# log2 of the number of HLL registers per group (relative standard error 1.04/2^7).
DISTINCT_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per ``group``; repeats never inflate it."""
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return df.groupBy(group).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def approx_distinct_players_by_game(sessions: DataFrame) -> DataFrame:
    return approx_distinct_per_group(sessions.where(F.col("GameID").isNotNull()), "GameID", "PlayerID", "players_est")


def approx_distinct_items_by_store(parsed: DataFrame) -> DataFrame:
    """Estimated distinct items per store over lines with non-blank store and item."""
    keyed = parsed.select(lstrip_ws(F.col("store")).alias("store"), lstrip_ws(F.col("item")).alias("item")).where(
        (F.col("store") != "") & (F.col("item") != "")
    )
    return approx_distinct_per_group(keyed, "store", "item", "items_est")


def approx_quantiles(
    df: DataFrame, group: str, value: str, probs: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of ``value`` per ``group``; columns named by ``probs`` keys."""
    q = F.percentile_approx(F.col(value), list(probs.values()), accuracy)
    return df.groupBy(group).agg(q.alias("_q")).select(
        group, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)]
    )


def approx_session_duration_quantiles(joined: DataFrame) -> DataFrame:
    """p50, p90 and p99 of session length per genre."""
    return approx_quantiles(
        joined.where(F.col("SessionDuration").isNotNull()),
        "Genre",
        "SessionDuration",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def approx_median_sale_by_store(valid: DataFrame) -> DataFrame:
    """Approximate median of finite costs per non-blank store (``valid`` has ``cost_value``)."""
    finite = (
        valid.select(lstrip_ws(F.col("store")).alias("store"), "cost_value")
        .where((F.col("store") != "") & ~F.isnan("cost_value"))
        .where(F.abs(F.col("cost_value")) != float("inf"))
    )
    return approx_quantiles(finite, "store", "cost_value", {"median_est": 0.5})


def _misra_gries(capacity: int):
    def summarise(batches):
        import pandas as pd

        counters: dict[str, int] = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for item, n in pdf["item"].value_counts(sort=False).items():
                counters[item] = counters.get(item, 0) + int(n)
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest count from every counter and
                # drop the ones that reach zero: the mergeable-summary step.
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        yield pd.DataFrame(
            {
                "item": list(counters.keys()) + [None],
                "count": list(counters.values()) + [0],
                "rows": [0] * len(counters) + [rows],
            }
        )

    return summarise


def heavy_hitters(items: DataFrame, phi: float = 0.002, eps: float = 0.0005) -> DataFrame:
    """Items whose share of rows may exceed ``phi``, with counts under-estimated by at most eps*N.

    Every item with more than phi*N rows is returned, and none with fewer than
    (phi - eps)*N.  ``items`` has one ``item`` column.
    """
    from kpiforge.session import checkpoint_root, ship_package

    ship_package(items.sparkSession)
    checkpoint_root(items.sparkSession)
    capacity = int(math.ceil(1.0 / eps))
    summaries = items.select("item").mapInPandas(_misra_gries(capacity), "item string, count long, rows long")
    # At most ``capacity`` rows per task; materialised once so the row total and
    # the counters come from the same single pass over the items.
    merged = (
        summaries.groupBy("item")
        .agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
        .checkpoint(eager=True)
    )
    total = merged.where(F.col("item").isNull()).select(F.col("rows").alias("_n"))
    counts = merged.where(F.col("item").isNotNull())
    return (
        counts.crossJoin(F.broadcast(total))  # one row
        .where(F.col("count") >= F.lit(phi - eps) * F.col("_n"))
        .select("item", F.col("count").cast("double").alias("count_est"))
    )


def approx_heavy_hitter_items(parsed: DataFrame, phi: float = 0.002, eps: float = 0.0005) -> DataFrame:
    """Heavy-hitter items over parsed lines with non-blank store and item."""
    items = parsed.select(lstrip_ws(F.col("store")).alias("store"), lstrip_ws(F.col("item")).alias("item")).where(
        (F.col("store") != "") & (F.col("item") != "")
    )
    return heavy_hitters(items.select("item"), phi, eps)


def bernoulli_keep(seed: int, fraction: float, identity: list[Column]) -> Column:
    """True for a row kept with probability ``fraction``, decided by a hash of its identity."""
    h = F.xxhash64(F.lit(seed), *identity)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def sampled_session_metrics(
    clean_sessions: DataFrame, identity: list[Column], fraction: float = 0.01, seed: int = 0
) -> DataFrame:
    """Unrounded KPI 1 means over a reproducible Bernoulli sample, with the sample size."""
    kept = clean_sessions.where(bernoulli_keep(seed, fraction, identity))
    return kept.agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.avg("SessionDuration").alias("avg_minutes"),
        F.avg("ExperiencePoints").alias("avg_xp"),
        F.avg("AchievementsUnlocked").alias("avg_achievements"),
        F.avg("CurrencyEarned").alias("avg_earned"),
        F.avg("CurrencySpent").alias("avg_spent"),
        F.avg("QuestsCompleted").alias("avg_quests"),
    )
