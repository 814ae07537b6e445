"""Connected components of a link table, without gathering any group in one place.

Alternating large-star and small-star steps (Kiveris et al., 2014) re-hang every
node on the smallest neighbour it knows until the links form stars.  Both steps
are aggregations and joins on node ids, so a node with millions of links is
pre-aggregated before the shuffle and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step: hang each node's larger (or smaller) neighbours on its smallest one."""
    if large:
        ways = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ways = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ways.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hung = ways.join(least, "a")
    if large:
        hung = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return hung.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links to (node, root): each linked node and the smallest node it reaches.

    Nodes that are their own root do not appear.  Repeated links, self-links and links in
    both directions are fine; an empty table gives an empty result.
    """
    links = stored(links.where(F.col("a") != F.col("b")).distinct(), "links")
    mark = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        # The stars are final when a full step changes neither the number of links nor their hash sum.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
