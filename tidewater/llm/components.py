"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_larger_neighbours(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it touches."""
    ends = _both_ways(links)
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        ends.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    )


def _hang_smaller_neighbours(links: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b`` of one ordered type; direction, repeats and
    self-links do not matter, rows with a null end are ignored.  Returns ``node`` and
    ``component`` for every node that some link joins to another one; the smallest node of a
    component is not listed, as it names the component itself.

    Alternates two contractions (larger neighbours, then smaller ones) until each component
    is a star around its smallest node, which takes about log(n) turns.  Nothing but two
    totals per turn reaches the driver.
    """
    links = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = saved(_hang_smaller_neighbours(_hang_larger_neighbours(links)), "links")
