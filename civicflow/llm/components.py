"""Connected components of a link table, as joins and aggregates over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.lineage import saved


def _neighbours_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the least node of its neighbourhood."""
    both = links if larger_only else links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u")
    if larger_only:
        # v < u for every link: v and u itself move to the least of them.
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    else:
        out = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("v") < F.col("u")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node of its component.

    ``links`` has columns ``u`` and ``v`` of one orderable type. Links with a null and links of a
    node with itself count for nothing; an empty table gives an empty one. Returns ``node`` and
    ``component`` for all nodes but each component's least. Alternating steps move neighbours to
    the least node near them, so the number of passes grows with the logarithm of a component's
    size, and no component is ever gathered in one place.
    """
    links = links.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    )
    links = saved(links.distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        links = saved(_neighbours_to_least(_neighbours_to_least(links, False), True))
