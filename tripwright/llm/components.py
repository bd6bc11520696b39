"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.skew import frequent_keys, join_spread
from tripwright.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Every id points to the smallest id known to be reachable.  A round gives both ends of each
    link the smaller of their targets, also passes it on to the targets themselves, and then
    follows each target one step further.  Distances at least halve along chains, so the number
    of rounds grows with the logarithm of a component's width.  All state stays in tables.  An id with
    very many links, or a component of very many ids, is dealt out over several tasks.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links = work.store(links, f"{name}-links")
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("other")))
    labels = work.store(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), f"{name}-0")
    frequent_a, frequent_b = (frequent_keys(links.groupBy(end).agg(F.count("*").alias("size")), work, links) for end in ("a", "b"))
    step = 0
    while True:
        left = labels.select(F.col("id").alias("a"), F.col("component").alias("at_a"))
        right = labels.select(F.col("id").alias("b"), F.col("component").alias("at_b"))
        unequal = join_spread(join_spread(links, left, frequent_a, "b"), right, frequent_b, "a").where("at_a <> at_b")
        lower = F.least("at_a", "at_b").alias("component")
        offers = unequal.select(F.explode(F.array("a", "b", "at_a", "at_b")).alias("id"), lower)
        offers = work.store(offers.groupBy("id").agg(F.min("component").alias("component")), f"{name}-offers-{step}")
        if offers.isEmpty():
            work.drop(f"{name}-links", *(f"{name}-offers-{i}" for i in range(step + 1)))
            return labels
        moved = work.store(labels.unionByName(offers).groupBy("id").agg(F.min("component").alias("component")), f"{name}-moved-{step}")
        targets = moved.select(F.col("id").alias("component"), F.col("component").alias("next"))
        frequent = frequent_keys(moved.groupBy("component").agg(F.count("*").alias("size")), work, moved)
        jumped = join_spread(moved, targets, frequent, "id", "left").select("id", F.coalesce("next", "component").alias("component"))
        step += 1
        labels = work.store(jumped, f"{name}-{step}")
        work.drop(f"{name}-{step - 1}", f"{name}-moved-{step - 1}")
