"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import saved


def _starred(links: DataFrame, larger: bool) -> DataFrame:
    """Joins each node's larger (or smaller) neighbours to its least one."""
    if larger:
        links = links.union(links.select("low", "high"))
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    near = links.join(least, "high")
    if larger:
        moved = near.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = near.select(F.col("low").alias("high"), F.col("least").alias("low")).union(near.select("high", "least"))
    return moved.where("high != low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (two columns of ids), named by
    its least id, as (node, component).

    Alternates between linking larger and smaller neighbours to the least one
    until only stars are left, which takes a few rounds for any shape.
    """
    first, second = links.columns
    links = saved(links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                  .where("high != low").distinct(), "component-links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = saved(_starred(_starred(links, larger=True), larger=False), "component-links")
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low")).distinct())
