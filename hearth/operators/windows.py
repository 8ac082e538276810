"""Hopping windows over orders and the overview read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.time import instant


def hopping_windows(orders: DataFrame, size_s: int = 60, slide_s: int = 1) -> DataFrame:
    """Count and revenue of every ``size_s`` window starting on each ``slide_s`` step.

    Orders are first summed per slide step, so each step (not each order)
    fans out to the ``size_s / slide_s`` windows that hold it; only windows
    holding an order appear.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    per_step = (orders.where(F.col("ts").isNotNull())
                .withColumn("step", F.floor(F.unix_micros(F.col("ts")) / F.lit(slide_s * 1_000_000)).cast("long"))
                .groupBy("step")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")))
    fan = per_step.select("n", "rev", F.explode(F.sequence(F.col("step") - (size_s // slide_s - 1),
                                                            F.col("step"))).alias("start_step"))
    w = (fan.groupBy("start_step")
         .agg(F.sum("n").alias("orders"), F.sum("rev").alias("revenue")))
    start = F.timestamp_seconds(F.col("start_step") * slide_s)
    return w.select(start.alias("window_start"),
                    F.timestamp_add("SECOND", F.lit(size_s), start).alias("window_end"),
                    "orders",
                    F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def window_overview(windows: DataFrame, all_time_total: DataFrame, as_of, size_s: int = 60) -> DataFrame:
    """Current and previous window by the earliest stored start in a range.

    Current is the earliest window starting in ``[as_of - size, as_of]``,
    previous the earliest in ``[as_of - 2 size, as_of - size]``; zeros when
    no window exists.  ``all_time_total`` is a one-row ``totalOrders`` frame.
    """
    t = instant(as_of)
    lo1 = F.timestamp_add("SECOND", F.lit(-size_s), t)
    lo2 = F.timestamp_add("SECOND", F.lit(-2 * size_s), t)
    s = F.col("window_start")
    cur = (s >= lo1) & (s <= t)
    prev = (s >= lo2) & (s <= lo1)
    window_rows = windows.where(s >= lo2).select("window_start", "orders", "revenue",
                                                   F.lit(None).cast("bigint").alias("totalOrders"))
    total_rows = all_time_total.select(F.lit(None).cast("timestamp").alias("window_start"),
                                       F.lit(None).cast("bigint").alias("orders"),
                                       F.lit(None).cast("double").alias("revenue"),
                                       F.col("totalOrders").cast("bigint"))
    row = window_rows.unionByName(total_rows).agg(
        F.min_by(F.struct("orders", "revenue"), F.when(cur, s)).alias("c"),
        F.min_by(F.struct("orders", "revenue"), F.when(prev, s)).alias("p"),
        F.coalesce(F.max("totalOrders"), F.lit(0)).alias("totalOrders"))
    return row.select(
        F.coalesce(F.col("c.orders"), F.lit(0)).cast("bigint").alias("currentOrders"),
        F.coalesce(F.col("c.revenue"), F.lit(0.0)).alias("currentRevenue"),
        F.coalesce(F.col("p.orders"), F.lit(0)).cast("bigint").alias("previousOrders"),
        F.coalesce(F.col("p.revenue"), F.lit(0.0)).alias("previousRevenue"),
        F.col("totalOrders").cast("bigint").alias("totalOrders"))
