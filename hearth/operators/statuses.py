"""Kitchen statuses: valid events, the order-status interval join and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.time import age_seconds, format_time, instant
from hearth.sources.feeds import latest_by

# Kitchen lifecycle in order; the dashboard lists statuses in this order.
LIFECYCLE = ["PLACED_ORDER", "ORDER_CONFIRMED", "BEING_PREPARED", "BEING_COOKED",
             "OUT_FOR_DELIVERY", "DELIVERED"]
# Statuses counted as still in the kitchen for dwell statistics.
KITCHEN_LIFECYCLE = LIFECYCLE[:4]
FINISHED = ["DELIVERED", "OUT_FOR_DELIVERY"]

ENRICHED_COLUMNS = ["id", "userId", "status", "items", "price", "ts"]


def valid_statuses(decoded: DataFrame) -> DataFrame:
    """Valid status events: id, exact status text, time, and arrival position."""
    return (decoded.where(F.col("reason") == "valid")
            .select("partition", "offset", "timestamp", "id", "status", "updatedAt", "ts"))


def distinct_statuses(statuses: DataFrame) -> DataFrame:
    """Records equal in (id, ts, status) count once; the latest arrival is kept
    so that ties in time still go to the later arrival."""
    return latest_by(statuses, ["id", "ts", "status"],
                     [F.col("timestamp"), F.col("partition"), F.col("offset")],
                     ["timestamp", "partition", "offset"])


def enrich_orders(orders: DataFrame, statuses: DataFrame, within: str = "2 hours") -> DataFrame:
    """Interval join: every status of an order within ``within`` of the order time.

    Both ends are included.  The output ``ts`` is the status time; user,
    items and price come from the order.  The join is an equi-join on id
    with the time band as a join condition, so Spark shuffles (or
    broadcasts) on id and adaptive execution splits a skewed id.
    """
    o = orders.select("id", "userId", "items", "price", F.col("ts").alias("order_ts"))
    s = statuses.select("id", "status", "ts", "timestamp", "partition", "offset")
    band = F.expr(f"INTERVAL {within}")
    cond = ((o["id"] == s["id"])
            & (s["ts"] >= o["order_ts"] - band) & (s["ts"] <= o["order_ts"] + band))
    joined = o.join(s, cond, "inner")
    return joined.select(o["id"], "userId", "status", "items", "price", s["ts"],
                         "timestamp", "partition", "offset")


def latest_status(history: DataFrame) -> DataFrame:
    """Upsert view: per order the joined status with the greatest time,
    ties to the later arrival."""
    return latest_by(history, ["id"],
                     [F.col("ts"), F.col("timestamp"), F.col("partition"), F.col("offset")],
                     ["userId", "status", "items", "price", "ts"])


def current_orders(orders: DataFrame, statuses: DataFrame, as_of, within: str = "2 hours") -> DataFrame:
    """Latest joined status per order among statuses strictly before ``as_of``."""
    seen = statuses.where(F.col("ts") < instant(as_of))
    return latest_status(enrich_orders(orders, seen, within))


def status_history(history: DataFrame) -> DataFrame:
    """Distinct (id, ts, status) rows numbered newest first per order."""
    from pyspark.sql import Window
    rows = history.select("id", "ts", "status").distinct()
    w = Window.partitionBy("id").orderBy(F.col("ts").desc(), F.col("status").asc())
    return rows.select("id", "ts", "status",
                       F.row_number().over(w).cast("int").alias("recency"),
                       format_time(F.col("ts")).alias("ts_text"))


def lifecycle_rank(status, order: list[str] = KITCHEN_LIFECYCLE):
    """1-based position of a status in ``order``; null when absent."""
    pos = F.array_position(F.array(*[F.lit(s) for s in order]), status)
    return F.when(pos > 0, pos.cast("int"))


def with_age(df: DataFrame, as_of, name: str = "age") -> DataFrame:
    return df.withColumn(name, age_seconds(F.col("ts"), instant(as_of)))
