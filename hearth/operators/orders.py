"""The orders table and the filters and projections built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import items as items_fn
from hearth.functions.time import format_time, instant, minus_interval, time_bucket_columns
from hearth.sources.feeds import arrival_struct, earliest_by

ORDER_COLUMNS = ["id", "userId", "deliveryLat", "deliveryLon", "items", "price",
                 "productsOrdered", "totalQuantity", "ts"]
# Kept next to the table columns for jobs that need the raw time text or arrival.
ORDER_EXTRA = ["createdAt", "timestamp", "partition", "offset"]


def orders_table(decoded_orders: DataFrame, with_extra: bool = False) -> DataFrame:
    """One row per valid order id: the earliest-arriving valid record wins.

    Retries of one id collapse in a hash aggregation (``min_by`` on the
    arrival order), which pre-aggregates before the shuffle.
    """
    valid = decoded_orders.where(F.col("reason") == "valid")
    cols = [c for c in ORDER_COLUMNS if c != "id"] + ORDER_EXTRA
    table = earliest_by(valid, ["id"], [arrival_struct()], cols)
    return table if with_extra else table.select(*ORDER_COLUMNS)


def with_date(orders: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds the UTC ``date`` partition column used for storage and pruning."""
    return orders.withColumn("date", F.to_date(F.col(ts)))


def recent_filter(df: DataFrame, as_of, period: str, ts: str = "ts") -> DataFrame:
    """Rows with ``as_of - period < ts < as_of``.

    A stored table is partitioned by the UTC ``date`` of ``ts``; of such a table
    only the dates of the period are read.
    """
    t = instant(as_of)
    if "date" in df.columns:
        df = df.where(F.col("date").between(F.to_date(minus_interval(t, period)), F.to_date(t)))
    return df.where((F.col(ts) > minus_interval(t, period)) & (F.col(ts) < t))


def before(df: DataFrame, as_of, ts: str = "ts") -> DataFrame:
    """Rows that had happened strictly before ``as_of`` (replaying a past instant)."""
    return df.where(F.col(ts) < instant(as_of))


def retention_expire(df: DataFrame, as_of, ttl: str = "1 day", ts: str = "ts") -> DataFrame:
    """Keeps rows with ``ts > as_of - ttl``; older or undated rows expire."""
    return df.where(F.col(ts) > minus_interval(instant(as_of), ttl))


def explode_items(orders: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per order line with its zero-based ``line_no``; empty orders give none.

    Repeated products stay separate lines; ``carry`` names order columns to
    keep on every line.
    """
    lines = orders.select(F.col("id").alias("orderId"), "ts", *carry,
                          F.posexplode("items").alias("line_no", "item"))
    return lines.select(
        "orderId",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("item.productId").alias("productId"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.price").alias("price"),
        "ts", *carry,
    )


def placed_status(orders: DataFrame) -> DataFrame:
    """The first lifecycle event, PLACED_ORDER at the order time, per order."""
    return orders.select("id", F.lit("PLACED_ORDER").alias("status"),
                         F.col("createdAt").alias("updatedAt"), "ts")


def formatted_times(orders: DataFrame) -> DataFrame:
    return orders.select("id", "ts", format_time(F.col("ts")).alias("ts_text"))


def time_buckets(orders: DataFrame) -> DataFrame:
    return orders.select("id", "ts", *[c.alias(n) for n, c in time_bucket_columns(F.col("ts")).items()])


def total_check(orders: DataFrame) -> DataFrame:
    total = items_fn.order_total(F.col("items"))
    return (orders.select("id", "price", total.alias("items_total"))
            .withColumn("matches", items_fn.total_matches(F.col("price"), F.col("items_total"))))


def items_as_json(orders: DataFrame) -> DataFrame:
    return orders.select("id", items_fn.items_json(F.col("items")).alias("items_json"))


def order_destination(orders: DataFrame, diners: DataFrame) -> DataFrame:
    """Each order with the ordering diner's home position (left join on userId)."""
    homes = diners.select(F.col("id").alias("userId"),
                          F.col("lat").cast("double").alias("lat"),
                          F.col("lon").cast("double").alias("lon"))
    return orders.select("id", "userId").join(homes, "userId", "left").select("id", "userId", "lat", "lon")



def lost_orders(orders: DataFrame, order_records: DataFrame, statuses: DataFrame, pings: DataFrame,
                dispatches: DataFrame) -> DataFrame:
    """Order ids that kitchen, couriers or trackers report but the orders table lacks.

    ``orderRecords`` counts the raw order records keyed by the id: with none the order
    never arrived, with some it could not be read.  The reports are valid ones, repeats
    included; last status and branch are those with the greatest time, then the later arrival.
    """
    newest = F.struct("ts", "timestamp", "partition", "offset")
    reports = (statuses.select("id", "ts", "status", newest.alias("told"))
               .unionByName(dispatches.select("id", "ts", "branchId", newest.alias("sent")), allowMissingColumns=True)
               .unionByName(pings.select("id", "ts"), allowMissingColumns=True))
    seen = reports.groupBy("id").agg(F.min("ts").alias("firstSeen"), F.max("ts").alias("lastSeen"),
                                     F.max_by("status", "told").alias("lastStatus"), F.max_by("branchId", "sent").alias("branchId"))
    records = order_records.groupBy(F.col("key").alias("id")).agg(F.count("*").alias("records"))
    return (seen.join(orders.select("id"), "id", "left_anti").join(records, "id", "left")
            .select("id", F.coalesce("records", F.lit(0)).alias("orderRecords"), "firstSeen", "lastSeen", "lastStatus", "branchId"))
