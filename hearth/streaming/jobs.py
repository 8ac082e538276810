"""Streaming jobs of the ingest pipeline.

Raw topics are decoded into stored tables by ``foreachBatch`` writers; the
deduplicated orders table is then read as a file stream by the jobs that
enrich or aggregate orders, so each streaming query carries one stateful
operator (a window aggregation, a stream-stream join or a global count)
and resumes from its own checkpoint.

Folder layout below a pipeline root (see :class:`Layout`)::

    orders/batch=.../date=...          typed orders, one row per order id
    orders_quarantine/batch=...        order records that failed decoding
    items/date=.../batch=...           order lines with their product (nested
                                       structs); a later batch may reprice a line
    items_messages/batch=...           enriched lines as keyed JSON
    history/date=.../batch=...         every joined order-status row, by the status's date
    orders_latest/batch=...            latest joined status per order and batch
    history_messages/batch=...         joined rows as keyed JSON
    pings/reason=.../date=.../batch=.. every ping; reason=valid is the history,
                                       the other reasons the quarantine
    deliveries_latest/batch=...        latest ping per order and batch
    dispatches/date=.../batch=...      every valid courier and branch assignment
    dispatches_quarantine/batch=...    assignments that failed decoding
    dispatches_latest/batch=...        latest assignment per order and batch
    changes/batch=...                  product change records as received
    catalogue_latest/batch=...         latest change per product and batch
    windows/batch=...                  hopping-window updates; beside them those
                                       by late orders (windows_late)
    minutes/batch=...                  per-minute updates, likewise
    running_total/batch=...            all-time order count
    _checkpoints/<job>                 streaming checkpoints
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hearth.operators import deliveries, orders as orders_op, products, statuses as statuses_op
from hearth.session import spread
from hearth.sources import cdc, decode, sinks
from hearth.sources.feeds import FEED_SCHEMA, arrival_struct, latest_by
from hearth.streaming.tables import (BATCH_COLUMN, append_batch, append_latest, publish_batch, read_latest,
                                     read_or_empty, read_stored, read_table, stream_stored)

# The newest record of an order has the latest event time, then the latest arrival.
NEWEST = ("ts", "timestamp", "partition", "offset")


@dataclass(frozen=True)
class Layout:
    """Folders of one pipeline below ``root`` (shared storage)."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("__"):
            raise AttributeError(name)
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, job: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{job}"


ORDERS_STORED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("userId", T.LongType()),
    T.StructField("deliveryLat", T.DoubleType()),
    T.StructField("deliveryLon", T.DoubleType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("productId", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType())]))),
    T.StructField("price", T.DoubleType()),
    T.StructField("productsOrdered", T.IntegerType()),
    T.StructField("totalQuantity", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField(BATCH_COLUMN, T.IntegerType()),
])


DISPATCHES_STORED = ("id string, courierId bigint, branchId bigint, ts timestamp, timestamp timestamp, "
                     "partition int, offset bigint, batch int")

WINDOWS_STORED = "window_start timestamp, window_end timestamp, orders bigint, revenue double, batch int"

# How much younger than an order others may be before it counts as late.
GRACE = "1 hour"

# A batch without data only evicts expired state here, which the next data batch
# does as well.
DATA_BATCHES_ONLY = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
# State that grows with every key ever seen is kept on disk, and a batch saves
# only what it changed.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


# A kept batch is spread over all partitions of the state it comes from.  It is written
# by one task for so many rows instead, as each task leaves files of its own.
ROWS_A_TASK = 20_000


def _start(df: DataFrame, name: str, layout: Layout, write, trigger: dict | None, output_mode: str = "append",
           settings: dict[str, str] | None = None, keep: bool = False) -> StreamingQuery:
    """Starts ``write`` as a ``foreachBatch`` query.

    ``keep`` holds each batch's rows until it is written, so that what leads to
    them runs once.  A query reads ``settings`` once, when it starts.
    """
    def write_nonempty(batch: DataFrame, batch_id: int) -> None:
        # Batches run only to move the watermark carry no rows to store.
        if not keep:
            if not batch.isEmpty():
                write(batch, batch_id)
            return
        batch.persist()
        rows = batch.count()
        if rows:
            # Streams plan without adaptive execution, which merges small partitions of what is written.
            conf = batch.sparkSession.conf
            adaptive = conf.get("spark.sql.adaptive.enabled")
            conf.set("spark.sql.adaptive.enabled", "true")
            try:
                write(batch.coalesce(-(-rows // ROWS_A_TASK)), batch_id)
            finally:
                conf.set("spark.sql.adaptive.enabled", adaptive)
        batch.unpersist()
    writer = (df.writeStream.queryName(f"{name}_{abs(hash(layout.root)) % 10**8}")
              .outputMode(output_mode)
              .option("checkpointLocation", layout.checkpoint(name))
              .foreachBatch(write_nonempty)
              .trigger(**(trigger or {"availableNow": True})))
    conf = df.sparkSession.conf
    previous = {key: conf.get(key, None) for key in settings or {}}
    try:
        for key, value in (settings or {}).items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in previous.items():
            conf.unset(key) if value is None else conf.set(key, value)


def orders_stream(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored orders table as a stream of newly added rows."""
    return stream_stored(spark, layout.orders, ORDERS_STORED)


def ingest_orders(spark: SparkSession, records: DataFrame, layout: Layout,
                  trigger: dict | None = None) -> StreamingQuery:
    """Order topic -> typed, append-only orders table partitioned by date.

    Invalid records go to the quarantine table with their reason.  Each order id
    is stored once, as the earliest arrival of the first batch that holds it: the
    query's state remembers every id, so a batch costs its own size however many
    orders are stored.  Each batch is published once, so jobs that stream the table
    count no order twice when this job stops before it can record its progress.
    """
    # The current timestamp is one and the same for a whole batch, also when it is run again.
    decoded = decode.decode_orders(records).withColumn("batch_time", F.current_timestamp())
    valid = F.col("reason") == "valid"
    record = F.struct(*[F.when(~valid, F.col(c)).alias(c) if c == "value" else c for c in decoded.columns if c != "batch_time"])
    # Invalid records have no id to go by and are told apart by their place in the topic.
    seen = (decoded.groupBy(F.when(valid, F.col("id")).alias("order_id"), F.when(~valid, F.struct("partition", "offset")).alias("place"))
            .agg(F.min_by(record, arrival_struct()).alias("record"), F.min("batch_time").alias("since")))
    fresh = seen.where(F.col("since") == F.current_timestamp()).select("record.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(decode.quarantine(batch), layout.orders_quarantine, batch_id)
        new = batch.where(valid).select(*orders_op.ORDER_COLUMNS, *orders_op.ORDER_EXTRA)
        publish_batch(orders_op.with_date(new), layout.orders, batch_id, ("date",))
    return _start(fresh, "ingest_orders", layout, write, trigger, "update", STATE_ON_DISK, keep=True)


def ingest_dispatches(spark: SparkSession, records: DataFrame, layout: Layout,
                      trigger: dict | None = None) -> StreamingQuery:
    """Dispatch topic -> assignment history and the latest assignment per order."""
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_dispatches(batch).persist()
        append_batch(decode.quarantine(decoded), layout.dispatches_quarantine, batch_id)
        valid = decoded.where("reason = 'valid'").select("id", "courierId", "branchId", *NEWEST)
        append_batch(orders_op.with_date(valid), layout.dispatches, batch_id, ("date",))
        append_latest(valid, layout.dispatches_latest, batch_id, ["id"], [F.col(c) for c in NEWEST])
        decoded.unpersist()
    return _start(records, "ingest_dispatches", layout, write, trigger)


def latest_dispatches(spark: SparkSession, layout: Layout) -> DataFrame:
    """The latest courier and branch of every order."""
    stored = read_or_empty(spark, layout.dispatches_latest, DISPATCHES_STORED)
    return latest_by(stored, ["id"], [F.col(c) for c in NEWEST], ["courierId", "branchId", "ts"])


def ingest_changes(spark: SparkSession, records: DataFrame, layout: Layout,
                   trigger: dict | None = None) -> StreamingQuery:
    """Product change topic -> change log and the latest change per product.

    The catalogue view keeps products whose latest change is an insert,
    update or snapshot row; deletes and tombstones remove them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        publish_batch(batch.select(*FEED_SCHEMA.names), layout.changes, batch_id)
        u = cdc.unwrap_changes(batch).where(F.col("envelope_ok") | F.col("envelope_ok").isNull())
        u = u.withColumn("pid", F.coalesce(F.col("product_id"), F.col("key_id"))).where(F.col("pid").isNotNull())
        rows = u.select("pid", "offset", "op", "deleted", "after")
        append_latest(rows, layout.catalogue_latest, batch_id, ["pid"], [F.col("offset")])
        batch.unpersist()
    return _start(records, "ingest_changes", layout, write, trigger)


def catalogue(spark: SparkSession, layout: Layout) -> DataFrame:
    """Current products from the latest change per product."""
    latest = read_latest(spark, layout.catalogue_latest, ["pid"], [F.col("offset")])
    keep = latest.where(F.col("op").isin(*cdc.UPSERT_OPS) & F.col("after").isNotNull())
    return keep.select(*cdc.image_columns("after"))


def ingest_items(spark: SparkSession, layout: Layout, trigger: dict | None = None) -> StreamingQuery:
    """New orders -> enriched lines priced by the product version in force at the order time.

    New orders and new product changes arrive as one stream.  A change can
    arrive after orders that it applies to; the stored lines of its product
    are then priced again, and those whose product differs are stored and
    published once more.  A batch without changes reads no stored lines, and
    one with changes reads those since the earliest of them.  Lines without a
    product version are stored too, so that a later change can still price them.
    """
    changes = stream_stored(spark, layout.changes, FEED_SCHEMA)
    arrivals = (orders_stream(spark, layout).select(F.struct("id", "ts", "items").alias("order"))
                .unionByName(changes.select(F.struct(*FEED_SCHEMA.names).alias("change")), allowMissingColumns=True))

    def repriced(changed: DataFrame, versions: DataFrame, batch_id: int) -> DataFrame | None:
        since = changed.agg(F.min("since")).first()[0]
        stored = None if since is None else read_table(spark, layout.items)
        if stored is None:
            return None
        since_date = F.to_date(F.lit(since))
        touched = (stored.where((F.col(BATCH_COLUMN) < batch_id) & (F.col("date") >= since_date))
                   .join(changed, (F.col("orderItem.productId") == F.col("changed_id")) & (F.col("ts") >= F.col("since")), "left_semi"))
        earlier = newest_lines(touched)
        again = products.join_versions(earlier.select("orderId", "line_no", "orderItem.*", "ts"), versions, all_lines=True)
        before = earlier.select("orderId", "line_no", F.col("product").alias("before"))
        return line_structs(again).join(before, ["orderId", "line_no"]).where(~F.col("product").eqNullSafe(F.col("before")))

    def write(batch: DataFrame, batch_id: int) -> None:
        versions = products.product_versions(read_or_empty(spark, layout.changes, FEED_SCHEMA))
        lines = orders_op.explode_items(batch.where("order IS NOT NULL").select("order.*"))
        rows = line_structs(products.join_versions(lines, versions, all_lines=True))
        again = repriced(products.changed_since(batch.where("change IS NOT NULL").select("change.*")), versions, batch_id)
        if again is not None:
            rows = rows.unionByName(again, allowMissingColumns=True)
        else:
            rows = rows.withColumn("before", F.col("product"))
        rows = rows.persist()
        append_batch(rows.drop("before").withColumn("date", F.to_date("ts")), layout.items, batch_id, ("date",))
        append_batch(item_messages(rows), layout.items_messages, batch_id)
        rows.unpersist()
    return _start(arrivals, "ingest_items", layout, write, trigger, keep=True)


def line_structs(lines: DataFrame) -> DataFrame:
    """Stored form of order lines: what was ordered, and its product or null."""
    product = F.struct(F.col("productId").alias("id"), "name", "category", "image", F.col("product_price").alias("price"))
    return lines.select(
        "orderId", "line_no", F.when(F.col("productId").isNotNull(), product).alias("product"),
        F.struct(F.col("ordered_id").alias("productId"), "quantity", F.col("line_price").alias("price")).alias("orderItem"),
        "ts")


def newest_lines(stored: DataFrame) -> DataFrame:
    """Every stored order line as priced last.  Filters on ``ts`` and ``date``
    reach the scan, as both are part of the grouping."""
    picked = (stored.groupBy("orderId", "line_no", "ts", "date")
              .agg(F.max_by(F.struct("product", "orderItem"), F.col(BATCH_COLUMN)).alias("line")))
    return picked.select("orderId", "line_no", "line.product", "line.orderItem", "ts", "date")


def flat_lines(lines: DataFrame) -> DataFrame:
    """Lines that have a product, in flat reporting form."""
    dates = [c for c in lines.columns if c == "date"]
    return lines.where("product IS NOT NULL").select(
        "orderId", "line_no", F.col("product.id").alias("productId"), "product.name", "product.category",
        "product.image", F.col("product.price").alias("product_price"), "orderItem.quantity", "ts", *dates,
        F.col("orderItem.price").alias("line_price"))


def item_messages(lines: DataFrame) -> DataFrame:
    """Lines that have a product, or had one ``before``, as JSON keyed by product.

    A line that lost its product is taken back with a null value.  The columns
    orderId and line_no tell which line a later message corrects.
    """
    value = F.struct(
        "orderId",
        sinks.iso_utc(F.col("ts")).alias("createdAt"),
        F.col("product").withField("id", F.col("product.id").cast("string")).alias("product"),
        F.struct(F.col("product.id").cast("string").alias("productId"), F.col("orderItem.quantity").alias("quantity"),
                 F.col("orderItem.price").alias("price")).alias("orderItem"))
    return lines.where("product IS NOT NULL OR before IS NOT NULL").select(
        "orderId", "line_no", F.coalesce("product.id", "before.id").cast("string").alias("key"),
        F.when(F.col("product").isNotNull(), F.to_json(value, sinks.JSON_OPTIONS)).alias("value"))


def current_messages(spark: SparkSession, layout: Layout) -> DataFrame:
    """The message in force for every order line, as key and value."""
    newest = latest_by(read_table(spark, layout.items_messages), ["orderId", "line_no"], [F.col(BATCH_COLUMN)], ["key", "value"])
    return newest.where("value IS NOT NULL").select("key", "value")


def stored_items(spark: SparkSession, layout: Layout) -> DataFrame:
    """The enriched items table in its flat reporting form."""
    return dated_items(spark, layout).drop("line_price", "date")


def dated_items(spark: SparkSession, layout: Layout) -> DataFrame:
    """The enriched items with their ``date``, by which reports read only what they need."""
    return flat_lines(newest_lines(read_table(spark, layout.items)))


def join_statuses(spark: SparkSession, status_records: DataFrame, layout: Layout,
                  within: str = "2 hours", grace: str = "4 hours", trigger: dict | None = None) -> StreamingQuery:
    """Stream-stream interval join of orders with their statuses.

    Both sides carry a watermark of ``grace``; a status joins an order of
    the same id when its time is within ``within`` of the order time.
    Every joined row is appended to the history table with its arrival
    position and published as keyed JSON; :func:`latest_orders` gives the
    latest row per order.
    """
    o = (orders_stream(spark, layout)
         .select(F.col("id").alias("order_id"), "userId", "items", "price", F.col("ts").alias("order_ts"))
         .withWatermark("order_ts", grace))
    s = (statuses_op.valid_statuses(decode.decode_statuses(status_records))
         .select("id", "status", "ts", "timestamp", "partition", "offset")
         .withWatermark("ts", grace))
    band = F.expr(f"INTERVAL {within}")
    joined = o.join(s, (o["order_id"] == s["id"]) & (s["ts"] >= o["order_ts"] - band)
                    & (s["ts"] <= o["order_ts"] + band))
    rows = joined.select("id", "userId", "status", "items", "price", "ts", "timestamp", "partition", "offset",
                         "order_ts", F.to_date(s["ts"]).alias("date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Messages go out once per (order, status time, status): pairs already
        # stored by an earlier batch, or repeated within this one, are skipped.
        pairs = batch.dropDuplicates(["id", "ts", "status"])
        stored = read_stored(spark, layout.history)
        if stored is not None:
            earlier = (stored.where(F.col(BATCH_COLUMN) != batch_id)
                       .join(F.broadcast(batch.select("date").distinct()), "date", "left_semi")
                       .select("id", "ts", "status"))
            pairs = pairs.join(earlier, ["id", "ts", "status"], "left_anti")
        append_batch(batch, layout.history, batch_id, ("date",))
        value = F.struct("id", "userId", "status", sinks.iso_utc(F.col("ts")).alias("createdAt"), "price", "items")
        append_batch(sinks.keyed_json(pairs, F.col("id"), value), layout.history_messages, batch_id)
        append_latest(batch.drop("order_ts"), layout.orders_latest, batch_id, ["id"], [F.col(c) for c in NEWEST])
    return _start(rows, "join_statuses", layout, write, trigger, settings=DATA_BATCHES_ONLY, keep=True)


def ingest_pings(spark: SparkSession, records: DataFrame, layout: Layout,
                 trigger: dict | None = None) -> StreamingQuery:
    """Tracker topic -> ping history with its quarantine, and the latest position per order.

    Each record is decoded once and written, valid or not, to the ``pings``
    table partitioned by ``reason``: the ``reason=valid`` partitions are the
    history and the others the quarantine (they keep the raw text).  The
    batch's latest positions are then taken from its valid partition, read
    back from storage.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_pings(spread(batch, "partition", "offset"))
        rejected = F.col("reason") != "valid"
        rows = decoded.select(
            "partition", "offset", "timestamp", *deliveries.DELIVERY_COLUMNS,
            F.when(rejected, F.col("key")).alias("key"), F.when(rejected, F.col("value")).alias("value"),
            F.to_date("ts").alias("date"), "reason")
        append_batch(rows, layout.pings, batch_id, ("reason", "date"))
        valid = (spark.read.parquet(layout.pings)
                 .where((F.col("reason") == "valid") & (F.col(BATCH_COLUMN) == batch_id))
                 .select("partition", "offset", "timestamp", *deliveries.DELIVERY_COLUMNS))
        append_latest(valid, layout.deliveries_latest, batch_id, ["id"], [F.col(c) for c in NEWEST])
    return _start(records, "ingest_pings", layout, write, trigger)


def stored_pings(spark: SparkSession, layout: Layout) -> DataFrame:
    """All valid pings stored by :func:`ingest_pings`."""
    return read_table(spark, layout.pings).where(F.col("reason") == "valid")


def latest_orders(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every joined order with its latest status."""
    return read_latest(spark, layout.orders_latest, ["id"], [F.col(c) for c in NEWEST])


def latest_positions(spark: SparkSession, layout: Layout) -> DataFrame:
    """The latest tracker position of every order."""
    return read_latest(spark, layout.deliveries_latest, ["id"], [F.col(c) for c in NEWEST])


def _seen_orders(spark: SparkSession, layout: Layout, before: str | None) -> DataFrame:
    """The orders stream, up to the instant ``before`` when a past moment is replayed."""
    stream = orders_stream(spark, layout)
    return stream if before is None else orders_op.before(stream, before)


def window_totals(orders: DataFrame, size: str, slide: str) -> DataFrame:
    """Order count and revenue of every window that holds an order."""
    agg = (orders.groupBy(F.window("ts", size, slide).alias("w"))
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue")))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "orders", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def hopping_windows(spark: SparkSession, layout: Layout, size: str = "60 seconds", slide: str = "1 second",
                    before: str | None = None, trigger: dict | None = None, table: str = "windows",
                    grace: str = GRACE) -> StreamingQuery:
    """Order count and revenue per hopping window in one streaming aggregation.

    Runs in update mode: every micro-batch appends the windows it changed to
    ``table``.  The state holds only windows that ended less than ``grace`` before
    the newest order; :func:`late_windows` counts what comes later than that.
    """
    rows = window_totals(_seen_orders(spark, layout, before).withWatermark("ts", grace), size, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, getattr(layout, table), batch_id)
    return _start(rows, table, layout, write, trigger, "update", DATA_BATCHES_ONLY, keep=True)


def late_windows(spark: SparkSession, layout: Layout, size: str = "60 seconds", slide: str = "1 second",
                 before: str | None = None, trigger: dict | None = None, table: str = "windows",
                 grace: str = GRACE) -> StreamingQuery:
    """Counts anew, from the stored orders, the windows that late orders belong to.

    An order is late if an earlier batch held one more than ``grace`` younger.  Only
    the dates of such orders are read.
    """
    target = getattr(layout, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy(F.col(BATCH_COLUMN).alias("ingested")).agg(F.max("ts").alias("newest"))
        append_batch(newest, f"{target}_newest", batch_id)
        last = batch.agg(F.max(BATCH_COLUMN)).first()[0]
        seen = spark.read.parquet(f"{target}_newest").where(F.col("ingested") < last).agg(F.max("newest")).first()[0]
        if seen is None:
            return
        late = batch.where(F.col("ts") < F.lit(seen) - F.expr(f"INTERVAL {grace}")).select("ts")
        touched = late.select(F.window("ts", size, slide).alias("w")).select("w.start", "w.end").distinct().persist()
        if not touched.isEmpty():
            # A window may begin on one date and end on the next.
            dates = touched.select(F.explode(F.array(F.to_date("start"), F.to_date("end"))).alias("date")).distinct()
            orders = read_table(spark, layout.orders, ORDERS_STORED).join(dates, "date", "left_semi")
            again = window_totals(orders if before is None else orders_op.before(orders, before), size, slide)
            append_batch(again.join(touched, F.col("window_start") == F.col("start"), "left_semi"), f"{target}_late", batch_id)
        touched.unpersist()
    return _start(_seen_orders(spark, layout, before), f"late_{table}", layout, write, trigger, keep=True)


def current_windows(spark: SparkSession, layout: Layout, table: str = "windows") -> DataFrame:
    """Every window as counted last.  Counts only grow, so that is the largest."""
    path = getattr(layout, table)
    updates = read_or_empty(spark, path, WINDOWS_STORED).unionByName(read_or_empty(spark, f"{path}_late", WINDOWS_STORED))
    return latest_by(updates, ["window_start"], [F.col("orders")], ["window_end", "orders", "revenue"])


def running_total(spark: SparkSession, layout: Layout, before: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """All-time count of distinct orders, kept in the query's checkpointed state."""
    counts = _seen_orders(spark, layout, before).groupBy().agg(F.count(F.lit(1)).alias("totalOrders"))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, layout.running_total, batch_id)
    return _start(counts, "running_total", layout, write, trigger, output_mode="complete")
