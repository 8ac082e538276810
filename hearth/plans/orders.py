"""Jobs over the orders table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import diners as diners_op, orders as orders_op, reports, windows
from hearth.plans import inputs
from hearth.plans.inputs import DEFAULT_AS_OF, END_OF_FEED
from hearth.sources import feeds


def ingest_orders(spark: SparkSession, source: str) -> DataFrame:
    """The typed orders table: one row per valid order, earliest arrival."""
    return inputs.orders(spark, source)


def retention_expire(spark: SparkSession, source: str, as_of: str = END_OF_FEED, ttl: str = "1 day") -> DataFrame:
    """The orders table after expiring rows older than ``ttl`` before ``as_of``."""
    return orders_op.retention_expire(inputs.orders(spark, source), as_of, ttl)


def recent_orders(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF, period: str = "1 hour") -> DataFrame:
    return orders_op.recent_filter(inputs.orders(spark, source), as_of, period).select("id", "userId", "price", "ts")


def placed_status(spark: SparkSession, source: str) -> DataFrame:
    return orders_op.placed_status(inputs.orders(spark, source, with_extra=True))


def format_time(spark: SparkSession, source: str) -> DataFrame:
    return orders_op.formatted_times(inputs.orders(spark, source))


def time_buckets(spark: SparkSession, source: str) -> DataFrame:
    return orders_op.time_buckets(inputs.orders(spark, source))


def order_total_check(spark: SparkSession, source: str) -> DataFrame:
    return orders_op.total_check(inputs.orders(spark, source))


def items_json(spark: SparkSession, source: str) -> DataFrame:
    return orders_op.items_as_json(inputs.orders(spark, source))


def explode_items(spark: SparkSession, source: str) -> DataFrame:
    return orders_op.explode_items(inputs.orders(spark, source))


def order_destination(spark: SparkSession, source: str) -> DataFrame:
    diners = feeds.read_table(spark, source, feeds.DINERS).select("id", "lat", "lon")
    return orders_op.order_destination(inputs.orders(spark, source), diners)


def total_orders(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.total_orders(inputs.orders(spark, source), as_of)


def period_overview(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                    period: str = "1 minute") -> DataFrame:
    return reports.period_overview(inputs.orders(spark, source), as_of, period)


def period_deltas(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                  period: str = "1 minute") -> DataFrame:
    return reports.period_deltas(period_overview(spark, source, as_of, period))


def minute_series(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF, period: str = "1 hour",
                  limit: int = 60) -> DataFrame:
    return reports.minute_series(inputs.orders(spark, source), as_of, period, limit)


def minutes_all(spark: SparkSession, source: str) -> DataFrame:
    """Per-minute count, revenue and average over the whole feed."""
    return reports.per_minute(inputs.orders(spark, source))


def recent_users(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF, limit: int = 50) -> DataFrame:
    return reports.recent_users(inputs.orders(spark, source), as_of, limit)


def hopping_windows(spark: SparkSession, source: str, size_s: int = 60, slide_s: int = 1) -> DataFrame:
    return windows.hopping_windows(inputs.orders(spark, source), size_s, slide_s)


def running_total(spark: SparkSession, source: str) -> DataFrame:
    return inputs.orders(spark, source).agg(F.count(F.lit(1)).alias("totalOrders"))


def order_window_overview(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF,
                          size_s: int = 60) -> DataFrame:
    """Current and previous minute from the hopping windows, plus the all-time count."""
    seen = orders_op.before(inputs.orders(spark, source), as_of)
    # Only windows starting within two sizes of as_of are read, so only the
    # orders from that span are expanded into windows.
    start = F.timestamp_add("SECOND", F.lit(-2 * size_s), F.lit(as_of).cast("timestamp"))
    wins = windows.hopping_windows(seen.where(F.col("ts") >= start), size_s, 1)
    total = seen.agg(F.count(F.lit(1)).alias("totalOrders"))
    return windows.window_overview(wins, total, as_of, size_s)


def diner_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders, revenue and last order per person, double registrations merged."""
    return diners_op.diner_report(inputs.orders(spark, source), feeds.read_table(spark, source, feeds.DINERS))


def lost_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders that other feeds report but the orders table lacks."""
    return orders_op.lost_orders(inputs.orders(spark, source), feeds.read_feed(spark, source, feeds.ORDER_FEED),
                                 inputs.statuses(spark, source), inputs.pings(spark, source),
                                 inputs.dispatch_events(spark, source))


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
_REF = inputs.REFERENCE_CTES
_AS_OF = "TIMESTAMP '2026-03-03 15:00:00'"
_END = "TIMESTAMP '2026-03-04 00:00:00'"
_ORDER_COLS = "id, userId, deliveryLat, deliveryLon, items, price, productsOrdered, totalQuantity, ts"

INGEST_ORDERS_SQL = _REF + f"SELECT {_ORDER_COLS} FROM orders"

RETENTION_EXPIRE_SQL = _REF + f"SELECT {_ORDER_COLS} FROM orders WHERE ts > {_END} - INTERVAL 1 DAY"

RECENT_ORDERS_SQL = _REF + (
    f"SELECT id, userId, price, ts FROM orders WHERE ts > {_AS_OF} - INTERVAL 1 HOUR AND ts < {_AS_OF}")

PLACED_STATUS_SQL = _REF + "SELECT id, 'PLACED_ORDER' AS status, createdAt AS updatedAt, ts FROM orders"

FORMAT_TIME_SQL = _REF + "SELECT id, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM orders"

TIME_BUCKETS_SQL = _REF + (
    "SELECT id, ts, date_trunc('minute', ts) AS ts_minute, date_trunc('hour', ts) AS ts_hour, "
    "CAST(ts AS DATE) AS ts_date FROM orders")

ORDER_TOTAL_CHECK_SQL = _REF + """
, totals AS (
  SELECT id, price,
    CASE WHEN list_bool_or(list_transform(items, lambda x: x.quantity IS NULL OR x.price IS NULL)) THEN NULL
         ELSE CAST(round_even(coalesce(list_sum(list_transform(items,
                lambda x: CAST(x.quantity AS DECIMAL(12,0)) * CAST(x.price AS DECIMAL(24,6)))), 0), 2) AS DECIMAL(18,2))
    END AS items_total
  FROM orders)
SELECT id, price, items_total, CAST(price AS DECIMAL(38,6)) = CAST(items_total AS DECIMAL(38,6)) AS matches
FROM totals"""

ITEMS_JSON_SQL = _REF + "SELECT id, CAST(to_json(items) AS VARCHAR) AS items_json FROM orders"

EXPLODE_ITEMS_SQL = _REF + "SELECT orderId, line_no, productId, quantity, price, ts FROM lines"

ORDER_DESTINATION_SQL = _REF + """
SELECT o.id, o.userId, CAST(d.lat AS DOUBLE) AS lat, CAST(d.lon AS DOUBLE) AS lon
FROM orders o LEFT JOIN diners d ON o.userId = d.id"""

TOTAL_ORDERS_SQL = _REF + (
    f"SELECT count(*) AS totalOrders FROM orders WHERE ts > {_AS_OF} - INTERVAL 1 DAY AND ts < {_AS_OF}")

_OVERVIEW = f"""
SELECT count(*) FILTER (WHERE ts > {_AS_OF} - INTERVAL 1 MINUTE) AS events1Min,
       count(*) FILTER (WHERE ts > {_AS_OF} - INTERVAL 2 MINUTE AND ts <= {_AS_OF} - INTERVAL 1 MINUTE) AS events1Min2Min,
       coalesce(sum(price) FILTER (WHERE ts > {_AS_OF} - INTERVAL 1 MINUTE), 0.0) AS total1Min,
       coalesce(sum(price) FILTER (WHERE ts > {_AS_OF} - INTERVAL 2 MINUTE
                                     AND ts <= {_AS_OF} - INTERVAL 1 MINUTE), 0.0) AS total1Min2Min,
       count(*) AS totalOrders
FROM orders WHERE ts < {_AS_OF} AND ts > {_AS_OF} - INTERVAL 1 DAY"""

PERIOD_OVERVIEW_SQL = _REF + _OVERVIEW

PERIOD_DELTAS_SQL = _REF + ", o AS (" + _OVERVIEW + """)
, k AS (SELECT events1Min AS orders, events1Min2Min AS prevOrders, total1Min AS revenue, total1Min2Min AS prevRevenue,
        CASE WHEN events1Min = 0 THEN 0.0 ELSE total1Min / events1Min END AS avgOrderValue,
        CASE WHEN events1Min2Min = 0 THEN 0.0 ELSE total1Min2Min / events1Min2Min END AS prevAvgOrderValue
        FROM o)
SELECT orders, prevOrders, revenue, prevRevenue, avgOrderValue, prevAvgOrderValue,
       orders - prevOrders AS ordersDelta, revenue - prevRevenue AS revenueDelta,
       avgOrderValue - prevAvgOrderValue AS avgDelta
FROM k"""

_PER_MINUTE = ("SELECT date_trunc('minute', ts) AS minute, count(*) AS orders, coalesce(sum(price), 0.0) AS revenue, "
               "coalesce(sum(price), 0.0) / count(*) AS avgOrderValue FROM orders {where} GROUP BY 1")

MINUTE_SERIES_SQL = _REF + (
    _PER_MINUTE.format(where=f"WHERE ts > {_AS_OF} - INTERVAL 1 HOUR AND ts < {_AS_OF}")
    + " ORDER BY minute DESC LIMIT 60")

MINUTES_ALL_SQL = _REF + _PER_MINUTE.format(where="")

RECENT_USERS_SQL = _REF + f"""
SELECT CAST(row_number() OVER (ORDER BY ts DESC, id) AS INTEGER) AS rank, id, userId
FROM orders WHERE ts < {_AS_OF} ORDER BY ts DESC, id LIMIT 50"""

_WINDOWS = """
, windows AS (
  SELECT make_timestamp((CAST(floor(epoch_us(ts) / 1000000) AS BIGINT) - k) * 1000000) AS window_start,
         count(*) AS orders, coalesce(sum(price), 0.0) AS revenue
  FROM (SELECT * FROM orders {where}) o, range(0, 60) r(k)
  GROUP BY 1)
"""

HOPPING_WINDOWS_SQL = _REF + _WINDOWS.format(where="") + (
    "SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, orders, revenue FROM windows")

RUNNING_TOTAL_SQL = _REF + "SELECT count(*) AS totalOrders FROM orders"

ORDER_WINDOW_OVERVIEW_SQL = _REF + _WINDOWS.format(where=f"WHERE ts < {_AS_OF}") + f"""
, cur AS (SELECT orders, revenue FROM windows
          WHERE window_start >= {_AS_OF} - INTERVAL 60 SECOND AND window_start <= {_AS_OF}
          ORDER BY window_start LIMIT 1),
prev AS (SELECT orders, revenue FROM windows
          WHERE window_start >= {_AS_OF} - INTERVAL 120 SECOND AND window_start <= {_AS_OF} - INTERVAL 60 SECOND
          ORDER BY window_start LIMIT 1)
SELECT coalesce((SELECT orders FROM cur), 0) AS currentOrders,
       coalesce((SELECT revenue FROM cur), 0.0) AS currentRevenue,
       coalesce((SELECT orders FROM prev), 0) AS previousOrders,
       coalesce((SELECT revenue FROM prev), 0.0) AS previousRevenue,
       (SELECT count(*) FROM orders WHERE ts < {_AS_OF}) AS totalOrders"""

DINER_REPORT_SQL = _REF + r""", members AS (
  SELECT id, CASE WHEN mail <> '' THEN min(id) OVER (PARTITION BY mail) ELSE id END AS personId
  FROM (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS mail FROM diners))
SELECT m.personId, count(DISTINCT m.id) AS accounts, count(o.id) AS orders, coalesce(sum(o.price), 0.0) AS revenue,
       max(o.ts) AS lastOrder
FROM members m FULL JOIN orders o ON o.userId = m.id GROUP BY m.personId"""

LOST_ORDERS_SQL = _REF + f""", dispatch_raw AS ({inputs.sql_feed('dispatch_feed')}),
dispatched AS (
  SELECT json_extract_string(j, '$.id') AS id, {inputs.sql_instant("json_extract_string(j, '$.updatedAt')")} AS ts,
         try_cast(json_extract_string(j, '$.branchId') AS BIGINT) AS branchId, arrival, "partition", "offset"
  FROM dispatch_raw WHERE j IS NOT NULL),
branches AS (
  SELECT * FROM dispatched WHERE id <> '' AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, arrival DESC, "partition" DESC, "offset" DESC) = 1),
last_statuses AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, arrival DESC, "partition" DESC, "offset" DESC) = 1),
seen AS (
  SELECT id, min(ts) AS firstSeen, max(ts) AS lastSeen
  FROM (SELECT id, ts FROM statuses UNION ALL SELECT id, ts FROM pings
        UNION ALL SELECT id, ts FROM dispatched WHERE id <> '' AND ts IS NOT NULL) GROUP BY id)
SELECT id, (SELECT count(*) FROM order_feed f WHERE f.key = seen.id) AS orderRecords, firstSeen, lastSeen,
       s.status AS lastStatus, b.branchId
FROM seen LEFT JOIN last_statuses s USING (id) LEFT JOIN branches b USING (id)
WHERE id NOT IN (SELECT id FROM orders)"""
