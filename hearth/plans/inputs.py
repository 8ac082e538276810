"""Loaders shared by the jobs: the typed tables derived from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import couriers, deliveries, orders as orders_op, products, statuses as statuses_op
from hearth.session import spread, use_utc
from hearth.sources import decode, feeds

DEFAULT_AS_OF = "2026-03-03T15:00:00Z"
END_OF_FEED = "2026-03-04T00:00:00Z"


def feed(spark: SparkSession, source: str, name: str) -> DataFrame:
    use_utc(spark)
    return spread(feeds.read_feed(spark, source, name), "partition", "offset")


def orders(spark: SparkSession, source: str, with_extra: bool = False) -> DataFrame:
    """The orders table: one row per valid order id, earliest arrival."""
    return orders_op.orders_table(decode.decode_orders(feed(spark, source, feeds.ORDER_FEED)), with_extra)


def statuses(spark: SparkSession, source: str) -> DataFrame:
    """Valid status events, repeats included."""
    return statuses_op.valid_statuses(decode.decode_statuses(feed(spark, source, feeds.STATUS_FEED)))


def distinct_statuses(spark: SparkSession, source: str) -> DataFrame:
    return statuses_op.distinct_statuses(statuses(spark, source))


def pings(spark: SparkSession, source: str) -> DataFrame:
    """Valid tracker pings, repeats included."""
    return deliveries.valid_pings(decode.decode_pings(feed(spark, source, feeds.PING_FEED)))


def dispatch_events(spark: SparkSession, source: str) -> DataFrame:
    """Valid courier and branch assignments, repeats included."""
    return decode.decode_dispatches(feed(spark, source, feeds.DISPATCH_FEED)).where("reason = 'valid'")


def dispatches(spark: SparkSession, source: str) -> DataFrame:
    """The latest courier and branch of every order."""
    return couriers.latest_dispatches(dispatch_events(spark, source))


def issues(spark: SparkSession, source: str) -> DataFrame:
    """Valid staff reports on held-up orders, repeats included."""
    return decode.decode_issues(feed(spark, source, feeds.ISSUE_FEED)).where("reason = 'valid'")


def changes(spark: SparkSession, source: str) -> DataFrame:
    return feed(spark, source, feeds.MENU_CHANGES)


def history(spark: SparkSession, source: str, within: str = "2 hours") -> DataFrame:
    """Order-status history: every distinct status joined to its order."""
    return statuses_op.enrich_orders(orders(spark, source), distinct_statuses(spark, source), within)


def enriched_items(spark: SparkSession, source: str, keep_line_price: bool = False) -> DataFrame:
    """Order lines priced with the product version in force at the order time."""
    lines = orders_op.explode_items(orders(spark, source))
    versions = products.product_versions(changes(spark, source))
    return products.join_versions(lines, versions, keep_line_price=keep_line_price)


def current_orders(spark: SparkSession, source: str, as_of: str) -> DataFrame:
    return statuses_op.current_orders(orders(spark, source), distinct_statuses(spark, source), as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating the same tables over the raw feeds.
# Tests run each job's SQL in DuckDB against the same parquet files and
# compare the results with the Spark job.  Each statement starts with
# REFERENCE_CTES, the typed tables below, and then selects its result.

ISO_INSTANT_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
NUMBER_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
ITEM_SQL_TYPE = "STRUCT(productId VARCHAR, quantity INTEGER, price DOUBLE)[]"


def sql_instant(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{ISO_INSTANT_RE}') THEN "
            f"date_trunc('millisecond', timezone('UTC', try_cast({expr} AS TIMESTAMPTZ))) END")


def sql_number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_RE}') THEN try_cast({expr} AS DOUBLE) END"


def sql_feed(feed_name: str) -> str:
    return (f"SELECT key, value, \"partition\", \"offset\", timezone('UTC', \"timestamp\") AS arrival, "
            f"CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' "
            f"THEN value::JSON END AS j FROM {feed_name}")


REFERENCE_CTES = f"""
WITH order_raw AS ({sql_feed('order_feed')}),
order_dec AS (
  SELECT *, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.createdAt') AS createdAt,
         {sql_instant("json_extract_string(j, '$.createdAt')")} AS ts
  FROM order_raw WHERE j IS NOT NULL),
order_first AS (
  SELECT * FROM order_dec WHERE id IS NOT NULL AND id <> '' AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival, "partition", "offset") = 1),
order_typed AS (
  SELECT id,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.userId'), '\\d+')
         THEN try_cast(json_extract_string(j, '$.userId') AS BIGINT) END AS userId,
    {sql_number("json_extract_string(j, '$.deliveryLat')")} AS deliveryLat,
    {sql_number("json_extract_string(j, '$.deliveryLon')")} AS deliveryLon,
    coalesce(list_transform(
        json_transform(json_extract(j, '$.items'),
                       '[{{"productId":"VARCHAR","quantity":"VARCHAR","price":"VARCHAR"}}]'),
        lambda x: {{'productId': x.productId,
              'quantity': CASE WHEN regexp_full_match(x.quantity, '[+-]?\\d+') THEN try_cast(x.quantity AS INTEGER) END,
              'price': {sql_number('x.price')}}}),
      []::{ITEM_SQL_TYPE}) AS items,
    {sql_number("json_extract_string(j, '$.price')")} AS price,
    createdAt, ts, arrival, "partition", "offset"
  FROM order_first),
orders AS (
  SELECT *, len(items)::INTEGER AS productsOrdered,
         coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity, 0))), 0)::INTEGER AS totalQuantity
  FROM order_typed),
status_raw AS ({sql_feed('status_feed')}),
status_dec AS (
  SELECT "partition", "offset", arrival, key, value,
         json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.status') AS status,
         json_extract_string(j, '$.updatedAt') AS updatedAt,
         {sql_instant("json_extract_string(j, '$.updatedAt')")} AS ts
  FROM status_raw WHERE j IS NOT NULL),
statuses AS (
  SELECT * FROM status_dec WHERE id IS NOT NULL AND id <> '' AND ts IS NOT NULL AND status IS NOT NULL),
distinct_statuses AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id, ts, status ORDER BY arrival DESC, "partition" DESC, "offset" DESC) = 1),
history AS (
  SELECT o.id, o.userId, s.status, o.items, o.price, s.ts, s.arrival, s."partition", s."offset"
  FROM orders o JOIN distinct_statuses s
    ON o.id = s.id AND s.ts >= o.ts - INTERVAL 2 HOUR AND s.ts <= o.ts + INTERVAL 2 HOUR),
ping_raw AS ({sql_feed('ping_feed')}),
ping_dec AS (
  SELECT "partition", "offset", arrival,
         json_extract_string(j, '$.id') AS id,
         {sql_number("json_extract_string(j, '$.deliveryLat')")} AS deliveryLat,
         {sql_number("json_extract_string(j, '$.deliveryLon')")} AS deliveryLon,
         json_extract_string(j, '$.status') AS status,
         {sql_instant("json_extract_string(j, '$.updatedAt')")} AS ts
  FROM ping_raw WHERE j IS NOT NULL),
pings AS (SELECT * FROM ping_dec WHERE id IS NOT NULL AND id <> '' AND ts IS NOT NULL),
change_raw AS (
  SELECT "offset", timezone('UTC', "timestamp") AS arrival, value,
         try_cast(json_extract_string(CASE WHEN json_valid(key) THEN key::JSON END, '$.id') AS BIGINT) AS key_id,
         CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM menu_changes),
changes AS (
  SELECT *,
    j IS NOT NULL AND json_type(json_extract(j, '$.payload')) = 'OBJECT' AS envelope_ok,
    json_extract_string(j, '$.payload.op') AS op,
    try_cast(json_extract_string(j, '$.payload.ts_ms') AS BIGINT) AS ts_ms,
    coalesce(json_type(json_extract(j, '$.payload.after')), 'NULL') = 'NULL' AS after_null,
    coalesce(try_cast(json_extract_string(j, '$.payload.after.id') AS BIGINT),
             try_cast(json_extract_string(j, '$.payload.before.id') AS BIGINT)) AS product_id,
    json_extract_string(j, '$.payload.after.name') AS name,
    json_extract_string(j, '$.payload.after.description') AS description,
    json_extract_string(j, '$.payload.after.category') AS category,
    try_cast(json_extract_string(j, '$.payload.after.price') AS DOUBLE) AS price,
    json_extract_string(j, '$.payload.after.image') AS image,
    {sql_instant("json_extract_string(j, '$.payload.after.created_at')")} AS created_at,
    epoch_ms(try_cast(json_extract_string(j, '$.payload.after.updated_at') AS BIGINT)) AS updated_at
  FROM change_raw),
version_changes AS (
  SELECT product_id AS id, epoch_ms(ts_ms) AS t, op, after_null, name, category, price, image
  FROM changes WHERE envelope_ok AND product_id IS NOT NULL AND ts_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, ts_ms ORDER BY "offset" DESC) = 1),
versions AS (
  SELECT id, t AS valid_from, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to,
         op, after_null, name, category, price, image
  FROM version_changes),
product_versions AS (
  SELECT id, valid_from, valid_to, name, category, price, image FROM versions
  WHERE op IN ('r', 'c', 'u') AND NOT after_null),
lines AS (
  SELECT o.id AS orderId, (u.i - 1)::INTEGER AS line_no, o.items[u.i].productId AS productId,
         o.items[u.i].quantity AS quantity, o.items[u.i].price AS price, o.ts, o.arrival
  FROM orders o, LATERAL (SELECT unnest(generate_series(1, len(o.items))) AS i) u),
enriched_items AS (
  SELECT l.orderId, l.line_no, v.id AS productId, v.name, v.category, v.image,
         v.price AS product_price, l.quantity, l.ts, l.price AS line_price
  FROM lines l JOIN product_versions v
    ON l.productId = CAST(v.id AS VARCHAR) AND l.ts >= v.valid_from
   AND (v.valid_to IS NULL OR l.ts < v.valid_to))
"""
