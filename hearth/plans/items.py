"""Jobs over enriched order lines (lines joined to product versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import orders as orders_op, products, reports
from hearth.plans import inputs
from hearth.plans.inputs import DEFAULT_AS_OF, END_OF_FEED
from hearth.sources import sinks


def ingest_order_items_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Lines with the product version in force at the order time."""
    return inputs.enriched_items(spark, source)


def enrich_items(spark: SparkSession, source: str) -> DataFrame:
    """Lines with the product as known when the order arrived (live join)."""
    orders = inputs.orders(spark, source, with_extra=True).withColumnRenamed("timestamp", "arrival")
    lines = orders_op.explode_items(orders, carry=("arrival",))
    versions = products.arrival_versions(inputs.changes(spark, source))
    return products.join_versions(lines, versions, at="arrival")


def flatten_items(spark: SparkSession, source: str) -> DataFrame:
    """Enriched lines with every nested leaf as a top-level column."""
    nested = products.enriched_item_structs(inputs.enriched_items(spark, source))
    flat = products.flatten_structs(nested)
    return flat.select("orderId", "line_no", "product_id", "product_name", "product_category",
                       "product_image", "product_price", "orderItem_quantity", "ts")


def popular_items(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF, period: str = "1 minute",
                  k: int | None = 5) -> DataFrame:
    return reports.popular_items(inputs.enriched_items(spark, source), as_of, period, k)


def popular_categories(spark: SparkSession, source: str, as_of: str = DEFAULT_AS_OF, period: str = "1 minute",
                       k: int | None = 5) -> DataFrame:
    return reports.popular_categories(inputs.enriched_items(spark, source), as_of, period, k)


def bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of products and how much more often than chance they share an order."""
    return reports.bought_together(inputs.enriched_items(spark, source))


def approx_popular_items(spark: SparkSession, source: str, as_of: str = END_OF_FEED, period: str = "1 day",
                         k: int | None = 5) -> DataFrame:
    """Popularity over a long period with sketched distinct order counts."""
    return reports.popular(inputs.enriched_items(spark, source), ["name", "image"], as_of, period, k,
                           approximate=True)


def enriched_items_publish(spark: SparkSession, source: str) -> DataFrame:
    """Enriched lines as JSON messages keyed by product id."""
    e = inputs.enriched_items(spark, source, keep_line_price=True)
    value = F.struct(
        "orderId",
        sinks.iso_utc(F.col("ts")).alias("createdAt"),
        F.struct(F.col("productId").cast("string").alias("id"), "name", "category", "image",
                 F.col("product_price").alias("price")).alias("product"),
        F.struct(F.col("productId").cast("string").alias("productId"), "quantity",
                 F.col("line_price").alias("price")).alias("orderItem"))
    return sinks.keyed_json(e, F.col("productId"), value)


# Reference SQL (DuckDB) for the jobs above, at their default parameters.
_REF = inputs.REFERENCE_CTES
_AS_OF = "TIMESTAMP '2026-03-03 15:00:00'"
_ITEM_COLS = "orderId, line_no, productId, name, category, image, product_price, quantity, ts"

INGEST_ORDER_ITEMS_ENRICHED_SQL = _REF + f"SELECT {_ITEM_COLS} FROM enriched_items"

ENRICH_ITEMS_SQL = _REF + """
, arr AS (
  SELECT key_id AS id, arrival AS valid_from,
         min(arrival) OVER (PARTITION BY key_id ORDER BY "offset" DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valid_to,
         op, after_null, name, category, price, image
  FROM changes WHERE key_id IS NOT NULL),
live AS (SELECT * FROM arr WHERE op IN ('r', 'c', 'u') AND NOT after_null
                              AND (valid_to IS NULL OR valid_from < valid_to))
SELECT l.orderId, l.line_no, v.id AS productId, v.name, v.category, v.image, v.price AS product_price,
       l.quantity, l.ts
FROM lines l JOIN live v ON l.productId = CAST(v.id AS VARCHAR) AND l.arrival >= v.valid_from
                        AND (v.valid_to IS NULL OR l.arrival < v.valid_to)"""

FLATTEN_ITEMS_SQL = _REF + """
SELECT orderId, line_no, productId AS product_id, name AS product_name, category AS product_category,
       image AS product_image, product_price, quantity AS orderItem_quantity, ts
FROM enriched_items"""

_POPULAR = """
, g AS (SELECT {keys}, count(*) AS lines, count(DISTINCT orderId) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity
        FROM enriched_items WHERE ts > {as_of} - INTERVAL 1 MINUTE AND ts < {as_of} GROUP BY {keys})
SELECT CAST(row_number() OVER (ORDER BY lines DESC, {order}) AS INTEGER) AS rank, {keys}, lines, orders, quantity,
       quantity / orders AS quantityPerOrder
FROM g ORDER BY rank LIMIT 5"""

POPULAR_ITEMS_SQL = _REF + _POPULAR.format(keys="name, image", order="name ASC NULLS FIRST, image ASC NULLS FIRST",
                                    as_of=_AS_OF)
POPULAR_CATEGORIES_SQL = _REF + _POPULAR.format(keys="category", order="category ASC NULLS FIRST", as_of=_AS_OF)

ENRICHED_ITEMS_PUBLISH_SQL = _REF + """
SELECT CAST(productId AS VARCHAR) AS key,
       CAST(to_json({'orderId': orderId, 'createdAt': strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ'),
                     'product': {'id': CAST(productId AS VARCHAR), 'name': name, 'category': category,
                                 'image': image, 'price': product_price},
                     'orderItem': {'productId': CAST(productId AS VARCHAR), 'quantity': quantity,
                                   'price': line_price}}) AS VARCHAR) AS value
FROM enriched_items"""
