"""Operator tools: ad-hoc SQL over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hearth.operators import deliveries, statuses as statuses_op
from hearth.plans import inputs

# The four tables the shop's SQL console queries, by their usual names.
SQL_TABLES = ("orders", "order_items_enriched", "orders_enriched", "delivery_statuses")

# Default console statement: orders and revenue per current status, and how
# many of them have a tracked position.
DEFAULT_STATEMENT = """
SELECT e.status, count(*) AS orders, sum(e.price) AS revenue, count(d.id) AS tracked
FROM {orders_enriched} e LEFT JOIN {delivery_statuses} d ON e.id = d.id
WHERE e.ts < :as_of
GROUP BY e.status
"""


def stored_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {
        "orders": inputs.orders(spark, source),
        "order_items_enriched": inputs.enriched_items(spark, source),
        "orders_enriched": statuses_op.latest_status(inputs.history(spark, source)),
        "delivery_statuses": deliveries.latest_positions(inputs.pings(spark, source)),
    }


def run_sql(spark: SparkSession, statement: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Runs ``statement`` in Spark SQL.

    Tables are referenced as ``{name}`` and bound as DataFrames, values as
    named parameter markers (``:name``); nothing is pasted into the text.
    """
    return spark.sql(statement, args=args or {}, **tables)


def sql_query(spark: SparkSession, source: str, statement: str = DEFAULT_STATEMENT,
              args: dict | None = None) -> DataFrame:
    """An ad-hoc statement over the orders, items, enriched-orders and delivery tables."""
    bound = args if args is not None else {"as_of": dt.datetime(2026, 3, 3, 15, 0, 0)}
    return run_sql(spark, statement, stored_tables(spark, source), bound)
