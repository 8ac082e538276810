"""Arithmetic over an order's line array ``array<struct<productId, quantity, price>>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEM_TYPE = "struct<productId:string,quantity:int,price:double>"


def items_count(items: Column) -> Column:
    """Number of lines (not of distinct products)."""
    return F.size(items).cast("int")


def items_total_quantity(items: Column) -> Column:
    """Sum of line quantities; 0 for an empty order, null beyond the range of int."""
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(
        x["quantity"].cast("bigint"), F.lit(0).cast("bigint"))).try_cast("int")


def order_total(items: Column) -> Column:
    """Exact decimal sum of quantity * price, rounded half-to-even to cents.

    Null when any line lacks a quantity or a price, or a number is too large;
    0 for no lines.
    """
    acc_type = "decimal(38,6)"
    total = F.aggregate(
        items,
        F.lit(0).cast(acc_type),
        lambda acc, x: F.try_add(
            acc, x["quantity"].cast("decimal(12,0)") * x["price"].try_cast("decimal(24,6)")).try_cast(acc_type),
    )
    return F.bround(total, 2).try_cast("decimal(18,2)")


def total_matches(price: Column, total: Column) -> Column:
    """True when the stated price equals the recomputed total to the cent."""
    return price.try_cast("decimal(38,6)") == total.cast("decimal(38,6)")


def items_json(items: Column) -> Column:
    """The line array as JSON text; nulls kept as JSON null, ``[]`` when empty."""
    return F.to_json(items, {"ignoreNullFields": "false"})
