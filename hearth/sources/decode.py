"""Decoding topic values into typed rows.

Values are JSON text.  Each topic has a *wire schema* whose top-level scalars
are read as text, so a number sent as a string (or the reverse) never spoils
the record; typed columns are derived from the text with guarded casts.

Every record gets a ``reason``: ``null_value``, ``malformed`` (not a JSON
object), ``no_id`` (no non-empty text id), ``bad_time``, for orders
``bad_quantity`` (a total beyond the range of int), or ``valid``.  Invalid records are kept for a
quarantine table instead of failing the job (``mode='reject'``); with
``mode='fail'`` the first malformed value raises.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.items import items_count, items_total_quantity
from hearth.functions.time import parse_event_time
from hearth.functions.geo import geo_point

CORRUPT = "_corrupt_record"

# Numeric text as JSON or a producer writes it; 'None', 'null', 'NaN' are not numbers.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
DIGITS_PATTERN = r"^\d+$"

ITEM_WIRE = T.StructType([
    T.StructField("productId", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("price", T.StringType()),
])

ORDER_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM_WIRE)),
    T.StructField("deliveryLat", T.StringType()),
    T.StructField("deliveryLon", T.StringType()),
])

STATUS_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("status", T.StringType()),
])

PING_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("deliveryLat", T.StringType()),
    T.StructField("deliveryLon", T.StringType()),
    T.StructField("status", T.StringType()),
])

DISPATCH_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("courierId", T.StringType()),
    T.StructField("branchId", T.StringType()),
])

ISSUE_WIRE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Feed name -> (wire schema, event-time field).
FEED_WIRES = {
    "order_feed": (ORDER_WIRE, "createdAt"),
    "status_feed": (STATUS_WIRE, "updatedAt"),
    "ping_feed": (PING_WIRE, "updatedAt"),
}


def to_double(text: Column) -> Column:
    """Numeric text (or a number read as text) to double; anything else null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_int(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("int"))


def to_id(text: Column) -> Column:
    """An id sent as a JSON integer or as text of digits; else null."""
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def parse_json(value: Column, wire: T.StructType, mode: str = "reject") -> tuple[Column, Column]:
    """(document struct, is_object flag) for a JSON text column.

    ``is_object`` is null for a null value, false for text that is not a
    JSON object, true otherwise.  Unknown fields are ignored.
    """
    if mode not in ("reject", "fail"):
        raise ValueError("mode must be 'reject' or 'fail'")
    schema = T.StructType(wire.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false",
               "mode": "FAILFAST" if mode == "fail" else "PERMISSIVE"}
    doc = F.from_json(value, schema, options)
    any_field = reduce(lambda a, b: a | b, [doc[f.name].isNotNull() for f in wire.fields])
    is_object = F.when(value.isNotNull(), in_braces(value) & (doc[CORRUPT].isNull() | any_field))
    return doc, is_object


def in_braces(value: Column) -> Column:
    """Whether the text begins and ends like a JSON object; the parser itself
    accepts blank text and ignores what follows an object."""
    text = F.btrim(value, F.lit(" \t\r\n"))
    return text.startswith("{") & text.endswith("}")


def text_id(value: Column, id_col: Column) -> Column:
    """The id if it was sent as text; numbers read as text give null."""
    return F.when(value.rlike(r'"id"\s*:\s*"'), id_col)


def reason_column(value: Column, is_object: Column, id_col: Column, ts_col: Column) -> Column:
    """First failing check of a record, or 'valid'."""
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(~is_object, F.lit("malformed"))
            .when(F.coalesce(id_col, F.lit("")) == "", F.lit("no_id"))
            .when(ts_col.isNull(), F.lit("bad_time"))
            .otherwise(F.lit("valid")))


def _decoded(records: DataFrame, wire: T.StructType, time_field: str, mode: str) -> DataFrame:
    # Separate projections keep each expensive expression (the JSON parse,
    # the time parse) evaluated once per record: Catalyst does not merge a
    # projection into the next when that would repeat a costly expression.
    doc, _ = parse_json(F.col("value"), wire, mode)
    parsed = records.select("*", doc.alias("_doc"))
    fields = reduce(lambda a, b: a | b, [F.col(f"_doc.{f.name}").isNotNull() for f in wire.fields])
    is_object = F.when(F.col("value").isNotNull(),
                       in_braces(F.col("value")) & (F.col(f"_doc.{CORRUPT}").isNull() | fields))
    parsed = parsed.select("*", is_object.alias("_is_object"),
                           parse_event_time(F.col(f"_doc.{time_field}")).alias("ts"))
    return parsed.select(
        "*", reason_column(F.col("value"), F.col("_is_object"), text_id(F.col("value"), F.col("_doc.id")), F.col("ts")).alias("reason"))


def evaluated(df: DataFrame) -> DataFrame:
    """``df`` with every column computed once per row.

    Catalyst pushes a later filter below the projections that define its
    columns and copies their definitions into the predicate, so a filter
    on a decoded field would parse the JSON a second time.  Passing the
    rows through a one-element ``inline`` ends that: predicates on
    generated columns stay above the generator.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_orders(records: DataFrame, mode: str = "reject") -> DataFrame:
    """Every order record with its typed fields and a ``reason``."""
    d = _decoded(records, ORDER_WIRE, "createdAt", mode)
    items = F.transform(
        F.coalesce(F.col("_doc.items"), F.array().cast(T.ArrayType(ITEM_WIRE))),
        lambda x: F.struct(x["productId"].alias("productId"),
                           to_int(x["quantity"]).alias("quantity"),
                           to_double(x["price"]).alias("price")))
    return evaluated(d.select(
        "key", "value", "partition", "offset", "timestamp", "reason",
        F.col("_doc.id").alias("id"),
        to_id(F.col("_doc.userId")).alias("userId"),
        to_double(F.col("_doc.deliveryLat")).alias("deliveryLat"),
        to_double(F.col("_doc.deliveryLon")).alias("deliveryLon"),
        items.alias("items"),
        to_double(F.col("_doc.price")).alias("price"),
        F.col("_doc.createdAt").alias("createdAt"),
        "ts",
    ).withColumns({
        "productsOrdered": items_count(F.col("items")),
        "totalQuantity": items_total_quantity(F.col("items")),
    }).withColumn("reason", F.when((F.col("reason") == "valid") & F.col("totalQuantity").isNull(), F.lit("bad_quantity"))
                  .otherwise(F.col("reason"))))


def decode_statuses(records: DataFrame, mode: str = "reject") -> DataFrame:
    """Every status record with typed fields; a valid status also needs status text."""
    d = _decoded(records, STATUS_WIRE, "updatedAt", mode)
    reason = F.when((F.col("reason") == "valid") & F.col("_doc.status").isNull(),
                    F.lit("no_status")).otherwise(F.col("reason"))
    return evaluated(d.select(
        "key", "value", "partition", "offset", "timestamp",
        reason.alias("reason"),
        F.col("_doc.id").alias("id"),
        F.col("_doc.updatedAt").alias("updatedAt"),
        F.col("_doc.status").alias("status"),
        "ts",
        F.col("_is_object").alias("is_object"),
    ))


def decode_pings(records: DataFrame, mode: str = "reject") -> DataFrame:
    """Every ping record with typed position fields and a ``reason``."""
    # The position repeats both numbers, so they are columns of their own first.
    d = _decoded(records, PING_WIRE, "updatedAt", mode).withColumns(
        {c: to_double(F.col(f"_doc.{c}")) for c in ("deliveryLat", "deliveryLon")})
    return evaluated(d.select(
        "key", "value", "partition", "offset", "timestamp", "reason",
        F.col("_doc.id").alias("id"),
        "deliveryLat",
        "deliveryLon",
        F.col("_doc.status").alias("status"),
        geo_point(F.col("deliveryLon"), F.col("deliveryLat")).alias("location"),
        F.col("_doc.updatedAt").alias("updatedAt"),
        "ts",
        F.col("_is_object").alias("is_object"),
    ))


def decode_dispatches(records: DataFrame, mode: str = "reject") -> DataFrame:
    """Every courier and branch assignment with typed ids and a ``reason``."""
    d = _decoded(records, DISPATCH_WIRE, "updatedAt", mode)
    return evaluated(d.select(
        "key", "value", "partition", "offset", "timestamp", "reason",
        F.col("_doc.id").alias("id"),
        to_id(F.col("_doc.courierId")).alias("courierId"),
        to_id(F.col("_doc.branchId")).alias("branchId"),
        "ts",
    ))


def decode_issues(records: DataFrame, mode: str = "reject") -> DataFrame:
    """Every staff report on a held-up order; ``cause`` is its reason in upper
    case without surrounding white space, and a valid report needs one."""
    d = _decoded(records, ISSUE_WIRE, "updatedAt", mode)
    stated = F.when(F.col("value").rlike(r'"reason"\s*:\s*"'), F.col("_doc.reason"))
    cause = F.upper(F.regexp_replace(stated, r"^\s+|\s+$", ""))
    reason = F.when((F.col("reason") == "valid") & (F.coalesce("cause", F.lit("")) == ""),
                    F.lit("no_cause")).otherwise(F.col("reason"))
    return evaluated(d.withColumn("cause", cause).select(
        "key", "value", "partition", "offset", "timestamp", reason.alias("reason"),
        F.col("_doc.id").alias("id"), "cause", "ts"))


def decode_events(records: DataFrame, feed: str) -> DataFrame:
    """Any of the three event feeds reduced to ``reason`` and event time ``ts``."""
    wire, time_field = FEED_WIRES[feed]
    d = _decoded(records, wire, time_field, "reject")
    return evaluated(d.select("key", "value", "partition", "offset", "timestamp", "reason", "ts"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Records that failed a check, with the raw value and the reason."""
    return (decoded.where(F.col("reason") != "valid")
            .select("partition", "offset", "timestamp", "key", "value", "reason"))


def status_records(records: DataFrame, mode: str = "reject") -> DataFrame:
    """Status records in reject mode: typed fields for valid JSON objects, raw text otherwise.

    ``valid`` is true for a JSON object with a non-empty id, false for
    malformed JSON or a missing id, null for a null value.
    """
    doc, is_object = parse_json(F.col("value"), STATUS_WIRE, mode)
    parsed = records.select("partition", "offset", "value", doc.alias("d"), is_object.alias("o"))
    valid = F.when(F.col("value").isNotNull(),
                   F.col("o") & (F.coalesce(text_id(F.col("value"), F.col("d.id")), F.lit("")) != ""))
    return parsed.select(
        "partition", "offset",
        valid.alias("valid"),
        *[F.when(valid, F.col(f"d.{c}")).alias(c) for c in ("id", "updatedAt", "status")],
        F.when(~valid, F.col("value")).alias("raw"),
    )
