"""Bad records are set aside one by one, and ranks hold for any number of rows."""

from pyspark.sql import functions as F
from hearth.sources import decode


def records(spark, values):
    return spark.createDataFrame([("k", v, 0, i) for i, v in enumerate(values)],
                                 "key string, value string, partition int, offset long").withColumn(
        "timestamp", F.to_timestamp(F.lit("2026-03-02 10:00:00")))


# Made-up records, each broken in one way.
STATUSES = ['{"id": "a", "updatedAt": "2026-03-02T10:00:00Z", "status": "DELIVERED"}',
            "{'id': 'b', 'updatedAt': '2026-03-02T10:00:00Z', 'status': 'DELIVERED'}",
            '{"id": "c", "updatedAt": "2026-03-02T10:00:00Z", "status": "DELIVERED"} x',
            '{"id": 12, "updatedAt": "2026-03-02T10:00:00Z", "status": "DELIVERED"}', "", "  ", None, "[1]"]
EXPECTED = ["valid", "malformed", "malformed", "no_id", "malformed", "malformed", "null_value", "malformed"]


def test_reasons(spark):
    rows = decode.decode_statuses(records(spark, STATUSES)).orderBy("offset").collect()
    assert [row.reason for row in rows] == EXPECTED
    rows = decode.status_records(records(spark, STATUSES)).orderBy("offset").collect()
    assert [row.valid for row in rows] == [None if r == "null_value" else r == "valid" for r in EXPECTED]


def test_overflowing_order_does_not_stop_the_others(spark):
    order = '{{"id": "{}", "createdAt": "2026-03-02T10:00:00Z", "price": 1, "items": [{}]}}'
    line = '{{"productId": "1", "quantity": {}, "price": {}}}'
    values = [order.format("a", ",".join([line.format(2_000_000_000, 1)] * 2)), order.format("b", line.format(2, "1e30")),
              order.format("c", line.format(2, 1.5))]
    rows = decode.decode_orders(records(spark, values)).orderBy("offset").collect()
    assert [(row.reason, row.totalQuantity) for row in rows] == [("bad_quantity", None), ("valid", 2), ("valid", 2)]
