"""Courier, branch, basket and stuck-cause jobs on small made-up topics with hand-computed results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearth.functions.geo import covered_metres
from hearth.plans import inputs, items

from feeds import change, folder, order, product, record, status

STEP = 1113.19491  # metres of 0.01 degrees of longitude on the equator


def feed(values, start="2026-03-02T12:00:00Z"):
    return [record("k", value, i, start) for i, value in enumerate(values)]


def ping(oid, time, lat, lon, state="IN_TRANSIT"):
    return {"id": oid, "updatedAt": f"2026-03-02T{time}+00:00", "deliveryLat": lat, "deliveryLon": lon, "status": state}


def dispatch(oid, time, courier, branch):
    return {"id": oid, "updatedAt": f"2026-03-02T{time}+00:00", "courierId": courier, "branchId": branch}


def test_running_distance_goes_on_over_batches_without_another_shuffle(spark):
    rows = spark.range(9).selectExpr("id div 5 AS track", "id", "id * 0.01D AS lon")
    order = Window.partitionBy("track").orderBy("id")
    zero = F.lit(0.0)
    numbered = rows.withColumns({"row": F.row_number().over(order), "before": F.lag("lon").over(order)})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        covered = numbered.withColumn("metres", covered_metres(F.col("row"), zero, F.col("before"), zero, F.col("lon")))
        found = [r.metres for r in covered.orderBy("id").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == pytest.approx([i * STEP for i in (0, 1, 2, 3, 4, 0, 1, 2, 3)], abs=0.01)
    assert covered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_coordinates_are_read_once(spark):
    pings = inputs.pings(spark, folder(ping_feed=feed([ping("a", "10:00:00", "0.5", "10.0")])))
    assert [(r.deliveryLat, r.location.lon) for r in pings.collect()] == [(0.5, 10.0)]
    assert pings._jdf.queryExecution().optimizedPlan().toString().count(".deliveryLat as double)") == 1


def test_products_of_one_order_count_once(spark):
    lines = {"a": ("1", "2", "1"), "b": ("2", "1"), "c": ("1", "3"), "d": ("3",)}
    src = folder(
        order_feed=feed([order(o, "2026-03-02T10:00:00+00:00", items=[(p, 1, 1.0) for p in products])
                         for o, products in lines.items()]),
        menu_changes=[record(f'{{"id": {i}}}', change(i, "r", 1772323200000, product(i, f"p{i}", 1.0)), i,
                             "2026-03-01T00:00:00Z") for i in (1, 2, 3)])
    assert {tuple(r) for r in items.bought_together(spark, src).collect()} == {
        (1, 2, 2, 3, 2, 4 / 3), (1, 3, 1, 3, 2, 2 / 3)}
