"""Hand-written cases for the rules that are easy to get wrong."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from hearth.functions.geo import geodesic_metres, point_in_polygon, polygon_rings
from hearth.plans import  feed_health, items, orders
from hearth.sources import decode

from feeds import change, folder, order, product, record, status

AS_OF = "2026-03-03T15:00:00Z"


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_period_bounds(spark):
    src = folder(order_feed=[
        record("a", order("a", "2026-03-03T14:59:00+00:00", 1.0), 0, "2026-03-03T14:59:00Z"),   # as_of - 60 s
        record("b", order("b", "2026-03-03T14:58:00+00:00", 2.0), 1, "2026-03-03T14:58:00Z"),   # as_of - 120 s
        record("c", order("c", "2026-03-03T15:00:01+00:00", 4.0), 2, "2026-03-03T15:00:01Z"),   # after as_of
        record("d", order("d", "2026-03-03T14:59:30+00:00", 8.0), 3, "2026-03-03T14:59:30Z"),   # current
    ])
    r = orders.period_overview(spark, src).collect()[0]
    assert (r.events1Min, r.events1Min2Min, r.total1Min, r.total1Min2Min) == (1, 1, 8.0, 1.0)


def test_empty_period_gives_zeros(spark):
    src = folder(order_feed=[record("a", order("a", "2026-03-03T10:00:00+00:00"), 0, "2026-03-03T10:00:00Z")])
    r = orders.period_deltas(spark, src).collect()[0]
    assert (r.orders, r.revenue, r.avgOrderValue, r.prevAvgOrderValue, r.avgDelta) == (0, 0.0, 0.0, 0.0, 0.0)


def _menu_changes():
    return [
        record('{"id": 1}', change(1, "r", 1772323200000, product(1, "Margherita", 100.0, image="m1.png")), 0,
               "2026-03-01T00:00:00Z"),
        record('{"id": 2}', change(2, "r", 1772323200001, product(2, "Margherita", 120.0, image="m2.png")), 1,
               "2026-03-01T00:00:01Z"),
        record('{"id": 3}', change(3, "r", 1772323200002, product(3, "Garlic Bread", 50.0)), 2,
               "2026-03-01T00:00:02Z"),
        # Product 1 repriced at 2026-03-03T14:59:50Z, product 3 deleted at 14:00.
        record('{"id": 1}', change(1, "u", 1772549990000, product(1, "Margherita", 150.0, image="m1.png")), 3,
               "2026-03-03T14:59:50Z"),
        record('{"id": 3}', change(3, "d", 1772546400000, None, product(3, "Garlic Bread", 50.0)), 4,
               "2026-03-03T14:00:00Z"),
        record('{"id": 3}', None, 5, "2026-03-03T14:00:00Z"),
    ]


def test_popular_items_counts_lines_and_splits_by_image(spark):
    src = folder(order_feed=[
        record("a", order("a", "2026-03-03T14:59:40+00:00",
                          items=[("1", 2, 100.0), ("1", 3, 100.0), ("2", 1, 120.0), ("99", 1, 5.0)]),
               0, "2026-03-03T14:59:40Z"),
    ], menu_changes=_menu_changes())
    got = rows(items.popular_items(spark, src), "rank", "name", "image", "lines", "orders", "quantity")
    assert got == [(1, "Margherita", "m1.png", 2, 1, 5), (2, "Margherita", "m2.png", 1, 1, 1)]


def test_versions_drop_unknown_and_deleted_and_keep_old_price(spark):
    src = folder(order_feed=[
        record("a", order("a", "2026-03-03T14:30:00+00:00", items=[("1", 1, 1.0), ("3", 1, 1.0), ("x", 1, 1.0)]),
               0, "2026-03-03T14:30:00Z"),
    ], menu_changes=_menu_changes())
    got = rows(items.ingest_order_items_enriched(spark, src), "line_no", "productId", "product_price")
    assert got == [(0, 1, 100.0)]


def test_event_times(spark):
    src = folder(status_feed=[
        record("a", status("a", "2026-03-03T14:00:00+00:00", "X"), 0, "2026-03-03T14:00:00Z"),
        record("a", status("a", "2026-03-03T05:30:00+05:30", "X"), 1, "2026-03-03T14:00:00Z"),
        record("a", status("a", "2026-03-03T14:00:00.123456Z", "X"), 2, "2026-03-03T14:00:00Z"),
        record("a", status("a", "not-a-time", "X"), 3, "2026-03-03T14:00:00Z"),
        record("a", status("a", "2026-03-03T14:00:00", "X"), 4, "2026-03-03T14:00:00Z"),
        record("a", status("a", "2026-02-30T14:00:00+00:00", "X"), 5, "2026-03-03T14:00:00Z"),
    ])
    got = dict(rows(feed_health.event_time_parse(spark, src), "offset", "ts"))
    assert got == {0: dt.datetime(2026, 3, 3, 14), 1: dt.datetime(2026, 3, 3, 0),
                   2: dt.datetime(2026, 3, 3, 14, 0, 0, 123000), 3: None, 4: None, 5: None}


def test_malformed_and_null_values(spark):
    src = folder(status_feed=[
        record("a", '{"id": "a", "updatedAt": "2026-03-03T14:00', 0, "2026-03-03T14:00:00Z"),
        record("b", None, 1, "2026-03-03T14:00:00Z"),
        record("c", {"updatedAt": "2026-03-03T14:00:00+00:00"}, 2, "2026-03-03T14:00:00Z"),
    ])
    got = {r.offset: r for r in feed_health.json_decode_statuses(spark, src).collect()}
    assert (got[0].valid, got[0].raw) == (False, '{"id": "a", "updatedAt": "2026-03-03T14:00')
    assert (got[1].valid, got[1].raw) == (None, None)
    assert got[2].valid is False
    with pytest.raises(Exception):
        feed_health.json_decode_statuses(spark, src, mode="fail").collect()


def test_polygon_edges_vertices_and_holes(spark):
    wkt = "POLYGON((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"
    pts = [(2.0, 2.0, True), (20.0, 2.0, False), (10.0, 5.0, False), (0.0, 0.0, False), (5.0, 5.0, False),
           (5.0, 0.0, False), (4.0, 5.0, False), (7.0, 7.0, True)]
    df = spark.createDataFrame([(x, y) for x, y, _ in pts], "x double, y double")
    got = rows(df.select(point_in_polygon(F.col("x"), F.col("y"), polygon_rings(wkt)).alias("inside")), "inside")
    assert [g[0] for g in got] == [p[2] for p in pts]


def test_vincenty_reference_line(spark):
    # Flinders Peak to Buninyong, the worked example of Vincenty (1975): 54,972.271 m.
    def dms(d, m, s):
        return math.copysign(abs(d) + m / 60 + s / 3600, d)
    a = (dms(-37, 57, 3.72030), dms(144, 25, 29.52440))
    b = (dms(-37, 39, 10.15610), dms(143, 55, 35.38390))
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "lat1 double, lon1 double, lat2 double, lon2 double")
    r = df.select(geodesic_metres(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("ab"),
                  geodesic_metres(F.col("lat2"), F.col("lon2"), F.col("lat1"), F.col("lon1")).alias("ba"),
                  geodesic_metres(F.col("lat1"), F.col("lon1"), F.col("lat1"), F.col("lon1")).alias("zero"),
                  geodesic_metres(F.lit(95.0), F.col("lon1"), F.col("lat1"), F.col("lon1")).alias("bad")).collect()[0]
    assert abs(r.ab - 54972.271) < 0.001
    assert abs(r.ab - r.ba) < 1e-6
    assert r.zero == 0.0 and r.bad is None


def test_geodesic_iterates_only_while_it_moves(spark):
    # Each pair ends its own iteration, so more steps change nothing; an expression would fold over every one.
    df = spark.createDataFrame([(0.0, 10.0, 0.0, 10.01), (0.0, 10.0, None, 10.01), (0.0, 10.0, 0.0, 10.0)],
                               "a double, b double, c double, d double")
    few, many = (df.select(geodesic_metres(*map(F.col, "abcd"), iterations=n).alias("m")) for n in (20, 50_000_000))
    assert [r.m for r in many.collect()] == [r.m for r in few.collect()] == [pytest.approx(1113.19491), None, 0.0]


def test_window_overview_without_windows(spark):
    src = folder(order_feed=[record("a", order("a", "2026-03-03T10:00:00+00:00", 5.0), 0, "2026-03-03T10:00:00Z")])
    r = orders.order_window_overview(spark, src).collect()[0]
    assert (r.currentOrders, r.currentRevenue, r.previousOrders, r.previousRevenue, r.totalOrders) == (0, 0.0, 0, 0.0, 1)


def test_order_totals_round_half_even_and_null_lines(spark):
    src = folder(order_feed=[
        record("a", order("a", "2026-03-03T14:00:00+00:00", 0.12, items=[("1", 1, 0.125)]), 0, "2026-03-03T14:00:00Z"),
        record("b", order("b", "2026-03-03T14:00:00+00:00", 5.0, items=[("1", 1, None)]), 1, "2026-03-03T14:00:00Z"),
        record("c", order("c", "2026-03-03T14:00:00+00:00", 0.0), 2, "2026-03-03T14:00:00Z"),
    ])
    got = {r.id: (r.items_total, r.matches) for r in orders.order_total_check(spark, src).collect()}
    from decimal import Decimal
    assert got == {"a": (Decimal("0.12"), True), "b": (None, None), "c": (Decimal("0.00"), True)}


def test_repeated_order_records_keep_earliest_arrival(spark):
    src = folder(order_feed=[
        record("a", order("a", "2026-03-03T14:00:00+00:00", 2.0), 5, "2026-03-03T14:00:05Z", partition=1),
        record("a", order("a", "2026-03-03T14:00:00+00:00", 1.0), 3, "2026-03-03T14:00:01Z", partition=0),
        record("a", order("a", "2026-03-03T14:00:00+00:00", 1.0), 7, "2026-03-03T14:00:09Z", partition=0),
        record("x", "not json", 4, "2026-03-03T14:00:00Z"),
    ])
    assert rows(orders.ingest_orders(spark, src), "id", "price") == [("a", 1.0)]
    report = dict((r.reason, r.records) for r in feed_health.feed_quality_report(spark, src).collect()
                  if r.feed == "order_feed")
    # The two prices differ, so only the later copy of the 1.0 message is a repeat.
    assert report == {"valid": 2, "repeat": 1, "malformed": 1}
