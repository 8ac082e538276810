"""Many areas at once against the test of every point with every polygon."""

import random

import pytest
from pyspark.sql import functions as F

from hearth.functions.geo import point_in_polygon, polygon_rings
from hearth.operators.areas import area_cells, in_areas

from feeds import folder


def wkt(*rings):
    return "POLYGON(" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings) + ")"


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def test_equals_the_exact_test(spark):
    rng = random.Random(5)
    shapes = {i: wkt([(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(rng.randint(3, 9))]) for i in range(25)}
    shapes |= {100: wkt(square(-2, -2, 4), square(-1, -1, 2)),         # with a hole
               101: wkt(square(0.25, 0.25, 0.001)), 102: wkt(square(-180, -90, 180)),
               103: wkt(square(1, 1, 0)),                              # without extent
               105: wkt(square(-5, -5, 10)),
               104: wkt([(-2.5, 0), (2.5, 1e-9), (2.5, 0)])}           # a sliver
    points = [(i, rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(1500)]
    points += [(2000 + i, x / 4, y / 4) for i, (x, y) in enumerate((x, y) for x in range(-9, 10) for y in range(-9, 10))]
    points += [(5000, 0.2505, 0.2505), (5001, None, 1.0), (5002, 1.0, None), (5003, 1e300, 1.0), (5004, float("nan"), 0.5)]
    df = spark.createDataFrame(points, "p long, deliveryLon double, deliveryLat double").persist()
    areas = spark.createDataFrame(list(shapes.items()), "areaId long, wkt string")
    found = [(r.areaId, r.p) for r in in_areas(df, areas).collect()]
    want = {(a, r.p) for a, text in shapes.items()
            for r in df.where(point_in_polygon(F.col("deliveryLon"), F.col("deliveryLat"), polygon_rings(text))).collect()}
    assert len(found) == len(set(found)) and set(found) == want and (101, 5000) in want


def test_large_areas_have_few_cells_and_whole_ones(spark):
    areas = spark.createDataFrame([(1, wkt(square(0.1, 0.1, 100))), (2, wkt(square(0.1, 0.1, 0.0001)))], "areaId long, wkt string")
    cells = {r.areaId: r for r in area_cells(areas).groupBy("areaId").agg(
        F.count("*").alias("cells"), F.count_if(F.col("edges").isNull()).alias("whole")).collect()}
    assert all(r.cells <= 100 and r.whole >= 9 for r in cells.values())
