"""Many delivery areas at once: which polygons hold which points.

Areas are cut into square grid cells, and points meet areas by the cell they lie
in.  Only in cells that an edge passes does a point need the exact test, and only
against the edges there.  Cell sizes are powers of two, so that cell limits are
exact numbers and no point falls between two cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.geo import point_in_edges, polygon_edges

# An area gets the cell size at which its longer side spans about this many cells.
CELLS_ACROSS = 8


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level))


def area_cells(areas: DataFrame) -> DataFrame:
    """The cells of every area, given as ``areaId`` and ``wkt``.

    ``edges`` are those that decide whether a point of the cell is inside; null if
    all of the cell is.  An area has at most about a hundred cells, whatever its size.
    """
    shapes = areas.select("areaId", polygon_edges(F.col("wkt")).alias("outline"))
    for name, pick, end in (("west", F.array_min, "x1"), ("east", F.array_max, "x1"),
                            ("south", F.array_min, "y1"), ("north", F.array_max, "y1")):
        shapes = shapes.withColumn(name, pick(F.col("outline")[end]))
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    # An area without extent has no inside.
    level = F.ceil(F.log2(extent / CELLS_ACROSS)).cast("int")
    cells = (shapes.where(extent > 0).withColumn("level", level)
             .withColumn("x", F.explode(F.sequence(_cell(F.col("west"), F.col("level")), _cell(F.col("east"), F.col("level")))))
             .withColumn("y", F.explode(F.sequence(_cell(F.col("south"), F.col("level")), _cell(F.col("north"), F.col("level")))))
             .withColumn("side", F.pow(F.lit(2.0), F.col("level")))
             .withColumns({"left": F.col("x") * F.col("side"), "low": F.col("y") * F.col("side")}))
    right, high = F.col("left") + F.col("side"), F.col("low") + F.col("side")

    # An edge further left is never crossed on the way from the cell to the right.
    def counts(e: Column) -> Column:
        return ((F.greatest(e["x1"], e["x2"]) >= F.col("left")) & (F.greatest(e["y1"], e["y2"]) >= F.col("low"))
                & (F.least(e["y1"], e["y2"]) <= high))

    cells = cells.withColumn("edges", F.filter("outline", counts)).drop("outline")
    border = F.exists("edges", lambda e: F.least(e["x1"], e["x2"]) <= right)
    inside = point_in_edges(F.col("left") + F.col("side") / 2, F.col("low") + F.col("side") / 2, F.col("edges"))
    return (cells.withColumn("border", border).where(F.col("border") | inside)
            .select("areaId", "level", "x", "y", F.when(F.col("border"), F.col("edges")).alias("edges")))


def in_areas(points: DataFrame, areas: DataFrame, lon: str = "deliveryLon", lat: str = "deliveryLat") -> DataFrame:
    """Every pair of a row of ``points`` and an area that has it strictly inside.

    Points on an edge are outside, holes follow the even-odd rule, and points with a
    null coordinate are in no area.
    """
    cells = area_cells(areas)
    # One entry per cell size in use, of which doubles allow about two thousand.
    levels = cells.agg(F.collect_set("level")).scalar()
    placed = (points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~F.isnan(lon) & ~F.isnan(lat))
              .withColumn("level", F.explode(levels))
              .withColumns({"x": _cell(F.col(lon), F.col("level")), "y": _cell(F.col(lat), F.col("level"))}))
    met = placed.join(cells, ["level", "x", "y"])
    return (met.where(F.col("edges").isNull() | point_in_edges(F.col(lon), F.col(lat), F.col("edges")))
            .select("areaId", *points.columns))


def area_report(orders: DataFrame, arrived: DataFrame, areas: DataFrame) -> DataFrame:
    """Orders, revenue and delivery time per area, and with a null ``areaId`` those
    of the orders in no area.

    Areas may overlap; an order counts in each that holds it.  ``areaId`` is unique in
    ``areas``.  Orders to one address are added up first, so a busy address costs no
    more than a quiet one.
    """
    place = ["deliveryLon", "deliveryLat"]
    minutes = (F.unix_millis("arrival") - F.unix_millis("ts")) / F.lit(60000.0)
    places = (orders.select("id", "ts", "price", *place).join(arrived, "id", "left").groupBy(*place)
              .agg(F.count("*").alias("orders"), F.sum("price").alias("revenue"),
                   F.count("arrival").alias("delivered"), F.sum(minutes).alias("minutes")))
    held = in_areas(places, areas)
    elsewhere = places.join(held.select(*place), place, "left_anti")
    return (held.unionByName(elsewhere, allowMissingColumns=True).groupBy("areaId")
            .agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
                 F.sum("delivered").alias("delivered"), F.sum("minutes").alias("minutes"))
            .select("areaId", "orders", "revenue", (F.col("revenue") / F.col("orders")).alias("avgOrderValue"),
                    "delivered", F.try_divide("minutes", "delivered").alias("avgDeliveryMinutes")))
