"""Delivery tracking: latest positions, expected trips and geofences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.geo import (COURIER_SPEED_KMH, KITCHEN_LAT, KITCHEN_LON, geodesic_metres, great_circle_path,
                                  on_great_circle, point_in_polygon, polygon_rings)
from hearth.functions.time import instant
from hearth.sources.feeds import latest_by

DELIVERY_COLUMNS = ["id", "deliveryLat", "deliveryLon", "status", "location", "ts"]


def valid_pings(decoded: DataFrame) -> DataFrame:
    return (decoded.where(F.col("reason") == "valid")
            .select("partition", "offset", "timestamp", *DELIVERY_COLUMNS))


def latest_positions(pings: DataFrame) -> DataFrame:
    """Upsert view of deliveries: per order the ping with the greatest time,
    ties to the later arrival.

    A hash aggregation with partial aggregation keeps a tracker that
    reports far more often than the others from loading one task.
    """
    return latest_by(pings, ["id"],
                     [F.col("ts"), F.col("timestamp"), F.col("partition"), F.col("offset")],
                     ["deliveryLat", "deliveryLon", "status", "location", "ts"])


def geofence(current: DataFrame, wkt: str, status: str | None = "IN_TRANSIT") -> DataFrame:
    """Deliveries whose latest position lies strictly inside the polygon."""
    rings = polygon_rings(wkt)
    df = current if status is None else current.where(F.col("status") == F.lit(status))
    return df.where(point_in_polygon(F.col("deliveryLon"), F.col("deliveryLat"), rings))


def distances(orders: DataFrame, origin_lat: float = KITCHEN_LAT, origin_lon: float = KITCHEN_LON) -> DataFrame:
    """Ellipsoidal metres from the kitchen to each order's delivery point."""
    metres = geodesic_metres(F.lit(origin_lat), F.lit(origin_lon), F.col("deliveryLat"), F.col("deliveryLon"))
    return orders.select("id", metres.alias("metres"))


def departures(history: DataFrame, status: str = "OUT_FOR_DELIVERY") -> DataFrame:
    """Earliest time each order left the kitchen."""
    return (history.where(F.col("status") == F.lit(status))
            .groupBy("id").agg(F.min("ts").alias("departure")))


def expected_trips(departed: DataFrame, metres: DataFrame, speed_kmh: float = COURIER_SPEED_KMH) -> DataFrame:
    """Travel time at the courier speed and the expected arrival (ms precision)."""
    travel = F.col("metres") * F.lit(3600.0 / (speed_kmh * 1000.0))
    trips = departed.join(metres.where(F.col("metres").isNotNull()), "id")
    eta = F.timestamp_millis(F.unix_millis(F.col("departure")) + F.floor(F.col("travelSeconds") * 1000).cast("long"))
    return (trips.select("id", "departure", travel.alias("travelSeconds"))
            .withColumn("eta", eta))


def route_points(trips: DataFrame, destinations: DataFrame,
                 origin_lat: float = KITCHEN_LAT, origin_lon: float = KITCHEN_LON) -> DataFrame:
    """One expected position per second of each trip along the great circle.

    Step 0 is the kitchen with no status, steps 1..n are IN_TRANSIT and step
    n+1 is DELIVERED at the destination, where n is the whole number of
    travel seconds.
    """
    ends = F.lit(origin_lat), F.lit(origin_lon), F.col("deliveryLat"), F.col("deliveryLon")
    paths = (trips.join(destinations.select("id", "deliveryLat", "deliveryLon"), "id")
             .withColumns({"n": F.floor(F.col("travelSeconds")).cast("int"), **great_circle_path(*ends)}))
    steps = (paths.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("n") + 1)))
             .withColumn("fraction", F.col("step") / (F.col("n") + 1)))
    first, last = F.col("step") == 0, F.col("step") == F.col("n") + 1

    def place(between: str, start: float, end: str) -> Column:
        return F.when(last, F.col(end)).when(first | (F.col("delta") == 0), F.lit(start)).otherwise(F.col(between))

    status = F.when(first, F.lit(None).cast("string")).when(last, F.lit("DELIVERED")).otherwise(F.lit("IN_TRANSIT"))
    return on_great_circle(steps, "fraction").select(
        "id", F.col("step").cast("int").alias("step"),
        F.timestamp_add("SECOND", F.col("step"), F.col("departure")).alias("ts"),
        place("lat", origin_lat, "deliveryLat").alias("lat"), place("lon", origin_lon, "deliveryLon").alias("lon"),
        status.alias("status"))


def arrivals(pings: DataFrame, status: str = "DELIVERED") -> DataFrame:
    return (pings.where(F.col("status") == F.lit(status))
            .groupBy("id").agg(F.min("ts").alias("arrival")))


def lateness(trips: DataFrame, arrived: DataFrame) -> DataFrame:
    late = (F.unix_millis(F.col("arrival")) - F.unix_millis(F.col("eta"))) / F.lit(1000.0)
    return trips.join(arrived, "id").select("id", "eta", "arrival", late.alias("lateSeconds"))


def before_cutoff(pings: DataFrame, as_of) -> DataFrame:
    return pings.where(F.col("ts") < instant(as_of))
