"""Geospatial column expressions: points, polygon containment and geodesics.

Spark has no containment, distance or interpolation functions, so these are
compositions of built-in math functions and stay inside the JVM, except for
distances on the ellipsoid, which iterate.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# The kitchen's position, latitude then longitude.
KITCHEN_LAT = 12.978268132410502
KITCHEN_LON = 77.59408889388118

# Courier speed used for expected arrival times.
COURIER_SPEED_KMH = 150.0

# Delivery area watched on the dashboard, as WKT (longitude first).
DEFAULT_AREA_WKT = (
    "POLYGON((77.6110752789269 12.967434625129457, 77.61949358844464 12.972227849153782, "
    "77.62067778131079 12.966846580403327, 77.61861133323839 12.96537193573893, "
    "77.61507457042217 12.965872682158846, 77.6110752789269 12.967434625129457))"
)

Ring = list[tuple[float, float]]


def geo_point(lon: Column, lat: Column) -> Column:
    """``struct<lon, lat>``, longitude first; null when either part is null."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def polygon_rings(wkt: str) -> list[Ring]:
    """Split a WKT ``POLYGON`` into rings of (lon, lat) pairs, once, on the driver."""
    body = wkt.strip()
    if not body.upper().startswith("POLYGON"):
        raise ValueError("expected a WKT POLYGON")
    rings = []
    for ring_text in re.findall(r"\(([^()]*)\)", body):
        ring = []
        for pair in ring_text.split(","):
            x, y = pair.split()
            ring.append((float(x), float(y)))
        if ring[0] != ring[-1]:
            ring.append(ring[0])
        rings.append(ring)
    if not rings:
        raise ValueError("polygon has no rings")
    return rings


def point_in_polygon(lon: Column, lat: Column, rings: list[Ring]) -> Column:
    """Planar even-odd containment; points on an edge or vertex are outside.

    Holes are handled by the even-odd rule over all rings.  A bounding-box
    test comes first so that most rows skip the edge arithmetic.
    """
    xs = [x for ring in rings for x, _ in ring]
    ys = [y for ring in rings for _, y in ring]
    in_box = (lon > min(xs)) & (lon < max(xs)) & (lat > min(ys)) & (lat < max(ys))
    crossings = []
    on_edge = []
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
            on_edge.append((cross == 0)
                           & (lon >= min(x1, x2)) & (lon <= max(x1, x2))
                           & (lat >= min(y1, y2)) & (lat <= max(y1, y2)))
            if y1 == y2:
                continue
            straddles = (lat < y1) != (lat < y2)
            x_at = F.lit(x1) + (lat - y1) * F.lit((x2 - x1) / (y2 - y1))
            crossings.append(F.when(straddles & (lon < x_at), 1).otherwise(0))
    parity = reduce(lambda a, b: a + b, crossings, F.lit(0)) % 2 == 1
    touches = reduce(lambda a, b: a | b, on_edge, F.lit(False))
    return F.coalesce(in_box & parity & ~touches, F.lit(False))


def polygon_edges(wkt: Column) -> Column:
    """Edges (x1, y1, x2, y2) of all rings of a column of WKT ``POLYGON`` texts.

    Every ring closes itself.  Text that holds no numbers where a corner belongs fails the job.
    """
    def edges(corners: Column) -> Column:
        def edge(corner: Column, i: Column) -> Column:
            before = F.element_at(corners, F.when(i == 0, -1).otherwise(i))
            return F.struct(before[0].alias("x1"), before[1].alias("y1"), corner[0].alias("x2"), corner[1].alias("y2"))
        return F.transform(corners, edge)

    def corner(pair: Column) -> Column:
        return F.transform(F.split(F.trim(pair), r"\s+"), lambda number: number.cast("double"))

    rings = F.regexp_extract_all(wkt, F.lit(r"\(([^()]*)\)"), F.lit(1))
    return F.flatten(F.transform(rings, lambda ring: let(F.transform(F.split(ring, ","), corner), edges)))


def point_in_edges(lon: Column, lat: Column, edges: Column) -> Column:
    """:func:`point_in_polygon` for polygons that come as a column of edges."""
    def touches(e: Column) -> Column:
        return (((e["x2"] - e["x1"]) * (lat - e["y1"]) - (e["y2"] - e["y1"]) * (lon - e["x1"]) == 0)
                & lon.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & lat.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))

    def crosses(e: Column) -> Column:
        slope = F.try_divide(e["x2"] - e["x1"], e["y2"] - e["y1"])
        return ((lat < e["y1"]) != (lat < e["y2"])) & (lon < e["x1"] + (lat - e["y1"]) * slope)

    return (F.size(F.filter(edges, crosses)) % 2 == 1) & ~F.exists(edges, touches)


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v``.

    Spark does not share repeated subexpressions inside lambda functions, so
    formulas that reuse an intermediate value bind it this way.
    """
    return F.transform(F.array(value), body)[0]


def _vincenty_metres(iterations: int = 20) -> Callable[..., pd.Series]:
    """The function of four coordinate series behind :func:`geodesic_metres`."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B

    def vincenty(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
        u1, u2 = (np.arctan((1 - f) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
        apart = np.radians(lon2) - np.radians(lon1)
        sines = np.stack([np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)])

        def terms(lam: np.ndarray, su1, cu1, su2, cu2) -> tuple[np.ndarray, ...]:
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sa = np.divide(cu1 * cu2 * sl, ss, out=np.zeros_like(ss), where=ss != 0)
            ca = 1 - sa * sa
            c2 = np.where(ca == 0, 0.0, cs - np.divide(2 * su1 * su2, ca, out=np.zeros_like(ca), where=ca != 0))
            return ss, cs, sa, ca, c2, np.arctan2(ss, cs)

        lam, moving = apart.copy(), np.arange(len(apart))
        for _ in range(iterations):
            ss, cs, sa, ca, c2, sigma = terms(lam[moving], *sines[:, moving])
            cc = f / 16 * ca * (4 + f * (4 - 3 * ca))
            new = apart[moving] + (1 - cc) * f * sa * (sigma + cc * ss * (c2 + cc * cs * (-1 + 2 * c2 * c2)))
            far = np.abs(new - lam[moving]) > 1e-15
            lam[moving] = new
            moving = moving[far]
            if not len(moving):
                break
        ss, cs, _, ca, c2, sigma = terms(lam, *sines)
        u = ca * ((a * a - b * b) / (b * b))
        aa = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
        bb = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
        return b * aa * (sigma - bb * ss * (c2 + bb / 4 * (
            cs * (-1 + 2 * c2 * c2) - bb / 6 * c2 * (-3 + 4 * ss * ss) * (-3 + 4 * c2 * c2))))

    def metres(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        ends = np.stack([np.asarray(c, np.float64) for c in (lat1, lon1, lat2, lon2)])
        valid = (np.abs(ends) <= np.array([[90.0], [180.0], [90.0], [180.0]])).all(axis=0)
        out = np.where(valid, 0.0, np.nan)
        apart = valid & (ends[:2] != ends[2:]).any(axis=0)
        out[apart] = vincenty(*ends[:, apart])
        return pd.Series(out)

    return metres


def geodesic_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    iterations: int = 20) -> Column:
    """Ellipsoidal (WGS84) distance in metres by Vincenty's inverse method.

    The iteration on the auxiliary longitude ends for each pair when it stands
    still, which takes a few steps for all but nearly antipodal points, or after
    ``iterations``.  Arrow batches of pairs are worked out as whole arrays, since
    an expression that iterates row by row costs far more than the rest of a job.
    Null for missing or out-of-range coordinates; 0 for coincident points.
    """
    return F.pandas_udf(_vincenty_metres(iterations), T.DoubleType())(*(c.cast("double") for c in (lat1, lon1, lat2, lon2)))


def covered_metres(row: Column, lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Running total of :func:`geodesic_metres` over the rows of each track; a missing distance adds nothing.

    ``row`` must number the rows of a track from 1 by a window, whose order the rows still
    have here.  A window over the distances would shuffle and sort all rows once more.
    """
    measure = _vincenty_metres()

    def covered(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        total = 0.0
        for number, *ends in batches:
            steps, starts = np.nan_to_num(measure(*ends).to_numpy()), np.flatnonzero(number == 1)
            if len(steps):
                # A track may go on from one batch to the next.
                steps[0] += 0.0 if number.iloc[0] == 1 else total
                steps = np.concatenate([np.cumsum(track) for track in np.split(steps, starts)])
                total = steps[-1]
            yield pd.Series(steps)

    return F.pandas_udf(covered, T.DoubleType())(row, *(c.cast("double") for c in (lat1, lon1, lat2, lon2)))


def great_circle_path(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> dict[str, Column]:
    """What all points of a great-circle path on a sphere share: its angle
    ``delta`` and the unit vectors of its start (x1, y1, z1) and end (x2, y2, z2)."""
    p1, l1, p2, l2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    hav = F.sin((p2 - p1) / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin((l2 - l1) / 2) ** 2
    return {"delta": 2 * F.asin(F.sqrt(F.least(F.lit(1.0), hav))),
            "x1": F.cos(p1) * F.cos(l1), "y1": F.cos(p1) * F.sin(l1), "z1": F.sin(p1),
            "x2": F.cos(p2) * F.cos(l2), "y2": F.cos(p2) * F.sin(l2), "z2": F.sin(p2)}


def on_great_circle(paths: DataFrame, fraction: str) -> DataFrame:
    """Adds ``lat`` and ``lon`` at the column ``fraction`` of each row's path, given by
    the columns of :func:`great_circle_path`; null for a path of no length.

    Each step is a column of its own: an expression that repeats one works it out anew.
    """
    delta, part = F.col("delta"), F.col(fraction)
    weighted = paths.withColumns({"w1": F.try_divide(F.sin((1 - part) * delta), F.sin(delta)),
                                  "w2": F.try_divide(F.sin(part * delta), F.sin(delta))})
    points = weighted.withColumns({c: F.col("w1") * F.col(f"{c}1") + F.col("w2") * F.col(f"{c}2") for c in "xyz"})
    x, y = F.col("x"), F.col("y")
    return points.withColumns({"lat": F.degrees(F.atan2(F.col("z"), F.sqrt(x * x + y * y))), "lon": F.degrees(F.atan2(y, x))})
