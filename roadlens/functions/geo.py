"""Great-circle geometry on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding overshoot above 1; unlike least(), this keeps a null input null.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def _columns_around(cell_deg: float) -> int:
    """Grid columns around the globe."""
    return int(round(360.0 / cell_deg))


def with_cell(points: DataFrame, cell_deg: float) -> DataFrame:
    """Add ``cell_lat`` and ``cell_lon``: the grid cell of each point (latitude, longitude)."""
    column = F.floor(F.col("longitude") / cell_deg).cast("bigint")
    return points.select(
        "*", F.floor(F.col("latitude") / cell_deg).cast("bigint").alias("cell_lat"),
        F.pmod(column, F.lit(_columns_around(cell_deg))).alias("cell_lon"),
    )


def with_cells_within(points: DataFrame, radius_km: float, cell_deg: float) -> DataFrame:
    """Repeat each point for every grid cell that a circle of ``radius_km`` around it can reach.

    Together with :func:`with_cell` on the other side, an equi-join on ``cell_lat`` and ``cell_lon`` brings
    every pair of points within the radius together exactly once, also across a pole or the date line.
    """
    reach = math.degrees(radius_km / EARTH_RADIUS_KM)
    lat, lon = F.col("latitude"), F.col("longitude")
    # Longitude reach at the most poleward latitude the radius touches; a circle that touches a pole reaches every longitude.
    far = F.abs(lat) + F.lit(reach)
    ratio = F.lit(math.sin(radius_km / EARTH_RADIUS_KM)) / F.cos(F.radians(far))
    lon_reach = F.when((far < 90) & (ratio < 1), F.degrees(F.asin(F.least(F.lit(1.0), ratio)))).otherwise(F.lit(180.0))
    around = _columns_around(cell_deg)
    first = F.floor((lon - lon_reach) / cell_deg).cast("bigint")
    # The span stays below a full turn, so that no cell comes twice.
    last = F.least(F.floor((lon + lon_reach) / cell_deg).cast("bigint"), first + F.lit(around - 1))
    rows = F.sequence(F.floor((lat - reach) / cell_deg).cast("bigint"), F.floor((lat + reach) / cell_deg).cast("bigint"))
    out = points.select("*", F.explode(rows).alias("cell_lat"), first.alias("_first"), last.alias("_last"))
    out = out.select("*", F.explode(F.sequence("_first", "_last")).alias("_column")).drop("_first", "_last")
    return out.withColumn("cell_lon", F.pmod("_column", F.lit(around))).drop("_column")
