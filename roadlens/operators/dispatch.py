"""The vehicles nearest to an incident at the moment it was first reported."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import EARTH_RADIUS_KM, haversine_km, with_cell, with_cells_within
from roadlens.functions.timefmt import epoch_micros_ntz, parse_event_time
from roadlens.operators.sequences import with_next_record
from roadlens.operators.shared_ids import finite
from roadlens.sources.tables import materialize

# The id of all vehicles that do not give their own.
NO_VEHICLE = "Vehicle-Default-000"

# Incidents with enough vehicles within a radius are done; the others go on to the next. The last search has no radius.
RADII_KM = (10.0, 80.0, 640.0)


def _timed(rows: DataFrame, key: str) -> DataFrame:
    timed = rows.select(key, parse_event_time("timestamp").alias("event_time"), "latitude", "longitude")
    return timed.where(F.col("event_time").isNotNull() & finite("latitude") & finite("longitude"))


def first_reports(emergency: DataFrame) -> DataFrame:
    """Time and place of each incident's earliest report, ties by smaller latitude, then longitude."""
    first = _timed(emergency, "incident_id").groupBy("incident_id").agg(F.min(F.struct("event_time", "latitude", "longitude")).alias("first"))
    return first.select("incident_id", "first.*")


def vehicle_stays(feeds: list[DataFrame], minutes: int) -> DataFrame:
    """From when until when each position is the vehicle's latest: vehicle_id, seen_at, until, latitude, longitude, slot.

    ``until`` (in microseconds, not included) is the vehicle's next position, or the moment at which this one is more than ``minutes``
    old. A stay has a row for every slot of ``minutes`` that it touches, at most two.
    """
    rows = reduce(DataFrame.unionByName, [_timed(feed, "vehicle_id") for feed in feeds]).where(F.col("vehicle_id") != NO_VEHICLE)
    places = rows.groupBy("vehicle_id", "event_time").agg(F.min(F.struct("latitude", "longitude")).alias("place"))
    span = minutes * 60_000_000
    start = epoch_micros_ntz("event_time")
    until = F.least(epoch_micros_ntz("next.event_time"), start + F.lit(span + 1))
    stays = with_next_record(places, "vehicle_id", "event_time", [], []).select(
        "vehicle_id", F.col("event_time").alias("seen_at"), until.alias("until"), "place.latitude", "place.longitude",
        F.explode(F.sequence(F.floor(start / span), F.floor((until - 1) / span))).alias("slot"),
    )
    return stays


def nearest_vehicles(emergency: DataFrame, feeds: list[DataFrame], count: int = 5, minutes: int = 60) -> DataFrame:
    """The ``count`` vehicles nearest to each incident when it was first reported: incident_id, rank, vehicle_id, distance_km, seen_at.

    A vehicle is where the latest row of ``feeds`` at or before that moment saw it, if that was at most ``minutes`` ago. Distance has no
    limit: the search starts nearby and widens only for incidents that have too few vehicles around them, so a busy town is never
    compared with the whole country. Ties go to the smaller vehicle_id.
    """
    stays = materialize(vehicle_stays(feeds, minutes)).withColumnsRenamed({"latitude": "at_lat", "longitude": "at_lon"})
    moment = epoch_micros_ntz("event_time")
    waiting = materialize(first_reports(emergency).select(
        "incident_id", "latitude", "longitude", moment.alias("moment"), F.floor(moment / (minutes * 60_000_000)).alias("slot")
    ))
    away = haversine_km(F.col("latitude"), F.col("longitude"), F.col("at_lat"), F.col("at_lon"))
    of_incident = Window.partitionBy("incident_id")
    found = []
    for radius in (*RADII_KM, None):
        if radius:
            cell = 360 / math.floor(360 / math.degrees(radius / EARTH_RADIUS_KM))
            placed = with_cell(stays.withColumns({"latitude": F.col("at_lat"), "longitude": F.col("at_lon")}), cell).drop("latitude", "longitude")
            pairs = with_cells_within(waiting, radius, cell).join(placed, ["slot", "cell_lat", "cell_lon"])
        else:
            pairs = waiting.join(stays, "slot")
        there = (epoch_micros_ntz("seen_at") <= F.col("moment")) & (F.col("moment") < F.col("until"))
        near = pairs.where(there).select("incident_id", "vehicle_id", away.alias("distance_km"), "seen_at")
        if radius:
            near = near.where(F.col("distance_km") <= radius)
        rank = F.row_number().over(of_incident.orderBy("distance_km", "vehicle_id"))
        nearest = near.withColumn("rank", rank).where(F.col("rank") <= count)
        if radius:
            nearest = materialize(nearest.withColumn("found", F.count(F.lit(1)).over(of_incident)).where(F.col("found") == count).drop("found"))
            waiting = waiting.join(nearest.where(F.col("rank") == 1), "incident_id", "left_anti")
        found.append(nearest)
    return reduce(DataFrame.unionByName, found).select("incident_id", "rank", "vehicle_id", "distance_km", "seen_at")
