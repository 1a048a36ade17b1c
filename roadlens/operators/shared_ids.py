"""Vehicle ids that several vehicles share: positions in a row that no single vehicle could reach in time.

The moves of a vehicle are found per slot of time. What a slot holds is summed up in one short row, and only
these rows are put in order to find the moves from one slot to the next. A late reading therefore changes its own
slot and nothing else, and an id with very many readings spreads over as many tasks as it has slots.

Summaries carry the number of readings behind them. Readings are never taken back, so of two summaries of the
same slot or vehicle the one with more readings is the newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_km
from roadlens.functions.timefmt import epoch_micros_ntz, parse_event_time
from roadlens.operators.sequences import DEFAULT_BUCKET_SECONDS

MOST_KMH = 120.0
# Two positions of a standing vehicle may differ by this much.
TOLERANCE_KM = 1.0


def finite(c: str) -> Column:
    """Whether a double is an actual number."""
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def placed_readings(readings: DataFrame) -> DataFrame:
    """Readings with a time and a full position, and the slot of time they lie in."""
    timed = readings.select("id", "vehicle_id", parse_event_time("timestamp").alias("event_time"), "latitude", "longitude")
    slot = F.floor(epoch_micros_ntz("event_time") / F.lit(DEFAULT_BUCKET_SECONDS * 1_000_000)).alias("slot")
    return timed.where(F.col("event_time").isNotNull() & finite("latitude") & finite("longitude")).select("*", slot)


def _impossible(start: Column, end: Column) -> Column:
    """Whether a vehicle seen at ``start`` could not have come to ``end``; null if there is no start."""
    hours = (epoch_micros_ntz(end["event_time"]) - epoch_micros_ntz(start["event_time"])) / F.lit(3_600_000_000.0)
    km = haversine_km(start["latitude"], start["longitude"], end["latitude"], end["longitude"])
    return km > F.lit(TOLERANCE_KM) + F.lit(MOST_KMH) * hours


def slot_summaries(placed: DataFrame) -> DataFrame:
    """Per vehicle and slot a struct ``s``: readings, impossible moves inside the slot, its first and last reading."""
    reading = F.struct("event_time", "id", "latitude", "longitude")
    rows = placed.select("vehicle_id", "slot", reading.alias("r"))
    before = F.lag("r").over(Window.partitionBy("vehicle_id", "slot").orderBy("r.event_time", "r.id"))
    rows = rows.withColumn("before", before)
    rows = rows.withColumn("jump", F.when(_impossible(F.col("before"), F.col("r")), F.col("r.event_time")))
    return rows.groupBy("vehicle_id", "slot").agg(
        F.count(F.lit(1)).alias("readings"), F.count("jump").alias("impossible_moves"), F.min("jump").alias("first_time"),
        F.max("jump").alias("last_time"), F.min("r").alias("first"), F.max("r").alias("last"),
    ).select("vehicle_id", "slot", F.struct("readings", "impossible_moves", "first_time", "last_time", "first", "last").alias("s"))


def vehicle_summaries(slots: DataFrame) -> DataFrame:
    """Per vehicle a struct ``s`` of its readings and impossible moves, from one summary per slot."""
    before = F.lag("s.last").over(Window.partitionBy("vehicle_id").orderBy("slot"))
    rows = slots.select("vehicle_id", "s", before.alias("before"))
    rows = rows.withColumn("jump", F.when(_impossible(F.col("before"), F.col("s.first")), F.col("s.first.event_time")))
    return rows.groupBy("vehicle_id").agg(
        F.sum("s.readings").alias("readings"), (F.sum("s.impossible_moves") + F.count("jump")).alias("impossible_moves"),
        F.min(F.least("s.first_time", "jump")).alias("first_time"), F.max(F.greatest("s.last_time", "jump")).alias("last_time"),
    ).select("vehicle_id", F.struct("readings", "impossible_moves", "first_time", "last_time").alias("s"))


def newest_slots(summaries: DataFrame) -> DataFrame:
    """One summary per vehicle and slot: the one with the most readings."""
    return summaries.groupBy("vehicle_id", "slot").agg(F.max_by("s", "s.readings").alias("s"))


def newest_vehicles(summaries: DataFrame) -> DataFrame:
    """One summary per vehicle: the one with the most readings."""
    return summaries.groupBy("vehicle_id").agg(F.max_by("s", "s.readings").alias("s"))


def shared_ids(vehicles: DataFrame) -> DataFrame:
    """The vehicles with an impossible move, from one summary per vehicle."""
    return vehicles.select("vehicle_id", "s.*").where(F.col("impossible_moves") > 0)
