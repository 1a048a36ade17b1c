"""Journey reconstruction from plans and movement legs.

A journey plan gives the start time, origin and destination; its legs give,
per tick, the seconds since the previous tick and the displacement in degrees.
The clock and the position at tick k are running sums over the legs up to k.
A journey ends at the first tick that reaches or passes the destination on
both axes: that tick and everything after it are not part of the track.

All running sums share one window (partitioned by journey, ordered by seq),
so the rebuild is one shuffle on ``journey_id``. A journey holds a bounded
number of ticks, so no window partition grows with the data volume.
Displacements are summed as decimals, which makes positions exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.geo import haversine_km
from roadlens.functions.timefmt import utc_date
from roadlens.operators.feeds import fill_defaults, message_json, split_feeds
from roadlens.sources.tables import materialize

# Exact decimal types: legs carry at most six decimals, plans a handful.
_LEG_DECIMAL = "decimal(18,6)"
_POS_DECIMAL = "decimal(30,15)"

JOURNEY_COLUMNS = ["journey_id", "vehicle_id", "origin_latitude", "origin_longitude",
                   "dest_latitude", "dest_longitude", "start_time"]


def legs_once(legs: DataFrame) -> DataFrame:
    """One leg per (journey_id, seq); repeats are identical copies.

    Legs are shuffled once by journey: the de-duplication, the join with the
    plans and every per-journey window then reuse that partitioning.
    """
    return legs.repartition("journey_id").dropDuplicates(["journey_id", "seq"])


def _arrived_axis(pos: Column, origin: Column, dest: Column) -> Column:
    return (pos - dest) * F.signum(dest - origin) >= 0


def rebuild_ticks(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Every leg of a planned journey with its clock, position and arrival state.

    Columns: journey_id, seq, vehicle_id, start_time, elapsed_s, event_time,
    latitude, longitude, arrived, arrival_seq (first arrived tick of the
    journey, null if none) and kept (tick lies before arrival), plus gap_s.
    """
    plan = journeys.select(*JOURNEY_COLUMNS)
    ticks = legs_once(legs).join(plan, "journey_id")
    run = Window.partitionBy("journey_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    elapsed = F.sum(F.coalesce(F.col("gap_s").cast("bigint"), F.lit(0))).over(run)
    dlat = F.sum(F.coalesce(F.col("dlat").cast(_LEG_DECIMAL), F.lit(0).cast(_LEG_DECIMAL))).over(run)
    dlon = F.sum(F.coalesce(F.col("dlon").cast(_LEG_DECIMAL), F.lit(0).cast(_LEG_DECIMAL))).over(run)
    ticks = ticks.select(
        "journey_id", "seq", "vehicle_id", "start_time", "gap_s",
        "origin_latitude", "origin_longitude", "dest_latitude", "dest_longitude",
        elapsed.alias("elapsed_s"),
        (F.col("origin_latitude").cast(_POS_DECIMAL) + dlat).cast("double").alias("latitude"),
        (F.col("origin_longitude").cast(_POS_DECIMAL) + dlon).cast("double").alias("longitude"),
    )
    ticks = ticks.withColumn(
        "event_time", F.timestamp_micros(F.unix_micros("start_time") + F.col("elapsed_s") * F.lit(1_000_000))
    ).withColumn(
        "arrived",
        _arrived_axis(F.col("latitude"), F.col("origin_latitude"), F.col("dest_latitude"))
        & _arrived_axis(F.col("longitude"), F.col("origin_longitude"), F.col("dest_longitude")),
    )
    whole = Window.partitionBy("journey_id")
    ticks = ticks.withColumn("arrival_seq", F.min(F.when(F.col("arrived"), F.col("seq"))).over(whole))
    return ticks.withColumn("kept", F.col("arrival_seq").isNull() | (F.col("seq") < F.col("arrival_seq")))


def rebuild_event_times(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Absolute time of every tick: start time plus the running sum of gaps."""
    return rebuild_ticks(journeys, legs).select("journey_id", "seq", "elapsed_s", "event_time")


def rebuild_positions(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Dead reckoning: origin plus the exact running sum of displacements, per tick."""
    return rebuild_ticks(journeys, legs).select("journey_id", "seq", "latitude", "longitude")


def kept_ticks(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Ticks strictly before each journey's first arrival; later ticks never come back."""
    return rebuild_ticks(journeys, legs).where(F.col("kept"))


def truncate_at_arrival(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Kept ticks with their rebuilt position."""
    return kept_ticks(journeys, legs).select("journey_id", "seq", "latitude", "longitude")


def journey_tracks(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Time-stamped kept track of every journey (plus ``start_day`` for partitioned storage)."""
    return kept_ticks(journeys, legs).select(
        "journey_id", "seq", "vehicle_id", "event_time", "latitude", "longitude",
        utc_date(F.col("start_time")).alias("start_day"),
    )


def journey_arrival_summary(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Per planned journey: arrived, kept tick count, and the first arrived tick's time and place."""
    t = rebuild_ticks(journeys, legs)
    per = t.groupBy("journey_id").agg(
        F.count(F.when(F.col("kept"), 1)).alias("kept_ticks"),
        F.min_by(
            F.struct("seq", "event_time", "latitude", "longitude"),
            F.when(F.col("seq") == F.col("arrival_seq"), F.col("seq")),
        ).alias("a"),
    )
    out = journeys.select("journey_id").join(per, "journey_id", "left")
    return out.select(
        "journey_id",
        F.col("a.seq").isNotNull().alias("arrived"),
        F.coalesce(F.col("kept_ticks"), F.lit(0)).cast("bigint").alias("kept_ticks"),
        F.col("a.seq").alias("arrival_seq"),
        F.col("a.event_time").alias("arrival_time"),
        F.col("a.latitude").alias("arrival_latitude"),
        F.col("a.longitude").alias("arrival_longitude"),
    )


def journey_distance(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Great-circle length of each journey's kept track from its origin, and its duration."""
    t = kept_ticks(journeys, legs)
    order = Window.partitionBy("journey_id").orderBy("seq")
    prev_lat = F.coalesce(F.lag("latitude").over(order), F.col("origin_latitude"))
    prev_lon = F.coalesce(F.lag("longitude").over(order), F.col("origin_longitude"))
    step = haversine_km(prev_lat, prev_lon, F.col("latitude"), F.col("longitude"))
    per = t.select("journey_id", "elapsed_s", step.alias("step_km")).groupBy("journey_id").agg(
        F.sum("step_km").alias("distance_km"), F.max("elapsed_s").alias("duration_s")
    )
    out = journeys.select("journey_id").join(per, "journey_id", "left")
    return out.select(
        "journey_id",
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.col("duration_s"), F.lit(0)).cast("bigint").alias("duration_s"),
    )


def journey_speed_profile(journeys: DataFrame, legs: DataFrame, limit_kmh: float = 250.0) -> DataFrame:
    """Per journey over its kept track: mean and top tick speed, and ticks faster than ``limit_kmh``.

    A tick's speed is its great-circle step over its gap; the mean is the
    track length over the elapsed time. Ticks without a gap have no speed.
    Journeys without kept ticks get zero ticks and null speeds.
    """
    t = kept_ticks(journeys, legs)
    order = Window.partitionBy("journey_id").orderBy("seq")
    prev_lat = F.coalesce(F.lag("latitude").over(order), F.col("origin_latitude"))
    prev_lon = F.coalesce(F.lag("longitude").over(order), F.col("origin_longitude"))
    step = haversine_km(prev_lat, prev_lon, F.col("latitude"), F.col("longitude"))
    t = t.select("journey_id", "elapsed_s", step.alias("km"),
                 F.when(F.col("gap_s") > 0, step / F.col("gap_s") * F.lit(3600.0)).alias("kmh"))
    per = t.groupBy("journey_id").agg(
        F.count(F.lit(1)).alias("ticks"), F.sum("km").alias("km"), F.max("elapsed_s").alias("s"),
        F.max("kmh").alias("max_tick_kmh"), F.count(F.when(F.col("kmh") > limit_kmh, 1)).alias("implausible_ticks"),
    )
    out = journeys.select("journey_id").join(per, "journey_id", "left")
    return out.select(
        "journey_id", F.coalesce(F.col("ticks"), F.lit(0)).cast("bigint").alias("ticks"),
        F.when(F.col("s") > 0, F.col("km") / F.col("s") * F.lit(3600.0)).alias("mean_kmh"), "max_tick_kmh",
        F.coalesce(F.col("implausible_ticks"), F.lit(0)).cast("bigint").alias("implausible_ticks"),
    )


def route_waypoints(journeys: DataFrame) -> DataFrame:
    """Evenly spaced planned waypoints k = 1..steps from origin to destination."""
    k = F.explode(F.sequence(F.lit(1), F.col("steps"))).alias("k")
    w = journeys.select("journey_id", "steps", "origin_latitude", "origin_longitude", "dest_latitude", "dest_longitude", k)
    lat = F.when(F.col("k") == F.col("steps"), F.col("dest_latitude")).otherwise(
        F.col("origin_latitude") + F.col("k") * (F.col("dest_latitude") - F.col("origin_latitude")) / F.col("steps")
    )
    lon = F.when(F.col("k") == F.col("steps"), F.col("dest_longitude")).otherwise(
        F.col("origin_longitude") + F.col("k") * (F.col("dest_longitude") - F.col("origin_longitude")) / F.col("steps")
    )
    return w.select("journey_id", F.col("k").cast("int").alias("k"), lat.alias("latitude"), lon.alias("longitude"))


def journey_plan_deviation(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Distance of each kept tick from the planned waypoint of the same step.

    Tick k is compared with waypoint k of the plan; ticks beyond the planned
    number of steps have no waypoint and get a null deviation.
    """
    t = kept_ticks(journeys, legs).select("journey_id", "seq", "latitude", "longitude")
    w = route_waypoints(journeys).select(
        "journey_id", F.col("k").cast("bigint").alias("seq"), F.col("latitude").alias("plan_latitude"),
        F.col("longitude").alias("plan_longitude"),
    )
    j = t.join(w, ["journey_id", "seq"], "left")
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("plan_latitude"), F.col("plan_longitude"))
    return j.select("journey_id", "seq", "latitude", "longitude", "plan_latitude", "plan_longitude", d.alias("deviation_km"))


def journey_messages(journeys: DataFrame, legs: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Five broker records per kept tick, one per topic, keyed by a repeatable record id.

    Keys derive from (topic, journey_id, seq), so replaying the same journeys
    yields the same keys and a keyed sink never stores a tick twice. Each
    record also carries ``start_day`` (UTC date of the journey start), the
    sink's partition next to the topic. Speed is
    the tick's great-circle distance over its gap, in km/h; other attributes
    come from ``defaults`` (make, model, year, fuel_type, vehicle_type,
    camera_id, snapshot, description) or stay null.

    The ticks are rebuilt and stored once; each feed is a projection of them.
    """
    t = kept_ticks(journeys, legs)
    order = Window.partitionBy("journey_id").orderBy("seq")
    prev_lat = F.coalesce(F.lag("latitude").over(order), F.col("origin_latitude"))
    prev_lon = F.coalesce(F.lag("longitude").over(order), F.col("origin_longitude"))
    km = haversine_km(prev_lat, prev_lon, F.col("latitude"), F.col("longitude"))
    speed = F.when(F.col("gap_s") > 0, km / F.col("gap_s") * F.lit(3600.0))
    ticks = materialize(t.select("journey_id", "seq", "vehicle_id", "event_time", "latitude", "longitude", speed.alias("speed"),
                                 utc_date(F.col("start_time")).alias("start_day")))
    ticks = fill_defaults(ticks, {"vehicle_type": "private", **(defaults or {})})
    feeds = split_feeds(ticks, ("journey_id", "seq"), keep=("journey_id", "seq", "latitude", "longitude", "start_day"))
    records = [
        rows.select(F.lit(topic).alias("topic"), "journey_id", "seq", "vehicle_id", "event_time", "latitude", "longitude",
                    F.col("id").alias("key"), message_json(topic).alias("value"), "start_day")
        for topic, rows in feeds.items()
    ]
    return reduce(DataFrame.unionByName, records)
