"""Dashboard panels and report aggregates over the feeds.

Every aggregate here is a hash aggregation with a map-side partial step, so a
hot group (the shared default vehicle, the busiest camera) is reduced inside
each task before the shuffle and never lands on one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.numeric import narrow_float
from roadlens.functions.timefmt import parse_event_time


def avg_speed_by_direction(vehicle: DataFrame) -> DataFrame:
    """Mean speed per direction as stored; speed is narrowed to float first.

    Null speeds are skipped, a NaN speed makes its group NaN, null direction is a group.
    """
    return vehicle.groupBy("direction").agg(F.avg(narrow_float("speed")).alias("avg_speed"))


def avg_count_by_camera(traffic: DataFrame) -> DataFrame:
    """Mean vehicles seen per camera (count cast to int, nulls skipped, -1 kept)."""
    return traffic.groupBy("camera_id").agg(F.avg(F.col("vehicle_count").cast("int")).alias("avg_vehicle_count"))


def incidents_by_status(emergency: DataFrame) -> DataFrame:
    """Report rows per status (not distinct incidents)."""
    return emergency.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def grid_counts(df: DataFrame, x: str, y: str, x_width: float | None, y_width: float | None) -> DataFrame:
    """Count rows per cell of a regular grid, each cell labelled by its lower edges.

    A width of None groups on the raw values of that axis (every distinct
    point is its own cell). Rows with a null or NaN coordinate are left out.
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    ok = xv.isNotNull() & yv.isNotNull() & ~F.isnan(xv) & ~F.isnan(yv)

    def cell(v, width):
        if width is None:
            return v
        return (F.floor(v / F.lit(float(width))) * F.lit(float(width))).cast("double")

    return df.where(ok).groupBy(cell(xv, x_width).alias(x), cell(yv, y_width).alias(y)).agg(F.count(F.lit(1)).alias("n"))


def temperature_humidity_grid(weather: DataFrame, bins: tuple[float, float] | None = (5, 10)) -> DataFrame:
    """Weather records per temperature x humidity cell (default 5 degrees by 10 points; None: raw values)."""
    return grid_counts(weather, "temperature", "humidity", *(bins or (None, None)))


def gps_density_grid(gps: DataFrame, bins: tuple[float, float] | None = (1, 1)) -> DataFrame:
    """GPS fixes per longitude x latitude cell (default one degree; None: raw values)."""
    return grid_counts(gps, "longitude", "latitude", *(bins or (None, None)))


def speed_and_camera_report(vehicle: DataFrame, traffic: DataFrame) -> DataFrame:
    """Both batch panels in one long table ``(panel, group_key, value)``."""
    speed = avg_speed_by_direction(vehicle).select(
        F.lit("avg_speed_by_direction").alias("panel"), F.col("direction").alias("group_key"), F.col("avg_speed").alias("value")
    )
    count = avg_count_by_camera(traffic).select(
        F.lit("avg_vehicle_count_by_camera").alias("panel"), F.col("camera_id").alias("group_key"), F.col("avg_vehicle_count").alias("value")
    )
    return speed.unionByName(count)


def _finite(c: str):
    v = F.col(c)
    return F.when(v.isNotNull() & ~F.isnan(v), v)


def vehicle_daily_summary(vehicle: DataFrame) -> DataFrame:
    """Per vehicle and event day over distinct records: readings, speed stats, first and last time."""
    rows = (
        vehicle.select("id", "vehicle_id", "speed", parse_event_time("timestamp").alias("event_time"))
        .dropDuplicates(["id"])
        .where(F.col("event_time").isNotNull())
    )
    return rows.groupBy("vehicle_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(_finite("speed")).alias("avg_speed"),
        F.max(_finite("speed")).alias("max_speed"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def hourly_speed_by_direction(vehicle: DataFrame) -> DataFrame:
    """Mean float-narrowed speed per direction and clock hour of event time, distinct records."""
    rows = (
        vehicle.select("id", "direction", "speed", parse_event_time("timestamp").alias("event_time"))
        .dropDuplicates(["id"])
        .where(F.col("event_time").isNotNull())
    )
    return rows.groupBy(F.window("event_time", "1 hour").start.alias("hour_start"), "direction").agg(
        F.count(F.lit(1)).alias("readings"), F.avg(narrow_float("speed")).alias("avg_speed")
    )


def incident_type_status_rollup(emergency: DataFrame) -> DataFrame:
    """Report counts by (type, status), subtotals per type and a grand total, with a level label."""
    g = emergency.rollup("type", "status").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "type_status").when(F.col("_g") == 1, "type").otherwise("total")
    return g.select(level.alias("level"), "type", "status", "n")


def _traffic_with_time(traffic: DataFrame) -> DataFrame:
    return traffic.select("camera_id", "vehicle_count", parse_event_time("timestamp").alias("event_time")).where(
        F.col("event_time").isNotNull() & F.col("vehicle_count").isNotNull()
    )


def camera_hourly_volume(traffic: DataFrame) -> DataFrame:
    """Vehicles seen per camera per tumbling event-time hour."""
    rows = _traffic_with_time(traffic)
    g = rows.groupBy("camera_id", F.window("event_time", "1 hour").start.alias("hour_start")).agg(
        F.sum("vehicle_count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("readings")
    )
    return g.withColumn("avg_count", F.col("total") / F.col("readings"))


def camera_rush_hour_profile(traffic: DataFrame) -> DataFrame:
    """Vehicles seen per camera and hour of day (0-23) of event time, over all days."""
    rows = _traffic_with_time(traffic)
    g = rows.groupBy("camera_id", F.hour("event_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vehicle_count").cast("bigint").alias("total")
    )
    return g.withColumn("avg_count", F.col("total") / F.col("readings"))


def camera_sliding_volume(traffic: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Vehicles seen per camera in sliding event-time windows (default 1 hour every 15 minutes)."""
    rows = _traffic_with_time(traffic)
    w = F.window("event_time", length, slide)
    return rows.groupBy("camera_id", w.alias("w")).agg(
        F.sum("vehicle_count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("readings")
    ).select("camera_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "readings")


def top_cameras_by_volume(traffic: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cameras with the largest total vehicles seen, ranked 1..k (ties by camera id)."""
    totals = traffic.groupBy("camera_id").agg(F.sum("vehicle_count").cast("bigint").alias("total"))
    # orderBy + limit plans as a distributed top-k: each task keeps k rows.
    top = totals.orderBy(F.col("total").desc_nulls_last(), F.col("camera_id").asc_nulls_last()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc_nulls_last(), F.col("camera_id").asc_nulls_last()))
    return top.select(rank.cast("int").alias("rank"), "camera_id", "total")


def approx_speed_quantiles(vehicle: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of speed per direction (rank error 1/accuracy)."""
    v = F.col("speed")
    rows = vehicle.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    g = rows.groupBy("direction").agg(q.alias("q"), F.count(F.lit(1)).alias("n"))
    return g.select("direction", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), "n")


def approx_distinct_vehicles_per_day(*feeds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicle ids per event day across feeds (HyperLogLog++)."""
    parts = [
        f.select("vehicle_id", parse_event_time("timestamp").alias("event_time")).where(F.col("event_time").isNotNull())
        for f in feeds
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles")
    )
