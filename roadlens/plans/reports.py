"""Report jobs over a folder of feed tables: ``job(spark, root) -> DataFrame``.

Each job reads the tables it needs from ``root`` and returns the report as a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import areas, forecast, summaries
from roadlens.operators.incidents import incident_positions
from roadlens.session import run_dir
from roadlens.sources.messages import decode_valid
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import materialize, read_table
from roadlens.sources.weather_csv import grid_records

# Equivalent SQL (DuckDB dialect, tables as views by name) stating what some
# reports return; tests compare the Spark jobs with it.

# Zoneless ISO event-time text to a timestamp, null for anything else.
ISO_EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
    "THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"
)

AVG_SPEED_BY_DIRECTION_SQL = """
SELECT direction, avg(CAST(speed AS FLOAT)) AS avg_speed
FROM vehicle_readings GROUP BY direction
"""

AVG_COUNT_BY_CAMERA_SQL = """
SELECT camera_id, avg(vehicle_count) AS avg_vehicle_count
FROM traffic_counts GROUP BY camera_id
"""

INCIDENTS_BY_STATUS_SQL = """
SELECT status, count(*) AS n FROM emergency_reports GROUP BY status
"""

GPS_DENSITY_GRID_SQL = """
SELECT CAST(floor(longitude) AS DOUBLE) AS longitude, CAST(floor(latitude) AS DOUBLE) AS latitude, count(*) AS n
FROM gps_fixes
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY 1, 2
"""

INCIDENT_TYPE_STATUS_ROLLUP_SQL = """
SELECT CASE GROUPING(type, status) WHEN 0 THEN 'type_status' WHEN 1 THEN 'type' ELSE 'total' END AS level,
       type, status, count(*) AS n
FROM emergency_reports GROUP BY ROLLUP (type, status)
"""

TOP_CAMERAS_BY_VOLUME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, camera_id) AS INTEGER) AS rank, camera_id, total
FROM (SELECT camera_id, CAST(sum(vehicle_count) AS BIGINT) AS total FROM traffic_counts GROUP BY camera_id)
ORDER BY rank LIMIT 20
"""

VEHICLE_DAILY_SUMMARY_SQL = """
WITH r AS (
  SELECT vehicle_id, speed, {et} AS event_time FROM (SELECT DISTINCT * FROM vehicle_readings)
)
SELECT vehicle_id, CAST(event_time AS DATE) AS day, count(*) AS readings,
       avg(CASE WHEN NOT isnan(speed) THEN speed END) AS avg_speed,
       max(CASE WHEN NOT isnan(speed) THEN speed END) AS max_speed,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM r WHERE event_time IS NOT NULL GROUP BY 1, 2
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

HOURLY_SPEED_BY_DIRECTION_SQL = """
WITH r AS (
  SELECT direction, speed, {et} AS event_time FROM (SELECT DISTINCT * FROM vehicle_readings)
)
SELECT date_trunc('hour', event_time) AS hour_start, direction, count(*) AS readings,
       avg(CAST(speed AS FLOAT)) AS avg_speed
FROM r WHERE event_time IS NOT NULL GROUP BY 1, 2
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

CAMERA_SLIDING_VOLUME_SQL = """
WITH t AS (
  SELECT camera_id, vehicle_count, {et} AS event_time FROM traffic_counts
), s AS (
  SELECT camera_id, vehicle_count,
         time_bucket(INTERVAL 15 MINUTE, event_time) - INTERVAL (15 * k) MINUTE AS window_start
  FROM t, (SELECT unnest([0, 1, 2, 3]) AS k)
  WHERE event_time IS NOT NULL AND vehicle_count IS NOT NULL
)
SELECT camera_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(sum(vehicle_count) AS BIGINT) AS total, count(*) AS readings
FROM s GROUP BY 1, 2
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

SPEED_AND_CAMERA_REPORT_SQL = """
SELECT 'avg_speed_by_direction' AS panel, direction AS group_key, avg(CAST(speed AS FLOAT)) AS value
FROM vehicle_readings GROUP BY direction
UNION ALL
SELECT 'avg_vehicle_count_by_camera' AS panel, camera_id AS group_key, avg(vehicle_count) AS value
FROM traffic_counts GROUP BY camera_id
"""

CAMERA_RUSH_HOUR_PROFILE_SQL = """
WITH t AS (SELECT camera_id, vehicle_count, {et} AS event_time FROM traffic_counts)
SELECT camera_id, CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS readings,
       CAST(sum(vehicle_count) AS BIGINT) AS total, sum(vehicle_count) / count(*) AS avg_count
FROM t WHERE event_time IS NOT NULL AND vehicle_count IS NOT NULL GROUP BY 1, 2
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

CAMERA_HOURLY_VOLUME_SQL = """
WITH t AS (SELECT camera_id, vehicle_count, {et} AS event_time FROM traffic_counts)
SELECT camera_id, date_trunc('hour', event_time) AS hour_start, CAST(sum(vehicle_count) AS BIGINT) AS total,
       count(*) AS readings, sum(vehicle_count) / count(*) AS avg_count
FROM t WHERE event_time IS NOT NULL AND vehicle_count IS NOT NULL GROUP BY 1, 2
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))


def avg_speed_by_direction(spark: SparkSession, root: str) -> DataFrame:
    """Mean float-narrowed speed per compass direction over the flat vehicle feed."""
    return summaries.avg_speed_by_direction(read_table(spark, root, "vehicle_readings"))


def avg_count_by_camera(spark: SparkSession, root: str) -> DataFrame:
    """Mean vehicles seen per traffic camera."""
    return summaries.avg_count_by_camera(read_table(spark, root, "traffic_counts"))


def incidents_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Emergency report rows per status."""
    return summaries.incidents_by_status(read_table(spark, root, "emergency_reports"))


def temperature_humidity_grid(spark: SparkSession, root: str) -> DataFrame:
    """Weather archive records (both layouts) per 5-degree x 10-point cell."""
    return summaries.temperature_humidity_grid(grid_records(read_table(spark, root, "weather_csv_lines")))


def gps_density_grid(spark: SparkSession, root: str) -> DataFrame:
    """GPS fixes per one-degree cell."""
    return summaries.gps_density_grid(read_table(spark, root, "gps_fixes"))


def write_speed_and_camera_report(spark: SparkSession, vehicle: DataFrame, traffic: DataFrame, target: str) -> DataFrame:
    """Write each batch panel to its own table under ``target`` and return both as one long table."""
    speed = summaries.avg_speed_by_direction(vehicle)
    count = summaries.avg_count_by_camera(traffic)
    write_table(speed, f"{target}/avg_speed_by_direction")
    write_table(count, f"{target}/avg_vehicle_count_by_camera")
    return spark.read.parquet(f"{target}/avg_speed_by_direction").select(
        F.lit("avg_speed_by_direction").alias("panel"), F.col("direction").alias("group_key"), F.col("avg_speed").alias("value")
    ).unionByName(
        spark.read.parquet(f"{target}/avg_vehicle_count_by_camera").select(
            F.lit("avg_vehicle_count_by_camera").alias("panel"), F.col("camera_id").alias("group_key"),
            F.col("avg_vehicle_count").alias("value"),
        )
    )


def speed_and_camera_report(spark: SparkSession, root: str) -> DataFrame:
    """Average speed per direction and average vehicles per camera, each panel written as a table."""
    return write_speed_and_camera_report(
        spark, read_table(spark, root, "vehicle_readings"), read_table(spark, root, "traffic_counts"),
        f"{run_dir(spark, 'batch_report')}/panels",
    )


def vehicle_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and event day: readings, mean and max speed, first and last time."""
    return summaries.vehicle_daily_summary(read_table(spark, root, "vehicle_readings"))


def hourly_speed_by_direction(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per direction per event-time hour."""
    return summaries.hourly_speed_by_direction(read_table(spark, root, "vehicle_readings"))


def incident_type_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Report counts by type and status with subtotals and a grand total."""
    return summaries.incident_type_status_rollup(read_table(spark, root, "emergency_reports"))


def camera_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles seen per camera per event-time hour."""
    return summaries.camera_hourly_volume(read_table(spark, root, "traffic_counts"))


def camera_rush_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles seen per camera and hour of day."""
    return summaries.camera_rush_hour_profile(read_table(spark, root, "traffic_counts"))


def camera_sliding_volume(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles seen per camera in one-hour windows sliding by 15 minutes."""
    return summaries.camera_sliding_volume(read_table(spark, root, "traffic_counts"))


def top_cameras_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """The 20 busiest cameras by total vehicles seen."""
    return summaries.top_cameras_by_volume(read_table(spark, root, "traffic_counts"))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50 and p90 of speed per direction."""
    return summaries.approx_speed_quantiles(read_table(spark, root, "vehicle_readings"))


def approx_distinct_vehicles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vehicles per event day over the vehicle and GPS feeds."""
    return summaries.approx_distinct_vehicles_per_day(
        read_table(spark, root, "vehicle_readings"), read_table(spark, root, "gps_fixes")
    )


def forecast_camera_volume(spark: SparkSession, root: str, test_from: str = "2026-03-23 00:00:00") -> DataFrame:
    """Forecast vehicles per camera and hour from ``test_from`` on, learning from earlier hours, beside what was seen."""
    hours = materialize(forecast.camera_hours(read_table(spark, root, "traffic_counts")))
    split = F.lit(test_from).cast("timestamp_ntz")
    path = f"{run_dir(spark, 'camera_forecast')}/model"
    forecast.fit_camera_forecast(hours.where(F.col("hour_start") < split), path)
    return forecast.forecast_camera_hours(spark, path, hours.where(F.col("hour_start") >= split))


def origin_destination_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips, vehicles and mean duration between one-degree areas, from vehicle messages."""
    records = decode_valid(read_table(spark, root, "telemetry_messages"), "vehicle_data").dropDuplicates(["id"])
    located = records.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return areas.origin_destinations(located.select("id", "vehicle_id", "event_time", "latitude", "longitude"))


def incident_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Where emergency incidents cluster more than chance explains, per quarter-degree cell of the region."""
    return areas.incident_hotspots(spark, incident_positions(read_table(spark, root, "emergency_reports")))


def publish_open_readings(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle readings as open data: groups of time and place coarse enough that five vehicles share each.

    Writes the published groups and, as table ``withheld``, the number of readings that no level could publish.
    """
    path = run_dir(spark, "open_readings")
    left = materialize(areas.traffic_by_vehicle(read_table(spark, root, "vehicle_readings")))
    for level in range(1, len(areas.LEVELS) + 1):
        groups, left = areas.publishable_groups(left, level)
        write_table(groups, f"{path}/published", mode="append")
        left = materialize(left)
    write_table(left.agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("readings")), f"{path}/withheld")
    return spark.read.parquet(f"{path}/published")
