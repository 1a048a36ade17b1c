"""Incident and vehicle-timeline jobs over the flat feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.timefmt import parse_event_time
from roadlens.operators import incidents as ops
from roadlens.operators.dispatch import nearest_vehicles
from roadlens.operators.sequences import asof_latest, sessionize
from roadlens.session import run_dir
from roadlens.sources.state_table import StateTable
from roadlens.sources.messages import decode_valid
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import read_table
from roadlens.plans.reports import ISO_EVENT_TIME_SQL

# Equivalent SQL (DuckDB dialect) for the resolution-time report.
INCIDENT_RESOLUTION_TIMES_SQL = """
WITH r AS (SELECT incident_id, status, {et} AS event_time FROM emergency_reports)
SELECT incident_id, min(event_time) AS first_report,
       min(CASE WHEN status = 'Resolved' THEN event_time END) AS resolved_at,
       (epoch_us(min(CASE WHEN status = 'Resolved' THEN event_time END)) - epoch_us(min(event_time))) / 60000000.0 AS minutes
FROM r WHERE event_time IS NOT NULL GROUP BY incident_id
HAVING min(CASE WHEN status = 'Resolved' THEN event_time END) IS NOT NULL
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

# Equivalent SQL (DuckDB dialect): the latest usable report of each incident.
INCIDENT_LATEST_STATUS_SQL = """
WITH u AS (
  SELECT *, {et} AS event_time,
         CASE status WHEN 'Reported' THEN 0 WHEN 'In Progress' THEN 1 WHEN 'Resolved' THEN 2 ELSE -1 END AS rk
  FROM (SELECT DISTINCT * FROM emergency_reports)
), w AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY event_time DESC, received_at DESC, rk DESC) AS rn,
         count(*) OVER (PARTITION BY incident_id) AS reports
  FROM u WHERE status IS NOT NULL AND event_time IS NOT NULL
)
SELECT incident_id, status, event_time, type, latitude, longitude, reports FROM w WHERE rn = 1
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

# Equivalent SQL (DuckDB dialect): consecutive status moves of each incident.
INCIDENT_STATUS_TRANSITIONS_SQL = """
WITH u AS (
  SELECT *, {et} AS event_time,
         CASE status WHEN 'Reported' THEN 0 WHEN 'In Progress' THEN 1 WHEN 'Resolved' THEN 2 ELSE -1 END AS rk
  FROM (SELECT DISTINCT * FROM emergency_reports)
), w AS (
  SELECT type, status, rk,
         lag(status) OVER (PARTITION BY incident_id ORDER BY event_time, received_at, rk) AS prev,
         lag(rk) OVER (PARTITION BY incident_id ORDER BY event_time, received_at, rk) AS prev_rk
  FROM u WHERE status IS NOT NULL AND event_time IS NOT NULL
)
SELECT type, prev AS from_status, status AS to_status, count(*) AS transitions, bool_or(rk < prev_rk) AS backward
FROM w WHERE prev IS NOT NULL AND prev <> status GROUP BY 1, 2, 3
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

# Equivalent SQL (DuckDB dialect): sessions by a plain per-vehicle window.
VEHICLE_GPS_SESSIONS_SQL = """
WITH f AS (
  SELECT vehicle_id, speed, {et} AS event_time FROM (SELECT DISTINCT * FROM gps_fixes)
), l AS (
  SELECT *, lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS prev FROM f WHERE event_time IS NOT NULL
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY vehicle_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
  FROM l
)
SELECT vehicle_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS fixes, avg(speed) AS avg_speed
FROM s GROUP BY vehicle_id, sid
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

# Equivalent SQL (DuckDB dialect): the as-of match by brute force over each vehicle's fixes.
READING_GPS_ASOF_SQL = """
WITH r AS (
  SELECT DISTINCT id, vehicle_id, {et} AS event_time FROM vehicle_readings
), g AS (
  SELECT vehicle_id, {et} AS gps_time, latitude, longitude, speed FROM gps_fixes
), c AS (
  SELECT r.id, r.vehicle_id, r.event_time, g.gps_time, g.latitude, g.longitude, g.speed,
         row_number() OVER (PARTITION BY r.id ORDER BY g.gps_time DESC NULLS LAST, g.speed DESC NULLS LAST,
                            g.latitude DESC NULLS LAST, g.longitude DESC NULLS LAST) AS rn
  FROM r LEFT JOIN g ON r.vehicle_id = g.vehicle_id AND g.gps_time IS NOT NULL AND g.gps_time <= r.event_time
  WHERE r.event_time IS NOT NULL
)
SELECT id, vehicle_id, event_time, gps_time, latitude AS gps_latitude, longitude AS gps_longitude, speed AS gps_speed
FROM c WHERE rn = 1
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))


def incident_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from first report to first 'Resolved' report, per resolved incident."""
    return ops.incident_resolution_times(read_table(spark, root, "emergency_reports"))


def incident_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status moves per incident type, with backward moves flagged."""
    return ops.incident_status_transitions(read_table(spark, root, "emergency_reports"))


def incidents_near_cameras(spark: SparkSession, root: str) -> DataFrame:
    """Incident and camera pairs within 2 km."""
    return ops.incidents_near_cameras(read_table(spark, root, "emergency_reports"), read_table(spark, root, "traffic_counts"))


def merge_incident_reports(spark: SparkSession, emergency: DataFrame, state_path: str) -> DataFrame:
    """Merge status reports into the incident tables under ``state_path``; return the new state rows.

    New incidents are inserted and changed ones updated; merging the same
    reports again leaves the result unchanged. ``states`` holds each incident's
    winning report and ``reports`` the ids of all reports, which are counted on reading.
    """
    reports = ops.usable_reports(emergency)
    states = StateTable(spark, f"{state_path}/states", ops.merge_states)
    states.merge(ops.incident_states(reports))
    seen = StateTable(spark, f"{state_path}/reports", DataFrame.distinct)
    seen.merge(reports.select("incident_id", "report_key").distinct())
    counts = seen.read().groupBy(F.col("incident_id").alias("counted_id")).agg(F.count(F.lit(1)).alias("reports"))
    return ops.state_rows(states.read().join(counts, F.col("incident_id").eqNullSafe(F.col("counted_id"))))


def incident_latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every incident's current state into a state table and return it."""
    path = f"{run_dir(spark, 'incident_state')}/state"
    return merge_incident_reports(spark, read_table(spark, root, "emergency_reports"), path)


def vehicle_gps_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Driving sessions per vehicle: fixes separated by more than ``gap_minutes`` start a new one."""
    gps = read_table(spark, root, "gps_fixes")
    fixes = gps.withColumn("event_time", parse_event_time("timestamp")).where(F.col("event_time").isNotNull())
    # Exact repeats count once; they are dropped on the session shuffle itself.
    s = sessionize(fixes, "vehicle_id", "event_time", gap_minutes * 60, dedupe=True)
    return s.groupBy("vehicle_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("fixes"), F.avg("speed").alias("avg_speed")
    )


def reading_gps_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle reading with the same vehicle's latest GPS fix at or before its event time."""
    readings = (
        read_table(spark, root, "vehicle_readings")
        .select("id", "vehicle_id", parse_event_time("timestamp").alias("event_time"))
        .dropDuplicates(["id"])
        .where(F.col("event_time").isNotNull())
    )
    fixes = read_table(spark, root, "gps_fixes").select(
        "vehicle_id", parse_event_time("timestamp").alias("event_time"), "latitude", "longitude", "speed"
    ).where(F.col("event_time").isNotNull())
    order = [F.col("speed").alias("speed"), F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude")]
    out = asof_latest(readings, fixes, "vehicle_id", "event_time", order, ["latitude", "longitude", "speed"])
    return out.select(
        "id", "vehicle_id", "event_time", F.col("r_time").alias("gps_time"), F.col("r_latitude").alias("gps_latitude"),
        F.col("r_longitude").alias("gps_longitude"), F.col("r_speed").alias("gps_speed"),
    )


def nearest_vehicles_to_incidents(spark: SparkSession, root: str) -> DataFrame:
    """The five vehicles nearest to each incident when it was first reported, for dispatchers to call."""
    feeds = [read_table(spark, root, "vehicle_readings"), read_table(spark, root, "gps_fixes")]
    return nearest_vehicles(read_table(spark, root, "emergency_reports"), feeds)


def merge_duplicate_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Incidents from emergency messages, each of which names a new one: messages near in space and time are merged.

    Writes the table ``incident_ids``, which maps every record id to its incident.
    """
    reports = decode_valid(read_table(spark, root, "telemetry_messages"), "emergency_data")
    told = F.col("incident_type").isNotNull() & (F.col("incident_type") != "None") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    reports = reports.where(told).select("id", "vehicle_id", "incident_type", "event_time", "latitude", "longitude").dropDuplicates(["id"])
    path = f"{run_dir(spark, 'merged_incidents')}/incident_ids"
    write_table(ops.merge_reports_of_one_incident(reports), path)
    return ops.merged_incidents(reports, spark.read.parquet(path))
