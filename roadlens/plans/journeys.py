"""Journey jobs over ``journeys`` (plans) and ``journey_legs`` (movement log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.timefmt import utc_date, utc_wall_clock
from roadlens.operators import arrivals
from roadlens.operators import journeys as ops
from roadlens.session import run_dir
from roadlens.sources.sinks import append_new_keys, write_table
from roadlens.sources.tables import materialize, read_table

# Equivalent SQL (DuckDB dialect) for the clock rebuild and the planned waypoints.
REBUILD_EVENT_TIMES_SQL = """
WITH l AS (SELECT DISTINCT journey_id, seq, gap_s FROM journey_legs)
SELECT l.journey_id, l.seq,
       CAST(sum(coalesce(l.gap_s, 0)) OVER (PARTITION BY l.journey_id ORDER BY l.seq) AS BIGINT) AS elapsed_s,
       j.start_time + to_seconds(CAST(sum(coalesce(l.gap_s, 0)) OVER (PARTITION BY l.journey_id ORDER BY l.seq) AS BIGINT)) AS event_time
FROM l JOIN journeys j USING (journey_id)
"""

REBUILD_POSITIONS_SQL = """
WITH l AS (SELECT DISTINCT journey_id, seq, dlat, dlon FROM journey_legs)
SELECT l.journey_id, l.seq,
       CAST(CAST(j.origin_latitude AS DECIMAL(18,6))
            + sum(CAST(coalesce(l.dlat, 0) AS DECIMAL(18,6))) OVER (PARTITION BY l.journey_id ORDER BY l.seq) AS DOUBLE) AS latitude,
       CAST(CAST(j.origin_longitude AS DECIMAL(18,6))
            + sum(CAST(coalesce(l.dlon, 0) AS DECIMAL(18,6))) OVER (PARTITION BY l.journey_id ORDER BY l.seq) AS DOUBLE) AS longitude
FROM l JOIN journeys j USING (journey_id)
"""

JOURNEY_ARRIVAL_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT journey_id, seq, gap_s, dlat, dlon FROM journey_legs),
t AS (
  SELECT l.journey_id, l.seq, j.start_time, j.origin_latitude AS o_lat, j.origin_longitude AS o_lon,
         j.dest_latitude AS d_lat, j.dest_longitude AS d_lon,
         sum(coalesce(l.gap_s, 0)) OVER w AS elapsed,
         CAST(CAST(j.origin_latitude AS DECIMAL(18,6)) + sum(CAST(coalesce(l.dlat, 0) AS DECIMAL(18,6))) OVER w AS DOUBLE) AS lat,
         CAST(CAST(j.origin_longitude AS DECIMAL(18,6)) + sum(CAST(coalesce(l.dlon, 0) AS DECIMAL(18,6))) OVER w AS DOUBLE) AS lon
  FROM l JOIN journeys j USING (journey_id)
  WINDOW w AS (PARTITION BY l.journey_id ORDER BY l.seq)
),
a AS (
  SELECT *, ((lat - d_lat) * sign(d_lat - o_lat) >= 0 AND (lon - d_lon) * sign(d_lon - o_lon) >= 0) AS reached FROM t
),
f AS (SELECT journey_id, min(seq) FILTER (WHERE reached) AS arrival_seq FROM a GROUP BY journey_id),
g AS (
  SELECT a.journey_id,
         count(*) FILTER (WHERE f.arrival_seq IS NULL OR a.seq < f.arrival_seq) AS kept_ticks,
         max(CASE WHEN a.seq = f.arrival_seq THEN a.start_time + to_seconds(CAST(a.elapsed AS BIGINT)) END) AS arrival_time,
         max(CASE WHEN a.seq = f.arrival_seq THEN a.lat END) AS arrival_latitude,
         max(CASE WHEN a.seq = f.arrival_seq THEN a.lon END) AS arrival_longitude
  FROM a JOIN f USING (journey_id) GROUP BY a.journey_id
)
SELECT j.journey_id, coalesce(f.arrival_seq IS NOT NULL, false) AS arrived, coalesce(g.kept_ticks, 0) AS kept_ticks,
       f.arrival_seq, g.arrival_time, g.arrival_latitude, g.arrival_longitude
FROM journeys j LEFT JOIN f USING (journey_id) LEFT JOIN g USING (journey_id)
"""

JOURNEY_DISTANCE_SQL = """
WITH l AS (SELECT DISTINCT journey_id, seq, gap_s, dlat, dlon FROM journey_legs),
t AS (
  SELECT l.journey_id, l.seq, j.origin_latitude AS o_lat, j.origin_longitude AS o_lon,
         j.dest_latitude AS d_lat, j.dest_longitude AS d_lon,
         sum(coalesce(l.gap_s, 0)) OVER w AS elapsed,
         CAST(CAST(j.origin_latitude AS DECIMAL(18,6)) + sum(CAST(coalesce(l.dlat, 0) AS DECIMAL(18,6))) OVER w AS DOUBLE) AS lat,
         CAST(CAST(j.origin_longitude AS DECIMAL(18,6)) + sum(CAST(coalesce(l.dlon, 0) AS DECIMAL(18,6))) OVER w AS DOUBLE) AS lon
  FROM l JOIN journeys j USING (journey_id)
  WINDOW w AS (PARTITION BY l.journey_id ORDER BY l.seq)
),
a AS (
  SELECT *, ((lat - d_lat) * sign(d_lat - o_lat) >= 0 AND (lon - d_lon) * sign(d_lon - o_lon) >= 0) AS reached FROM t
),
k AS (
  SELECT a.*, coalesce(lag(lat) OVER p, o_lat) AS p_lat, coalesce(lag(lon) OVER p, o_lon) AS p_lon
  FROM a JOIN (SELECT journey_id, min(seq) FILTER (WHERE reached) AS arrival_seq FROM a GROUP BY journey_id) f USING (journey_id)
  WHERE f.arrival_seq IS NULL OR a.seq < f.arrival_seq
  WINDOW p AS (PARTITION BY a.journey_id ORDER BY a.seq)
),
d AS (
  SELECT journey_id, elapsed,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(lat - p_lat) / 2), 2)
             + cos(radians(p_lat)) * cos(radians(lat)) * pow(sin(radians(lon - p_lon) / 2), 2)))) AS step_km
  FROM k
)
SELECT j.journey_id, coalesce(sum(d.step_km), 0.0) AS distance_km, CAST(coalesce(max(d.elapsed), 0) AS BIGINT) AS duration_s
FROM journeys j LEFT JOIN d USING (journey_id) GROUP BY j.journey_id
"""

ROUTE_WAYPOINTS_SQL = """
SELECT journey_id, CAST(k AS INTEGER) AS k,
       CASE WHEN k = steps THEN dest_latitude ELSE origin_latitude + k * (dest_latitude - origin_latitude) / steps END AS latitude,
       CASE WHEN k = steps THEN dest_longitude ELSE origin_longitude + k * (dest_longitude - origin_longitude) / steps END AS longitude
FROM journeys, generate_series(1, steps) AS g(k)
"""


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "journeys"), read_table(spark, root, "journey_legs")


def rebuild_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Absolute event time of every leg from the journey's start time."""
    return ops.rebuild_event_times(*_inputs(spark, root))


def rebuild_positions(spark: SparkSession, root: str) -> DataFrame:
    """Dead-reckoned position of every leg."""
    return ops.rebuild_positions(*_inputs(spark, root))


def route_waypoints(spark: SparkSession, root: str) -> DataFrame:
    """Planned waypoints of every journey."""
    return ops.route_waypoints(read_table(spark, root, "journeys"))


def truncate_at_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt ticks before each journey's arrival."""
    return ops.truncate_at_arrival(*_inputs(spark, root))


def journey_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Arrival flag, kept ticks and arrival time and place per journey."""
    return ops.journey_arrival_summary(*_inputs(spark, root))


def journey_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle length and duration of each kept track."""
    return ops.journey_distance(*_inputs(spark, root))


def journey_plan_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every kept tick from its planned waypoint."""
    return ops.journey_plan_deviation(*_inputs(spark, root))


def journey_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and top tick speed of every journey, with ticks too fast to be real flagged."""
    return ops.journey_speed_profile(*_inputs(spark, root))


def write_journey_tracks(spark: SparkSession, journeys: DataFrame, legs: DataFrame, path: str) -> DataFrame:
    """Write the kept tracks partitioned by journey start day; return the written table."""
    write_table(ops.journey_tracks(journeys, legs), path, partition_by=["start_day"])
    return spark.read.parquet(path).select("journey_id", "seq", "vehicle_id", "event_time", "latitude", "longitude")


def journey_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every journey's track, write it as a table partitioned by start day, read it back."""
    return write_journey_tracks(spark, *_inputs(spark, root), f"{run_dir(spark, 'journey_tracks')}/tracks")


def publish_journey_messages(spark: SparkSession, journeys: DataFrame, legs: DataFrame, sink: str) -> DataFrame:
    """Publish five records per kept tick into a record folder partitioned by topic and start day.

    Keys are repeatable, so publishing the same journeys again appends nothing.
    Both the check for that and the reading back touch only the start days being
    published, a short list taken from ``journeys``. Returns the records of these
    journeys as stored in the sink.
    """
    records = ops.journey_messages(journeys, legs)
    days = [row.day for row in journeys.select(utc_date(F.col("start_time")).alias("day")).distinct().collect() if row.day]
    published = F.col("start_day").isin(days) | F.col("start_day").isNull()
    append_new_keys(spark, records, sink, ["topic", "key"], partition_by=["topic", "start_day"], within=published)
    stored = spark.read.schema(records.schema).parquet(sink).where(published).join(journeys.select("journey_id"), "journey_id", "left_semi")
    return stored.select(
        "topic", "journey_id", "seq", "vehicle_id", "event_time", "latitude", "longitude", "key", "value"
    )


def journey_message_publish(spark: SparkSession, root: str) -> DataFrame:
    """Replay every journey up to arrival and publish its five records per tick."""
    return publish_journey_messages(spark, *_inputs(spark, root), f"{run_dir(spark, 'journey_messages')}/records")


def predict_arrival_times(spark: SparkSession, root: str, test_from: str = "2026-03-20 00:00:00") -> DataFrame:
    """Seconds until arrival for every tick of journeys that start from ``test_from`` (UTC) on, learned from earlier ones."""
    ticks = materialize(arrivals.ticks_under_way(read_table(spark, root, "journeys"), read_table(spark, root, "journey_legs")))
    earlier = utc_wall_clock("start_time") < F.lit(test_from).cast("timestamp_ntz")
    path = f"{run_dir(spark, 'arrival_times')}/model"
    arrivals.fit_arrival_model(ticks.where(earlier), path)
    return arrivals.predict_remaining(ticks.where(~earlier), path).select("journey_id", "seq", "remaining_s", "predicted_s")
