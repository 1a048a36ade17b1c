"""Jobs over the broker records table ``telemetry_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import messages as ops
from roadlens.operators.registry import vehicle_registry
from roadlens.session import run_dir
from roadlens.sources import messages as msgs
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import read_table

TABLE = "telemetry_messages"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def vehicle_messages_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed vehicle feed decoded from vehicle_data records, one row per record id."""
    return msgs.decode_topic(_records(spark, root), "vehicle_data")


def gps_messages_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed GPS feed from gps_data records; a missing vehicle type becomes 'private'."""
    return msgs.decode_topic(_records(spark, root), "gps_data")


def traffic_messages_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed camera sightings from traffic_data records; snapshots pass through unchanged."""
    return msgs.decode_topic(_records(spark, root), "traffic_data")


def weather_messages_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed weather feed from weather_data records."""
    return msgs.decode_topic(_records(spark, root), "weather_data")


def emergency_messages_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed incident feed from emergency_data records; the type text 'None' stays text."""
    return msgs.decode_topic(_records(spark, root), "emergency_data")


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be decoded, with the reason, for the quarantine table."""
    return msgs.malformed(_records(spark, root))


def reassemble_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Wide tick rows rebuilt from the five topics."""
    return ops.reassemble_ticks(_records(spark, root))


def message_vehicle_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per-vehicle track summary from vehicle_data records."""
    return ops.message_vehicle_tracks(_records(spark, root))


def weather_condition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per weather condition: record count and mean measures."""
    return ops.weather_condition_stats(_records(spark, root))


def round_weather_measures(spark: SparkSession, root: str) -> DataFrame:
    """Decoded weather measures rounded to two decimals."""
    return ops.round_weather_measures(_records(spark, root))


def broker_lag_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day: valid records, late records and the largest broker lag."""
    return ops.broker_lag_by_topic(_records(spark, root))


def camera_flow_network(spark: SparkSession, root: str) -> DataFrame:
    """Moves and mean travel time for each pair of cameras that vehicles pass in turn."""
    return ops.camera_flows(_records(spark, root))


def speed_by_weather(spark: SparkSession, root: str) -> DataFrame:
    """Whether vehicles drive slower than usual in each weather condition."""
    return ops.speed_by_weather(_records(spark, root))


def message_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that each topic's records carry, and since when."""
    return ops.message_schema(_records(spark, root))


def build_vehicle_registry(spark: SparkSession, root: str) -> DataFrame:
    """Write the registry of all vehicles seen in any feed and return it."""
    feeds = [read_table(spark, root, name) for name in ("vehicle_readings", "gps_fixes", TABLE, "journeys")]
    path = f"{run_dir(spark, 'vehicle_registry')}/vehicles"
    write_table(vehicle_registry(*feeds), path)
    return spark.read.parquet(path)
