"""Declared schemas of the feeds, on the wire and inside the engine.

Two producers share five feed names with different fields: the *flat* family
(HTTP records and their CSV archives) and the *message* family (broker
records of the journey publisher). Inside the engine names are snake_case,
``timestamp`` becomes ``event_time`` and a location is two columns.
"""

from __future__ import annotations

# Wire fields of the flat family, in the order the service writes them.
FLAT_WIRE_FIELDS = {
    "vehicle": ["id", "vehicle_id", "timestamp", "latitude", "longitude", "speed", "direction", "fuelType"],
    "gps": ["vehicle_id", "timestamp", "latitude", "longitude", "speed"],
    "traffic": ["camera_id", "timestamp", "vehicle_count", "latitude", "longitude"],
    "weather": ["timestamp", "temperature", "humidity", "wind_speed", "weather_condition"],
    "emergency": ["incident_id", "timestamp", "type", "latitude", "longitude", "status"],
}

# Source table of each flat feed.
FLAT_TABLES = {
    "vehicle": "vehicle_readings",
    "gps": "gps_fixes",
    "traffic": "traffic_counts",
    "emergency": "emergency_reports",
}

# Broker topic of each feed.
TOPICS = {
    "vehicle": "vehicle_data",
    "gps": "gps_data",
    "traffic": "traffic_data",
    "weather": "weather_data",
    "emergency": "emergency_data",
}

# Message-family layouts: (wire field, engine column, JSON kind). ``location``
# is the pair [latitude, longitude]; ``timestamp`` becomes ``event_time``.
MESSAGE_FIELDS = {
    "vehicle_data": [
        ("id", "id", "string"),
        ("vehicle_id", "vehicle_id", "string"),
        ("timestamp", "event_time", "timestamp"),
        ("location", None, "location"),
        ("speed", "speed", "double"),
        ("direction", "direction", "string"),
        ("make", "make", "string"),
        ("model", "model", "string"),
        ("year", "year", "int"),
        ("fuelType", "fuel_type", "string"),
    ],
    "gps_data": [
        ("id", "id", "string"),
        ("vehicle_id", "vehicle_id", "string"),
        ("timestamp", "event_time", "timestamp"),
        ("speed", "speed", "double"),
        ("direction", "direction", "string"),
        ("vehicleType", "vehicle_type", "string"),
    ],
    "traffic_data": [
        ("id", "id", "string"),
        ("vehicle_id", "vehicle_id", "string"),
        ("camera_id", "camera_id", "string"),
        ("timestamp", "event_time", "timestamp"),
        ("location", None, "location"),
        ("snapshot", "snapshot", "string"),
    ],
    "weather_data": [
        ("id", "id", "string"),
        ("vehicle_id", "vehicle_id", "string"),
        ("timestamp", "event_time", "timestamp"),
        ("location", None, "location"),
        ("temperature", "temperature", "double"),
        ("weatherCondition", "weather_condition", "string"),
        ("precipitation", "precipitation", "double"),
        ("windSpeed", "wind_speed", "double"),
        ("humidity", "humidity", "int"),
        ("airQualityIndex", "air_quality_index", "double"),
    ],
    "emergency_data": [
        ("id", "id", "string"),
        ("vehicle_id", "vehicle_id", "string"),
        ("incidentId", "incident_id", "string"),
        ("type", "incident_type", "string"),
        ("timestamp", "event_time", "timestamp"),
        ("location", None, "location"),
        ("status", "status", "string"),
        ("description", "description", "string"),
    ],
}

# Values a publisher fills in when the record does not carry them.
MESSAGE_DEFAULTS = {
    "gps_data": {"vehicle_type": "private"},
}

# Field of each flat feed that names the source of a record.
SOURCE_IDS = {"vehicle": "id", "gps": "vehicle_id", "traffic": "camera_id", "weather": "id", "emergency": "incident_id"}

# Header lines of the two weather archive layouts.
WEATHER_MESSAGE_HEADER = "id,vehicle_id,location,timestamp,temperature,weatherCondition,precipitation,windSpeed,humidity,airQualityIndex"
WEATHER_FLAT_HEADER = "timestamp,temperature,humidity,wind_speed,weather_condition"

# Fuel types the classifiers predict, in code order (alphabetical).
FUEL_TYPES = ["Diesel", "Electric", "Hybrid", "Petrol"]

# Incident status progression, earliest first.
STATUS_ORDER = ["Reported", "In Progress", "Resolved"]

# Broker record layout.
BROKER_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, broker_time timestamp"
