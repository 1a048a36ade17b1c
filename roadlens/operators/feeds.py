"""Typing, cleaning and encoding of the flat feeds.

Flat records arrive from the HTTP service as rows with wire names and event
time as ISO text. These transforms give them declared types and engine names,
remove exact repeats, derive repeatable ids, and encode them as broker records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.ids import content_uuid, uuid_from_text
from roadlens.functions.numeric import narrow_float
from roadlens.functions.timefmt import iso_text, parse_event_time, utc_wall_clock
from roadlens.schemas import FLAT_WIRE_FIELDS, MESSAGE_FIELDS, TOPICS


def typed_vehicle_readings(vehicle: DataFrame) -> DataFrame:
    """Flat vehicle feed with parsed event time, speed narrowed to float and snake_case names.

    One row per input row; values are otherwise copied as stored.
    """
    return vehicle.select(
        "id",
        "vehicle_id",
        parse_event_time("timestamp").alias("event_time"),
        "latitude",
        "longitude",
        narrow_float("speed").alias("speed"),
        "direction",
        F.col("fuelType").alias("fuel_type"),
        "received_at",
    )


def dedupe_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key. Callers use it where rows sharing a key are copies."""
    return df.dropDuplicates(keys)


def iso_event_times(vehicle: DataFrame) -> DataFrame:
    """Per distinct record id: the parsed event time and its six-digit ISO text."""
    base = vehicle.select("id", parse_event_time("timestamp").alias("event_time")).dropDuplicates(["id"])
    return base.select("id", "event_time", iso_text("event_time").alias("iso_text"))


def stable_record_ids(gps: DataFrame) -> DataFrame:
    """Add ``record_id``: a UUID-shaped id derived from the fix's wire content."""
    return gps.withColumn("record_id", content_uuid(*FLAT_WIRE_FIELDS["gps"]))


def _json_safe(df: DataFrame, cols: list[str]) -> list[Column]:
    """Wire columns ready for JSON: non-finite doubles become null."""
    types = dict(df.dtypes)
    out = []
    for c in cols:
        col = F.col(c)
        if types[c] in ("double", "float"):
            col = F.when(F.isnan(col) | (F.abs(col) == float("inf")), F.lit(None)).otherwise(col)
        out.append(col.alias(c))
    return out


def record_json(df: DataFrame, cols: list[str]) -> Column:
    """The row's ``cols`` as one JSON object, in order, with nulls written as null."""
    return F.to_json(F.struct(*_json_safe(df, cols)), {"ignoreNullFields": "false"})


def encode_vehicle_messages(vehicle: DataFrame) -> DataFrame:
    """Broker messages of the flat vehicle feed: key = record id, value = the record as JSON."""
    rows = vehicle.select(*FLAT_WIRE_FIELDS["vehicle"]).dropDuplicates(["id"])
    return rows.select(F.col("id").alias("key"), record_json(rows, FLAT_WIRE_FIELDS["vehicle"]).alias("value"))


def flat_feed_messages(df: DataFrame, feed: str, topic: str | None = None) -> DataFrame:
    """Encode one flat feed as ``(topic, key, value)`` records, one per input row.

    The key is the record's own id where it has one (vehicle ``id``, emergency
    ``incident_id``) and a content-derived UUID otherwise.
    """
    fields = FLAT_WIRE_FIELDS[feed]
    if feed == "vehicle":
        key = F.col("id")
    elif feed == "emergency":
        key = F.col("incident_id")
    else:
        key = content_uuid(*fields)
    return df.select(
        F.lit(topic or TOPICS[feed]).alias("topic"),
        key.alias("key"),
        record_json(df, fields).alias("value"),
    )


def publish_flat_feeds(feeds: dict[str, DataFrame], topics: dict[str, str] | None = None) -> DataFrame:
    """Encode several flat feeds into one record table; topic names can be overridden."""
    topics = topics or {}
    parts = [flat_feed_messages(df, feed, topics.get(feed)) for feed, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Supply absent attributes: nulls become the default, missing columns are added with it."""
    out = df
    for name, value in defaults.items():
        if name in df.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
        else:
            out = out.withColumn(name, F.lit(value))
    return out


def assign_ids(df: DataFrame, name: str = "id", keys: list[str] | None = None) -> DataFrame:
    """Give each row a UUID-shaped id: random, or repeatable from the content of ``keys``."""
    return df.withColumn(name, content_uuid(*keys) if keys else F.expr("uuid()"))


def location_pair(lat: str = "latitude", lon: str = "longitude") -> Column:
    """The wire pair ``[latitude, longitude]``, null without either."""
    return F.when(F.col(lat).isNotNull() | F.col(lon).isNotNull(), F.array(F.col(lat), F.col(lon)))


def locations_to_pair(df: DataFrame, lat: str = "latitude", lon: str = "longitude", out: str = "location") -> DataFrame:
    """Two coordinate columns to the wire pair ``[latitude, longitude]``."""
    return df.withColumn(out, location_pair(lat, lon)).drop(lat, lon)


def pair_to_locations(df: DataFrame, col: str = "location") -> DataFrame:
    """The wire pair back to two columns; a short or null pair gives nulls."""
    whole = F.size(F.col(col)) >= 2
    return df.withColumn("latitude", F.when(whole, F.col(col)[0])).withColumn(
        "longitude", F.when(whole, F.col(col)[1])
    ).drop(col)


def dict_text_to_locations(df: DataFrame, col: str = "location") -> DataFrame:
    """Location written as dict text ``{'latitude': x, 'longitude': y}`` to two columns."""
    loc = F.from_json(F.col(col), "latitude double, longitude double", {"allowSingleQuotes": "true"})
    return df.withColumn("_loc", loc).withColumn("latitude", F.col("_loc.latitude")).withColumn(
        "longitude", F.col("_loc.longitude")
    ).drop("_loc", col)


# Fields of each message feed taken from a wide tick row (engine names).
TICK_FEEDS = {
    "vehicle_data": ["vehicle_id", "event_time", "latitude", "longitude", "speed", "direction", "make", "model", "year", "fuel_type"],
    "gps_data": ["vehicle_id", "event_time", "speed", "direction", "vehicle_type"],
    "traffic_data": ["vehicle_id", "camera_id", "latitude", "longitude", "event_time", "snapshot"],
    "weather_data": ["vehicle_id", "latitude", "longitude", "event_time", "temperature", "weather_condition",
                     "precipitation", "wind_speed", "humidity", "air_quality_index"],
    "emergency_data": ["vehicle_id", "incident_id", "incident_type", "event_time", "latitude", "longitude", "status", "description"],
}


def split_feeds(ticks: DataFrame, id_keys: tuple[str, ...] = ("vehicle_id", "event_time"), keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Split wide tick rows into the five message feeds.

    Every feed keeps vehicle and time, all but GPS keep the position, and each
    record gets its own repeatable id from the tick key and the topic. Columns
    a tick lacks come out null. Columns ``keep`` of the ticks stay with every feed.
    """
    out = {}
    for topic, cols in TICK_FEEDS.items():
        sel = [F.col(c) if c in ticks.columns else F.lit(None).alias(c) for c in cols]
        key = F.concat_ws(":", F.lit(topic), *[F.col(k).cast("string") for k in id_keys])
        out[topic] = ticks.select(uuid_from_text(key).alias("id"), *sel, *[c for c in keep if c not in cols])
    return out


def message_json(topic: str) -> Column:
    """A row of a message feed as JSON text in the topic's layout; ``event_time`` is an instant, nulls are written."""

    def field(wire: str, name: str | None, kind: str) -> Column:
        if kind == "location":
            return location_pair()
        return iso_text(utc_wall_clock(name)) if kind == "timestamp" else F.col(name).cast(kind)

    fields = [field(*f).alias(f[0]) for f in MESSAGE_FIELDS[topic]]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
