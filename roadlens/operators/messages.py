"""Analytics over decoded broker records of the journey publisher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.jsonfields import json_field
from roadlens.functions.timefmt import epoch_micros_ntz, parse_event_time
from roadlens.operators.sequences import with_next_record
from roadlens.sources.messages import decode_valid, typed_fields, with_document

# Columns each topic contributes to a reassembled tick: (source column, output column).
_TICK_PARTS = {
    "vehicle_data": [("latitude", "latitude"), ("longitude", "longitude"), ("speed", "speed")],
    "gps_data": [("speed", "gps_speed")],
    "traffic_data": [("camera_id", "camera_id")],
    "weather_data": [("temperature", "temperature"), ("weather_condition", "weather_condition")],
    "emergency_data": [("incident_type", "incident_type"), ("status", "incident_status")],
}

TICK_COLUMNS = [
    "vehicle_id", "event_time", "latitude", "longitude", "speed", "gps_speed", "camera_id",
    "temperature", "weather_condition", "incident_type", "incident_status",
]


def reassemble_ticks(messages: DataFrame) -> DataFrame:
    """One wide row per vehicle tick, joining the five topics on (vehicle_id, event_time).

    The records are scanned and parsed once; each topic's payload goes into its
    own struct column and one grouping on the tick key picks, per topic, the
    record with the smallest id. The whole reassembly is a single shuffle with
    map-side partial aggregation instead of a chain of five joins. Redelivered
    copies are identical and change nothing.
    """
    topics = list(_TICK_PARTS)
    parsed = with_document(messages.where(F.col("topic").isin(*topics)).select("topic", "value"))
    parsed = parsed.where(F.col("_reason").isNull())
    payloads = []
    for topic, pairs in _TICK_PARTS.items():
        fields = typed_fields(topic)
        body = F.struct(*[fields[src].alias(dst) for src, dst in pairs])
        payloads.append(F.when(F.col("topic") == topic, body).alias(f"p_{topic}"))
    common = typed_fields("vehicle_data")
    rows = parsed.select(common["vehicle_id"].alias("vehicle_id"), common["event_time"].alias("event_time"), common["id"].alias("id"), *payloads)
    aggs = [
        F.min_by(F.col(f"p_{t}"), F.when(F.col(f"p_{t}").isNotNull(), F.col("id"))).alias(f"t_{t}") for t in topics
    ]
    g = rows.groupBy("vehicle_id", "event_time").agg(*aggs).where(F.col("t_vehicle_data").isNotNull())
    cols = [F.col("vehicle_id"), F.col("event_time")]
    for topic, pairs in _TICK_PARTS.items():
        cols += [F.col(f"t_{topic}.{dst}").alias(dst) for _, dst in pairs]
    return g.select(*cols).select(*TICK_COLUMNS)


def message_vehicle_tracks(messages: DataFrame) -> DataFrame:
    """Per vehicle in decoded vehicle records: ticks, first and last time and position, mean speed."""
    v = decode_valid(messages, "vehicle_data").dropDuplicates(["id"])
    pos = F.struct(F.col("latitude"), F.col("longitude"))
    first_key = F.struct(F.col("event_time"), F.col("id"))
    last_key = F.struct((-epoch_micros_ntz("event_time")).alias("t"), F.col("id"))
    g = v.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.min_by(pos, first_key).alias("first"),
        F.min_by(pos, last_key).alias("last"),
        F.avg("speed").alias("avg_speed"),
    )
    return g.select(
        "vehicle_id", "ticks", "first_time", "last_time",
        F.col("first.latitude").alias("first_latitude"), F.col("first.longitude").alias("first_longitude"),
        F.col("last.latitude").alias("last_latitude"), F.col("last.longitude").alias("last_longitude"),
        "avg_speed",
    )


def weather_condition_stats(messages: DataFrame) -> DataFrame:
    """Per weather condition in decoded weather records: count and the mean of each measure."""
    w = decode_valid(messages, "weather_data").dropDuplicates(["id"])
    return w.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("precipitation").alias("avg_precipitation"),
        F.avg("wind_speed").alias("avg_wind_speed"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("air_quality_index").alias("avg_air_quality_index"),
    )


def round_weather_measures(messages: DataFrame, scale: int = 2) -> DataFrame:
    """Decoded weather records with temperature, precipitation and wind speed rounded half away from zero."""
    w = decode_valid(messages, "weather_data").dropDuplicates(["id"])
    return w.select(
        "id",
        F.round("temperature", scale).alias("temperature"),
        F.round("precipitation", scale).alias("precipitation"),
        F.round("wind_speed", scale).alias("wind_speed"),
    )


def broker_lag_by_topic(messages: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per topic and event day: valid records, how many reached the broker late, and the largest lag."""
    parsed = with_document(messages.select("topic", "value", "broker_time")).where(F.col("_reason").isNull())
    rows = parsed.select(
        "topic", "broker_time", parse_event_time(json_field(F.col("_doc"), "$.timestamp", "string")).alias("event_time")
    )
    lag = (F.unix_micros("broker_time") - epoch_micros_ntz("event_time")) / F.lit(1e6)
    rows = rows.withColumn("lag_s", lag)
    return rows.groupBy("topic", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag_s") > late_after_s, 1)).alias("late"),
        F.max("lag_s").alias("max_lag_s"),
    )


def camera_flows(messages: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Moves between cameras: per ordered pair, how often vehicles pass one and then the other, and their mean time.

    A move is a sighting and the vehicle's next one, at another camera and at most ``within_minutes`` later.
    """
    seen = decode_valid(messages, "traffic_data").select("id", "vehicle_id", "camera_id", "event_time")
    seen = seen.where(F.col("camera_id").isNotNull()).dropDuplicates(["id"])
    seen = with_next_record(seen, "vehicle_id", "event_time", ["id"], ["camera_id"])
    took = epoch_micros_ntz("next.event_time") - epoch_micros_ntz("event_time")
    moves = seen.select("vehicle_id", F.col("camera_id").alias("from_camera"), F.col("next.camera_id").alias("to_camera"), took.alias("took"))
    moves = moves.where((F.col("from_camera") != F.col("to_camera")) & (F.col("took") <= within_minutes * 60_000_000))
    per_vehicle = moves.groupBy("from_camera", "to_camera", "vehicle_id").agg(F.count(F.lit(1)).alias("moves"), F.sum("took").alias("took"))
    return per_vehicle.groupBy("from_camera", "to_camera").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("vehicles"), (F.sum("took") / F.sum("moves") / 1e6).alias("mean_seconds"),
    )


def speed_by_weather(messages: DataFrame) -> DataFrame:
    """Per weather condition: mean speed, and how far it lies from what the same vehicles usually drive.

    Each vehicle record is paired with the weather record of the same vehicle and moment (the one with the smallest
    id). Speeds are summed per vehicle and condition first; a vehicle's own mean comes from those few sums.
    """
    driven = decode_valid(messages, "vehicle_data").select("id", "vehicle_id", "event_time", "speed")
    driven = driven.where(F.col("speed").isNotNull()).dropDuplicates(["id"])
    weather = decode_valid(messages, "weather_data").groupBy("vehicle_id", "event_time").agg(
        F.min(F.struct("id", "weather_condition")).alias("w")
    )
    pairs = driven.join(weather, ["vehicle_id", "event_time"])
    sums = pairs.groupBy("vehicle_id", F.col("w.weather_condition").alias("weather_condition")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total")
    )
    own = Window.partitionBy("vehicle_id")
    sums = sums.withColumn("usual", F.col("n") * F.sum("total").over(own) / F.sum("n").over(own))
    return sums.groupBy("weather_condition").agg(
        F.sum("n").alias("pairs"), (F.sum("total") / F.sum("n")).alias("avg_speed"),
        (F.sum(F.col("total") - F.col("usual")) / F.sum("n")).alias("avg_difference"),
    )


def _json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, array, object or null."""
    kind = F.schema_of_variant(value)
    named = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
    return named.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number")


def message_schema(messages: DataFrame) -> DataFrame:
    """Fields and JSON types that the records of each topic carry: records, share of the topic, first and last seen.

    Every record whose value is one JSON object counts, whatever its fields; no list of expected fields is used.
    """
    objects = with_document(messages.select("topic", "value", "broker_time")).where(F.col("_doc").isNotNull())
    objects = objects.select("topic", "broker_time", "_doc")
    fields = objects.lateralJoin(messages.sparkSession.tvf.variant_explode_outer(F.col("_doc").outer()))
    # The first field stands for its record, as does the row of an object without fields.
    found = fields.groupBy("topic", F.col("key").alias("field"), _json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("objects"),
        F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen"),
    )
    share = F.col("records") / F.sum("objects").over(Window.partitionBy("topic"))
    shared = found.select("topic", "field", "json_type", "records", share.alias("share"), "first_seen", "last_seen")
    return shared.where(F.col("field").isNotNull())
