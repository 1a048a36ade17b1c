"""The registry of vehicles: what any feed last said about each one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.jsonfields import json_field
from roadlens.functions.timefmt import parse_event_time
from roadlens.sources.messages import with_document

# Attribute -> topic, JSON field and type it is read from.
ATTRIBUTES = {
    "make": ("vehicle_data", "make", "string"),
    "model": ("vehicle_data", "model", "string"),
    "year": ("vehicle_data", "year", "int"),
    "fuel_type": ("vehicle_data", "fuelType", "string"),
    "vehicle_type": ("gps_data", "vehicleType", "string"),
}


def _sightings(df: DataFrame, event_time: Column, record_id: Column, **known: Column) -> DataFrame:
    """Rows of one source in the common form; attributes it does not carry are null."""
    values = [known.get(name, F.lit(None)).cast(kind).alias(name) for name, (_, _, kind) in ATTRIBUTES.items()]
    return df.select("vehicle_id", event_time.alias("event_time"), record_id.cast("string").alias("record_id"), *values)


def vehicle_registry(readings: DataFrame, fixes: DataFrame, messages: DataFrame, journeys: DataFrame) -> DataFrame:
    """One row per vehicle of any feed: latest known make, model, year, fuel type and vehicle type, first and last seen.

    An attribute's latest value is that with the greatest event time, then record id, then value. Missing
    values and those of another JSON type are skipped, so attributes may stem from different records. All
    sources are stacked and grouped once; each task first reduces a vehicle's rows to one.
    """
    time, none = parse_event_time("timestamp"), F.lit(None)
    parsed = with_document(messages.where(F.col("topic").isin("vehicle_data", "gps_data")).select("topic", "value"))
    doc = F.col("_doc")
    valid = parsed.where(F.col("_reason").isNull()).withColumn("vehicle_id", json_field(doc, "$.vehicle_id", "string"))
    told = {name: F.when(F.col("topic") == topic, json_field(doc, f"$.{field}", kind)) for name, (topic, field, kind) in ATTRIBUTES.items()}
    rows = (
        _sightings(readings, time, F.col("id"), fuel_type=F.col("fuelType"))
        .unionByName(_sightings(fixes, time, none))
        .unionByName(_sightings(valid, parse_event_time(json_field(doc, "$.timestamp", "string")), json_field(doc, "$.id", "string"), **told))
        .unionByName(_sightings(journeys, none.cast("timestamp_ntz"), none))
    )

    def latest(name: str) -> Column:
        known = F.col(name).isNotNull() & F.col("event_time").isNotNull()
        return F.max(F.when(known, F.struct("event_time", "record_id", name)))[name].alias(name)

    return rows.groupBy("vehicle_id").agg(
        *[latest(name) for name in ATTRIBUTES], F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
