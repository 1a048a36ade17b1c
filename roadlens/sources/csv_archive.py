"""CSV archives of the flat feeds: one folder per feed, a header in every part file.

Nulls are written as empty fields and empty text as ``""``, so the two stay
apart on the way back. Doubles are written in their shortest round-trip form
and read back bit-equal. Text keeps case, surrounding spaces and Unicode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import FLAT_WIRE_FIELDS

# Declared wire types of the flat feeds, in wire order.
FLAT_WIRE_DDL = {
    "vehicle": "id string, vehicle_id string, timestamp string, latitude double, longitude double, speed double, direction string, fuelType string",
    "gps": "vehicle_id string, timestamp string, latitude double, longitude double, speed double",
    "traffic": "camera_id string, timestamp string, vehicle_count int, latitude double, longitude double",
    "weather": "timestamp string, temperature double, humidity int, wind_speed double, weather_condition string",
    "emergency": "incident_id string, timestamp string, type string, latitude double, longitude double, status string",
}

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field is a null; this marker only has to differ from any real text.
_READ_NULL_MARKER = "\u0000"


def feed_path(root: str, feed: str) -> str:
    return f"{root.rstrip('/')}/{feed}"


def append_csv(df: DataFrame, root: str, feed: str) -> None:
    """Append the feed's wire fields, in wire order, as CSV part files under ``root/feed``."""
    df.select(*FLAT_WIRE_FIELDS[feed]).write.mode("append").options(**_COMMON).csv(feed_path(root, feed))


def read_csv_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a feed's CSV archive back with its declared wire types."""
    return (
        spark.read.schema(FLAT_WIRE_DDL[feed])
        .options(**_COMMON, multiLine="true", nullValue=_READ_NULL_MARKER, mode="PERMISSIVE")
        .csv(feed_path(root, feed))
    )


def read_csv_records(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A feed's CSV archive with two more columns: ``file``, and ``malformed``, the text of a line of another layout."""
    reader = spark.read.schema(f"{FLAT_WIRE_DDL[feed]}, malformed string").options(**_COMMON, multiLine="true", nullValue=_READ_NULL_MARKER)
    return reader.option("columnNameOfCorruptRecord", "malformed").csv(feed_path(root, feed)).withColumn("file", F.col("_metadata.file_path"))
