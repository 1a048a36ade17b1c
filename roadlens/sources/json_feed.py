"""Reading JSON records into typed feed tables.

Flat records come either as JSON-lines files or as a text/binary ``value``
column (for example records landed from a broker). Both paths use the feed's
declared wire schema; nothing is inferred. Broker records saved as JSON-lines
files are validated and typed as those in a message table are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.csv_archive import FLAT_WIRE_DDL
from roadlens.sources.messages import decode_topic


def read_json_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Typed flat feed from JSON-lines files at ``path``; malformed lines give null fields."""
    return spark.read.schema(FLAT_WIRE_DDL[feed]).option("mode", "PERMISSIVE").json(path)


def read_json_messages(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Typed feed of a broker ``topic`` from JSON-lines files at ``path``: one row per distinct id among valid records."""
    lines = spark.read.text(path).select(F.lit(topic).alias("topic"), F.col("value").cast("binary").alias("value"))
    return decode_topic(lines, topic)


def parse_json_feed(df: DataFrame, feed: str, value: str | Column = "value") -> DataFrame:
    """Typed flat feed from a column of JSON text (or UTF-8 bytes), other columns kept."""
    v = F.col(value) if isinstance(value, str) else value
    parsed = df.withColumn("_rec", F.from_json(v.cast("string"), FLAT_WIRE_DDL[feed]))
    return parsed.select(*[c for c in df.columns if c != value], "_rec.*")
