"""Loading saved feed files into typed tables, with what can't be read kept in a quarantine.

Every line of the files ends up in exactly one table: header lines, blank lines and empty lines aside, it is a record of
its feed or a reject. A feed's files are read and parsed once; records and rejects are written from the kept result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.concurrency import run_together
from roadlens.functions.timefmt import parse_event_time
from roadlens.schemas import FLAT_WIRE_FIELDS, SOURCE_IDS
from roadlens.sources.csv_archive import read_csv_records
from roadlens.sources.messages import typed_fields, with_document
from roadlens.sources.sinks import write_table
from roadlens.sources.weather_csv import OUTPUT_COLUMNS, parse_weather_lines, read_archive_lines


def _write_both(parsed: DataFrame, accepted: Column, records: tuple[str, list], rejects: tuple[str, list]) -> None:
    """Write the accepted rows of ``parsed`` and the others, each as (path, columns)."""
    kept = parsed.persist()
    try:
        for rows, (path, columns) in ((kept.where(accepted), records), (kept.where(~accepted), rejects)):
            write_table(rows.select(*columns), path)
    finally:
        kept.unpersist()


def load_message_files(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Load JSON-lines files of broker topics (topic -> path); return topic, id, vehicle_id, event_time, latitude, longitude.

    Writes all fields of each topic's layout to ``<target>/tables/<topic>`` and rejected lines to
    ``<target>/quarantine`` (topic, line). A record's field order and further fields don't matter. Repeats are kept.
    """

    def load(topic: str, path: str) -> DataFrame:
        lines = spark.read.text(path).where(~F.col("value").rlike(r"^\s*\z")).withColumn("value", F.col("value").cast("binary"))
        fields = {name: column.alias(name) for name, column in typed_fields(topic).items()}
        line = F.when(F.col("_reason").isNotNull(), F.col("value").cast("string")).alias("rejected_line")
        parsed = with_document(lines).select(line, *fields.values())
        rejects = [F.lit(topic).alias("topic"), F.col("rejected_line").alias("line")]
        _write_both(parsed, F.col("rejected_line").isNull(), (f"{target}/tables/{topic}", list(fields)), (f"{target}/quarantine/source={topic}", rejects))
        table = spark.read.parquet(f"{target}/tables/{topic}")
        names = ("latitude", "longitude")
        whole = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() if "latitude" in fields else None
        position = [(F.lit(None).cast("double") if whole is None else F.when(whole, F.col(c))).alias(c) for c in names]
        return table.select(F.lit(topic).alias("topic"), "id", "vehicle_id", "event_time", *position)

    loaded = run_together({topic: (lambda t=topic, p=path: load(t, p)) for topic, path in files.items()})
    return reduce(DataFrame.unionByName, [loaded[topic] for topic in files])


def load_feed_archives(spark: SparkSession, archive: str, weather_files: str, target: str) -> DataFrame:
    """Load the CSV archives of the five flat feeds; return feed, source_id, event_time, latitude, longitude.

    ``archive`` holds one folder of CSV files for each of the vehicle, gps, traffic and emergency feeds,
    ``weather_files`` the weather files, whose lines may change layout midway. Writes all fields to
    ``<target>/tables/<feed>`` and rejects to ``<target>/quarantine`` (feed, file, text): malformed lines and records
    without a valid event time. Repeats are kept.
    """

    def load(feed: str) -> DataFrame:
        if feed == "weather":
            parsed = parse_weather_lines(read_archive_lines(spark, weather_files)).withColumnsRenamed({"path": "file", "line": "text"})
            accepted, columns = F.col("layout").isNotNull(), [c for c in OUTPUT_COLUMNS if c not in ("path", "line_no")]
        else:
            parsed = read_csv_records(spark, archive, feed).withColumn("event_time", parse_event_time("timestamp"))
            accepted = F.col("malformed").isNull() & F.col("event_time").isNotNull()
            columns = ["event_time", *[c for c in FLAT_WIRE_FIELDS[feed] if c != "timestamp"]]
            written = F.to_csv(F.struct(*FLAT_WIRE_FIELDS[feed]), {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
            parsed = parsed.withColumn("text", F.when(~accepted, F.coalesce("malformed", written)))
        rejects = [F.lit(feed).alias("feed"), "file", "text"]
        _write_both(parsed, accepted, (f"{target}/tables/{feed}", columns), (f"{target}/quarantine/source={feed}", rejects))
        source_id = F.nullif(F.col(SOURCE_IDS[feed]), F.lit("")).alias("source_id")
        return spark.read.parquet(f"{target}/tables/{feed}").select(F.lit(feed).alias("feed"), source_id, "event_time", "latitude", "longitude")

    loaded = run_together({feed: (lambda f=feed: load(f)) for feed in FLAT_WIRE_FIELDS})
    return reduce(DataFrame.unionByName, [loaded[feed] for feed in FLAT_WIRE_FIELDS])
