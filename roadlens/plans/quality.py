"""Validation and ingest jobs for the four flat feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.concurrency import run_together
from roadlens.functions.timefmt import parse_event_time
from roadlens.operators import feeds
from roadlens.operators import quality as ops
from roadlens.schemas import FLAT_TABLES, FLAT_WIRE_FIELDS
from roadlens.session import run_dir
from roadlens.sources import daily_tables
from roadlens.sources.csv_archive import append_csv, read_csv_feed
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import read_table
from roadlens.sources.weather_csv import OUTPUT_COLUMNS, parse_weather_lines
from roadlens.plans.reports import ISO_EVENT_TIME_SQL

# Equivalent SQL (DuckDB dialect) for two of the flat-feed jobs.
DEDUPE_VEHICLE_READINGS_SQL = "SELECT DISTINCT * FROM vehicle_readings"

TYPED_VEHICLE_READINGS_SQL = """
SELECT id, vehicle_id, {et} AS event_time, latitude, longitude, CAST(speed AS FLOAT) AS speed, direction,
       fuelType AS fuel_type, received_at
FROM vehicle_readings
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

ISO_EVENT_TIMES_SQL = """
WITH v AS (SELECT DISTINCT id, {et} AS event_time FROM vehicle_readings)
SELECT id, event_time, strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f') AS iso_text FROM v
""".format(et=ISO_EVENT_TIME_SQL.format(c="timestamp"))

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    """
    SELECT '{feed}' AS feed, CAST(et AS DATE) AS day, count(*) AS rows,
           count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(et) > 3600000000) AS late,
           CAST(trunc(max(epoch_us(received_at) - epoch_us(et)) / 1000000) AS BIGINT) AS max_delay_s
    FROM (SELECT received_at, {et} AS et FROM {table}) WHERE et IS NOT NULL GROUP BY 1, 2
    """.format(feed=feed, table=table, et=ISO_EVENT_TIME_SQL.format(c="timestamp"))
    for feed, table in FLAT_TABLES.items()
)


def _flat_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {feed: read_table(spark, root, table) for feed, table in FLAT_TABLES.items()}


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls and unparseable event times per feed and column."""
    return ops.feed_quality_report(_flat_feeds(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and event day: rows, rows archived over an hour late, largest delay."""
    return ops.late_arrival_report(_flat_feeds(spark, root))


def ingest_flat_feeds(spark: SparkSession, feeds: dict[str, DataFrame], target: str) -> DataFrame:
    """Validate, de-duplicate and write the flat feeds under ``target``; return counts per feed.

    Writes ``<target>/<feed>`` (typed rows, exact repeats removed, event time
    parsed, snake_case names) and ``<target>/quarantine/feed=<feed>`` (rejected
    rows as JSON). Tables are overwritten, so a rerun over the same input
    leaves them unchanged. Repeats are rows equal in every column as received. The
    counts come from an aggregate, which a rerun task cannot count twice.
    """
    def ingest(feed: str, df: DataFrame) -> tuple:
        marked = df.withColumn("_ok", parse_event_time("timestamp").isNotNull())
        rows_in, rejected = marked.agg(F.count(F.lit(1)), F.count(F.when(~F.col("_ok"), 1))).first()
        typed = ops.typed_flat_feed(marked.where("_ok").drop("_ok").dropDuplicates())
        write_table(typed, f"{target}/{feed}")
        rej = marked.where(~F.col("_ok")).drop("_ok")
        rej = rej.select(F.to_json(F.struct(*rej.columns), {"ignoreNullFields": "false"}).alias("record"))
        write_table(rej, f"{target}/quarantine/feed={feed}")
        written = spark.read.parquet(f"{target}/{feed}").count()
        return feed, rows_in, rejected, rows_in - rejected - written, written

    # The feeds are independent: their jobs run side by side.
    done = run_together({feed: (lambda f=feed, d=df: ingest(f, d)) for feed, df in feeds.items()})
    counts = [done[feed] for feed in feeds]
    return spark.createDataFrame(counts, "feed string, rows_in bigint, rejected bigint, repeats bigint, written bigint")


def flat_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the four flat feeds into typed tables and report counts per feed."""
    return ingest_flat_feeds(spark, _flat_feeds(spark, root), run_dir(spark, "flat_ingest"))


def update_daily_tables(spark: SparkSession, root: str) -> DataFrame:
    """Nightly runs over the flat feeds, one for each day on which rows were received; report the tables per event day."""
    feeds_received, target = _flat_feeds(spark, root), run_dir(spark, "daily_tables")
    daily_tables.catch_up(feeds_received, target)
    return daily_tables.daily_table_report(feeds_received, target)


def typed_vehicle_readings(spark: SparkSession, root: str) -> DataFrame:
    """The flat vehicle feed typed: parsed event time, float speed, snake_case names."""
    return feeds.typed_vehicle_readings(read_table(spark, root, "vehicle_readings"))


def iso_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event time of every vehicle record and its six-digit ISO text."""
    return feeds.iso_event_times(read_table(spark, root, "vehicle_readings"))


def stable_record_ids(spark: SparkSession, root: str) -> DataFrame:
    """GPS fixes with a repeatable content-derived record id."""
    return feeds.stable_record_ids(read_table(spark, root, "gps_fixes"))


def dedupe_vehicle_readings(spark: SparkSession, root: str) -> DataFrame:
    """The flat vehicle feed with exact repeats removed, one row per record id."""
    return feeds.dedupe_by_key(read_table(spark, root, "vehicle_readings"), ["id"])


def encode_vehicle_messages(spark: SparkSession, root: str) -> DataFrame:
    """Flat vehicle records as broker messages keyed by record id."""
    return feeds.encode_vehicle_messages(read_table(spark, root, "vehicle_readings"))


def publish_records(spark: SparkSession, records: DataFrame, sink: str) -> DataFrame:
    """Write broker records into one folder per topic under ``sink``; return them as stored.

    A sink of the form ``kafka://host:port[,host:port]`` sends them to the
    broker instead (needs Spark's Kafka connector on the classpath) and returns
    the records sent.
    """
    if sink.startswith("kafka://"):
        write_to_kafka(records, sink[len("kafka://"):])
        return records.select("topic", "key", "value")
    write_table(records, sink, partition_by=["topic"], mode="append")
    return spark.read.parquet(sink).select("topic", "key", "value")


def write_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send (topic, key, value) records to Kafka; keys and values as UTF-8 bytes."""
    out = records.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def publish_flat_feeds(spark: SparkSession, root: str, topics: dict[str, str] | None = None) -> DataFrame:
    """Encode the four flat feeds as broker records, one topic per feed (names overridable)."""
    frames = {feed: read_table(spark, root, table) for feed, table in FLAT_TABLES.items()}
    records = feeds.publish_flat_feeds(frames, topics)
    return publish_records(spark, records, f"{run_dir(spark, 'flat_publish')}/records")


def vehicle_csv_archive(spark: SparkSession, root: str) -> DataFrame:
    """Append the flat vehicle feed to a CSV archive folder and read the archive back."""
    archive = f"{run_dir(spark, 'csv_archive')}/archive"
    append_csv(read_table(spark, root, "vehicle_readings"), archive, "vehicle")
    return read_csv_feed(spark, archive, "vehicle").select(*FLAT_WIRE_FIELDS["vehicle"])


def ingest_weather_archive(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Type a weather archive into ``<target>/records``, quarantine rejects, count per layout.

    Writes ``records`` (one row per record line), ``quarantine`` (path,
    line_no, line of every reject) and ``counts`` (records per layout and
    rejects). Returns the records table as written.
    """
    parsed = parse_weather_lines(lines).persist()
    try:
        write_table(parsed.where(F.col("layout").isNotNull()).select(*OUTPUT_COLUMNS), f"{target}/records")
        write_table(parsed.where(F.col("layout").isNull()).select("path", "line_no", "line"), f"{target}/quarantine")
        counts = parsed.groupBy(F.coalesce(F.col("layout"), F.lit("rejected")).alias("kind")).agg(
            F.count(F.lit(1)).alias("lines")
        )
        write_table(counts, f"{target}/counts")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{target}/records")


def weather_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse the mixed-layout weather archive lines into one typed table."""
    return ingest_weather_archive(spark, read_table(spark, root, "weather_csv_lines"), run_dir(spark, "weather_ingest"))
