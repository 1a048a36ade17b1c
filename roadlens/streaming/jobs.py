"""Structured Streaming jobs over the feeds.

Every job takes a streaming DataFrame plus sink and checkpoint folders and
returns the started query. Sinks are exactly-once: Spark's file sink commits
each batch through its metadata log, and ``foreachBatch`` sinks write one
folder per batch id (overwritten on replay) or commit a new version of a
state table, so a batch that is replayed after a failure or a restart
changes nothing. Progress lives in the checkpoint, so a stopped job resumes
without losing or repeating rows.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from roadlens.functions.numeric import narrow_float
from roadlens.functions.timefmt import epoch_micros_ntz, parse_event_time
from roadlens.operators import incidents as inc
from roadlens.operators import shared_ids as shared
from roadlens.operators import summaries
from roadlens.operators.feeds import publish_flat_feeds
from roadlens.session import ship_package
from roadlens.sources.messages import typed_fields, with_document
from roadlens.sources.state_table import StateTable
from roadlens.sources.weather_csv import OUTPUT_COLUMNS, grid_records, parse_weather_lines
from roadlens.streaming.runner import start


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def vehicle_messages(records: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Decode vehicle_data records continuously into the typed vehicle table.

    Redelivered records are dropped by record id, however late they arrive: every
    id stays in the query's state, which lives on disk.
    """
    parsed = with_document(records.where(F.col("topic") == "vehicle_data").select("value"))
    fields = typed_fields("vehicle_data")
    typed = parsed.where(F.col("_reason").isNull()).select(*[c.alias(n) for n, c in fields.items()])
    out = typed.dropDuplicates(["id"])
    return start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, **trigger)


def _earliest(records: DataFrame) -> DataFrame:
    """One row per (topic, key): the least of the structs ``first``."""
    return records.groupBy("topic", "key").agg(F.min("first").alias("first"))


def message_table(spark: SparkSession, path: str) -> StateTable:
    """The state table that :func:`dedupe_messages` keeps at ``path``."""
    return StateTable(spark, path, _earliest)


def dedupe_messages(records: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep each (topic, key) of the record stream once, valid or not.

    If a key comes with several values, that of the smallest partition and offset stays, in whichever order
    the records arrive. The table itself is the memory of the keys seen; none is forgotten.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        copies = batch.select("topic", "key", F.struct("partition", "offset", "value").alias("first"))
        message_table(batch.sparkSession, table).merge(_earliest(copies))

    return start(records.writeStream.foreachBatch(merge), checkpoint, **trigger)


def unique_messages(spark: SparkSession, table: str) -> DataFrame:
    """The records in the table of :func:`dedupe_messages`: topic, key, value."""
    return message_table(spark, table).read().select("topic", "key", "first.value")


def message_ingest(records: DataFrame, target: str, checkpoint: str, topics: list[str], **trigger) -> list[StreamingQuery]:
    """Ingest broker records into one typed table per topic plus a quarantine.

    The first query parses every record once. It writes valid records, one per
    key, to ``<target>/tables/<topic>`` and the others with their reason to
    ``<target>/quarantine``. The second only counts what came in per topic, for
    which it reads no record values.
    """
    parsed = with_document(records.select("topic", "partition", "offset", "key", "value")).drop("value")
    # A record of a topic without a table is kept in the quarantine.
    reason = F.when(F.col("topic").isin(topics), F.col("_reason")).otherwise(F.coalesce("_reason", F.lit("unknown_topic")))
    # Rejects get an id of their own, so that only valid records are dropped as repeats.
    parsed = parsed.withColumn("_reason", reason).withColumn("_reject", F.when(F.col("_reason").isNotNull(), F.uuid()))
    once = parsed.dropDuplicates(["topic", "key", "_reject"])

    def write_tables(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            rejects = b.where(F.col("_reason").isNotNull()).select("topic", "partition", "offset", F.col("_reason").alias("reason"))
            rejects.write.mode("overwrite").parquet(_batch_dir(f"{target}/quarantine", batch_id))
            for topic in topics:
                fields = typed_fields(topic)
                rows = b.where(F.col("_reason").isNull() & (F.col("topic") == topic)).select(
                    F.col("key").cast("string").alias("record_key"), *[c.alias(n) for n, c in fields.items()]
                )
                rows.write.mode("overwrite").parquet(_batch_dir(f"{target}/tables/{topic}", batch_id))
        finally:
            b.unpersist()

    def count_records(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
        counts.write.mode("overwrite").parquet(_batch_dir(f"{target}/counts", batch_id))

    return [
        start(once.writeStream.foreachBatch(write_tables), f"{checkpoint}/tables", **trigger),
        start(records.select("topic").writeStream.foreachBatch(count_records), f"{checkpoint}/counts", **trigger),
    ]


def publish_feeds(feeds: dict[str, DataFrame], sink: str, checkpoint: str, topics: dict[str, str] | None = None,
                  **trigger) -> StreamingQuery:
    """Continuously encode flat feeds as broker records, one topic per feed.

    ``sink`` is a folder (records partitioned by topic, exactly once through
    the file sink's log) or ``kafka://host:port`` for a broker (needs Spark's
    Kafka connector). Topic names default to ``<feed>_data``.
    """
    records = publish_flat_feeds(feeds, topics)
    if sink.startswith("kafka://"):
        out = records.select("topic", F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", sink[len("kafka://"):])
    else:
        writer = records.writeStream.format("parquet").option("path", sink).partitionBy("topic")
    return start(writer.outputMode("append"), checkpoint, **trigger)


def _replace_totals(table_path: str):
    def replace(batch: DataFrame, batch_id: int) -> None:
        StateTable(batch.sparkSession, table_path).commit(batch)

    return replace


def speed_by_direction_totals(vehicle: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running mean float speed and row count per direction; the table is replaced after each batch."""
    totals = vehicle.groupBy("direction").agg(
        F.avg(narrow_float("speed")).alias("avg_speed"), F.count(F.lit(1)).alias("readings")
    )
    return start(totals.writeStream.outputMode("complete").foreachBatch(_replace_totals(table)), checkpoint, **trigger)


def incident_status_totals(emergency: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running report count per status; the table is replaced after each batch."""
    totals = summaries.incidents_by_status(emergency)
    return start(totals.writeStream.outputMode("complete").foreachBatch(_replace_totals(table)), checkpoint, **trigger)


def incident_upsert(emergency: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge each batch of status reports into the incident state table.

    A batch appends the winning report of each incident it carries.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        incident_table(batch.sparkSession, table).merge(inc.incident_states(inc.usable_reports(batch)))

    return start(emergency.writeStream.foreachBatch(merge), checkpoint, **trigger)


def incident_table(spark: SparkSession, path: str) -> StateTable:
    """The state table that :func:`incident_upsert` keeps at ``path``."""
    return StateTable(spark, path, inc.merge_states)


def incident_warnings(readings: DataFrame, zones: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append a warning for every reading near an incident that was open at its event time.

    ``zones`` is a static table from ``incidents.warning_zones``. A reading counts once, however often and in whichever
    batches it arrives: its id stays in the query's state.
    """
    valid = F.col("event_time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    located = readings.select("id", "vehicle_id", parse_event_time("timestamp").alias("event_time"), "latitude", "longitude").where(valid)

    def warn(batch: DataFrame, batch_id: int) -> None:
        placed = inc.readings_by_zone(batch).persist()
        try:
            inc.nearest_open_incidents(placed, zones).write.mode("overwrite").parquet(_batch_dir(sink, batch_id))
        finally:
            placed.unpersist()

    return start(located.dropDuplicates(["id"]).writeStream.foreachBatch(warn), checkpoint, **trigger)


def shared_vehicle_ids(readings: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the table of vehicle ids that several vehicles must share up to date with every batch of readings.

    ``<target>/readings`` holds the readings, each once, ``slots`` and ``vehicles`` what they add up to. A batch reads again
    only the slots of time that its readings fall into, and the summaries of the vehicles that it names.
    """
    once = shared.placed_readings(readings).dropDuplicates(["id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        timeline = StateTable(spark, f"{target}/readings", lambda rows: rows.dropDuplicates(["id"]).sortWithinPartitions("slot"))
        # Sorted by slot, so that later batches skip what lies outside theirs.
        new = timeline.merge(batch.sortWithinPartitions("slot"))
        first, last = new.agg(F.min("slot"), F.max("slot")).first()
        if first is None:
            return
        touched = new.select("vehicle_id", "slot").distinct()
        near = timeline.rows().where(F.col("slot").between(first, last)).join(touched, ["vehicle_id", "slot"], "left_semi")
        slots = StateTable(spark, f"{target}/slots", shared.newest_slots)
        changed = slots.merge(shared.slot_summaries(near.dropDuplicates(["id"]))).select("vehicle_id").distinct()
        known = shared.newest_slots(slots.rows().join(changed, "vehicle_id", "left_semi"))
        shared_id_table(spark, target).merge(shared.vehicle_summaries(known))

    return start(once.writeStream.foreachBatch(update), checkpoint, **trigger)


def shared_id_table(spark: SparkSession, target: str) -> StateTable:
    """The state of every vehicle that :func:`shared_vehicle_ids` keeps under ``target``."""
    return StateTable(spark, f"{target}/vehicles", shared.newest_vehicles)


def weather_archive(lines: DataFrame, target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Type weather archive lines as they land; rejects go to ``<target>/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_weather_lines(batch).persist()
        try:
            parsed.where(F.col("layout").isNotNull()).select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(
                _batch_dir(f"{target}/records", batch_id)
            )
            parsed.where(F.col("layout").isNull()).select("path", "line_no", "line").write.mode("overwrite").parquet(
                _batch_dir(f"{target}/quarantine", batch_id)
            )
        finally:
            parsed.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, **trigger)


def camera_windows(traffic: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour",
                   length: str = "1 hour", **trigger) -> StreamingQuery:
    """Vehicles per camera per event-time window, closed once the watermark passes.

    Event time is read as UTC. A window is emitted once the watermark (latest
    event time seen minus ``delay``) passes its end. Rows whose window had
    already closed by the previous micro-batch are dropped (Spark checks late
    rows against the watermark the previous batch ended with).
    """
    t = traffic.select(
        "camera_id", "vehicle_count",
        F.timestamp_micros(epoch_micros_ntz(parse_event_time("timestamp"))).alias("event_ts"),
    ).where(F.col("event_ts").isNotNull() & F.col("vehicle_count").isNotNull())
    g = t.withWatermark("event_ts", delay).groupBy("camera_id", F.window("event_ts", length).alias("w")).agg(
        F.sum("vehicle_count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("readings")
    )
    out = g.select(
        "camera_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total", "readings"
    )
    return start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, **trigger)


# --- journeys -----------------------------------------------------------------

TRACK_SCHEMA = "journey_id long, seq long, event_us long, origin_latitude double, origin_longitude double, dlat long, dlon long"
TRACK_STATE_SCHEMA = "last_seq long, elapsed_s long, dlat long, dlon long, arrived boolean"


def _reached(moved: pd.Series, origin: float, dest: float) -> pd.Series:
    """Whether displacements from ``origin``, in whole micro-degrees, reach or pass ``dest``."""
    if pd.isna(origin) or pd.isna(dest):
        return moved != moved
    if origin == dest:
        return moved == moved
    start, sign = Decimal(repr(float(origin))), 1 if dest > origin else -1
    needed = int(((Decimal(repr(float(dest))) - start) * sign * 1_000_000).to_integral_value(ROUND_CEILING))
    # A position a hair short of the destination may be the same double.
    if float(start + sign * Decimal(needed - 1) / 1_000_000) == dest:
        needed -= 1
    return moved * sign >= needed


def _advance_journey(key, frames, state):
    """Carry one journey's clock and position over a batch of its legs."""
    last_seq, elapsed, dlat, dlon, arrived = state.get if state.exists else (-1, 0, 0, 0, False)
    legs = pd.concat(list(frames), ignore_index=True)
    legs = legs[legs["seq"] > last_seq].drop_duplicates("seq").sort_values("seq", ignore_index=True)
    if arrived or legs.empty:
        return
    legs[["gap_s", "dlat", "dlon"]] = legs[["gap_s", "dlat", "dlon"]].cumsum() + [elapsed, dlat, dlon]
    plan = legs.iloc[0]
    there = _reached(legs["dlat"], plan["origin_latitude"], plan["dest_latitude"]) & _reached(
        legs["dlon"], plan["origin_longitude"], plan["dest_longitude"]
    )
    kept = int(there.argmax()) if there.any() else len(legs)
    last = legs.loc[min(kept, len(legs) - 1), ["seq", "gap_s", "dlat", "dlon"]]
    state.update((*map(int, last), bool(there.any())))
    if kept:
        track = legs.head(kept).assign(journey_id=key[0], event_us=legs["start_us"] + legs["gap_s"] * 1_000_000)
        yield track[[column.split()[0] for column in TRACK_SCHEMA.split(", ")]]


def track_journeys(legs: DataFrame, journeys: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Emit each journey's ticks as its legs stream in, stopping for good at arrival.

    Per-journey state keeps the last processed seq, elapsed seconds, the
    displacement sums in integer micro-degrees (exact, like the batch
    rebuild's decimal sums) and the arrival flag.
    """
    ship_package(legs.sparkSession)
    # Time crosses into Python as epoch microseconds, so no session time zone is involved.
    plan = journeys.select(
        "journey_id", "origin_latitude", "origin_longitude", "dest_latitude", "dest_longitude",
        F.unix_micros("start_time").alias("start_us"),
    )

    def micro(column: str) -> Column:
        return F.coalesce((F.col(column).cast("decimal(18,6)") * 1_000_000).cast("long"), F.lit(0)).alias(column)

    def position(origin: str, moved: str) -> Column:
        degrees = F.col(moved).cast("decimal(12,0)") * F.lit(Decimal("0.000001"))
        return (F.col(origin).try_cast("decimal(30,15)") + degrees).cast("double")

    gap = F.coalesce(F.col("gap_s").cast("long"), F.lit(0)).alias("gap_s")
    joined = legs.select("journey_id", "seq", gap, micro("dlat"), micro("dlon")).join(plan, "journey_id")
    ticks = joined.groupBy("journey_id").applyInPandasWithState(
        _advance_journey, TRACK_SCHEMA, TRACK_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    out = ticks.select(
        "journey_id", "seq", F.timestamp_micros("event_us").alias("event_time"),
        position("origin_latitude", "dlat").alias("latitude"), position("origin_longitude", "dlon").alias("longitude"),
    )
    return start(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, **trigger)


# --- dashboard ------------------------------------------------------------------

PANEL_SCHEMA = "panel string, batch_id bigint, group_key string, x double, y double, value double"


def _panel(df: DataFrame, panel: str, batch_id: int, key=None, x=None, y=None, value=None) -> DataFrame:
    def c(v, t):
        return v.cast(t) if v is not None else F.lit(None).cast(t)

    return df.select(
        F.lit(panel).alias("panel"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        c(key, "string").alias("group_key"), c(x, "double").alias("x"), c(y, "double").alias("y"),
        c(value, "double").alias("value"),
    )


def dashboard_panels(feed: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The dashboard panel(s) fed by one feed, computed from one refresh's rows only."""
    if feed == "vehicle":
        p = summaries.avg_speed_by_direction(batch)
        return _panel(p, "speed_by_direction", batch_id, key=F.col("direction"), value=F.col("avg_speed"))
    if feed == "traffic":
        p = summaries.avg_count_by_camera(batch)
        return _panel(p, "count_by_camera", batch_id, key=F.col("camera_id"), value=F.col("avg_vehicle_count"))
    if feed == "weather":
        p = summaries.temperature_humidity_grid(grid_records(batch))
        return _panel(p, "temperature_humidity", batch_id, x=F.col("temperature"), y=F.col("humidity"), value=F.col("n"))
    if feed == "gps":
        p = summaries.gps_density_grid(batch)
        return _panel(p, "gps_grid", batch_id, x=F.col("longitude"), y=F.col("latitude"), value=F.col("n"))
    if feed == "emergency":
        p = summaries.incidents_by_status(batch)
        return _panel(p, "incident_status", batch_id, key=F.col("status"), value=F.col("n"))
    raise ValueError(f"unknown feed {feed}")


def live_dashboard(streams: dict[str, DataFrame], target: str, checkpoint: str, **trigger) -> list[StreamingQuery]:
    """Recompute each feed's dashboard panel on every refresh from that refresh's rows.

    Panels are written to ``<target>/<feed>/batch_id=<n>``; a replayed refresh
    overwrites its own folder. Pass ``available_now=False, every='5 seconds'``
    for a live dashboard.
    """
    queries = []
    for feed, df in streams.items():
        def write(batch: DataFrame, batch_id: int, feed=feed) -> None:
            dashboard_panels(feed, batch, batch_id).write.mode("overwrite").parquet(
                _batch_dir(f"{target}/{feed}", batch_id)
            )

        queries.append(start(df.writeStream.foreachBatch(write), f"{checkpoint}/{feed}", **trigger))
    return queries
