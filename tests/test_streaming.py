"""Streams over several files, with a stop and a restart, equal the batch result."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from roadlens.operators import incidents as inc
from roadlens.operators import journeys as J
from roadlens.operators import summaries
from roadlens.sources.messages import decode_valid
from roadlens.sources.state_table import StateTable
from roadlens.streaming import jobs
from roadlens.streaming.runner import read_stream, run_to_end


def land(table: pq.Table, folder: str, parts: int, first: int = 0, sort_by: str | None = None) -> list[str]:
    """Write ``table`` as ``parts`` files with rising modification times; return the file names."""
    os.makedirs(folder, exist_ok=True)
    if sort_by:
        table = table.sort_by(sort_by)
    n = table.num_rows
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = os.path.join(folder, f"part-{first + i:04d}.parquet")
        pq.write_table(chunk, name)
        os.utime(name, (time.time() + i, time.time() + i))
        names.append(name)
    return names


def run_twice(spark, folder, table, parts, start_query):
    """Land half the files, run, stop; land the rest, run again from the same checkpoint."""
    whole = pq.read_table(table)
    half = whole.num_rows // 2
    land(whole.slice(0, half), folder, parts)
    run_to_end(start_query(read_stream(spark, folder, max_files_per_trigger=1)))
    time.sleep(1.1)
    land(whole.slice(half), folder, parts, first=parts)
    run_to_end(start_query(read_stream(spark, folder, max_files_per_trigger=1)))


def test_speed_totals_stream_equals_batch(spark, sf0001, scratch):
    src = os.path.join(sf0001, "vehicle_readings.parquet")
    run_twice(spark, f"{scratch}/in", src, 2,
              lambda s: jobs.speed_by_direction_totals(s, f"{scratch}/totals", f"{scratch}/ck"))
    got = StateTable(spark, f"{scratch}/totals").read()
    batch = spark.read.parquet(src)
    expected = batch.groupBy("direction").agg(
        F.avg(F.col("speed").cast("float")).alias("avg_speed"), F.count(F.lit(1)).alias("readings")
    )
    assert_same_rows(got, expected, ["direction", "avg_speed", "readings"], rel=1e-12)
    # One commit per batch.
    versions = StateTable(spark, f"{scratch}/totals").versions()
    assert versions[-1] >= 3


def test_incident_upsert_stream_equals_batch(spark, sf0001, scratch):
    src = os.path.join(sf0001, "emergency_reports.parquet")
    run_twice(spark, f"{scratch}/in", src, 3, lambda s: jobs.incident_upsert(s, f"{scratch}/state", f"{scratch}/ck"))
    got = inc.state_rows(jobs.incident_table(spark, f"{scratch}/state").read())
    expected = inc.incident_latest_status(spark.read.parquet(src)).drop("reports")
    assert_same_rows(got, expected, expected.columns)


def test_status_totals_stream(spark, sf0001, scratch):
    src = os.path.join(sf0001, "emergency_reports.parquet")
    run_twice(spark, f"{scratch}/in", src, 2, lambda s: jobs.incident_status_totals(s, f"{scratch}/t", f"{scratch}/ck"))
    expected = summaries.incidents_by_status(spark.read.parquet(src))
    assert_same_rows(StateTable(spark, f"{scratch}/t").read(), expected, ["status", "n"])


def test_dedupe_and_vehicle_streams(spark, sf0001, scratch):
    src = os.path.join(sf0001, "telemetry_messages.parquet")
    whole = pq.read_table(src)
    # Re-send every tenth record in a later file, as a broker redelivery would.
    land(whole, f"{scratch}/in", 2, sort_by="offset")
    land(whole.take(list(range(0, whole.num_rows, 10))), f"{scratch}/in", 1, first=5)
    run_to_end(jobs.dedupe_messages(read_stream(spark, f"{scratch}/in", 1), f"{scratch}/dd", f"{scratch}/ck1"))
    run_to_end(jobs.vehicle_messages(read_stream(spark, f"{scratch}/in", 1), f"{scratch}/veh", f"{scratch}/ck2"))
    batch = spark.read.parquet(src)
    dd = jobs.unique_messages(spark, f"{scratch}/dd")
    assert dd.count() == batch.select("topic", "key").distinct().count()
    veh = spark.read.parquet(f"{scratch}/veh")
    expected = decode_valid(batch, "vehicle_data").dropDuplicates(["id"])
    assert_same_rows(veh, expected, expected.columns)


def test_the_earliest_value_of_a_key_stays(spark, scratch):
    """Made-up records: keys come again with another value, earlier and later offsets in any batch."""
    schema = "topic string, partition int, offset bigint, key binary, value binary"
    batches = [
        [("t", 0, 7, b"a", b"seven"), ("t", 0, 3, b"b", b"three"), ("u", 0, 1, b"a", None)],
        [("t", 0, 5, b"a", b"five"), ("t", 0, 9, b"b", b"nine"), ("t", 1, 0, b"a", b"later partition")],
        [("t", 0, 2, b"a", b"seven"), ("t", 0, 3, b"b", b"three"), ("u", 0, 2, b"a", b"two")],
    ]
    for i, rows in enumerate(batches):
        _land_rows(spark, rows, schema, f"{scratch}/in", i)
        run_to_end(jobs.dedupe_messages(read_stream(spark, f"{scratch}/in", 1), f"{scratch}/table", f"{scratch}/ck"))
        time.sleep(1.1)
    found = {(r.topic, bytes(r.key)): r.value and bytes(r.value) for r in jobs.unique_messages(spark, f"{scratch}/table").collect()}
    assert found == {("t", b"a"): b"seven", ("t", b"b"): b"three", ("u", b"a"): None}


def test_journey_tracker_equals_batch(spark, sf0001, scratch):
    src = os.path.join(sf0001, "journey_legs.parquet")
    plans = spark.read.parquet(os.path.join(sf0001, "journeys.parquet"))
    whole = pq.read_table(src).sort_by([("seq", "ascending")])
    # Legs arrive in seq order across files, in any order inside a file.
    n = whole.num_rows
    for i, cut in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        land(whole.slice(cut[0], cut[1] - cut[0]), f"{scratch}/in", 1, first=i)
        run_to_end(jobs.track_journeys(read_stream(spark, f"{scratch}/in", 1), plans, f"{scratch}/ticks", f"{scratch}/ck"))
        time.sleep(1.1)
    got = spark.read.parquet(f"{scratch}/ticks")
    legs = spark.read.parquet(src)
    expected = J.kept_ticks(plans, legs).select("journey_id", "seq", "event_time", "latitude", "longitude")
    assert_same_rows(got, expected, expected.columns, rel=0, abs_=0)


def _land_rows(spark, rows, schema, folder, index):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:04d}.parquet")
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), path)
    os.utime(path, (time.time() + index, time.time() + index))


def test_camera_windows_close_on_watermark_and_drop_late_rows(spark, scratch):
    import datetime as dt

    schema = "camera_id string, timestamp string, vehicle_count int, latitude double, longitude double, received_at timestamp"
    r = dt.datetime(2026, 3, 2)
    # Camera readings made up for the test.
    batches = [
        [("c1", "2026-03-02T10:05:00", 5, None, None, r), ("c1", "2026-03-02T12:30:00", 7, None, None, r)],
        [("c1", "2026-03-02T14:00:00", 1, None, None, r)],
        # By now the watermark has passed 11:30: the 09:10 row belongs to a closed window.
        [("c1", "2026-03-02T09:10:00", 100, None, None, r), ("c1", "2026-03-02T13:30:00", 3, None, None, r)],
    ]
    for i, rows in enumerate(batches):
        _land_rows(spark, rows, schema, f"{scratch}/in", i)
    q = jobs.camera_windows(read_stream(spark, f"{scratch}/in", 1), f"{scratch}/w", f"{scratch}/ck")
    run_to_end(q)
    dropped = sum(s.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for s in p["stateOperators"])
    got = sorted((r.window_start.hour, r.total, r.readings) for r in spark.read.parquet(f"{scratch}/w").collect())
    # Windows ending at or before the final watermark (13:00) are emitted; later ones stay open.
    assert got == [(10, 5, 1), (12, 7, 1)]
    assert dropped == 1


def test_dashboard_panels_use_each_refresh_only(spark, sf0001, scratch):
    src = os.path.join(sf0001, "emergency_reports.parquet")
    whole = pq.read_table(src)
    names = land(whole, f"{scratch}/in", 3)
    qs = jobs.live_dashboard({"emergency": read_stream(spark, f"{scratch}/in", 1)}, f"{scratch}/p", f"{scratch}/ck")
    for q in qs:
        run_to_end(q)
    panels = spark.read.parquet(f"{scratch}/p/emergency")
    assert sorted(r.batch_id for r in panels.select("batch_id").distinct().collect()) == [0, 1, 2]
    for i, name in enumerate(names):
        expected = summaries.incidents_by_status(spark.read.parquet(name))
        got = panels.where(f"batch_id = {i}").select(F.col("group_key").alias("status"), F.col("value").cast("long").alias("n"))
        assert_same_rows(got, expected, ["status", "n"])


def test_byte_limit_splits_the_backlog(spark, sf0001, scratch):
    src = os.path.join(sf0001, "emergency_reports.parquet")
    land(pq.read_table(src), f"{scratch}/in", 4)
    q = jobs.incident_status_totals(read_stream(spark, f"{scratch}/in", max_bytes_per_trigger="1k"), f"{scratch}/t", f"{scratch}/ck")
    run_to_end(q)
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 2
    expected = summaries.incidents_by_status(spark.read.parquet(src))
    assert_same_rows(StateTable(spark, f"{scratch}/t").read(), expected, ["status", "n"])


def test_publish_stream_equals_batch_encoding(spark, sf0001, scratch):
    from roadlens.operators.feeds import publish_flat_feeds

    streams = {"vehicle": read_stream(spark, os.path.join(sf0001, "vehicle_readings.parquet")),
               "gps": read_stream(spark, os.path.join(sf0001, "gps_fixes.parquet"))}
    run_to_end(jobs.publish_feeds(streams, f"{scratch}/records", f"{scratch}/ck", topics={"gps": "fixes"}))
    got = spark.read.parquet(f"{scratch}/records")
    batch = publish_flat_feeds({"vehicle": spark.read.parquet(os.path.join(sf0001, "vehicle_readings.parquet")),
                                "gps": spark.read.parquet(os.path.join(sf0001, "gps_fixes.parquet"))}, {"gps": "fixes"})
    assert_same_rows(got, batch, ["topic", "key", "value"])
