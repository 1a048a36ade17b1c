"""Flat feed encoding, CSV archives and rerun-safe writers."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from compare import assert_same_rows
from roadlens.operators import feeds
from roadlens.plans.incidents import merge_incident_reports
from roadlens.plans.journeys import publish_journey_messages
from roadlens.plans.quality import ingest_flat_feeds
from roadlens.sources.csv_archive import append_csv, read_csv_feed
from roadlens.sources.state_table import StateTable

VEHICLE = "id string, vehicle_id string, timestamp string, latitude double, longitude double, speed double, direction string, fuelType string, received_at timestamp"


def vehicles(spark):
    # Made-up readings, including empty text, padded text, Unicode, NaN and repeats.
    rows = [
        ("a", "v", "2026-03-02T00:00:00", 1.1, 2.2, 61.37, " North ", "Petrol", None),
        ("a", "v", "2026-03-02T00:00:00", 1.1, 2.2, 61.37, " North ", "Petrol", None),
        ("b", "", "2026-03-02T00:00:00.5", None, 0.1 + 0.2, float("nan"), "süd, \"ost\"", None, None),
        ("c", "w", "bad", 1e-7, -0.0, 999.0, None, "", None),
        ("d", "w", None, 12345.678901234567, 3.0, None, "道", "Diesel", None),
    ]
    return spark.createDataFrame(rows, VEHICLE)


def test_vehicle_messages_decode_back_to_the_record(spark):
    out = {r.key: json.loads(r.value) for r in feeds.encode_vehicle_messages(vehicles(spark)).collect()}
    assert sorted(out) == ["a", "b", "c", "d"]
    assert list(out["b"]) == ["id", "vehicle_id", "timestamp", "latitude", "longitude", "speed", "direction", "fuelType"]
    assert out["b"]["speed"] is None and out["b"]["latitude"] is None and out["b"]["longitude"] == 0.1 + 0.2
    assert out["b"]["direction"] == "süd, \"ost\"" and out["b"]["vehicle_id"] == ""
    assert out["d"]["latitude"] == 12345.678901234567 and out["d"]["direction"] == "道"
    assert math.copysign(1, out["c"]["longitude"]) == -1


def test_csv_archive_round_trip(spark, scratch):
    df = vehicles(spark)
    append_csv(df, scratch, "vehicle")
    append_csv(df.limit(1), scratch, "vehicle")
    back = read_csv_feed(spark, scratch, "vehicle")
    wire = df.drop("received_at").unionByName(df.drop("received_at").limit(1))
    assert_same_rows(back, wire, wire.columns, rel=0, abs_=0)
    for f in __import__("os").listdir(f"{scratch}/vehicle"):
        if f.endswith(".csv"):
            assert open(f"{scratch}/vehicle/{f}", encoding="utf-8").readline().startswith("id,vehicle_id,timestamp,")


def test_flat_ingest_counts_and_rerun(spark, scratch):
    frames = {"vehicle": vehicles(spark)}
    first = ingest_flat_feeds(spark, frames, scratch).collect()
    assert [(r.feed, r.rows_in, r.rejected, r.repeats, r.written) for r in first] == [("vehicle", 5, 2, 1, 2)]
    table = spark.read.parquet(f"{scratch}/vehicle").collect()
    ingest_flat_feeds(spark, frames, scratch).collect()
    again = spark.read.parquet(f"{scratch}/vehicle")
    assert_same_rows(again, [tuple(r) for r in table], again.columns, rel=0, abs_=0)
    assert spark.read.parquet(f"{scratch}/quarantine").where("feed = 'vehicle'").count() == 2


def test_incident_merge_rerun_leaves_state_unchanged(spark, scratch):
    rows = [("i1", "2026-03-02T10:00:00", "Fire", 1.0, 2.0, "Reported", None)]
    df = spark.createDataFrame(rows, "incident_id string, timestamp string, type string, latitude double, longitude double, status string, received_at timestamp")
    a = sorted(tuple(r) for r in merge_incident_reports(spark, df, scratch).collect())
    b = sorted(tuple(r) for r in merge_incident_reports(spark, df, scratch).collect())
    assert a == b == [("i1", "Reported", __import__("datetime").datetime(2026, 3, 2, 10), "Fire", 1.0, 2.0, 1)]


def test_journey_publish_rerun_adds_nothing(spark, scratch):
    import datetime as dt

    plans = spark.createDataFrame([(1, "car", 10.0, 0.0, 8.0, 2.0, dt.datetime(2024, 1, 1), 4)],
                                  "journey_id bigint, vehicle_id string, origin_latitude double, origin_longitude double, dest_latitude double, dest_longitude double, start_time timestamp, steps int")
    legs = spark.createDataFrame([(1, 1, 30, -1.0, 1.0), (1, 2, 40, -1.0, 0.5), (1, 3, 50, 0.0, 0.5)],
                                 "journey_id bigint, seq bigint, gap_s int, dlat double, dlon double")
    publish_journey_messages(spark, plans, legs, f"{scratch}/records").collect()
    n1 = spark.read.parquet(f"{scratch}/records").count()
    publish_journey_messages(spark, plans, legs, f"{scratch}/records").collect()
    assert n1 == spark.read.parquet(f"{scratch}/records").count() == 10
    topics = {r.topic for r in spark.read.parquet(f"{scratch}/records").select("topic").distinct().collect()}
    assert topics == {"vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data"}


def test_publish_flat_feeds_keys(spark):
    gps = spark.createDataFrame([("v", "t", 1.0, 2.0, 3.0, None), ("v", "t", 1.0, 2.0, 3.0, None), ("v", "t", 1.0, 2.0, None, None)],
                                "vehicle_id string, timestamp string, latitude double, longitude double, speed double, received_at timestamp")
    out = feeds.publish_flat_feeds({"gps": gps}, {"gps": "fixes"}).collect()
    assert {r.topic for r in out} == {"fixes"}
    assert out[0].key == out[1].key != out[2].key
    assert json.loads(out[2].value) == {"vehicle_id": "v", "timestamp": "t", "latitude": 1.0, "longitude": 2.0, "speed": None}


def largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merge_writes_the_batch_and_not_the_table(spark, scratch):
    t = StateTable(spark, f"{scratch}/st", largest)
    t.merge(spark.createDataFrame([(f"k{i}", i) for i in range(40)], "k string, v int"))
    t.merge(spark.createDataFrame([("k3", 100)], "k string, v int"))
    assert [spark.read.parquet(p).count() for p in t.parts()] == [40, 1]
    rows = {r.k: r.v for r in t.read().collect()}
    assert len(rows) == 40 and rows["k3"] == 100 and rows["k7"] == 7
    t.merge(spark.createDataFrame([("k3", 100)], "k string, v int"))
    assert {r.k: r.v for r in t.read().collect()} == rows


def test_small_batches_do_not_rewrite_a_large_table(spark, scratch):
    t = StateTable(spark, f"{scratch}/st", largest, compact_after=3)
    t.merge(spark.range(100_000).selectExpr("cast(id as string) k", "cast(id as int) v"))
    large = t.parts()[0]
    for v in range(1, 12):
        t.merge(spark.createDataFrame([("7", 100 * v), (f"new{v}", v)], "k string, v int"))
        assert large in t.parts() and len(t.parts()) <= 3
    rows = {r.k: r.v for r in t.read().where("k = '7' or k like 'new%'").collect()}
    assert rows == {"7": 1100} | {f"new{v}": v for v in range(1, 12)} and t.read().count() == 100_011


def test_open_readers_survive_later_commits(spark, scratch):
    t = StateTable(spark, f"{scratch}/st", largest, compact_after=2)
    t.merge(spark.createDataFrame([("a", 1)], "k string, v int"))
    opened = t.read()
    for v in range(2, 7):
        t.merge(spark.createDataFrame([("a", v)], "k string, v int"))
    assert t.versions() and len(t.parts()) <= 2
    assert [r.v for r in opened.collect()] == [1] and [r.v for r in t.read().collect()] == [6]


def test_replaced_versions_written_here_are_removed_in_time(spark, scratch):
    totals = StateTable(spark, f"{scratch}/tot", keep_seconds=0)
    for v in range(3):
        totals.commit(spark.createDataFrame([(v,)], "v int"))
    assert totals.versions() == [2] and totals.read().collect()[0].v == 2


def test_unfinished_commits_are_not_read(spark, scratch):
    t = StateTable(spark, f"{scratch}/st", largest)
    t.merge(spark.createDataFrame([("a", 1)], "k string, v int"))
    os.makedirs(f"{scratch}/st/v=1")
    t.merge(spark.createDataFrame([("a", 2)], "k string, v int"))
    assert [r.v for r in t.read().collect()] == [2] and t.versions() == []
