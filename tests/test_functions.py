"""Column functions: event-time parsing, ISO text, ids, rounding, distance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from roadlens.functions import content_uuid, haversine_km, iso_text, md5_prefix_uint, parse_event_time, round_half_away


def test_parse_event_time_accepts_only_zoneless_iso(spark):
    texts = [
        "2024-03-01T08:00:00", "2024-03-01T08:00:00.123456", "2024-03-01T08:00:00.5", "bad", "", None,
        "2024-02-30T08:00:00", "2024-03-01 08:00:00", "2024-03-01T08:00:00Z", "2024-03-01T08:00:00+05:30",
        "2024-03-01", "2024-03-01T08:00:00.1234567", " 2024-03-01T08:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(parse_event_time("t").alias("e")).collect()]
    assert got[:3] == [dt.datetime(2024, 3, 1, 8), dt.datetime(2024, 3, 1, 8, 0, 0, 123456), dt.datetime(2024, 3, 1, 8, 0, 0, 500000)]
    assert got[3:] == [None] * (len(texts) - 3)


def test_iso_text_always_six_digits_and_round_trips(spark):
    df = spark.createDataFrame([("2024-03-01T08:00:00",), ("2024-03-01T08:00:00.12",), (None,)], "t string")
    out = df.select(parse_event_time("t").alias("e")).select("e", iso_text("e").alias("s"))
    out = out.select("e", "s", parse_event_time("s").alias("back")).collect()
    assert [r.s for r in out] == ["2024-03-01T08:00:00.000000", "2024-03-01T08:00:00.120000", None]
    assert all(r.back == r.e for r in out)


def test_rounding_halves_away_from_zero_on_shortest_text(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,), (None,), (1.005,)], "x double")
    got = [r.r for r in df.select(round_half_away("x", 2).alias("r")).collect()]
    assert got == [2.68, 0.13, -0.13, None, 1.01]


def test_content_uuid_is_repeatable_and_distinguishes_null(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", None), (None, 1.0), ("", 1.0), ("a", float("nan"))]
    df = spark.createDataFrame(rows, "v string, x double")
    ids = [r.u for r in df.select(content_uuid("v", "x").alias("u")).collect()]
    assert ids[0] == ids[1]
    assert len(set(ids[1:])) == 5
    assert all(len(u) == 36 and [len(p) for p in u.split("-")] == [8, 4, 4, 4, 12] for u in ids)
    assert all(c in "0123456789abcdef-" for u in ids for c in u)


def test_md5_prefix_is_unsigned(spark):
    import hashlib

    ids = ["x", "123:abc", "zzz"]
    df = spark.createDataFrame([(i,) for i in ids], "i string")
    got = [r.h for r in df.select(md5_prefix_uint(F.col("i")).alias("h")).collect()]
    assert got == [int(hashlib.md5(i.encode()).hexdigest()[:8], 16) for i in ids]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (51.5, 0.0, 51.5, 0.0)], "a double, b double, c double, d double")
    got = [r.k for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("k")).collect()]
    assert math.isclose(got[0], 6371.0 * math.pi / 180, rel_tol=1e-12)
    assert got[1] == 0.0
