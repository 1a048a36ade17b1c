"""Loading message files and feed archives: every line ends up in a table or in the quarantine."""

from __future__ import annotations

import json
import os
from collections import Counter

from roadlens.operators.erasure import erase_vehicles
from roadlens.sources import file_loads

TIME = "2026-03-02T01:02:03"


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_message_lines_are_typed_or_quarantined(spark, scratch):
    """Made-up lines, some deliberately malformed."""
    good = {"timestamp": TIME, "extra": [1], "id": " É ", "vehicle_id": "car", "location": [1, 2.5, 3], "speed": "fast"}
    bad = ["{}", '{"id": "a"', json.dumps(good) + " x", json.dumps(good | {"timestamp": "today"}), json.dumps(good | {"id": 5}), "[]", "plain text"]
    write(f"{scratch}/in/vehicle/a.json", "\n".join([json.dumps(good), "", "  \t", *bad, json.dumps(good | {"location": [1, None]})]) + "\n")
    write(f"{scratch}/in/gps/a.json", json.dumps(good, ensure_ascii=False))
    found = file_loads.load_message_files(spark, {"vehicle_data": f"{scratch}/in/vehicle", "gps_data": f"{scratch}/in/gps"}, f"{scratch}/out")
    rows = Counter((r.topic, r.id, r.vehicle_id, r.event_time.isoformat(), r.latitude, r.longitude) for r in found.collect())
    assert rows == Counter({("vehicle_data", " É ", "car", TIME, 1.0, 2.5): 1, ("vehicle_data", " É ", "car", TIME, None, None): 1, ("gps_data", " É ", "car", TIME, None, None): 1})
    assert Counter((r.topic, r.line) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()) == Counter(("vehicle_data", line) for line in bad)
    assert [r.speed for r in spark.read.parquet(f"{scratch}/out/tables/vehicle_data").collect()] == [None, None]


def test_archive_lines_are_typed_or_quarantined(spark, scratch):
    """Made-up archives, some lines deliberately malformed."""
    write(f"{scratch}/in/vehicle/a.csv", f'id,vehicle_id,timestamp,latitude,longitude,speed,direction,fuelType\n"a ""1""\nb",v,{TIME},1.5,2.5,,"",Petrol\nb,v,never,1,2,3,N,X\nc,v,{TIME},north,2,3,N,X\n')
    write(f"{scratch}/in/gps/a.csv", f"vehicle_id,timestamp,latitude,longitude,speed\n,{TIME},,,1\n,{TIME},,,1\n")
    write(f"{scratch}/in/traffic/a.csv", f"camera_id,timestamp,vehicle_count,latitude,longitude\ncam,{TIME},7.5,1,2\ncam,{TIME},7,1,2\n")
    write(f"{scratch}/in/emergency/a.csv", "incident_id,timestamp,type,latitude,longitude,status\n")
    message = f'w,v,"{{\'latitude\': 3.5, \'longitude\': 4.5}}",{TIME},1,Rain,2,3,4,5'
    header = "timestamp,temperature,humidity,wind_speed,weather_condition"
    write(f"{scratch}/weather/old.csv", "\n".join([header, f"{TIME},1,2,3,Sunny", message, "", header, "junk", f"{TIME},1,2.5,3,Sunny"]))
    found = file_loads.load_feed_archives(spark, f"{scratch}/in", f"{scratch}/weather", f"{scratch}/out")
    assert Counter((r.feed, r.source_id, r.latitude, r.longitude) for r in found.collect()) == Counter({
        ("vehicle", 'a "1"\nb', 1.5, 2.5): 1, ("gps", None, None, None): 2, ("traffic", "cam", 1.0, 2.0): 1,
        ("weather", None, None, None): 1, ("weather", "w", 3.5, 4.5): 1,
    })
    rejects = Counter((r.feed, os.path.basename(r.file), r.text) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert rejects == Counter({
        ("vehicle", "a.csv", "b,v,never,1.0,2.0,3.0,N,X"): 1, ("vehicle", "a.csv", f"c,v,{TIME},north,2,3,N,X"): 1,
        ("traffic", "a.csv", f"cam,{TIME},7.5,1,2"): 1, ("weather", "old.csv", "junk"): 1, ("weather", "old.csv", f"{TIME},1,2.5,3,Sunny"): 1,
    })


def test_erased_vehicles_leave_every_table(spark, scratch):
    """Made-up rows: near matches, other JSON types and rows without a vehicle stay."""
    values = ['{"vehicle_id": "v"}', '{"vehicle_id": "V"}', '{"vehicle_id": ["v"]}', '{"x": {"vehicle_id": "v"}}', "v", '{"vehicle_id": "w", "vehicle_id": "v"}', '{"vehicle_id": "v"} x']
    lines = ["1,v,,,,,,,,", '1,"v",,,,,,,,', "1,w,,,,,,,,", "1,v,,,", "", "1, v,,,,,,,,"]
    tables = {
        "vehicle_readings": spark.createDataFrame([("v", 1.0), ("V", 2.0), (None, float("nan")), ("v", 1.0)], "vehicle_id string, speed double"),
        "telemetry_messages": spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)] + [(98, b"\xff"), (99, None)], "offset long, value binary"),
        "weather_csv_lines": spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], "path string, line_no long, line string"),
        "journeys": spark.createDataFrame([(1, "v"), (2, "w")], "journey_id long, vehicle_id string"),
        "journey_legs": spark.createDataFrame([(1, 1), (1, 2), (2, 1), (3, 1)], "journey_id long, seq long"),
    }
    requests = spark.createDataFrame([("v",), ("v",), ("unknown",), (None,)], "vehicle_id string")
    counts = {r.table_name: (r.rows, r.erased, r.kept) for r in erase_vehicles(tables, requests, f"{scratch}/a").collect()}
    assert counts == {"vehicle_readings": (4, 2, 2), "telemetry_messages": (9, 2, 7), "weather_csv_lines": (6, 2, 4), "journeys": (2, 1, 1), "journey_legs": (4, 2, 2)}
    again = {name: spark.read.parquet(f"{scratch}/a/{name}.parquet") for name in tables}
    assert all(r.erased == 0 for r in erase_vehicles(again, requests, f"{scratch}/b").collect())
    assert all(again[name].exceptAll(df).isEmpty() and again[name].schema == df.schema for name, df in tables.items())
