"""Reports over vehicle messages and merged incidents against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest

import plain_python as ref
from compare import assert_same_rows
from roadlens.operators import incidents as incident_ops
from roadlens.operators import messages as message_ops
from roadlens.operators.groups import connected_groups
from roadlens.plans import incidents, messages
from roadlens.schemas import BROKER_SCHEMA
from test_bruteforce import FOLDERS, decoded

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(params=FOLDERS)
def root(request):
    return request.getfixturevalue(request.param)


def flows(sightings):
    """Moves between cameras from (vehicle, time, id, camera) rows."""
    own, found = defaultdict(list), defaultdict(list)
    for vehicle, *seen in sightings:
        own[vehicle].append(tuple(seen))
    for vehicle, seen in own.items():
        seen.sort()
        for (t, _, a), (u, _, b) in zip(seen, seen[1:]):
            if a != b and u - t <= 30 * MINUTE:
                found[a, b].append((vehicle, (u - t).total_seconds()))
    return [(a, b, len(m), len({v for v, _ in m}), sum(s for _, s in m) / len(m)) for (a, b), m in found.items()]


def test_camera_flows(spark, root):
    seen = [(d["vehicle_id"], ref.parse_time(d["timestamp"]), i, d["camera_id"]) for i, d in decoded(root, "traffic_data").items() if isinstance(d.get("camera_id"), str)]
    assert_same_rows(messages.camera_flow_network(spark, root), flows(seen), ["from_camera", "to_camera", "moves", "vehicles", "mean_seconds"])


def test_camera_flows_of_a_busy_vehicle(spark):
    """Made-up sightings: one vehicle id with most rows, equal times, gaps of all lengths."""
    draw, t0 = random.Random(1), dt.datetime(2026, 3, 2)
    rows, time = [], t0
    for i in range(3000):
        time += dt.timedelta(seconds=draw.choice([0, 0, 1, 60, 600, 1800, 1801, 7200]))
        rows.append((draw.choice(["hot"] * 9 + ["a", "b"]), time, f"id{draw.random()}", draw.choice("xyz")))
    made = [{"id": i, "vehicle_id": v, "timestamp": t.isoformat(), "camera_id": c} for v, t, i, c in rows]
    records = [("traffic_data", 0, k, b"k", json.dumps(doc).encode(), t0) for k, doc in enumerate(made)] * 2
    frame = spark.createDataFrame(records, BROKER_SCHEMA).repartition(6)
    assert_same_rows(message_ops.camera_flows(frame), flows(rows), ["from_camera", "to_camera", "moves", "vehicles", "mean_seconds"])
    assert message_ops.camera_flows(frame.limit(0)).isEmpty()


def test_speed_by_weather(spark, root):
    weather = {}
    for i, d in decoded(root, "weather_data").items():
        key = d["vehicle_id"], ref.parse_time(d["timestamp"])
        weather[key] = min(weather.get(key, (i, None)), (i, ref.typed(d, "weatherCondition", "string")), key=lambda w: w[0])
        if weather[key][0] == i:
            weather[key] = i, ref.typed(d, "weatherCondition", "string")
    pairs = []
    for d in decoded(root, "vehicle_data").values():
        key, speed = (d["vehicle_id"], ref.parse_time(d["timestamp"])), ref.typed(d, "speed", "double")
        if speed is not None and key in weather:
            pairs.append((d["vehicle_id"], weather[key][1], speed))
    own, by_condition = defaultdict(list), defaultdict(list)
    for vehicle, _, speed in pairs:
        own[vehicle].append(speed)
    for vehicle, condition, speed in pairs:
        by_condition[condition].append((speed, speed - sum(own[vehicle]) / len(own[vehicle])))
    expected = [(c, len(p), sum(s for s, _ in p) / len(p), sum(x for _, x in p) / len(p)) for c, p in by_condition.items()]
    assert_same_rows(messages.speed_by_weather(spark, root), expected, ["weather_condition", "pairs", "avg_speed", "avg_difference"])


def json_objects(records):
    for r in records:
        try:
            doc = json.loads(bytes(r["value"]).decode())
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            yield r, doc


def schema_rows(records):
    names = {str: "string", int: "number", float: "number", bool: "boolean", list: "array", dict: "object", type(None): "null"}
    topics, found = Counter(), defaultdict(list)
    for r, doc in json_objects(records):
        topics[r["topic"]] += 1
        for field, value in doc.items():
            found[r["topic"], field, names[type(value)]].append(r["broker_time"])
    return [(*key, len(t), len(t) / topics[key[0]], min(t), max(t)) for key, t in found.items()]


SCHEMA_COLUMNS = ["topic", "field", "json_type", "records", "share", "first_seen", "last_seen"]


def test_message_schema(spark, root):
    assert_same_rows(messages.message_schema_report(spark, root), schema_rows(ref.table(root, "telemetry_messages")), SCHEMA_COLUMNS)


def test_message_schema_of_unusual_objects(spark):
    """Made-up values: unknown and repeated names, every type, no fields, text after the object."""
    values = ['{"a": 1, "b": [1], "c": {"d": 2}, "e": null, "f": true, "g": "x", "h": 1.5e300}', '{"a": "x", "a": 2}', "{}", '{"": 1, "é.b": null}',
              '{"a": 1} x', '{"a": 1}] {"b": 2}', '{"n": [{"a": 1}]}', '[{"a": 1}]', "3", "null", " {\"A\": 1} ", '{"a": 12345678901234567890123456789012345678901234567890}']
    t0 = dt.datetime(2026, 3, 2)
    rows = [("t", 0, i, b"k", v.encode(), t0 + i * MINUTE) for i, v in enumerate(values)] + [("t", 0, 99, b"k", None, t0), ("u", 0, 1, b"k", b"{}", t0)]
    records = [dict(zip(["topic", "partition", "offset", "key", "value", "broker_time"], r)) for r in rows]
    assert_same_rows(message_ops.message_schema(spark.createDataFrame(rows, BROKER_SCHEMA)), schema_rows(records), SCHEMA_COLUMNS)


def test_vehicle_registry(spark, root):
    vehicles, latest, times = set(), {}, defaultdict(list)

    def see(vehicle, time, record_id, **known):
        vehicles.add(vehicle)
        if time is not None:
            times[vehicle].append(time)
            for name, value in known.items():
                if value is not None:
                    latest[vehicle, name] = max(latest.get((vehicle, name), ()), (time, record_id, value))

    for r in ref.table(root, "vehicle_readings"):
        see(r["vehicle_id"], ref.parse_time(r["timestamp"]), r["id"], fuel_type=r["fuelType"])
    for r in ref.table(root, "gps_fixes"):
        see(r["vehicle_id"], ref.parse_time(r["timestamp"]), "")
    for r in ref.table(root, "journeys"):
        see(r["vehicle_id"], None, "")
    for i, d in decoded(root, "vehicle_data").items():
        known = {"make": ref.typed(d, "make", "string"), "model": ref.typed(d, "model", "string"), "year": ref.typed(d, "year", "int"), "fuel_type": ref.typed(d, "fuelType", "string")}
        see(d["vehicle_id"], ref.parse_time(d["timestamp"]), i, **known)
    for i, d in decoded(root, "gps_data").items():
        see(d["vehicle_id"], ref.parse_time(d["timestamp"]), i, vehicle_type=ref.typed(d, "vehicleType", "string"))
    names = ["make", "model", "year", "fuel_type", "vehicle_type"]
    expected = [(v, *[latest.get((v, n), (None,) * 3)[2] for n in names], min(times[v], default=None), max(times[v], default=None)) for v in vehicles]
    assert_same_rows(messages.build_vehicle_registry(spark, root), expected, ["vehicle_id", *names, "first_seen", "last_seen"])


def merged(reports):
    """Smallest id of each report's incident, by comparing all pairs: reports are (id, type, time, lat, lon)."""
    root = {r[0]: r[0] for r in reports}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in reports:
        for b in reports:
            if a[0] < b[0] and a[1] == b[1] and abs(a[2] - b[2]) <= 15 * MINUTE and ref.haversine(a[3], a[4], b[3], b[4]) <= 20:
                i, j = sorted((find(a[0]), find(b[0])))
                root[j] = i
    return {i: find(i) for i in root}


def test_duplicate_incidents(spark, root):
    docs = {i: d for i, d in decoded(root, "emergency_data").items() if isinstance(d.get("type"), str) and d["type"] != "None" and None not in ref.location(d)}
    keys = merged([(i, d["type"], ref.parse_time(d["timestamp"]), *ref.location(d)) for i, d in docs.items()])
    own = defaultdict(list)
    for i, key in keys.items():
        own[key].append(docs[i])
    expected = []
    for key, found in own.items():
        times = [ref.parse_time(d["timestamp"]) for d in found]
        expected.append((key, found[0]["type"], len(found), len({d["vehicle_id"] for d in found}), min(times), max(times)))
    assert_same_rows(incidents.merge_duplicate_incidents(spark, root), expected, ["incident_key", "type", "records", "vehicles", "first_time", "last_time"])


def test_chains_of_reports_cross_cells_and_time_slots(spark):
    """Made-up reports: chains just within and just beyond the limits, crowds, a pole and the date line."""
    draw, t0 = random.Random(2), dt.datetime(2026, 3, 2)
    rows = [(f"c{i:03}", "Fire", t0 + i * 15 * MINUTE, 10 + i * 0.1798, 80.0) for i in range(12)]
    rows += [(f"d{i:03}", "Fire", t0 + i * 15 * MINUTE, 10 + i * 0.1799, 85.0) for i in range(12)]
    rows += [(f"e{i:03}", draw.choice(["Fire", "fire"]), t0 + draw.randint(0, 90) * MINUTE, 30 + draw.random(), 179.5 + draw.random()) for i in range(150)]
    rows = [(i, k, t, lat, lon - 360 if lon > 180 else lon) for i, k, t, lat, lon in rows]
    rows += [(f"p{i}", "Fire", t0, 89.95, lon) for i, lon in enumerate([0.0, 90.0, -170.0])]
    frame = spark.createDataFrame(rows, "id string, incident_type string, event_time timestamp_ntz, latitude double, longitude double")
    found = {r.id: r.incident_key for r in incident_ops.merge_reports_of_one_incident(frame.repartition(5)).collect()}
    assert found == merged(rows) and len({found[f"c{i:03}"] for i in range(12)}) == 1
    assert incident_ops.merge_reports_of_one_incident(frame.limit(0)).isEmpty()


def test_groups_of_chains_stars_and_rings(spark):
    chain = [(f"{i:04}", f"{i + 1:04}") for i in range(300)]
    star = [("s500", f"s{i}") for i in range(100, 500)]
    ring = [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r1", "r1")]
    links = spark.createDataFrame(chain + star + ring, "a string, b string")
    expected = {f"{i:04}": "0000" for i in range(1, 301)} | {f"s{i}": "s100" for i in range(101, 501)} | {"r2": "r1", "r3": "r1"}
    assert {r.node: r.root for r in connected_groups(links).collect()} == expected
    assert connected_groups(links.limit(0)).isEmpty()
