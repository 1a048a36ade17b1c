"""The vehicles nearest to an incident, against a comparison with every vehicle."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

import plain_python as ref
from compare import assert_same_rows
from roadlens.operators.dispatch import nearest_vehicles
from roadlens.plans import incidents

COLUMNS = ["incident_id", "rank", "vehicle_id", "distance_km", "seen_at"]


def timed(rows, key):
    for r in rows:
        time = ref.parse_time(r["timestamp"])
        if time is not None and all(r[c] is not None and math.isfinite(r[c]) for c in ("latitude", "longitude")):
            yield r[key], time, r["latitude"], r["longitude"]


def expected(reports, positions):
    first, seen = {}, defaultdict(list)
    for incident, *place in timed(reports, "incident_id"):
        first[incident] = min(first.get(incident, place), place)
    for vehicle, *place in timed(positions, "vehicle_id"):
        seen[vehicle].append(place)
    seen.pop("Vehicle-Default-000", None)
    for incident, (moment, lat, lon) in first.items():
        near = []
        for vehicle, places in seen.items():
            before = [p for p in places if moment - dt.timedelta(hours=1) <= p[0] <= moment]
            if before:
                time, a, b = min(before, key=lambda p: (moment - p[0], p[1], p[2]))
                near.append((ref.haversine(lat, lon, a, b), vehicle, time))
        for rank, (km, vehicle, time) in enumerate(sorted(near)[:5], 1):
            yield incident, rank, vehicle, km, time


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    positions = ref.table(root, "vehicle_readings") + ref.table(root, "gps_fixes")
    assert_same_rows(incidents.nearest_vehicles_to_incidents(spark, root), expected(ref.table(root, "emergency_reports"), positions), COLUMNS)


def test_search_widens_from_a_crowd_to_the_whole_earth(spark):
    """Made-up vehicles: a crowd, some around it, few elsewhere, also across the date line, with ties and equal times."""
    draw, t0 = random.Random(9), dt.datetime(2026, 3, 2, 12)

    def rows(prefix, n, spread):
        for i in range(n):
            lat, lon = draw.choice([(10.0, 179.99), (60.0, -30.0)])
            lon = (lon + draw.uniform(-spread, spread) + 180) % 360 - 180
            yield f"{prefix}{i % max(1, n // 3)}", (t0 + dt.timedelta(minutes=draw.randint(-70, 70))).isoformat(), lat + draw.uniform(-spread, spread), lon

    seen = [*rows("a", 120, 0.05), *rows("b", 60, 0.6), *rows("c", 60, 5), *rows("d", 20, 20)]
    seen += [("x", t0.isoformat(), 0.0, 0.0), ("y", t0.isoformat(), 0.0, 0.0), ("x", t0.isoformat(), -1.0, 5.0), ("Vehicle-Default-000", t0.isoformat(), 0.0, 0.0)]
    reports = [*rows("i", 60, 0.1), *rows("j", 60, 6), ("alone", t0.isoformat(), 0.0, 0.0), ("early", "2026-03-02T05:00:00", 0.0, 0.0)]
    columns = ["timestamp", "latitude", "longitude"]
    schema = "{} string, timestamp string, latitude double, longitude double"
    found = nearest_vehicles(spark.createDataFrame(reports, schema.format("incident_id")), [spark.createDataFrame(seen, schema.format("vehicle_id"))])
    wanted = list(expected([dict(zip(["incident_id", *columns], r)) for r in reports], [dict(zip(["vehicle_id", *columns], r)) for r in seen]))
    assert_same_rows(found, wanted, COLUMNS)
    assert min(r[3] for r in wanted if r[1] == 5) < 10 and max(r[3] for r in wanted) > 1000
