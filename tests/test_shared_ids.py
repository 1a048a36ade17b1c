"""Vehicle ids shared by several vehicles, found in a stream, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import plain_python as ref
from compare import assert_same_rows
from roadlens.operators.shared_ids import shared_ids
from roadlens.streaming import jobs
from test_streaming import run_twice

COLUMNS = ["vehicle_id", "readings", "impossible_moves", "first_time", "last_time"]
READINGS = "id string, vehicle_id string, timestamp string, latitude double, longitude double"


def expected(readings):
    own = defaultdict(dict)
    for r in readings:
        time = ref.parse_time(r["timestamp"])
        if time is not None and all(r[c] is not None and math.isfinite(r[c]) for c in ("latitude", "longitude")):
            own[r["vehicle_id"]][r["id"]] = (time, r["id"], r["latitude"], r["longitude"])
    found = []
    for vehicle, rows in own.items():
        rows = sorted(rows.values())
        ends = [b[0] for a, b in zip(rows, rows[1:]) if ref.haversine(*a[2:], *b[2:]) > 1 + 120 * ((b[0] - a[0]) / dt.timedelta(hours=1))]
        if ends:
            found.append((vehicle, len(rows), len(ends), ends[0], ends[-1]))
    return found


def test_late_readings_undo_moves_across_batches_and_a_restart(spark, scratch):
    """Made-up drives at 100 km/h whose readings arrive in any order: only ids with two vehicles remain."""
    draw, t0 = random.Random(4), dt.datetime(2026, 3, 2, 8)
    rows = []
    for v in range(12):
        # Along a meridian a degree is about 111 km. Every third id belongs to two vehicles ten degrees apart.
        for car in range(2 if v % 3 == 0 else 1):
            for k in range(40):
                time = t0 + dt.timedelta(minutes=7 * k, seconds=car)
                rows.append((f"{v}-{car}-{k}", f"v{v}", time.isoformat(), 10.0 * car + 100 / 111.2 * 7 * k / 60, 80.0))
    # A stop over, after which the vehicle is elsewhere: possible only with the reading in between.
    rows += [("s1", "stop", "2026-03-02T08:00:00", 0.0, 0.0), ("s2", "stop", "2026-03-02T08:10:00", 0.1, 0.0), ("s3", "stop", "2026-03-02T08:10:00.5", 0.1, 0.0)]
    rows += [rows[3][:2] + ("soon", 0.0, 0.0), ("n", "v1", "2026-03-02T08:00:01", float("nan"), 0.0), ("i", "v1", "2026-03-02T08:00:01", float("inf"), 0.0)]
    rows += rows[:50]
    draw.shuffle(rows)
    source = os.path.join(scratch, "readings.parquet")
    pq.write_table(spark.createDataFrame(rows, READINGS).toArrow(), source)
    run_twice(spark, f"{scratch}/in", source, 3, lambda s: jobs.shared_vehicle_ids(s, f"{scratch}/ids", f"{scratch}/ck"))
    found = shared_ids(jobs.shared_id_table(spark, f"{scratch}/ids").read())
    wanted = expected([dict(zip([c.split()[0] for c in READINGS.split(", ")], r)) for r in rows])
    assert_same_rows(found, wanted, COLUMNS)
    assert {r[0] for r in wanted} == {"v0", "v3", "v6", "v9"}
