"""Broker record validation and decoding on hand-made records.

All records below are made up for the test; some are deliberately corrupted.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from roadlens.schemas import BROKER_SCHEMA as SCHEMA
from roadlens.sources.messages import decode_topic, malformed
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def rec(topic, offset, value, key=b"k"):
    if isinstance(value, dict):
        value = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        value = value.encode("utf-8")
    return (topic, 0, offset, bytearray(key), bytearray(value) if value is not None else None, T0)


@pytest.fixture()
def records(spark):
    ok = {"id": "v1", "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03.5", "location": [10.5, 80.25],
          "speed": 20, "direction": " North ", "make": "M", "model": "X", "year": 2020, "fuelType": "Petrol"}
    rows = [
        rec("vehicle_data", 1, ok),
        rec("vehicle_data", 2, ok),  # redelivered copy
        rec("vehicle_data", 3, None),
        rec("vehicle_data", 4, b"\xff\xfe{}"),
        rec("vehicle_data", 5, '{"id": "v2", "vehicle_id": "car", "timest'),
        rec("vehicle_data", 6, "[1, 2]"),
        rec("vehicle_data", 7, {"id": 5, "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03"}),
        rec("vehicle_data", 8, {"id": "v3", "timestamp": "2026-03-02T01:02:03"}),
        rec("vehicle_data", 9, {"id": "v4", "vehicle_id": "car", "timestamp": "2026-03-02 01:02:03"}),
        rec("vehicle_data", 10, {"id": "v5", "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03",
                                 "location": [1.0], "speed": "fast", "year": 2020.5, "make": 7, "fuelType": None}),
        rec("gps_data", 11, {"id": "g1", "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03"}),
        rec("gps_data", 12, {"id": "g2", "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03", "vehicleType": None}),
        rec("gps_data", 13, {"id": "g3", "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03", "vehicleType": "bus"}),
        rec("gps_data", 15, {"id": "g4", "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03", "vehicleType": 7}),
        rec("emergency_data", 14, {"id": "e1", "vehicle_id": "car", "timestamp": "2026-03-02T01:02:03", "type": "None",
                                   "description": "道路 blocked", "location": [1.5, 2.5, 9.9]}),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_malformed_reasons(records):
    got = {r.offset: r.reason for r in malformed(records).collect()}
    assert got == {3: "null_value", 4: "not_utf8", 5: "not_json", 6: "not_json", 7: "missing_field", 8: "missing_field", 9: "bad_timestamp"}


def test_vehicle_decoding_types_fields_strictly(records):
    rows = {r.id: r for r in decode_topic(records, "vehicle_data").collect()}
    assert set(rows) == {"v1", "v5"}
    v1 = rows["v1"]
    assert v1.event_time == dt.datetime(2026, 3, 2, 1, 2, 3, 500000)
    assert (v1.latitude, v1.longitude, v1.speed, v1.year) == (10.5, 80.25, 20.0, 2020)
    assert v1.direction == " North "
    v5 = rows["v5"]
    assert (v5.latitude, v5.longitude, v5.speed, v5.year, v5.make, v5.fuel_type) == (None, None, None, None, None, None)


def test_gps_default_vehicle_type(records):
    rows = {r.id: r.vehicle_type for r in decode_topic(records, "gps_data").collect()}
    assert rows == {"g1": "private", "g2": "private", "g3": "bus", "g4": None}


def test_emergency_none_type_stays_text(records):
    (r,) = decode_topic(records, "emergency_data").collect()
    assert r.incident_type == "None"
    assert r.description == "道路 blocked"
    assert (r.latitude, r.longitude) == (1.5, 2.5)
