"""Plain-Python versions of some jobs, written from their definitions, for brute-force checks."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re

import pyarrow.parquet as pq

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def parse_time(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def classify(value):
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        doc = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    if not all(isinstance(doc.get(k), str) for k in ("id", "vehicle_id", "timestamp")):
        return "missing_field", None
    if parse_time(doc["timestamp"]) is None:
        return "bad_timestamp", None
    return None, doc


def typed(doc, name, kind):
    v = doc.get(name)
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind == "double":
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if kind == "int":
        return v if isinstance(v, int) and not isinstance(v, bool) else None
    raise ValueError(kind)


def location(doc):
    loc = doc.get("location")
    if isinstance(loc, list) and len(loc) >= 2:
        return typed({"a": loc[0]}, "a", "double"), typed({"a": loc[1]}, "a", "double")
    return None, None


def haversine(a, b, c, d, r=6371.0):
    x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, x)))


NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
INTEGER = re.compile(r"[+-]?\d+")
MESSAGE_HEADER = "id,vehicle_id,location,timestamp,temperature,weatherCondition,precipitation,windSpeed,humidity,airQualityIndex"
FLAT_HEADER = "timestamp,temperature,humidity,wind_speed,weather_condition"


def weather_line(line):
    """(kind, fields) where kind is skip, flat, message or other."""
    if line is None or line == "" or line in (MESSAGE_HEADER, FLAT_HEADER):
        return "skip", None
    # An unbalanced quote makes the line unusable.
    if line.count('"') % 2:
        return "other", None
    fields = next(csv.reader(io.StringIO(line)), [])
    fields = [None if f == "" else f for f in fields]
    if len(fields) == 5:
        return "flat", fields
    if len(fields) == 10:
        return "message", fields
    return "other", None
