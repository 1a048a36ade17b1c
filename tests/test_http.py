"""HTTP fetch with an injected transport that answers from the request row."""

from __future__ import annotations

import json

from roadlens.sources.http import fetch_feed, request_url


def test_request_url_encodes_parameters():
    assert request_url("http://svc/", "vehicle", None) == "http://svc/vehicle_data"
    assert request_url("http://svc", "gps", {"vehicle_id": "a b", "x": None}) == "http://svc/gps_data?vehicle_id=a+b"


def test_fetch_feed_types_replies_and_keeps_duplicates(spark):
    # Made-up service replies: two identical records, one error and one non-object body.
    rec = {"vehicle_id": "v1", "timestamp": "2026-03-02T00:00:00", "latitude": 1.5, "longitude": 2.5, "speed": 3.0}
    rows = [("1", {"vehicle_id": "v1"}, json.dumps(rec), 200), ("2", None, json.dumps(rec), 200),
            ("3", None, "", 500), ("4", None, "[1]", 200)]
    req = spark.createDataFrame(rows, "request_id string, params map<string,string>, reply string, code int")

    def transport(url, row):
        assert url.startswith("http://svc/gps_data")
        return row["code"], row["reply"]

    out = {r.request_id: r for r in fetch_feed(req, "gps", "http://svc", transport).collect()}
    assert out["1"].latitude == out["2"].latitude == 1.5 and out["1"].vehicle_id == "v1"
    assert out["3"].status == 500 and out["3"].vehicle_id is None
    assert out["4"].vehicle_id is None
