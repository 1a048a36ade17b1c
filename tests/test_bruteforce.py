"""Jobs over the real tables against plain-Python versions written from their definitions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import plain_python as ref
from compare import assert_same_rows
from roadlens.plans import incidents, journeys, messages, models, quality, reports

FOLDERS = ["sf001", "odd"]

FIELDS = {
    "vehicle_data": [("speed", "speed", "double"), ("direction", "direction", "string"), ("make", "make", "string"),
                     ("model", "model", "string"), ("year", "year", "int"), ("fuelType", "fuel_type", "string")],
    "weather_data": [("temperature", "temperature", "double"), ("weatherCondition", "weather_condition", "string"),
                     ("precipitation", "precipitation", "double"), ("windSpeed", "wind_speed", "double"),
                     ("humidity", "humidity", "int"), ("airQualityIndex", "air_quality_index", "double")],
}


def decoded(root, topic):
    out = {}
    for r in ref.table(root, "telemetry_messages"):
        if r["topic"] != topic:
            continue
        reason, doc = ref.classify(r["value"])
        if reason is None:
            out[doc["id"]] = doc
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_malformed_reasons(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = []
    for r in ref.table(root, "telemetry_messages"):
        reason, _ = ref.classify(r["value"])
        if reason:
            expected.append((r["topic"], r["partition"], r["offset"], reason))
    assert_same_rows(messages.malformed_messages(spark, root), expected, ["topic", "partition", "offset", "reason"])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("topic", ["vehicle_data", "weather_data"])
def test_typed_topics(spark, request, folder, topic):
    root = request.getfixturevalue(folder)
    expected = []
    for i, doc in decoded(root, topic).items():
        lat, lon = ref.location(doc)
        row = [i, doc["vehicle_id"], ref.parse_time(doc["timestamp"]), lat, lon]
        row += [ref.typed(doc, w, k) for w, _, k in FIELDS[topic]]
        expected.append(tuple(row))
    job = messages.vehicle_messages_typed if topic == "vehicle_data" else messages.weather_messages_typed
    cols = ["id", "vehicle_id", "event_time", "latitude", "longitude"] + [n for _, n, _ in FIELDS[topic]]
    assert_same_rows(job(spark, root), expected, cols, rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_vehicle_tracks(spark, request, folder):
    root = request.getfixturevalue(folder)
    per = defaultdict(list)
    for i, doc in decoded(root, "vehicle_data").items():
        per[doc["vehicle_id"]].append((ref.parse_time(doc["timestamp"]), i, ref.location(doc), ref.typed(doc, "speed", "double")))
    expected = []
    for v, rows in per.items():
        first = min(rows, key=lambda x: (x[0], x[1]))
        last = min(rows, key=lambda x: (-x[0].timestamp(), x[1]))
        speeds = [x[3] for x in rows if x[3] is not None]
        expected.append((v, len(rows), first[0], max(x[0] for x in rows), *first[2], *last[2],
                         sum(speeds) / len(speeds) if speeds else None))
    cols = ["vehicle_id", "ticks", "first_time", "last_time", "first_latitude", "first_longitude", "last_latitude",
            "last_longitude", "avg_speed"]
    assert_same_rows(messages.message_vehicle_tracks(spark, root), expected, cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_archive_ingest(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = []
    for r in ref.table(root, "weather_csv_lines"):
        kind, f = ref.weather_line(r["line"])
        if kind in ("skip", "other"):
            continue
        if kind == "flat":
            ts, t, h, w, cond = f
            ident = veh = loc = p = a = None
        else:
            ident, veh, loc, ts, t, cond, p, w, h, a = f
        et = ref.parse_time(ts)
        nums = [t, w, p, a]
        ok = et is not None and all(x is None or ref.NUMBER.fullmatch(x) for x in nums)
        ok = ok and (h is None or ref.INTEGER.fullmatch(h) is not None)
        lat = lon = None
        if kind == "message":
            m = __import__("re").fullmatch(r"\{'latitude': ([^,]+), 'longitude': ([^}]+)\}", loc or "")
            ok = ok and m is not None
            if m:
                lat, lon = float(m.group(1)), float(m.group(2))
        if not ok:
            continue
        num = lambda x: float(x) if x is not None else None
        expected.append((r["path"], r["line_no"], kind, ident, veh, lat, lon, et, num(t), int(h) if h else None, num(w), cond, num(p), num(a)))
    cols = ["path", "line_no", "layout", "id", "vehicle_id", "latitude", "longitude", "event_time", "temperature",
            "humidity", "wind_speed", "weather_condition", "precipitation", "air_quality_index"]
    assert_same_rows(quality.weather_archive_ingest(spark, root), expected, cols, rel=0, abs_=0)


def _journeys_by_hand(root):
    plans = {j["journey_id"]: j for j in ref.table(root, "journeys")}
    legs = defaultdict(dict)
    for l in ref.table(root, "journey_legs"):
        legs[l["journey_id"]][l["seq"]] = l
    ticks = {}
    for jid, plan in plans.items():
        elapsed, dlat, dlon, out = 0, Decimal(0), Decimal(0), []
        for seq in sorted(legs.get(jid, {})):
            l = legs[jid][seq]
            elapsed += l["gap_s"] or 0
            dlat += Decimal(repr(l["dlat"])) if l["dlat"] is not None else 0
            dlon += Decimal(repr(l["dlon"])) if l["dlon"] is not None else 0
            lat = float(Decimal(repr(plan["origin_latitude"])) + dlat)
            lon = float(Decimal(repr(plan["origin_longitude"])) + dlon)
            sg = lambda x: (x > 0) - (x < 0)
            arrived = ((lat - plan["dest_latitude"]) * sg(plan["dest_latitude"] - plan["origin_latitude"]) >= 0
                       and (lon - plan["dest_longitude"]) * sg(plan["dest_longitude"] - plan["origin_longitude"]) >= 0)
            out.append((seq, elapsed, lat, lon, arrived))
        ticks[jid] = out
    return plans, ticks


@pytest.mark.parametrize("folder", FOLDERS)
def test_journey_summary_and_distance(spark, request, folder):
    root = request.getfixturevalue(folder)
    plans, ticks = _journeys_by_hand(root)
    summary, dist = [], []
    for jid, plan in plans.items():
        t = ticks[jid]
        first = next((x for x in t if x[4]), None)
        kept = [x for x in t if first is None or x[0] < first[0]]
        start = plan["start_time"].replace(tzinfo=None)
        summary.append((jid, first is not None, len(kept), first[0] if first else None,
                        (start + __import__("datetime").timedelta(seconds=first[1])) if first else None,
                        first[2] if first else None, first[3] if first else None))
        pts = [(plan["origin_latitude"], plan["origin_longitude"])] + [(x[2], x[3]) for x in kept]
        dist.append((jid, sum(ref.haversine(*pts[i], *pts[i + 1]) for i in range(len(pts) - 1)), kept[-1][1] if kept else 0))
    assert_same_rows(journeys.journey_arrival_summary(spark, root), summary,
                     ["journey_id", "arrived", "kept_ticks", "arrival_seq", "arrival_time", "arrival_latitude", "arrival_longitude"], rel=0, abs_=0)
    assert_same_rows(journeys.journey_distance(spark, root), dist, ["journey_id", "distance_km", "duration_s"], rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_incidents_near_cameras(spark, request, folder):
    root = request.getfixturevalue(folder)
    inc, cam = {}, {}
    for r in sorted(ref.table(root, "emergency_reports"), key=lambda r: (r["received_at"], r["latitude"], r["longitude"])):
        inc.setdefault(r["incident_id"], (r["latitude"], r["longitude"]))
    rows = [r for r in ref.table(root, "traffic_counts") if r["latitude"] is not None and r["longitude"] is not None]
    for r in sorted(rows, key=lambda r: (r["received_at"], r["latitude"], r["longitude"])):
        cam.setdefault(r["camera_id"], (r["latitude"], r["longitude"]))
    expected = [(i, c, ref.haversine(*p, *q)) for i, p in inc.items() for c, q in cam.items() if ref.haversine(*p, *q) <= 2.0]
    assert_same_rows(incidents.incidents_near_cameras(spark, root), expected, ["incident_id", "camera_id", "distance_km"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_incident_latest_status(spark, request, folder):
    root = request.getfixturevalue(folder)
    rank = {"Reported": 0, "In Progress": 1, "Resolved": 2}
    per = defaultdict(set)
    for r in ref.table(root, "emergency_reports"):
        et = ref.parse_time(r["timestamp"])
        if r["status"] is None or et is None:
            continue
        per[r["incident_id"]].add((et, r["received_at"], rank.get(r["status"], -1), r["status"], r["type"], r["latitude"], r["longitude"]))
    expected = []
    for i, reps in per.items():
        best = max(reps, key=lambda x: (x[0], x[1], x[2]))
        expected.append((i, best[3], best[0], best[4], best[5], best[6], len(reps)))
    cols = ["incident_id", "status", "event_time", "type", "latitude", "longitude", "reports"]
    assert_same_rows(incidents.incident_latest_status(spark, root), expected, cols, rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_within_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    speeds = defaultdict(list)
    for r in ref.table(root, "vehicle_readings"):
        if r["speed"] is not None and not math.isnan(r["speed"]):
            speeds[r["direction"]].append(r["speed"])
    for row in reports.approx_speed_quantiles(spark, root).collect():
        s = sorted(speeds[row.direction])
        n = len(s)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
    days = defaultdict(set)
    for t in ("vehicle_readings", "gps_fixes"):
        for r in ref.table(root, t):
            et = ref.parse_time(r["timestamp"])
            if et is not None:
                days[et.date()].add(r["vehicle_id"])
    got = {r.day: r.vehicles for r in reports.approx_distinct_vehicles_per_day(spark, root).collect()}
    assert set(got) == set(days)
    assert all(abs(got[d] - len(v)) <= 0.05 * len(v) for d, v in days.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_model_comparison_laws(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = models._rows(spark, root)
    from roadlens.operators import ml

    train, test = ml.split_train_test(rows)
    labels = Counter(r.label for r in train.select("label").collect())
    top = labels.most_common(1)[0][0]
    test_labels = [r.label for r in test.select("label").collect()]
    floor = sum(1 for x in test_labels if x == top) / len(test_labels) - 0.02
    for r in models.fuel_type_model_comparison(spark, root).collect():
        assert r.accuracy >= floor, (r.model, r.accuracy, floor)
        assert r.test_rows == len(test_labels)
    for r in models.fuel_type_leaked_label_comparison(spark, root).collect():
        assert r.accuracy >= 0.99


WIRE = ["id", "vehicle_id", "timestamp", "latitude", "longitude", "speed", "direction", "fuelType"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_archive_reads_back_the_input(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = [tuple(r[c] for c in WIRE) for r in ref.table(root, "vehicle_readings")]
    assert_same_rows(quality.vehicle_csv_archive(spark, root), expected, WIRE, rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_encoded_messages_decode_to_their_rows(spark, request, folder):
    import json

    root = request.getfixturevalue(folder)
    rows = {r["id"]: r for r in ref.table(root, "vehicle_readings")}
    got = quality.encode_vehicle_messages(spark, root).collect()
    assert len(got) == len(rows)
    for m in got:
        doc = json.loads(m.value)
        assert list(doc) == WIRE and m.key == doc["id"]
        src = rows[m.key]
        for c in WIRE:
            v = src[c]
            if isinstance(v, float) and math.isnan(v):
                v = None
            assert doc[c] == v, (c, doc[c], v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stable_ids_follow_content(spark, request, folder):
    root = request.getfixturevalue(folder)
    cols = ["vehicle_id", "timestamp", "latitude", "longitude", "speed"]
    ids = defaultdict(set)
    for r in quality.stable_record_ids(spark, root).collect():
        content = tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in cols)
        ids[content].add(r.record_id)
    assert all(len(v) == 1 for v in ids.values())
    assert len({next(iter(v)) for v in ids.values()}) == len(ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_iso_text_parses_back(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = {r["id"]: ref.parse_time(r["timestamp"]) for r in ref.table(root, "vehicle_readings")}
    got = quality.iso_event_times(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        assert r.event_time == expected[r.id]
        assert (r.iso_text is None) == (r.event_time is None)
        if r.iso_text:
            assert len(r.iso_text) == 26 and ref.parse_time(r.iso_text) == r.event_time


def _valid_docs(root):
    out = defaultdict(dict)
    for r in ref.table(root, "telemetry_messages"):
        reason, doc = ref.classify(r["value"])
        if reason is None:
            out[r["topic"]][doc["id"]] = (doc, r)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_reassemble_ticks(spark, request, folder):
    root = request.getfixturevalue(folder)
    docs = _valid_docs(root)
    parts = {"vehicle_data": lambda d: (*ref.location(d), ref.typed(d, "speed", "double")),
             "gps_data": lambda d: (ref.typed(d, "speed", "double"),),
             "traffic_data": lambda d: (ref.typed(d, "camera_id", "string"),),
             "weather_data": lambda d: (ref.typed(d, "temperature", "double"), ref.typed(d, "weatherCondition", "string")),
             "emergency_data": lambda d: (ref.typed(d, "type", "string"), ref.typed(d, "status", "string"))}
    best = defaultdict(dict)
    for topic, items in docs.items():
        for i, (d, _) in items.items():
            k = (d["vehicle_id"], ref.parse_time(d["timestamp"]))
            if topic not in best[k] or i < best[k][topic][0]:
                best[k][topic] = (i, parts[topic](d))
    expected = []
    for k, t in best.items():
        if "vehicle_data" not in t:
            continue
        row = list(k)
        for topic, fn in parts.items():
            row += list(t[topic][1]) if topic in t else [None] * (3 if topic == "vehicle_data" else 2 if topic in ("weather_data", "emergency_data") else 1)
        expected.append(tuple(row))
    cols = ["vehicle_id", "event_time", "latitude", "longitude", "speed", "gps_speed", "camera_id", "temperature",
            "weather_condition", "incident_type", "incident_status"]
    assert_same_rows(messages.reassemble_ticks(spark, root), expected, cols, rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_broker_lag(spark, request, folder):
    import datetime as dt

    root = request.getfixturevalue(folder)
    agg = {}
    for r in ref.table(root, "telemetry_messages"):
        reason, doc = ref.classify(r["value"])
        if reason:
            continue
        et = ref.parse_time(doc["timestamp"]).replace(tzinfo=dt.timezone.utc)
        lag = (r["broker_time"] - et).total_seconds()
        k = (r["topic"], et.date())
        n, late, mx = agg.get(k, (0, 0, None))
        agg[k] = (n + 1, late + (lag > 3600), lag if mx is None else max(mx, lag))
    expected = [(*k, *v) for k, v in agg.items()]
    assert_same_rows(messages.broker_lag_by_topic(spark, root), expected, ["topic", "day", "records", "late", "max_lag_s"], rel=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_camera_sliding_and_rush_hour(spark, request, folder):
    import datetime as dt

    root = request.getfixturevalue(folder)
    win = defaultdict(lambda: [0, 0])
    for r in ref.table(root, "traffic_counts"):
        et = ref.parse_time(r["timestamp"])
        if et is None or r["vehicle_count"] is None:
            continue
        base = et.replace(minute=et.minute - et.minute % 15, second=0, microsecond=0)
        for back in range(4):
            s = base - dt.timedelta(minutes=15 * back)
            win[(r["camera_id"], s)][0] += r["vehicle_count"]
            win[(r["camera_id"], s)][1] += 1
    expected = [(c, s, s + dt.timedelta(hours=1), t, n) for (c, s), (t, n) in win.items()]
    assert_same_rows(reports.camera_sliding_volume(spark, root), expected,
                     ["camera_id", "window_start", "window_end", "total", "readings"], rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_speed_by_direction(spark, request, folder):
    import numpy as np

    root = request.getfixturevalue(folder)
    rows = {r["id"]: r for r in ref.table(root, "vehicle_readings")}
    g = defaultdict(list)
    for r in rows.values():
        et = ref.parse_time(r["timestamp"])
        if et is not None:
            g[(et.replace(minute=0, second=0, microsecond=0), r["direction"])].append(r["speed"])
    expected = []
    for (h, d), sp in g.items():
        vals = [float(np.float32(x)) for x in sp if x is not None]
        avg = (float("nan") if any(math.isnan(x) for x in vals) else sum(vals) / len(vals)) if vals else None
        expected.append((h, d, len(sp), avg))
    assert_same_rows(reports.hourly_speed_by_direction(spark, root), expected, ["hour_start", "direction", "readings", "avg_speed"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_stats_and_rounding(spark, request, folder):
    from decimal import ROUND_HALF_UP

    root = request.getfixturevalue(folder)
    docs = {i: d for i, (d, _) in _valid_docs(root)["weather_data"].items()}
    g = defaultdict(list)
    for d in docs.values():
        g[ref.typed(d, "weatherCondition", "string")].append(d)

    def mean(ds, f, kind="double"):
        v = [ref.typed(d, f, kind) for d in ds]
        v = [x for x in v if x is not None]
        return sum(v) / len(v) if v else None

    expected = [(c, len(ds), mean(ds, "temperature"), mean(ds, "precipitation"), mean(ds, "windSpeed"),
                 mean(ds, "humidity", "int"), mean(ds, "airQualityIndex")) for c, ds in g.items()]
    cols = ["weather_condition", "records", "avg_temperature", "avg_precipitation", "avg_wind_speed", "avg_humidity", "avg_air_quality_index"]
    assert_same_rows(messages.weather_condition_stats(spark, root), expected, cols)

    def rnd(x):
        return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    expected = [(i, rnd(ref.typed(d, "temperature", "double")), rnd(ref.typed(d, "precipitation", "double")),
                 rnd(ref.typed(d, "windSpeed", "double"))) for i, d in docs.items()]
    assert_same_rows(messages.round_weather_measures(spark, root), expected,
                     ["id", "temperature", "precipitation", "wind_speed"], rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_temperature_humidity_grid(spark, request, folder):
    root = request.getfixturevalue(folder)
    cells = Counter()
    for r in ref.table(root, "weather_csv_lines"):
        kind, f = ref.weather_line(r["line"])
        if kind not in ("flat", "message"):
            continue
        ts, t, h = (f[0], f[1], f[2]) if kind == "flat" else (f[3], f[4], f[8])
        if ref.parse_time(ts) is None or t is None or h is None or not ref.NUMBER.fullmatch(t) or not ref.NUMBER.fullmatch(h):
            continue
        cells[(math.floor(float(t) / 5) * 5.0, math.floor(float(h) / 10) * 10.0)] += 1
    expected = [(a, b, n) for (a, b), n in cells.items()]
    assert_same_rows(reports.temperature_humidity_grid(spark, root), expected, ["temperature", "humidity", "n"], rel=0, abs_=0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_quality(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = []
    for feed, t in [("vehicle", "vehicle_readings"), ("gps", "gps_fixes"), ("traffic", "traffic_counts"), ("emergency", "emergency_reports")]:
        rows = ref.table(root, t)
        for c in rows[0]:
            bad = sum(1 for r in rows if r["timestamp"] is not None and ref.parse_time(r["timestamp"]) is None) if c == "timestamp" else 0
            expected.append((feed, c, len(rows), sum(1 for r in rows if r[c] is None), bad))
    assert_same_rows(quality.feed_quality_report(spark, root), expected, ["feed", "column_name", "rows", "nulls", "bad_time"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_codes_and_rule_metrics(spark, request, folder):
    import hashlib

    root = request.getfixturevalue(folder)
    rows = {r["id"]: r for r in ref.table(root, "vehicle_readings")}
    values = sorted({r["fuelType"] for r in rows.values() if r["fuelType"] is not None})
    code = {v: i for i, v in enumerate(values)}
    expected = [(i, r["fuelType"], code.get(r["fuelType"], -1)) for i, r in rows.items()]
    assert_same_rows(models.encode_fuel_type(spark, root), expected, ["id", "fuel_type", "fuel_code"])

    fuels = ["Diesel", "Electric", "Hybrid", "Petrol"]
    ok = lambda x: x is not None and not math.isnan(x)
    model = [(i, float(fuels.index(r["fuelType"]))) for i, r in rows.items()
             if r["fuelType"] in fuels and ok(r["speed"]) and ok(r["latitude"]) and ok(r["longitude"])]
    pred = []
    for i, label in model:
        h = int(hashlib.md5(i.encode()).hexdigest()[:8], 16)
        pred.append((label, label if h % 5 < 3 else float(h % 4)))
    pos = [p for l, p in pred if l > 0.5]
    neg = [p for l, p in pred if l <= 0.5]
    cnt = Counter(neg)
    auc = sum(sum(c for s, c in cnt.items() if s < p) + cnt[p] / 2 for p in pos) / (len(pos) * len(neg))
    got = models.auc_predicted_class(spark, root).collect()[0]
    assert (got.positives, got.negatives) == (len(pos), len(neg)) and math.isclose(got.auc, auc, rel_tol=1e-12)
    classes = sorted({int(x) for pair in pred for x in pair})
    cm = Counter((int(a), int(b)) for a, b in pred)
    expected = [(a, b, fuels[a], fuels[b], cm[(a, b)]) for a in classes for b in classes]
    assert_same_rows(models.confusion_matrix(spark, root), expected, ["label", "prediction", "label_name", "prediction_name", "n"])


def _model_rows_py(root):
    fuels = ["Diesel", "Electric", "Hybrid", "Petrol"]
    ok = lambda x: x is not None and not math.isnan(x)
    rows = {r["id"]: r for r in ref.table(root, "vehicle_readings")}
    return {i: (r["speed"], r["latitude"], r["longitude"], float(fuels.index(r["fuelType"])))
            for i, r in rows.items() if r["fuelType"] in fuels and ok(r["speed"]) and ok(r["latitude"]) and ok(r["longitude"])}


def _is_train(i):
    import hashlib

    return int(hashlib.md5(f"123:{i}".encode()).hexdigest()[:8], 16) % 100 < 80


@pytest.mark.parametrize("folder", ["sf001"])
def test_model_outputs_obey_their_laws(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = _model_rows_py(root)
    train = {i: v for i, v in rows.items() if _is_train(i)}
    test = {i: v for i, v in rows.items() if not _is_train(i)}
    labels = Counter(v[3] for v in train.values())
    top, top_n = labels.most_common(1)[0]

    assert_same_rows(models.assemble_features(spark, root), [(i, v[3], list(v[:3])) for i, v in rows.items()],
                     ["id", "label"], rel=0, abs_=0)
    coefs = models.fit_logistic(spark, root).collect()
    assert sorted(r.class_code for r in coefs) == sorted(int(c) for c in labels)
    hits = 0
    for s, la, lo, label in train.values():
        scores = {r.class_code: r.intercept + r.coef_speed * s + r.coef_latitude * la + r.coef_longitude * lo for r in coefs}
        hits += max(scores, key=scores.get) == int(label)
    assert hits / len(train) >= top_n / len(train) - 0.02

    imp = {r.feature: r.importance for r in models.fit_forest(spark, root).collect()}
    assert set(imp) == {"speed", "latitude", "longitude"} and all(v >= 0 for v in imp.values())
    assert math.isclose(sum(imp.values()), 1.0, abs_tol=1e-9)

    scored = models.score_holdout(spark, root).collect()
    assert len(scored) == 2 * len(test)
    share = sum(1 for v in test.values() if v[3] == top) / len(test)
    for name in ("logistic_regression", "random_forest"):
        preds = [r for r in scored if r.model == name]
        assert {r.id for r in preds} == set(test)
        assert all(r.prediction in labels for r in preds)
        assert sum(r.prediction == r.label for r in preds) / len(preds) >= share - 0.02


@pytest.mark.parametrize("folder", FOLDERS)
def test_flat_ingest_counts(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = []
    for feed, t in [("vehicle", "vehicle_readings"), ("gps", "gps_fixes"), ("traffic", "traffic_counts"), ("emergency", "emergency_reports")]:
        rows = ref.table(root, t)
        ok = [r for r in rows if ref.parse_time(r["timestamp"]) is not None]
        distinct = {tuple(("nan" if isinstance(v, float) and math.isnan(v) else v) for v in r.values()) for r in ok}
        expected.append((feed, len(rows), len(rows) - len(ok), len(ok) - len(distinct), len(distinct)))
    assert_same_rows(quality.flat_feed_ingest(spark, root), expected, ["feed", "rows_in", "rejected", "repeats", "written"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_publishers_obey_their_laws(spark, request, folder):
    import json

    root = request.getfixturevalue(folder)
    flat = quality.publish_flat_feeds(spark, root).collect()
    sizes = {t: len(ref.table(root, t)) for t in ["vehicle_readings", "gps_fixes", "traffic_counts", "emergency_reports"]}
    by_topic = Counter(r.topic for r in flat)
    assert by_topic == Counter({"vehicle_data": sizes["vehicle_readings"], "gps_data": sizes["gps_fixes"],
                                "traffic_data": sizes["traffic_counts"], "emergency_data": sizes["emergency_reports"]})
    for topic in ("gps_data", "traffic_data"):
        by_value = defaultdict(set)
        for r in flat:
            if r.topic == topic:
                by_value[r.value].add(r.key)
        assert all(len(k) == 1 for k in by_value.values())
        assert len({next(iter(k)) for k in by_value.values()}) == len(by_value)
    for r in flat:
        doc = json.loads(r.value)
        if r.topic == "vehicle_data":
            assert r.key == doc["id"]
        if r.topic == "emergency_data":
            assert r.key == doc["incident_id"]

    pub = journeys.journey_message_publish(spark, root).collect()
    kept = {(r.journey_id, r.seq) for r in journeys.truncate_at_arrival(spark, root).collect()}
    assert len(pub) == 5 * len(kept) and len({r.key for r in pub}) == len(pub)
    for r in pub:
        doc = json.loads(r.value)
        assert doc["id"] == r.key and doc["vehicle_id"] == r.vehicle_id
        assert ref.parse_time(doc["timestamp"]) is not None and len(doc["timestamp"]) == 26
        assert ("location" in doc) == (r.topic != "gps_data")
        if "location" in doc:
            assert doc["location"] == [r.latitude, r.longitude]


@pytest.mark.parametrize("folder", FOLDERS)
def test_two_panel_report_equals_its_panels(spark, request, folder):
    root = request.getfixturevalue(folder)
    expected = [("avg_speed_by_direction", r.direction, r.avg_speed) for r in reports.avg_speed_by_direction(spark, root).collect()]
    expected += [("avg_vehicle_count_by_camera", r.camera_id, r.avg_vehicle_count) for r in reports.avg_count_by_camera(spark, root).collect()]
    assert_same_rows(reports.speed_and_camera_report(spark, root), expected, ["panel", "group_key", "value"], rel=0, abs_=0)
