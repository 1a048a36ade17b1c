"""Journey reconstruction: clocks, exact positions, arrival cut, summaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from roadlens.operators import journeys as J

JOURNEY_SCHEMA = (
    "journey_id bigint, vehicle_id string, origin_latitude double, origin_longitude double, "
    "dest_latitude double, dest_longitude double, start_time timestamp, steps int"
)
LEG_SCHEMA = "journey_id bigint, seq bigint, gap_s int, dlat double, dlon double"
START = dt.datetime(2024, 1, 1, 0, 0, 0)


def plans(spark):
    return spark.createDataFrame(
        [(1, "car", 10.0, 0.0, 8.0, 2.0, START, 4), (2, "van", 37.0841, 78.9997, 22.5862, 86.49945, START, 3),
         (3, "idle", 1.0, 1.0, 2.0, 2.0, START, 2)],
        JOURNEY_SCHEMA,
    )


def legs(spark):
    # Movement legs made up for the test.
    rows = [
        # Journey 1: (9, 1), (8, 1.5), (8, 2) arrives, (9, 1) would be short again.
        (1, 1, 30, -1.0, 1.0), (1, 2, 40, -1.0, 0.5), (1, 2, 40, -1.0, 0.5), (1, 3, 50, 0.0, 0.5), (1, 4, 60, 1.0, -1.0),
        # Journey 2: a null gap and null displacement add nothing; seq 3 is missing.
        (2, 1, 31, -0.1, 0.1), (2, 2, None, None, None), (2, 4, 45, -0.000001, 0.000003),
    ]
    return spark.createDataFrame(rows, LEG_SCHEMA)


def test_truncate_at_arrival_keeps_ticks_before_first_arrival(spark):
    got = sorted((r.journey_id, r.seq, r.latitude, r.longitude) for r in J.truncate_at_arrival(plans(spark), legs(spark)).collect())
    assert [g for g in got if g[0] == 1] == [(1, 1, 9.0, 1.0), (1, 2, 8.0, 1.5)]
    assert [g[1] for g in got if g[0] == 2] == [1, 2, 4]


def test_event_times_and_exact_positions(spark):
    t = {(r.journey_id, r.seq): r for r in J.rebuild_ticks(plans(spark), legs(spark)).collect()}
    assert t[(2, 1)].event_time == START + dt.timedelta(seconds=31)
    assert t[(2, 2)].elapsed_s == 31
    assert t[(2, 4)].event_time == START + dt.timedelta(seconds=76)
    exact = Decimal("37.0841") + Decimal("-0.1") + Decimal("-0.000001")
    assert t[(2, 4)].latitude == float(exact)
    assert t[(2, 4)].longitude == float(Decimal("78.9997") + Decimal("0.1") + Decimal("0.000003"))


def test_arrival_summary_and_distance_cover_every_plan(spark):
    s = {r.journey_id: r for r in J.journey_arrival_summary(plans(spark), legs(spark)).collect()}
    assert (s[1].arrived, s[1].kept_ticks, s[1].arrival_seq) == (True, 2, 3)
    assert s[1].arrival_time == START + dt.timedelta(seconds=120)
    assert (s[1].arrival_latitude, s[1].arrival_longitude) == (8.0, 2.0)
    assert (s[2].arrived, s[2].kept_ticks, s[2].arrival_seq) == (False, 3, None)
    assert (s[3].arrived, s[3].kept_ticks) == (False, 0)
    d = {r.journey_id: r for r in J.journey_distance(plans(spark), legs(spark)).collect()}
    assert d[3].distance_km == 0.0 and d[3].duration_s == 0
    assert d[1].duration_s == 70 and d[1].distance_km > 0


def test_waypoints_end_exactly_at_destination(spark):
    w = sorted((r.journey_id, r.k, r.latitude, r.longitude) for r in J.route_waypoints(plans(spark)).collect())
    assert len(w) == 4 + 3 + 2
    assert w[3] == (1, 4, 8.0, 2.0)
    assert w[6] == (2, 3, 22.5862, 86.49945)


def test_published_keys_are_unique_and_repeatable(spark):
    m1 = J.journey_messages(plans(spark), legs(spark))
    m2 = J.journey_messages(plans(spark), legs(spark))
    k1 = sorted(r.key for r in m1.collect())
    assert len(k1) == len(set(k1)) == 5 * (2 + 3)
    assert k1 == sorted(r.key for r in m2.collect())
