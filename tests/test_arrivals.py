"""Predicted arrival times: what is predicted, how well, and that no prediction looks ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import plain_python as ref
from compare import assert_same_rows
from roadlens.operators import arrivals
from roadlens.operators import journeys as J
from roadlens.plans import journeys

SPLIT = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_error_is_at_most_a_quarter_of_the_mean_guess(spark, request, folder):
    root = request.getfixturevalue(folder)
    plans = {r["journey_id"]: r for r in ref.table(root, "journeys")}
    track = J.rebuild_ticks(spark.read.parquet(f"{root}/journeys.parquet"), spark.read.parquet(f"{root}/journey_legs.parquet")).collect()
    arrived = {r.journey_id: r.elapsed_s for r in track if r.seq == r.arrival_seq}
    left = {(r.journey_id, r.seq): arrived[r.journey_id] - r.elapsed_s if r.journey_id in arrived else None for r in track if r.kept}
    earlier = [s for (j, _), s in left.items() if s is not None and plans[j]["start_time"] < SPLIT]
    guess = sum(earlier) / len(earlier)
    found = journeys.predict_arrival_times(spark, root).collect()
    assert_same_rows([(r.journey_id, r.seq, r.remaining_s) for r in found], [(*k, s) for k, s in left.items() if plans[k[0]]["start_time"] >= SPLIT], ["journey_id", "seq", "remaining_s"])
    assert all(r.predicted_s >= 0 for r in found)
    known = [r for r in found if r.remaining_s is not None]
    assert sum(abs(r.predicted_s - r.remaining_s) for r in known) <= 0.25 * sum(abs(guess - r.remaining_s) for r in known)


def test_features_know_nothing_of_later_legs(spark, sf0001):
    plans, legs = spark.read.parquet(f"{sf0001}/journeys.parquet"), spark.read.parquet(f"{sf0001}/journey_legs.parquet")
    columns = ["journey_id", "seq", *arrivals.FEATURES]
    whole = arrivals.ticks_under_way(plans, legs).where(F.col("seq") <= 10)
    assert_same_rows(arrivals.ticks_under_way(plans, legs.where(F.col("seq") <= 10)), whole, columns)


def test_a_plan_without_movement_and_a_saved_model(spark, scratch):
    """Made-up journeys: one stands still on one axis, one runs away from its destination."""
    plans = spark.createDataFrame([(1, "v", 0.0, 5.0, 1.0, 5.0, SPLIT, 10), (2, "w", 0.0, 0.0, 1.0, 1.0, SPLIT, 10)],
                                  "journey_id bigint, vehicle_id string, origin_latitude double, origin_longitude double, dest_latitude double, dest_longitude double, start_time timestamp, steps int")
    legs = spark.createDataFrame([(1, k, 30, 0.1, 0.0) for k in range(1, 11)] + [(2, k, None, -1.0, -1.0) for k in range(1, 4)],
                                 "journey_id bigint, seq bigint, gap_s int, dlat double, dlon double")
    ticks = arrivals.ticks_under_way(plans, legs)
    arrivals.fit_arrival_model(ticks, f"{scratch}/model")
    found = {(r.journey_id, r.seq): r for r in arrivals.predict_remaining(ticks, f"{scratch}/model").collect()}
    assert len(found) == 12 and all(r.predicted_s >= 0 for r in found.values())
    assert all(abs(found[1, k].predicted_s - 30 * (10 - k)) < 31 for k in range(1, 10)) and found[2, 1].remaining_s is None
