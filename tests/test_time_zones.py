"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from roadlens.plans import journeys, messages, quality, reports


@pytest.mark.parametrize("job", [quality.late_arrival_report, messages.broker_lag_by_topic, journeys.rebuild_event_times,
                                 reports.camera_hourly_volume, journeys.journey_message_publish])
def test_same_result_in_another_zone(spark, sf0001, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = job(spark, sf0001).collect()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        local = job(spark, sf0001)
        cols = local.columns
        assert_same_rows(local, [tuple(r[c] for c in cols) for r in utc], cols, rel=0, abs_=0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
