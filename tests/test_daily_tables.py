"""Daily tables after many runs, against a single pass over everything in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

import plain_python as ref
from compare import assert_same_rows
from roadlens.plans import quality
from roadlens.schemas import FLAT_TABLES
from roadlens.sources import daily_tables as daily

COLUMNS = ["feed", "day", "rows", "runs", "last_run"]
UTC = dt.timezone.utc


def expected(root):
    for feed, table in FLAT_TABLES.items():
        days = defaultdict(list)
        for row in {tuple((k, "NaN" if v != v else v) for k, v in r.items()) for r in ref.table(root, table)}:
            r = dict(row)
            time = ref.parse_time(r["timestamp"])
            if time is not None:
                days[time.date()].append(r["received_at"].astimezone(UTC).date())
        for day, runs in days.items():
            yield feed, day, len(runs), len(set(runs)), max(runs)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_equals_one_run_over_everything(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(quality.update_daily_tables(spark, root), expected(root), COLUMNS)


def files(folder):
    return {os.path.join(base, f): os.stat(os.path.join(base, f)).st_mtime_ns for base, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_runs_touch_only_days_with_new_rows_and_can_be_repeated(spark, scratch):
    """Made-up fixes: late ones, copies, rejects, and a run around midnight UTC."""
    schema = "vehicle_id string, timestamp string, speed double, received_at timestamp"
    first = [
        ("a", "2026-03-01T10:00:00", 1.0, dt.datetime(2026, 3, 1, 23, 59, 59, 999999, UTC)), ("b", "2026-03-01T11:00:00", float("nan"), dt.datetime(2026, 3, 1, 12, tzinfo=UTC)),
        ("b", "2026-03-01T11:00:00", float("nan"), dt.datetime(2026, 3, 1, 12, tzinfo=UTC)), ("c", "soon", None, dt.datetime(2026, 3, 1, 12, tzinfo=UTC)),
        ("d", "2026-02-20T11:00:00", None, dt.datetime(2026, 3, 1, 12, tzinfo=UTC)),
    ]
    later = [("e", "2026-03-02T00:00:00", 1.0, dt.datetime(2026, 3, 2, tzinfo=UTC)), ("f", "2026-03-01T23:00:00", None, dt.datetime(2026, 3, 2, 1, tzinfo=UTC))]
    feeds = {"gps": spark.createDataFrame(first, schema)}
    assert daily.catch_up(feeds, scratch) == [dt.date(2026, 3, 1)]
    before = files(f"{scratch}/tables")
    feeds = {"gps": spark.createDataFrame(first + later, schema)}
    assert daily.catch_up(feeds, scratch) == [dt.date(2026, 3, 2)] and daily.catch_up(feeds, scratch) == []
    after = files(f"{scratch}/tables")
    assert before.items() <= after.items() and len(after) > len(before)
    wanted = [
        ("gps", dt.date(2026, 2, 20), 1, 1, dt.date(2026, 3, 1)), ("gps", dt.date(2026, 3, 1), 3, 2, dt.date(2026, 3, 2)), ("gps", dt.date(2026, 3, 2), 1, 1, dt.date(2026, 3, 2)),
    ]
    assert_same_rows(daily.daily_table_report(feeds, scratch), wanted, COLUMNS)
    daily.take_in_day(feeds, dt.date(2026, 3, 1), scratch)
    assert_same_rows(daily.daily_table_report(feeds, scratch), wanted, COLUMNS)
    assert [r.received_on for r in spark.read.parquet(f"{scratch}/runs").orderBy("received_on").collect()] == [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    rejects = spark.read.schema(daily.QUARANTINE).parquet(f"{scratch}/quarantine").collect()
    assert [(r.feed, r.received_on, "soon" in r.record) for r in rejects] == [("gps", dt.date(2026, 3, 1), True)]


def test_each_of_many_runs_reads_only_the_rows_of_its_day(spark, scratch, monkeypatch):
    """Made-up fixes of three days, taken in at once."""
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 5)]
    rows = [(f"v{i}", f"{day}T10:00:00", float(i), dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)) for n, day in enumerate(days, 1) for i in range(n)]
    feeds = {"gps": spark.createDataFrame(rows, "vehicle_id string, timestamp string, speed double, received_at timestamp")}
    given, take_in_day = [], daily.take_in_day

    def count_and_take_in(feeds, day, target):
        given.append((day, feeds["gps"].count()))
        take_in_day(feeds, day, target)

    monkeypatch.setattr(daily, "take_in_day", count_and_take_in)
    assert daily.catch_up(feeds, scratch) == days
    assert given == [(day, n) for n, day in enumerate(days, 1)]
    assert_same_rows(daily.daily_table_report(feeds, scratch), [("gps", day, n, 1, day) for n, day in enumerate(days, 1)], COLUMNS)
    assert sorted(os.listdir(scratch)) == ["quarantine", "runs", "tables"]
