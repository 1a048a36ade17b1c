"""One table per feed, divided by event day, kept up to date by runs that take in what one day received.

Under ``target`` lie ``tables/<feed>``, divided by event day and by the day the rows were received, ``quarantine`` with
the rows that have no event time, and ``runs``, the log. A run writes only the parts that carry its own date. It can be
repeated at any time, and days for which nothing new came are not touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.concurrency import run_together
from roadlens.functions.timefmt import parse_event_time, utc_date
from roadlens.operators.quality import typed_flat_feed
from roadlens.sources.sinks import delete_path, list_dirs

QUARANTINE = "feed string, record string, received_on date"


def _replace_parts(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` into the table at ``path``, replacing only the parts that it has rows for."""
    df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def _received_on(day: dt.date) -> Column:
    """Rows received on a UTC date, as bounds that the scan can use."""
    midnight = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    start, end = (F.timestamp_seconds(F.lit(s)) for s in (midnight, midnight + 86_400))
    return (F.col("received_at") >= start) & (F.col("received_at") < end)


def _typed(df: DataFrame) -> DataFrame:
    return typed_flat_feed(df).withColumn("event_day", F.to_date("event_time"))


def read_daily_table(spark: SparkSession, target: str, feed: str, like: DataFrame) -> DataFrame:
    """The table of ``feed``; ``like`` is the feed as received, which gives the columns even when the table is empty."""
    schema = _typed(like).withColumn("received_on", F.current_date()).schema
    return spark.read.schema(schema).parquet(f"{target}/tables/{feed}")


def take_in_day(feeds: dict[str, DataFrame], day: dt.date, target: str) -> None:
    """Add the rows received on ``day`` to the tables of their event days. Rows equal in every column count once."""
    spark = next(iter(feeds.values())).sparkSession
    date = F.lit(day).alias("received_on")
    # Equal rows were received at the same moment, so they never come in different runs.
    new = {feed: df.where(_received_on(day)).distinct() for feed, df in feeds.items()}

    def add(feed: str) -> None:
        _replace_parts(_typed(new[feed]).where(F.col("event_time").isNotNull()).select("*", date), f"{target}/tables/{feed}", ["event_day", "received_on"])

    def reject() -> None:
        rows = [
            df.where(parse_event_time("timestamp").isNull()).select(F.lit(feed).alias("feed"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"), date)
            for feed, df in new.items()
        ]
        _replace_parts(reduce(DataFrame.unionByName, rows), f"{target}/quarantine", ["received_on"])

    run_together({feed: (lambda f=feed: add(f)) for feed in feeds} | {"quarantine": reject}, max_workers=5)
    # The log comes last: a run without an entry is not finished and has to be repeated. What a run brought is told by ``received_on``.
    spark.range(1).select(F.current_timestamp().alias("finished_at")).write.mode("overwrite").parquet(f"{target}/runs/received_on={day}")


def finished_runs(spark: SparkSession, target: str) -> set[dt.date]:
    """Dates whose runs are in the log."""
    names = list_dirs(spark, f"{target}/runs")
    return {dt.date.fromisoformat(n.removeprefix("received_on=")) for n in names if n.startswith("received_on=")}


def _by_day_received(feeds: dict[str, DataFrame], days: list[dt.date], path: str) -> dict[str, DataFrame]:
    """Copy the rows received on ``days`` to ``path``, divided by that date, so that each run reads its own rows only."""

    def divide(feed: str, df: DataFrame) -> DataFrame:
        dated = df.withColumn("received_on", utc_date("received_at"))
        # No shuffle: these files are read once, and several for each day let its run read them side by side.
        dated.where(F.col("received_on").isin(days)).write.partitionBy("received_on").parquet(f"{path}/{feed}")
        return df.sparkSession.read.schema(dated.schema).parquet(f"{path}/{feed}")

    return run_together({feed: (lambda f=feed, d=df: divide(f, d)) for feed, df in feeds.items()})


def catch_up(feeds: dict[str, DataFrame], target: str) -> list[dt.date]:
    """Make the run of every date on which rows were received and that is not in the log yet, in order; returns the dates."""
    spark = next(iter(feeds.values())).sparkSession
    dates = reduce(DataFrame.unionByName, [df.select(utc_date("received_at").alias("day")) for df in feeds.values()])
    due = sorted({r.day for r in dates.distinct().collect()} - finished_runs(spark, target))
    if len(due) < 2:
        for day in due:
            take_in_day(feeds, day, target)
        return due
    sorted_out = f"{target}/received-{uuid.uuid4().hex[:12]}"
    try:
        by_day = _by_day_received(feeds, due, sorted_out)
        for day in due:
            take_in_day({feed: df.where(F.col("received_on") == F.lit(day)).drop("received_on") for feed, df in by_day.items()}, day, target)
    finally:
        delete_path(spark, sorted_out)
    return due


def daily_table_report(feeds: dict[str, DataFrame], target: str) -> DataFrame:
    """Per feed and event day: rows, the number of runs that brought them, and the date of the last of these."""
    spark = next(iter(feeds.values())).sparkSession
    reports = [
        read_daily_table(spark, target, feed, df).groupBy(F.col("event_day").alias("day"), "received_on").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy(F.lit(feed).alias("feed"), "day").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("runs"), F.max("received_on").alias("last_run"))
        for feed, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, reports)
