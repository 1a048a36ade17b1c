"""Data quality of the flat feeds: null counts, unparseable times, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.functions.timefmt import epoch_micros_ntz, parse_event_time


def column_quality(df: DataFrame, feed: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls and (on ``timestamp``) unparseable times.

    All counts come from a single pass over the feed; the per-column rows are
    produced afterwards from that one aggregate row.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)]
    has_ts = "timestamp" in cols
    if has_ts:
        bad = F.col("timestamp").isNotNull() & parse_event_time("timestamp").isNull()
        aggs.append(F.count(F.when(bad, 1)).alias("_bad"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("nulls"),
            (F.col("_bad") if (has_ts and c == "timestamp") else F.lit(0).cast("bigint")).alias("bad_time"),
        )
        for i, c in enumerate(cols)
    ])
    return one.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e")).select(
        F.lit(feed).alias("feed"), "e.column_name", "rows", "e.nulls", "e.bad_time"
    )


def feed_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Column quality of several feeds stacked: (feed, column_name, rows, nulls, bad_time)."""
    out = None
    for feed, df in feeds.items():
        q = column_quality(df, feed)
        out = q if out is None else out.unionByName(q)
    return out


def late_arrivals(df: DataFrame, feed: str, late_after_s: int = 3600) -> DataFrame:
    """Per event day: rows, rows archived more than ``late_after_s`` after their event time, largest delay."""
    t = df.select(parse_event_time("timestamp").alias("event_time"), "received_at").where(F.col("event_time").isNotNull())
    delay_us = F.unix_micros("received_at") - epoch_micros_ntz("event_time")
    t = t.select("event_time", delay_us.alias("delay_us"))
    return t.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_us") > late_after_s * 1_000_000, 1)).alias("late"),
        F.max("delay_us").alias("_max_us"),
    ).select(
        F.lit(feed).alias("feed"), "day", "rows", "late",
        # Whole seconds, truncated toward zero.
        F.expr("_max_us div 1000000").cast("bigint").alias("max_delay_s"),
    )


def late_arrival_report(feeds: dict[str, DataFrame], late_after_s: int = 3600) -> DataFrame:
    """Late-arrival rows per feed and event day."""
    out = None
    for feed, df in feeds.items():
        q = late_arrivals(df, feed, late_after_s)
        out = q if out is None else out.unionByName(q)
    return out


def typed_flat_feed(df: DataFrame) -> DataFrame:
    """A flat feed with ``event_time`` parsed in place of ``timestamp`` and snake_case names."""
    renames = {"fuelType": "fuel_type", "type": "incident_type"}
    cols = []
    for c in df.columns:
        if c == "timestamp":
            cols.append(parse_event_time("timestamp").alias("event_time"))
        else:
            cols.append(F.col(c).alias(renames.get(c, c)))
    return df.select(*cols)
