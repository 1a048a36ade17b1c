"""Hourly traffic forecasts per camera: a level for each camera times a factor for each hour of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.timefmt import parse_event_time

# Hours of average traffic that a camera's level starts from, so that a few readings don't decide it.
PRIOR_HOURS = 2.0


def camera_hours(traffic: DataFrame) -> DataFrame:
    """Mean vehicle count per camera and clock hour: camera_id, hour_start, actual. Exact repeats count once."""
    t = traffic.distinct().select("camera_id", parse_event_time("timestamp").alias("event_time"), "vehicle_count")
    hour = F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour_start")
    return t.where(F.col("event_time").isNotNull() & (F.col("vehicle_count") >= 0)).groupBy("camera_id", hour).agg(F.avg("vehicle_count").alias("actual"))


def fit_camera_forecast(hours: DataFrame, path: str) -> None:
    """Learn from ``hours`` (camera_id, hour_start, actual) and save the model as two tables under ``path``.

    ``hours_of_day`` holds the mean traffic of each hour of the day and its share of the overall mean, the factor.
    ``cameras`` holds each camera's level: its traffic divided by the factors of the hours it was seen in.
    """
    spark = hours.sparkSession
    by_hour = hours.groupBy(F.hour("hour_start").alias("hour_of_day")).agg(F.sum("actual").alias("total"), F.count(F.lit(1)).alias("n"))
    # At most 24 rows lie in this window.
    every = Window.partitionBy()
    overall = F.sum("total").over(every) / F.sum("n").over(every)
    by_hour = by_hour.select("hour_of_day", (F.col("total") / F.col("n")).alias("mean"), overall.alias("overall"))
    factor = F.when(F.col("overall") > 0, F.col("mean") / F.col("overall")).otherwise(F.lit(1.0))
    by_hour.select("hour_of_day", factor.alias("factor"), "overall").write.parquet(f"{path}/hours_of_day")
    factors = spark.read.parquet(f"{path}/hours_of_day")
    seen = hours.withColumn("hour_of_day", F.hour("hour_start")).join(factors, "hour_of_day")
    level = (F.sum("actual") + PRIOR_HOURS * F.first("overall")) / (F.sum("factor") + PRIOR_HOURS)
    seen.groupBy("camera_id").agg(level.alias("level")).write.parquet(f"{path}/cameras")


def forecast_camera_hours(spark: SparkSession, path: str, hours: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``hours`` (camera_id, hour_start) with the model saved at ``path``.

    A camera the model does not know gets the overall level, an hour of the day it does not know the factor 1.
    """
    factors, cameras = spark.read.parquet(f"{path}/hours_of_day"), spark.read.parquet(f"{path}/cameras")
    overall = F.lit(factors.agg(F.first("overall")).first()[0] or 0.0)
    known = hours.withColumn("hour_of_day", F.hour("hour_start")).join(factors.drop("overall"), "hour_of_day", "left").join(cameras, "camera_id", "left")
    return known.select(*hours.columns, (F.coalesce("level", overall) * F.coalesce("factor", F.lit(1.0))).alias("predicted"))
