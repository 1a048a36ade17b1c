"""Erasing vehicles on request from every table that holds them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.concurrency import run_together
from roadlens.functions.jsonfields import json_field
from roadlens.sources.messages import parse_object
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import evaluate_once
from roadlens.sources.weather_csv import split_weather_lines


def _with_column(df: DataFrame, vehicle: Column) -> DataFrame:
    return df.withColumn("_vehicle", vehicle)


def _from_messages(df: DataFrame) -> DataFrame:
    document = F.when(F.is_valid_utf8("value"), parse_object(F.col("value").cast("string")))
    return evaluate_once(df, json_field(document, "$.vehicle_id", "string"), "_vehicle")


def _from_weather_lines(df: DataFrame) -> DataFrame:
    return split_weather_lines(df).select(*df.columns, F.when(F.col("kind") == "message", F.col("raw_vehicle_id")).alias("_vehicle"))


# How a row of each table tells its vehicle. Legs are told by their journey.
VEHICLE_OF: dict[str, Callable[[DataFrame], DataFrame]] = {
    "vehicle_readings": lambda df: _with_column(df, F.col("vehicle_id")),
    "gps_fixes": lambda df: _with_column(df, F.col("vehicle_id")),
    "journeys": lambda df: _with_column(df, F.col("vehicle_id")),
    "telemetry_messages": _from_messages,
    "weather_csv_lines": _from_weather_lines,
}


def erase_vehicles(tables: dict[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Write each of ``tables`` anew under ``target`` without the vehicles of ``requests`` (vehicle_id).

    Returns table_name, rows, erased and kept. Vehicle ids are compared exactly; a row whose vehicle can't be told is kept, and so are
    all its values. The tables given are not changed. Erasing the same vehicles from the result removes nothing.
    """
    spark = requests.sparkSession
    listed = requests.select(F.col("vehicle_id").alias("_vehicle")).distinct()

    def erase(name: str) -> DataFrame:
        df = tables[name]
        if name == "journey_legs":
            gone = tables["journeys"].join(listed, F.col("vehicle_id") == F.col("_vehicle"), "left_semi").select("journey_id")
            kept = df.join(gone, "journey_id", "left_anti")
        else:
            kept = VEHICLE_OF[name](df).join(listed, "_vehicle", "left_anti")
        write_table(kept.select(*df.columns), f"{target}/{name}.parquet")
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(0).cast("bigint").alias("kept"))
        left = spark.read.parquet(f"{target}/{name}.parquet").agg(F.lit(0).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("kept"))
        return counts.unionByName(left).withColumn("table_name", F.lit(name))

    done = run_together({name: (lambda n=name: erase(n)) for name in tables})
    counts = reduce(DataFrame.unionByName, done.values()).groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("kept").alias("kept"))
    return counts.select("table_name", "rows", (F.col("rows") - F.col("kept")).alias("erased"), "kept")
