"""How long a vehicle under way still needs, learned from journeys that have arrived.

Distance is measured in planned steps: how many of them lead from a vehicle's position to its destination on the
slower of the two axes. The model turns steps into seconds, from the pace of earlier journeys and from the vehicle's own
pace so far.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.journeys import rebuild_ticks

FEATURES = ["steps_left", "own_pace_s"]


def _with_vector(ticks: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(ticks)


def _steps_left(axis: str) -> Column:
    """Planned steps from the current position to the destination along one axis, null where the plan does not move."""
    origin, dest = F.col(f"origin_{axis}"), F.col(f"dest_{axis}")
    return F.when(dest != origin, (dest - F.col(axis)) / (dest - origin) * F.col("steps"))


def ticks_under_way(journeys: DataFrame, legs: DataFrame) -> DataFrame:
    """Every tick before arrival: journey_id, seq, start_time, remaining_s (null if the journey never arrives) and the features.

    The features know the plan and the legs up to the tick, nothing later. At least one step is left before arrival.
    """
    so_far = Window.partitionBy("journey_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    arrival = F.max(F.when(F.col("seq") == F.col("arrival_seq"), F.col("elapsed_s"))).over(Window.partitionBy("journey_id"))
    ticks = rebuild_ticks(journeys, legs).withColumns({"arrival_s": arrival, "ticks": F.count(F.lit(1)).over(so_far)}).where("kept")
    left = F.ceil(F.greatest(_steps_left("latitude"), _steps_left("longitude"))).cast("double")
    ticks = ticks.join(journeys.select("journey_id", "steps"), "journey_id").withColumn("steps_left", F.greatest(F.lit(1.0), F.coalesce(F.nanvl(left, F.lit(1.0)), F.lit(1.0))))
    own_pace = F.col("steps_left") * F.col("elapsed_s") / F.col("ticks")
    return ticks.select("journey_id", "seq", "start_time", (F.col("arrival_s") - F.col("elapsed_s")).alias("remaining_s"), "steps_left", own_pace.alias("own_pace_s"))


def fit_arrival_model(ticks: DataFrame, path: str) -> None:
    """Fit the model on ticks of journeys that have arrived, and save it. At least one such tick is needed."""
    known = _with_vector(ticks.where(F.col("remaining_s").isNotNull()).withColumn("label", F.col("remaining_s").cast("double")))
    # One pass over the ticks; a little regularisation, since the features may be proportional.
    LinearRegression(solver="normal", regParam=1e-3, fitIntercept=False).fit(known.select("features", "label")).save(path)


def predict_remaining(ticks: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_s`` to ticks with the model saved at ``path``; never negative."""
    scored = LinearRegressionModel.load(path).transform(_with_vector(ticks))
    return scored.select(*ticks.columns, F.greatest(F.lit(0.0), "prediction").alias("predicted_s"))
