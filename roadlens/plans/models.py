"""Fuel-type model jobs over the flat vehicle feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.concurrency import run_together
from roadlens.operators import ml
from roadlens.session import run_dir
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import materialize, read_table

# Model rows in DuckDB SQL: distinct ids with a known fuel type and finite features.
_MODEL_ROWS_SQL = """
SELECT DISTINCT id, speed, latitude, longitude,
       CAST(list_position(['Diesel', 'Electric', 'Hybrid', 'Petrol'], fuelType) - 1 AS DOUBLE) AS label
FROM vehicle_readings
WHERE fuelType IN ('Diesel', 'Electric', 'Hybrid', 'Petrol')
  AND speed IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT isnan(speed) AND NOT isnan(latitude) AND NOT isnan(longitude)
"""

VEHICLE_FUEL_CONSISTENCY_SQL = """
WITH v AS (SELECT DISTINCT id, vehicle_id, fuelType FROM vehicle_readings),
p AS (SELECT vehicle_id, fuelType, count(*) AS n FROM v GROUP BY 1, 2)
SELECT vehicle_id, CAST(sum(n) AS BIGINT) AS readings, count(fuelType) AS fuel_types,
       first(fuelType ORDER BY n DESC, fuelType) FILTER (WHERE fuelType IS NOT NULL) AS main_fuel_type,
       max(n) FILTER (WHERE fuelType IS NOT NULL) / sum(n) FILTER (WHERE fuelType IS NOT NULL) AS main_share
FROM p GROUP BY 1
"""

ENCODE_FUEL_TYPE_SQL = """
WITH v AS (SELECT DISTINCT id, fuelType FROM vehicle_readings),
c AS (
  SELECT fuelType, CAST(row_number() OVER (ORDER BY fuelType) - 1 AS INTEGER) AS fuel_code
  FROM (SELECT DISTINCT fuelType FROM v WHERE fuelType IS NOT NULL)
)
SELECT v.id, v.fuelType AS fuel_type, coalesce(c.fuel_code, -1) AS fuel_code FROM v LEFT JOIN c ON v.fuelType = c.fuelType
"""

SPLIT_TRAIN_TEST_SQL = """
SELECT id, CASE WHEN CAST(('0x' || substr(md5('123:' || id), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS side
FROM ({rows})
""".format(rows=_MODEL_ROWS_SQL)

HOLDOUT_ACCURACY_SQL = """
WITH p AS (
  SELECT label, CASE WHEN CAST(('0x' || substr(md5(id), 1, 8)) AS UBIGINT) % 5 < 3 THEN label
                     ELSE CAST(CAST(('0x' || substr(md5(id), 1, 8)) AS UBIGINT) % 4 AS DOUBLE) END AS prediction
  FROM ({rows})
)
SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM p
""".format(rows=_MODEL_ROWS_SQL)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return ml.model_rows(read_table(spark, root, "vehicle_readings"))


def encode_fuel_type(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetical fuel codes per distinct record id; null fuel is -1."""
    raw = read_table(spark, root, "vehicle_readings").select("id", F.col("fuelType").alias("fuel_type"))
    # Copies of a record share its fuel type, so the value list can come from the raw rows.
    coded = ml.encode_category(raw.dropDuplicates(["id"]), "fuel_type", "fuel_code", values_from=raw)
    return coded.select("id", "fuel_type", "fuel_code")


def vehicle_fuel_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle: fuel types reported, the most frequent one and its share."""
    return ml.vehicle_fuel_consistency(read_table(spark, root, "vehicle_readings"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature array [speed, latitude, longitude] and label code per model row."""
    r = _rows(spark, root)
    return r.select("id", "label", F.array(*[F.col(c) for c in ml.FEATURES]).alias("features"))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Train or test side of every model row from a hash of its id."""
    return _rows(spark, root).select("id", ml.split_side(F.col("id")).alias("side"))


def _fit(spark: SparkSession, root: str, kind: str):
    train, _ = ml.split_train_test(_rows(spark, root))
    # Stored once with the partition count AQE chose; MLlib caches its own copy while it iterates.
    train = materialize(ml.assemble(train, ml.FEATURES))
    model = ml.fit_logistic(train) if kind == "logistic_regression" else ml.fit_forest(train)
    model.write().overwrite().save(f"{run_dir(spark, 'models')}/{kind}")
    return train, model


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the logistic regression; return its intercept and coefficients per class."""
    train, model = _fit(spark, root, "logistic_regression")
    return ml.logistic_coefficients(spark, model, train, ml.FEATURES)


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the 10-tree forest; return its feature importances."""
    _, model = _fit(spark, root, "random_forest")
    return ml.forest_importances(spark, model, ml.FEATURES)


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Both models' predictions on every test row."""
    out = run_dir(spark, "score_holdout")
    train, test = ml.stored_split(_rows(spark, root), ml.FEATURES)
    models = run_together({"logistic_regression": lambda: ml.fit_logistic(train), "random_forest": lambda: ml.fit_forest(train)})
    for name, model in models.items():
        ml.score(model, test, name).write.mode("overwrite").parquet(f"{out}/predictions/model={name}")
    return spark.read.parquet(f"{out}/predictions").select("id", "model", "label", "prediction")


def fuel_type_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Both classifiers on speed and position: AUC, accuracy and test rows per model."""
    return ml.compare_models(spark, _rows(spark, root), ml.FEATURES, run_dir(spark, "model_comparison"))


def fuel_type_leaked_label_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The same comparison with the label code also given as a feature (a leaked label)."""
    rows = _rows(spark, root).withColumn("fuel_code", F.col("label"))
    return ml.compare_models(spark, rows, ml.FEATURES + ["fuel_code"], run_dir(spark, "model_leaked_label"))


def auc_predicted_class(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the reproducible rule classifier's predicted codes."""
    return ml.auc(ml.rule_predictions(_rows(spark, root)))


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the reproducible rule classifier."""
    return ml.accuracy(ml.rule_predictions(_rows(spark, root)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix of the reproducible rule classifier, zero cells included."""
    return ml.confusion_matrix(ml.rule_predictions(_rows(spark, root)))


def fill_missing_fuel_types(spark: SparkSession, root: str) -> DataFrame:
    """Predict the fuel type of readings that lack it, and of held-out ones to measure how often that is right.

    Writes what was learned per vehicle, and all readings with missing fuel types filled in and marked as filled.
    """
    path = run_dir(spark, "fuel_types")
    readings = read_table(spark, root, "vehicle_readings").dropDuplicates(["id"])
    held_out = F.col("fuelType").isNotNull() & (ml.split_side(F.col("id")) == "test")
    write_table(ml.learn_fuel_types(readings.where(~held_out)), f"{path}/learned")
    predicted = ml.predict_fuel_types(readings.withColumn("held_out", held_out), spark.read.parquet(f"{path}/learned"))
    missing = F.col("fuelType").isNull()
    write_table(predicted.withColumns({"actual": F.col("fuelType"), "fuelType": F.coalesce("fuelType", "predicted"), "filled": missing}), f"{path}/readings")
    written = spark.read.parquet(f"{path}/readings")
    return written.where("held_out OR filled").select("id", "vehicle_id", "actual", "predicted")
