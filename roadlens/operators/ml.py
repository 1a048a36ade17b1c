"""Fuel-type classification with MLlib: model rows, split, fit, score, metrics.

Training and scoring run on the executors through MLlib. Only model
parameters (a few coefficients, feature importances) and class lists ever
reach the driver; predictions and metrics stay DataFrames.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.concurrency import run_together
from roadlens.functions.ids import md5_prefix_uint
from roadlens.functions.numeric import number_from_text
from roadlens.sources.tables import materialize
from roadlens.schemas import FUEL_TYPES

FEATURES = ["speed", "latitude", "longitude"]
SPLIT_SEED = 123
# Bytes up to which a list of category codes is sent to every executor.
BROADCAST_BYTES = 8 << 20


def fuel_code(fuel: Column) -> Column:
    """Alphabetical code of a known fuel type (Diesel 0 .. Petrol 3), null otherwise."""
    pos = F.array_position(F.array(*[F.lit(f) for f in FUEL_TYPES]), fuel)
    return F.when(pos > 0, (pos - 1).cast("int"))


def fuel_name(code: Column) -> Column:
    """Fuel type of a code, null for codes outside the known list."""
    names = F.array(*[F.lit(f) for f in FUEL_TYPES])
    return F.when((code >= 0) & (code < len(FUEL_TYPES)), F.element_at(names, code.cast("int") + 1))


def encode_category(df: DataFrame, col: str, out: str, values_from: DataFrame | None = None) -> DataFrame:
    """Code the distinct non-null values of ``col`` 0..k-1 in binary (code point) order; null is -1.

    The value list is as long as the number of distinct spellings, so ranking
    it in one window is cheap. It is stored once and measured: a short list is
    broadcast, so rows are not shuffled on a handful of values; a long one is
    joined by a shuffle on the value.
    ``values_from`` may supply the values from a cheaper source holding the
    same ones (for example the table before de-duplication).
    """
    values = (values_from if values_from is not None else df).select(col).where(F.col(col).isNotNull()).distinct()
    codes = materialize(values.select(col, (F.row_number().over(Window.orderBy(col)) - 1).cast("int").alias(out)))
    size = codes.agg(F.sum(F.octet_length(F.col(col).cast("string")) + 16)).first()[0] or 0
    coded = df.join(F.broadcast(codes) if size <= BROADCAST_BYTES else codes, col, "left")
    return coded.withColumn(out, F.coalesce(F.col(out), F.lit(-1)))


def vehicle_fuel_consistency(vehicle: DataFrame) -> DataFrame:
    """Per vehicle over distinct records: fuel types reported, the most frequent one and its share.

    Counts per (vehicle, fuel type) are aggregated first, so the second step
    sees one row per fuel type of a vehicle, however many readings it has.
    Ties for the most frequent type go to the alphabetically first.
    """
    v = vehicle.select("id", "vehicle_id", "fuelType").dropDuplicates(["id"])
    per = v.groupBy("vehicle_id", "fuelType").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("fuelType").isNotNull()
    g = per.groupBy("vehicle_id").agg(
        F.sum("n").alias("readings"),
        F.count(F.when(known, 1)).alias("fuel_types"),
        F.min_by(F.when(known, F.col("fuelType")), F.when(known, F.struct(-F.col("n"), F.col("fuelType")))).alias("main_fuel_type"),
        F.max(F.when(known, F.col("n"))).alias("_main_n"),
        F.sum(F.when(known, F.col("n"))).alias("_known"),
    )
    return g.select(
        "vehicle_id", "readings", "fuel_types", "main_fuel_type",
        (F.col("_main_n") / F.col("_known")).alias("main_share"),
    )


def numeric_features(df: DataFrame) -> DataFrame:
    """``df`` with its features as doubles, also where they arrive as text; a text that is no number fails the job."""
    text = [name for name, kind in df.dtypes if name in FEATURES and kind == "string"]
    return df.withColumns({name: number_from_text(name) if name in text else F.col(name).cast("double") for name in FEATURES})


def model_rows(vehicle: DataFrame) -> DataFrame:
    """One row per distinct record id usable for training: known fuel type and finite features.

    Columns: id, speed, latitude, longitude, label (the fuel code as a double).
    Measures that arrive as text are read as numbers; a text that is none fails the job.
    """
    v = numeric_features(vehicle.select("id", "fuelType", *FEATURES)).dropDuplicates(["id"])
    ok = fuel_code(F.col("fuelType")).isNotNull()
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return v.where(ok).select("id", *FEATURES, fuel_code(F.col("fuelType")).cast("double").alias("label"))


def split_side(id_col: Column, seed: int = SPLIT_SEED, train_percent: int = 80) -> Column:
    """'train' or 'test' from a hash of the id: independent of partitioning and reruns."""
    bucket = md5_prefix_uint(F.concat(F.lit(f"{seed}:"), id_col)) % 100
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def split_train_test(rows: DataFrame, seed: int = SPLIT_SEED, train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Keyed, repeatable split of model rows into (train, test)."""
    s = rows.withColumn("side", split_side(F.col("id"), seed, train_percent))
    return s.where(F.col("side") == "train").drop("side"), s.where(F.col("side") == "test").drop("side")


def stored_split(rows: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Assembled (train, test) rows, both read from one stored table with each row's side.

    The feed is scanned and de-duplicated once for both sides.
    """
    sided = materialize(assemble(rows, features).withColumn("side", split_side(F.col("id"))))
    return sided.where("side = 'train'").drop("side"), sided.where("side = 'test'").drop("side")


def assemble(rows: DataFrame, features: list[str]) -> DataFrame:
    """Add the MLlib ``features`` vector built from ``features`` columns."""
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


def fit_logistic(train: DataFrame, max_iter: int = 100):
    """Multinomial logistic regression without penalty, intercepts fitted."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", regParam=0.0,
        elasticNetParam=0.0, maxIter=max_iter, fitIntercept=True,
    )
    return lr.fit(train)


def fit_forest(train: DataFrame, num_trees: int = 10, max_depth: int = 5, seed: int = SPLIT_SEED):
    """Random forest of ``num_trees`` Gini trees of depth ``max_depth``."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        impurity="gini", maxBins=32, seed=seed,
    )
    return rf.fit(train)


def score(model, rows: DataFrame, name: str) -> DataFrame:
    """Predictions of ``model`` on assembled rows: (id, model, label, prediction)."""
    return model.transform(rows).select("id", F.lit(name).alias("model"), "label", "prediction")


def logistic_coefficients(spark: SparkSession, model, train: DataFrame, features: list[str]) -> DataFrame:
    """Intercept and coefficients per class code present in the training rows."""
    coef = model.coefficientMatrix.toArray().tolist()
    icpt = model.interceptVector.toArray().tolist()
    rows = [(k, float(icpt[k]), *[float(x) for x in coef[k]]) for k in range(len(icpt))]
    cols = ["class_code", "intercept"] + [f"coef_{f}" for f in features]
    table = spark.createDataFrame(rows, cols).withColumn("class_code", F.col("class_code").cast("int"))
    present = train.select(F.col("label").cast("int").alias("class_code")).distinct()
    return table.join(present, "class_code", "left_semi")


def forest_importances(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """Feature importances of a fitted forest, one row per feature."""
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")


def rule_predictions(rows: DataFrame) -> DataFrame:
    """A reproducible stand-in classifier for checking metrics: right three times in five.

    prediction = label when md5(id) mod 5 < 3, else md5(id) mod 4.
    """
    h = md5_prefix_uint(F.col("id"))
    pred = F.when(h % 5 < 3, F.col("label")).otherwise((h % 4).cast("double"))
    return rows.select("id", "label", pred.alias("prediction"))


def accuracy(scored: DataFrame) -> DataFrame:
    """rows, correct and accuracy of scored rows."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("correct")
    ).select("rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"))


def auc(scored: DataFrame, score_col: str = "prediction", label_col: str = "label") -> DataFrame:
    """Binary AUC with labels above 0.5 positive and ``score_col`` as the score.

    auc = P(score_pos > score_neg) + P(equal) / 2 over all positive-negative
    pairs; 1.0 without negatives and 0.0 without positives. Counts are first
    reduced to one row per distinct score (bounded by the number of classes
    when the score is a predicted class), then ranked.
    """
    pos = (F.col(label_col) > 0.5).cast("long")
    by_score = scored.groupBy(F.col(score_col).alias("s")).agg(
        F.sum(pos).alias("p"), F.sum(1 - pos).alias("n")
    )
    below = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    by_score = by_score.withColumn("n_below", F.coalesce(F.sum("n").over(below), F.lit(0)))
    tot = by_score.agg(
        F.sum(F.col("p") * (F.col("n_below") + F.col("n") / 2.0)).alias("num"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("negatives"),
    )
    value = (
        F.when(F.col("negatives") == 0, F.lit(1.0))
        .when(F.col("positives") == 0, F.lit(0.0))
        .otherwise(F.col("num") / (F.col("positives").cast("double") * F.col("negatives")))
    )
    return tot.select(value.alias("auc"), "positives", "negatives")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts for every ordered pair of classes seen as a label or a prediction, zeros included."""
    lab, pred = F.col("label").cast("int"), F.col("prediction").cast("int")
    counts = scored.groupBy(lab.alias("label"), pred.alias("prediction")).agg(F.count(F.lit(1)).alias("n"))
    # The pair counts (at most classes squared rows) are stored once; the class list and
    # the zero-filled grid both come from them, not from another pass over the rows.
    counts = materialize(counts)
    classes = counts.agg(F.array_sort(F.array_union(F.collect_set("label"), F.collect_set("prediction"))).alias("c"))
    grid = classes.select(F.explode("c").alias("label"), "c").select("label", F.explode("c").alias("prediction"))
    cm = grid.join(counts, ["label", "prediction"], "left")
    return cm.select(
        "label", "prediction", fuel_name(F.col("label")).alias("label_name"),
        fuel_name(F.col("prediction")).alias("prediction_name"), F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def auc_and_accuracy(scored: DataFrame) -> DataFrame:
    """AUC (as in ``auc``), accuracy and row count of scored rows in one aggregation."""
    pos = (F.col("label") > 0.5).cast("long")
    hit = (F.col("label") == F.col("prediction")).cast("long")
    by_score = scored.groupBy(F.col("prediction").alias("s")).agg(
        F.sum(pos).alias("p"), F.sum(1 - pos).alias("n"), F.sum(hit).alias("hits")
    )
    below = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    by_score = by_score.withColumn("n_below", F.coalesce(F.sum("n").over(below), F.lit(0)))
    tot = by_score.agg(
        F.sum(F.col("p") * (F.col("n_below") + F.col("n") / 2.0)).alias("num"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("negatives"),
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("correct"),
    )
    rows = F.col("positives") + F.col("negatives")
    value = (
        F.when(F.col("negatives") == 0, F.lit(1.0))
        .when(F.col("positives") == 0, F.lit(0.0))
        .otherwise(F.col("num") / (F.col("positives").cast("double") * F.col("negatives")))
    )
    return tot.select(value.alias("auc"), (F.col("correct") / rows).alias("accuracy"), rows.alias("test_rows"))


def compare_models(spark: SparkSession, rows: DataFrame, features: list[str], out_dir: str) -> DataFrame:
    """Train logistic regression and a 10-tree forest on one keyed split; report AUC and accuracy.

    Saves both fitted models under ``<out_dir>/models``, writes the test
    predictions and a confusion matrix per model, and returns the metrics
    table ``(model, auc, accuracy, test_rows)`` read back from storage.
    """
    train, test = stored_split(rows, features)
    # The two fits are independent Spark jobs: run them side by side.
    models = run_together({"logistic_regression": lambda: fit_logistic(train), "random_forest": lambda: fit_forest(train)})
    metrics = []
    for name, model in models.items():
        model.write().overwrite().save(f"{out_dir}/models/{name}")
        score(model, test, name).write.mode("overwrite").parquet(f"{out_dir}/predictions/model={name}")
        pred = spark.read.parquet(f"{out_dir}/predictions/model={name}")
        confusion_matrix(pred).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix/model={name}")
        metrics.append(auc_and_accuracy(pred).select(F.lit(name).alias("model"), "auc", "accuracy", "test_rows"))
    metrics[0].unionByName(metrics[1]).write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def learn_fuel_types(readings: DataFrame) -> DataFrame:
    """Most frequent fuel type of each vehicle among ``readings`` (vehicle_id, fuelType): vehicle_id, fuel_type.

    Ties go to the alphabetically first. The row of a null vehicle_id holds the most frequent type of all.
    """
    counts = readings.where(F.col("fuelType").isNotNull()).groupBy("vehicle_id", "fuelType").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by("fuelType", F.struct(-F.col("n"), F.col("fuelType"))).alias("fuel_type")
    overall = counts.groupBy("fuelType").agg(F.sum("n").alias("n")).agg(best)
    return counts.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(best).unionByName(overall.withColumn("vehicle_id", F.lit(None).cast("string")))


def predict_fuel_types(readings: DataFrame, learned: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``readings`` from :func:`learn_fuel_types`; unknown vehicles get the most frequent type of all."""
    overall = learned.where("vehicle_id IS NULL").first()
    known = learned.where("vehicle_id IS NOT NULL").withColumnRenamed("fuel_type", "_fuel")
    return readings.join(known, "vehicle_id", "left").withColumn("predicted", F.coalesce("_fuel", F.lit(overall and overall.fuel_type))).drop("_fuel")
