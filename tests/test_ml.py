"""Metrics against hand-computed values, codes, split laws, and model behaviour."""

from __future__ import annotations

import math
import random

import pytest

from roadlens.operators import ml

SCORED = "label double, prediction double"


def scored(spark, pairs):
    return spark.createDataFrame([(float(a), float(b)) for a, b in pairs], SCORED)


def test_auc_and_accuracy_hand_computed(spark):
    s = scored(spark, [(0, 0), (0, 1), (0, 0), (1, 1), (1, 0), (2, 3), (2, 2), (3, 3)])
    (a,) = ml.auc(s).collect()
    (c,) = ml.accuracy(s.withColumn("id", s.label.cast("string"))).collect()
    assert math.isclose(a.auc, 5 / 6) and (a.positives, a.negatives) == (5, 3)
    assert c.accuracy == 0.625
    s2 = scored(spark, [(0, 0), (1, 2), (2, 3), (3, 1)])
    assert ml.auc(s2).collect()[0].auc == 1.0
    assert ml.accuracy(s2).collect()[0].accuracy == 0.25
    assert ml.auc(scored(spark, [(1, 1), (2, 0)])).collect()[0].auc == 1.0
    assert ml.auc(scored(spark, [(0, 1), (0, 0)])).collect()[0].auc == 0.0


def test_auc_equals_pairwise_definition(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(0, 3), rnd.randint(0, 3)) for _ in range(300)]
    pos = [p for l, p in pairs if l > 0.5]
    neg = [p for l, p in pairs if l <= 0.5]
    expected = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = ml.auc_and_accuracy(scored(spark, pairs)).collect()[0]
    assert math.isclose(got.auc, expected, rel_tol=1e-12)
    assert math.isclose(got.accuracy, sum(a == b for a, b in pairs) / 300)


def test_confusion_matrix_has_all_cells(spark):
    cm = ml.confusion_matrix(scored(spark, [(0, 0), (1, 2), (2, 3), (3, 1)])).collect()
    assert len(cm) == 16 and sum(r.n for r in cm) == 4 and sum(r.n == 1 for r in cm) == 4
    assert {(r.label, r.label_name) for r in cm} == {(0, "Diesel"), (1, "Electric"), (2, "Hybrid"), (3, "Petrol")}
    cm2 = ml.confusion_matrix(scored(spark, [(0, 0), (3, 0)])).collect()
    assert sorted((r.label, r.prediction, r.n) for r in cm2) == [(0, 0, 1), (0, 3, 0), (3, 0, 1), (3, 3, 0)]


def test_encode_category_binary_order_and_null(spark):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(["Petrol", "Petrol", "Diesel", "Hybrid", "Electric", None, "diesel"])],
                               "id string, f string")
    got = {r.id: r.code for r in ml.encode_category(df, "f", "code").collect()}
    assert [got[str(i)] for i in range(7)] == [3, 3, 0, 2, 1, -1, 4]


def test_split_is_keyed_and_stable(spark):
    df = spark.createDataFrame([(f"id-{i}",) for i in range(2000)], "id string")
    a = {r.id: r.side for r in df.repartition(7).select("id", ml.split_side(df.id).alias("side")).collect()}
    b = {r.id: r.side for r in df.coalesce(1).select("id", ml.split_side(df.id).alias("side")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / 2000
    assert 0.75 < share < 0.85


@pytest.mark.parametrize("fit", [ml.fit_logistic, ml.fit_forest])
def test_models_learn_a_learnable_label(spark, fit):
    rnd = random.Random(2)
    rows = []
    for i in range(1200):
        speed = rnd.uniform(10, 120)
        rows.append((f"r{i}", speed, rnd.uniform(8, 37), rnd.uniform(79, 94), float(min(3, int((speed - 10) // 27.51)))))
    df = spark.createDataFrame(rows, "id string, speed double, latitude double, longitude double, label double")
    train, test = ml.split_train_test(df)
    model = fit(ml.assemble(train, ml.FEATURES))
    pred = ml.score(model, ml.assemble(test, ml.FEATURES), "m")
    assert ml.accuracy(pred).collect()[0].accuracy > 0.85
    probs = model.transform(ml.assemble(test, ml.FEATURES)).select("probability").collect()
    assert all(math.isclose(sum(r.probability.toArray()), 1.0, rel_tol=1e-9) for r in probs)


def test_model_rows_filter_and_dedupe(spark):
    rows = [("a", "Petrol", 1.0, 2.0, 3.0), ("a", "Petrol", 1.0, 2.0, 3.0), ("b", "petrol", 1.0, 2.0, 3.0),
            ("c", "Diesel", float("nan"), 2.0, 3.0), ("d", "Hybrid", None, 2.0, 3.0), ("e", None, 1.0, 2.0, 3.0),
            ("f", "Electric", 999.0, 50.0, 3.0)]
    df = spark.createDataFrame(rows, "id string, fuelType string, speed double, latitude double, longitude double")
    got = sorted((r.id, r.label) for r in ml.model_rows(df).collect())
    assert got == [("a", 3.0), ("f", 1.0)]


TEXT_ROWS = "id string, fuelType string, speed string, latitude string, longitude string"


def test_model_rows_read_text_measures(spark):
    rows = [("a", "Petrol", " 1.25e1\t", "2", "+3.0"), ("b", "Diesel", "NaN", "2", "3.0"), ("c", "Diesel", None, "2", "3.0")]
    assert [tuple(r) for r in ml.model_rows(spark.createDataFrame(rows, TEXT_ROWS)).collect()] == [("a", 12.5, 2.0, 3.0, 3.0)]


@pytest.mark.parametrize("text", ["fast", "", " ", "1,5", "1d", "0x1p3", "1 2", "--1", "nan"])
def test_text_that_is_no_number_fails_the_job(spark, text):
    rows = spark.createDataFrame([("a", "Petrol", "1", text, "3")], TEXT_ROWS)
    with pytest.raises(Exception, match="not a number"):
        ml.numeric_features(rows).collect()


def test_stored_split_equals_the_keyed_split(spark):
    rows = spark.range(500).selectExpr("concat('r', id) AS id", "id * 1.0D AS speed", "0D AS latitude", "0D AS longitude", "0D AS label")
    for stored, direct in zip(ml.stored_split(rows, ml.FEATURES), ml.split_train_test(rows)):
        assert sorted(r.id for r in stored.collect()) == sorted(r.id for r in direct.collect())
        assert stored.columns == [*direct.columns, "features"]


def test_long_code_lists_are_not_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", None)], "id string, f string")
    monkeypatch.setattr(ml, "BROADCAST_BYTES", 0)
    assert {r.id: r.code for r in ml.encode_category(df, "f", "code").collect()} == {"1": 1, "2": 0, "3": -1}


@pytest.mark.parametrize("fit", [ml.fit_logistic, ml.fit_forest])
def test_models_stay_at_chance_on_a_random_label(spark, fit):
    rnd = random.Random(9)
    rows = [(f"r{i}", rnd.uniform(10, 120), rnd.uniform(8, 37), rnd.uniform(79, 94), float(rnd.randint(0, 3))) for i in range(1500)]
    df = spark.createDataFrame(rows, "id string, speed double, latitude double, longitude double, label double")
    train, test = ml.split_train_test(df)
    pred = ml.score(fit(ml.assemble(train, ml.FEATURES)), ml.assemble(test, ml.FEATURES), "m")
    acc = ml.accuracy(pred).collect()[0].accuracy
    assert 0.1 < acc < 0.4
