import itertools
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.plans import model
from fundlens.sources.tables import read_table


def _made_up_rows(seed=7, n=36):
    """Made-up regression rows: two features, a third that is collinear with
    the second (shares summing to 100), Laplace noise and a few wild labels."""
    rng = np.random.default_rng(seed)
    x1 = rng.uniform(0, 50, n)
    x2 = rng.uniform(10, 90, n)
    y = 3.0 + 0.5 * x1 - 0.2 * x2 + rng.laplace(0, 1.0, n)
    y[:4] += np.array([200.0, -150.0, 300.0, 250.0])
    return x1, x2, 100.0 - x2, y


def _brute_force_lad(x1, x2, y):
    """Least mean absolute error over all lines through three of the points;
    an optimal L1 fit with three parameters passes through three points."""
    X = np.column_stack([np.ones_like(x1), x1, x2])
    best = np.inf
    for idx in itertools.combinations(range(len(y)), 3):
        A = X[list(idx)]
        if abs(np.linalg.det(A)) < 1e-9:
            continue
        beta = np.linalg.solve(A, y[list(idx)])
        best = min(best, float(np.mean(np.abs(y - X @ beta))))
    return best


def _frame(spark, x1, x2, x3, y):
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, x3, y)]
    return spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double").repartition(3)


def test_least_absolute_fit_is_within_a_thousandth_of_the_optimum(spark):
    x1, x2, x3, y = _made_up_rows()
    df = _frame(spark, x1, x2, x3, y)
    fitted = model.fit_least_absolute(df, ["x1", "x2", "x3"], label="y")
    got = model.mean_absolute_error(df, fitted.prediction(), "y")
    assert got <= 1.001 * _brute_force_lad(x1, x2, y)


def test_least_absolute_fit_ignores_outliers_that_pull_least_squares(spark):
    x1, x2, x3, y = _made_up_rows()
    df = _frame(spark, x1, x2, x3, y)
    lad = dict(model.fit_least_absolute(df, ["x1", "x2", "x3"], label="y").coefficients())
    ols = dict(model.fit_least_squares(df, ["x1", "x2", "x3"], label="y").coefficients())
    assert abs(lad["x1"] - 0.5) < abs(ols["x1"] - 0.5)
    assert abs(lad["x1"] - 0.5) < 0.1


def test_least_squares_summary_matches_numpy(spark):
    x1, x2, x3, y = _made_up_rows(seed=3)
    df = _frame(spark, x1, x2, x3, y)
    fitted = model.fit_least_squares(df, ["x1", "x2", "x3"], label="y")
    s = model.fit_summary(df, fitted, label="y").first()
    X = np.column_stack([np.ones_like(x1), x1, x2, x3])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    r = y - X @ beta
    assert s["row_count"] == len(y)
    assert s["rmse"] == pytest.approx(np.sqrt(np.mean(r ** 2)), rel=1e-6)
    assert s["mae"] == pytest.approx(np.mean(np.abs(r)), rel=1e-6)
    assert s["r_squared"] == pytest.approx(1 - np.sum(r ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)


def test_constant_feature_standardises_to_zero(spark):
    x1, x2, x3, y = _made_up_rows(seed=5)
    df = _frame(spark, x1, x2, x3, y).withColumn("flat", F.lit(4.0))
    fitted = model.fit_least_absolute(df, ["x1", "flat"], label="y")
    coef = dict(fitted.coefficients())
    assert coef["flat"] == 0.0
    assert np.isfinite(coef["intercept"])


@pytest.fixture(scope="module")
def filings(spark, small_dir):
    return read_table(spark, small_dir, "pay_gap_returns")


def test_split_is_repeatable_under_repartitioning_and_extra_rows(spark, filings):
    a = {tuple(r[:3]): r[3] for r in model.train_test_split(filings).collect()}
    shuffled = filings.repartition(5, "employer_name").unionByName(filings.limit(3))
    b = {tuple(r[:3]): r[3] for r in model.train_test_split(shuffled).collect()}
    assert a == b
    assert set(a.values()) <= {"train", "test"}


def test_training_splits_are_disjoint_cover_and_reload_gives_same_predictions(spark, filings, tmp_out):
    path = os.path.join(tmp_out, "model")
    scores = {r["split_name"]: r for r in model.train(spark, filings, path).collect()}
    assert set(scores) == {"train", "validation", "test"}
    complete = model.drop_incomplete(filings).count()
    assert sum(r["row_count"] for r in scores.values()) == complete
    fitted, codes = model.load_model(spark, path)
    first = sorted(tuple(r) for r in model.predict(fitted, codes, filings).collect())
    again = sorted(tuple(r) for r in model.predict(*model.load_model(spark, path), filings).collect())
    assert first == again
    assert len(first) == complete


def test_unknown_size_band_fails_prediction(spark, filings, tmp_out):
    path = os.path.join(tmp_out, "model")
    model.train(spark, filings, path)
    fitted, codes = model.load_model(spark, path)
    # A made-up size band that the saved codes do not hold.
    odd = filings.withColumn("employer_size", F.lit("Made-up band"))
    with pytest.raises(PySparkException):
        model.predict(fitted, codes, odd).collect()


def test_residuals_by_year_and_size_add_up_to_the_test_error(spark, filings, tmp_out):
    path = os.path.join(tmp_out, "model")
    scores = {r["split_name"]: r for r in model.train(spark, filings, path).collect()}
    fitted, codes = model.load_model(spark, path)
    groups = model.residuals_by_year_and_size(fitted, codes, filings).collect()
    rows = sum(g["test_rows"] for g in groups)
    assert rows == scores["test"]["row_count"]
    weighted = sum(g["test_rows"] * g["mae"] for g in groups) / rows
    assert weighted == pytest.approx(scores["test"]["mae"], rel=1e-9)
    assert all(g["mae"] >= abs(g["mean_error"]) - 1e-9 for g in groups)


def test_prediction_from_a_saved_model_trains_nothing(spark, filings, small_dir, tmp_out, monkeypatch):
    errors = {tuple(r) for r in model.train(spark, filings, tmp_out + "/model").collect()}
    assert {tuple(r) for r in spark.read.parquet(tmp_out + "/model/errors").collect()} == errors
    monkeypatch.setattr(model, "train", None)
    assert jobs.predict_pay_gap(spark, small_dir, tmp_out + "/model").count() > 0


def test_prediction_takes_the_newest_model_trained_on_the_folder(spark, small_dir, monkeypatch):
    jobs.pay_gap_model_training(spark, small_dir)
    monkeypatch.setattr(model, "train", None)
    assert jobs.predict_pay_gap(spark, small_dir).count() > 0


def test_an_unproven_fit_gives_a_warning_and_a_proven_one_none(spark, filings, recwarn):
    x1, x2, _, y = _made_up_rows()
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(x1, x2, y)], "a double, b double, gap double")
    model.fit_least_absolute(model.drop_incomplete(filings), model.feature_names(filings.columns))
    model.fit_least_absolute(rows, ["a", "b"], "gap")
    assert not [w for w in recwarn if "not proven" in str(w.message)]
    with pytest.warns(UserWarning, match="after 2 rounds"):
        model.fit_least_absolute(rows, ["a", "b"], "gap", max_iter=2)


def test_a_perfect_fit_needs_no_proof(spark):
    rows = spark.createDataFrame([(float(i), 2.0 * i + 1) for i in range(9)], "a double, gap double")
    assert dict(model.fit_least_absolute(rows, ["a"], "gap").coefficients()) == pytest.approx({"intercept": 1.0, "a": 2.0})
