"""The pay-gap model: predict an employer's mean hourly pay gap from the
other figures in its filing with a linear model fitted by least absolute
error.

Only aggregates reach the driver: category codes, feature moments and, per
solver iteration, one (features + 1)-square weighted cross-product matrix.
The training rows stay partitioned and cached on the executors.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators.sampling import hash_unit
from fundlens.sources.tables import PAY_GAP_RETURNS

LABEL = "diff_mean_hourly_percent"
CATEGORY = "employer_size"
IDENTITY = ["employer_id", "due_date", "date_submitted"]
# Columns dropped by name after the positional cut.
DROPPED_BY_NAME = ["company_link_to_gpg_info", "responsible_person"]
# Positional cut: identity and contact columns lead, filing metadata trails.
LEADING_DROPPED, TRAILING_DROPPED = 6, 4
TRAIN_FRACTION, VALIDATION_FRACTION = 0.8, 0.2
SPLIT_SEED, VALIDATION_SEED = 0, 1


def model_columns(columns: list[str]) -> list[str]:
    """The fifteen model columns, in file order, of a filings table."""
    kept = columns[LEADING_DROPPED:len(columns) - TRAILING_DROPPED]
    return [c for c in kept if c not in DROPPED_BY_NAME]


def feature_names(columns: list[str]) -> list[str]:
    return [c for c in model_columns(columns) if c != LABEL]


def unique_filings(pay_gap_returns: DataFrame) -> DataFrame:
    cols = [f.name for f in PAY_GAP_RETURNS.fields]
    return pay_gap_returns.select(*cols).distinct()


def select_features(pay_gap_returns: DataFrame) -> DataFrame:
    """The model's label, features and size band, one row per distinct filing."""
    return unique_filings(pay_gap_returns).select(*model_columns(pay_gap_returns.columns))


def ordinal_codes(pay_gap_returns: DataFrame) -> DataFrame:
    """Code each size band 0, 1, 2, ... by its first appearance in
    (date_submitted, employer_id) order; null is a band of its own."""
    first = pay_gap_returns.groupBy(CATEGORY).agg(F.min(F.struct("date_submitted", "employer_id")).alias("__first"))
    # One row per band: the unpartitioned window spans only the bands.
    w = Window.orderBy(F.col("__first"), F.col(CATEGORY).asc_nulls_first())
    return first.select(CATEGORY, (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode(rows: DataFrame, codes: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the size band by its code; with ``strict`` an unseen band fails the job."""
    c = codes.select(F.col(CATEGORY).alias("__band"), F.col("code").alias("__code"))
    j = rows.join(c, rows[CATEGORY].eqNullSafe(c["__band"]), "left")
    code = F.col("__code")
    if strict:
        code = F.when(code.isNotNull(), code).otherwise(
            F.raise_error(F.concat(F.lit("unknown employer size: "), F.coalesce(F.col(CATEGORY), F.lit("null")))))
    return j.withColumn(CATEGORY, code.cast("int")).drop("__band", "__code")


def complete_rows(pay_gap_returns: DataFrame, codes: DataFrame | None = None, strict: bool = False,
                  keep_identity: bool = True) -> DataFrame:
    """Distinct filings with the size band coded and no null among the model columns."""
    cols = model_columns(pay_gap_returns.columns)
    codes = ordinal_codes(pay_gap_returns) if codes is None else codes
    rows = unique_filings(pay_gap_returns).select(*(IDENTITY if keep_identity else []), *cols)
    return encode(rows, codes, strict).na.drop("any", subset=cols)


def drop_incomplete(pay_gap_returns: DataFrame) -> DataFrame:
    return complete_rows(pay_gap_returns, keep_identity=False)


def with_split(rows: DataFrame) -> DataFrame:
    """'train' or 'test' per row, about 80/20, from a seeded hash of its identity;
    ``validation`` marks a further fifth of the training rows."""
    u = hash_unit(*IDENTITY, seed=SPLIT_SEED)
    v = hash_unit(*IDENTITY, seed=VALIDATION_SEED)
    split = F.when(u < TRAIN_FRACTION, "train").otherwise("test")
    role = F.when(split == "test", "test").when(v < VALIDATION_FRACTION, "validation").otherwise("train")
    return rows.withColumn("split", split).withColumn("split_name", role)


def train_test_split(pay_gap_returns: DataFrame) -> DataFrame:
    return with_split(complete_rows(pay_gap_returns)).select(*IDENTITY, "split")


def moments(rows: DataFrame, features: list[str]) -> DataFrame:
    """Mean and population standard deviation of each feature, one row per feature."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{f}', `m_{f}`, `s_{f}`" for f in features)
    return wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, mean, stddev)")


@dataclass
class LinearModel:
    """A linear model on standardised features: prediction is
    ``intercept + sum(weight * z)`` with ``z = (x - mean) / stddev`` (0 when
    the deviation is 0)."""

    features: list[str]
    means: np.ndarray
    stddevs: np.ndarray
    weights: np.ndarray
    intercept: float

    def standardised(self) -> list:
        out = []
        for f, m, s in zip(self.features, self.means, self.stddevs):
            out.append(F.lit(0.0) if s == 0 else (F.col(f) - F.lit(float(m))) / F.lit(float(s)))
        return out

    def prediction(self):
        expr = F.lit(float(self.intercept))
        for z, w in zip(self.standardised(), self.weights):
            expr = expr + z * F.lit(float(w))
        return expr

    def coefficients(self) -> list[tuple[str, float]]:
        """Coefficients in the features' original units."""
        scale = np.where(self.stddevs == 0, 0.0, self.weights / np.where(self.stddevs == 0, 1.0, self.stddevs))
        intercept = self.intercept - float(np.sum(scale * self.means))
        return [("intercept", intercept)] + [(f, float(c)) for f, c in zip(self.features, scale)]


def _moments_arrays(rows: DataFrame, features: list[str]):
    m = {r["feature"]: (r["mean"], r["stddev"]) for r in moments(rows, features).collect()}
    means = np.array([m[f][0] for f in features], dtype=float)
    sds = np.array([m[f][1] for f in features], dtype=float)
    return means, sds


def _standardised_rows(rows: DataFrame, features: list[str], label: str, means, sds) -> DataFrame:
    """Label plus the standardised features as plain columns ``z0..``."""
    zs = [(F.lit(0.0) if s == 0 else (F.col(f) - F.lit(float(m))) / F.lit(float(s))).alias(f"z{i}")
          for i, (f, m, s) in enumerate(zip(features, means, sds))]
    return rows.select(F.col(label).cast("double").alias("y"), *zs)


def _totals(rows: DataFrame, k: int, terms, largest: bool = False) -> list[np.ndarray]:
    """``terms(x, y)`` added up over all standardised rows, in one pass.

    ``terms`` gets a batch's features, with a leading column of ones, and labels,
    and returns arrays; with ``largest``, the last one's greatest values are kept
    in place of its sum. Each partition reduces its Arrow batches to one row, so only
    one small row per partition reaches the driver. No rows, no totals.
    """
    zcols = [f"z{i}" for i in range(k)]

    def merged(a: list[np.ndarray] | None, b: list[np.ndarray]) -> list[np.ndarray]:
        if a is None:
            return b
        sums = [left + right for left, right in zip(a, b)]
        return [*sums[:-1], np.maximum(a[-1], b[-1])] if largest else sums

    def partials(batches):
        import pandas as pd
        total = None
        for pdf in batches:
            if len(pdf):
                x = np.column_stack([np.ones(len(pdf)), pdf[zcols].to_numpy(dtype=float)])
                total = merged(total, [np.asarray(t, dtype=float) for t in terms(x, pdf["y"].to_numpy(dtype=float))])
        if total is not None:
            yield pd.DataFrame({"shapes": [[list(t.shape) for t in total]], "totals": [[t.ravel().tolist() for t in total]]})

    total = None
    for part in rows.mapInPandas(partials, "shapes array<array<int>>, totals array<array<double>>").collect():
        total = merged(total, [np.array(t).reshape(shape) for t, shape in zip(part["totals"], part["shapes"])])
    return total or []


def _products(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> list[np.ndarray]:
    """X'WX and X'Wy."""
    return [(x * w[:, None]).T @ x, x.T @ (w * y)]


def _solve(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Minimum-norm solution; collinear features (shares summing to 100) make X'X singular."""
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def mean_absolute_error(rows: DataFrame, prediction, label: str = LABEL) -> float:
    return rows.agg(F.avg(F.abs(F.col(label) - prediction))).first()[0]


def fit_least_squares(rows: DataFrame, features: list[str], label: str = LABEL) -> LinearModel:
    means, sds = _moments_arrays(rows, features)
    z = _standardised_rows(rows, features, label, means, sds)
    beta = _solve(*_totals(z, len(features), lambda x, y: _products(x, y, np.ones(len(y)))))
    return LinearModel(features, means, sds, beta[1:], float(beta[0]))


class _Step(NamedTuple):
    """A refit: the fit whose residuals gave the weights, the least residual counted, and the new fit."""

    old: np.ndarray
    floor: float
    new: np.ndarray

    def multipliers(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Weighted residuals of the new fit, within -1 and 1. At the optimum they balance every feature."""
        return np.clip((y - x @ self.new) / np.maximum(np.abs(y - x @ self.old), self.floor), -1, 1)


def _slack(multipliers: np.ndarray) -> np.ndarray:
    """How far each multiplier may still move."""
    return 1 - np.abs(multipliers) + 1e-9


def fit_least_absolute(rows: DataFrame, features: list[str], label: str = LABEL, max_iter: int = 100,
                       within: float = 1.001) -> LinearModel:
    """Linear fit whose mean absolute error is at most ``within`` times the least possible one.

    MLlib's linear regression offers squared and Huber loss only. Starting from
    least squares, each round refits with weights ``1 / |residual|`` from the fit
    before. The weighted residuals, corrected so that they balance every feature,
    solve the dual problem and so bound the least error from below. The fit ends when
    the best error seen is close enough to the best bound; without that proof after
    ``max_iter`` rounds it gives a warning.

    Each round is one pass over the cached standardised rows, which takes the sums for
    the next fit, for the correction of the last multipliers and for the bound of those
    before.
    """
    means, sds = _moments_arrays(rows, features)
    z = _standardised_rows(rows, features, label, means, sds).persist()
    k = len(features)
    try:
        beta = _solve(*_totals(z, k, lambda x, y: _products(x, y, np.ones(len(y)))))
        n, error, size = _totals(z, k, lambda x, y: [len(y), np.abs(y - x @ beta).sum(), np.abs(y).sum()])
        best, least, bound, floor = beta, error, 0.0, error / n / 10
        step = balance = checked = None
        for _ in range(max_iter):
            if least <= within * bound or least <= 1e-9 * size:
                break

            def terms(x, y, beta=beta, floor=floor, step=step, checked=checked, balance=balance):
                residual = np.abs(y - x @ beta)
                found = [residual.sum(), *_products(x, y, 1 / np.maximum(residual, floor))]
                if step:
                    u = step.multipliers(x, y)
                    found += _products(x, u / _slack(u), _slack(u))
                if checked:
                    u = checked.multipliers(x, y)
                    u = u - _slack(u) * (x @ balance)
                    found += [y @ u, np.abs(u).max()]
                return found

            error, xtx, xty, *dual = _totals(z, k, terms, largest=checked is not None)
            if error < least:
                best, least = beta, error
            if checked:
                value, largest = dual[-2:]
                bound = max(bound, value / max(1.0, largest))
            checked, balance = step, _solve(*dual[:2]) if step else None
            step = _Step(beta, floor, _solve(xtx, xty))
            beta, floor = step.new, error / n / 1000
        else:
            warnings.warn(f"after {max_iter} rounds the fit's error is {least / n}, not proven to be within "
                          f"{within} times the least", stacklevel=2)
        return LinearModel(features, means, sds, best[1:], float(best[0]))
    finally:
        z.unpersist()


# Saving and loading ------------------------------------------------------------------

def save_parameters(spark: SparkSession, model: LinearModel, path: str) -> None:
    """Write a model's standardisation and weights as a Parquet table."""
    rows = [("__intercept__", 0.0, 0.0, float(model.intercept))]
    rows += [(f, float(m), float(s), float(w)) for f, m, s, w in
             zip(model.features, model.means, model.stddevs, model.weights)]
    params = spark.createDataFrame(rows, "feature string, mean double, stddev double, weight double")
    params.coalesce(1).write.mode("overwrite").parquet(path)


def save_model(spark: SparkSession, model: LinearModel, codes: DataFrame, path: str) -> None:
    """Write a model's parameters and its size codes."""
    save_parameters(spark, model, f"{path}/parameters")
    codes.coalesce(1).write.mode("overwrite").parquet(f"{path}/codes")


def load_model(spark: SparkSession, path: str) -> tuple[LinearModel, DataFrame]:
    params = spark.read.parquet(f"{path}/parameters").collect()
    by = {r["feature"]: r for r in params}
    intercept = by.pop("__intercept__")["weight"]
    # Feature order is the filing's column order.
    order = [f for f in feature_names([fl.name for fl in PAY_GAP_RETURNS.fields]) if f in by]
    order += sorted(f for f in by if f not in order)
    model = LinearModel(order, np.array([by[f]["mean"] for f in order]), np.array([by[f]["stddev"] for f in order]),
                        np.array([by[f]["weight"] for f in order]), float(intercept))
    return model, spark.read.parquet(f"{path}/codes")


def predict(model: LinearModel, codes: DataFrame, pay_gap_returns: DataFrame) -> DataFrame:
    """Score complete filings; a size band without a saved code fails the job."""
    rows = complete_rows(pay_gap_returns, codes, strict=True)
    return rows.select(*IDENTITY, model.prediction().alias("predicted_gap"))


def train(spark: SparkSession, pay_gap_returns: DataFrame, path: str | None = None) -> DataFrame:
    """Code, split, standardise on training rows, fit least absolute error,
    score each split and (with ``path``) save the model, codes and errors."""
    codes = ordinal_codes(pay_gap_returns).persist()
    features = feature_names(pay_gap_returns.columns)
    rows = with_split(complete_rows(pay_gap_returns, codes)).persist()
    try:
        model = fit_least_absolute(rows.filter(F.col("split_name") == "train"), features)
        if path:
            save_model(spark, model, codes, path)
        scored = rows.withColumn("__err", F.abs(F.col(LABEL) - model.prediction()))
        out = scored.groupBy("split_name").agg(F.count("*").alias("row_count"), F.avg("__err").alias("mae"))
        errors = spark.createDataFrame(out.collect(), out.schema)  # a row per split
        if path:
            errors.coalesce(1).write.mode("overwrite").parquet(f"{path}/errors")
        return errors
    finally:
        rows.unpersist()
        codes.unpersist()


def residuals_by_year_and_size(model: LinearModel, codes: DataFrame, pay_gap_returns: DataFrame) -> DataFrame:
    """Held-out error of a fitted model per reporting year (of the due date)
    and employer size band: test rows, mean absolute error and mean signed
    error (label minus prediction), to show where the model fits badly."""
    rows = with_split(complete_rows(pay_gap_returns, codes, strict=True)).filter(F.col("split_name") == "test")
    err = F.col(LABEL) - model.prediction()
    g = (rows.groupBy(F.year("due_date").alias("reporting_year"), F.col(CATEGORY).alias("__code"))
         .agg(F.count("*").alias("test_rows"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("mean_error")))
    bands = codes.select(F.col("code").alias("__code"), CATEGORY)
    return (g.join(F.broadcast(bands), "__code", "left")
            .select("reporting_year", CATEGORY, "test_rows", "mae", "mean_error"))


def fit_summary(rows: DataFrame, fitted: LinearModel, label: str = LABEL) -> DataFrame:
    """Row count, root mean squared and mean absolute residual, and R squared."""
    r = F.col(label) - fitted.prediction()
    stats = rows.agg(F.count("*").alias("row_count"), F.avg(r * r).alias("__mse"), F.avg(F.abs(r)).alias("mae"),
                     F.var_pop(label).alias("__var"))
    return stats.select("row_count", F.sqrt("__mse").alias("rmse"), "mae",
                        (1 - F.try_divide(F.col("__mse"), F.col("__var"))).alias("r_squared"))
