"""Naive reference implementations of the drift scores, features and model, computed on lists of rows."""

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from modelkeel.sources.tables import table_path
from modelkeel.spec import CHURN

Rows = Sequence[dict]


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def group_by_month(rows: Rows) -> dict:
    months = sorted({row["batch_month"] for row in rows})
    return {
        month: [row for row in rows if row["batch_month"] == month] for month in months
    }


def filter_labelled(rows: Rows) -> list[dict]:
    return [row for row in rows if row["churn"] in ("Yes", "No")]


def trainable(rows: Rows) -> list[dict]:
    return [row for row in filter_labelled(rows) if row["tenure"]]


def get_labels(rows: Rows) -> np.ndarray:
    return np.array([row["churn"] == "Yes" for row in rows], dtype=bool)


def number(value: object) -> float | None:
    if isinstance(value, str) and not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        return None
    return float(value) if value is not None and math.isfinite(float(value)) else None


def numbers(rows: Rows, feature: str) -> np.ndarray:
    return np.array(
        [value for row in rows if (value := number(row[feature])) is not None]
    )


def impute_feature(rows: Rows, feature: str, fill_value: float) -> np.ndarray:
    return np.array(
        [
            fill_value if (value := number(row[feature])) is None else value
            for row in rows
        ]
    )


def bucket_shares(rows: Rows, feature: str, lo: float, hi: float) -> np.ndarray | None:
    observed = numbers(rows, feature)
    values = (
        impute_feature(rows, feature, observed.mean()) if len(observed) else observed
    )
    buckets = [
        min(9, int((value - lo) / ((hi - lo) / 10))) if lo < hi else 0
        for value in values
        if lo <= value <= hi
    ]
    return np.bincount(buckets, minlength=10) / len(buckets) if buckets else None


def psi_of_shares(baseline: np.ndarray, current: np.ndarray) -> np.ndarray:
    return ((current - baseline) * np.log((current + 1e-6) / (baseline + 1e-6))).sum(
        axis=-1
    )


def psi(baseline_rows: Rows, current_rows: Rows, feature: str) -> float | None:
    values = numbers(baseline_rows, feature)
    baseline, current = (
        bucket_shares(rows, feature, values.min(), values.max())
        for rows in (baseline_rows, current_rows)
    )
    return None if current is None else float(psi_of_shares(baseline, current))


def simulate_monthly_workflow(
    training: Rows,
    production: Rows,
    threshold: float,
    clear_pending: bool,
    pending: Rows = (),
) -> list:
    """Return the month, three PSI scores, drift flag, and pending and training set sizes for each batch."""
    steps = []
    for month, batch in group_by_month(production).items():
        scores = [psi(training, batch, feature) for feature in CHURN.numeric]
        drifted = any(score is None or score > threshold for score in scores)
        pending = [*pending, *batch]
        if drifted:
            training, pending = [*training, *pending], [] if clear_pending else pending
        steps.append((month, *scores, int(drifted), len(pending), len(training)))
    return steps


def fit_encoder(training: Rows, imputation_rows: Rows) -> Callable[[Rows], np.ndarray]:
    def get_category(row: dict, name: str) -> str | None:
        return ("Yes" if row[name] == 1 else "No") if name in CHURN.flags else row[name]

    indexes = {}
    for name in CHURN.categorical:
        counts = Counter(
            get_category(row, name)
            for row in training
            if get_category(row, name) is not None
        )
        by_frequency = sorted(sorted(counts), key=counts.get, reverse=True)
        indexes[name] = {value: rank for rank, value in enumerate(by_frequency)}
    means = {name: numbers(imputation_rows, name).mean() for name in CHURN.numeric}
    imputed = {
        name: impute_feature(training, name, mean) for name, mean in means.items()
    }

    def encode(rows: Rows) -> np.ndarray:
        columns = [
            [index.get(get_category(row, name), len(index)) for row in rows]
            for name, index in indexes.items()
        ]
        columns += [
            (impute_feature(rows, name, means[name]) - col.mean()) / col.std(ddof=1)
            for name, col in imputed.items()
        ]
        return np.array(columns, dtype=float).T

    return encode


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the coefficients followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    regularization = l2_penalty * design.var(axis=0, ddof=1)
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = probability(design @ weights)
        gradient = design.T @ (probs - labels) / len(labels) + regularization * weights
        hessian = design.T * (probs * (1 - probs)) @ design / len(labels) + np.diag(
            regularization
        )
        weights -= np.linalg.lstsq(hessian, gradient)[0]
    return weights


def fit_model(
    training: Rows, imputation_rows: Rows, l2_penalty: float = 0.0, labels=None
) -> Callable[[Rows], np.ndarray]:
    """Fit the model to convergence and return a function that maps raw rows to log-odds."""
    encode = fit_encoder(training, imputation_rows)
    weights = fit_logistic(
        encode(training), get_labels(training) if labels is None else labels, l2_penalty
    )
    return lambda rows: encode(rows) @ weights[:-1] + weights[-1]


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.logaddexp(0, np.where(labels, -log_odds, log_odds)).mean())


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    if labels.all() or not labels.any():
        return None
    return float((np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2)


def weighted_f1(predictions: np.ndarray, labels: np.ndarray) -> float:
    def weighted_class_f1(y_pred: np.ndarray, y_true: np.ndarray) -> float:
        return (
            y_true.mean()
            * 2
            * (y_pred & y_true).sum()
            / max(y_pred.sum() + y_true.sum(), 1)
        )

    return weighted_class_f1(predictions, labels) + weighted_class_f1(
        ~predictions, ~labels
    )


def fit_mllib_model(
    spark: SparkSession, rows: Rows, max_iter: int
) -> Callable[[Rows], np.ndarray]:
    """Fit a plain MLlib model on ``fit_encoder`` features, stopping at ``max_iter``, and return its log-odds function."""
    training = trainable(rows)
    encode = fit_encoder(training, rows)
    training_df = spark.createDataFrame(
        pa.table(
            {"values": list(encode(training)), "label": get_labels(training) * 1.0}
        )
    )
    features_df = training_df.withColumn(
        "features", array_to_vector(training_df["values"])
    )
    model = LogisticRegression(maxIter=max_iter).fit(features_df.coalesce(1))
    return (
        lambda new_rows: encode(new_rows) @ model.coefficients.toArray()
        + model.intercept
    )
