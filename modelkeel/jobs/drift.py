"""Drift detection job: compare production data with the training set and log the result."""

from collections.abc import Mapping

from modelkeel.jobs.tracker import Tracker
from modelkeel.operators.psi import compute_psi_scores
from modelkeel.operators.tracking import DRIFT_METRIC, psi_metric
from modelkeel.session import run_concurrently
from modelkeel.sources.datasets import read_dataset
from modelkeel.sources.formats import CSV, FileFormat
from modelkeel.sources.workspace import materialize
from modelkeel.spec import CHURN, DatasetSpec

# PSI thresholds. At 0, any difference between the distributions counts as drift; the other two are the conventional
# cutoffs for a moderate and a large shift.
ANY_SHIFT = 0.0
MODERATE_SHIFT = 0.1
LARGE_SHIFT = 0.25


def drift_metrics(
    scores: Mapping[str, float | None], threshold: float = ANY_SHIFT
) -> dict[str, float | None]:
    """Return each feature's PSI and ``drift_detected``: 1 if any score is null or above the threshold, else 0."""
    drift_detected = any(
        score is None or score > threshold for score in scores.values()
    )
    return {psi_metric(feature): score for feature, score in scores.items()} | {
        DRIFT_METRIC: float(drift_detected)
    }


def log_drift(
    tracker: Tracker, run_id: str, scores: Mapping[str, float | None], threshold: float
) -> dict[str, float | None]:
    """Log the threshold and ``drift_metrics`` to the run, and return the metrics."""
    metrics = drift_metrics(scores, threshold)
    tracker.log_params(run_id, {"psi_threshold": threshold})
    tracker.log_metrics(run_id, metrics)
    return metrics


def detect_drift(
    tracker: Tracker,
    run_id: str,
    production_uri: str,
    training_uri: str,
    threshold: float = ANY_SHIFT,
    spec: DatasetSpec = CHURN,
    files: FileFormat = CSV,
) -> dict[str, float | None]:
    """Compare two stored datasets and log the drift metrics to the run. Both must contain all feature columns."""
    spark = tracker.spark
    schema = spec.input_schema(spec.features)
    # The baseline is scanned twice (bucket edges, then counts), so parse and materialize its few numeric columns once.
    training_df, production_df = run_concurrently(
        spark,
        lambda: materialize(
            read_dataset(spark, training_uri, schema, files).select(*spec.numeric),
            "baseline",
        ),
        lambda: read_dataset(spark, production_uri, schema, files),
    )
    return log_drift(
        tracker,
        run_id,
        compute_psi_scores(training_df, production_df, spec.numeric),
        threshold,
    )
