"""Training, scoring and evaluation of the churn model fitted on ``train_data``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs.export import export_model
from modelkeel.jobs.gate import run_champion_challenger
from modelkeel.jobs.tracker import open_tracker
from modelkeel.operators import studies
from modelkeel.operators.evaluation import (
    QUALITY_METRICS,
    filter_valid_predictions,
    count_outcomes,
    quality,
    roc_auc,
)
from modelkeel.operators.model import (
    CONVERGED_FIT_MAX_ITER,
    QUICK_FIT_MAX_ITER,
    Classifier,
)
from modelkeel.operators.prepare import is_trainable
from modelkeel.operators.tracking import TRAINING_EXPERIMENT
from modelkeel.session import map_concurrently
from modelkeel.sources.tables import BATCH_COL, load_table, load_tables
from modelkeel.sources.workspace import (
    create_local_df,
    materialize,
    new_scratch_path,
    store,
)
from modelkeel.spec import CHURN

PENALTIES = (0.0, 0.001, 0.01, 0.1, 1.0)
ITERATION_LIMITS = (QUICK_FIT_MAX_ITER, 5, 10, CONVERGED_FIT_MAX_ITER)


def train_and_save(spark: SparkSession, train_df: DataFrame) -> str:
    """Train the model to convergence, save it with its preprocessing and return the model path."""
    model_path = new_scratch_path(spark, "model")
    Classifier.train(train_df).save(spark, model_path)
    return model_path


def fit_converged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model to convergence, save it and return its coefficients and training log loss."""
    train_df = load_table(spark, data_dir, "train_data")
    model = Classifier.load(spark, train_and_save(spark, train_df))
    metrics = model.evaluate(train_df.where(is_trainable())).first()
    terms = {**model.coefficients, "intercept": model.intercept}
    return create_local_df(
        spark,
        [
            (term, coefficient, metrics.n_rows, metrics.log_loss)
            for term, coefficient in terms.items()
        ],
        "term string, coefficient double, n_rows bigint, log_loss double",
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model, then write its prediction for each raw production record."""
    train_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    scored_df = Classifier.load(spark, train_and_save(spark, train_df)).score(prod_df)
    predictions_df = scored_df.select(
        "record_id", BATCH_COL, CHURN.id_column, "probability", "prediction"
    ).distinct()
    return store(predictions_df, new_scratch_path(spark, "predictions"))


def export_portable_model(
    spark: SparkSession, data_dir: str, tracking_uri: str | None = None
) -> DataFrame:
    """Export the model as a plain Spark ML pipeline and report prediction parity per batch."""
    train_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    tracker = open_tracker(spark, tracking_uri)
    with tracker.run(TRAINING_EXPERIMENT) as run_id:
        Classifier.train(train_df).save(spark, tracker.model_folder(run_id))
        return export_model(
            tracker,
            run_id,
            tracker.artifact_folder(run_id, "export"),
            prod_df,
            [BATCH_COL],
        )


def gate_retrained_model(
    spark: SparkSession, data_dir: str, tracking_uri: str | None = None
) -> DataFrame:
    """Promote a model retrained on earlier batches only if it improves ROC AUC on the latest labelled batch."""
    tables = load_tables(spark, data_dir, "train_data", "prod_data")
    report_df = run_champion_challenger(open_tracker(spark, tracking_uri), *tables)
    return report_df.select(
        "model_role", "test_month", "n_trained", "n_tested", "roc_auc", "in_service"
    )


def evaluate_model_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on each production batch to check whether drift degrades its quality."""
    train_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    scored_df = filter_valid_predictions(Classifier.train(train_df).score(prod_df))
    outcomes_df = materialize(
        count_outcomes(scored_df, [BATCH_COL, "predicted"]), "outcomes"
    )
    auc_df = roc_auc(outcomes_df, [BATCH_COL], "log_odds").select(BATCH_COL, "roc_auc")
    return (
        quality(outcomes_df, [BATCH_COL])
        .select(BATCH_COL, "n_rows", "n_yes", "accuracy")
        .join(auc_df, BATCH_COL)
    )


def cross_validate_model(
    spark: SparkSession, data_dir: str, tracking_uri: str | None = None
) -> DataFrame:
    """Run five-fold cross-validation by customer, log per-fold metrics and return the out-of-fold predictions."""
    scored_df = studies.cross_validate(
        load_table(spark, data_dir, "train_data"), folds=5
    )
    columns = [CHURN.id_column, "tenure", CHURN.label, "fold", "probability"]
    held_out_df = materialize(scored_df.select(*columns, "prediction"), "held-out")
    tracker = open_tracker(spark, tracking_uri)
    with tracker.run("CROSS_VALIDATION") as run_id:
        for row in quality(filter_valid_predictions(held_out_df), ["fold"]).collect():
            tracker.log_metrics(
                run_id,
                {key: row[column] for key, column in QUALITY_METRICS.items()},
                row.fold,
            )
    return held_out_df.select(columns)


def tune_penalty(
    spark: SparkSession, data_dir: str, tracking_uri: str | None = None
) -> DataFrame:
    """Log one run per regularization penalty and save the model with the best ROC AUC on production rows."""
    param_grid = [{"penalty": penalty} for penalty in PENALTIES]
    candidates = studies.evaluate_hyperparameters(
        *load_tables(spark, data_dir, "train_data", "prod_data"), param_grid
    )
    best = max(candidates, key=lambda candidate: candidate.roc_auc)
    tracker = open_tracker(spark, tracking_uri)
    report_rows = []
    for penalty, candidate in zip(PENALTIES, candidates):
        with tracker.run("PENALTY_TUNING") as run_id:
            tracker.log_params(run_id, {"penalty": penalty})
            tracker.log_metrics(run_id, {"roc_auc": candidate.roc_auc})
            if candidate is best:
                candidate.model.save(spark, tracker.model_folder(run_id))
        report_rows.append(
            (penalty, candidate.n_tested, candidate.roc_auc, candidate is best)
        )
    return create_local_df(
        spark,
        report_rows,
        "penalty double, n_tested bigint, roc_auc double, is_best boolean",
    )


def compare_iteration_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ROC AUC lost by limiting scheduled training runs to two iterations.

    Returns one row per iteration limit, with the model's ROC AUC on the labelled production rows and ``auc_lost``,
    the converged model's AUC minus this model's.
    """
    param_grid = [{"max_iter": max_iter} for max_iter in ITERATION_LIMITS]
    candidates = studies.evaluate_hyperparameters(
        *load_tables(spark, data_dir, "train_data", "prod_data"), param_grid
    )
    report_rows = [
        (
            max_iter,
            candidate.n_tested,
            candidate.roc_auc,
            candidates[-1].roc_auc - candidate.roc_auc,
        )
        for max_iter, candidate in zip(ITERATION_LIMITS, candidates)
    ]
    return create_local_df(
        spark,
        report_rows,
        "max_iter int, n_tested bigint, roc_auc double, auc_lost double",
    )


def drift_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the shift in mean log-odds between the training set and each batch."""
    train_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    return Classifier.train(train_df).explain_shift(
        train_df.where(is_trainable()), prod_df, [BATCH_COL]
    )


def compare_label_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how label leakage inflates accuracy when the label is indexed and used as a categorical feature."""
    train_df = load_table(spark, data_dir, "train_data")
    variants = {
        "without_label": CHURN,
        "with_label": replace(CHURN, label_is_feature=True),
    }

    def evaluate_variant(variant: str) -> tuple:
        model = Classifier.train(train_df, variants[variant], max_iter=100)
        metrics = model.evaluate(train_df.where(is_trainable())).first()
        return variant, len(model.coefficients), metrics.n_rows, metrics.accuracy

    report_rows = map_concurrently(spark, evaluate_variant, variants)
    return create_local_df(
        spark,
        report_rows,
        "variant string, n_features int, n_rows bigint, accuracy double",
    )


def backtest_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining by scoring each batch with a model trained on all earlier data."""
    return studies.backtest(
        *load_tables(spark, data_dir, "train_data", "prod_data"), BATCH_COL
    )


def drift_classifier_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multivariate drift by measuring how well a classifier separates each batch from the training set."""
    return studies.compute_batch_separability(
        *load_tables(spark, data_dir, "train_data", "prod_data"), BATCH_COL
    )
