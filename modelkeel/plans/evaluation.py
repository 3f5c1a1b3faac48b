"""Model evaluation reports over the historical predictions in ``scored_rows``."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.functions.columns import month_start
from modelkeel.jobs.tracker import open_tracker
from modelkeel.operators import evaluation
from modelkeel.operators.joins import as_of_join
from modelkeel.sources.tables import load_table
from modelkeel.sources.workspace import materialize


def weighted_metrics_by_run(
    spark: SparkSession, data_dir: str, tracking_uri: str | None = None
) -> DataFrame:
    """Compute and log each model's accuracy and class-weighted precision, recall and F1."""
    metrics_df = evaluation.quality(
        _load_labelled_predictions(spark, data_dir), ["run_id"]
    )
    report_df = materialize(
        metrics_df.select("run_id", *evaluation.QUALITY_COLUMNS), "quality"
    )
    open_tracker(spark, tracking_uri).log_metric_columns(
        report_df, evaluation.QUALITY_METRICS
    )
    return report_df


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, counting missing or invalid labels and predictions as Unknown."""
    return evaluation.confusion_matrix(
        load_table(spark, data_dir, "scored_rows"), ["run_id"]
    )


def roc_auc_by_run(
    spark: SparkSession, data_dir: str, tracking_uri: str | None = None
) -> DataFrame:
    """Compute and log each model's exact area under the ROC curve."""
    report_df = materialize(
        evaluation.roc_auc(_load_outcomes(spark, data_dir), ["run_id"], "probability"),
        "roc-auc",
    )
    open_tracker(spark, tracking_uri).log_metric_columns(
        report_df, {"roc_auc": "roc_auc"}
    )
    return report_df


def auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's ROC AUC decay by month. Uses exact AUC, as a month may have too few rows to approximate."""
    outcomes_df = _load_outcomes(spark, data_dir).withColumn(
        "score_month", month_start("scored_at")
    )
    return evaluation.roc_auc(outcomes_df, ["run_id", "score_month"], "probability")


def threshold_sweep_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the precision-recall trade-off for the churn class at decision thresholds from 5% to 95%."""
    return evaluation.threshold_sweep(_load_outcomes(spark, data_dir), ["run_id"])


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed churn rate across ten buckets."""
    return evaluation.calibration(
        _load_outcomes(spark, data_dir), ["run_id"]
    ).withColumnRenamed("rate", "churn_rate")


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly PSI of each model's probabilities against its first month in use. Requires no labels."""
    scores_df = _load_valid_probabilities(spark, data_dir).withColumn(
        "score_month", month_start("scored_at")
    )
    psi_df = evaluation.probability_drift(scores_df, ["run_id"], "score_month")
    return psi_df.withColumnRenamed("base_period", "base_month")


def model_quality_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's accuracy by the customer's latest known contract as of scoring time."""
    predictions_df = _load_labelled_predictions(spark, data_dir).select(
        "run_id", "customerid", "scored_at", "actual", "predicted"
    )
    contracts_df = load_table(spark, data_dir, "prod_data").select(
        "customerid", "observed_at", "record_id", "contract"
    )
    joined_df = as_of_join(
        predictions_df,
        contracts_df,
        "customerid",
        "scored_at",
        "observed_at",
        "record_id",
    )
    group_cols = ["run_id", "contract"]
    return evaluation.quality(joined_df, group_cols).select(
        *group_cols, "n_rows", "n_yes", "n_predicted_yes", "accuracy"
    )


def compare_with_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the champion (most used model) on shared customers to show whether retraining helped."""
    comparison_df = evaluation.compare_with_most_used(
        _load_labelled_predictions(spark, data_dir), "run_id", "customerid", "scored_at"
    )
    return comparison_df.withColumnRenamed("champion", "champion_run_id")


def top_churn_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top 100 customers by latest predicted churn probability."""
    risks_df = evaluation.rank_top_risks(
        _load_valid_probabilities(spark, data_dir),
        "run_id",
        "customerid",
        "scored_at",
        count=100,
    )
    return risks_df.select(
        "run_id", "risk_rank", "customerid", "probability", "scored_at"
    )


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_predictions(
        load_table(spark, data_dir, "scored_rows")
    )


def _load_valid_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_probabilities(
        load_table(spark, data_dir, "scored_rows")
    )


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_labels(_load_valid_probabilities(spark, data_dir))
