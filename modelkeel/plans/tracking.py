"""Maintenance and reporting for the experiment tracking tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from modelkeel.jobs.tracker import open_tracker
from modelkeel.operators import tracking
from modelkeel.operators.replay import replay_drift_checks
from modelkeel.sources.tables import load_table, load_tables
from modelkeel.sources.workspace import new_scratch_path, store


def ensure_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing requested experiments and return all experiments. Unnamed requests are saved separately."""
    experiments_df, requests_df = load_tables(
        spark, data_dir, "experiments", "run_requests"
    )
    tracker = open_tracker(spark)
    tracker.adopt(experiments_df)
    store(tracker.ensure_experiments(requests_df), f"{tracker.uri}/refused_requests")
    return (
        tracker.experiments.read()
        .join(
            experiments_df.selectExpr("experiment_id", "false AS is_new"),
            "experiment_id",
            "left",
        )
        .join(
            requests_df.groupBy("experiment_name").agg(count("*").alias("n_requests")),
            "experiment_name",
            "left",
        )
        .fillna({"is_new": True, "n_requests": 0})
        .select(
            "experiment_name", "experiment_id", "is_new", "created_at", "n_requests"
        )
    )


def create_missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get or create the run for each request. Requests for unknown experiments are saved separately."""
    requests_df, experiments_df, runs_df = load_tables(
        spark, data_dir, "run_requests", "experiments", "runs"
    )
    tracker = open_tracker(spark)
    tracker.adopt(experiments_df, runs_df)
    requested_runs_df, rejected_df = tracker.open_requested_runs(requests_df)
    store(rejected_df, f"{tracker.uri}/refused_requests")
    return requested_runs_df


def append_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log all metric entries twice to simulate a retry, and return the deduplicated history, numbered in order."""
    metrics_df = load_table(spark, data_dir, "run_metrics")
    tracker = open_tracker(spark)
    for _ in range(2):
        tracker.log_metric_entries(metrics_df)
    history_df = tracking.number_metric_entries(tracker.metrics.read())
    return history_df.select(
        "run_id", "metric_key", "entry_no", "metric_value", "step_no", "logged_at"
    )


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each metric for each run."""
    return tracking.current_metrics(load_table(spark, data_dir, "run_metrics"))


def decide_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drift run's next step based on its logged drift result, or ``missing_metric`` if it has none."""
    return tracking.get_retrain_decisions(
        *load_tables(spark, data_dir, "experiments", "runs", "run_metrics")
    )


def log_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the first logged value of each run parameter, with the number of conflicting values."""
    tracker = open_tracker(spark)
    tracker.log_param_entries(load_table(spark, data_dir, "run_params"))
    return tracker.settle_params()


def trace_run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save run lineage, matching each input to the upload that was current when the input was logged."""
    lineage_df = tracking.trace_input_lineage(
        *load_tables(spark, data_dir, "run_inputs", "csv_files", "csv_lines")
    )
    return store(lineage_df, new_scratch_path(spark, "lineage"))


def replay_drift_runs(
    spark: SparkSession, data_dir: str, report_uri: str | None = None
) -> DataFrame:
    """Recompute each recorded drift check from its original uploads and write the results to ``scores``.

    Checks that cannot be replayed are written to ``not_replayed``, with the reason.
    """
    scores_df, not_replayed_df = replay_drift_checks(
        *load_tables(spark, data_dir, "run_inputs", "csv_files", "csv_lines")
    )
    output_dir = report_uri or new_scratch_path(spark, "replay")
    store(not_replayed_df, f"{output_dir}/not_replayed")
    return store(scores_df, f"{output_dir}/scores")


def best_runs_by_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top ten finished runs by F1 score, for model selection."""
    tables = load_tables(
        spark, data_dir, "experiments", "runs", "run_metrics", "run_params"
    )
    return tracking.get_best_runs(*tables, count=10)


def audit_workflow_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag monthly executions that detected drift but never finished retraining, or retrained without drift."""
    return tracking.get_execution_outcomes(
        *load_tables(spark, data_dir, "experiments", "runs", "run_metrics")
    )
