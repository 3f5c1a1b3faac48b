"""Queries over the tracking tables: experiments, runs, and their logged metrics, parameters and inputs.

Log entries can arrive late, duplicated or out of order, so every query uses a total ordering to stay deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct, when

from modelkeel.operators.joins import LookupTable, as_of_join
from modelkeel.operators.ordering import (
    first_row_per_group,
    add_row_numbers,
    top_n_per_group,
)
from modelkeel.sources.workspace import materialize

# Experiment and metric names used by the workflows, and the steps that can follow a drift check.
DRIFT_EXPERIMENT = "DATA_DRIFT_DETECTION"
TRAINING_EXPERIMENT = "TRAIN_MODEL"
DRIFT_METRIC = "drift_detected"
END_RUN = "end_run"
START_RETRAIN = "start_retrain"

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"


def psi_metric(feature: str) -> str:
    return f"psi_{feature}"


def next_step(drift_flag: Column, default: str | None = None) -> Column:
    """Map a drift flag of 0 to ``END_RUN``, null to ``default``, and all else (including NaN) to ``START_RETRAIN``."""
    return (
        when(drift_flag == 0, END_RUN)
        .when(drift_flag.isNotNull(), START_RETRAIN)
        .otherwise(default)
    )


def number_metric_entries(metrics: DataFrame) -> DataFrame:
    """Add ``entry_no``, a row number within each run and metric key, with the latest entry last."""
    return add_row_numbers(
        metrics,
        ["run_id", "metric_key"],
        ["step_no", "logged_at", "metric_value"],
        "entry_no",
    )


def current_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest entry (by step, then timestamp, then value) and ``n_entries`` per run and metric key."""
    return (
        metrics.groupBy("run_id", "metric_key")
        .agg(
            F.max(_metric_entry_struct()).alias("entry"),
            F.count("*").alias("n_entries"),
        )
        .select(
            "run_id",
            "metric_key",
            "entry.metric_value",
            "entry.step_no",
            "entry.logged_at",
            "n_entries",
        )
    )


def pivot_latest_metrics(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot the latest values of ``keys`` into one row per run, with ``last_logged_at``.

    Runs that logged none of the keys are omitted. Supports streaming DataFrames.
    """
    agg_exprs = [
        F.max(when(col("metric_key") == key, _metric_entry_struct()))[
            "metric_value"
        ].alias(key)
        for key in keys
    ]
    selected_metrics = metrics.where(col("metric_key").isin(keys))
    return selected_metrics.groupBy("run_id").agg(
        *agg_exprs, F.max("logged_at").alias("last_logged_at")
    )


def get_earliest_params(params: DataFrame) -> DataFrame:
    """Return the earliest non-null value per run and parameter key, breaking ties by code point order.

    ``n_conflicts`` is the number of other distinct values logged for the same run and key.
    """
    return (
        params.dropna(subset="param_value")
        .groupBy("run_id", "param_key", "param_value")
        .agg(F.min("logged_at").alias("logged_at"))
        .groupBy("run_id", "param_key")
        .agg(
            expr("min(struct(logged_at, param_value)) AS kept"),
            expr("count(*) - 1 AS n_conflicts"),
        )
        .select(
            "run_id", "param_key", "kept.param_value", "kept.logged_at", "n_conflicts"
        )
    )


def get_experiment_runs(
    experiments: DataFrame, runs: DataFrame, *names: str
) -> DataFrame:
    """Return the runs of the named experiments (all known experiments by default), with their ``experiment_name``."""
    selected = (
        experiments.where(col("experiment_name").isin(*names)) if names else experiments
    )
    return LookupTable(selected.select("experiment_id", "experiment_name")).join(
        runs, ["experiment_id"], "inner"
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run per workflow execution and experiment."""
    newest_first = [desc("started_at"), desc("run_id")]
    return first_row_per_group(
        runs.dropna(subset="execution_id"),
        ["execution_id", "experiment_id"],
        newest_first,
    )


def get_retrain_decisions(
    experiments: DataFrame, runs: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return each drift run's drift flag and ``next_step``. Runs with no flag get the error step ``missing_metric``."""
    return (
        get_experiment_runs(
            experiments, runs.select("run_id", "experiment_id"), DRIFT_EXPERIMENT
        )
        .join(pivot_latest_metrics(metrics, [DRIFT_METRIC]), "run_id", "left")
        .select(
            "run_id",
            DRIFT_METRIC,
            next_step(col(DRIFT_METRIC), "missing_metric").alias("next_step"),
        )
    )


def get_execution_outcomes(
    experiments: DataFrame, runs: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Classify each execution that has a drift run by whether drift was detected and whether retraining finished."""

    def latest_run_id(condition: Column) -> Column:
        return F.max(when(condition, struct("started_at", "run_id")))["run_id"]

    name = col("experiment_name")
    step = next_step(col(DRIFT_METRIC))
    is_retrained = col("retrain_run_id").isNotNull()
    outcome = (
        when(
            step == END_RUN,
            when(is_retrained, "needless_retrain").otherwise("no_drift"),
        )
        .when(
            step == START_RETRAIN,
            when(is_retrained, "retrained").otherwise("retrain_due"),
        )
        .otherwise("undecided")
    )
    return (
        get_experiment_runs(
            experiments,
            runs.dropna(subset="execution_id"),
            DRIFT_EXPERIMENT,
            TRAINING_EXPERIMENT,
        )
        .groupBy("execution_id")
        .agg(
            latest_run_id(name == DRIFT_EXPERIMENT).alias("run_id"),
            latest_run_id(
                (name == TRAINING_EXPERIMENT) & (col("run_status") == FINISHED)
            ).alias("retrain_run_id"),
        )
        .dropna(subset="run_id")
        .join(pivot_latest_metrics(metrics, [DRIFT_METRIC]), "run_id", "left")
        .select(
            "execution_id",
            col("run_id").alias("drift_run_id"),
            "retrain_run_id",
            outcome.alias("outcome"),
        )
    )


def get_best_runs(
    experiments: DataFrame,
    runs: DataFrame,
    metrics: DataFrame,
    params: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top ``count`` finished runs per experiment by finite F1 score, with accuracy and data version."""
    scores = pivot_latest_metrics(metrics, ["f1_score", "accuracy"]).where(
        F.abs("f1_score") < float("inf")
    )
    candidates = get_experiment_runs(
        experiments, runs.where(col("run_status") == FINISHED)
    ).join(scores, "run_id")
    top_runs = top_n_per_group(
        candidates,
        ["experiment_name"],
        [desc("f1_score"), "started_at", "run_id"],
        count,
        "run_rank",
    )
    versions = get_earliest_params(params.where("param_key = 'data_version'"))
    return top_runs.join(versions, "run_id", "left").selectExpr(
        "experiment_name",
        "run_rank",
        "run_id",
        "f1_score",
        "accuracy",
        "param_value AS data_version",
    )


def trace_input_lineage(
    inputs: DataFrame, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join each distinct logged input to the upload that was current at its URI as of ``logged_at``.

    Adds the upload's ``file_id``, ``n_lines`` (data line count) and ``is_replaced``, all null if no upload matches.
    """
    line_counts = (
        lines.where("line_no > 1 AND line_text != ''").groupBy("file_id").count()
    )
    latest_files = first_row_per_group(
        files, ["file_uri"], [desc("uploaded_at"), desc("file_id")]
    )
    uploads = (
        files.join(line_counts, "file_id", "left")
        .join(
            latest_files.selectExpr("file_id", "true AS is_newest"), "file_id", "left"
        )
        .selectExpr(
            "file_uri AS dataset_uri",
            "uploaded_at",
            "file_id",
            "coalesce(count, 0) AS n_lines",
            "is_newest IS NULL AS is_replaced",
        )
    )
    # The as-of join scans its inputs more than once, so materialize to avoid recomputing the line counts.
    uploads = materialize(uploads, "uploads")
    return as_of_join(
        inputs.distinct(), uploads, "dataset_uri", "logged_at", "uploaded_at", "file_id"
    )


def _metric_entry_struct() -> Column:
    return struct("step_no", "logged_at", "metric_value")
