"""End-to-end runs of the drift, combine and training jobs and their workflows on the churn tables.

The jobs read CSV datasets, so their input tables are first exported to CSV unchanged.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit
from pyspark.sql.types import DoubleType

from modelkeel.jobs.combine import combine_datasets
from modelkeel.jobs.drift import MODERATE_SHIFT, detect_drift
from modelkeel.jobs.ingest import UploadStore
from modelkeel.jobs.monthly import CUMULATIVE_RULES, MonthlyWorkflow, Rules, Stage
from modelkeel.jobs.tracker import Tracker
from modelkeel.jobs.training import train_from_files, train_in_new_run
from modelkeel.operators.joins import LookupTable
from modelkeel.operators.tracking import (
    DRIFT_EXPERIMENT,
    TRAINING_EXPERIMENT,
    pivot_latest_metrics,
)
from modelkeel.session import map_concurrently, run_concurrently
from modelkeel.sources.datasets import read_dataset
from modelkeel.sources.formats import CSV
from modelkeel.sources.tables import BATCH_COL, load_table, load_tables, table_path
from modelkeel.sources.workspace import create_local_df, new_scratch_path
from modelkeel.spec import CHURN, CHURN_HEADER

_TRAINING_REPORT_SCHEMA = """n_rows bigint, n_yes bigint, n_predicted_yes bigint, n_true_yes bigint, accuracy double,
                      weighted_precision double, weighted_recall double, f1_score double, log_loss double"""


def detect_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all production data for drift against the training set and return the logged metrics."""
    training_uri, production_uri = _export_tables_to_csv(
        spark, data_dir, "train_data", "prod_data"
    )
    tracker = Tracker(spark, new_scratch_path(spark, "tracking"))
    with tracker.run(DRIFT_EXPERIMENT) as run_id:
        detect_drift(tracker, run_id, production_uri, training_uri)
    return (
        tracker.metrics.read()
        .where(col("run_id") == run_id)
        .select("metric_key", "metric_value")
    )


def combine_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the training dataset with the union of the training and pending data, then read it back."""
    training_uri, pending_uri = _export_tables_to_csv(
        spark, data_dir, "train_data", "untrained_data"
    )
    combine_datasets(
        spark, uuid4().hex, training_uri, pending_uri, destination_uri=training_uri
    )
    return read_dataset(spark, training_uri, CHURN.schema_of(CHURN.required))


def publish_csv_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming data to the pending CSV dataset, then append that to the training dataset, both in place.

    Return one row per dataset and column, profiled with a plain CSV reader: the header name and the counts of records,
    empty fields and characters. Characters are not counted for doubles because their formatting may vary.
    """
    column_mapping = dict(zip(CHURN.required, CHURN_HEADER))
    training_uri, pending_uri, incoming_uri = _export_tables_to_csv(
        spark,
        data_dir,
        "train_data",
        "untrained_data",
        "prod_data",
        header=column_mapping,
    )
    run_id = uuid4().hex
    combine_datasets(
        spark, run_id, pending_uri, incoming_uri, pending_uri, header=CHURN_HEADER
    )
    combine_datasets(
        spark, run_id, training_uri, pending_uri, training_uri, header=CHURN_HEADER
    )
    return _describe_csv(spark, "training", training_uri).union(
        _describe_csv(spark, "pending", pending_uri)
    )


def train_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn model, then return row counts and evaluation metrics on the training data."""
    (training_uri,) = _export_tables_to_csv(spark, data_dir, "train_data")
    tracker = Tracker(spark, new_scratch_path(spark, "tracking"))
    with tracker.run(TRAINING_EXPERIMENT) as run_id:
        report = train_from_files(tracker, run_id, training_uri)
    return create_local_df(spark, [report], _TRAINING_REPORT_SCHEMA)


def training_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an on-demand training run to the existing tracking history and return its metrics and metadata."""
    experiments_df, runs_df, training_df = load_tables(
        spark, data_dir, "experiments", "runs", "train_data"
    )
    tracker = Tracker(spark, new_scratch_path(spark, "tracking"))
    tracker.adopt(experiments_df, runs_df)
    initial_experiments_version = tracker.experiments.version()
    run_id = train_in_new_run(tracker, training_df, table_path(data_dir, "train_data"))

    experiment_id = tracker.ensure_experiment(TRAINING_EXPERIMENT)
    n_runs = (
        tracker.opened_runs.read().where(col("experiment_id") == experiment_id).count()
    )
    run_metrics_df = (
        tracker.metrics.read()
        .join(tracker.inputs.read(), "run_id")
        .where(col("run_id") == run_id)
    )
    return run_metrics_df.select(
        "metric_key",
        "metric_value",
        lit(experiment_id).cast("bigint").alias("experiment_id"),
        lit(tracker.experiments.version() != initial_experiments_version).alias(
            "experiment_created"
        ),
        "run_id",
        lit(n_runs).cast("bigint").alias("runs_in_experiment"),
        "input_context",
        col("n_rows").alias("input_rows"),
    )


def consume_prod_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one monthly workflow step, appending all production data to the existing pending set as a single batch."""
    training_df, pending_df, production_df = load_tables(
        spark, data_dir, "train_data", "untrained_data", "prod_data"
    )
    workflow = MonthlyWorkflow(
        spark, new_scratch_path(spark, "workflow"), CUMULATIVE_RULES
    )
    run_concurrently(
        spark,
        lambda: workflow.start_from(training_df, pending_df),
        lambda: workflow.receive_as(production_df, "all"),
    )
    workflow.run()
    fitted_counts_df = workflow.tracker.inputs.read().selectExpr(
        "run_id AS retrain_run_id", "n_rows AS fitted_rows"
    )
    step_df = workflow.steps.read().join(fitted_counts_df, "retrain_run_id", "left")
    return step_df.select(
        "max_psi",
        "drift_detected",
        "next_step",
        "pending_rows",
        "train_rows",
        "fitted_rows",
    )


def consume_monthly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every batch with a drift threshold of 0, never clearing the pending set."""
    workflow = _load_workflow(spark, data_dir, CUMULATIVE_RULES)
    workflow.run()
    return _summarize_workflow_steps(workflow)


def consume_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every batch with a drift threshold of 0.1, promoting each only once despite a restart.

    The workflow is interrupted at the worst-case point: after pending batches are added to the training set but before
    they are cleared. The first restart resumes from persisted state and finishes; the second is a no-op.
    """
    interrupted = _load_workflow(spark, data_dir, Rules(MODERATE_SHIFT))
    for stage in (
        stage for batch in interrupted.batches() for stage in interrupted.stages(batch)
    ):
        if stage is Stage.PROMOTED:
            break
    for _ in range(2):
        restarted = MonthlyWorkflow(spark, interrupted.location, interrupted.rules)
        restarted.run()
    return _summarize_workflow_steps(restarted)


def consume_uploads_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly workflow on raw uploads, adding its runs to the existing tracking history.

    Return one row per upload month with its ingestion summary and, if any rows were loaded, the workflow step and the
    F1 score of any retrained model. Pending batches already in the training set are not promoted again.
    """
    files_df, lines_df, training_df, pending_df, experiments_df, runs_df = load_tables(
        spark,
        data_dir,
        "csv_files",
        "csv_lines",
        "train_data",
        "untrained_data",
        "experiments",
        "runs",
    )
    workflow = MonthlyWorkflow(
        spark, new_scratch_path(spark, "workflow"), Rules(MODERATE_SHIFT)
    )
    upload_store = UploadStore(spark, f"{workflow.location}/uploads")

    def import_existing_state() -> None:
        workflow.tracker.adopt(experiments_df, runs_df)
        workflow.start_from(
            training_df,
            LookupTable(training_df.select(BATCH_COL).distinct()).join(
                pending_df, [BATCH_COL], "left_anti"
            ),
        )

    run_concurrently(
        spark,
        import_existing_state,
        lambda: upload_store.feed(workflow, files_df, lines_df),
    )
    workflow.run()
    steps_df = workflow.steps.read().selectExpr(
        f"date(batch) AS {BATCH_COL}", "* EXCEPT (batch, drift_run_id)"
    )
    scores_df = pivot_latest_metrics(workflow.tracker.metrics.read(), ["f1_score"])
    return (
        upload_store.monthly_account()
        .join(steps_df, BATCH_COL, "left")
        .join(
            scores_df.selectExpr(
                "run_id AS retrain_run_id", "f1_score AS retrained_f1"
            ),
            "retrain_run_id",
            "left",
        )
        .drop("retrain_run_id")
    )


def _export_tables_to_csv(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    header: dict[str, str] | None = None,
) -> list[str]:
    output_dir = new_scratch_path(spark, "csv")

    def export_table(name: str) -> str:
        CSV.write(
            load_table(spark, data_dir, name).withColumnsRenamed(header or {}),
            f"{output_dir}/{name}.csv",
        )
        return f"{output_dir}/{name}.csv"

    return map_concurrently(spark, export_table, table_names)


def _describe_csv(spark: SparkSession, dataset_name: str, location: str) -> DataFrame:
    df, stat_exprs = CSV.read(spark, [location]), []
    for column_no, (name, field) in enumerate(
        zip(df.columns, CHURN.schema_of(CHURN.required), strict=True), 1
    ):
        n_chars = (
            "NULL"
            if field.dataType == DoubleType()
            else f"coalesce(sum(length(`{name}`)), 0)"
        )
        stat_exprs.append(
            f"""struct({column_no} AS column_no, '{name}' AS column_name, count(*) AS n_rows,
                       count_if(`{name}` IS NULL) AS n_empty, bigint({n_chars}) AS n_chars)"""
        )
    stats_df = df.agg(expr(f"array({', '.join(stat_exprs)}) AS columns"))
    return stats_df.select(lit(dataset_name).alias("dataset"), inline("columns"))


def _load_workflow(spark: SparkSession, data_dir: str, rules: Rules) -> MonthlyWorkflow:
    training_df, production_df = load_tables(spark, data_dir, "train_data", "prod_data")
    workflow = MonthlyWorkflow(spark, new_scratch_path(spark, "workflow"), rules)
    run_concurrently(
        spark,
        lambda: workflow.start_from(training_df),
        lambda: workflow.receive(production_df),
    )
    return workflow


def _summarize_workflow_steps(workflow: MonthlyWorkflow) -> DataFrame:
    return workflow.steps.read().selectExpr(
        f"date(batch) AS {BATCH_COL}",
        *workflow.score_columns,
        "drift_detected",
        "pending_rows",
        "train_rows",
    )
