"""Streaming jobs that read the churn tables' files in place."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, xxhash64

from modelkeel.jobs.drift import LARGE_SHIFT, MODERATE_SHIFT
from modelkeel.jobs.monthly import MonthlyWorkflow, Rules
from modelkeel.operators.evaluation import filter_valid_predictions, quality, roc_auc
from modelkeel.operators.prepare import is_labelled
from modelkeel.plans.models import train_and_save
from modelkeel.sources.formats import CSV
from modelkeel.sources.tables import (
    BATCH_COL,
    RUN_METRICS_SCHEMA,
    SCORED_ROWS_SCHEMA,
    load_table,
    load_tables,
    record_schema,
    table_path,
)
from modelkeel.sources.workspace import new_scratch_path
from modelkeel.spec import CHURN
from modelkeel.streaming import batches, monitors, records
from modelkeel.streaming.csv_batches import CsvIngestor
from modelkeel.streaming.files import read_parquet_stream


def stream_accumulate_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated production records into a pending set and summarize it per batch."""
    prod_stream = _read_production_stream(spark, data_dir, CHURN.required)
    pending_df = records.accumulate_records(
        prod_stream, new_scratch_path(spark, "pending")
    )
    return pending_df.groupBy(BATCH_COL).agg(
        count("*").alias("n_records"),
        expr("count_if(arrived_at > observed_at + INTERVAL 72 HOURS) AS n_late"),
        expr("count_if(observed_at IS NULL) AS n_undated"),
        count_if(is_labelled()).alias("n_labelled"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def stream_weekly_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly PSI from the production stream, including late-arriving records."""
    train_df = load_table(spark, data_dir, "train_data")
    prod_stream = _read_production_stream(spark, data_dir, CHURN.numeric)
    return monitors.follow_weekly_psi(
        prod_stream, train_df, new_scratch_path(spark, "weekly-psi")
    )


def stream_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an alerts table of incoming categories not seen in the training set."""
    train_df = load_table(spark, data_dir, "train_data")
    prod_stream = _read_production_stream(spark, data_dir, CHURN.categorical)
    return monitors.follow_new_categories(
        prod_stream, train_df, new_scratch_path(spark, "alerts")
    )


def stream_monthly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's monthly quality metrics as predictions and labels arrive."""
    scored_stream = read_parquet_stream(
        spark,
        _get_landing_glob(data_dir, "scored_rows"),
        SCORED_ROWS_SCHEMA,
        ["prediction", CHURN.label],
    )
    return monitors.follow_monthly_quality(
        scored_stream, new_scratch_path(spark, "quality")
    )


def stream_drift_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one status row per drift run from metrics that may arrive out of order."""
    metrics_stream = read_parquet_stream(
        spark, _get_landing_glob(data_dir, "run_metrics"), RUN_METRICS_SCHEMA
    )
    return monitors.follow_drift_runs(
        metrics_stream, new_scratch_path(spark, "run-status")
    )


def stream_score_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming production record with the saved model."""
    model_path = train_and_save(spark, load_table(spark, data_dir, "train_data"))
    prod_stream = _read_production_stream(spark, data_dir, CHURN.features)
    return records.score_records(
        prod_stream, model_path, new_scratch_path(spark, "predictions")
    ).drop(BATCH_COL)


def stream_consume_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly workflow on each batch as its files arrive, with a PSI threshold of 0.25."""
    workflow = _start_workflow(spark, data_dir, LARGE_SHIFT)
    batches.consume_arriving_batches(_get_landing_glob(data_dir, "prod_data"), workflow)
    steps_df = workflow.steps.read()
    return steps_df.selectExpr(
        f"date(batch) AS {BATCH_COL}",
        "max_psi",
        "drift_detected",
        "pending_rows",
        "train_rows",
    )


def stream_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest monthly CSV files into a pending set as they arrive, and report each month's row count and drift result.

    The production table lands in two deliveries, each with files for every month. The stream stops between them.
    """
    train_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    landing_dir = new_scratch_path(spark, "landing")
    state_dir = new_scratch_path(spark, "intake")
    with_month_df = prod_df.withColumn("month", col(BATCH_COL))
    for delivery_index in range(2):
        delivery_df = with_month_df.where(
            pmod(xxhash64("record_id"), lit(2)) == delivery_index
        )
        CSV.write(delivery_df, f"{landing_dir}/delivery-{delivery_index}", ["month"])
        ingestor = CsvIngestor(spark, state_dir)
        ingestor.take_arrived(landing_dir, train_df)
    count_exprs = count("*").alias("n_rows"), count_if(is_labelled()).alias(
        "n_labelled"
    )
    return (
        ingestor.pending.read()
        .groupBy(BATCH_COL)
        .agg(*count_exprs)
        .join(ingestor.verdicts.read(), BATCH_COL)
    )


def stream_score_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch, check it for drift and retrain the model when its PSI exceeds 0.1.

    Returns one row per batch with the ``model_version`` that scored it (the version of that model's training set),
    quality metrics on the batch's labelled rows, the drift result and the next model version to serve.
    """
    workflow = _start_workflow(spark, data_dir, MODERATE_SHIFT)
    predictions_df = batches.score_and_retrain(
        _get_landing_glob(data_dir, "prod_data"), workflow
    )
    valid_df = filter_valid_predictions(predictions_df)
    scored_counts_df = predictions_df.groupBy(
        BATCH_COL, col("model_run_id").alias("run_id")
    ).agg(count("*").alias("n_scored"))
    return (
        scored_counts_df.join(
            workflow.tracker.inputs.read()
            .select("run_id", "dataset_version")
            .distinct(),
            "run_id",
        )
        .join(
            workflow.steps.read().selectExpr("*", f"date(batch) AS {BATCH_COL}"),
            BATCH_COL,
        )
        .join(quality(valid_df, [BATCH_COL]), BATCH_COL, "left")
        .join(roc_auc(valid_df, [BATCH_COL], "log_odds"), BATCH_COL, "left")
        .selectExpr(
            BATCH_COL,
            "int(dataset_version) AS model_version",
            "n_scored",
            "coalesce(n_rows, 0) AS n_labelled",
            "accuracy",
            "f1_score",
            "roc_auc",
            "max_psi",
            "drift_detected",
            "train_rows",
            "train_version AS next_model_version",
        )
    )


def _get_landing_glob(data_dir: str, table_name: str) -> str:
    """Return the table path as a glob so single-file tables work too: file streams require a directory or a glob."""
    return table_path(data_dir, f"{{{table_name}}}")


def _read_production_stream(
    spark: SparkSession, data_dir: str, required_columns: Sequence[str]
) -> DataFrame:
    return read_parquet_stream(
        spark,
        _get_landing_glob(data_dir, "prod_data"),
        record_schema(),
        required_columns,
    )


def _start_workflow(
    spark: SparkSession, data_dir: str, threshold: float
) -> MonthlyWorkflow:
    workflow = MonthlyWorkflow(
        spark, new_scratch_path(spark, "workflow"), Rules(threshold)
    )
    workflow.start_from(load_table(spark, data_dir, "train_data"))
    return workflow
