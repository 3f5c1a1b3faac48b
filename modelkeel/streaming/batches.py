"""Run the monthly workflow on Parquet or CSV files arriving in a landing directory.

All of a month's files that are available when the stream starts form one batch. Late-arriving files form an
additional batch for that month, excluding rows whose ``record_id`` was already ingested.
"""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructType

from modelkeel.jobs.monthly import MonthlyWorkflow
from modelkeel.session import background_jobs
from modelkeel.sources.formats import PARQUET, FileFormat
from modelkeel.sources.tables import batched_schema
from modelkeel.sources.versioned import Part, VersionedTable
from modelkeel.streaming.files import (
    read_parquet_stream,
    process_available,
    process_available_csv,
)

_SCORES_SCHEMA = (
    "model_run_id string, log_odds double, probability double, prediction string"
)


def consume_arriving_batches(
    landing_dir: str, workflow: MonthlyWorkflow, file_format: FileFormat = PARQUET
) -> None:
    """Run the workflow on each available batch in ascending month order, then stop."""
    _process_arriving_batches(landing_dir, file_format, workflow, workflow.run)


def score_and_retrain(
    landing_dir: str, workflow: MonthlyWorkflow, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Score each new batch with the serving model, then consume it and retrain if it triggers a promotion.

    Return all predictions so far with their ``model_run_id``. A batch is never scored by a model that was trained
    on it, so the predictions reflect actual production performance.
    """
    schema = StructType(
        [*batched_schema(workflow.spec), *StructType.fromDDL(_SCORES_SCHEMA)]
    )
    predictions = VersionedTable(
        workflow.spark, f"{workflow.location}/predictions", schema
    )

    def score_batch(batch: Part, run_id_future: Future[str]) -> None:
        if not predictions.has_label(batch.batch):
            run_id = run_id_future.result()
            scored_df = workflow.load_model(run_id).score(
                workflow.inbox.read_parts([batch])
            )
            predictions.append(
                scored_df.withColumn("model_run_id", lit(run_id)), label=batch.batch
            )

    def process_batches() -> None:
        with background_jobs(workflow.spark) as submit_training, background_jobs(
            workflow.spark
        ) as submit_scoring:
            serving_run_future = submit_training(workflow.train_first_model)
            for batch in workflow.batches():
                submit_scoring(score_batch, batch, serving_run_future)
                workflow.consume(batch)
                if workflow.led_to_promotion(batch):
                    serving_run_future = submit_training(workflow.retrain, batch)

    _process_arriving_batches(landing_dir, file_format, workflow, process_batches)
    return predictions.read()


def _process_arriving_batches(
    landing_dir: str,
    file_format: FileFormat,
    workflow: MonthlyWorkflow,
    process: Callable[[], None],
) -> None:
    """Ingest the available files into the workflow, calling ``process`` after each micro-batch.

    Micro-batch size is unlimited because a limit could split a monthly batch.
    """

    def ingest_and_process(batch_df: DataFrame, label: str) -> None:
        workflow.receive(batch_df, label=label)
        process()

    source_args = (
        workflow.spark,
        landing_dir,
        batched_schema(workflow.spec).add("record_id", LongType()),
        workflow.spec.required,
    )
    if file_format is PARQUET:
        process_available(
            read_parquet_stream(*source_args),
            f"{workflow.location}/checkpoint",
            ingest_and_process,
        )
    else:
        process_available_csv(
            *source_args, f"{workflow.location}/csv-checkpoint", ingest_and_process
        )
