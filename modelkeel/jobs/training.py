"""The training job, and the on-demand workflow that executes it in a tracked run."""

from pyspark.sql import DataFrame, Row

from modelkeel.jobs.tracker import Tracker
from modelkeel.operators.blocks import Blocks, BlockStatistics, EncodedBlocks
from modelkeel.operators.evaluation import QUALITY_METRICS
from modelkeel.operators.model import QUICK_FIT_MAX_ITER, Classifier
from modelkeel.operators.prepare import is_labelled
from modelkeel.operators.tracking import TRAINING_EXPERIMENT
from modelkeel.session import background_jobs
from modelkeel.sources.datasets import read_dataset
from modelkeel.sources.formats import CSV, PARQUET, FileFormat
from modelkeel.sources.versioned import VersionedTable
from modelkeel.sources.workspace import materialize
from modelkeel.spec import CHURN, DatasetSpec


def train_and_log(
    tracker: Tracker,
    run_id: str,
    df: DataFrame,
    source_uri: str,
    source_version: int | None = None,
    spec: DatasetSpec = CHURN,
    max_iter: int = QUICK_FIT_MAX_ITER,
    blocks: Blocks | None = None,
) -> Row:
    """Fit a model and log the input dataset, the model and its training metrics to the run.

    Return the ``Classifier.evaluate`` row. ``df`` is scanned once, or not at all if prepacked ``blocks`` are provided.
    """
    blocks = blocks or Blocks.pack(df, spec)
    preparation = BlockStatistics(blocks, [set(blocks.sizes)]).preparation(0)
    examples = EncodedBlocks(blocks, [preparation])
    model = Classifier.fit_packed(preparation, examples, max_iter)
    schema = df.select(*spec.required).schema
    tracker.log_input(
        run_id, "training", source_uri, schema, model.preparation.n_rows, source_version
    )
    tracker.log_params(run_id, {"max_iter": max_iter, "data_version": source_version})
    model.save(tracker.spark, tracker.model_folder(run_id))
    metrics = model.evaluate_packed(examples).first()
    tracker.log_metrics(
        run_id, {key: metrics[column] for key, column in QUALITY_METRICS.items()}
    )
    return metrics


def train_from_files(
    tracker: Tracker,
    run_id: str,
    training_uri: str,
    spec: DatasetSpec = CHURN,
    max_iter: int = QUICK_FIT_MAX_ITER,
    files: FileFormat = CSV,
) -> Row:
    """Train on a stored dataset, saving rows without a valid label to the table from ``get_unlabelled_table``.

    Training scans the data several times, so CSV input is parsed once and materialized as Parquet. A quoted empty
    field is treated as its own category, while an unquoted one is null.
    """
    df = read_dataset(
        tracker.spark,
        training_uri,
        spec.input_schema(spec.required),
        files,
        keep_empty=True,
    )
    if files is not PARQUET:
        df = materialize(df, "training")
    with background_jobs(tracker.spark) as submit:
        submit(
            get_unlabelled_table(tracker, run_id, spec).publish,
            df.where(~is_labelled(spec)),
        )
        return train_and_log(
            tracker, run_id, df, training_uri, spec=spec, max_iter=max_iter
        )


def train_in_new_run(
    tracker: Tracker,
    df: DataFrame,
    source_uri: str,
    spec: DatasetSpec = CHURN,
    max_iter: int = QUICK_FIT_MAX_ITER,
) -> str:
    """Train in a new run of the training experiment, creating the experiment if needed, and return the run ID."""
    with tracker.run(TRAINING_EXPERIMENT) as run_id:
        train_and_log(tracker, run_id, df, source_uri, spec=spec, max_iter=max_iter)
    return run_id


def get_unlabelled_table(
    tracker: Tracker, run_id: str, spec: DatasetSpec = CHURN
) -> VersionedTable:
    path = tracker.artifact_folder(run_id, "unlabelled")
    return VersionedTable(tracker.spark, path, spec.input_schema(spec.required))
