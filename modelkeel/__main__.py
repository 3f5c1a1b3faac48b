"""CLI entry point. Run ``python -m modelkeel`` or pass this file to ``spark-submit``. Each command prints JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from modelkeel.errors import ModelkeelError
from modelkeel.jobs.combine import combine_datasets
from modelkeel.jobs.drift import ANY_SHIFT, detect_drift
from modelkeel.jobs.export import export_model
from modelkeel.jobs.gate import ModelPromotionGate
from modelkeel.jobs.monthly import MonthlyWorkflow, Rules
from modelkeel.jobs.tracker import Tracker
from modelkeel.jobs.training import train_from_files
from modelkeel.operators.model import QUICK_FIT_MAX_ITER, Classifier
from modelkeel.operators.tracking import DRIFT_EXPERIMENT, TRAINING_EXPERIMENT
from modelkeel.session import start_session
from modelkeel.sources.datasets import read_dataset
from modelkeel.sources.files import to_spark_uri
from modelkeel.sources.formats import CSV, PARQUET
from modelkeel.sources.workspace import store
from modelkeel.spec import CHURN, CHURN_HEADER
from modelkeel.streaming.batches import consume_arriving_batches

FORMATS = {"csv": CSV, "parquet": PARQUET}

OPTIONS = {
    "--train-uri": {"required": True, "help": "the training dataset"},
    "--prod-uri": {"required": True, "help": "the production dataset"},
    "--data-a-uri": {"required": True, "help": "the first dataset"},
    "--data-b-uri": {"required": True, "help": "the dataset to append to it"},
    "--dest-uri": {"required": True, "help": "where the result goes"},
    "--model-uri": {"required": True, "help": "the folder of a saved model"},
    "--tracking-uri": {
        "required": True,
        "help": "the folder of the tracking tables and models",
    },
    "--workflow-uri": {
        "required": True,
        "help": "the folder in which the monthly workflow keeps its state",
    },
    "--landing-uri": {
        "required": True,
        "help": "the folder or pattern at which batches arrive",
    },
    "--landing-format": {
        "choices": FORMATS,
        "default": "parquet",
        "help": "of the arriving files (default: parquet)",
    },
    "--model-run": {"required": True, "help": "the run that trained the model"},
    "--pending-uri": {"help": "rows that are already waiting for promotion"},
    "--batch": {
        "required": True,
        "help": "the batch's name, such as its month; a name is consumed once",
    },
    "--run-id": {"help": "the run to work under; give a retry the same id"},
    "--format": {
        "choices": FORMATS,
        "default": "csv",
        "help": "of the input files (default: csv)",
    },
    "--threshold": {
        "type": float,
        "default": ANY_SHIFT,
        "help": "a score above this is drift (default: 0)",
    },
    "--max-iter": {
        "type": int,
        "default": QUICK_FIT_MAX_ITER,
        "help": "the optimiser's iteration limit (default: 2)",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file; only for small datasets",
    },
    "--exact-header": {
        "action": "store_true",
        "help": "demand names spelled like SeniorCitizen and TotalCharges",
    },
    "--keep-pending": {
        "action": "store_true",
        "help": "leave promoted rows pending, to be promoted again next time",
    },
}


def check_drift(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Check production data for drift against the training set and log the result."""
    tracker = Tracker(spark, args.tracking_uri)
    with tracker.run(DRIFT_EXPERIMENT, args.run_id) as run_id:
        metrics = detect_drift(
            tracker,
            run_id,
            args.prod_uri,
            args.train_uri,
            args.threshold,
            files=FORMATS[args.format],
        )
    return {"run_id": run_id, **metrics}


def combine(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Append one dataset to another and publish the result, which may overwrite either input."""
    uris = args.data_a_uri, args.data_b_uri, args.dest_uri
    options = {
        "files": FORMATS[args.format],
        "header": CHURN_HEADER if args.exact_header else None,
    }
    return {
        "dest_uri": combine_datasets(
            spark, args.run_id, *uris, args.single_file, **options
        )
    }


def train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train and save a model, and log its input and evaluation metrics."""
    tracker = Tracker(spark, args.tracking_uri)
    with tracker.run(TRAINING_EXPERIMENT, args.run_id) as run_id:
        report = train_from_files(
            tracker,
            run_id,
            args.train_uri,
            max_iter=args.max_iter,
            files=FORMATS[args.format],
        )
    return {
        "run_id": run_id,
        "model_uri": tracker.model_folder(run_id),
        **report.asDict(),
    }


def score(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Score production data with a saved model and write the predictions to a new Parquet directory."""
    model = Classifier.load(spark, args.model_uri)
    spec = model.preparation.spec
    production_df = _read_model_input(
        spark, args, spec.input_schema([spec.id_column, *spec.features])
    )
    predictions_df = model.score(production_df).select(
        spec.id_column, "probability", "prediction"
    )
    return {"n_rows": store(predictions_df, to_spark_uri(spark, args.dest_uri)).count()}


def export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export a run's model as a plain Spark ML pipeline and verify prediction parity on production data."""
    tracker = Tracker(spark, args.tracking_uri)
    validation_df = _read_model_input(spark, args, CHURN.input_schema(CHURN.features))
    return (
        export_model(tracker, args.model_run, args.dest_uri, validation_df)
        .first()
        .asDict()
    )


def gate(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Promote a run's model if none is serving yet, or if it has a higher ROC AUC on labelled production data."""
    tracker = Tracker(spark, args.tracking_uri)
    promotion_gate, comparison_rows = ModelPromotionGate(tracker), []
    if promotion_gate.has_serving_model():
        test_df = _read_model_input(spark, args, CHURN.input_schema(CHURN.required))
        comparison_rows = promotion_gate.challenge(args.model_run, test_df).collect()
    else:
        promotion_gate.appoint(args.model_run)
    return {
        "model_uri": tracker.model_folder(promotion_gate.serving_run()),
        "contest": [row.asDict() for row in comparison_rows],
    }


def start(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Initialize the monthly workflow with a training set and train its first model."""
    workflow = MonthlyWorkflow(spark, args.workflow_uri, Rules(max_iter=args.max_iter))
    pending_df = (
        _read_input(spark, args.pending_uri, args) if args.pending_uri else None
    )
    workflow.start_from(_read_input(spark, args.train_uri, args), pending_df)
    return {"model_uri": workflow.model_in_service()}


def consume(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run the monthly workflow on one batch: check for drift, accumulate rows and, on drift, promote and retrain."""
    workflow = _build_workflow(spark, args)
    workflow.receive_as(_read_input(spark, args.prod_uri, args), args.batch)
    workflow.run()
    step = workflow.steps.read().where(col("batch") == args.batch).first()
    return {"model_uri": workflow.model_in_service(), **step.asDict()}


def consume_arrived(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run the monthly workflow on every new batch in the landing zone."""
    workflow = _build_workflow(spark, args)
    consume_arriving_batches(args.landing_uri, workflow, FORMATS[args.landing_format])
    steps = workflow.steps.read().orderBy("batch").collect()
    return {
        "model_uri": workflow.model_in_service(),
        "steps": [step.asDict() for step in steps],
    }


_TRACKING_OPTIONS = ["--tracking-uri", "--run-id"]
_WORKFLOW_OPTIONS = ["--threshold", "--keep-pending", "--max-iter"]
COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], dict], list[str]]
] = {
    "detect-drift": (
        check_drift,
        ["--train-uri", "--prod-uri", *_TRACKING_OPTIONS, "--threshold", "--format"],
    ),
    "combine": (
        combine,
        [
            "--data-a-uri",
            "--data-b-uri",
            "--dest-uri",
            "--run-id",
            "--single-file",
            "--exact-header",
            "--format",
        ],
    ),
    "train": (train, ["--train-uri", *_TRACKING_OPTIONS, "--max-iter", "--format"]),
    "score": (score, ["--model-uri", "--prod-uri", "--dest-uri", "--format"]),
    "export": (
        export,
        ["--tracking-uri", "--model-run", "--prod-uri", "--dest-uri", "--format"],
    ),
    "gate": (gate, ["--tracking-uri", "--model-run", "--prod-uri", "--format"]),
    "start": (
        start,
        ["--workflow-uri", "--train-uri", "--pending-uri", "--max-iter", "--format"],
    ),
    "consume": (
        consume,
        ["--workflow-uri", "--prod-uri", "--batch", "--format", *_WORKFLOW_OPTIONS],
    ),
    "consume-arrived": (
        consume_arrived,
        ["--workflow-uri", "--landing-uri", "--landing-format", *_WORKFLOW_OPTIONS],
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the input was rejected."""
    parser = argparse.ArgumentParser(
        "modelkeel", description="Keep a churn model in step with its data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("modelkeel").setLevel(logging.INFO)
    try:
        print(json.dumps(args.command(start_session(), args)))
    except ModelkeelError as error:
        print(f"modelkeel: {error}", file=sys.stderr)
        return 1
    return 0


def _read_input(spark: SparkSession, uri: str, args: argparse.Namespace) -> DataFrame:
    return read_dataset(
        spark,
        uri,
        CHURN.schema_of(CHURN.required),
        FORMATS[args.format],
        keep_empty=True,
    )


def _read_model_input(
    spark: SparkSession, args: argparse.Namespace, schema: StructType
) -> DataFrame:
    """Read production data the same way the training job reads its input."""
    return read_dataset(
        spark, args.prod_uri, schema, FORMATS[args.format], keep_empty=True
    )


def _build_workflow(spark: SparkSession, args: argparse.Namespace) -> MonthlyWorkflow:
    return MonthlyWorkflow(
        spark,
        args.workflow_uri,
        Rules(args.threshold, not args.keep_pending, args.max_iter),
    )


if __name__ == "__main__":
    sys.exit(main())
