"""Table-backed experiment tracking: experiments, runs, and each run's metrics, parameters, inputs and models."""

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from modelkeel.errors import MissingMetricError
from modelkeel.jobs.upkeep import append_if_nonempty, append_deduplicated
from modelkeel.operators.joins import LookupTable
from modelkeel.operators.tracking import (
    FAILED,
    FINISHED,
    RUNNING,
    current_metrics,
    get_earliest_params,
    get_latest_runs,
)
from modelkeel.sources.files import Folder
from modelkeel.sources.tables import (
    EXPERIMENTS_SCHEMA,
    RUN_METRICS_SCHEMA,
    RUN_PARAMS_SCHEMA,
    RUNS_SCHEMA,
)
from modelkeel.sources.versioned import VersionedTable
from modelkeel.sources.workspace import new_scratch_path

_RUN_ENDS_SCHEMA = "run_id string, run_status string, ended_at timestamp_ntz"
_INPUTS_SCHEMA = """run_id string, input_context string, dataset_uri string, dataset_version bigint,
             schema_json string, n_rows bigint, logged_at timestamp_ntz"""
_PARAMS_SCHEMA = "run_id string, param_key string, param_value string, logged_at timestamp_ntz, n_conflicts bigint"


class Tracker:
    """Manages the tracking tables stored under one directory.

    Methods that take a run ID log a few records for that run. Methods that take a DataFrame do the same in bulk, for
    any number of runs in one Spark job.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.uri = Folder(spark, location).uri
        self.experiments = VersionedTable(
            spark, f"{self.uri}/experiments", EXPERIMENTS_SCHEMA
        )
        self.opened_runs = VersionedTable(spark, f"{self.uri}/runs", RUNS_SCHEMA)
        self.run_ends = VersionedTable(spark, f"{self.uri}/run_ends", _RUN_ENDS_SCHEMA)
        self.metrics = VersionedTable(spark, f"{self.uri}/metrics", RUN_METRICS_SCHEMA)
        self.param_calls = VersionedTable(
            spark, f"{self.uri}/param_calls", RUN_PARAMS_SCHEMA
        )
        self.inputs = VersionedTable(spark, f"{self.uri}/inputs", _INPUTS_SCHEMA)
        self._experiment_ids: dict[str, int] = {}
        self._experiment_lock = threading.Lock()

    @cached_property
    def params(self) -> VersionedTable:
        """The resolved parameter value for each run and key, as of the last ``settle_params`` call."""
        return VersionedTable(self.spark, f"{self.uri}/params", _PARAMS_SCHEMA)

    def adopt(self, experiments: DataFrame, runs: DataFrame | None = None) -> None:
        """Import externally tracked experiments and runs. The import is applied only once."""
        self.experiments.append(experiments, label="adopted")
        if runs is not None:
            self.opened_runs.append(runs, label="adopted")

    def ensure_experiment(self, name: str) -> int:
        """Return the ID of the experiment with this exact name, creating it if it does not exist."""
        if not name:
            raise ValueError("an experiment needs a name")
        with self._experiment_lock:
            if name not in self._experiment_ids:
                self._experiment_ids[name] = self._find_or_create(name)
            return self._experiment_ids[name]

    def ensure_experiments(self, requests: DataFrame) -> DataFrame:
        """Create an experiment for each new ``experiment_name``. Return requests rejected for a null or empty name."""
        has_name = coalesce(col("experiment_name") != "", lit(False))
        new_experiments = (
            requests.where(has_name)
            .groupBy("experiment_name")
            .agg(F.min("requested_at").alias("created_at"))
            .join(self.experiments.read(), "experiment_name", "left_anti")
            .withColumn(
                "experiment_id",
                monotonically_increasing_id() + self._unused_experiment_id(),
            )
        )
        append_if_nonempty(self.experiments, new_experiments)
        return requests.where(~has_name)

    def runs(self) -> DataFrame:
        """Return all runs with their current status."""
        latest_ends = (
            self.run_ends.read()
            .groupBy("run_id")
            .agg(expr("max(struct(ended_at, run_status)) AS last_end"))
        )
        updates = {
            name: coalesce(f"last_end.{name}", name)
            for name in ("run_status", "ended_at")
        }
        return (
            self.opened_runs.read()
            .join(latest_ends, "run_id", "left")
            .withColumns(updates)
            .drop("last_end")
        )

    @contextmanager
    def run(
        self,
        experiment_name: str,
        run_id: str | None = None,
        execution_id: int | None = None,
    ) -> Iterator[str]:
        """Start a run, or resume the one with ``run_id``, and mark it finished or failed on exit."""
        run_id = run_id or uuid.uuid4().hex
        run_record = (
            run_id,
            self.ensure_experiment(experiment_name),
            execution_id,
            RUNNING,
            _utc_now(),
            None,
        )
        self.opened_runs.append_records([run_record], label=run_id)
        try:
            yield run_id
        except Exception:
            self.run_ends.append_records([(run_id, FAILED, _utc_now())])
            raise
        self.run_ends.append_records([(run_id, FINISHED, _utc_now())], label=run_id)

    def has_finished(self, run_id: str) -> bool:
        """Return whether a ``run`` block with this ID completed successfully."""
        return self.run_ends.has_label(run_id)

    def open_requested_runs(self, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Start a run for each requested (execution, known experiment) pair that does not have one.

        Return every requested pair with its latest run and ``is_new``, and separately the requests for unknown
        experiments.
        """
        join_keys = ["execution_id", "experiment_id"]
        experiment_lookup = LookupTable(
            self.experiments.read().select("experiment_name", "experiment_id")
        )
        requested_df = (
            experiment_lookup.join(requests, ["experiment_name"], "inner")
            .groupBy(*join_keys)
            .agg(F.min("requested_at").alias("requested_at"))
        )
        runs_df = requested_df.join(
            get_latest_runs(self.runs()), join_keys, "left"
        ).selectExpr(
            *join_keys,
            "run_id IS NULL AS is_new",
            "coalesce(run_id, md5(concat_ws('/', 'requested run', execution_id, experiment_id))) AS run_id",
            f"coalesce(run_status, '{RUNNING}') AS run_status",
            "coalesce(started_at, requested_at) AS started_at",
        )
        append_if_nonempty(
            self.opened_runs,
            runs_df.where("is_new").selectExpr(
                "*", "CAST(NULL AS timestamp_ntz) ended_at"
            ),
        )
        return runs_df, experiment_lookup.join(
            requests, ["experiment_name"], "left_anti"
        )

    def log_metrics(
        self, run_id: str, values: Mapping[str, float | None], step: int = 0
    ) -> None:
        now = _utc_now()
        self.metrics.append_records(
            [(run_id, key, value, step, now) for key, value in values.items()],
            batch=run_id,
        )

    def log_metric_columns(self, df: DataFrame, columns: Mapping[str, str]) -> None:
        """For each row's ``run_id``, log the non-null values of ``columns``, a mapping from metric key to column."""
        values = df.select(
            "run_id",
            *[col(column).cast("double").alias(key) for key, column in columns.items()],
        )
        entries = values.unpivot("run_id", list(columns), "metric_key", "metric_value")
        entries = entries.where("metric_value IS NOT NULL")
        logged_at = lit(_utc_now().isoformat()).cast("timestamp_ntz")
        self.metrics.append(
            entries.withColumns({"step_no": lit(0), "logged_at": logged_at})
        )

    def log_metric_entries(self, entries: DataFrame) -> None:
        """Append entries to the metric history, deduplicating retried logging calls."""
        append_deduplicated(self.metrics, entries, RUN_METRICS_SCHEMA.names)

    def current_metrics(
        self, run_id: str, required: str | None = None
    ) -> dict[str, float | None]:
        """Return the run's current metric values. Raise ``MissingMetricError`` if ``required`` is missing or null."""
        parts = [
            part
            for part in self.metrics.version().parts
            if part.batch in (run_id, None)
        ]
        entries = current_metrics(
            self.metrics.read_parts(parts).where(col("run_id") == run_id)
        )
        values = dict(entries.select("metric_key", "metric_value").collect())
        if required and values.get(required) is None:
            raise MissingMetricError(f"run {run_id} has not logged {required}")
        return values

    def log_params(self, run_id: str, values: Mapping[str, object]) -> None:
        """Log parameters as strings, skipping None values."""
        now = _utc_now()
        entries = [
            (run_id, key, str(value), now)
            for key, value in values.items()
            if value is not None
        ]
        self.param_calls.append_records(entries)

    def log_param_entries(self, entries: DataFrame) -> None:
        append_deduplicated(self.param_calls, entries, RUN_PARAMS_SCHEMA.names)

    def settle_params(self) -> DataFrame:
        """Refresh ``params`` from the logged calls and return it, keeping the earliest value per run and key."""
        log_version = self.param_calls.version().number
        self.params.publish(
            get_earliest_params(self.param_calls.read(log_version)),
            label=f"calls/{log_version}",
        )
        return self.params.read()

    def log_input(
        self,
        run_id: str,
        context: str,
        uri: str,
        schema: StructType,
        n_rows: int,
        version: int | None = None,
    ) -> None:
        """Log a run's input dataset. Retrying with the same dataset does not add a duplicate entry."""
        entry = run_id, context, uri, version, schema.json(), n_rows, _utc_now()
        self.inputs.append_records(
            [entry], label=f"{run_id} {context} {uri} {version} {n_rows}"
        )

    def artifact_folder(self, run_id: str, name: str) -> str:
        if not run_id or "/" in run_id or run_id.startswith("."):
            raise ValueError(f"not usable as a run id: {run_id!r}")
        return f"{self.uri}/artifacts/{run_id}/{name}"

    def model_folder(self, run_id: str) -> str:
        return self.artifact_folder(run_id, "model")

    def _find_or_create(self, name: str) -> int:
        existing = (
            self.experiments.read()
            .where(col("experiment_name") == name)
            .select("experiment_id")
            .first()
        )
        if existing:
            return existing.experiment_id
        experiment_id = self._unused_experiment_id()
        self.experiments.append_records([(experiment_id, name, _utc_now())])
        return experiment_id

    def _unused_experiment_id(self) -> int:
        """Return an ID greater than every experiment ID in use, including those referenced by orphaned runs."""
        used_ids = (
            self.experiments.read()
            .select("experiment_id")
            .union(self.opened_runs.read().select("experiment_id"))
        )
        max_row = used_ids.orderBy(desc("experiment_id")).first()
        return max_row.experiment_id + 1 if max_row else 1


def open_tracker(spark: SparkSession, location: str | None = None) -> Tracker:
    """Open the tracker at ``location``, or create one in the shared scratch directory if no location is given."""
    return Tracker(spark, location or new_scratch_path(spark, "tracking"))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
