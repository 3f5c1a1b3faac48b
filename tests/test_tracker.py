"""Tests for the tracking tables: idempotent creation and queries over duplicate or out-of-order log entries."""

from collections import Counter

import pytest

from modelkeel.errors import MissingMetricError
from modelkeel.jobs.tracker import Tracker
from modelkeel.operators.evaluation import QUALITY_METRICS
from modelkeel.plans import evaluation, tracking
from modelkeel.sources.tables import load_table, load_tables
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.fixture
def tracker(spark, tmp_path):
    return Tracker(spark, str(tmp_path))


def test_every_requested_name_has_exactly_one_experiment(spark, data_dir):
    actual = tracking.ensure_experiments(spark, data_dir).collect()
    existing = {
        row["experiment_name"]: row for row in brute_force.read(data_dir, "experiments")
    }
    requests = [
        row
        for row in brute_force.read(data_dir, "run_requests")
        if row["experiment_name"]
    ]
    request_counts = Counter(row["experiment_name"] for row in requests)
    assert sorted(row.experiment_name for row in actual) == sorted(
        existing.keys() | request_counts.keys()
    )
    assert len({row.experiment_id for row in actual}) == len(actual)
    for name, experiment_id, is_new, created_at, n_requests in actual:
        assert (is_new, n_requests) == (name not in existing, request_counts[name])
        if is_new:
            assert created_at == min(
                row["requested_at"]
                for row in requests
                if row["experiment_name"] == name
            )
        else:
            assert (experiment_id, created_at) == (
                existing[name]["experiment_id"],
                existing[name]["created_at"],
            )


def test_repeated_requests_are_idempotent_and_preserve_ids(spark, awkward_dir, tracker):
    experiments_df, runs_df, requests_df = load_tables(
        spark, awkward_dir, "experiments", "runs", "run_requests"
    )
    tracker.adopt(experiments_df, runs_df)
    states = []
    for _ in range(2):
        unnamed_df = tracker.ensure_experiments(requests_df)
        opened_df, unmatched_df = tracker.open_requested_runs(requests_df)
        states.append(
            (
                tracker.experiments.version(),
                tracker.opened_runs.version(),
                opened_df.drop("is_new").collect(),
            )
        )
        assert {row.experiment_name for row in unnamed_df.collect()} == {None, ""}
        assert_same_rows(unmatched_df, unnamed_df)
    assert states[0][:2] == states[1][:2]
    assert_same_rows(states[0][2], states[1][2])


def test_experiment_is_reused_by_case_sensitive_name(spark, tmp_path, tracker):
    first_id = tracker.ensure_experiment("Churn")
    other_id = tracker.ensure_experiment("churn")
    assert (
        Tracker(spark, str(tmp_path)).ensure_experiment("Churn") == first_id != other_id
    )
    assert tracker.experiments.read().count() == 2


def test_run_context_manager_sets_run_status(tracker):
    def get_statuses():
        return dict(tracker.runs().select("run_id", "run_status").collect())

    with pytest.raises(KeyError), tracker.run("experiment", "retried"):
        raise KeyError
    with tracker.run("experiment", "sound"):
        assert get_statuses() == {"retried": "FAILED", "sound": "RUNNING"}
    with tracker.run("experiment", "retried"):
        assert not tracker.has_finished("retried")
    assert get_statuses() == {"retried": "FINISHED", "sound": "FINISHED"}
    assert tracker.runs().count() == 2


def test_current_metrics_uses_highest_step_regardless_of_log_order(spark, tracker):
    tracker.log_metrics("run", {"loss": 0.2}, step=5)
    tracker.log_metrics("run", {"loss": 0.9}, step=1)
    tracker.log_metrics("other", {"loss": 0.1}, step=9)
    scores_df = spark.sql("SELECT 'run' AS run_id, 0.75 AS area, double(NULL) AS f1")
    tracker.log_metric_columns(scores_df, {"roc_auc": "area", "f1_score": "f1"})
    assert tracker.current_metrics("run") == {"loss": 0.2, "roc_auc": 0.75}


@pytest.mark.parametrize(
    "query, columns",
    [
        (evaluation.weighted_metrics_by_run, QUALITY_METRICS),
        (evaluation.roc_auc_by_run, {"roc_auc": "roc_auc"}),
    ],
)
def test_logged_metrics_match_returned_report(
    spark, awkward_dir, tracker, query, columns
):
    report = query(spark, awkward_dir, tracker.uri).collect()
    entries = [
        (row.run_id, key, row[column])
        for row in report
        for key, column in columns.items()
    ]
    logged_df = tracker.metrics.read().select("run_id", "metric_key", "metric_value")
    assert_same_rows(logged_df, [entry for entry in entries if entry[2] is not None])


def test_missing_required_metric_raises(tracker):
    tracker.log_metrics("run", {"psi_tenure": 0.0})
    with pytest.raises(MissingMetricError, match="drift_detected"):
        tracker.current_metrics("run", required="drift_detected")


def test_conflicting_params_keep_first_value(tracker):
    for value in ("1.0", "1.00", "1.0"):
        tracker.log_params("run", {"data_version": value})
    assert tracker.settle_params().select("param_value", "n_conflicts").collect() == [
        ("1.0", 1)
    ]


def test_param_logging_is_idempotent(spark, awkward_dir, tracker):
    versions = []
    for _ in range(2):
        tracker.log_param_entries(load_table(spark, awkward_dir, "run_params"))
        tracker.settle_params()
        versions.append((tracker.param_calls.version(), tracker.params.version()))
    assert versions[0] == versions[1]


@pytest.mark.parametrize("run_id", ["", "..", "a/b"])
def test_model_folder_rejects_path_traversal_in_run_id(tracker, run_id):
    with pytest.raises(ValueError):
        tracker.model_folder(run_id)
