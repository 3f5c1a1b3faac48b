"""Tests for the monthly and training workflows: results, persisted state and crash recovery."""

from collections import Counter
from datetime import date

import pytest
from pytest import approx
from modelkeel.jobs.tracker import Tracker
from modelkeel.jobs.training import train_from_files, get_unlabelled_table
from modelkeel.operators.model import Classifier
from modelkeel.operators.prepare import is_trainable
from modelkeel.operators.tracking import get_execution_outcomes
from modelkeel.plans import streams, uploads, uploads_sql, workflows
from modelkeel.sources.formats import PARQUET
from modelkeel.sources.tables import load_table, table_path
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, run_sql


def test_uncleared_pending_rows_are_promoted_again(
    spark, data_dir, training, production
):
    expected = brute_force.simulate_monthly_workflow(
        training, production, threshold=0, clear_pending=False
    )
    assert_same_rows(workflows.consume_monthly_batches(spark, data_dir), expected)


def test_each_batch_is_scored_before_retraining(spark, data_dir, training, production):
    actual = sorted(streams.stream_score_and_retrain(spark, data_dir).collect())
    expected = brute_force.simulate_monthly_workflow(
        training, production, threshold=0.1, clear_pending=True
    )
    batches = brute_force.group_by_month(production)
    version = 0
    model = brute_force.fit_mllib_model(spark, training, 2)
    for row, (month, *psi_scores, drifted, _, train_rows) in zip(
        actual, expected, strict=True
    ):
        assert row.max_psi == approx(
            max(score for score in psi_scores if score is not None)
        )
        assert (row.accuracy, row.f1_score, row.roc_auc) == approx(
            _evaluate_model(model, batches[month])
        )
        assert (row.batch_month, row.drift_detected, row.train_rows) == (
            month,
            drifted,
            train_rows,
        )
        assert (row.n_scored, row.n_labelled) == (
            len(batches[month]),
            len(brute_force.filter_labelled(batches[month])),
        )
        assert (row.model_version, row.next_model_version) == (
            version,
            version + drifted,
        )
        if drifted:
            history = [
                *training,
                *(record for record in production if record["batch_month"] <= month),
            ]
            version = version + 1
            model = brute_force.fit_mllib_model(spark, history, 2)


def test_uploads_are_reconciled_and_processed_by_month(spark, data_dir, training):
    actual = sorted(workflows.consume_uploads_end_to_end(spark, data_dir).collect())
    month_by_file = {
        row["file_id"]: _truncate_to_month(row["uploaded_at"])
        for row in brute_force.read(data_dir, "csv_files")
    }
    locations = {
        file_id: rest
        for file_id, *rest in run_sql(data_dir, uploads_sql.DATASET_URIS)[1]
    }
    valid_header_ids = {
        file_id
        for file_id, *_, passed in run_sql(data_dir, uploads_sql.HEADER_CHECKS)[1]
        if passed
    }

    def get_file_status(file_id):
        bucket, _, _, replaced_at, _ = locations[file_id]
        if not bucket or _truncate_to_month(replaced_at) == month_by_file[file_id]:
            return "files_replaced" if bucket else "files_bad_location"
        return "files_loaded" if file_id in valid_header_ids else "files_refused"

    loaded_ids = {
        file_id
        for file_id in month_by_file
        if get_file_status(file_id) == "files_loaded"
    }
    invalid_line_file_ids = [
        file_id
        for file_id, *_ in run_sql(data_dir, uploads_sql.QUARANTINED_LINES)[1]
        if file_id in loaded_ids
    ]
    expected_counts = Counter(
        (month, get_file_status(file_id)) for file_id, month in month_by_file.items()
    )
    expected_counts += Counter(
        (month_by_file[file_id], "faulty_lines") for file_id in invalid_line_file_ids
    )
    count_cols = [
        name for name in actual[0].asDict() if name.startswith(("files_", "faulty_"))
    ]
    assert (
        Counter(
            {
                (row.batch_month, name): row[name]
                for row in actual
                for name in count_cols
            }
        )
        == expected_counts
    )

    records = [
        row.asDict()
        for row in uploads.ingest_csv_uploads(spark, data_dir).collect()
        if row.file_id in loaded_ids
    ]
    batches = brute_force.group_by_month(
        [row | {"batch_month": month_by_file[row["file_id"]]} for row in records]
    )
    promoted_months = {row["batch_month"] for row in training}
    pending = [
        row
        for row in brute_force.read(data_dir, "untrained_data")
        if row["batch_month"] not in promoted_months
    ]
    expected = brute_force.simulate_monthly_workflow(
        training, sum(batches.values(), []), 0.1, True, pending
    )
    columns = [
        "psi_tenure",
        "psi_monthlycharges",
        "psi_totalcharges",
        "drift_detected",
        "pending_rows",
        "train_rows",
    ]
    assert_same_rows(
        [
            (row.batch_month, *(row[name] for name in columns))
            for row in actual
            if row.batch_rows
        ],
        expected,
    )
    history, version = [*training, *pending], 0
    for row in (row for row in actual if row.batch_rows):
        history = history + batches[row.batch_month]
        version = version + row.drift_detected
        assert (row.batch_rows, row.train_version) == (
            len(batches[row.batch_month]),
            version,
        )
        assert row.max_psi == max(
            row[name] for name in columns[:3] if row[name] is not None
        )
        assert row.next_step == ("start_retrain" if row.drift_detected else "end_run")
        if row.drift_detected:
            model = brute_force.fit_mllib_model(spark, history, 2)
            assert row.retrained_f1 == approx(
                _evaluate_model(model, brute_force.trainable(history))[1]
            )
    assert all(
        (row.retrained_f1 is not None) == (row.drift_detected == 1) for row in actual
    )


@pytest.mark.parametrize("experiment_exists", [True, False])
def test_training_workflow_gets_or_creates_experiment(
    spark, tmp_path, experiment_exists
):
    tables = made_up.generate_edge_case_tables()
    tables["experiments"] = tables["experiments"][0 if experiment_exists else 1 :]
    actual = workflows.training_workflow(
        spark, made_up.write_tables(tmp_path, tables)
    ).collect()
    metrics = {row.metric_key: row.metric_value for row in actual}
    row = actual[0]
    n_existing_runs = (
        sum(run["experiment_id"] == 1 for run in tables["runs"])
        if experiment_exists
        else 0
    )
    assert sorted(row.metric_key for row in actual) == [
        "accuracy",
        "f1_score",
        "precision",
        "recall",
    ]
    assert metrics["recall"] == metrics["accuracy"]
    assert (row.experiment_id == 1, row.experiment_created) == (
        experiment_exists,
        not experiment_exists,
    )
    assert row.runs_in_experiment == n_existing_runs + 1
    assert (row.input_context, row.input_rows) == (
        "training",
        len(brute_force.trainable(tables["train_data"])),
    )


def test_training_run_saves_model_metrics_and_unlabelled_rows(
    spark, awkward_dir, tmp_path
):
    tracker = Tracker(spark, str(tmp_path))
    rows = brute_force.read(awkward_dir, "train_data")
    report = train_from_files(
        tracker, "run", table_path(awkward_dir, "train_data"), files=PARQUET
    )
    saved_model = Classifier.load(spark, tracker.model_folder("run"))
    assert saved_model.evaluate(
        load_table(spark, awkward_dir, "train_data").where(is_trainable())
    ).first() == approx(report)
    assert tracker.current_metrics("run")["precision"] == report.weighted_precision
    assert (
        get_unlabelled_table(tracker, "run").read().count()
        == len(rows) - len(brute_force.filter_labelled(rows))
        > 0
    )


def _evaluate_model(model, rows):
    """Return accuracy, weighted F1 and ROC AUC on the labelled rows."""
    if not (labelled_rows := brute_force.filter_labelled(rows)):
        return None, None, None
    log_odds = model(labelled_rows)
    labels = brute_force.get_labels(labelled_rows)
    accuracy = ((log_odds > 0) == labels).mean()
    return (
        accuracy,
        brute_force.weighted_f1(log_odds > 0, labels),
        brute_force.roc_auc(log_odds, labels),
    )


def _truncate_to_month(timestamp):
    return timestamp and date(timestamp.year, timestamp.month, 1)
