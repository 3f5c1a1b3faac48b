"""End-to-end CLI tests that chain commands as a scheduler would."""

import json

import pytest

from modelkeel.__main__ import main
from modelkeel.operators.model import Classifier
from modelkeel.spec import CHURN
from tests.made_up import (
    DRIFTED_ROWS,
    NO_DRIFT_ROWS,
    TRAINING_ROWS,
    write_csv,
    write_parquet,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert main([command, *arguments]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_commands_chain_from_drift_detection_to_model_gate(run, tmp_path):
    train_uri = write_csv(tmp_path / "train.csv", TRAINING_ROWS)
    batch_uri = write_csv(tmp_path / "batch.csv", DRIFTED_ROWS)
    drift_result = run(
        "detect-drift",
        train_uri=train_uri,
        prod_uri=batch_uri,
        tracking_uri=tmp_path / "runs",
        run_id="check",
    )
    assert (
        drift_result["run_id"],
        drift_result["drift_detected"],
        drift_result["psi_totalcharges"],
    ) == ("check", 1, 0)
    run("combine", data_a_uri=train_uri, data_b_uri=batch_uri, dest_uri=train_uri)
    train_result = run("train", train_uri=train_uri, tracking_uri=tmp_path / "runs")
    assert train_result["n_rows"] == 25
    assert run(
        "score",
        model_uri=train_result["model_uri"],
        prod_uri=batch_uri,
        dest_uri=tmp_path / "scores",
    ) == {"n_rows": 5}

    options = {
        "tracking_uri": tmp_path / "runs",
        "model_run": train_result["run_id"],
        "prod_uri": train_uri,
    }
    assert run("export", dest_uri=tmp_path / "export", **options)["n_rows"] == 25
    assert run("gate", **options) == {
        "model_uri": train_result["model_uri"],
        "contest": [],
    }
    assert [entry["in_service"] for entry in run("gate", **options)["contest"]] == [
        True,
        False,
    ]


def test_monthly_workflow_consumes_named_batch_and_landing_files(spark, run, tmp_path):
    workflow_dir = tmp_path / "workflow"
    train_uri = write_csv(tmp_path / "train.csv", TRAINING_ROWS)
    initial_model_uri = run("start", workflow_uri=workflow_dir, train_uri=train_uri)[
        "model_uri"
    ]
    step = run(
        "consume",
        workflow_uri=workflow_dir,
        prod_uri=write_csv(tmp_path / "batch.csv", NO_DRIFT_ROWS),
        batch="2023-01",
    )
    assert (step["next_step"], step["pending_rows"], step["model_uri"]) == (
        "end_run",
        20,
        initial_model_uri,
    )
    write_parquet(tmp_path / "landing" / "batch.parquet", "prod_data", DRIFTED_ROWS)
    latest_model_uri, steps = run(
        "consume-arrived", workflow_uri=workflow_dir, landing_uri=tmp_path / "landing"
    ).values()
    assert [(step["next_step"], step["train_rows"]) for step in steps] == [
        ("end_run", 20),
        ("start_retrain", 45),
    ]
    assert [
        Classifier.load(spark, uri).preparation.n_rows
        for uri in (initial_model_uri, latest_model_uri)
    ] == [20, 45]


@pytest.mark.parametrize(
    "command, message",
    [
        (
            "train --train-uri {0}/unlabelled.csv --tracking-uri {0}/runs",
            "lacks required columns: churn",
        ),
        (
            "train --train-uri {0}/absent.csv --tracking-uri {0}/runs",
            "there is no dataset at",
        ),
        (
            "consume-arrived --workflow-uri {0}/workflow --landing-uri {0}/*.parquet",
            "was never started",
        ),
    ],
)
def test_invalid_input_prints_error_and_exits_nonzero(
    spark, tmp_path, capsys, command, message
):
    write_csv(tmp_path / "unlabelled.csv", TRAINING_ROWS, CHURN.features)
    assert main([arg.format(tmp_path) for arg in command.split()]) == 1
    assert message in capsys.readouterr().err
