"""Tests for model export and promotion to serving."""

import json
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from modelkeel.errors import ExportMismatchError, NoLabelledRowsError, PublishError
from modelkeel.jobs import export
from modelkeel.jobs.gate import ModelPromotionGate
from modelkeel.jobs.tracker import Tracker
from modelkeel.operators.model import QUICK_FIT_MAX_ITER, Classifier
from modelkeel.plans import models
from modelkeel.sources.tables import load_table
from modelkeel.spec import CHURN
from tests import brute_force
from tests.brute_force import (
    group_by_month,
    fit_model,
    filter_labelled,
    get_labels,
    probability,
    roc_auc,
    trainable,
)
from tests.comparing import assert_same_rows
from tests.made_up import make_customer, create_dataframe

# Synthetic category values that break SQL statements unless properly escaped.
SPECIAL_CHAR_STRINGS = ["it's", "${env:HOME}", "__THIS__", "back\\"]


@pytest.fixture
def tracker(spark, tmp_path):
    return Tracker(spark, str(tmp_path / "tracking"))


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return Classifier.train(
        load_table(spark, awkward_dir, "train_data"), max_iter=QUICK_FIT_MAX_ITER
    )


def test_exported_model_matches_reference_scores_for_every_batch(
    spark, data_dir, training, production
):
    reference_model = fit_model(trainable(training), training)
    actual = models.export_portable_model(spark, data_dir).collect()
    for row, (month, batch) in zip(
        sorted(actual), group_by_month(production).items(), strict=True
    ):
        probabilities = probability(reference_model(batch))
        assert row[:2] == (month, len(batch))
        assert row[2:5] == approx(
            (probabilities.mean(), probabilities.min(), probabilities.max()), abs=2e-3
        )
        assert row.max_gap < 1e-12


def test_exported_pipeline_scores_rare_and_special_char_categories(
    spark, awkward_dir, tmp_path, tracker, monkeypatch
):
    monkeypatch.setattr("modelkeel.operators.vocabulary.COMMON_CATEGORIES", 6)
    special_char_rows = [
        make_customer(gender=text, paymentmethod=text) for text in SPECIAL_CHAR_STRINGS
    ]
    df = create_dataframe(
        spark,
        "train_data",
        brute_force.read(awkward_dir, "train_data") + special_char_rows,
    )
    model = Classifier.train(df, max_iter=QUICK_FIT_MAX_ITER)
    destination = tmp_path / "export"
    model.save(spark, tracker.model_folder("run"))
    export.export_model(tracker, "run", str(destination), df)

    pipeline = PipelineModel.load(str(destination))
    assert {type(stage).__module__.partition(".")[0] for stage in pipeline.stages} == {
        "pyspark"
    }
    columns = ["customerid", "prediction"]
    assert_same_rows(
        pipeline.transform(df).select(columns), model.score(df).select(columns)
    )
    signature = json.loads((destination / "signature.json").read_text())
    assert [field["name"] for field in signature["input"]["fields"]] == CHURN.features
    with pytest.raises(PublishError):
        export.export_model(tracker, "run", str(destination), df)


def test_export_raises_on_score_mismatch(spark, tmp_path, tracker, model, monkeypatch):
    model.save(spark, tracker.model_folder("run"))
    as_pipeline = export._as_pipeline
    monkeypatch.setattr(
        export,
        "_as_pipeline",
        lambda _, clf, uri: as_pipeline(spark, replace(clf, intercept=9), uri),
    )
    with pytest.raises(ExportMismatchError):
        export.export_model(
            tracker,
            "run",
            str(tmp_path / "export"),
            create_dataframe(spark, "train_data", [make_customer()]),
        )
    assert not (tmp_path / "export" / "signature.json").exists()


def test_gate_serves_model_with_higher_roc_auc(
    spark, data_dir, training, production, tracker
):
    actual = models.gate_retrained_model(spark, data_dir, tracker.uri).collect()
    month, holdout_rows = max(group_by_month(filter_labelled(production)).items())
    history = [*training, *(row for row in production if row["batch_month"] < month)]
    for row, role, train_rows in zip(
        actual, ["serving", "candidate"], [training, history], strict=True
    ):
        expected_auc = roc_auc(
            fit_model(trainable(train_rows), train_rows)(holdout_rows),
            get_labels(holdout_rows),
        )
        assert row[:5] == (
            role,
            month,
            len(trainable(train_rows)),
            len(holdout_rows),
            approx(expected_auc, abs=5e-3),
        )

    (serving_row,) = (row for row in actual if row.in_service)
    assert serving_row == max(actual, key=lambda row: row.roc_auc or 0)
    assert (
        ModelPromotionGate(tracker).serving_model().preparation.n_rows
        == serving_row.n_trained
    )
    assert_same_rows(
        tracker.metrics.read().select("metric_value"),
        [(row.roc_auc,) for row in actual if row.roc_auc],
    )


def test_gate_does_not_promote_on_lower_score_tie_or_failure(
    spark, awkward_dir, tracker, model, monkeypatch
):
    worse_model = replace(
        model, coefficients={name: -value for name, value in model.coefficients.items()}
    )
    for run_id, run_model in {
        "good": model,
        "same": model,
        "worse": worse_model,
    }.items():
        run_model.save(spark, tracker.model_folder(run_id))
    gate = ModelPromotionGate(tracker)
    eval_df = load_table(spark, awkward_dir, "train_data")
    gate.appoint("worse")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Tracker, "log_metrics", lambda *_: 1 / 0)
        gate.challenge("good", eval_df)
    assert gate.serving_run() == "worse"
    for candidate in ("good", "same", "worse"):
        gate.challenge(candidate, eval_df)
        assert ModelPromotionGate(tracker).serving_run() == "good"


def test_gate_requires_labelled_batch(spark, empty_dir):
    with pytest.raises(NoLabelledRowsError):
        models.gate_retrained_model(spark, empty_dir)
