"""Test model queries against an exact Newton's method fit, on both typical and edge-case tables."""

import math
import re

import numpy as np
import pytest
from pytest import approx

from modelkeel.errors import SingleClassError
from modelkeel.jobs.tracker import Tracker
from modelkeel.operators import studies
from modelkeel.plans import models, streams, workflows
from modelkeel.sources.tables import BATCH_COL, load_tables
from modelkeel.spec import CHURN
from tests import brute_force, made_up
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

FEATURE_COLUMNS = [*CHURN.categorical, *CHURN.numeric]


@pytest.fixture
def exact(training):
    return fit_model(trainable(training), training)


def test_converged_model_minimises_log_loss(spark, data_dir, training, exact):
    terms = {
        row.term: row for row in models.fit_converged_model(spark, data_dir).collect()
    }
    rows = trainable(training)
    features = brute_force.fit_encoder(rows, training)(rows)
    log_odds = (
        features @ [terms[name].coefficient for name in FEATURE_COLUMNS]
        + terms["intercept"].coefficient
    )
    assert len(terms) == 20
    for term in terms.values():
        assert term.n_rows == len(rows)
        assert term.log_loss == approx(
            brute_force.log_loss(log_odds, get_labels(rows)), abs=1e-12
        )
        assert term.log_loss == approx(
            brute_force.log_loss(exact(rows), get_labels(rows)), abs=1e-8
        )


@pytest.mark.parametrize(
    "query", [models.score_with_saved_model, streams.stream_score_prod]
)
def test_each_record_is_scored_once(spark, data_dir, production, exact, query):
    scored = query(spark, data_dir).collect()
    expected = dict(
        zip((row["record_id"] for row in production), probability(exact(production)))
    )
    assert len(scored) == len(expected)
    assert {row.record_id: row.probability for row in scored} == approx(
        expected, abs=1e-3
    )
    assert all(
        row.prediction == ("Yes" if row.probability > 0.5 else "No") for row in scored
    )


def test_monthly_metrics_match_exact_fit(spark, data_dir, production, exact):
    actual = {
        row.batch_month: row
        for row in models.evaluate_model_by_month(spark, data_dir).collect()
    }
    batches = group_by_month(filter_labelled(production))
    assert actual.keys() == batches.keys()
    for month, rows in batches.items():
        labels = get_labels(rows)
        assert (actual[month].n_rows, actual[month].n_yes) == (len(rows), labels.sum())
        assert actual[month].accuracy == approx(
            ((exact(rows) > 0) == labels).mean(), abs=0.01
        )
        assert actual[month].roc_auc == approx(roc_auc(exact(rows), labels), abs=2e-3)


def test_cross_validation_groups_folds_by_customer(spark, data_dir, training, tmp_path):
    actual = models.cross_validate_model(spark, data_dir, str(tmp_path)).collect()
    logged = Tracker(spark, str(tmp_path)).metrics.read().collect()
    accuracies = {
        entry.step_no: entry.metric_value
        for entry in logged
        if entry.metric_key == "accuracy"
    }
    assert len(logged) == 5 * 4
    fold_by_customer = {row.customerid: row.fold for row in actual}
    assert all(fold_by_customer[row.customerid] == row.fold for row in actual)
    assert set(fold_by_customer.values()) == set(range(5))
    rows = [row for row in trainable(training) if row["customerid"] is not None]
    for fold in range(5):
        model = fit_model(
            [row for row in rows if fold_by_customer[row["customerid"]] != fold],
            training,
        )
        expected = probability(
            model([row for row in rows if fold_by_customer[row["customerid"]] == fold])
        )
        assert sorted(row.probability for row in actual if row.fold == fold) == approx(
            sorted(expected), abs=1e-3
        )
        is_correct = [
            (row.probability > 0.5) == (row.churn == "Yes")
            for row in actual
            if row.fold == fold
        ]
        assert accuracies[fold] == approx(np.mean(is_correct))


def test_tuning_selects_best_penalty(spark, data_dir, training, production, tmp_path):
    actual = sorted(models.tune_penalty(spark, data_dir, str(tmp_path)).collect())
    test_rows = filter_labelled(production)
    assert [row.penalty for row in actual] == [0, 0.001, 0.01, 0.1, 1]
    for row in actual:
        model = fit_model(trainable(training), training, row.penalty)
        assert (row.n_tested, row.roc_auc) == (
            len(test_rows),
            approx(roc_auc(model(test_rows), get_labels(test_rows)), abs=1e-3),
        )
    assert [row for row in actual if row.is_best] == [
        max(actual, key=lambda row: row.roc_auc)
    ]

    tracker = Tracker(spark, str(tmp_path))
    runs = tracker.param_calls.read().join(tracker.metrics.read(), "run_id").collect()
    saved_run_ids = [path.parent.name for path in tmp_path.glob("artifacts/*/model")]
    logged = sorted(
        (float(run.param_value), run.metric_value, run.run_id in saved_run_ids)
        for run in runs
    )
    assert logged == [(row.penalty, row.roc_auc, row.is_best) for row in actual]


@pytest.mark.parametrize("one_sided", ["train_data", "prod_data"])
def test_tuning_rejects_single_class_data(spark, tmp_path, one_sided):
    tables = made_up.generate_edge_case_tables()
    tables[one_sided] = [row | {"churn": "No"} for row in tables[one_sided]]
    with pytest.raises(SingleClassError):
        models.tune_penalty(spark, made_up.write_tables(tmp_path, tables))


def test_iteration_limits_report_auc_loss_against_exact_fit(
    spark, data_dir, training, production, exact
):
    actual = sorted(models.compare_iteration_limits(spark, data_dir).collect())
    test_rows = filter_labelled(production)
    model_by_limit = {
        limit: brute_force.fit_mllib_model(spark, training, limit)
        for limit in (2, 5, 10)
    } | {500: exact}
    auc_by_limit = {
        limit: roc_auc(model(test_rows), get_labels(test_rows))
        for limit, model in model_by_limit.items()
    }
    for row, (limit, auc) in zip(actual, auc_by_limit.items(), strict=True):
        assert row[:3] == (
            limit,
            len(test_rows),
            approx(auc, abs=1e-3 if limit == 500 else 1e-6),
        )
        assert row.auc_lost == approx(auc_by_limit[500] - auc, abs=1e-3)


def test_label_leakage_yields_perfect_accuracy(spark, data_dir, training, exact):
    rows = trainable(training)
    baseline_accuracy = ((exact(rows) > 0) == get_labels(rows)).mean()
    assert sorted(map(tuple, models.compare_label_leak(spark, data_dir).collect())) == [
        ("with_label", 20, len(rows), 1.0),
        ("without_label", 19, len(rows), approx(baseline_accuracy, abs=0.005)),
    ]


def test_backtest_trains_on_earlier_batches_only(spark, data_dir, training, production):
    history, expected = training, []
    for month, batch in group_by_month(production).items():
        test_rows = filter_labelled(batch)
        auc = roc_auc(
            fit_model(trainable(history), history)(test_rows), get_labels(test_rows)
        )
        expected.append(
            (month, len(trainable(history)), len(test_rows), approx(auc, abs=5e-3))
        )
        history = [*history, *batch]
    assert (
        sorted(map(tuple, models.backtest_retraining(spark, data_dir).collect()))
        == expected
    )


def test_rare_categories_do_not_change_backtest_results(
    spark, awkward_dir, monkeypatch
):
    expected = models.backtest_retraining(spark, awkward_dir).collect()
    monkeypatch.setattr("modelkeel.operators.vocabulary.COMMON_CATEGORIES", 4)
    assert_same_rows(models.backtest_retraining(spark, awkward_dir), expected)


@pytest.mark.parametrize("broadcast_limit", [100_000, 0])
def test_backtest_scans_input_once_with_rare_categories(
    spark, awkward_dir, monkeypatch, broadcast_limit
):
    train_df, prod_df = load_tables(spark, awkward_dir, "train_data", "prod_data")
    expected = studies.backtest(train_df, prod_df, BATCH_COL).collect()
    n_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr("modelkeel.operators.vocabulary.COMMON_CATEGORIES", 2)
    monkeypatch.setattr(
        "modelkeel.operators.vocabulary.BROADCAST_CATEGORIES", broadcast_limit
    )

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    assert_same_rows(
        studies.backtest(
            train_df.mapInArrow(count_rows, train_df.schema), prod_df, BATCH_COL
        ),
        expected,
    )
    assert n_read.value == train_df.count()


def test_backtest_job_count_does_not_scale_with_batch_count(spark, small_dir):
    train_df, prod_df = load_tables(spark, small_dir, "train_data", "prod_data")
    sc, job_counts = spark.sparkContext, []
    for months in (2, 12):
        sc.setJobGroup(f"{months} months", "backtest")
        studies.backtest(
            train_df, prod_df.where(f"month({BATCH_COL}) <= {months}"), BATCH_COL
        ).collect()
        job_counts.append(len(sc.statusTracker().getJobIdsForGroup(f"{months} months")))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] < 1.5 * job_counts[0]


def test_empty_training_set_produces_no_initial_model(spark, untrained_dir):
    first, second, *_ = sorted(
        models.backtest_retraining(spark, untrained_dir).collect()
    )
    january_rows = next(
        iter(group_by_month(brute_force.read(untrained_dir, "prod_data")).values())
    )
    assert (first.n_trained, first.n_tested, first.roc_auc) == (
        0,
        len(filter_labelled(january_rows)),
        None,
    )
    assert second.n_trained == len(trainable(january_rows))
    drift_results = models.drift_classifier_by_month(spark, untrained_dir).collect()
    assert {(row.base_rows, row.roc_auc) for row in drift_results} == {(0, None)}


@pytest.mark.parametrize(
    "query", [models.backtest_retraining, models.drift_classifier_by_month]
)
def test_query_returns_no_rows_without_batches(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_drift_classifier_auc_matches_exact_fit(spark, data_dir, training, production):
    expected = []
    for month, batch in group_by_month(production).items():
        combined_rows = [*training, *batch]
        in_batch = np.arange(len(combined_rows)) >= len(training)
        auc = roc_auc(
            fit_model(combined_rows, combined_rows, 0.01, in_batch)(combined_rows),
            in_batch,
        )
        expected.append((month, len(training), len(batch), approx(auc, abs=5e-3)))
    assert (
        sorted(map(tuple, models.drift_classifier_by_month(spark, data_dir).collect()))
        == expected
    )


def test_scoring_and_ranking_partitions_scale_with_score_count(
    spark, awkward_dir, monkeypatch, settings, capsys
):
    expected = models.drift_classifier_by_month(spark, awkward_dir).collect()
    n_scores = sum(row.base_rows + row.batch_rows for row in expected)
    monkeypatch.setattr(studies, "SCORES_PER_TASK", math.ceil(n_scores / 11))
    settings({"spark.sql.shuffle.partitions": "1"})
    actual_df = models.drift_classifier_by_month(spark, awkward_dir)
    actual_df.explain()
    shuffles = re.findall(
        r"Exchange (\w+)\((?:.*, )?(\d+)\), [A-Z]", capsys.readouterr().out
    )
    assert shuffles[-3:] == [
        ("hashpartitioning", "11"),
        ("rangepartitioning", "11"),
        ("RoundRobinPartitioning", "11"),
    ]
    assert_same_rows(actual_df, expected)


def test_feature_contributions_sum_to_log_odds_shift(
    spark, data_dir, training, production, exact
):
    actual = {
        (row.batch_month, row.feature): row
        for row in models.drift_impact_by_month(spark, data_dir).collect()
    }
    base_rows = trainable(training)
    encode = brute_force.fit_encoder(base_rows, training)
    for month, batch in group_by_month(production).items():
        rows = [actual[month, name] for name in FEATURE_COLUMNS]
        assert [row.mean_shift for row in rows] == approx(
            encode(batch).mean(axis=0) - encode(base_rows).mean(axis=0)
        )
        assert sum(row.log_odds_shift for row in rows) == approx(
            exact(batch).mean() - exact(base_rows).mean(), rel=0.01
        )


def test_training_job_reports_consistent_metrics(spark, data_dir, training):
    report = workflows.train_model_job(spark, data_dir).first()
    labels = get_labels(trainable(training))
    churn_rate = labels.mean()
    n_true_negatives = (
        report.n_rows - report.n_yes - report.n_predicted_yes + report.n_true_yes
    )
    assert (report.n_rows, report.n_yes) == (len(labels), labels.sum())
    assert (
        report.accuracy
        == report.weighted_recall
        == approx((report.n_true_yes + n_true_negatives) / report.n_rows)
    )
    assert report.accuracy > max(churn_rate, 1 - churn_rate) - 0.02
    assert report.log_loss < brute_force.log_loss(
        np.full(len(labels), np.log(churn_rate / (1 - churn_rate))), labels
    )

    log_odds = brute_force.fit_mllib_model(spark, training, max_iter=2)(
        trainable(training)
    )
    assert (report.n_predicted_yes, report.n_true_yes) == (
        (log_odds > 0).sum(),
        (log_odds[labels] > 0).sum(),
    )
    assert report.f1_score == approx(brute_force.weighted_f1(log_odds > 0, labels))
    assert report.log_loss == approx(brute_force.log_loss(log_odds, labels), abs=1e-9)
