"""Tests for drift metrics: worked examples, properties, parity with RDD.histogram and approximation error bounds."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from modelkeel.errors import MissingColumnsError
from modelkeel.jobs.drift import detect_drift, drift_metrics
from modelkeel.jobs.tracker import Tracker
from modelkeel.operators.distributions import ks_distance, quantile_buckets
from modelkeel.operators.prepare import cast_to_double
from modelkeel.operators.psi import Baseline, compute_psi_scores
from modelkeel.plans import drift
from modelkeel.sources.tables import load_table
from modelkeel.sources.workspace import create_local_df
from modelkeel.spec import CHURN
from tests import brute_force
from tests.made_up import NAN, EDGE_CASE_NUMERIC_STRINGS, TRAINING_ROWS, write_csv

FEW_EXAMPLES = settings(max_examples=8, deadline=None, database=None, derandomize=True)

# Cover ties, adjacent doubles, signed zeros and widely varying magnitudes.
NEARLY_EQUAL_FLOATS = st.integers(0, 5).map(lambda ulps: 1 + ulps * 2**-52)
SAMPLES = st.lists(
    st.floats(-1e300, 1e300)
    | NEARLY_EQUAL_FLOATS
    | st.sampled_from([0.0, -0.0, 5e-324]),
    min_size=5,
    max_size=60,
)


@pytest.fixture(scope="module")
def column(spark):
    return lambda values: create_local_df(
        spark, [(value,) for value in values], "x double"
    )


def test_cast_to_double_accepts_only_decimal_strings(spark):
    df = cast_to_double(
        create_local_df(
            spark,
            [(text, text) for text in EDGE_CASE_NUMERIC_STRINGS],
            "text string, x string",
        ),
        ["x"],
    )
    assert dict(df.dropna().collect()) == {
        "1.2e+03": 1200.0,
        " 12.5 ": 12.5,
        "5.": 5.0,
        "+.5": 0.5,
    }


def test_baseline_buckets_match_rdd_histogram(spark, small_dir):
    df = load_table(spark, small_dir, "lineitem")
    features = ["l_quantity", "l_extendedprice", "l_discount"]
    bucket_rows = Baseline.fit(df, features).to_table(spark).collect()
    for feature in features:
        edges, counts = df.select(feature).rdd.map(lambda row: row[0]).histogram(10)
        assert [row[2:] for row in bucket_rows if row.feature == feature] == list(
            zip(edges, edges[1:], counts)
        )


def test_out_of_range_values_are_counted_but_excluded_from_psi(column):
    baseline = Baseline.fit(column([0, 5, 10]), ["x"])
    actual = baseline.compare(column([-1, 0, 5, 10, 11, 12])).first()
    assert (actual.psi, actual.n_below, actual.n_above, actual.psi_status) == (
        0,
        1,
        2,
        "ok",
    )


def test_missing_values_are_imputed_with_per_dataset_mean(column):
    actual = (
        Baseline.fit(column([0, 10, None]), ["x"])
        .compare(column([1, 3, NAN, math.inf]))
        .first()
    )
    assert actual.base_counts == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]
    assert actual.counts == [0, 1, 2, 1, 0, 0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "base, other, score, status",
    [
        ([0.1, 0.1, 0.1, None], [0.1, 0.1, 0.1, None], 0.0, "ok"),
        ([2, 2], [2, 3], 0.0, "ok"),
        ([2, 2], [3], None, "no_overlap"),
        ([0, 10], [-10, 30, None], approx(0.5 * math.log(1e6), rel=1e-5), "ok"),
        ([0, 10], [None], None, "no_values"),
        ([None], [1], None, "no_values"),
    ],
)
def test_psi_handles_degenerate_distributions(
    spark, column, base, other, score, status
):
    baseline = Baseline.fit(column(base), ["x"])
    assert baseline.compare(column(other)).select("psi", "psi_status").first() == (
        score,
        status,
    )
    assert compute_psi_scores(column(base), column(other), ["x"]) == {"x": score}
    assert Baseline.from_table(baseline.to_table(spark), ["x"]) == baseline


def test_bucket_count_is_configurable(column):
    base_df = column(range(8))
    batch_df = column([0, 1, 2, 7])
    expected = approx(math.log(3) / 4, rel=1e-5)
    assert (
        Baseline.fit(base_df, ["x"], buckets=2).compare(batch_df).first().psi
        == expected
    )
    assert compute_psi_scores(base_df, batch_df, ["x"], buckets=2) == {"x": expected}


@pytest.mark.parametrize(
    "score, threshold, verdict",
    [(0.0, 0, 0), (1e-12, 0, 1), (0.1, 0.1, 0), (None, 9, 1)],
)
def test_detects_drift_when_psi_exceeds_threshold_or_is_null(score, threshold, verdict):
    assert drift_metrics({"a": 0.0, "b": score}, threshold) == {
        "psi_a": 0.0,
        "psi_b": score,
        "drift_detected": verdict,
    }


def test_drift_job_ignores_row_and_column_order_but_requires_all_features(
    spark, tmp_path
):
    tracker = Tracker(spark, str(tmp_path / "tracking"))
    train_uri = write_csv(tmp_path / "train.csv", TRAINING_ROWS)
    detect_drift(
        tracker,
        "run",
        write_csv(tmp_path / "same.csv", TRAINING_ROWS[::-1], CHURN.features[::-1]),
        train_uri,
    )
    assert list(tracker.current_metrics("run").values()) == [0.0] * 4
    with pytest.raises(MissingColumnsError, match="gender, seniorcitizen$"):
        detect_drift(
            tracker,
            "run",
            write_csv(tmp_path / "short.csv", TRAINING_ROWS, CHURN.features[2:]),
            train_uri,
        )


@FEW_EXAMPLES
@given(SAMPLES)
def test_decile_cuts_are_exact(column, values):
    cuts = [sorted(values)[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)]
    counts = np.bincount(
        [sum(cut < value for cut in cuts) for value in values], minlength=10
    ).tolist()
    assert quantile_buckets(column(values), ["x"]) == [(cuts, counts)]


@FEW_EXAMPLES
@given(SAMPLES, SAMPLES)
def test_ks_distance_is_exact(column, base, other):
    cdf_diffs = [
        np.mean(np.array(base) <= value) - np.mean(np.array(other) <= value)
        for value in base + other
    ]
    assert ks_distance(
        column(base), column(other), ["x"], []
    ).first().ks_distance == approx(np.abs(cdf_diffs).max())


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
class TestEstimates:
    def test_decile_rank_error_is_within_one_percent(
        self, spark, data_dir, training, production
    ):
        actual = sorted(drift.approx_batch_deciles(spark, data_dir).collect())
        history = training
        for month, batch in brute_force.group_by_month(production).items():
            history = [*history, *batch]
            for feature in CHURN.numeric:
                rows = [
                    row
                    for row in actual
                    if (row.batch_month, row.feature) == (month, feature)
                ]
                assert [row.decile for row in rows] == list(range(1, 10))
                self.check_deciles(rows, "batch", brute_force.numbers(batch, feature))
                self.check_deciles(
                    rows, "combined", brute_force.numbers(history, feature)
                )

    @staticmethod
    def check_deciles(rows, prefix, values):
        for row in rows:
            estimate, n = row[f"{prefix}_value"], len(values)
            assert (row[f"{prefix}_count"], estimate is None) == (n, n == 0)
            assert not n or (values < estimate).sum() <= (row.decile / 10 + 0.01) * n
            assert not n or (values <= estimate).sum() >= (row.decile / 10 - 0.01) * n

    def test_customer_counts_are_within_three_percent(
        self, spark, data_dir, training, production
    ):
        def approx_distinct_customers(rows):
            return approx(
                len({row["customerid"] for row in rows} - {None, ""}), rel=0.03
            )

        history, expected = training, []
        for month, batch in brute_force.group_by_month(production).items():
            history = [*history, *batch]
            expected.append(
                (
                    month,
                    len(batch),
                    len(history),
                    approx_distinct_customers(batch),
                    approx_distinct_customers(history),
                )
            )
        assert (
            sorted(
                map(tuple, drift.approx_customer_coverage(spark, data_dir).collect())
            )
            == expected
        )

    def test_noise_threshold_is_deterministic_and_rarely_exceeded_by_chance(
        self, spark, data_dir, training, production
    ):
        actual = sorted(drift.psi_noise_threshold(spark, data_dir).collect())
        assert actual == sorted(drift.psi_noise_threshold(spark, data_dir).collect())
        batches = brute_force.group_by_month(production)
        rng = np.random.default_rng(0)
        assert len(actual) == len(batches) * len(CHURN.numeric)
        for row in actual:
            train_values = brute_force.numbers(training, row.feature)
            base_proportions = brute_force.bucket_shares(
                training, row.feature, train_values.min(), train_values.max()
            )
            samples = rng.choice(
                10, (1000, len(batches[row.batch_month])), p=base_proportions
            )
            sample_proportions = (
                np.array([np.bincount(sample, minlength=10) for sample in samples])
                / row.n_rows
            )
            low, high = np.quantile(
                brute_force.psi_of_shares(base_proportions, sample_proportions),
                [0.9, 0.99],
            )
            assert low - 1e-9 <= row.noise_psi <= high + 1e-9
