"""Test that sorted runs produce the same min/max values and histograms as their source rows."""

import pytest

from modelkeel.operators.histograms import (
    compute_min_max,
    merge_histograms,
    tally_in_ranges,
)
from modelkeel.operators.number_runs import (
    aggregate_run_bounds,
    build_sorted_runs,
    compute_run_histograms,
)
from modelkeel.sources.workspace import create_local_df, materialize
from modelkeel.spec import SLICE_COL
from tests.comparing import assert_same_rows

FEATURES = ["tenths", "text", "absent"]


@pytest.fixture(scope="module")
def rows(spark):
    base_df = spark.range(25_000, numPartitions=2).selectExpr(
        f"int(id % 2) AS {SLICE_COL}",
        "(id % 130 - 15) / 10 AS tenths",
        "if(id % 9 = 0, ' ', string(id / 999)) AS text",
    )
    # Synthetic malformed and edge-case numeric values.
    edge_cases = [
        (float("nan"), "1d"),
        (float("inf"), None),
        (-0.0, "-1e308"),
        (5e-324, "1e308"),
        (None, " 7 "),
    ]
    edge_case_df = create_local_df(
        spark, [(2, *values) for values in edge_cases], base_df.schema
    )
    return base_df.union(edge_case_df).selectExpr("*", "int(NULL) AS absent")


@pytest.fixture(scope="module")
def runs(rows):
    return materialize(build_sorted_runs(rows, FEATURES))


def test_run_bounds_match_source_min_max(rows, runs):
    assert sorted(aggregate_run_bounds(runs, 3).collect()) == sorted(
        compute_min_max(rows, FEATURES, [SLICE_COL]).collect()
    )


@pytest.mark.parametrize(
    "span",
    [(0.0, 1.0), (-0.3, 6.7), (2.0, 2.0), (0.0, 5e-324), (-1e308, 1e308), (None, None)],
)
def test_run_histograms_match_source_histograms(rows, runs, span):
    ranges = dict.fromkeys(FEATURES, span)
    exact_cols = [SLICE_COL, "feature_no", "slot", "n_rows"]
    actual = compute_run_histograms(runs, ranges).collect()
    expected = tally_in_ranges(rows, ranges, [SLICE_COL]).collect()
    assert_same_rows(
        *(
            [tuple(bucket[name] for name in exact_cols) for bucket in buckets]
            for buckets in (actual, expected)
        )
    )
    assert merge_histograms(actual, ranges) == merge_histograms(expected, ranges)
