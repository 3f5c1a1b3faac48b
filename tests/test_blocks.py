"""Training on packed rows must produce the same preprocessing, model and metrics as raw rows, without caching."""

from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import expr
from pytest import approx

from modelkeel.jobs.tracker import Tracker
from modelkeel.jobs.training import train_in_new_run
from modelkeel.operators.blocks import Blocks, BlockStatistics, EncodedBlocks
from modelkeel.operators.model import (
    CONVERGED_FIT_MAX_ITER,
    QUICK_FIT_MAX_ITER,
    Classifier,
)
from modelkeel.operators.prepare import is_trainable
from modelkeel.sources.tables import load_table
from modelkeel.spec import CHURN, ROW_WEIGHT_COL
from tests.made_up import make_customer, create_dataframe


def assert_training_matches_mllib(df, spec=CHURN, max_iter=QUICK_FIT_MAX_ITER):
    expected_model = Classifier.train(df, spec, max_iter)
    blocks = Blocks.pack(df, spec)
    actual_prep = BlockStatistics(blocks, [[0]]).preparation(0)
    expected_prep = expected_model.preparation
    assert (actual_prep.n_rows, actual_prep.n_positive) == (
        expected_prep.n_rows,
        expected_prep.n_positive,
    )
    assert (actual_prep.vocabulary.common, actual_prep.vocabulary.sizes) == (
        expected_prep.vocabulary.common,
        expected_prep.vocabulary.sizes,
    )
    assert actual_prep.fills == approx(expected_prep.fills, rel=1e-12)
    for name, moments in expected_prep.moments.items():
        assert astuple(actual_prep.moments[name]) == approx(astuple(moments), rel=1e-12)

    encoded_blocks = EncodedBlocks(blocks, [actual_prep])
    model = Classifier.fit_packed(actual_prep, encoded_blocks, max_iter)
    assert model.coefficients == approx(expected_model.coefficients, abs=1e-9)
    assert model.intercept == approx(expected_model.intercept, abs=1e-9)
    expected_metrics = expected_model.evaluate(df.where(is_trainable(spec))).first()
    assert model.evaluate_packed(encoded_blocks).first().asDict() == approx(
        expected_metrics.asDict(), abs=1e-9
    )


@pytest.mark.parametrize("max_iter", [QUICK_FIT_MAX_ITER, CONVERGED_FIT_MAX_ITER])
def test_packed_training_matches_mllib(spark, awkward_dir, max_iter):
    train_df = load_table(spark, awkward_dir, "train_data").withColumn(
        ROW_WEIGHT_COL, expr("if(partner = 'Yes', 1, 4)")
    )
    assert_training_matches_mllib(train_df, max_iter=max_iter)


@pytest.mark.parametrize("label", ["id % 7 < 3", "id % 50 = 49 AND id > 9000"])
def test_line_search_step_sizes_match_mllib(spark, label):
    spec = replace(
        CHURN,
        schema=CHURN.schema_of(["contract", "tenure", "churn"]),
        numeric=("tenure",),
        flags=(),
    )
    train_df = spark.range(20_000, numPartitions=1).selectExpr(
        "string(id % 300) AS contract",
        "int(id % 50 + 1) AS tenure",
        f"if({label}, 'Yes', 'No') AS churn",
    )
    assert_training_matches_mllib(train_df, spec, max_iter=3)


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_packed_training_preserves_rare_category_ranks(
    spark, awkward_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("modelkeel.operators.vocabulary.COMMON_CATEGORIES", 2)
    monkeypatch.setattr(
        "modelkeel.operators.vocabulary.BROADCAST_CATEGORIES", broadcast_limit
    )
    schema = CHURN.schema_of(["contract", "paymentmethod", "churn"])
    spec = replace(CHURN, schema=schema, numeric=(), flags=(), nonzero=())
    assert_training_matches_mllib(load_table(spark, awkward_dir, "train_data"), spec)


def test_packed_training_handles_values_that_overflow_when_squared(spark):
    spec = replace(CHURN, schema=CHURN.schema_of([*CHURN.numeric, "churn"]), flags=())
    churn_by_charges = {
        "1e200": "Yes",
        "-1e300": "No",
        "1": "Yes",
        "2": "No",
        " ": "No",
    }
    records = [
        make_customer(totalcharges=charges, churn=churn)
        for charges, churn in churn_by_charges.items()
    ]
    assert_training_matches_mllib(create_dataframe(spark, "train_data", records), spec)


def test_packed_training_on_single_class_produces_constant_model(spark):
    assert_training_matches_mllib(
        create_dataframe(
            spark, "train_data", [make_customer(monthlycharges=0.1, churn="Yes")] * 3
        )
    )


def test_packed_training_handles_special_characters_in_categories(spark):
    spec = replace(
        CHURN,
        schema=CHURN.schema_of(["gender", "contract", "churn"]),
        numeric=(),
        flags=(),
        nonzero=(),
    )
    # These synthetic category values are intentionally malformed.
    categories = [
        None,
        "",
        "a",
        "b",
        "c",
        "\x1f",
        "\x1fa",
        "\x1fb",
        "\x1fc",
        "\x1f\x1fb",
        "é\x1f",
        "\0",
    ]
    pairs = [
        (first, second)
        for i, first in enumerate(categories)
        for second in categories[i:]
    ]
    records = [
        make_customer(gender=a, contract=b, churn="No" if i % 3 else "Yes")
        for i, (a, b) in enumerate(pairs)
    ]
    assert_training_matches_mllib(create_dataframe(spark, "train_data", records), spec)


def test_packed_rows_are_not_read_before_first_iteration(
    spark, awkward_dir, monkeypatch
):
    blocks = Blocks.pack(load_table(spark, awkward_dir, "train_data"), CHURN)
    original_read = Blocks.read
    expected_prep = BlockStatistics(blocks, [[0]]).preparation(0)
    monkeypatch.setattr(
        Blocks, "read", lambda self: original_read(self).drop("codes", "numbers")
    )
    actual_prep = BlockStatistics(blocks, [[0]]).preparation(0)
    model = Classifier.fit_packed(
        actual_prep, EncodedBlocks(blocks, [actual_prep]), max_iter=0
    )
    assert actual_prep.fills == approx(expected_prep.fills)
    assert model.intercept == approx(
        np.log(
            expected_prep.n_positive / (expected_prep.n_rows - expected_prep.n_positive)
        )
    )


def test_tracked_training_run_scans_input_once(spark, small_dir, tmp_path):
    train_df = load_table(spark, small_dir, "train_data")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train_in_new_run(
        Tracker(spark, str(tmp_path)),
        train_df.mapInArrow(count_rows, train_df.schema),
        "training",
    )
    assert rows_read.value == train_df.count()


def test_large_training_set_is_not_cached_as_vectors(spark, awkward_dir, monkeypatch):
    train_df = load_table(spark, awkward_dir, "train_data")
    expected_model = Classifier.train(train_df, max_iter=QUICK_FIT_MAX_ITER)
    monkeypatch.setattr("modelkeel.operators.model.MOST_CACHED_ROWS", 10)
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("the rows were cached as vectors"),
    )
    assert Classifier.train(
        train_df, max_iter=QUICK_FIT_MAX_ITER
    ).coefficients == approx(expected_model.coefficients, abs=1e-9)
