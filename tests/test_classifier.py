"""Tests for the Preparation and Classifier APIs: parity with MLlib stages, persistence and input validation."""

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql.functions import explode, expr, lit, sequence
from pyspark.sql.types import StructType
from pytest import approx

from modelkeel.errors import (
    MissingColumnsError,
    NoNumbersError,
    NotFoundError,
    NoTrainingRowsError,
)
from modelkeel.operators.features import Preparation
from modelkeel.operators.model import QUICK_FIT_MAX_ITER, Classifier
from modelkeel.operators.prepare import (
    is_trainable,
    cast_flags_to_string,
    cast_to_double,
)
from modelkeel.sources.tables import load_table, load_tables
from modelkeel.spec import CHURN, ROW_WEIGHT_COL, DatasetSpec
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.made_up import make_customer, create_dataframe

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return Classifier.train(
        load_table(spark, awkward_dir, "train_data"), max_iter=QUICK_FIT_MAX_ITER
    )


def test_two_iteration_model_and_metrics_match_mllib_pipeline(spark, small_dir):
    train_df = load_table(spark, small_dir, "train_data")
    numeric_cols = list(CHURN.numeric)
    index_cols = [f"{name}_index" for name in CHURN.categorical]
    typed_df = cast_flags_to_string(
        cast_to_double(train_df.withColumn("trainable", is_trainable()), numeric_cols),
        CHURN.flags,
    )
    df = (
        Imputer(inputCols=numeric_cols, outputCols=numeric_cols)
        .fit(typed_df)
        .transform(typed_df)
        .where("trainable")
    )
    stages = [
        StringIndexer(
            inputCols=CHURN.categorical, outputCols=index_cols, handleInvalid="keep"
        ),
        StringIndexer(inputCol="churn", outputCol="label"),
        VectorAssembler(inputCols=numeric_cols, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=[*index_cols, "scaled"], outputCol="features"),
        LogisticRegression(maxIter=2),
    ]
    mllib_model = Pipeline(stages=stages).fit(df)

    model = Classifier.train(train_df, max_iter=QUICK_FIT_MAX_ITER)
    report = model.evaluate(train_df.where(is_trainable())).first()
    assert list(model.coefficients.values()) == approx(
        list(mllib_model.stages[-1].coefficients), abs=1e-9
    )
    assert model.intercept == approx(mllib_model.stages[-1].intercept, abs=1e-9)
    metric_cols = {
        "f1": "f1_score",
        "weightedPrecision": "weighted_precision",
        "weightedRecall": "weighted_recall",
    }
    for metric, column in {
        "accuracy": "accuracy",
        "logLoss": "log_loss",
        **metric_cols,
    }.items():
        evaluator = MulticlassClassificationEvaluator(metricName=metric)
        assert report[column] == approx(
            evaluator.evaluate(mllib_model.transform(df)), abs=1e-9
        )


def test_model_round_trips_through_save_and_load(spark, tmp_path, model):
    model.save(spark, str(tmp_path))
    reloaded = Classifier.load(spark, str(tmp_path))
    assert reloaded == model
    assert reloaded.signature["input"].names == CHURN.features
    assert reloaded.signature["output"].names == ["probability", "prediction"]


def test_load_from_empty_directory_raises_not_found(spark, tmp_path):
    with pytest.raises(NotFoundError):
        Classifier.load(spark, str(tmp_path))


def test_score_reports_all_missing_features(spark, model):
    with pytest.raises(MissingColumnsError) as exc_info:
        model.score(
            create_dataframe(spark, "train_data", [make_customer()]).drop(
                "churn", "gender", "tenure"
            )
        )
    assert exc_info.value.columns == ["gender", "tenure"]


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_save_and_load_preserves_rare_category_indices(
    spark, awkward_dir, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("modelkeel.operators.vocabulary.COMMON_CATEGORIES", 3)
    monkeypatch.setattr(
        "modelkeel.operators.vocabulary.BROADCAST_CATEGORIES", broadcast_limit
    )
    train_df, prod_df = load_tables(spark, awkward_dir, "train_data", "prod_data")
    Preparation.fit(train_df).save(spark, str(tmp_path))
    preparation = Preparation.load(spark, str(tmp_path))
    assert max(map(len, preparation.vocabulary.common.values())) == 3

    train_rows = brute_force.read(awkward_dir, "train_data")
    prod_rows = brute_force.read(awkward_dir, "prod_data")
    vectors = brute_force.fit_encoder(brute_force.trainable(train_rows), train_rows)(
        prod_rows
    ).tolist()
    expected = [
        (record["record_id"], vector) for record, vector in zip(prod_rows, vectors)
    ]
    assert_same_rows(
        preparation.transform(prod_df).select("record_id", preparation.vector()),
        expected,
    )


def test_training_on_weighted_rows_matches_duplicated_rows(spark, awkward_dir):
    weighted_df = load_table(spark, awkward_dir, "train_data").withColumn(
        ROW_WEIGHT_COL, expr("if(partner = 'Yes', 1, 4)")
    )
    duplicated_df = weighted_df.withColumn(
        ROW_WEIGHT_COL, explode(sequence(lit(1), ROW_WEIGHT_COL))
    ).drop(ROW_WEIGHT_COL)
    weighted_model, duplicated_model = (
        Classifier.train(df, max_iter=QUICK_FIT_MAX_ITER)
        for df in (weighted_df, duplicated_df)
    )
    assert (
        weighted_model.preparation.vocabulary == duplicated_model.preparation.vocabulary
    )
    assert weighted_model.preparation.fills == approx(
        duplicated_model.preparation.fills
    )
    assert weighted_model.coefficients == approx(
        duplicated_model.coefficients, abs=2e-3
    )
    assert weighted_model.evaluate(weighted_df).first() == approx(
        weighted_model.evaluate(duplicated_df).first()
    )


@pytest.mark.parametrize("huge", ["1e200", "-1.7e308"])
def test_standardises_values_whose_squares_overflow(spark, huge):
    df = create_dataframe(
        spark,
        "train_data",
        [make_customer(totalcharges=text) for text in (huge, huge, "1", "2", " ")],
    )
    z_scores = np.array(
        Preparation.fit(df).transform(df).select("totalcharges_encoded").collect()
    )
    assert (z_scores.mean(), z_scores.std(ddof=1)) == approx((0, 1))


def test_fit_reports_columns_without_numeric_values(spark):
    df = create_dataframe(
        spark,
        "train_data",
        [make_customer(monthlycharges=float("nan"), totalcharges=" ")],
    )
    with pytest.raises(NoNumbersError) as exc_info:
        Preparation.fit(df)
    assert exc_info.value.columns == ["monthlycharges", "totalcharges"]


def test_fit_raises_when_all_rows_are_unbilled_or_unlabelled(spark):
    df = create_dataframe(
        spark,
        "train_data",
        [
            make_customer(tenure=0),
            make_customer(tenure=None),
            make_customer(churn="yes"),
        ],
    )
    with pytest.raises(NoTrainingRowsError):
        Preparation.fit(df)


def test_constant_features_and_single_class_produce_constant_model(spark, tmp_path):
    train_df = create_dataframe(
        spark, "train_data", [make_customer(monthlycharges=0.1, churn="Yes")] * 3
    )
    Classifier.train(train_df).save(spark, str(tmp_path))
    model = Classifier.load(spark, str(tmp_path))
    unseen_df = create_dataframe(
        spark, "train_data", [make_customer(monthlycharges=99.0, gender=None)]
    )
    assert (
        model.preparation.transform(unseen_df)
        .select(model.preparation.vector())
        .first()[0]
        == [1] + [0] * 18
    )
    assert model.score(unseen_df).select("probability", "prediction").first() == (
        1.0,
        "Yes",
    )


@pytest.mark.parametrize("features", [["size", "colour"], ["size"], ["colour"]])
def test_trains_with_custom_dataset_spec(spark, features):
    types = {"size": "double", "colour": "string"}
    schema = StructType.fromDDL(
        f"id bigint, {', '.join(f'{name} {types[name]}' for name in features)}, fate string"
    )
    spec = DatasetSpec(
        schema,
        "id",
        "fate",
        tuple({"size"} & set(features)),
        positive="sold",
        negative="kept",
    )
    df = spark.range(200).selectExpr(
        "id",
        "double(id) AS size",
        "if(id < 100, 'red', 'tan') AS colour",
        "if(id % 190 < 100, 'kept', 'sold') AS fate",
    )
    assert Classifier.train(df, spec).evaluate(df).first().accuracy > 0.85


def test_scoring_codegen_is_within_jit_limit_and_identical_across_models(
    spark, awkward_dir, model, capsys
):
    other_model = Classifier(
        model.preparation,
        dict(zip(model.coefficients, np.linspace(-1, 1, 19).tolist())),
        0.3,
    )
    codegen_outputs = []
    for classifier in (model, other_model):
        classifier.score(load_table(spark, awkward_dir, "prod_data")).where(
            "prediction = 'Yes'"
        ).explain("codegen")
        codegen_outputs.append(capsys.readouterr().out)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_outputs[0])))
        < JIT_METHOD_SIZE_LIMIT
    )
    assert (
        codegen_outputs[0].partition("Generated code:")[2]
        == codegen_outputs[1].partition("Generated code:")[2]
    )


def test_preparation_fit_scans_input_once(spark, small_dir):
    train_df = load_table(spark, small_dir, "train_data")
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    Preparation.fit(train_df.mapInArrow(count_rows, train_df.schema))
    assert n_read.value == train_df.count()


@pytest.mark.parametrize("features", [("contract",), ("tenure", "monthlycharges")])
def test_supports_all_categorical_or_all_numeric_features(
    spark, awkward_dir, model, features
):
    numeric_cols = tuple(name for name in features if name in CHURN.numeric)
    spec = replace(
        CHURN,
        schema=CHURN.schema_of([*features, CHURN.label]),
        numeric=numeric_cols,
        flags=(),
        nonzero=(),
    )
    actual = Preparation.fit(
        load_table(spark, awkward_dir, "train_data").where(is_trainable()), spec
    )
    assert (actual.n_rows, actual.n_positive) == (
        model.preparation.n_rows,
        model.preparation.n_positive,
    )
    assert {
        name: stats.count for name, stats in actual.moments.items()
    } == dict.fromkeys(numeric_cols, actual.n_rows)
    assert actual.vocabulary.common == {
        name: model.preparation.vocabulary.common[name] for name in spec.categorical
    }
