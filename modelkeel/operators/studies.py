"""Studies that fit multiple models: cross-validation, hyperparameter tuning, backtesting and multivariate drift.

All models in a study derive their preprocessing from one shared set of statistics. Studies with one model per batch
also share each optimiser pass, so the number of Spark jobs does not grow with the number of batches.
"""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, pmod, when, xxhash64
from pyspark.sql.types import ArrayType, StructType

from modelkeel.errors import NoNumbersError, NoTrainingRowsError, SingleClassError
from modelkeel.functions.columns import nested_literal
from modelkeel.operators.blocks import Blocks, BlockStatistics
from modelkeel.operators.evaluation import roc_auc, filter_valid_labels
from modelkeel.operators.features import FeatureStatistics, Preparation
from modelkeel.operators.joint_fit import OUTCOMES_SCHEMA, FitTask, fit_and_test
from modelkeel.operators.model import (
    Classifier,
    predict_log_odds_per_model,
    build_training_examples,
)
from modelkeel.operators.prepare import is_labelled, is_positive, is_trainable
from modelkeel.session import map_concurrently
from modelkeel.sources.workspace import create_local_df, materialize
from modelkeel.spec import CHURN, SLICE_COL, DatasetSpec

# Approximate maximum number of scores that one task computes or ranks in a study with one model per batch.
SCORES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Candidate:
    """A fitted model and its evaluation results on the labelled test rows."""

    model: Classifier
    n_tested: int
    roc_auc: float


def cross_validate(
    df: DataFrame, spec: DatasetSpec = CHURN, folds: int = 5
) -> DataFrame:
    """Return an out-of-fold prediction and the ``fold`` for each trainable row with a non-null ID.

    Folds are assigned by hashing the ID, so all rows for a customer are held out together. Missing values are imputed
    with means computed over all rows.
    """
    entity_id = col(spec.id_column)
    fold = when(
        entity_id.isNotNull(), pmod(xxhash64(entity_id), lit(folds)).cast("int")
    ).otherwise(-1)
    folds_df = materialize(df.withColumn(SLICE_COL, fold), "folds", [SLICE_COL])
    train_folds = [
        [i for i in range(folds) if i != held_out] for held_out in range(folds)
    ]
    statistics = FeatureStatistics(folds_df, spec, train_folds)
    trainable = folds_df.where(is_trainable(spec))

    def score_fold(held_out: int) -> DataFrame:
        preparation = statistics.preparation(held_out, fill_from_all_slices=True)
        examples = build_training_examples(
            preparation, trainable.where(col(SLICE_COL).isin(train_folds[held_out]))
        )
        return Classifier.fit(preparation, examples).score(
            trainable.where(col(SLICE_COL) == held_out)
        )

    fold_predictions = map_concurrently(df.sparkSession, score_fold, range(folds))
    return reduce(DataFrame.unionByName, fold_predictions).withColumnRenamed(
        SLICE_COL, "fold"
    )


def evaluate_hyperparameters(
    train_df: DataFrame,
    test_df: DataFrame,
    param_grid: Sequence[Mapping[str, float]],
    spec: DatasetSpec = CHURN,
) -> list[Candidate]:
    """Fit one model per set of ``Classifier.fit`` arguments in ``param_grid``, and evaluate them all in one pass."""
    preparation = Preparation.fit(train_df, spec)
    if preparation.n_positive in (0, preparation.n_rows):
        raise SingleClassError("the training rows do not hold both labels")
    examples = materialize(
        build_training_examples(preparation, train_df.where(is_trainable(spec))),
        "examples",
    )
    models = map_concurrently(
        train_df.sparkSession,
        lambda params: Classifier.fit(preparation, examples, **params),
        param_grid,
    )

    predictions = predict_log_odds_per_model(models, filter_valid_labels(test_df, spec))
    auc_rows = sorted(roc_auc(predictions, ["model_no"], "log_odds").collect())
    if not auc_rows or auc_rows[0].roc_auc is None:
        raise SingleClassError("the test rows do not hold both labels")
    return [
        Candidate(model, row.n_yes + row.n_no, row.roc_auc)
        for model, row in zip(models, auc_rows)
    ]


def backtest(
    base_df: DataFrame, df: DataFrame, batch: str, spec: DatasetSpec = CHURN
) -> DataFrame:
    """Return ``n_trained``, ``n_tested`` and ``roc_auc`` per batch, using a model trained on all earlier data."""
    history = _BatchHistory(base_df, df, batch, spec, spec.required)
    label = when(is_labelled(spec), is_positive(spec))
    auc_df = history.test_each(
        lambda batch_no: (range(batch_no), [batch_no]), is_trainable(spec), label
    )
    return auc_df.selectExpr(batch, "n_trained", "n_tested", "roc_auc")


def compute_batch_separability(
    base_df: DataFrame,
    df: DataFrame,
    batch: str,
    spec: DatasetSpec = CHURN,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a classifier to distinguish each batch from the baseline, and return both row counts and its ``roc_auc``.

    An AUC near 0.5 indicates no drift in the joint feature distribution. The dataset's label is not used.
    """
    history = _BatchHistory(base_df, df, batch, spec, spec.features)
    auc_df = history.test_each(
        lambda batch_no: ([0, batch_no], [0, batch_no]),
        lit(True),
        col(SLICE_COL) > 0,
        penalty,
    )
    return auc_df.selectExpr(
        batch, "n_no AS base_rows", "n_yes AS batch_rows", "roc_auc"
    )


class _BatchHistory:
    """A baseline and its subsequent batches. The baseline is slice 0, and batches are numbered from 1 in sort order."""

    def __init__(
        self,
        base_df: DataFrame,
        df: DataFrame,
        batch: str,
        spec: DatasetSpec,
        columns: Sequence[str],
    ):
        self._spec, self._batch = spec, df.schema[batch]
        self._batches = sorted(
            row[batch] for row in df.select(batch).distinct().collect()
        )
        batch_ids = nested_literal(list(map(str, self._batches)), "array<string>").cast(
            ArrayType(self._batch.dataType)
        )
        self._rows = base_df.select(*columns, lit(0).alias(SLICE_COL)).unionByName(
            df.select(
                *columns,
                array_position(batch_ids, col(batch)).cast("int").alias(SLICE_COL),
            )
        )

    def test_each(
        self,
        get_slices: Callable[[int], tuple[Collection[int], Collection[int]]],
        trainable: Column,
        label: Column,
        penalty: float = 0.0,
    ) -> DataFrame:
        """Fit and evaluate one model per batch, on the (train, test) slices returned by ``get_slices(batch_no)``.

        Return the batch, ``n_trained``, ``n_tested`` and the columns from ``roc_auc``. If there is no usable training
        data for a batch, ``n_trained`` is 0 and the AUC is null.
        """
        spark = self._rows.sparkSession
        batch_numbers = range(1, len(self._batches) + 1)
        training_sets = [get_slices(batch_no)[0] for batch_no in batch_numbers]
        blocks = Blocks.pack(self._rows, self._spec, trainable, label)
        statistics = BlockStatistics(blocks, training_sets)
        tasks = {}
        for batch_no in batch_numbers:
            with suppress(NoNumbersError, NoTrainingRowsError):
                tasks[batch_no] = FitTask(
                    statistics.preparation(batch_no - 1), *get_slices(batch_no)
                )

        n_scores = sum(
            blocks.sizes.get(slice_no, 0)
            for batch_no in batch_numbers
            for slice_no in get_slices(batch_no)[1]
        )
        n_partitions = max(
            math.ceil(n_scores / SCORES_PER_TASK), spark.sparkContext.defaultParallelism
        )
        predictions = [create_local_df(spark, [], OUTCOMES_SCHEMA)]
        if tasks:
            predictions.append(fit_and_test(blocks, tasks, n_partitions, penalty))
        for batch_no in set(batch_numbers) - tasks.keys():
            test_df = (
                blocks.read()
                .where(col(SLICE_COL).isin(*get_slices(batch_no)[1]))
                .dropna(subset="actual")
            )
            predictions.append(
                test_df.select(lit(batch_no), "actual", lit(0.0), "size")
            )
        auc_df = roc_auc(
            reduce(DataFrame.union, predictions), ["model_no"], "log_odds", n_partitions
        )

        train_sizes = [
            tasks[batch_no].preparation.n_rows if batch_no in tasks else 0
            for batch_no in batch_numbers
        ]
        schema = StructType(
            [self._batch, *StructType.fromDDL("model_no int, n_trained bigint")]
        )
        return (
            create_local_df(
                spark, zip(self._batches, batch_numbers, train_sizes), schema
            )
            .join(auc_df, "model_no", "left")
            .fillna({"n_yes": 0, "n_no": 0})
            .withColumns(
                {
                    "n_tested": expr("n_yes + n_no"),
                    "roc_auc": expr("if(n_trained > 0, roc_auc, NULL)"),
                }
            )
        )
