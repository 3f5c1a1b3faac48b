"""Logistic regression classifier on prepared features, fitted with MLlib or, equivalently, on packed rows."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from modelkeel.functions.columns import nested_literal, evaluate_once, parameter_columns
from modelkeel.operators.blocks import Block, Blocks, EncodedBlocks, map_blocks
from modelkeel.operators.descent import fit_weights
from modelkeel.operators.evaluation import filter_valid_predictions, quality
from modelkeel.operators.features import Preparation
from modelkeel.operators.prepare import (
    is_positive,
    is_trainable,
    ensure_row_weights,
    with_feature_names,
)
from modelkeel.operators.vocabulary import encoded
from modelkeel.sources.files import VersionedDocument
from modelkeel.spec import CHURN, ROW_WEIGHT_COL, DatasetSpec

# Iteration limits: a low one for scheduled training runs, and one high enough for the optimiser to converge first.
QUICK_FIT_MAX_ITER = 2
CONVERGED_FIT_MAX_ITER = 500

# MLlib caches about 170 bytes per row, and one file split may hold all rows. Larger datasets are packed instead.
MOST_CACHED_ROWS = 2_000_000

_OUTPUT_SCHEMA = StructType(
    [StructField("probability", DoubleType()), StructField("prediction", StringType())]
)


def build_training_examples(
    preparation: Preparation, df: DataFrame, positive_condition: Column | None = None
) -> DataFrame:
    """Convert raw rows to weighted, labelled vectors for MLlib. By default the spec defines the positive class."""
    label = (
        is_positive(preparation.spec)
        if positive_condition is None
        else positive_condition
    )
    features = array_to_vector(preparation.vector()).alias("features")
    return preparation.transform(ensure_row_weights(df)).select(
        features, label.cast("double").alias("label"), ROW_WEIGHT_COL
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted feature preparation and the model coefficients, used together to score raw rows.

    Scoring is a plain column expression, so it compiles into the stage that reads the rows.
    """

    preparation: Preparation
    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def train(
        cls,
        df: DataFrame,
        spec: DatasetSpec = CHURN,
        max_iter: int = CONVERGED_FIT_MAX_ITER,
    ) -> "Classifier":
        """Fit the feature preparation and the model on the trainable rows of ``df``."""
        preparation = Preparation.fit(df, spec)
        if preparation.n_rows > MOST_CACHED_ROWS:
            return cls.fit_packed(
                preparation,
                EncodedBlocks(Blocks.pack(df, spec), [preparation]),
                max_iter,
            )
        return cls.fit(
            preparation,
            build_training_examples(preparation, df.where(is_trainable(spec))),
            max_iter,
        )

    @classmethod
    def fit(
        cls,
        preparation: Preparation,
        examples_df: DataFrame,
        max_iter: int = CONVERGED_FIT_MAX_ITER,
        penalty: float = 0.0,
    ) -> "Classifier":
        """Minimise the mean log loss plus ``penalty / 2`` times the squared L2 norm of the standardized coefficients."""
        estimator = LogisticRegression(
            family="binomial",
            weightCol=ROW_WEIGHT_COL,
            maxIter=max_iter,
            regParam=penalty,
        )
        model = estimator.fit(examples_df)
        return cls(
            preparation,
            dict(zip(preparation.order, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    @classmethod
    def fit_packed(
        cls,
        preparation: Preparation,
        examples: EncodedBlocks,
        max_iter: int = CONVERGED_FIT_MAX_ITER,
    ) -> "Classifier":
        """Like ``fit``, but on the trainable packed rows and without regularization or caching."""
        *coefficients, intercept = fit_weights(examples, preparation, max_iter).tolist()
        return cls(preparation, dict(zip(preparation.order, coefficients)), intercept)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``probability`` and ``prediction`` to raw rows, or raise an error listing missing features."""
        spec = self.preparation.spec
        return (
            predict_log_odds_per_model([self], df)
            .drop("model_no")
            .withColumn("probability", expr("1 / (1 + exp(-log_odds))"))
            .withColumn(
                "prediction",
                when(expr("probability > 0.5D"), spec.positive).otherwise(
                    spec.negative
                ),
            )
        )

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Return one row with the evaluation metrics and mean ``log_loss`` for the labelled rows of ``df``."""
        loss_sql = (
            "greatest(if(actual, -log_odds, log_odds), 0) + log1p(exp(-abs(log_odds)))"
        )
        log_loss = expr(
            f"try_divide(sum({ROW_WEIGHT_COL} * ({loss_sql})), sum({ROW_WEIGHT_COL})) AS log_loss"
        )
        metrics_df = quality(
            filter_valid_predictions(self.score(df), self.preparation.spec),
            also=[log_loss],
        )
        return metrics_df.selectExpr("* EXCEPT (log_loss)", "log_loss")

    def evaluate_packed(self, examples: EncodedBlocks) -> DataFrame:
        """Like ``evaluate``, but on the examples passed to ``fit_packed``."""
        (encoder,), intercept = examples.encoders, self.intercept
        coefficients = np.array(
            [self.coefficients[name] for name in self.preparation.order]
        )

        def compute_confusion_matrix(
            blocks: Iterator[Block],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(4, np.int64)
            losses = np.zeros(4)
            for block in blocks:
                log_odds = intercept + coefficients @ encoder.features(block)[:-1]
                with np.errstate(over="ignore"):
                    cell_indices = 2 * block.actual + (
                        1 / (1 + np.exp(-log_odds)) > 0.5
                    )
                counts += block.copies * np.bincount(cell_indices, minlength=4)
                losses += block.copies * np.bincount(
                    cell_indices,
                    np.logaddexp(0, -log_odds if block.actual else log_odds),
                    4,
                )
            actual, predicted = np.indices((2, 2)).reshape(2, 4) == 1
            yield pa.record_batch(
                {
                    "actual": actual,
                    "predicted": predicted,
                    ROW_WEIGHT_COL: counts,
                    "loss": losses,
                }
            )

        schema = (
            f"actual boolean, predicted boolean, {ROW_WEIGHT_COL} bigint, loss double"
        )
        log_loss = expr(f"try_divide(sum(loss), sum({ROW_WEIGHT_COL})) AS log_loss")
        metrics_df = quality(
            map_blocks(examples.trainable, compute_confusion_matrix, schema),
            also=[log_loss],
        )
        return metrics_df.selectExpr("* EXCEPT (log_loss)", "log_loss")

    def explain_shift(
        self, baseline_df: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Return each encoded feature's ``mean_shift`` and the resulting ``log_odds_shift`` per group of ``df``.

        The model is linear, so a group's shifts sum to the change in its mean log-odds relative to ``baseline_df``.
        """
        features = list(self.coefficients)
        means = expr(
            f"array({', '.join(f'avg(`{encoded(name)}`)' for name in features)}) AS means"
        )
        baseline_means = (
            self.preparation.transform(baseline_df).agg(means).first().means
        )

        def lookup_by_feature(values: list[float]) -> Column:
            return nested_literal(values, "array<double>")[col("feature_no")]

        return (
            self.preparation.transform(df)
            .groupBy(*keys)
            .agg(count("*").alias("n_rows"), means)
            .selectExpr(*keys, "posexplode(means) AS (feature_no, mean)", "n_rows")
            .withColumn("mean_shift", col("mean") - lookup_by_feature(baseline_means))
            .withColumn(
                "log_odds_shift",
                col("mean_shift") * lookup_by_feature(list(self.coefficients.values())),
            )
            .drop("mean")
            .transform(with_feature_names, features)
        )

    @property
    def signature(self) -> dict[str, StructType]:
        spec = self.preparation.spec
        return {"input": spec.schema_of(spec.features), "output": _OUTPUT_SCHEMA}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the feature preparation, coefficients and signature atomically."""
        document = {
            "preparation": self.preparation.to_document(path),
            "coefficients": self.coefficients,
            "intercept": self.intercept,
            "signature": {
                direction: schema.jsonValue()
                for direction, schema in self.signature.items()
            },
        }
        VersionedDocument(spark, path).write(document)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        document = VersionedDocument(spark, path).read()
        preparation = Preparation.from_document(spark, document["preparation"], path)
        return cls(preparation, document["coefficients"], document["intercept"])


def predict_log_odds_per_model(
    models: Sequence[Classifier], df: DataFrame
) -> DataFrame:
    """Return each raw row once per model, with ``model_no`` and ``log_odds``. All models must share one preparation."""
    preparation = models[0].preparation
    weight_cols = {name: f"_weight_{name}" for name in preparation.order}
    model_params = [
        {"model_no": i, "_intercept": model.intercept}
        | {weight_cols[name]: model.coefficients[name] for name in weight_cols}
        for i, model in enumerate(models)
    ]
    log_odds_sql = " + ".join(
        [
            "_intercept",
            *(
                f"`{weight_col}` * `{encoded(name)}`"
                for name, weight_col in weight_cols.items()
            ),
        ]
    )
    return (
        preparation.transform(df)
        .select("*", parameter_columns(*model_params))
        .withColumn("log_odds", evaluate_once(expr(log_odds_sql)))
        .drop("_intercept", *weight_cols.values(), *map(encoded, weight_cols))
    )
