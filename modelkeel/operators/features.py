"""Feature preprocessing: encode raw rows as numeric features.

Categories are indexed by their frequency in the training rows; null and unseen categories share the next index.
Numeric features are imputed with the mean over all input rows, then standardized using training statistics.
The results match MLlib's ``StringIndexer``, ``Imputer`` and ``StandardScaler`` but require fewer passes.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from modelkeel.errors import NoNumbersError, NoTrainingRowsError
from modelkeel.functions.columns import parameter_columns
from modelkeel.functions.numbers import to_double_sql
from modelkeel.operators.prepare import (
    Moments,
    unpivot_categorical_features,
    is_positive,
    is_trainable,
    ensure_row_weights,
    cast_flags_to_string,
    cast_to_double,
)
from modelkeel.operators.vocabulary import Vocabulary, encoded, fit_vocabularies
from modelkeel.session import run_concurrently
from modelkeel.sources.files import VersionedDocument
from modelkeel.sources.workspace import materialize
from modelkeel.spec import (
    CHURN,
    ROW_WEIGHT_COL,
    SLICE_COL,
    DatasetSpec,
    require_columns,
)


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: imputation values, scaling statistics and the category vocabulary."""

    spec: DatasetSpec
    n_rows: int
    n_positive: int
    fills: Mapping[str, float]
    moments: Mapping[str, Moments]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, spec: DatasetSpec = CHURN) -> "Preparation":
        """Fit on the trainable rows of ``df``. Imputation means use all rows."""
        return FeatureStatistics(
            df.withColumn(SLICE_COL, lit(0)), spec, [[0]]
        ).preparation(0)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add an ``encoded(feature)`` column for each feature. Preserves all rows; encoded values are never null."""
        schema = require_columns(df, self.spec.features).schema
        params, numeric_exprs = {}, []
        for name, fill in self.fills.items():
            moments = self.moments[name]
            params |= {
                f"_fill_{name}": fill,
                f"_mean_{name}": moments.mean,
                f"_deviation_{name}": moments.deviation,
            }
            scaled = f"(coalesce({to_double_sql(schema[name])}, `_fill_{name}`) - `_mean_{name}`) / `_deviation_{name}`"
            numeric_exprs.append(
                f"{scaled if moments.deviation else '0D'} AS `{encoded(name)}`"
            )
        indexed_df = self.vocabulary.with_ranks(df)
        return (
            indexed_df.select("*", parameter_columns(params))
            .selectExpr("*", *numeric_exprs)
            .drop(*params)
        )

    @property
    def order(self) -> list[str]:
        """Feature names in vector order: categorical, then numeric."""
        return [*self.spec.categorical, *self.spec.numeric]

    def vector(self) -> Column:
        """Assemble the encoded columns into a single array column."""
        return expr(
            f"array({', '.join(f'double(`{encoded(name)}`)' for name in self.order)})"
        )

    def label_index(self) -> Column:
        """Encode the majority training label as 0 and the other as 1, breaking ties by ascending code point."""
        counts = {
            self.spec.positive: self.n_positive,
            self.spec.negative: self.n_rows - self.n_positive,
        }
        return (col(self.spec.label) != max(sorted(counts), key=counts.get)).cast("int")

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the fitted state as the next revision at ``location``."""
        VersionedDocument(spark, location).write(self.to_document(location))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Preparation":
        return cls.from_document(
            spark, VersionedDocument(spark, location).read(), location
        )

    def to_document(self, location: str) -> dict:
        """Serialize to a JSON-compatible dict. Data too large to inline is written to a table under ``location``."""
        return {
            "spec": self.spec.to_document(),
            "n_rows": self.n_rows,
            "n_positive": self.n_positive,
            "fills": self.fills,
            "moments": {
                name: asdict(moments) for name, moments in self.moments.items()
            },
            "vocabulary": self.vocabulary.to_document(location),
        }

    @classmethod
    def from_document(
        cls, spark: SparkSession, document: dict, location: str
    ) -> "Preparation":
        return cls(
            spec=DatasetSpec.from_document(document["spec"]),
            n_rows=document["n_rows"],
            n_positive=document["n_positive"],
            fills=document["fills"],
            moments={
                name: Moments(**values) for name, values in document["moments"].items()
            },
            vocabulary=Vocabulary.from_document(
                spark, document["vocabulary"], location
            ),
        )


class FeatureStatistics:
    """Fits preprocessing for multiple models with overlapping training sets in a single scan.

    Each row has a small integer in ``SLICE_COL``, such as a fold or batch index, and ``training_sets`` lists
    the slices each model trains on. By default, the spec determines which rows are trainable and which are
    positive.
    """

    def __init__(
        self,
        df: DataFrame,
        spec: DatasetSpec,
        training_sets: Sequence[Collection[int]],
        trainable: Column | None = None,
        positive: Column | None = None,
    ):
        require_columns(
            df, spec.required if positive is None else spec.features, "training set"
        )
        df = ensure_row_weights(df).withColumns(
            {
                "trainable": is_trainable(spec) if trainable is None else trainable,
                "positive": is_positive(spec) if positive is None else positive,
            }
        )
        stats_df = materialize(_aggregate_feature_stats(df, spec), "feature-tallies")
        numeric_df = stats_df.where(col("feature_no") >= len(spec.categorical))
        self._learn(numeric_df, stats_df.where("trainable"), spec, training_sets)

    def _learn(
        self,
        numeric_df: DataFrame,
        counts_df: DataFrame,
        spec: DatasetSpec,
        training_sets: Sequence[Collection[int]],
    ) -> None:
        """Collect numeric statistics for all rows and fit vocabularies from the trainable rows' category counts."""
        self._spec, self._training_sets = spec, training_sets
        self._cells, self._vocabularies = run_concurrently(
            numeric_df.sparkSession,
            numeric_df.collect,
            lambda: fit_vocabularies(counts_df, spec, training_sets),
        )

    def preparation(
        self, model_idx: int, fill_from_all_slices: bool = False
    ) -> Preparation:
        """Build the ``Preparation`` for ``training_sets[model_idx]``, imputing means from its slices or from all rows."""
        slice_stats = [
            row
            for row in self._cells
            if row[SLICE_COL] in self._training_sets[model_idx]
        ]
        train_stats = [row for row in slice_stats if row.trainable]
        count_stats = [
            row for row in train_stats if row.feature_no == len(self._spec.categorical)
        ]
        n_rows = sum(row.n_rows for row in count_stats)

        fill_stats = {
            name: self._pooled(
                self._cells if fill_from_all_slices else slice_stats, name
            )
            for name in self._spec.numeric
        }
        if empty_features := [
            name for name, moments in fill_stats.items() if not moments.count
        ]:
            raise NoNumbersError(empty_features)
        if not n_rows:
            raise NoTrainingRowsError("no row is both labelled and established")

        def compute_imputed_moments(name: str) -> Moments:
            observed = self._pooled(train_stats, name)
            return Moments.pool(
                [observed, Moments(n_rows - observed.count, fill_stats[name].mean)]
            )

        return Preparation(
            spec=self._spec,
            n_rows=n_rows,
            n_positive=sum(row.n_positive for row in count_stats),
            fills={name: moments.mean for name, moments in fill_stats.items()},
            moments={name: compute_imputed_moments(name) for name in fill_stats},
            vocabulary=self._vocabularies[model_idx],
        )

    def _pooled(self, stats: Sequence[Row], feature: str) -> Moments:
        feature_idx = len(self._spec.categorical) + self._spec.numeric.index(feature)
        feature_stats = (row for row in stats if row.feature_no == feature_idx)
        return Moments.pool(
            Moments.from_row(row.moments, row[ROW_WEIGHT_COL]) for row in feature_stats
        )


def _aggregate_feature_stats(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and ``moments`` per slice, ``trainable``, ``feature_no`` and ``category``.

    Numeric features are indexed after categorical ones. Their category is null, so each yields only a few rows per
    slice. The first numeric index also provides the row count, so it is emitted even without numeric features.
    """
    keys = [SLICE_COL, "trainable", ROW_WEIGHT_COL]
    placeholder_cols = ["_no_category"] * max(len(spec.numeric), 1)
    typed_df = cast_flags_to_string(
        cast_to_double(df, spec.numeric), spec.flags
    ).withColumn("_no_category", lit(None))
    long_df = unpivot_categorical_features(
        typed_df,
        [*spec.categorical, *placeholder_cols],
        [*keys, "positive", *spec.numeric],
    )
    indexed_features = enumerate(spec.numeric, len(spec.categorical))
    value_exprs = [
        when(col("feature_no") == idx, col(f"`{name}`"))
        for idx, name in indexed_features
    ]
    return (
        long_df.withColumn("_value", coalesce(*value_exprs, lit(None).cast("double")))
        .groupBy(*keys, "feature_no", "category")
        .agg(
            expr(f"sum({ROW_WEIGHT_COL}) AS n_rows"),
            expr(f"sum(if(positive, {ROW_WEIGHT_COL}, 0)) AS n_positive"),
            Moments.aggregate("_value").alias("moments"),
        )
    )
