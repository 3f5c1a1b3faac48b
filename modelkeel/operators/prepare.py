"""Cleaning, mean imputation and scaling of raw rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, stddev_samp, when
from pyspark.sql.types import StringType

from modelkeel.errors import NoNumbersError
from modelkeel.functions.columns import nested_literal
from modelkeel.functions.numbers import to_double_sql
from modelkeel.operators.joins import LookupTable
from modelkeel.spec import CHURN, ROW_WEIGHT_COL, DatasetSpec, require_columns

# Values whose squares would overflow are scaled by this factor. It is a power of two, so no precision is lost.
_OVERFLOW_SCALE_FACTOR = 2.0**-600
_MAX_UNSCALED_VALUE = 2.0**480


@dataclass(frozen=True)
class Moments:
    """The count, mean and population standard deviation of a set of values. Moments of disjoint sets can be merged."""

    count: int = 0
    mean: float = 0.0
    spread: float = 0.0

    @staticmethod
    def aggregate(column: str) -> Column:
        """Build the aggregate expression whose result ``from_row`` parses."""
        value_sql = f"`{column}`"
        scaled_sql = f"`{column}` * {_OVERFLOW_SCALE_FACTOR}D"
        stats_sql = f"avg({value_sql}), stddev_pop({value_sql}), avg({scaled_sql}), stddev_pop({scaled_sql})"
        return expr(
            f"struct(count({value_sql}), min({value_sql}), max({value_sql}), {stats_sql})"
        )

    @classmethod
    def from_row(cls, row: Row, row_weight: int = 1) -> "Moments":
        count, min_value, max_value, mean, stddev, *scaled_stats = row
        if not count:
            return cls()
        if not math.isfinite(mean + stddev):
            mean, stddev = (stat / _OVERFLOW_SCALE_FACTOR for stat in scaled_stats)
        return cls(count * row_weight, min(max(mean, min_value), max_value), stddev)

    def to_row(self) -> tuple:
        """Return the moments as a tuple in the format ``from_row`` expects."""
        return (
            self.count,
            self.mean,
            self.mean,
            self.mean,
            self.spread,
            self.mean * _OVERFLOW_SCALE_FACTOR,
            self.spread * _OVERFLOW_SCALE_FACTOR,
        )

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of ``values``, ignoring NaNs."""
        values = values[~np.isnan(values)]
        if not len(values):
            return cls()
        scale = (
            _OVERFLOW_SCALE_FACTOR
            if np.abs(values).max() > _MAX_UNSCALED_VALUE
            else 1.0
        )
        values = values * scale
        mean = np.clip(values.mean(), values.min(), values.max())
        return cls(
            len(values),
            float(mean) / scale,
            math.sqrt(np.square(values - mean).mean()) / scale,
        )

    @classmethod
    def pool(cls, partials: Iterable["Moments"]) -> "Moments":
        partials = [part for part in partials if part.count]
        if not partials:
            return cls()
        count = sum(part.count for part in partials)
        min_mean = min(part.mean for part in partials)
        mean = min_mean + math.fsum(
            part.count / count * (part.mean - min_mean) for part in partials
        )
        weighted_deviations = (
            math.sqrt(part.count / count) * math.hypot(part.spread, part.mean - mean)
            for part in partials
        )
        return cls(count, mean, math.hypot(*weighted_deviations))

    @property
    def deviation(self) -> float:
        """The sample standard deviation, or 0 for fewer than two values."""
        return (
            self.spread * math.sqrt(self.count / (self.count - 1))
            if self.count > 1
            else 0.0
        )

    def standardize(self, value: Column) -> Column:
        """Return the z-score (value - mean) / deviation, or 0 if the deviation is 0. Nulls are preserved."""
        return (
            (value - self.mean) / self.deviation
            if self.deviation
            else when(value.isNotNull(), 0.0)
        )


def clamped_mean(column: str) -> Column:
    """Return the mean clamped to [min, max], so that the mean of a constant column is exact."""
    return expr(f"least(max(`{column}`), greatest(min(`{column}`), avg(`{column}`)))")


def ensure_row_weights(rows: DataFrame) -> DataFrame:
    return (
        rows
        if ROW_WEIGHT_COL in rows.columns
        else rows.withColumn(ROW_WEIGHT_COL, lit(1))
    )


def cast_to_double(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double, with null for missing values."""
    schema = require_columns(rows, columns).schema
    return rows.withColumns(
        {name: expr(to_double_sql(schema[name])) for name in columns}
    )


def flag_sql(column: str) -> str:
    """Return SQL that maps 1 to Yes and anything else, including null, to No."""
    return f"if(`{column}` = 1, 'Yes', 'No')"


def cast_flags_to_string(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns({name: expr(flag_sql(name)) for name in columns})


def get_string_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name for name in columns if isinstance(rows.schema[name].dataType, StringType)
    ]


def unpivot_numeric_features(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and feature, with ``id_cols``, ``feature_no`` and ``value`` (null if missing)."""
    values_sql = ", ".join(f"`{name}`" for name in features)
    return cast_to_double(rows, features).select(
        *id_cols, expr(f"posexplode(array({values_sql})) AS (feature_no, value)")
    )


def unpivot_categorical_features(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and feature, with ``id_cols``, ``feature_no`` and ``category`` as a string."""
    categories_sql = ", ".join(f"string(`{name}`)" for name in features)
    exploded = expr(
        f"posexplode(CAST(array({categories_sql}) AS array<string>)) AS (feature_no, category)"
    )
    return require_columns(rows, features).select(*id_cols, exploded)


def with_feature_names(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``feature_no`` with the ``feature`` name. Apply after aggregating: grouping by index is twice as fast."""
    feature_name = nested_literal(list(features), "array<string>")[col("feature_no")]
    return rows.withColumn("feature_no", feature_name).withColumnRenamed(
        "feature_no", "feature"
    )


def is_labelled(spec: DatasetSpec = CHURN) -> Column:
    return isnotnull(spec.label) & col(spec.label).isin(spec.positive, spec.negative)


def is_positive(spec: DatasetSpec = CHURN) -> Column:
    return col(spec.label) == spec.positive


def has_nonzero_values(spec: DatasetSpec = CHURN) -> Column:
    """Check that none of the spec's ``nonzero`` columns is null or 0. For churn, this means the customer was billed."""
    return expr(
        " AND ".join(f"`{name}` IS NOT NULL AND `{name}` != 0" for name in spec.nonzero)
        or "true"
    )


def is_trainable(spec: DatasetSpec = CHURN) -> Column:
    return has_nonzero_values(spec) & is_labelled(spec)


def compute_column_moments(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, Moments]:
    """Compute the moments of each column's non-missing values in a single pass."""
    column_stats = (
        cast_to_double(rows, columns).agg(*map(Moments.aggregate, columns)).first()
    )
    return {name: Moments.from_row(stats) for name, stats in zip(columns, column_stats)}


def standardize(rows: DataFrame, column_moments: Mapping[str, Moments]) -> DataFrame:
    """Add a z-score column ``z_<name>`` for each column in ``column_moments``."""
    return rows.withColumns(
        {
            f"z_{name}": moments.standardize(expr(to_double_sql(rows.schema[name])))
            for name, moments in column_moments.items()
        }
    )


def impute_with_means(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and impute missing values with the mean. Raise if a column has no numeric values."""
    moments = compute_column_moments(rows, columns)
    if empty_cols := [name for name in columns if not moments[name].count]:
        raise NoNumbersError(empty_cols)
    return cast_to_double(rows, columns).fillna(
        {name: moments[name].mean for name in columns}
    )


def impute_with_group_means(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Cast ``columns`` to double and impute missing values with the group mean, if the group has one."""
    numeric_df = cast_to_double(rows, columns)
    means_df = numeric_df.groupBy(*keys).agg(
        *[clamped_mean(name).alias(f"_mean_{name}") for name in columns]
    )
    imputed_cols = {name: coalesce(name, f"_mean_{name}") for name in columns}
    return (
        LookupTable(means_df)
        .join(numeric_df, keys)
        .withColumns(imputed_cols)
        .select(*rows.columns)
    )


def clean_for_training(rows: DataFrame, spec: DatasetSpec = CHURN) -> DataFrame:
    """Return the features and label of the rows that pass ``has_nonzero_values``, with flags cast to strings.

    Numeric columns stored as strings are parsed and imputed with means computed before filtering.
    """
    rows = require_columns(rows, spec.required).select(*spec.required)
    if string_cols := get_string_columns(rows, spec.numeric):
        rows = impute_with_means(rows, string_cols)
    return cast_flags_to_string(rows.where(has_nonzero_values(spec)), spec.flags)


def profile_numeric_features(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the row count, missing count, mean, sample standard deviation, min and max per group and feature."""
    return (
        unpivot_numeric_features(rows, features, keys)
        .groupBy(*keys, "feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            expr("count_if(value IS NULL) AS n_missing"),
            clamped_mean("value").alias("mean_value"),
            stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .transform(with_feature_names, features)
    )
