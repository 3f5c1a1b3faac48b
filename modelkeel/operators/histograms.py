"""Equal-width histograms of numeric features, with missing values imputed using each dataset's own mean.

Imputation needs no extra pass: all missing values fall in the mean's bucket, so they are counted and added to it
afterwards. The partial aggregates can therefore be merged across days and batches, or kept as streaming state.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr

from modelkeel.functions.columns import nested_literal
from modelkeel.functions.stability import BUCKETS, EPSILON, bucket_index
from modelkeel.operators.prepare import (
    unpivot_numeric_features,
    ensure_row_weights,
    cast_to_double,
)
from modelkeel.spec import ROW_WEIGHT_COL

# Lower and upper bounds of a feature's histogram. Both are None if its baseline has no numeric values.
ValueRange = tuple[float | None, float | None]


def compute_min_max(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and arrays of feature minimums (``lows``) and maximums (``highs``) per group."""
    lows, highs = (array(*map(agg_func, features)) for agg_func in (F.min, F.max))
    agg_exprs = count("*").alias("n_rows"), lows.alias("lows"), highs.alias("highs")
    return cast_to_double(df, features).groupBy(*keys).agg(*agg_exprs)


def collect_value_ranges(
    df: DataFrame, features: Sequence[str]
) -> dict[str, ValueRange]:
    bounds = compute_min_max(df, features).first()
    return dict(zip(features, zip(bounds.lows, bounds.highs)))


def tally(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    buckets: int = BUCKETS,
) -> DataFrame:
    """Count rows per group, ``feature_no`` and ``slot``. ``df`` must have ``lows`` and ``highs`` and may be streaming.

    ``slot`` is the bucket index: -1 for underflow, ``buckets`` for overflow and null if the value cannot be bucketed.
    Each output row also includes the statistics needed to compute the mean.
    """
    agg_exprs = [
        "max(lo) AS lo",
        "max(hi) AS hi",
        f"sum({ROW_WEIGHT_COL}) AS n_rows",
        f"sum(if(value IS NULL, 0, {ROW_WEIGHT_COL})) AS n_values",
        f"sum(value * {ROW_WEIGHT_COL}) AS total",
        "min(value) AS smallest",
        "max(value) AS largest",
    ]
    return (
        unpivot_numeric_features(
            ensure_row_weights(df), features, [*keys, ROW_WEIGHT_COL, "lows", "highs"]
        )
        .selectExpr("*", "lows[feature_no] AS lo", "highs[feature_no] AS hi")
        .groupBy(*keys, "feature_no", bucket_index("value", buckets).alias("slot"))
        .agg(*map(expr, agg_exprs))
    )


def tally_in_ranges(
    df: DataFrame,
    ranges: Mapping[str, ValueRange],
    keys: Sequence[str] = (),
    buckets: int = BUCKETS,
) -> DataFrame:
    """Run ``tally`` with a fixed value range for each feature."""
    lows, highs = (
        nested_literal(bounds, "array<double>") for bounds in zip(*ranges.values())
    )
    return tally(
        df.withColumns({"lows": lows, "highs": highs}), list(ranges), keys, buckets
    )


def densify_bucket_counts(
    stats_df: DataFrame,
    keys: Sequence[str],
    buckets: int = BUCKETS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Merge ``tally`` output per group and feature into ``counts``, ``n_missing``, ``n_below`` and ``n_above``."""
    counts_sql = ", ".join(
        f"sum(if(slot = {slot}, n_rows, 0))" for slot in range(-1, buckets + 1)
    )
    agg_exprs = [
        "sum(n_rows) AS n_rows",
        "sum(n_rows - n_values) AS n_missing",
        "least(max(largest), greatest(min(smallest), try_divide(sum(total), sum(n_values)))) AS mean",
        f"array({counts_sql}) AS slots",
    ]
    return (
        stats_df.groupBy(*keys, "feature_no", "lo", "hi")
        .agg(*map(expr, agg_exprs), *also)
        .withColumn("mean_slot", bucket_index("mean", buckets))
        .selectExpr(
            "*",
            "transform(slots, (n, place) -> n + if(place - 1 = mean_slot, n_missing, 0)) AS filled",
        )
        .selectExpr(
            "* EXCEPT (slots, mean_slot, filled)",
            "filled[0] AS n_below",
            f"slice(filled, 2, {buckets}) AS counts",
            f"filled[{buckets + 1}] AS n_above",
        )
    )


@dataclass(frozen=True)
class Histogram:
    """The bucket counts of one feature over a whole dataset."""

    span: ValueRange
    counts: tuple[int, ...]

    @classmethod
    def pool(
        cls, value_range: ValueRange, stats: Sequence[Row], buckets: int = BUCKETS
    ) -> "Histogram":
        """Merge a feature's bucket counts and impute missing values, as ``densify_bucket_counts`` does per group."""
        bucketed = [row for row in stats if row.slot is not None]
        counts = Counter()
        for row in bucketed:
            counts[row.slot] += row.n_rows
        if n_values := counts.total():
            mean = sum(row.total for row in bucketed) / n_values
            mean = min(
                max(row.largest for row in bucketed),
                max(min(row.smallest for row in bucketed), mean),
            )
            lo, hi = value_range
            if lo <= mean <= hi:
                width = (hi - lo) / buckets
                n_missing = sum(row.n_rows for row in stats) - n_values
                counts[
                    int(min(buckets - 1, (mean - lo) / width)) if width else 0
                ] += n_missing
        return cls(value_range, tuple(counts[bucket] for bucket in range(buckets)))

    def psi(self, other: "Histogram") -> float | None:
        """Return the population stability index against ``other``, or None if either histogram is empty."""
        total = sum(self.counts)
        other_total = sum(other.counts)
        if not total or not other_total:
            return None
        proportions = (
            (n / total, other_n / other_total)
            for n, other_n in zip(self.counts, other.counts)
        )
        return sum(
            (q - p) * math.log((q + EPSILON) / (p + EPSILON)) for p, q in proportions
        )


def merge_histograms(
    stats: Sequence[Row], ranges: Mapping[str, ValueRange], buckets: int = BUCKETS
) -> dict[str, Histogram]:
    """Build a histogram for each feature from the collected output of ``tally_in_ranges``."""
    return {
        feature: Histogram.pool(
            value_range,
            [row for row in stats if row.feature_no == feature_idx],
            buckets,
        )
        for feature_idx, (feature, value_range) in enumerate(ranges.items())
    }


def compute_histograms(
    df: DataFrame, ranges: Mapping[str, ValueRange], buckets: int = BUCKETS
) -> dict[str, Histogram]:
    """Compute a histogram for each feature in a single pass over ``df``."""
    return merge_histograms(
        tally_in_ranges(df, ranges, buckets=buckets).collect(), ranges, buckets
    )
