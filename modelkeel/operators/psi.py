"""Drift detection for numeric features, using the population stability index (PSI) over equal-width buckets.

Buckets cover the baseline's min/max range, out-of-range values are ignored, and missing values are imputed with
each dataset's own mean. The comparison dataset is scanned once, regardless of the number of groups.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    lead,
    lit,
    sort_array,
    struct,
)

from modelkeel.functions.columns import nested_literal
from modelkeel.functions.stability import (
    BUCKETS,
    EPSILON,
    has_drift,
    psi,
    psi_term,
    normalize_counts,
)
from modelkeel.operators.histograms import (
    Histogram,
    ValueRange,
    compute_min_max,
    densify_bucket_counts,
    compute_histograms,
    collect_value_ranges,
    tally,
    tally_in_ranges,
)
from modelkeel.operators.joins import LookupTable
from modelkeel.operators.prepare import with_feature_names, cast_to_double
from modelkeel.session import map_concurrently
from modelkeel.sources.workspace import create_local_df

HISTOGRAM_SCHEMA = (
    "feature string, bucket int, lower_edge double, upper_edge double, n_rows bigint"
)


@dataclass(frozen=True)
class Baseline:
    """Histograms of a training set's numeric features, used as the reference distribution for drift detection."""

    histograms: Mapping[str, Histogram]
    buckets: int = BUCKETS

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], buckets: int = BUCKETS
    ) -> "Baseline":
        return cls(
            compute_histograms(df, collect_value_ranges(df, features), buckets), buckets
        )

    @property
    def features(self) -> list[str]:
        return list(self.histograms)

    @property
    def spans(self) -> dict[str, ValueRange]:
        return {
            feature: histogram.span for feature, histogram in self.histograms.items()
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bucket.

        A constant feature has one bucket, and a feature with no numeric values has none.
        """
        records = []
        for feature, (lo, hi) in self.spans.items():
            if lo is not None:
                buckets = self.buckets if lo < hi else 1
                edges = [
                    lo,
                    *(
                        bucket * ((hi - lo) / buckets) + lo
                        for bucket in range(1, buckets)
                    ),
                    hi,
                ]
                counts = self.histograms[feature].counts
                records += [
                    (feature, bucket, *edges[bucket : bucket + 2], counts[bucket])
                    for bucket in range(buckets)
                ]
        return create_local_df(spark, records, HISTOGRAM_SCHEMA)

    @classmethod
    def from_table(
        cls, table: DataFrame, features: Sequence[str], buckets: int = BUCKETS
    ) -> "Baseline":
        """Load a baseline from a table produced by ``to_table``."""
        records = sorted(table.collect(), key=lambda record: record.bucket)

        def build_histogram(feature: str) -> Histogram:
            rows = [record for record in records if record.feature == feature]
            value_range = (
                (rows[0].lower_edge, rows[-1].upper_edge) if rows else (None, None)
            )
            return Histogram(
                value_range,
                tuple(row.n_rows for row in rows) + (0,) * (buckets - len(rows)),
            )

        return cls({feature: build_histogram(feature) for feature in features}, buckets)

    def compare(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compute PSI against the baseline for each group in ``df``. See ``compare_tallies`` for the output columns."""
        return self.compare_tallies(self.tally(df, keys), keys)

    def tally(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Aggregate the bucket counts needed to compute PSI per group and feature. Supports streaming DataFrames."""
        return tally_in_ranges(df, self.spans, keys, self.buckets)

    def compare_tallies(
        self, bucket_counts: DataFrame, keys: Sequence[str], also: Sequence[Column] = ()
    ) -> DataFrame:
        """Compute PSI from bucket counts, returning one row per group and ``feature``.

        The output has ``psi``, ``psi_status``, ``base_counts`` and the columns from ``densify_bucket_counts``.
        """
        status = """CASE WHEN lo IS NULL OR n_missing = n_rows THEN 'no_values'
                         WHEN n_below + n_above = n_rows THEN 'no_overlap' ELSE 'ok' END"""
        return (
            densify_bucket_counts(bucket_counts, keys, self.buckets, also)
            .withColumn("base_counts", self._base_counts())
            .withColumns(
                {
                    "psi": psi(col("base_counts"), col("counts")),
                    "psi_status": expr(status),
                }
            )
            .transform(with_feature_names, self.features)
        )

    def compare_trailing(self, df: DataFrame, date_col: str, days: int) -> DataFrame:
        """Compute PSI over a trailing window of ``days`` days ending on each date in ``date_col``.

        Rows are aggregated once per day, so only the daily counts are replicated across overlapping windows.
        """
        counts = self.tally(df.dropna(subset=date_col), [date_col]).selectExpr(
            "*", f"explode(sequence(0, {days - 1})) AS age"
        )
        windows = counts.withColumn(date_col, date_add(date_col, "age"))
        scores = self.compare_tallies(
            windows, [date_col], also=[expr("min(age) = 0 AS ends_with_rows")]
        )
        return scores.where("ends_with_rows").drop("ends_with_rows")

    def noise_level(
        self, sample_sizes: DataFrame, quantile: float = 0.95, trials: int = 10_000
    ) -> DataFrame:
        """Estimate the PSI due to sampling noise (``noise_psi``) for each feature and ``n_rows`` in ``sample_sizes``.

        The estimate is the given quantile of PSI over samples of size ``n_rows`` drawn from the baseline. Each trial
        samples bucket counts instead of rows, so its cost does not grow with the sample size. The seed is fixed.
        """

        def simulate_psi(counts: list[int], sample_size: int) -> float:
            expected = np.array([count for count in counts if count]) / sum(counts)
            sampled = (
                np.random.default_rng(sample_size).multinomial(
                    sample_size, expected, trials
                )
                / sample_size
            )
            scores = (
                (sampled - expected)
                * np.log((sampled + EPSILON) / (expected + EPSILON))
            ).sum(axis=1)
            return np.quantile(scores, quantile, method="inverted_cdf")

        @arrow_udf("double")
        def noise_psi_udf(base_counts: pa.Array, n_rows: pa.Array) -> pa.Array:
            pairs = zip(base_counts.to_pylist(), n_rows.to_pylist())
            return pa.array(
                [
                    simulate_psi(counts, n) if n and any(counts) else None
                    for counts, n in pairs
                ],
                "float64",
            )

        return (
            sample_sizes.selectExpr(
                "*", f"explode(sequence(0, {len(self.features) - 1})) AS feature_no"
            )
            .withColumn("noise_psi", noise_psi_udf(self._base_counts(), "n_rows"))
            .transform(with_feature_names, self.features)
        )

    def _base_counts(self) -> Column:
        return nested_literal(
            [hist.counts for hist in self.histograms.values()], "array<array<bigint>>"
        )[col("feature_no")]


def compute_psi_scores(
    base_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    buckets: int = BUCKETS,
) -> dict[str, float | None]:
    """Compute each feature's PSI over all of ``current_df``.

    Once the bucket edges are known, the histograms of both datasets are computed concurrently.
    """
    ranges = collect_value_ranges(base_df, features)
    base, current = map_concurrently(
        current_df.sparkSession,
        lambda df: compute_histograms(df, ranges, buckets),
        [base_df, current_df],
    )
    return {feature: base[feature].psi(current[feature]) for feature in features}


def explode_bucket_terms(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``Baseline.compare`` output into one row per bucket, with both datasets' proportions and the PSI term."""
    return (
        scores.withColumns(
            {
                "base_shares": normalize_counts(col("base_counts")),
                "shares": normalize_counts(col("counts")),
            }
        )
        .selectExpr("*", "posexplode(base_counts) AS (bucket, base_rows)")
        .selectExpr(
            *keys,
            "feature",
            "bucket",
            "base_rows",
            "counts[bucket] AS batch_rows",
            "base_shares[bucket] AS base_share",
            "shares[bucket] AS batch_share",
        )
        .withColumn("psi_term", psi_term(col("base_share"), col("batch_share")))
    )


def verdicts(
    scores: DataFrame, keys: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Return the sorted ``drifted_features`` and ``drift_detected`` (1 if any drifted) per group and threshold."""
    drifted = F.filter(
        "scores", lambda score: has_drift(score["psi"], col("threshold"))
    )["feature"]
    return (
        scores.groupBy(*keys)
        .agg(sort_array(collect_list(struct("feature", "psi"))).alias("scores"))
        .withColumn(
            "threshold", explode(nested_literal(list(thresholds), "array<double>"))
        )
        .select(*keys, "threshold", drifted.alias("drifted_features"))
        .withColumn("drift_detected", expr("int(size(drifted_features) > 0)"))
    )


def compare_segments(
    base_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Compute PSI between matching segments of ``current_df`` and ``base_df``, using per-segment means and ranges."""
    base, current = (
        cast_to_double(df, features).select(
            *keys, *features, lit(is_base).alias("is_base")
        )
        for df, is_base in ((base_df, True), (current_df, False))
    )
    ranges = LookupTable(compute_min_max(base_df, features, keys).drop("n_rows"))
    return _score_pairs(
        ranges.join(base.unionByName(current), keys), features, keys, buckets
    )


def compare_consecutive_batches(
    df: DataFrame, features: Sequence[str], batch_col: str, buckets: int = BUCKETS
) -> DataFrame:
    """Compute each batch's PSI against the previous batch (``base_batch``), in two passes over the data.

    The unpartitioned window only processes one row per batch.
    """
    batch_pairs = (
        compute_min_max(df, features, [batch_col])
        .select(col(batch_col).alias("base_batch"), "lows", "highs")
        .withColumn("next_batch", lead("base_batch").over(Window.orderBy("base_batch")))
        .where("next_batch IS NOT NULL")
        .selectExpr(
            "*",
            f"stack(2, base_batch, true, next_batch, false) AS (`{batch_col}`, is_base)",
        )
    )
    paired_df = LookupTable(batch_pairs).join(
        cast_to_double(df, features).select(batch_col, *features), [batch_col], "inner"
    )
    scores = _score_pairs(paired_df, features, ["next_batch", "base_batch"], buckets)
    return scores.withColumnRenamed("next_batch", batch_col)


def _score_pairs(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], buckets: int
) -> DataFrame:
    """Compute PSI for groups that contain both baseline and comparison rows, distinguished by ``is_base``."""
    agg_exprs = [
        "sum(if(is_base, n_rows, 0)) AS base_rows",
        "sum(if(is_base, 0, n_rows)) AS n_rows",
        "max(if(is_base, counts, NULL)) AS base_counts",
        "max(if(is_base, NULL, counts)) AS counts",
    ]
    return (
        densify_bucket_counts(
            tally(df, features, [*keys, "is_base"], buckets),
            [*keys, "is_base"],
            buckets,
        )
        .groupBy(*keys, "feature_no")
        .agg(*map(expr, agg_exprs))
        .withColumn("psi", psi(col("base_counts"), col("counts")))
        .transform(with_feature_names, features)
    )
