"""Rank-based drift metrics and mergeable per-batch sketches.

Missing values are excluded rather than imputed. The exact metrics avoid sorting a full column: one pass counts the
values per magnitude bin, and later passes refine only the bins that can contain the result.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    nullif,
    row_number,
    when,
)

from modelkeel.functions.columns import nested_literal
from modelkeel.functions.numbers import magnitude_bin
from modelkeel.functions.stability import psi
from modelkeel.operators.joins import LookupTable
from modelkeel.operators.prepare import (
    unpivot_numeric_features,
    with_feature_names,
    cast_to_double,
)
from modelkeel.operators.skew import RANGE_ID_COL, partition_into_ranges
from modelkeel.sources.workspace import create_local_df

# These sketch sizes give a rank error of about 0.15% and a distinct count error of about 0.6%.
QUANTILE_SKETCH_SIZE = 2048
DISTINCT_SKETCH_BITS = 15

# Each pass of the quantile search narrows an interval by this factor. Three passes reduce a bin to a single double.
CELLS_PER_INTERVAL = 65_536

_INTERVALS_SCHEMA = "feature_no int, lo double, hi double, before bigint, reached bigint, total bigint, n_cuts bigint"


def quantile_buckets(
    df: DataFrame, features: Sequence[str], buckets: int = 10
) -> list[tuple[list, list]]:
    """Return the exact cut points and counts of equal-frequency buckets for each feature.

    For n sorted values, cut point k is the value at position ceil(k * n / buckets). Upper bounds are inclusive.
    A feature with no values has no cut points.
    """
    values_df = unpivot_numeric_features(df, features).where("value IS NOT NULL")
    initial_cols = {
        "cell": magnitude_bin(col("value")),
        "before": lit(0),
        "total": lit(None).cast("bigint"),
    }
    intervals = _find_quantile_cells(values_df.withColumns(initial_cols), buckets)
    while any(interval.lo < interval.hi for interval in intervals):
        intervals_df = broadcast(
            create_local_df(df.sparkSession, intervals, _INTERVALS_SCHEMA)
        )
        in_range_df = values_df.join(intervals_df, "feature_no").where(
            "value BETWEEN lo AND hi"
        )
        cell = expr(f"floor(try_divide(value - lo, hi - lo) * {CELLS_PER_INTERVAL})")
        intervals = _find_quantile_cells(in_range_df.withColumn("cell", cell), buckets)

    def get_cuts_and_counts(feature_idx: int) -> tuple[list, list]:
        cut_rows = [
            row
            for row in sorted(intervals)
            if row.feature_no == feature_idx
            for _ in range(row.n_cuts)
        ]
        cum_counts = (
            [0, *(row.reached for row in cut_rows), cut_rows[0].total]
            if cut_rows
            else [0] * (buckets + 1)
        )
        return [row.lo for row in cut_rows], [
            upper - lower for lower, upper in pairwise(cum_counts)
        ]

    return [get_cuts_and_counts(feature_idx) for feature_idx in range(len(features))]


def quantile_psi(
    base_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    buckets: int = 10,
) -> DataFrame:
    """Compute ``n_values`` and ``psi`` per group and feature, using the baseline's open-ended quantile buckets."""
    cuts, base_counts = zip(*quantile_buckets(base_df, features, buckets))
    bucket_sql = " + ".join(f"int(get(cuts, {i}) < value)" for i in range(buckets - 1))
    counts_sql = ", ".join(f"count_if(bucket = {i})" for i in range(buckets))
    return (
        unpivot_numeric_features(df, features, keys)
        .withColumn(
            "cuts", nested_literal(cuts, "array<array<double>>")[col("feature_no")]
        )
        .withColumn("bucket", expr(bucket_sql))
        .groupBy(*keys, "feature_no")
        .agg(count("value").alias("n_values"), expr(f"array({counts_sql}) AS counts"))
        .withColumn(
            "psi",
            psi(
                nested_literal(base_counts, "array<array<bigint>>")[col("feature_no")],
                col("counts"),
            ),
        )
        .drop("counts")
        .transform(with_feature_names, features)
    )


def ks_distance(
    base_df: DataFrame, df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance to the baseline and both sample sizes per group and feature."""
    group_cols = [*keys, "feature_no"]
    base_values_df = _bin_values(base_df, features, [])
    values_df = _bin_values(df, features, keys)
    groups_df = (
        df.select(*keys)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {len(features) - 1})) AS feature_no")
    )
    candidates = LookupTable(_find_candidate_bins(base_values_df, values_df, groups_df))

    bin_cols = candidates.table.columns
    base_counts_df = (
        candidates.join(base_values_df, ["feature_no", "block"], "left_semi")
        .groupBy("feature_no", "block", "value")
        .agg(count("value").alias("base_n"))
    )
    aligned_df = _align_counts(
        candidates.join(base_counts_df, ["feature_no", "block"], "inner"),
        candidates.join(
            values_df.withColumn("n", expr("bigint(value IS NOT NULL)")),
            [*group_cols, "block"],
            "inner",
        ),
        [*bin_cols, "value"],
    )

    # A bin can be arbitrarily large, so compute the CDF difference per range, then offset it by the preceding ranges.
    value_window = Window.partitionBy(*group_cols, "block", RANGE_ID_COL).orderBy(
        "value"
    )
    range_window = Window.partitionBy(*group_cols, "block").orderBy(RANGE_ID_COL)
    return (
        partition_into_ranges(aligned_df, [*group_cols, "value"])
        .withColumns(
            {
                "base_n": F.sum("base_n").over(value_window),
                "n": F.sum("n").over(value_window),
            }
        )
        .withColumn("change", _cdf_difference("base_n", "n"))
        .groupBy(*bin_cols, RANGE_ID_COL)
        .agg(
            *map(
                expr,
                [
                    "max(base_n) AS base_n",
                    "max(n) AS n",
                    "min(change) AS fall",
                    "max(change) AS rise",
                ],
            )
        )
        .withColumns(
            {
                "base_upto": F.sum("base_n").over(range_window),
                "upto": F.sum("n").over(range_window),
            }
        )
        .withColumn(
            "start",
            _cdf_difference("base_before + base_upto - base_n", "before + upto - n"),
        )
        .groupBy(*group_cols, "base_values", "batch_values")
        .agg(
            expr(
                "max(greatest(known_gap, abs(start + fall), abs(start + rise))) AS widest"
            )
        )
        .selectExpr("* EXCEPT (widest)", "if(widest > 1, 1, widest) AS ks_distance")
        .transform(with_feature_names, features)
    )


def running_quantiles(
    base_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    batch_col: str,
    buckets: int = 10,
) -> DataFrame:
    """Estimate quantiles per batch and cumulatively over the baseline and all batches up to the current one.

    Returns one row per batch, feature and ``quantile_no``. Each input row is sketched once; only sketches are merged.
    """
    union_df = _union_with_baseline(
        cast_to_double(base_df, features),
        cast_to_double(df, features),
        features,
        batch_col,
    )
    values_df = unpivot_numeric_features(union_df, features, ["is_batch", batch_col])
    running_window = Window.partitionBy("feature").orderBy("is_batch", batch_col)
    ranks = lit([i / buckets for i in range(1, buckets)])

    def estimate(sketch_col: str, count_col: str) -> Column:
        return when(
            col(count_col) > 0, kll_sketch_get_quantile_double(sketch_col, ranks)
        )

    return (
        values_df.groupBy("is_batch", batch_col, "feature_no")
        .agg(
            count("value").alias("batch_count"),
            kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .transform(with_feature_names, features)
        .withColumn("combined_count", F.sum("batch_count").over(running_window))
        .withColumn(
            "merged",
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).over(running_window),
        )
        .where("is_batch")
        .withColumns(
            {
                "own": estimate("sketch", "batch_count"),
                "combined": estimate("merged", "combined_count"),
            }
        )
        .selectExpr("*", f"explode(sequence(1, {buckets - 1})) AS quantile_no")
        .selectExpr(
            batch_col,
            "feature",
            "quantile_no",
            "batch_count",
            "combined_count",
            "element_at(own, quantile_no) AS batch_value",
            "element_at(combined, quantile_no) AS combined_value",
        )
    )


def running_distinct_counts(
    base_df: DataFrame, df: DataFrame, column: str, batch_col: str
) -> DataFrame:
    """Compute exact row counts and approximate distinct counts of non-empty strings, per batch and cumulatively.

    Cumulative counts include the baseline. The unpartitioned window processes only one sketch per batch.
    """
    running_window = Window.orderBy("is_batch", batch_col)
    sketch = hll_sketch_agg(nullif(col(column), lit("")), DISTINCT_SKETCH_BITS)
    return (
        _union_with_baseline(base_df, df, [column], batch_col)
        .groupBy("is_batch", batch_col)
        .agg(count("*").alias("batch_rows"), sketch.alias("sketch"))
        .withColumns(
            {
                "combined_rows": F.sum("batch_rows").over(running_window),
                "batch_distinct": hll_sketch_estimate("sketch"),
                "combined_distinct": hll_sketch_estimate(
                    hll_union_agg("sketch").over(running_window)
                ),
            }
        )
        .where("is_batch")
        .drop("is_batch", "sketch")
    )


def _find_quantile_cells(values_df: DataFrame, buckets: int) -> list[Row]:
    """Count values per interval ``cell`` and collect the cells with a cut point (fewer than ``buckets`` per feature)."""

    def count_cuts_sql(position_sql: str) -> str:
        return f"least({buckets - 1}, ({position_sql}) * {buckets} DIV total)"

    return (
        values_df.groupBy("feature_no", "before", "total", "cell")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .withColumns(
            {
                "total": coalesce(
                    "total", F.sum("n").over(Window.partitionBy("feature_no"))
                ),
                "reached": col("before")
                + F.sum("n").over(
                    Window.partitionBy("feature_no", "before").orderBy("lo")
                ),
            }
        )
        .withColumn(
            "n_cuts",
            expr(f"{count_cuts_sql('reached')} - {count_cuts_sql('reached - n')}"),
        )
        .where("n_cuts > 0")
        .selectExpr(
            "feature_no",
            "lo",
            "hi",
            "reached - n AS before",
            "reached",
            "total",
            "n_cuts",
        )
        .collect()
    )


def _find_candidate_bins(
    base_values_df: DataFrame, values_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Return each group's first bin and any bins where the CDF difference could exceed its maximum at bin boundaries.

    The upper bound within a bin assumes that all of one sample's values sort before the other's.
    """
    group_cols = groups_df.columns
    base_bins_df = base_values_df.groupBy("feature_no", "block").agg(
        count("value").alias("base_n")
    )
    bins_df = values_df.groupBy(*group_cols, "block").agg(count("value").alias("n"))
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy("block")
    upper_bound = greatest(
        _cdf_difference("base_before + base_n", "before"),
        -_cdf_difference("base_before", "before + n"),
    )
    return (
        _align_counts(
            LookupTable(groups_df).join(base_bins_df, ["feature_no"], "inner"),
            bins_df,
            [*group_cols, "block"],
        )
        .withColumns(
            {
                "base_values": F.sum("base_n").over(group_window),
                "batch_values": F.sum("n").over(group_window),
                "base_before": F.sum("base_n").over(running_window) - col("base_n"),
                "before": F.sum("n").over(running_window) - col("n"),
                "opens_group": row_number().over(running_window) == 1,
            }
        )
        .withColumn(
            "known_gap",
            F.max(F.abs(_cdf_difference("base_before", "before"))).over(group_window),
        )
        .where((upper_bound > col("known_gap")) | col("opens_group"))
        .drop("base_n", "n", "opens_group")
    )


def _bin_values(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    return unpivot_numeric_features(df, features, keys).withColumn(
        "block", magnitude_bin(col("value"))
    )


def _align_counts(
    base_counts_df: DataFrame, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    union_df = base_counts_df.unionByName(counts_df, allowMissingColumns=True)
    return union_df.groupBy(*keys).agg(
        expr("coalesce(sum(base_n), 0) AS base_n"), expr("coalesce(sum(n), 0) AS n")
    )


def _cdf_difference(base_count_sql: str, count_sql: str) -> Column:
    return expr(
        f"try_divide({base_count_sql}, base_values) - try_divide({count_sql}, batch_values)"
    )


def _union_with_baseline(
    base_df: DataFrame, df: DataFrame, columns: Sequence[str], batch_col: str
) -> DataFrame:
    tagged_df = base_df.select(*columns, lit(False).alias("is_batch"))
    return tagged_df.unionByName(
        df.select(*columns, lit(True).alias("is_batch"), batch_col),
        allowMissingColumns=True,
    )
