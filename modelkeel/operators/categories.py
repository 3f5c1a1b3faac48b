"""Drift metrics for categorical features and the label.

Cardinality is unbounded, so categories are counted, joined and aggregated on the cluster, never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    try_divide,
)

from modelkeel.functions.stability import psi_term
from modelkeel.operators.joins import LookupTable, null_safe_join
from modelkeel.operators.ordering import add_row_numbers
from modelkeel.operators.prepare import (
    unpivot_categorical_features,
    is_labelled,
    is_positive,
    with_feature_names,
)
from modelkeel.session import run_concurrently
from modelkeel.sources.workspace import materialize
from modelkeel.spec import CHURN, DatasetSpec

_CATEGORY_KEY = ["feature_no", "category"]


def category_counts(
    df: DataFrame, features: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` per group, ``feature_no`` and ``category`` (including null) in a single pass."""
    return (
        unpivot_categorical_features(df, features, group_keys)
        .groupBy(*group_keys, *_CATEGORY_KEY)
        .agg(count("*").alias("n_rows"))
    )


def frequency_order() -> list[Column]:
    """Return the sort order for category indexes: descending frequency, with ties broken by code point."""
    return [desc("n_rows"), asc("category")]


def index_categories(counts_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add ``category_index``, the zero-based frequency rank of each feature's non-null categories.

    ``counts_df`` is read more than once, so it should be materialized.
    """
    ranked_df = add_row_numbers(
        counts_df.dropna(subset="category"),
        [*group_keys, "feature_no"],
        frequency_order(),
        "category_index",
    )
    return ranked_df.withColumn("category_index", expr("int(category_index - 1)"))


def categorical_psi(
    base_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    group_keys: Sequence[str],
) -> DataFrame:
    """Compute ``psi``, ``n_categories`` (across both sides) and ``n_new`` (not in the baseline) per group and feature.

    Baseline categories missing from a group are not replicated into it. Their contribution is computed as the total
    if every baseline category were absent, minus the same terms for the categories the group does have.
    """
    base_counts_df, base_size, group_sizes = run_concurrently(
        df.sparkSession,
        lambda: materialize(category_counts(base_df, features), "category-counts"),
        base_df.count,
        lambda: LookupTable(df.groupBy(*group_keys).agg(count("*").alias("size"))),
    )
    base_shares_df = base_counts_df.select(
        *_CATEGORY_KEY, try_divide("n_rows", lit(base_size)).alias("base_share")
    )
    base_shares_df = base_shares_df.withColumn(
        "term_if_absent", psi_term(col("base_share"), lit(0.0))
    )
    base_totals_df = base_shares_df.groupBy("feature_no").agg(
        count("*").alias("n_known"), F.sum("term_if_absent").alias("all_absent")
    )
    observed_df = (
        null_safe_join(
            group_sizes.join(category_counts(df, features, group_keys), group_keys),
            base_shares_df,
            _CATEGORY_KEY,
        )
        .groupBy(*group_keys, "feature_no")
        .agg(
            expr("count_if(base_share IS NULL) AS n_new"),
            expr("count(base_share) AS n_shared"),
            expr("coalesce(sum(term_if_absent), 0) AS not_absent"),
            F.sum(
                psi_term(expr("coalesce(base_share, 0)"), expr("n_rows / size"))
            ).alias("present"),
        )
    )
    return with_feature_names(
        observed_df.join(broadcast(base_totals_df), "feature_no", "left"), features
    ).selectExpr(
        *group_keys,
        "feature",
        "coalesce(n_known, 0) + n_new AS n_categories",
        "n_new",
        """present + CASE WHEN n_shared = n_known THEN 0
                          WHEN n_shared < n_known THEN greatest(0, all_absent - not_absent) END AS psi""",
    )


def unseen_categories(
    reference_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    group_keys: Sequence[str],
) -> DataFrame:
    """Count rows whose category is null or absent from ``reference_df``, per group and feature."""
    known_df = (
        unpivot_categorical_features(reference_df, features)
        .distinct()
        .withColumn("is_known", lit(True))
    )
    aggregates = [
        "sum(n_rows) AS n_rows",
        "sum(if(category IS NULL, n_rows, 0)) AS n_null",
        "sum(if(is_unseen, n_rows, 0)) AS n_unseen",
        "count_if(is_unseen) AS n_unseen_values",
        "min(if(is_unseen, struct(-n_rows, category), NULL)).category AS top_unseen",
    ]
    return (
        category_counts(df, features, group_keys)
        .join(known_df, _CATEGORY_KEY, "left")
        .withColumn("is_unseen", expr("category IS NOT NULL AND is_known IS NULL"))
        .groupBy(*group_keys, "feature_no")
        .agg(*map(expr, aggregates))
        .transform(with_feature_names, features)
    )


def label_drift(
    base_df: DataFrame,
    df: DataFrame,
    group_keys: Sequence[str],
    spec: DatasetSpec = CHURN,
) -> DataFrame:
    """Compute each group's label coverage, positive ``rate`` and two-proportion ``z_score`` against the baseline."""
    count_exprs = [
        count_if(is_labelled(spec)).alias("n_labelled"),
        count_if(is_positive(spec)).alias("n_positive"),
    ]
    base_counts = base_df.agg(*count_exprs).first()
    return (
        df.groupBy(*group_keys)
        .agg(
            *count_exprs, count("*").alias("n_rows"), count(spec.label).alias("n_given")
        )
        .withColumns(
            {
                "base_labelled": lit(base_counts.n_labelled),
                "base_positive": lit(base_counts.n_positive),
            }
        )
        .selectExpr(
            "*",
            "try_divide(n_positive, n_labelled) AS rate",
            "try_divide(base_positive, base_labelled) AS base_rate",
            "try_divide(n_positive + base_positive, n_labelled + base_labelled) AS pooled",
            "try_divide(1, n_labelled) + try_divide(1, base_labelled) AS inverse_sizes",
        )
        .selectExpr(
            *group_keys,
            "n_labelled",
            "n_rows - n_given AS n_unknown",
            "n_given - n_labelled AS n_invalid",
            "rate",
            "base_rate",
            "try_divide(rate - base_rate, sqrt(pooled * (1 - pooled) * inverse_sizes)) AS z_score",
        )
    )
