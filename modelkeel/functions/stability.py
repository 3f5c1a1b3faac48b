"""Expressions for the population stability index (PSI) and its equal-width buckets."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    expr,
    lit,
    log,
    transform,
    try_divide,
    zip_with,
)

# The number of buckets, and the smoothing term added to both proportions inside the log so empty buckets contribute.
BUCKETS = 10
EPSILON = 1e-6


def bucket_index(value_col: str, n_buckets: int = BUCKETS) -> Column:
    """Return the bucket of ``value_col`` between the ``lo`` and ``hi`` columns: -1 if below, ``n_buckets`` if above.

    The last bucket includes ``hi``. ``width_bucket`` is not equivalent: it divides in a different order, which
    can put boundary values in a different bucket.
    """
    return expr(f"""CASE WHEN {value_col} < lo THEN -1
                 WHEN {value_col} = lo THEN 0
                 WHEN {value_col} <= hi THEN least({n_buckets - 1}, floor(try_divide({value_col} - lo, (hi - lo) / {n_buckets})))
                 WHEN {value_col} > hi THEN {n_buckets} END""")


def normalize_counts(counts: Column) -> Column:
    """Normalize an array of counts to proportions. All elements are null if the counts sum to 0."""
    return aggregate(
        counts,
        lit(0.0),
        lambda total, count: total + count,
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def psi_term(base_share: Column, share: Column) -> Column:
    """Compute the PSI contribution of one bucket or category. The result is never negative."""
    return (share - base_share) * log((share + EPSILON) / (base_share + EPSILON))


def psi(base_counts: Column, counts: Column) -> Column:
    """Compute the PSI of two aligned arrays of bucket counts, or null if either sums to 0."""
    terms = zip_with(normalize_counts(base_counts), normalize_counts(counts), psi_term)
    return aggregate(terms, lit(0.0), lambda total, term: total + term)


def has_drift(score: Column, threshold: Column) -> Column:
    """Return whether a score indicates drift. Null counts as drift, since the datasets had no comparable values."""
    return score.isNull() | (score > threshold)
