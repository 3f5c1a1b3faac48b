"""Numeric features stored as sorted runs, for recomputing histograms as their bucket edges change.

Parsing a number costs far more than bucketing it, so rows that are aggregated repeatedly are parsed once and their
values packed a few thousand per table row. The results match those of ``histograms`` on the raw rows.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from modelkeel.functions.stability import BUCKETS
from modelkeel.operators.histograms import ValueRange
from modelkeel.operators.prepare import cast_to_double
from modelkeel.sources.shipping import ship_library
from modelkeel.sources.workspace import to_arrow_table, to_nullable_schema
from modelkeel.spec import SLICE_COL

ROWS_PER_RUN = 10_000

# A reader holds a whole file of runs in memory.
RUNS_PER_FILE = 100

# ``numbers`` holds one row of ``size`` doubles per feature, sorted ascending with missing values (NaN) last.
SORTED_RUN_SCHEMA = f"{SLICE_COL} int, size int, lows array<double>, highs array<double>, numbers binary"

_BUCKET_STATS_SCHEMA = f"{SLICE_COL} int, feature_no int, slot int, n_rows bigint, total double, smallest double, largest double"


def build_sorted_runs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pack raw rows into sorted runs by ``SLICE_COL``, in a single scan and without a shuffle."""
    schema = to_nullable_schema(SORTED_RUN_SCHEMA)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_nos, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            feature_matrix = np.array(columns, float).reshape(len(columns), len(batch))
            runs = []
            for slice_no in np.unique(slice_nos).tolist():
                slice_matrix = feature_matrix.compress(slice_nos == slice_no, axis=1)
                runs += [
                    _build_run(slice_no, slice_matrix[:, start : start + ROWS_PER_RUN])
                    for start in range(0, slice_matrix.shape[1], ROWS_PER_RUN)
                ]
            yield from to_arrow_table(runs, schema).to_batches()

    ship_library(df.sparkSession)
    return (
        cast_to_double(df, features)
        .select(SLICE_COL, *[f"`{name}`" for name in features])
        .mapInArrow(pack_batches, schema)
    )


def aggregate_run_bounds(runs_df: DataFrame, n_features: int) -> DataFrame:
    """Return each slice's ``n_rows`` and its per-feature minimums and maximums as the arrays ``lows`` and ``highs``."""
    min_values = array(*[F.min(col("lows")[i]) for i in range(n_features)])
    max_values = array(*[F.max(col("highs")[i]) for i in range(n_features)])
    return runs_df.groupBy(SLICE_COL).agg(
        F.sum("size").alias("n_rows"),
        min_values.alias("lows"),
        max_values.alias("highs"),
    )


def compute_run_histograms(
    runs_df: DataFrame, value_ranges: Mapping[str, ValueRange], n_buckets: int = BUCKETS
) -> DataFrame:
    """Compute bucket statistics per slice, ``feature_no`` and ``slot``, as input for ``merge_histograms``."""
    schema = to_nullable_schema(_BUCKET_STATS_SCHEMA)
    bounds = list(value_ranges.values())

    def compute_bucket_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_stats = [
                (slice_no, feature_no, *stats)
                for slice_no, packed_values in zip(
                    batch[SLICE_COL].to_pylist(), batch["numbers"]
                )
                for feature_no, values in enumerate(
                    np.frombuffer(packed_values.as_py()).reshape(len(bounds), -1)
                )
                for stats in _cells(values, bounds[feature_no], n_buckets)
            ]
            yield from to_arrow_table(bucket_stats, schema).to_batches()

    ship_library(runs_df.sparkSession)
    agg_exprs = [
        "sum(n_rows) AS n_rows",
        "sum(total) AS total",
        "min(smallest) AS smallest",
        "max(largest) AS largest",
    ]
    bucket_stats_df = runs_df.select(SLICE_COL, "numbers").mapInArrow(
        compute_bucket_stats, schema
    )
    return bucket_stats_df.groupBy(SLICE_COL, "feature_no", "slot").agg(
        *map(expr, agg_exprs)
    )


def _build_run(slice_no: int, feature_matrix: np.ndarray) -> tuple:
    sorted_matrix = np.sort(feature_matrix)
    non_missing = [values[~np.isnan(values)] for values in sorted_matrix]
    min_values, max_values = (
        [values[index] if len(values) else None for values in non_missing]
        for index in (0, -1)
    )
    return (
        slice_no,
        sorted_matrix.shape[1],
        min_values,
        max_values,
        sorted_matrix.tobytes(),
    )


def _cells(
    values: np.ndarray, value_range: ValueRange, n_buckets: int
) -> Iterator[tuple]:
    """Yield the index, count, sum, min and max of each non-empty bucket. ``values`` must be sorted."""
    valid_values = (
        values[:0]
        if value_range[0] is None
        else values[: np.searchsorted(values, np.nan)]
    )
    if len(valid_values) < len(values):
        yield None, len(values) - len(valid_values), None, None, None
    if len(valid_values):
        with np.errstate(all="ignore"):
            bucket_ids = _assign_buckets(valid_values, *value_range, n_buckets)
            ends = np.append(
                np.flatnonzero(bucket_ids[1:] != bucket_ids[:-1]) + 1, len(valid_values)
            )
            starts = np.append(0, ends[:-1])
            totals = np.add.reduceat(valid_values, starts)
        columns = (
            bucket_ids[starts].astype(int),
            ends - starts,
            totals,
            valid_values[starts],
            valid_values[ends - 1],
        )
        yield from zip(*(column.tolist() for column in columns))


def _assign_buckets(
    values: np.ndarray, lower: float, upper: float, n_buckets: int
) -> np.ndarray:
    """Assign sorted values to buckets, matching ``bucket_index`` even when the bucket width is 0 or infinite."""
    bucket_ids = np.minimum(
        np.fmax(np.floor((values - lower) / ((upper - lower) / n_buckets)), 0),
        n_buckets - 1,
    )
    bucket_ids[: np.searchsorted(values, lower)] = -1
    bucket_ids[np.searchsorted(values, upper, "right") :] = n_buckets
    return bucket_ids
