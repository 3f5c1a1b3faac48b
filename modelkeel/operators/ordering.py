"""Ranking within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, struct, when

from modelkeel.operators.joins import LookupTable, null_safe_join
from modelkeel.operators.skew import RANGE_ID_COL, split_hot_groups


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``output_col``.

    For ``n`` up to 1000, Spark applies the group limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per combination of ``keys``. Each partition is deduplicated on the keys alone before the shuffle."""
    return (
        df.distinct()
        if set(keys) == set(df.columns)
        else first_row_per_group(df, keys, keys[:1])
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    lead_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without sending a hot group through a single task.

    ``lead_cols`` maps new column names to source columns whose value is taken from the group's next row.

    Hot groups are range-partitioned and numbered per range. Each range's row numbers are then offset by the count of
    preceding rows, and its last row takes its lead values from the first row of the next range.
    """
    leads = dict(lead_cols or {})

    def add_window_columns(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        lead_exprs = {
            target: lead(source).over(window) for target, source in leads.items()
        }
        return input_df.withColumns(
            {output_col: F.row_number().over(window).cast("bigint"), **lead_exprs}
        )

    regular_df, hot_df = split_hot_groups(df, keys, order_by)
    numbered_df = add_window_columns(regular_df, keys)
    if hot_df is None:
        return numbered_df

    range_keys = [RANGE_ID_COL, *keys]
    range_window = Window.partitionBy(*keys).orderBy(RANGE_ID_COL)
    ranges_df = hot_df.groupBy(*range_keys).agg(count("*").alias("_size"))
    ranges_df = ranges_df.withColumn(
        "_before", F.sum("_size").over(range_window) - col("_size")
    )
    if leads:
        first_rows_df = first_row_per_group(hot_df, range_keys, order_by).select(
            *range_keys, struct(*leads.values()).alias("_next")
        )
        ranges_df = null_safe_join(ranges_df, first_rows_df, range_keys).withColumn(
            "_next", lead("_next").over(range_window)
        )

    corrections = {output_col: col(output_col) + col("_before")}
    for target, source in leads.items():
        corrections[target] = when(
            col(output_col) == col("_size"), col("_next")[source]
        ).otherwise(col(target))
    corrected_df = (
        LookupTable(ranges_df)
        .join(add_window_columns(hot_df, range_keys), range_keys)
        .withColumns(corrections)
    )
    return numbered_df.unionByName(corrected_df.select(*numbered_df.columns))
