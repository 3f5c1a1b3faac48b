"""Detect and deduplicate batches that were appended more than once.

This happens when an append is retried, and on every promotion if the pending set is never cleared. Stored rows have
no id, so the only sign of a duplicate append is that every row of the batch occurs multiple times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, expr, first, lit

from modelkeel.operators.joins import LookupTable
from modelkeel.sources.workspace import materialize

# Maximum number of copies of a row that one task writes at a time.
COPIES_PER_TASK = 100_000

# Greatest common divisor of the ``counts`` array. It divides the minimum count, whose divisors are enumerated in pairs.
_GCD_SQL = """array_max(filter(
    flatten(transform(sequence(1, bigint(sqrt(least_count))), low -> array(low, least_count DIV low))),
    divisor -> forall(counts, n -> n % divisor = 0)))"""


def count_duplicates(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``n_distinct`` (by ``columns``) and ``n_copies`` (count of the rarest row) per group."""
    return (
        df.groupBy(*group_keys, *columns)
        .agg(count("*").alias("n"))
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_distinct"),
            F.min("n").alias("n_copies"),
        )
    )


def deduplicate_batches(
    first_df: DataFrame, second_df: DataFrame, batch_col: str
) -> tuple[DataFrame, DataFrame]:
    """Drop rows of ``second_df`` that are also in ``first_df``, then return both with duplicate appends removed.

    A batch was appended k times if k is the greatest common divisor of the counts of its distinct rows. Dividing by k
    preserves duplicates within the original batch. Counts of rows with a null batch are not divided. The rows are
    shuffled once, aggregated to counts.
    """
    columns = first_df.columns
    group_keys = ["in_first", batch_col]
    # Grouping normalizes -0.0 to 0.0, so keep the original value in a separate column.
    double_aliases = {
        name: f"_original_{name}"
        for name, dtype in first_df.dtypes
        if dtype == "double"
    }
    counts_df = materialize(
        first_df.withColumn("in_first", lit(True))
        .unionByName(second_df.withColumn("in_first", lit(False)))
        .groupBy(*columns)
        .agg(
            bool_or("in_first").alias("in_first"),
            expr("coalesce(nullif(count_if(in_first), 0), count(*)) AS n"),
            *[first(name).alias(alias) for name, alias in double_aliases.items()],
        )
        .select(
            "in_first",
            "n",
            *[col(double_aliases.get(name, name)).alias(name) for name in columns],
        ),
        "row-counts",
    )
    append_counts_df = (
        counts_df.dropna(subset=batch_col)
        .groupBy(*group_keys)
        .agg(collect_set("n").alias("counts"), F.min("n").alias("least_count"))
        .selectExpr(*group_keys, f"{_GCD_SQL} AS n_appends")
    )
    deduped_df = (
        LookupTable(append_counts_df)
        .join(counts_df, group_keys)
        .withColumn("n", expr("n DIV coalesce(n_appends, 1)"))
    )
    return _replicate_rows(deduped_df.where("in_first")).select(
        columns
    ), _replicate_rows(deduped_df.where("NOT in_first")).select(columns)


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``n`` times, spreading copies of very frequent rows across tasks to avoid skew."""
    chunks_df = (
        df.where(col("n") > COPIES_PER_TASK)
        .selectExpr("*", f"explode(sequence(0, n - 1, {COPIES_PER_TASK})) AS _before")
        .repartition("_before")
        .withColumn("n", expr(f"least(n - _before, {COPIES_PER_TASK})"))
        .drop("_before")
    )
    return (
        df.where(col("n") <= COPIES_PER_TASK)
        .union(chunks_df)
        .selectExpr("*", "explode(sequence(1, n))")
    )
