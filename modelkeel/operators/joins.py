"""Skew-tolerant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode_outer,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from modelkeel.operators.skew import (
    NUM_SPLITS_COL,
    RANGE_ID_COL,
    HotKeys,
    split_hot_groups,
)
from modelkeel.sources.workspace import create_local_df, materialize

# A table is broadcast only if it is within both limits, which caps it at about 20 MB.
BROADCAST_ROWS = 20_000
BROADCAST_ROW_BYTES = 1_000


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join in which null keys match, keeping the key columns of ``left_df``."""
    right_keys = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Like ``null_safe_join``, but salt hot keys across tasks and replicate their ``right_df`` rows for each salt.

    The salt hashes the input partition ID, which distributes even identical rows, and the ``spread_by`` columns,
    which distribute rows that are stored together. A retried task assigns each row the same salt as before.
    """
    hot_keys = HotKeys(left_df, keys)
    if not hot_keys:
        return null_safe_join(left_df, right_df, keys, how)
    salted_df = hot_keys.mark(left_df).withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *spread_by), NUM_SPLITS_COL)
    )
    replicated_df = hot_keys.mark(right_df).withColumn(
        "_salt", explode_outer(sequence(lit(0), col(NUM_SPLITS_COL) - 1))
    )
    return null_safe_join(
        salted_df.drop(NUM_SPLITS_COL),
        replicated_df.drop(NUM_SPLITS_COL),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


class LookupTable:
    """A precomputed lookup table that chooses its join strategy by size.

    A small table is broadcast to avoid a shuffle. A large one is materialized in the shared directory and uses a
    salted join.
    """

    def __init__(self, lookup_df: DataFrame):
        row_struct = struct("*")
        row_within_limit = when(
            octet_length(to_json(row_struct)) <= BROADCAST_ROW_BYTES, row_struct
        )
        collected = [
            row[0]
            for row in lookup_df.select(row_within_limit).take(BROADCAST_ROWS + 1)
        ]
        self.is_small = len(collected) <= BROADCAST_ROWS and None not in collected
        self.table = (
            create_local_df(lookup_df.sparkSession, collected, lookup_df.schema)
            if self.is_small
            else materialize(lookup_df, "lookup")
        )

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        if self.is_small:
            return null_safe_join(df, broadcast(self.table), keys, how)
        return salted_join(df, self.table, keys, how)


def as_of_join(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    row_time_col: str,
    event_time_col: str,
    tie_breaker: str,
) -> DataFrame:
    """Join each row to the latest event for its key at or before its time, filling in nulls if there is none.

    Among simultaneous events, the one with the greatest ``tie_breaker`` is used. Null keys and null times never match.

    Rows and events are unioned and sorted by time, which avoids generating row-event pairs. Hot keys are
    range-partitioned, and each range is seeded with the latest event from the preceding ranges.
    """
    payload_cols = [
        name
        for name in events_df.columns
        if name not in (key, event_time_col, tie_breaker)
    ]
    valid_events_df = events_df.dropna(subset=[key, event_time_col]).select(
        key,
        col(event_time_col).alias("_time"),
        struct(event_time_col, tie_breaker, *payload_cols).alias("_event"),
    )
    combined_df = df.withColumn("_time", col(row_time_col)).unionByName(
        valid_events_df, allowMissingColumns=True
    )

    timeline_df, hot_df = split_hot_groups(
        combined_df, [key], ["_time", col("_event").isNull()]
    )
    partition_cols = [key]
    if hot_df is not None:
        partition_cols = [key, RANGE_ID_COL]
        preceding_ranges = (
            Window.partitionBy(key)
            .orderBy(RANGE_ID_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_events_df = (
            hot_df.groupBy(*partition_cols)
            .agg(F.max("_event").alias("_event"))
            .withColumn("_event", F.max("_event").over(preceding_ranges))
            .where("_event IS NOT NULL")
            .withColumn("_time", col("_event")[event_time_col])
        )
        hot_df = hot_df.unionByName(seed_events_df, allowMissingColumns=True)
        timeline_df = timeline_df.unionByName(hot_df, allowMissingColumns=True)

    return (
        timeline_df.withColumn(
            "_match",
            F.max("_event").over(Window.partitionBy(*partition_cols).orderBy("_time")),
        )
        .where("_event IS NULL")
        .select(
            *df.columns, *[f"_match.{name}" for name in (tie_breaker, *payload_cols)]
        )
    )
