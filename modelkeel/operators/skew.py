"""Handle data skew by detecting hot keys and splitting their rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    spark_partition_id,
    when,
    xxhash64,
)

from modelkeel.sources.workspace import create_local_df, materialize

# A key with more rows than this is considered hot.
HOT_KEY_ROWS = 100_000

# Number of hot keys to broadcast, largest first. The rest are looked up in a materialized table.
BROADCAST_HOT_KEYS = 10_000

# The number of splits starts at MIN_SPLITS at the hot key threshold and scales with row count up to MAX_SPLITS.
MIN_SPLITS = 32
MAX_SPLITS = 65_536

# Maximum rows per range, which bounds the size of any window partitioned by range.
RANGE_ROWS = 50_000

NUM_SPLITS_COL = "_pieces"
RANGE_ID_COL = "_range"


class HotKeys:
    """The hot keys of a DataFrame, detected with a single aggregation and stored as hashes. Falsy if there are none."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._hash = xxhash64(
            *[col(key).try_cast(df.schema[key].dataType) for key in keys]
        )
        key_counts = (
            df.groupBy(self._hash.alias("_hash"))
            .count()
            .where(col("count") > HOT_KEY_ROWS)
        )
        n_splits = expr(f"least({MIN_SPLITS} * count DIV {HOT_KEY_ROWS}, {MAX_SPLITS})")
        top_keys = key_counts.orderBy(desc("count")).limit(BROADCAST_HOT_KEYS + 1)
        self._largest = top_keys.select("_hash", n_splits).collect()
        self._all = None
        if len(self._largest) > BROADCAST_HOT_KEYS:
            self._all = materialize(
                key_counts.select("_hash", n_splits.alias("_stored_pieces")), "hot-keys"
            )

    def __bool__(self) -> bool:
        return bool(self._largest)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``NUM_SPLITS_COL``: the number of splits for the row's key, or null if the key is not hot."""
        top_keys = create_local_df(
            df.sparkSession, self._largest, f"_hash bigint, {NUM_SPLITS_COL} bigint"
        )
        marked_df = df.join(
            broadcast(top_keys), self._hash == col("_hash"), "left"
        ).drop("_hash")
        if self._all is None:
            return marked_df
        # The broadcast join already matched the largest keys, so join their rows on the partition ID to avoid skew.
        join_key = when(col(NUM_SPLITS_COL).isNull(), self._hash).otherwise(
            spark_partition_id()
        )
        joined_df = marked_df.withColumn("_hash", join_key).join(
            self._all, "_hash", "left"
        )
        return joined_df.withColumn(
            NUM_SPLITS_COL, coalesce(NUM_SPLITS_COL, "_stored_pieces")
        ).drop("_hash", "_stored_pieces")


def partition_into_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split ``df`` into ranges of at most ``RANGE_ROWS`` rows, with ``RANGE_ID_COL`` increasing along ``order_by``.

    The boundaries depend on Spark's range partitioning, which is nondeterministic across queries. Materialize the
    result before referencing it more than once in a plan.
    """
    return assign_range_ids(df.repartitionByRange(*order_by), order_by)


def assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign range IDs as in ``partition_into_ranges``, for a DataFrame already range-partitioned by ``order_by``."""
    sorted_df = df.sortWithinPartitions(*order_by)
    return sorted_df.withColumn(
        RANGE_ID_COL, expr(f"monotonically_increasing_id() DIV {RANGE_ROWS}")
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with hot keys (None if there are no hot keys).

    The hot key rows are split into ranges and materialized so that their range IDs are stable.
    """
    hot_keys = HotKeys(df, keys)
    if not hot_keys:
        return df, None
    marked_df = hot_keys.mark(df)
    is_hot = col(NUM_SPLITS_COL).isNotNull()
    # Break ties on the source partition ID so that range boundaries can also fall between duplicate rows.
    hot_df = marked_df.where(is_hot).select(
        *df.columns, spark_partition_id().alias("_origin")
    )
    partitioned_df = partition_into_ranges(hot_df, [*order_by, "_origin"]).drop(
        "_origin"
    )
    return marked_df.where(~is_hot).drop(NUM_SPLITS_COL), materialize(
        partitioned_df, "ranges"
    )
