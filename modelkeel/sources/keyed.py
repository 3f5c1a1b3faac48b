"""A merge-on-read table with one current row per key. Upsert cost is roughly proportional to the rows upserted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import LongType, StructField, StructType

from modelkeel.sources.versioned import Part, VersionedTable

# Compaction runs once the number of delta parts exceeds this limit.
MOST_CHANGES = 16

_CHANGE_NO_COL = "change_no"


class KeyedTable:
    """Appends each upsert as a delta with a sequence number. Reads return the latest row per key.

    Compaction merges the deltas, and rewrites the base part only once they reach half its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
    ):
        self._log = VersionedTable(
            spark,
            location,
            StructType([*schema, StructField(_CHANGE_NO_COL, LongType())]),
        )
        self._keys = keys

    def read(self) -> DataFrame:
        return self._latest(self._log.version().parts).drop(_CHANGE_NO_COL)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must contain at most one row per key."""
        self._log.append(
            df.withColumn(_CHANGE_NO_COL, lit(self._log.version().number + 1))
        )
        base, *to_compact = self._log.version().parts
        if len(to_compact) > MOST_CHANGES:
            if (
                2 * self._log.read_parts(to_compact).count()
                >= self._log.read_parts([base]).count()
            ):
                to_compact.append(base)
            self._log.commit(
                [self._log.stage(self._latest(to_compact))],
                keep=lambda part: part not in to_compact,
            )

    def _latest(self, parts: Sequence[Part]) -> DataFrame:
        df = self._log.read_parts(parts)
        if len(parts) < 2:
            return df
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(_CHANGE_NO_COL))
        )
        return df.withColumn("_age", row_num).where("_age = 1").drop("_age")
