"""Parquet directories bucketed and sorted by a single key, so that joins on that key avoid a shuffle.

Spark stores bucketing metadata only in its catalog, so a directory is registered as an external table just while it is
being written or opened. No catalog entry is left behind, and any later session can read the directory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` bucket files, each sorted by ``key``. Datasets with the same spec are co-partitioned."""

    key: str
    count: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. The key must not be skewed."""
        return df.repartition(self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write bucketed Parquet to a new directory. ``path`` must be fully qualified."""
        writer = self.align(df).write.bucketBy(self.count, self.key).sortBy(self.key)
        with _temp_external_table(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS"
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and existing query plans stay valid."""
    table_name = f"modelkeel_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
