"""Supported dataset file formats and their reader and writer options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelkeel.errors import UnsafeCastError
from modelkeel.functions.numbers import UNSAFE_CAST_PATTERN


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        return spark.read.load(list(paths), self.name, schema, **self.read_options)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to ``path``, which must not already exist."""
        try:
            df.write.save(
                path, self.name, partitionBy=list(partition_by), **self.write_options
            )
        except (PySparkException, Py4JJavaError) as error:
            if match := UNSAFE_CAST_PATTERN.search(str(error)):
                raise UnsafeCastError(match[0]) from error
            raise


PARQUET = FileFormat("parquet")

# RFC 4180 with a header. All values round-trip, except that empty strings are read back as null.
CSV = FileFormat(
    "csv",
    read_options={
        "header": True,
        "escape": '"',
        # The default is NUL, which would drop NUL characters inside quoted values.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
        # Fail if the header order differs from the schema instead of silently misaligning columns.
        "enforceSchema": False,
    },
    write_options={
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        # Multiline CSV files are cheapest to read when each is small enough for a single task.
        "maxRecordsPerFile": 250_000,
    },
)

# Writes one file per task, with no record limit.
SINGLE_FILE_CSV = FileFormat(
    "csv", CSV.read_options, {**CSV.write_options, "maxRecordsPerFile": 0}
)
