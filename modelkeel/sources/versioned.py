"""Versioned tables that can be overwritten or appended to while they are being read.

Spark cannot overwrite a directory that the same job reads, and an interrupted overwrite loses data. These tables
only write to new directories (parts), and each version is a small manifest of parts. Writing the manifest commits
the version atomically, and earlier versions stay readable. Moving a batch between tables is a metadata-only
operation that copies no rows. Most versions are stored as a delta against the previous version.

Only one application may write to a table at a time. Its threads may share a table instance.
"""

import io
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from urllib.parse import unquote

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from modelkeel.errors import PublishError
from modelkeel.session import default_setting
from modelkeel.sources.files import Folder, VersionedDocument
from modelkeel.sources.formats import PARQUET, FileFormat
from modelkeel.sources.workspace import (
    to_arrow_table,
    to_nullable_schema,
    create_local_df,
)
from modelkeel.spec import require_columns

# Files written by ``append_records`` are compacted into one part once there are this many.
MAX_SMALL_FILES = 256

# A task keeps one file open per batch. At this limit it falls back to sorting its remaining rows by batch.
MAX_OPEN_FILES = 16

_BATCH_PARTITION_COL = "batch_name"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Part:
    """An immutable data file or directory, with its batch name if it contains a single batch."""

    path: str
    batch: str | None = None


@dataclass(frozen=True)
class Version:
    """A table version: its parts, and a mapping from each commit label so far to the version it created."""

    number: int = -1
    parts: tuple[Part, ...] = ()
    labels: Mapping[str, int] = field(default_factory=dict)

    def changed(
        self, added: Iterable[Part], dropped: Collection[Part], label: str | None
    ) -> "Version":
        labels = {**self.labels, label: self.number + 1} if label else self.labels
        return Version(
            self.number + 1,
            (*(part for part in self.parts if part not in dropped), *added),
            labels,
        )


class VersionedTable:
    """A versioned table with a declared schema. It reads as an empty DataFrame until the first commit.

    A commit's optional label is an idempotency key: each label is applied once, so the commit is safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        files: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.schema = to_nullable_schema(schema)
        self._folder = Folder(spark, location)
        self.uri = self._folder.uri
        self._files = files
        self._versions = VersionedDocument(spark, f"{self.uri}/versions")
        self._last_read = Version()
        self._commit_lock = threading.Lock()
        self._merge_lock = threading.Lock()

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        number = self._versions.latest() if number is None else number
        version, deltas = self._last_read, []
        while number != version.number:
            log_entry = (
                self._versions.read(number) if number >= 0 else asdict(Version())
            )
            if "parts" in log_entry:
                version = Version(
                    number, _parts(log_entry["parts"]), log_entry["labels"]
                )
            else:
                deltas.append(log_entry)
                number -= 1
        for delta in reversed(deltas):
            version = version.changed(
                _parts(delta["added"]), set(_parts(delta["dropped"])), delta["label"]
            )
        self._last_read = version
        return version

    def has_label(self, label: str | None) -> bool:
        return label in self.version().labels

    def added_by(self, label: str) -> list[Part]:
        """Return the parts added by the commit with the given label."""
        number = self.version().labels[label]
        previous_parts = set(self.version(number - 1).parts)
        return [
            part for part in self.version(number).parts if part not in previous_parts
        ]

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default. A part listed N times is read N times."""
        part_counts = Counter(self.version(number).parts)
        repeats = range(max(part_counts.values(), default=1))
        scans = [
            self.read_parts(
                [part for part in part_counts if part_counts[part] > repeat]
            )
            for repeat in repeats
        ]
        return reduce(DataFrame.unionByName, scans)

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, [], self.schema)
        return self._files.read(self.spark, [part.path for part in parts], self.schema)

    def stage(self, df: DataFrame, batch: str | None = None) -> Part:
        """Write ``df`` as a new, uncommitted part."""
        part = Part(self._new_folder(), batch)
        self._files.write(self._conform(df), part.path)
        return part

    def stage_batches(self, df: DataFrame, batch_column: str) -> list[Part]:
        """Write one part per batch in a single pass without a shuffle, and return the parts sorted by name."""
        path = self._new_folder()
        output_df = self._conform(df).withColumn(
            _BATCH_PARTITION_COL, col(batch_column).cast("string")
        )
        with default_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_OPEN_FILES),
        ):
            self._files.write(output_df, path, [_BATCH_PARTITION_COL])
        partitions = {
            name: unquote(name.partition("=")[2])
            for name in Folder(self.spark, path).names()
            if "=" in name
        }
        return [
            Part(f"{path}/{name}", None if batch == _NULL_PARTITION_VALUE else batch)
            for name, batch in partitions.items()
        ]

    def commit(
        self,
        parts: Iterable[Part],
        label: str | None = None,
        keep: Callable[[Part], bool] = lambda part: True,
    ) -> None:
        """Commit a new version containing ``parts`` and the current parts that satisfy ``keep``."""
        with self._commit_lock:
            current = self.version()
            if label in current.labels:
                return
            added = list(parts)
            dropped = {part for part in current.parts if not keep(part)}
            version = current.changed(added, dropped, label)
            delta = {
                "added": [*map(asdict, added)],
                "dropped": [*map(asdict, dropped)],
                "label": label,
            }
            self._versions.write(
                asdict(version) if _is_snapshot_version(version.number) else delta,
                version.number,
            )
            self._last_read = version

    def publish(
        self, df: DataFrame, label: str | None = None, min_rows: int = 0
    ) -> None:
        """Overwrite the table with ``df``, which may derive from it. Fail if there are fewer than ``min_rows`` rows."""
        if self.has_label(label):
            return
        try:
            part = self.stage(df)
        except (PySparkException, Py4JJavaError) as error:
            raise PublishError(
                f"a new version of {self.uri} could not be written: {error}"
            ) from error
        if min_rows and (row_count := self.read_parts([part]).count()) < min_rows:
            raise PublishError(
                f"{self.uri} would hold {row_count} rows, fewer than the {min_rows} required"
            )
        self.commit([part], label, keep=lambda part: False)

    def clear(self, label: str | None = None) -> None:
        self.commit([], label, keep=lambda part: False)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if not self.has_label(label):
            self.commit([self.stage(df)], label)

    def append_records(
        self,
        records: Iterable[Sequence],
        label: str | None = None,
        batch: str | None = None,
    ) -> None:
        """Append a few records, such as one run's metrics, to a Parquet table without starting a Spark job."""
        if self.has_label(label):
            return
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(records, self.schema), buffer)
        relative_path = f"parts/{uuid.uuid4().hex}.parquet"
        self._folder.create(relative_path, buffer.getvalue())
        self.commit([Part(f"{self.uri}/{relative_path}", batch)], label)
        self._merge_small_files()

    def _merge_small_files(self) -> None:
        with self._merge_lock:
            small_parts = {
                part for part in self.version().parts if part.path.endswith(".parquet")
            }
            if len(small_parts) >= MAX_SMALL_FILES:
                compacted_part = self.stage(
                    self.read_parts(list(small_parts)).coalesce(1)
                )
                self.commit([compacted_part], keep=lambda part: part not in small_parts)

    def _new_folder(self) -> str:
        return f"{self.uri}/parts/{uuid.uuid4().hex}"

    def _conform(self, df: DataFrame) -> DataFrame:
        return require_columns(df, self.schema.names).to(self.schema)


def _parts(serialized_parts: Iterable[dict]) -> tuple[Part, ...]:
    return tuple(Part(**part) for part in serialized_parts)


def _is_snapshot_version(number: int) -> bool:
    """Return whether this version is stored as a full snapshot rather than a delta.

    Taking four snapshots per doubling of the version count keeps their total size linear in that count.
    """
    return number % (1 << max(number.bit_length() - 3, 0)) == 0
