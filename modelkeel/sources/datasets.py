"""Read and publish named datasets: files or directories that external tools also read and upload.

Publishing replaces the dataset in place and archives the previous version in ``<location>.versions``.
"""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from modelkeel.errors import MissingColumnsError, NotFoundError
from modelkeel.functions.numbers import TYPES_BY_WIDTH, safe_cast_sql, type_width
from modelkeel.sources.csv_files import SOURCE_FILE_COL, CsvFiles, read_first_header
from modelkeel.sources.files import Folder, VersionedDocument, to_spark_uri
from modelkeel.sources.formats import CSV, PARQUET, SINGLE_FILE_CSV, FileFormat


def read_dataset(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    file_format: FileFormat = CSV,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from Parquet or CSV with headers, raising an error that lists any missing columns.

    Column order and case are ignored, and extra columns are dropped. Values are cast as described in
    ``safe_cast_sql``. Without a schema, all columns are read and CSV types are inferred from a full
    scan. See ``CsvFiles`` for malformed record handling and ``keep_empty``.
    """
    raw_df = read_raw_dataset(
        spark, location, schema and schema.names, file_format, keep_empty=keep_empty
    )
    if schema is None:
        return (
            raw_df
            if file_format is PARQUET
            else cast_to_schema(raw_df, _infer_schema(raw_df))
        )
    return cast_to_schema(raw_df.toDF(*schema.names), schema)


def read_raw_dataset(
    spark: SparkSession,
    location: str,
    column_names: Sequence[str] | None = None,
    file_format: FileFormat = CSV,
    exact_names: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Read the given columns (all by default) with their source casing and types. CSV columns are strings."""
    paths = [_DatasetLocation(spark, location).current()]
    try:
        if file_format is PARQUET:
            return _select_source_columns(
                spark.read.parquet(*paths), column_names, exact_names, location
            )
        column_names = column_names or read_first_header(spark, paths)
        if column_names and (
            csv_files := CsvFiles(spark, paths, column_names, exact_names)
        ):
            return csv_files.read(
                [csv_files.spelling(name) for name in column_names], keep_empty
            ).drop(SOURCE_FILE_COL)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    raise NotFoundError(f"there is no dataset at {location}")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema`` and cast them to its types."""
    source_schema = df.schema
    return df.selectExpr(
        *[
            f"{safe_cast_sql(source_schema[field.name], field.dataType)} AS `{field.name}`"
            for field in schema
        ]
    )


def publish_dataset(
    df: DataFrame, location: str, single_file: bool = False, label: str | None = None
) -> str:
    """Publish ``df`` as CSV at ``location`` and return its qualified URI. ``df`` may read from the same location.

    The output is a directory of part files, or one file with ``single_file``, which sends every row through one task
    and is meant for small datasets. ``label`` is an idempotency key that makes publishing safe to retry.
    """
    target = _DatasetLocation(df.sparkSession, location)
    if not (label and target.has_published(label)):
        target.publish(df, single_file, label)
    return target.uri


class _DatasetLocation:
    """A dataset's storage location and its publish journal.

    New files are staged and recorded in the journal. The current dataset is then archived and the staged one moved
    into place. If publishing is interrupted between the two moves, the archived dataset is still treated as current.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.uri = Folder(spark, to_spark_uri(spark, location)).uri
        parent, _, self._name = self.uri.rpartition("/")
        self._spark, self._parent, self._archive = (
            spark,
            Folder(spark, f"{parent}/."),
            f"{self._name}.versions",
        )
        self._journal = VersionedDocument(spark, f"{self.uri}.versions/journal")

    def current(self) -> str:
        return self._full_name(self._standing())

    def has_published(self, label: str) -> bool:
        entries = map(self._journal.read, range(self._journal.latest(), -1, -1))
        return any(
            entry["label"] == label and not self._parent.has(entry["incoming"])
            for entry in entries
        )

    def publish(self, df: DataFrame, single_file: bool, label: str | None) -> None:
        staging_path = f"{self._archive}/incoming-{uuid.uuid4().hex}"
        if single_file:
            SINGLE_FILE_CSV.write(df.repartition(1), self._full_name(staging_path))
            (part_file,) = (
                name
                for name in Folder(self._spark, self._full_name(staging_path)).names()
                if name.endswith(".csv")
            )
            staging_path = f"{staging_path}/{part_file}"
        else:
            CSV.write(df, self._full_name(staging_path))

        target_exists = self._parent.has(self._name)
        version = self._journal.latest() + 1
        previous_path = (
            f"{self._archive}/before-{version:06d}-{self._name}"
            if target_exists
            else self._standing()
        )
        self._journal.write(
            {"label": label, "incoming": staging_path, "earlier": previous_path},
            version,
        )
        if target_exists:
            self._parent.move(self._name, previous_path, with_checksum=True)
        # Skip the checksum file: it would go stale and fail Spark reads once another tool overwrites the dataset.
        self._parent.move(staging_path, self._name, with_checksum=False)

    def _standing(self) -> str:
        if self._parent.has(self._name) or self._journal.latest() < 0:
            return self._name
        latest_entry = self._journal.read()
        return (
            latest_entry["earlier"]
            if self._parent.has(latest_entry["incoming"])
            else self._name
        )

    def _full_name(self, name: str) -> str:
        return f"{self._parent.uri.rstrip('/')}/{name}"


def _select_source_columns(
    df: DataFrame, column_names: Sequence[str] | None, exact_names: bool, location: str
) -> DataFrame:
    normalize = str if exact_names else str.lower
    source_names, column_names = {
        normalize(name): name for name in df.columns
    }, column_names or df.columns
    if missing := [
        name for name in column_names if normalize(name) not in source_names
    ]:
        raise MissingColumnsError(missing, location)
    return df.select(*[f"`{source_names[normalize(name)]}`" for name in column_names])


def _infer_schema(raw_df: DataFrame) -> StructType:
    columns = [col(f"`{name}`") for name in raw_df.columns]
    widths = raw_df.agg(
        *[F.max(when(column.isNotNull(), type_width(column))) for column in columns]
    ).first()
    types = [TYPES_BY_WIDTH[-1 if width is None else width] for width in widths]
    return StructType.fromDDL(
        ", ".join(
            f"`{name}` {data_type}" for name, data_type in zip(raw_df.columns, types)
        )
    )
