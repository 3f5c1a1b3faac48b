"""Streaming file sources and helpers for running them with the ``availableNow`` trigger."""

import re
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from modelkeel.errors import MissingColumnsError
from modelkeel.functions.columns import evaluate_once
from modelkeel.sources.csv_files import SOURCE_FILE_COL, CsvFiles, to_literal_path
from modelkeel.sources.datasets import cast_to_schema
from modelkeel.sources.files import to_spark_uri
from modelkeel.sources.tables import BATCH_COL
from modelkeel.sources.workspace import create_local_df

_MISSING_COLUMNS_PATTERN = re.compile(
    r"absent columns <(?P<columns>[^>]+)> in <(?P<file>[^>]+)>"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_GLOB = "*.{csv,CSV}{,.gz,.bz2}"
_LAST_MONTH_IN_PATH = r".*(?<![0-9a-f])([0-9]{4}-(?:0[1-9]|1[0-2]))(?![0-9a-f])"


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    required_cols: Sequence[str] = (),
    max_bytes_per_step: str | None = None,
) -> DataFrame:
    """Read the Parquet files at ``location`` as a stream, regardless of file age.

    The scan fails if a file's schema lacks any of ``required_cols`` (string or numeric columns), so validation needs
    no extra pass. ``max_bytes_per_step``, such as ``"500g"``, splits a large backlog into several micro-batches.
    """
    # The reader fills missing columns with their default, so a sentinel default detects them. Integers are read as
    # bigint and cannot collide with it. Other values would have to match 50 random bits, regenerated on each start.
    sentinel = -(2**52) - secrets.randbits(50)
    int_cols = {
        name for name in required_cols if schema[name].dataType == IntegerType()
    }
    types = {
        field.name: LongType() if field.name in int_cols else field.dataType
        for field in schema
    }
    sentinel_exprs = {
        name: f"CAST({sentinel} AS {types[name].simpleString()})"
        for name in required_cols
    }
    defaults = {name: {"EXISTS_DEFAULT": expr} for name, expr in sentinel_exprs.items()}
    read_schema = StructType(
        [
            StructField(name, data_type, metadata=defaults.get(name))
            for name, data_type in types.items()
        ]
    )
    df = _create_stream_reader(spark, read_schema, max_bytes_per_step).parquet(
        to_spark_uri(spark, location)
    )
    if not required_cols:
        return df
    is_missing = {name: f"`{name}` <=> {expr}" for name, expr in sentinel_exprs.items()}
    missing_names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in is_missing.items()
    )
    message_expr = f"concat('absent columns <', concat_ws(',', {missing_names}), '> in <', _metadata.file_path, '>')"
    check = F.expr(
        f"if({' OR '.join(is_missing.values())}, raise_error({message_expr}), true)"
    )
    validated_df = df.withColumn("_checked", evaluate_once(check))
    return validated_df.select(
        *[
            col(field.name).cast(field.dataType).alias(field.name, metadata={})
            for field in schema
        ]
    )


def process_available(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Process all available data, calling ``handler(batch_df, label)`` for each micro-batch, then stop.

    A restart may replay the last micro-batch with the same label, so ``handler`` must be idempotent.
    Exceptions it raises propagate to the caller without Spark's wrapper exception.
    """
    failures: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            handler(batch_df, f"stream {query_id} step {batch_id}")
        except Exception as error:
            match = _MISSING_COLUMNS_PATTERN.search(str(error))
            failures.append(
                MissingColumnsError(match["columns"].split(","), match["file"])
                if match
                else error
            )
            raise

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    query = writer.start(
        checkpointLocation=to_spark_uri(stream_df.sparkSession, checkpoint)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
        if failures:
            raise failures[0]


def process_available_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    required_cols: Sequence[str],
    checkpoint: str,
    handler: Callable[[DataFrame, str], None],
    max_bytes_per_step: str | None = None,
) -> None:
    """Like ``process_available``, for CSV files found recursively under ``location`` and read with ``CsvFiles``.

    Spark's streaming CSV source requires the same column order in every file, so only file paths are streamed.
    A missing batch month defaults to the last ``YYYY-MM`` in the source file's path.
    """

    def read_and_handle(listing_df: DataFrame, label: str) -> None:
        paths = [to_literal_path(row.file_path) for row in listing_df.collect()]
        if not (paths and (files := CsvFiles(spark, paths, required_cols))):
            handler(create_local_df(spark, [], schema), label)
            return
        month = coalesce(
            BATCH_COL,
            nullif(regexp_extract(SOURCE_FILE_COL, _LAST_MONTH_IN_PATH, 1), lit("")),
        )
        handler(
            cast_to_schema(
                files.read(schema.names).withColumn(BATCH_COL, month), schema
            ),
            label,
        )

    reader = _create_stream_reader(
        spark, _BINARY_FILE_SCHEMA, max_bytes_per_step
    ).options(recursiveFileLookup=True, pathGlobFilter=_CSV_GLOB)
    listing_df = reader.load(to_spark_uri(spark, location), "binaryFile").select(
        "_metadata.file_path"
    )
    process_available(listing_df, checkpoint, read_and_handle)


def _create_stream_reader(
    spark: SparkSession, schema: StructType | str, max_bytes_per_step: str | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_step)
        if max_bytes_per_step
        else reader
    )
