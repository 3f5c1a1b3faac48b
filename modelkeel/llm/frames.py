"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelkeel.sources.shipping import ship_library
from modelkeel.sources.workspace import to_nullable_schema

# Approximate bytes of text a task processes at a time, unless a single document is larger.
BATCH_BYTES = 1 << 20

# Maximum number of document ids to broadcast, about 64 MB as a hash table.
BROADCAST_IDS = 2_000_000


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``BATCH_BYTES`` of text in ``column``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def with_isolated_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with all columns except ``input_cols`` aliased to avoid collisions with temporary columns.

    The original names are restored afterwards. An output column replaces a passthrough column of the same name.
    """
    input_names = {name.lower() for name in input_cols}
    aliases = [
        name if name.lower() in input_names else f"_aside_{i}"
        for i, name in enumerate(df.columns)
    ]
    original_names = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in input_names
    }
    result = transform(df.toDF(*aliases))
    output_names = {
        name.lower() for name in result.columns if name not in original_names
    }
    result = result.drop(
        *[
            alias
            for alias, name in original_names.items()
            if name.lower() in output_names
        ]
    )
    return result.toDF(*[original_names.get(name, name) for name in result.columns])


def map_texts(
    documents: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    arg_cols: Sequence[str] = (),
    keep_text: bool = False,
) -> DataFrame:
    """Apply ``func(texts, *arg_cols)`` to small Arrow batches and add the returned arrays as the ``schema`` columns.

    The ``arg_cols`` are dropped, as is ``text`` unless ``keep_text`` is set. Other columns pass through unless an
    output column has the same name.
    """
    ship_library(documents.sparkSession)
    added_schema = to_nullable_schema(schema)
    dropped_cols = {
        name.lower()
        for name in (*added_schema.names, *arg_cols, *([] if keep_text else ["text"]))
    }
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in dropped_cols
    ]
    aliases = [f"_carried_{i}" for i in range(len(passthrough_cols))]
    inputs = documents.select(
        *map(_quote_identifier, passthrough_cols), sanitize_text(), *arg_cols
    ).toDF(*aliases, "text", *arg_cols)
    types = to_arrow_schema(added_schema).types
    names = [*aliases, *added_schema.names]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            outputs = func(*batch.columns[len(aliases) :])
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(outputs, types, strict=True)
            ]
            yield pa.record_batch([*batch.columns[: len(aliases)], *arrays], names)

    result = inputs.mapInArrow(
        append_columns, StructType([*inputs.schema[: len(aliases)], *added_schema])
    )
    return result.toDF(*passthrough_cols, *added_schema.names)


def filter_by_id(
    documents: DataFrame, materialized_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join a materialized table on ``doc_id``. Shuffles only if there are too many ids to broadcast."""
    ids = materialized_df.select("doc_id")
    ids = broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.distinct()
    return documents.join(ids, "doc_id", how).select(
        *map(_quote_identifier, documents.columns)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used inside a higher-order function."""
    return F.transform(array(value), lambda bound: body(bound))[0]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
