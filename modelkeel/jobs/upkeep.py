"""Idempotent write operations for stored tables. Each commits at most once per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, lit

from modelkeel.errors import MissingBatchError
from modelkeel.operators.batches import deduplicate_batches
from modelkeel.operators.joins import null_safe_join, salted_join
from modelkeel.operators.ordering import first_row_per_group, deduplicate_by_keys
from modelkeel.sources.versioned import Part, VersionedTable
from modelkeel.spec import CHURN, DatasetSpec, require_columns

MERGE_ACTION = "merge_action"


def collect_batch_names(df: DataFrame, batch_column: str) -> set[str | None]:
    names_df = (
        df.select(batch_column).distinct().select(col(batch_column).cast("string"))
    )
    return {row[0] for row in names_df.collect()}


def get_existing_batches(table: VersionedTable, batch_column: str) -> set[str]:
    """Return the table's batch names, scanning only parts that have no batch name in their metadata."""
    parts = table.version().parts
    batch_names = {part.batch for part in parts}
    if mixed_parts := [part for part in parts if part.batch is None]:
        batch_names |= collect_batch_names(table.read_parts(mixed_parts), batch_column)
    return batch_names - {None}


def stage_batches(
    table: VersionedTable, df: DataFrame, batch_column: str
) -> list[Part]:
    """Stage one part per batch. Raise ``MissingBatchError`` if any row has no batch name."""
    parts = table.stage_batches(df, batch_column)
    if any(part.batch is None for part in parts):
        raise MissingBatchError(
            f"arriving rows must name their batch in {batch_column}"
        )
    return parts


def append_new_batches(
    table: VersionedTable, df: DataFrame, batch_column: str
) -> list[str]:
    """Append all rows of each batch that is not already in the table, and return the appended batch names."""
    require_columns(df, table.schema.names, "arriving data")
    batch = col(batch_column)
    batch_type = df.schema[batch_column].dataType
    existing_batches = [
        lit(name).cast(batch_type)
        for name in sorted(get_existing_batches(table, batch_column))
    ]
    parts = stage_batches(
        table, df.where(batch.isNull() | ~batch.isin(existing_batches)), batch_column
    )
    if parts:
        table.commit(parts)
    return [part.batch for part in parts]


def replace_batches(
    table: VersionedTable, df: DataFrame, batch_column: str
) -> list[str]:
    """Write each batch in ``df`` to its own directory, replacing any existing part for that batch."""
    parts = table.stage_batches(df, batch_column)
    batch_names = [part.batch for part in parts]
    table.commit(parts, keep=lambda part: part.batch not in batch_names)
    return batch_names


def promote_new_batches(
    training: VersionedTable, pending: VersionedTable, batch_column: str
) -> list[str]:
    """Promote pending batches that are not yet in the training set, and return their names.

    A batch already stored as its own part is referenced by the training set's next version without being copied.
    """
    parts = pending.version().parts
    batch_parts = [part for part in parts if part.batch is not None]
    if mixed_parts := [part for part in parts if part.batch is None]:
        batch_parts += training.stage_batches(
            pending.read_parts(mixed_parts).dropna(subset=batch_column), batch_column
        )
    existing_batches = get_existing_batches(training, batch_column)
    new_parts = [part for part in batch_parts if part.batch not in existing_batches]
    if new_parts:
        training.commit(new_parts)
    return sorted({part.batch for part in new_parts})


def append_deduplicated(
    table: VersionedTable, df: DataFrame, keys: Sequence[str]
) -> None:
    """Deduplicate ``df`` by ``keys`` and append the rows whose keys are not already in the table."""
    deduplicated_df = deduplicate_by_keys(
        require_columns(df, table.schema.names).select(*table.schema.names), keys
    )
    append_if_absent(table, deduplicated_df, keys)


def append_deduplicated_by_batch(
    table: VersionedTable, df: DataFrame, keys: Sequence[str], batch_column: str
) -> None:
    """Like ``append_deduplicated``, but prunes batches not in ``df``. ``keys`` must determine a row's batch."""
    df = require_columns(df, table.schema.names).select(*table.schema.names)
    new_df = deduplicate_by_keys(df, keys)
    if existing_parts := table.version().parts:
        batch_names = collect_batch_names(df, batch_column)
        existing_df = table.read_parts(
            [
                part
                for part in existing_parts
                if part.batch is None or part.batch in batch_names
            ]
        )
        new_df = null_safe_join(new_df, existing_df.select(*keys), keys, "left_anti")
    if parts := table.stage_batches(new_df, batch_column):
        table.commit(parts)


def append_if_absent(table: VersionedTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` do not match an existing row in the table."""
    append_if_nonempty(
        table, null_safe_join(df, table.read().select(*keys), keys, "left_anti")
    )


def append_if_nonempty(table: VersionedTable, df: DataFrame) -> None:
    part = table.stage(df)
    if not table.read_parts([part]).isEmpty():
        table.commit([part])


def deduplicate_datasets(
    training: VersionedTable,
    pending: VersionedTable,
    batch_column: str,
    spec: DatasetSpec = CHURN,
) -> None:
    """Republish both datasets, removing duplicate batches and pending rows that are already in the training set.

    The training set retains every distinct row, so a failure between the two commits loses no data.
    """
    columns = [*spec.required, batch_column]
    datasets = [
        require_columns(source.read(), columns, source.uri).select(columns)
        for source in (training, pending)
    ]
    for table, df in zip(
        (training, pending), deduplicate_batches(*datasets, batch_column)
    ):
        table.publish(df)


def upsert_latest_records(
    training: VersionedTable,
    records: DataFrame,
    quarantine: VersionedTable,
    spec: DatasetSpec = CHURN,
) -> None:
    """Upsert each customer's latest production record into the training set, replacing all their existing rows.

    Records without a customer ID are written to ``quarantine``. If the training set has a ``merge_action`` column, it
    records whether each row was ``updated``, ``inserted`` or ``kept`` by this merge.
    """
    key, columns = spec.id_column, spec.schema.names
    has_id = coalesce(col(key) != "", lit(False))
    append_deduplicated(
        quarantine,
        require_columns(records, columns, "production data").where(~has_id),
        ["record_id"],
    )

    existing_df = training.read().select(*columns)
    valid_df = records.where(col(key) != "")
    latest_df = first_row_per_group(
        valid_df, [key], [desc_nulls_last("observed_at"), desc("record_id")]
    )
    existing_keys = (
        existing_df.select(key).distinct().withColumn(MERGE_ACTION, lit("updated"))
    )
    upserts_df = (
        latest_df.select(*columns)
        .join(existing_keys, key, "left")
        .fillna({MERGE_ACTION: "inserted"})
    )
    unchanged_df = salted_join(
        existing_df, valid_df.select(key).distinct(), [key], "left_anti"
    )
    training.publish(
        upserts_df.unionByName(unchanged_df.withColumn(MERGE_ACTION, lit("kept")))
    )
