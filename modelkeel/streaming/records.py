"""Streaming jobs that write each production record, or its prediction, exactly once.

Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state. IDs are therefore not
kept in streaming state. A duplicate belongs to the same monthly batch as its original, so each micro-batch is
deduplicated against the stored IDs of only the months it contains.
"""

from pyspark.sql import DataFrame

from modelkeel.jobs.upkeep import append_deduplicated_by_batch
from modelkeel.operators.model import Classifier
from modelkeel.sources.tables import BATCH_COL, record_schema
from modelkeel.sources.versioned import VersionedTable
from modelkeel.spec import CHURN, DatasetSpec, require_columns
from modelkeel.streaming.files import process_available

_PREDICTIONS_SCHEMA = f"record_id bigint, {BATCH_COL} date, arrived_at timestamp_ntz, probability double, prediction string"


def accumulate_records(
    records: DataFrame, location: str, spec: DatasetSpec = CHURN
) -> DataFrame:
    """Append new records to the pending set at ``location`` and return the full set."""
    require_columns(records, spec.required, "arriving data")
    pending = VersionedTable(
        records.sparkSession, f"{location}/table", record_schema(spec)
    )
    process_available(
        records,
        f"{location}/checkpoint",
        lambda batch_df, _: _append_new_records(pending, batch_df),
    )
    return pending.read()


def score_records(records: DataFrame, model_location: str, location: str) -> DataFrame:
    """Append the saved model's predictions for new records to the table at ``location`` and return all predictions."""
    model = Classifier.load(records.sparkSession, model_location)
    predictions = VersionedTable(
        records.sparkSession, f"{location}/table", _PREDICTIONS_SCHEMA
    )
    process_available(
        records,
        f"{location}/checkpoint",
        lambda batch_df, _: _append_new_records(predictions, model.score(batch_df)),
    )
    return predictions.read()


def _append_new_records(table: VersionedTable, df: DataFrame) -> None:
    append_deduplicated_by_batch(table, df, ["record_id"], BATCH_COL)
