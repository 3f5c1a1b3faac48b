"""Validation and ingestion of the uploaded CSV files in ``csv_files`` and ``csv_lines``."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs.ingest import UploadStore
from modelkeel.operators import uploads
from modelkeel.operators.psi import Baseline
from modelkeel.sources.tables import load_table, load_tables
from modelkeel.sources.workspace import new_scratch_path
from modelkeel.spec import CHURN


def resolve_dataset_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each upload's URI into bucket and object key, and assign version numbers to uploads per location."""
    resolved_df = uploads.resolve_locations(load_table(spark, data_dir, "csv_files"))
    return resolved_df.select(
        "file_id", "bucket", "object_key", "version_no", "replaced_at", "is_current"
    )


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or duplicate required columns, and any extra columns, in each upload's header."""
    return uploads.check_headers(
        *load_tables(spark, data_dir, "csv_files", "csv_lines"), CHURN.required
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, showing where a non-numeric value forces a string type."""
    return uploads.infer_types(load_table(spark, data_dir, "csv_lines"))


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid uploads into one typed table, recording rejected files and malformed lines."""
    store = UploadStore(spark, new_scratch_path(spark, "uploads"))
    store.load(load_table(spark, data_dir, "csv_lines"))
    return store.records.read()


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that a permissive load would drop or corrupt, with a reason for each."""
    store = UploadStore(spark, new_scratch_path(spark, "uploads"))
    store.quarantine(load_table(spark, data_dir, "csv_lines"))
    return store.quarantined_lines.read()


def psi_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI against the training set for each upload that has all feature columns."""
    train_df, lines_df = load_tables(spark, data_dir, "train_data", "csv_lines")
    scores_df = uploads.score_upload_drift(
        lines_df, Baseline.fit(train_df, CHURN.numeric), CHURN.features
    )
    return scores_df.select("file_id", "feature", "n_rows", "psi")
