"""Ingest uploaded CSV files into typed tables, with an audit trail of everything that was not loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import LongType, StructField, StructType

from modelkeel.functions.columns import month_start
from modelkeel.jobs.monthly import MonthlyWorkflow
from modelkeel.jobs.upkeep import append_if_absent
from modelkeel.operators.uploads import (
    check_headers,
    classify_lines,
    faulty_lines,
    get_header_lines,
    parse_records,
    resolve_locations,
)
from modelkeel.session import run_concurrently
from modelkeel.sources.keyed import KeyedTable
from modelkeel.sources.tables import BATCH_COL
from modelkeel.sources.versioned import Part, VersionedTable
from modelkeel.sources.workspace import materialize
from modelkeel.spec import CHURN, DatasetSpec

LOADED, BAD_LOCATION, REPLACED, REFUSED = FATES = (
    "loaded",
    "bad_location",
    "replaced",
    "refused",
)

_LINE_KEY = ["file_id", "line_no"]
_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"


class UploadStore:
    """Target tables for uploaded files. Writes are idempotent: reloading the same lines adds no rows."""

    def __init__(self, spark: SparkSession, location: str, spec: DatasetSpec = CHURN):
        self.spark = spark
        self.location = location
        self.spec = spec
        records_schema = StructType(
            [
                *(StructField(name, LongType()) for name in _LINE_KEY),
                *spec.schema_of(spec.required),
            ]
        )
        rejected_schema = "file_id bigint, absent_columns array<string>, repeated_columns array<string>"
        self.records = VersionedTable(spark, f"{location}/records", records_schema)
        self.refused_files = VersionedTable(
            spark, f"{location}/refused_files", rejected_schema
        )
        self.malformed_lines = VersionedTable(
            spark, f"{location}/malformed_lines", _LINES_SCHEMA
        )
        self.quarantined_lines = VersionedTable(
            spark, f"{location}/quarantined_lines", f"{_LINES_SCHEMA}, reason string"
        )
        status_schema = StructType.fromDDL(
            f"file_id bigint, {BATCH_COL} date, fate string"
        )
        self.file_fates = KeyedTable(
            spark, f"{location}/file_fates", status_schema, ["file_id"]
        )

    def load(self, lines: DataFrame) -> None:
        """Store records from accepted files, rejected files with their offending columns, and malformed lines.

        Headers are materialized first. A single additional pass then writes both records and malformed lines.
        """
        headers = materialize(get_header_lines(lines), "headers")

        def store_lines() -> None:
            existing_keys = (
                self.records.read()
                .select(_LINE_KEY)
                .union(self.malformed_lines.read().select(_LINE_KEY))
            )
            new_lines = classify_lines(lines, headers, self.spec).join(
                existing_keys, _LINE_KEY, "left_anti"
            )
            staging = VersionedTable(
                self.spark, f"{self.location}/lines", new_lines.schema
            )
            for part in staging.stage_batches(new_lines, "is_malformed"):
                (self.malformed_lines if part.batch == "true" else self.records).commit(
                    [Part(part.path)]
                )

        rejected_df = check_headers(headers, headers, self.spec.required).where(
            "NOT accepted"
        )
        run_concurrently(
            self.spark,
            store_lines,
            lambda: append_if_absent(self.refused_files, rejected_df, ["file_id"]),
        )

    def quarantine(self, lines: DataFrame) -> None:
        """Quarantine each invalid line with its failure reason."""
        append_if_absent(
            self.quarantined_lines, faulty_lines(lines, self.spec), _LINE_KEY
        )

    def feed(
        self, workflow: MonthlyWorkflow, files: DataFrame, lines: DataFrame
    ) -> None:
        """Queue one workflow batch per upload month and record each file's load status.

        A monthly batch contains the records of the files that were current at their location at month end. It excludes
        files that were replaced within the month, have an invalid location or lack a required column. Files for the
        same month that arrive in a later call form an additional batch. Each file is loaded once, and is marked as
        loaded only after its rows have been queued.
        """
        month = month_start("uploaded_at")
        load_status = (
            when(col("bucket").isNull(), BAD_LOCATION)
            .when(month_start("replaced_at") == month, REPLACED)
            .when(col("accepted"), LOADED)
            .otherwise(REFUSED)
        )

        def queue_batches() -> None:
            checked_df = resolve_locations(files).join(
                check_headers(files, lines, self.spec.required), "file_id"
            )
            is_loaded = col("fate") == LOADED
            pending_df = checked_df.join(
                self.file_fates.read().where(is_loaded), "file_id", "left_anti"
            )
            status_df = materialize(
                pending_df.select(
                    "file_id", month.alias(BATCH_COL), load_status.alias("fate")
                ),
                "file-fates",
            )
            workflow.receive(
                parse_records(
                    lines, self.spec, status_df.where(is_loaded).drop("fate")
                ),
                "file_id",
            )
            self.file_fates.upsert(status_df)

        run_concurrently(self.spark, queue_batches, lambda: self.quarantine(lines))

    def monthly_account(self) -> DataFrame:
        """Count files by load status, and invalid lines in loaded files, for each month processed by ``feed``."""
        invalid_counts = self.quarantined_lines.read().groupBy("file_id").count()
        return (
            self.file_fates.read()
            .join(invalid_counts, "file_id", "left")
            .groupBy(BATCH_COL)
            .agg(
                *[
                    expr(f"count_if(fate = '{status}') AS files_{status}")
                    for status in FATES
                ],
                expr(
                    f"coalesce(sum(if(fate = '{LOADED}', count, 0)), 0) AS faulty_lines"
                ),
            )
        )
