"""Maintenance of the stored datasets. Several plans deliberately repeat a write to simulate a job retry."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import StringType, StructField, StructType

from modelkeel.errors import PublishError
from modelkeel.jobs import upkeep
from modelkeel.operators.batches import count_duplicates
from modelkeel.operators.prepare import is_positive
from modelkeel.session import map_concurrently, run_concurrently
from modelkeel.sources.formats import CSV
from modelkeel.sources.tables import (
    BATCH_COL,
    batched_schema,
    load_table,
    load_tables,
    record_schema,
)
from modelkeel.sources.versioned import VersionedTable
from modelkeel.sources.workspace import create_local_df, new_scratch_path
from modelkeel.spec import CHURN


def export_monthly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export production records as CSV partitioned by batch, overwrite the latest batch, and read the export back."""
    prod_df = load_table(spark, data_dir, "prod_data")
    export_table = VersionedTable(
        spark, new_scratch_path(spark, "export"), record_schema(), CSV
    )
    if batches := upkeep.replace_batches(export_table, prod_df, BATCH_COL):
        upkeep.replace_batches(
            export_table, prod_df.where(col(BATCH_COL) == max(batches)), BATCH_COL
        )
    return export_table.read()


def accumulate_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new production batches to the pending set. Runs twice to exercise idempotency."""
    pending_table = _create_versioned_table(spark, data_dir, "untrained_data")
    prod_df = load_table(spark, data_dir, "prod_data")
    for _ in range(2):
        upkeep.append_new_batches(pending_table, prod_df, BATCH_COL)
    return pending_table.read()


def promote_pending_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote pending batches that are not yet in the training set. Runs twice to exercise idempotency."""
    train_table, pending_table = map_concurrently(
        spark,
        partial(_create_versioned_table, spark, data_dir),
        ["train_data", "untrained_data"],
    )
    for _ in range(2):
        upkeep.promote_new_batches(train_table, pending_table, BATCH_COL)
    return train_table.read()


def publish_training_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one version of the training set per production batch, then read back and summarize each version.

    A final publish deliberately fails mid-write and creates no version.
    """
    initial_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    train_table = VersionedTable(
        spark, new_scratch_path(spark, "training"), batched_schema()
    )
    _, batches = run_concurrently(
        spark,
        lambda: train_table.publish(initial_df),
        lambda: train_table.stage_batches(prod_df, BATCH_COL),
    )
    for batch in batches:
        train_table.commit([batch])
    failing_df = train_table.read().where("raise_error('the source broke off') IS NULL")
    with suppress(PublishError):
        train_table.publish(
            train_table.read_parts(batches[-1:]).union(failing_df), min_rows=1
        )
    return summarize_versions(train_table)


def upsert_training_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest production record into the training set, replacing their outdated rows."""
    initial_df, prod_df = load_tables(spark, data_dir, "train_data", "prod_data")
    scratch_dir = new_scratch_path(spark, "merge")
    schema = StructType([*CHURN.schema, StructField(upkeep.MERGE_ACTION, StringType())])
    train_table = VersionedTable(spark, f"{scratch_dir}/training", schema)
    train_table.publish(initial_df.withColumn(upkeep.MERGE_ACTION, lit("kept")))
    upkeep.upsert_latest_records(
        train_table,
        prod_df,
        VersionedTable(spark, f"{scratch_dir}/without_id", record_schema()),
    )
    return train_table.read()


def audit_repeated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that are duplicated in the training set, or would be after the next promotion.

    Returns one row per batch of the training set and of the pending set; a null month groups the rows that have no
    batch. ``n_copies`` above 1 means that the whole batch was appended that many times, and ``in_both_sets`` that it
    is still pending although it has been promoted.
    """
    train_df, pending_df = (
        load_table(spark, data_dir, name).select(
            lit(name).alias("dataset"), BATCH_COL, *CHURN.required
        )
        for name in ("train_data", "untrained_data")
    )
    counts_df = count_duplicates(
        train_df.union(pending_df), CHURN.required, ["dataset", BATCH_COL]
    )
    return counts_df.withColumn(
        "in_both_sets", count(BATCH_COL).over(Window.partitionBy(BATCH_COL)) == 2
    )


def repair_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by a pending set that was never cleared, and return both repaired datasets.

    Drops pending rows already in the training set and keeps one copy of any batch that was appended several times.
    """
    train_table, pending_table = map_concurrently(
        spark,
        partial(_create_versioned_table, spark, data_dir),
        ["train_data", "untrained_data"],
    )
    upkeep.deduplicate_datasets(train_table, pending_table, BATCH_COL)
    return (
        train_table.read()
        .selectExpr("'training' AS dataset", "*")
        .union(pending_table.read().selectExpr("'pending'", "*"))
    )


def summarize_versions(train_table: VersionedTable) -> DataFrame:
    """Summarize each version. Versions share most parts, so aggregate each part once and roll up by version."""
    current_version_no = train_table.version().number
    versions = [
        train_table.version(version_no) for version_no in range(current_version_no + 1)
    ]
    parts = list(dict.fromkeys(part for version in versions for part in version.parts))
    version_parts = [
        (version.number, version.parts[-1].batch, parts.index(part))
        for version in versions
        for part in version.parts
    ]
    part_dfs = [
        train_table.read_parts([part]).withColumn("part_no", lit(i))
        for i, part in enumerate(parts)
    ]
    aggregations = {
        "n_rows": count("*"),
        "n_churned": count_if(is_positive()),
        "tenure_sum": F.sum("tenure"),
    }
    return (
        reduce(DataFrame.union, part_dfs)
        .groupBy("part_no")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
        .join(
            create_local_df(
                train_table.spark,
                version_parts,
                "version_no int, batch string, part_no int",
            ),
            "part_no",
            "right",
        )
        .groupBy("version_no", col("batch").cast("date").alias(BATCH_COL))
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in aggregations])
        .withColumn("is_current", col("version_no") == current_version_no)
    )


def _create_versioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable:
    table = VersionedTable(spark, new_scratch_path(spark, name), batched_schema())
    upkeep.replace_batches(table, load_table(spark, data_dir, name), BATCH_COL)
    return table
