"""Schemas and loaders for the churn tables, each a ``<name>.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from modelkeel.session import map_concurrently
from modelkeel.spec import CHURN, DatasetSpec

BATCH_COL = "batch_month"

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_MOMENT = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCORED_ROWS_SCHEMA = _build_schema(
    run_id=_TEXT,
    customerid=_TEXT,
    scored_at=_MOMENT,
    probability=_DOUBLE,
    prediction=_TEXT,
    churn=_TEXT,
)
EXPERIMENTS_SCHEMA = _build_schema(
    experiment_id=_LONG, experiment_name=_TEXT, created_at=_MOMENT
)
RUNS_SCHEMA = _build_schema(
    run_id=_TEXT,
    experiment_id=_LONG,
    execution_id=_LONG,
    run_status=_TEXT,
    started_at=_MOMENT,
    ended_at=_MOMENT,
)
RUN_METRICS_SCHEMA = _build_schema(
    run_id=_TEXT,
    metric_key=_TEXT,
    metric_value=_DOUBLE,
    step_no=_LONG,
    logged_at=_MOMENT,
)
RUN_PARAMS_SCHEMA = _build_schema(
    run_id=_TEXT, param_key=_TEXT, param_value=_TEXT, logged_at=_MOMENT
)


def record_schema(spec: DatasetSpec = CHURN) -> StructType:
    """Return the production record schema: ingestion metadata followed by the dataset's columns."""
    metadata_schema = _build_schema(
        record_id=_LONG, batch_month=DateType(), observed_at=_MOMENT, arrived_at=_MOMENT
    )
    return StructType([*metadata_schema, *spec.schema])


def batched_schema(spec: DatasetSpec = CHURN) -> StructType:
    """Return the schema of the training and pending sets: features, label and batch month."""
    return StructType(
        [*spec.schema_of(spec.required), StructField(BATCH_COL, DateType())]
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return map_concurrently(
        spark, lambda name: load_table(spark, data_dir, name), names
    )
