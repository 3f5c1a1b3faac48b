"""Helpers for intermediate results: large ones go to shared storage, small ones are embedded in the query plan."""

import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelkeel.errors import NoSharedFolderError


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """The name of a new folder below ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelkeel-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/modelkeel/{purpose}-{uuid.uuid4().hex}"


def store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, purpose: str = "rows", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` to shared storage, so the result is computed once and survives executor loss."""
    return store(rows, new_scratch_path(rows.sparkSession, purpose), partition_by)


def to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def to_arrow_table(records: Iterable[Sequence], schema: StructType) -> pa.Table:
    record_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(record_dicts, to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records. Using Arrow gives it a known size and avoids Python workers."""
    schema = to_nullable_schema(schema)
    return spark.createDataFrame(to_arrow_table(records, schema), schema)
