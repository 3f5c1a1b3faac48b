"""Combine job: append one CSV dataset to another and publish the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelkeel.session import map_concurrently
from modelkeel.sources.datasets import publish_dataset, read_raw_dataset
from modelkeel.sources.formats import CSV, FileFormat
from modelkeel.spec import CHURN, DatasetSpec


def combine_datasets(
    spark: SparkSession,
    run_id: str,
    first_uri: str,
    second_uri: str,
    destination_uri: str,
    single_file: bool = False,
    spec: DatasetSpec = CHURN,
    files: FileFormat = CSV,
    header: Sequence[str] | None = None,
) -> str:
    """Publish the union of both inputs, including duplicates, and return the fully qualified destination URI.

    Both inputs are checked for the feature and label columns and for malformed records before anything is written.
    Other columns are dropped. Field text is preserved, and column names are taken from the first input. If ``header``
    is given, both inputs must use those exact names. The destination may be one of the inputs. Retries are idempotent:
    the same run does not append its rows twice.
    """

    def read_as_strings(uri: str) -> DataFrame:
        df = read_raw_dataset(
            spark, uri, header or spec.required, files, exact_names=header is not None
        )
        return df.select(*[col(name).cast("string") for name in df.columns])

    first_df, second_df = map_concurrently(
        spark, read_as_strings, [first_uri, second_uri]
    )
    idempotency_key = f"{run_id}: {first_uri} + {second_uri}" if run_id else None
    return publish_dataset(
        first_df.union(second_df), destination_uri, single_file, idempotency_key
    )
