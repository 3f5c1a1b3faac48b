"""Results must not change when tasks fail after producing their output and are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path
from unittest import mock

from pyspark import TaskContext

from modelkeel.llm import queries
from modelkeel.session import start_session
from modelkeel.sources import workspace

# These queries are retry-sensitive: they write files from tasks, number rows by position, and salt by task.
QUERIES = [
    queries.stored_token_ids,
    queries.packed_sequences,
    queries.deduplicated_lines,
]


def results_with_retries(data_dir: str, folder: str) -> list:
    """Run the queries with task retries enabled, failing each task that stores rows at the end of its first attempt."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": folder,
    }
    spark = start_session("local[3,2]", spark_conf)
    original_store = workspace.store
    spark.sparkContext.setLogLevel("OFF")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            Path(folder, f"failed-{TaskContext.get().taskAttemptId()}").touch()
            raise RuntimeError("a failure made up for the test")

    def store_with_injected_failure(df, *args):
        return original_store(df.mapInArrow(fail_first_attempt, df.schema), *args)

    with spark, mock.patch.object(workspace, "store", store_with_injected_failure):
        return [sorted(query(spark, data_dir).collect()) for query in QUERIES]


def test_task_retries_do_not_change_results(spark, small_dir, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(results_with_retries, small_dir, str(tmp_path))
        assert [
            sorted(query(spark, small_dir).collect()) for query in QUERIES
        ] == retry_future.result()
    assert len(list(tmp_path.glob("failed-*"))) >= len(QUERIES)
    (manifest,) = tmp_path.rglob("manifest")
    assert (
        len(list(tmp_path.rglob("*.ids"))) > spark.read.parquet(str(manifest)).count()
    )
