"""Helpers for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 6

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Workflows reuse the same few hundred generated classes for every batch, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The default config is a convenience; the library works with any session."""
    builder = SparkSession.builder.appName("modelkeel").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config key if it is unset. The value is visible to all threads sharing the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args)``. On exit, wait for all submitted calls and re-raise the first failure."""
    futures: list[Future] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:

        def submit(func: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on all items concurrently and return the results in order."""
    with background_jobs(spark) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Call all functions concurrently and return the results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
