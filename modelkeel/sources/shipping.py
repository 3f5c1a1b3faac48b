"""Distribute this library to the executors, for operators that run its code inside tasks."""

import io
import threading
import zipfile
from importlib import resources
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from modelkeel.sources.files import Folder
from modelkeel.sources.workspace import new_scratch_path

_ARCHIVE_NAME = "modelkeel-tasks.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is installed only on the driver."""
    with _lock:
        if spark.sparkContext not in _shipped_contexts:
            folder = Folder(spark, new_scratch_path(spark, "library"))
            folder.create(_ARCHIVE_NAME, _zip_sources())
            spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
            _shipped_contexts.add(spark.sparkContext)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        stack = [("modelkeel", resources.files("modelkeel"))]
        while stack:
            path, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{path}/{child.name}", child) for child in entry.iterdir()]
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    return buffer.getvalue()
