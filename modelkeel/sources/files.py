"""Manage small metadata files and directory entries on any Spark-accessible file system. No row data is processed."""

import json
import uuid

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from modelkeel.errors import NotFoundError, PublishError


def to_spark_uri(spark: SparkSession, location: str) -> str:
    """Normalize a location for Spark, rewriting ``s3://`` to ``s3a://`` unless the cluster supports ``s3://``."""
    location = str(location).rstrip("/")
    if location.startswith("s3://") and not spark._jsc.hadoopConfiguration().get(
        "fs.s3.impl"
    ):
        return "s3a://" + location.removeprefix("s3://")
    return location


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._to_path(to_spark_uri(spark, location))
        self._file_system = self._with_checksums = path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if is_instance_of(
            spark.sparkContext._gateway,
            self._file_system,
            "org.apache.hadoop.fs.LocalFileSystem",
        ):
            # Use the raw file system to avoid writing a checksum sidecar for every file.
            self._file_system = self._file_system.getRawFileSystem()
        self._path = self._file_system.makeQualified(path)
        self.uri: str = self._path.toString()

    def names(self) -> list[str]:
        if not self._file_system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._to_path(self._path, name))

    def read(self, name: str) -> bytes:
        stream = self._file_system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target = self._to_path(self._path, name)
        temp_path = self._to_path(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise PublishError(f"{self.uri}/{name} was written by someone else")

    def move(self, name: str, new_name: str, with_checksum: bool) -> None:
        """Rename a file or directory, optionally with its local checksum file. The target is never overwritten."""
        source = self._to_path(self._path, name)
        target = self._to_path(self._path, new_name)
        file_system = self._with_checksums if with_checksum else self._file_system
        if file_system.exists(target) or not file_system.rename(source, target):
            raise PublishError(f"{self.uri}/{name} could not be moved to {new_name}")


class VersionedDocument:
    """A JSON document whose versions are stored as numbered files, starting at 0."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)
        stems = (name.removesuffix(".json") for name in self._folder.names())
        self._latest = max(
            (int(stem) for stem in stems if stem.isdecimal()), default=-1
        )

    def latest(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        version = self._latest
        while self._folder.has(self._name(version + 1)):
            version += 1
        self._latest = version
        return version

    def read(self, version: int | None = None) -> dict:
        name = self._name(max(self.latest(), 0) if version is None else version)
        if not self._folder.has(name):
            raise NotFoundError(f"{self._folder.uri} holds no {name}")
        return json.loads(self._folder.read(name))

    def write(self, document: dict, version: int | None = None) -> None:
        name = self._name(self.latest() + 1 if version is None else version)
        self._folder.create(name, json.dumps(document).encode())

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
