"""File operations on Spark's configured file system, using Hadoop on the driver and Arrow on executors."""

import os
import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


@dataclass(frozen=True)
class Locations:
    """Path resolver for tasks. Paths without a scheme use Spark's default file system, not the executor's disk."""

    working_folder: str

    @classmethod
    def of(cls, spark: SparkSession) -> "Locations":
        """Create a resolver for the session's default file system, which may be HDFS or an object store."""
        return cls(resolve(spark, ".")[0].getWorkingDirectory().toString())

    def qualified(self, location: str) -> str:
        """Normalize a path or Hadoop-style URI to `scheme://authority/path`."""
        if location.startswith("file:"):
            return "file://" + os.path.abspath(
                location.removeprefix("file:").removeprefix("//")
            )
        if "://" in location and not location.startswith("/"):
            return location
        if not location.startswith("/"):
            return self.qualified(f"{self.working_folder}/{location}")
        default_uri = urlsplit(self.working_folder)
        return f"{default_uri.scheme}://{default_uri.netloc}{location}"

    def open(self, location: str) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system for a location and the path within it."""
        scheme, _, rest = self.qualified(location).partition("://")
        if scheme == "file":
            return fs.LocalFileSystem(), os.path.abspath(rest)
        authority, _, path = rest.partition("/")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root_uri not in _connections:
            _connections[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = _connections[root_uri]
        return filesystem, f"{base_path.rstrip('/')}/{path}"


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def read_small_file(spark: SparkSession, location: str) -> str:
    """Read an entire metadata file as text."""
    filesystem, path = resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_small_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a metadata file atomically. Raise `FileExistsError` if it already exists."""
    filesystem, path = resolve(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"{location} was created by another writer")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move part files from `source` to `target`, preserving relative paths. A retry moves any remaining files."""
    filesystem, source_path = resolve(spark, source)
    prefix = filesystem.makeQualified(source_path).toString()
    listing = filesystem.listFiles(source_path, True)
    files = []
    while listing.hasNext():
        files.append(listing.next().getPath())
    for file in files:
        if file.getName().startswith("part-"):
            _, target_path = resolve(
                spark, target + file.toString().removeprefix(prefix)
            )
            if not (
                filesystem.mkdirs(target_path.getParent())
                and filesystem.rename(file, target_path)
            ):
                raise OSError(f"could not move {file.toString()} to {target}")
