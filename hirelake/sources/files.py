"""File listing and small JSON document I/O for any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_HEADER_LENGTH = 32_768


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str | None) -> bool:
    """Return whether the path is set and exists."""
    if not path:
        return False
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Recursively map file paths to sizes in bytes, skipping those Spark treats as hidden."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    sizes = {}
    for status in fs.listStatus(hadoop_path):
        child = status.getPath().toString()
        if not child.rpartition("/")[2].startswith(("_", ".")):
            sizes |= (
                list_data_files(spark, child)
                if status.isDirectory()
                else {child: status.getLen()}
            )
    return sizes


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document on the driver."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file, keeping the line ending and stripping any BOM."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        lines = bytes(stream.readNBytes(_MAX_HEADER_LENGTH)).splitlines(keepends=True)
    return lines[0].decode("utf-8-sig") if lines else ""


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document atomically, failing if the path already exists."""
    folder, _, name = path.rpartition("/")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(json.dumps(document).encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job")


class VersionedDocument:
    """A JSON document stored as numbered versions in a folder. The highest number is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.folder}/[0-9]*.json")
        sorted_files = fs.globStatus(pattern)
        return (
            int(sorted_files[-1].getPath().getName().removesuffix(".json"))
            if sorted_files
            else 0
        )

    def read(self, version: int | None = None) -> Any:
        """Read a version, by default the latest. Return ``None`` if there are no versions."""
        version = self.latest_number() if version is None else version
        return read_json(self.spark, self._path(version)) if version else None

    def write(self, document: Any, after: int | None = None) -> None:
        """Write a new version. If ``after`` is given, fail if that version has been superseded."""
        base_version = self.latest_number() if after is None else after
        write_json(self.spark, self._path(base_version + 1), document)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
