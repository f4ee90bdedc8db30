"""Copy-on-write Parquet tables with atomic commits.

Spark cannot overwrite files that it is reading, and a job that fails during an overwrite leaves
a partial table. Each change therefore writes new files alongside the old ones, then publishes a
manifest listing the files of the new version. Files are never modified or deleted, which gives
readers snapshot isolation. If two writers conflict, the second one fails, provided that the file
system renames atomically and without overwriting.
"""

import hashlib
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, md5, regexp_extract, struct
from pyspark.sql.types import StructType

from hirelake.frames import collect_bounded, create_empty_df, project_to_schema
from hirelake.operators.keyed import split_by_bloom_filter
from hirelake.schemas import Schema, ddl
from hirelake.sources import files
from hirelake.sources.scratch import materialize, release

# An edit also compacts the small files of any age bucket that has at least this many.
SMALL_FILE_COUNT_THRESHOLD = 4
SMALL_FILE_BYTES = 4 * 1024 * 1024
# Rows share a file only if their ``age`` falls in the same four-week bucket.
AGE_BUCKET_SECONDS = 28 * 24 * 3600
# Target file size for the unchanged rows that a merge copies.
FILE_BYTES = 16 * 1024 * 1024
# A merge flags matched rows in a bitmap, which is broadcast if it has at most this many blocks.
MAX_BROADCAST_BLOCKS = 100_000

_ROW_POSITION_EXPRS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_block": "_metadata.row_index div 4096",
    "_word": "tinyint(_metadata.row_index div 64 % 64)",
    "_bit": "int(_metadata.row_index % 64)",
}


class DataFile(NamedTuple):
    """A Parquet file in a table. ``width`` is its column count, if known."""

    path: str
    size: int
    width: int | None

    @property
    def name(self) -> str:
        """The file's base name."""
        return self.path.rpartition("/")[2]

    @property
    def span(self) -> str:
        """The file's age bucket, or an empty string if it is not partitioned by age."""
        return self.path.split("/")[-2].partition("span=")[2]


class Version(NamedTuple):
    """A table snapshot. ``mark`` is the ID of the last micro-batch that it includes."""

    number: int
    files: list[DataFile]
    mark: int | None


class VersionedTable:
    """A versioned Parquet table in its own folder. It reads as empty until first written.

    ``defaults`` gives the SQL default for each column that older files may lack. ``part_column``
    partitions the table so that each partition can be read and overwritten independently.
    ``age`` is a SQL timestamp expression used to bucket old and recent rows into separate files.
    Since changes mostly affect recent rows, this avoids rewriting old files. Rows within each
    age-bucketed file are sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        part_column: str | None = None,
        defaults: Mapping[str, str] | None = None,
        age: str | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = schema
        self.part_column = part_column
        self.defaults = defaults or {}
        self.age = age
        self.order = order
        self._versions = files.VersionedDocument(spark, f"{path}/versions")

    def version(self) -> Version:
        """Return the current version, numbered 0 if the table was never written."""
        number = self._versions.latest_number()
        manifest = self._versions.read(number) or {"files": [], "mark": None}
        data_files = [
            DataFile(
                f"{self.path}/{path}" if path.startswith("data/") else path, size, width
            )
            for path, size, width in manifest["files"]
        ]
        return Version(number, data_files, manifest["mark"])

    def exists(self) -> bool:
        """Return whether the table has been created or written."""
        return self._versions.latest_number() > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self.version(), [])

    def clone_from(self, parquet_path: str) -> None:
        """Initialize the table as a writable shallow clone of a Parquet file or folder.

        The source is never modified. A partitioned source is deep-copied, because its partition
        values are stored in folder names rather than in the data files.
        """
        if self.version().files:
            raise FileExistsError(f"{self.path} holds data already")
        sizes = files.list_data_files(self.spark, parquet_path)
        root = files.qualify_path(self.spark, parquet_path)
        if any("=" in path.removeprefix(root) for path in sizes):
            self.replace(
                self.spark.read.schema(self._file_schema).parquet(parquet_path)
            )
        else:
            self._publish(
                self.version(), [DataFile(*file, None) for file in sizes.items()]
            )

    def read(self, partition: str | None = None) -> DataFrame:
        """Read the current version of the table, or a single partition of it."""
        data_files = self.version().files
        return self._read(
            data_files
            if partition is None
            else filter(_partition_filter([partition]), data_files)
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append to the table and return the written rows."""
        return self._edit(lambda file: False).commit(df, batch_id)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table and return the written rows."""
        return self._edit(lambda file: True).commit(df, batch_id)

    def replace_parts(self, partitions: Iterable[str], df: DataFrame) -> DataFrame:
        """Overwrite the given partitions, even those absent from ``df``; return the new rows."""
        return self._edit(_partition_filter(partitions)).commit(df)

    def edit(self, keys: DataFrame, predicate: Column | str = "true") -> "Edit":
        """Begin a rewrite of the files containing any of the keys, plus any due for compaction.

        ``predicate`` restricts the key search to relevant rows, which allows data skipping.
        """
        base = self.version()
        if not base.files:
            return Edit(self, base, [])
        return Edit(
            self,
            base,
            _select_files_to_rewrite(base, self._search(base, keys, predicate)),
        )

    def merge(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> "Edit":
        """Prepare an edit that replaces the rows matching ``keys`` with their ``transform`` output.

        Only matched rows enter its joins. Other rows in their files are copied without a shuffle.
        """
        base = self.version()
        if not base.files:
            return Edit(
                self, base, [], self._write(transform(self._read([])), balance=False)
            )
        bitmaps = materialize(
            self._search(base, keys)
            .groupBy("span", "file_name", "file_size", "_file", "_block", "_word")
            .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS bits"))
            .groupBy("span", "file_name", "file_size", "_file", "_block")
            .agg(F.expr("map_from_entries(collect_list((_word, bits))) AS _marks"))
        )
        old_files, blocks = _select_files_to_rewrite(base, bitmaps), bitmaps.select(
            "_file", "_block", "_marks"
        )
        if blocks.count() <= MAX_BROADCAST_BLOCKS:
            blocks = broadcast(blocks)

        def read_by_bitmap(data_files: list[DataFile], match_bit: int) -> DataFrame:
            indexed_df = self._scan(data_files).select("*", *_row_position_columns())
            joined_df = indexed_df.join(blocks, ["_file", "_block"], "left")
            return joined_df.filter(
                f"getbit(nvl(_marks[_word], 0), _bit) = {match_bit}"
            )[[*self.schema]]

        outputs = [
            project_to_schema(
                transform(
                    read_by_bitmap(old_files, 1) if old_files else self._read([])
                ),
                self.schema,
            )
        ]
        for group in _group_by_age_bucket(old_files):
            unchanged_df = read_by_bitmap(group, 0)
            num_partitions = math.ceil(sum(file.size for file in group) / FILE_BYTES)
            outputs.append(
                unchanged_df.coalesce(num_partitions)
                if group[-1].span
                else unchanged_df
            )
        new_files = self._write(reduce(DataFrame.union, outputs), balance=False)
        release(bitmaps)
        return Edit(self, base, old_files, new_files)

    def widen(self) -> None:
        """Rewrite files that may be missing schema columns, backfilling their defaults."""
        edit = self._edit(lambda file: file.width != len(self.schema))
        if edit.taken:
            edit.commit(edit.rows())

    def unused_files(self) -> list[str]:
        """List unreferenced files in the data folder, left by old versions or uncommitted edits."""
        folder = f"{self.path}/data"
        sizes = (
            files.list_data_files(self.spark, folder)
            if files.exists(self.spark, folder)
            else {}
        )
        return sorted(sizes.keys() - {file.path for file in self.version().files})

    def _edit(self, should_replace: Callable[[DataFile], bool]) -> "Edit":
        base = self.version()
        return Edit(self, base, [file for file in base.files if should_replace(file)])

    def _search(
        self, base: Version, keys: DataFrame, predicate: Column | str = "true"
    ) -> DataFrame:
        """Return the file and row position of each row that matches one of the keys."""
        join_key = struct(*keys.columns).alias("_key")
        bucket = regexp_extract("_metadata.file_path", "span=([^/]*)/[^/]*$", 1).alias(
            "span"
        )
        filtered_df = self._scan(base.files).filter(predicate)
        position_columns = (
            bucket,
            "_metadata.file_name",
            "_metadata.file_size",
            *_row_position_columns(),
        )
        candidates, _ = split_by_bloom_filter(
            filtered_df.select(*keys.columns, *position_columns), keys
        )
        keyed_df = candidates.withColumn("_key", join_key).drop(*keys.columns)
        return keyed_df.join(keys.select(join_key), "_key", "left_semi").drop("_key")

    @cached_property
    def _file_schema(self) -> StructType:
        schema = StructType.fromDDL(ddl(self.schema))
        for name, value in self.defaults.items():
            schema[name].metadata = {"EXISTS_DEFAULT": value}
        return schema

    def _scan(self, data_files: list[DataFile]) -> DataFrame:
        return self.spark.read.schema(self._file_schema).parquet(
            *(file.path for file in data_files)
        )

    def _read(self, data_files: Iterable[DataFile]) -> DataFrame:
        data_files = list(data_files)
        return (
            self._scan(data_files)
            if data_files
            else create_empty_df(self.spark, self.schema)
        )

    def _write(self, df: DataFrame, balance: bool = True) -> list[DataFile]:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        df = project_to_schema(df, self.schema)
        partition_columns = []
        if self.part_column:
            df = df.withColumn("part", md5(self.part_column))
            partition_columns = ["part"]
        elif self.age:
            bucketed_df = df.withColumn(
                "span", F.expr(f"unix_seconds({self.age}) div {AGE_BUCKET_SECONDS}")
            )
            # Rebalancing produces evenly sized files per age bucket and splits skewed buckets.
            balanced_df = (
                bucketed_df.hint("rebalance", "span") if balance else bucketed_df
            )
            df = balanced_df.sortWithinPartitions("span", *self.order)
            partition_columns = ["span"]
        df.write.partitionBy(*partition_columns).parquet(folder, compression="zstd")
        sizes = files.list_data_files(self.spark, folder)
        return [DataFile(path, size, len(self.schema)) for path, size in sizes.items()]

    def _publish(
        self, base: Version, data_files: list[DataFile], batch_id: int | None = None
    ) -> None:
        # Store relative paths for the table's own files so that its folder can be moved.
        data_prefix = f"{self.path}/data/"
        entries = [
            file._replace(path=file.path.replace(data_prefix, "data/", 1))
            for file in data_files
        ]
        manifest = {
            "files": entries,
            "mark": base.mark if batch_id is None else batch_id,
        }
        self._versions.write(manifest, after=base.number)


@dataclass(frozen=True)
class Edit:
    """A pending transaction that replaces the ``taken`` files of a version with ``written``."""

    table: VersionedTable
    base: Version
    taken: Sequence[DataFile]
    written: Sequence[DataFile] = ()

    def rows(self) -> DataFrame:
        """Read all rows from the files being replaced."""
        return self.table._read(self.taken)

    def prepare(self, df: DataFrame) -> "Edit":
        """Stage the replacement rows. They are invisible to readers until published."""
        return replace(self, written=self.table._write(df))

    def new_rows(self) -> DataFrame:
        """Read the rows staged by ``prepare``."""
        return self.table._read(self.written)

    def publish(self, batch_id: int | None = None) -> None:
        """Publish the staged files as a new version. This is metadata-only, with no Spark job."""
        removed_files = set(self.taken)
        retained_files = [file for file in self.base.files if file not in removed_files]
        self.table._publish(self.base, [*retained_files, *self.written], batch_id)

    def commit(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Prepare and publish the edit, then return the written rows."""
        prepared = self.prepare(df)
        prepared.publish(batch_id)
        return prepared.new_rows()


def _row_position_columns() -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in _ROW_POSITION_EXPRS.items()]


def _select_files_to_rewrite(base: Version, matches: DataFrame) -> list[DataFile]:
    """Return the files containing matched rows, plus small files due for compaction."""
    matched_files_df = matches.select("span", "file_name", "file_size").distinct()
    file_keys = set(collect_bounded(matched_files_df, len(base.files), "files"))
    matched_files = {
        file for file in base.files if (file.span, file.name, file.size) in file_keys
    }
    small_files = [
        file
        for file in base.files
        if file.size < SMALL_FILE_BYTES and file not in matched_files
    ]
    bucket_counts = Counter(file.span for file in small_files)
    return sorted(
        matched_files
        | {
            file
            for file in small_files
            if bucket_counts[file.span] >= SMALL_FILE_COUNT_THRESHOLD
        }
    )


def _group_by_age_bucket(data_files: list[DataFile]) -> list[list[DataFile]]:
    """Group files by age bucket, combining adjacent small buckets."""
    groups, bucket_key = [], attrgetter("span")
    for bucket_files in (
        list(group)
        for _, group in groupby(sorted(data_files, key=bucket_key), bucket_key)
    ):
        if (
            groups
            and sum(file.size for file in groups[-1] + bucket_files) < SMALL_FILE_BYTES
        ):
            groups[-1] += bucket_files
        else:
            groups.append(bucket_files)
    return groups


def _partition_filter(partitions: Iterable[str]) -> Callable[[DataFile], bool]:
    """Return a predicate that matches files in the given partitions.

    Folder names use a hash of the partition value to prevent invalid paths and path traversal.
    """
    folders = {
        f"part={hashlib.md5(value.encode()).hexdigest()}" for value in partitions
    }
    return lambda file: file.path.split("/")[-2] in folders
