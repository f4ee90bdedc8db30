"""JSON readers for the two job posting feeds."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_substr,
    struct,
)

from hirelake.frames import collect_bounded, create_empty_df
from hirelake.schemas import FEEDS, ddl
from hirelake.sources import files
from hirelake.sources.numbering import in_file_order


class Feeds(NamedTuple):
    """Raw records from the flat and nested feeds, as batch or streaming DataFrames."""

    flat: DataFrame
    nested: DataFrame


def read_feed(
    spark: SparkSession, source: str, paths: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read a feed from splittable JSON Lines, or one JSON array per file if ``multiline`` is set.

    Unknown fields are ignored and missing fields are null. Salary bounds and ids may be JSON
    numbers or strings, and are read as strings. Malformed JSON raises an error to prevent silent
    data loss.
    """
    if not paths:
        return create_empty_df(spark, FEEDS[source])
    reader = spark.read.schema(ddl(FEEDS[source]))
    return reader.json(list(paths), mode="FAILFAST", multiLine=multiline)


def read_fetched(
    spark: SparkSession, source: str, path: str | None, landed_at: datetime
) -> DataFrame:
    """Read fetched records from a file or directory and fill in missing landing metadata.

    Each file may contain JSON Lines or a JSON array. A null ``landed_at`` defaults to the given
    timestamp, and a null ``seq`` to the record's position across the files, sorted by name.
    Returns an empty DataFrame if no path is given.
    """
    paths = (
        [file for file, size in files.list_data_files(spark, path).items() if size]
        if path
        else []
    )
    by_layout = _group_files_by_layout(spark, paths) if paths else {}
    if not by_layout:
        return create_empty_df(spark, FEEDS[source])
    dfs = (
        read_feed(spark, source, group, is_array)
        for is_array, group in by_layout.items()
    )
    defaults = {
        "seq": coalesce("seq", "place"),
        "landed_at": coalesce("landed_at", lit(landed_at)),
    }
    return in_file_order("place", *dfs, start=0).withColumns(defaults).drop("place")


def _group_files_by_layout(
    spark: SparkSession, paths: list[str]
) -> dict[bool, list[str]]:
    """Group non-blank files by whether they start with a JSON array."""
    lines = spark.read.text(paths).select(
        "_metadata.file_path",
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        regexp_substr("value", lit(r"\S")).alias("opening"),
    )
    array_flags = (
        lines.dropna().groupBy("file_path").agg(min_by("opening", "place") == "[")
    )
    by_layout: dict[bool, list[str]] = {}
    for file_uri, is_array in collect_bounded(array_flags, len(paths), "files"):
        by_layout.setdefault(is_array, []).append(unquote(file_uri))
    return by_layout
