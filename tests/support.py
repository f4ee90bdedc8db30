"""Test helpers for reading sample tables, building input DataFrames and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hirelake.frames import create_local_df
from hirelake.schemas import Schema
from hirelake.sources.tables import SCHEMAS


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@cache
def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_df(
    spark: SparkSession, schema: Schema, columns: str, rows: Iterable, **defaults
) -> DataFrame:
    """Create a DataFrame from values for ``columns``, filling the rest with ``defaults`` or null."""
    records = [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]
    return create_local_df(spark, records, schema)


@contextmanager
def temporary_spark_conf(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle records written by its Spark jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        job_stages = {}
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            # In long sessions, the status store evicts skipped stages first. They did no work
            # and can be ignored, but every stage that ran must still be present.
            with suppress(Py4JJavaError):
                job_stages[stage_id] = status_store.lastStageAttempt(stage_id)
        num_completed = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert (
            num_completed >= status_store.job(job_id).numCompletedStages()
        ), "a stage that ran is missing"
        stages |= job_stages
    return list(stages.values())


def run_sql_to_arrow(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def run_sql(data_dir: str, query: str) -> list[dict]:
    return run_sql_to_arrow(data_dir, query).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert rows match on the columns of ``actual``, in any order and within float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []

    def row_sort_key(row: dict) -> list[str]:
        return [_to_sort_key(row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key),
        sorted(expected, key=row_sort_key),
        strict=True,
    ):
        mismatches = {
            name: expected_row[name]
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _to_sort_key(value) -> str:
    if isinstance(value, int | float | Decimal):
        return f"{float(value) + 0.0:.5f}"
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
