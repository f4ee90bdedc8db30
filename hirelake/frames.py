"""Utilities for DataFrames and Spark actions."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.schemas import Schema, ddl


def project_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with null."""
    existing_columns = set(df.columns)
    exprs = {
        name: f"`{name}`" if name in existing_columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return project_to_schema(spark.range(1).drop("id").where("false"), schema)


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local records, filling missing keys with null.

    Reading the result does not start a Python worker.
    """
    if not records:
        return create_empty_df(spark, schema)
    struct = StructType.fromDDL(ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition before expensive work if there are too few input files to use the cores well."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df if len(df.inputFiles()) * 2 > parallelism else df.repartition(parallelism)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Copy a session's config into a new session, isolating ``overrides`` from other queries."""
    session = spark.newSession()
    base_conf = {
        key: val
        for key, val in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**base_conf, **overrides}.items():
        session.conf.set(key, value)
    return session


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect configuration or metadata rows, raising if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


@contextmanager
def submit_actions(
    spark: SparkSession, actions: Sequence[Callable[[], Any]], max_workers: int
) -> Iterator[list[Future]]:
    """Submit independent Spark actions to a thread pool in order and yield their futures.

    Exiting the context cancels pending actions and waits for running ones to finish.
    """
    pool = ThreadPoolExecutor(max_workers)
    # Each thread needs its own copy of the caller's job group and other local properties.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    try:
        yield [pool.submit(copy_context().run, action) for action in wrapped_actions]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with submit_actions(spark, actions, max(len(actions), 1)) as futures:
        return [future.result() for future in futures]
