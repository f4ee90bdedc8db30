"""Sessionization and as-of joins that avoid sorting all rows of a key in a single task.

Both use time buckets. Rows are aggregated per key and bucket, and only those aggregates, whose
number is bounded by the time range, are sorted per key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lag, struct, when

from hirelake.functions.dates import floor_time, to_micros, micros_between
from hirelake.operators.keyed import join_lookup

_NEIGHBOUR_BUCKET_SIZE = timedelta(hours=1)


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add the session start as ``run_start``. Inactivity longer than ``gap`` ends a session.

    Buckets are ``gap`` wide, so rows in one bucket share a session and each bucket's first and
    last timestamps are enough to find the boundaries. Timestamps must not be null.
    """
    bucketed_df = df.withColumn("_slot", floor_time(time_col, gap))
    bucket_keys = [*keys, "_slot"]
    buckets = bucketed_df.groupBy(*bucket_keys).agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = micros_between(lag("last").over(window), "first") <= to_micros(
        gap
    )
    starts = buckets.withColumn(
        "start", when(is_same_session, None).otherwise(col("first"))
    )
    sessions = starts.select(
        *bucket_keys, F.max("start").over(window).alias("run_start")
    )
    return join_lookup(bucketed_df, sessions, bucket_keys, "inner").drop("_slot")


def with_neighbours(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
) -> DataFrame:
    """As-of join ``other_df`` in both directions, adding the structs ``before`` and ``after``.

    Rows are matched on ``keys``, and equal timestamps count as a match. Among rows with the same
    timestamp, the one with the lowest ``tie_break`` is used. Timestamps must not be null.
    """
    other_struct = struct(
        time_col, tie_break, *other_df.drop(*keys, time_col, tie_break).columns
    ).alias("other")
    timeline = (
        other_df.select(*keys, time_col, other_struct)
        .unionByName(df.select(*keys, time_col), allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.min("other").alias("other"))
        .withColumn("_slot", floor_time(time_col, _NEIGHBOUR_BUCKET_SIZE))
    )
    bucket_keys = [*keys, "_slot"]
    buckets = timeline.groupBy(*bucket_keys).agg(
        F.min("other").alias("head"), F.max("other").alias("tail")
    )
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_neighbours = buckets.select(
        *bucket_keys,
        F.max("tail").over(preceding_window.orderBy("_slot")).alias("before"),
        F.min("head").over(preceding_window.orderBy(desc("_slot"))).alias("after"),
    )
    running_window = Window.partitionBy(*bucket_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    neighbours = join_lookup(timeline, bucket_neighbours, bucket_keys, "inner").select(
        *keys,
        time_col,
        coalesce(F.max("other").over(running_window.orderBy(time_col)), "before").alias(
            "before"
        ),
        coalesce(
            F.min("other").over(running_window.orderBy(desc(time_col))), "after"
        ).alias("after"),
    )
    return join_lookup(df, neighbours, [*keys, time_col], "inner")
