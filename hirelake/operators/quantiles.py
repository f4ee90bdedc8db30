"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    log1p,
    percentile,
    rint,
    signum,
    struct,
)

from hirelake.functions import ColumnOrName
from hirelake.functions.pay import PAY_COLUMN
from hirelake.operators.keyed import join_lookup
from hirelake.sources.scratch import materialize

QUARTILES = {"p25_aed": 0.25, "median_aed": 0.5, "p75_aed": 0.75}

# Buckets per factor of e. Values in one bucket differ by less than 0.01%, or by 0.0001 near 0.
_NUM_BUCKETS = 16_384


def pay_histogram(jobs: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Count ``jobs`` per group and pay value.

    Pay is in whole dirhams, so each group yields at most a few hundred thousand rows regardless
    of its size. Quantiles over the histogram are exact, and cheap even for heavily skewed keys.
    """
    return jobs.groupBy(*keys, PAY_COLUMN).agg(count("*").alias("jobs"))


def median_pay() -> Column:
    """Aggregate a pay histogram to its median, averaging the middle two values for even counts."""
    return percentile(PAY_COLUMN, 0.5, col("jobs"))


def mean_of_histogram() -> Column:
    """Aggregate a pay histogram to its weighted mean, ignoring null pay."""
    return expr(
        f"sum({PAY_COLUMN} * jobs) / sum(jobs) FILTER (WHERE {PAY_COLUMN} IS NOT NULL)"
    )


def quartiles() -> Column:
    """Aggregate a pay histogram to interpolated quartiles, rounded half-even to whole dirhams."""
    percentiles = percentile(PAY_COLUMN, list(QUARTILES.values()), col("jobs"))
    return struct(
        *(
            rint(percentiles[i]).cast("bigint").alias(name)
            for i, name in enumerate(QUARTILES)
        )
    )


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute per-group aggregates along with the exact median of a high-cardinality column.

    A first pass builds a fine log-scale histogram and finds the one or two buckets containing the
    median. Only the values in those buckets are ranked. Values must not be null.
    """
    df = materialize(df)
    signed_log = log1p(F.abs(value_col)) * signum(value_col)
    bucketed_df = df.select(
        *keys, value_col, floor(signed_log * _NUM_BUCKETS).alias("bucket")
    )
    bucket_keys = [*keys, "bucket"]
    # True if the ``count`` sorted values at offset ``before`` cover the midpoint of ``total``.
    contains_median = expr("before * 2 <= total AND (before + count) * 2 >= total")

    group_window = Window.partitionBy(*keys)
    position_columns = {
        "total": F.sum("count").over(group_window),
        "before": F.sum("count").over(group_window.orderBy("bucket")) - col("count"),
    }
    median_buckets = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .withColumns(position_columns)
        .filter(contains_median)
    )

    candidates = join_lookup(
        bucketed_df, median_buckets.drop("count"), bucket_keys, "inner"
    )
    value_counts = candidates.groupBy(
        *bucket_keys, "total", "before", value_col
    ).count()
    offset = F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    ) - col("count")
    middle_values = value_counts.withColumn("before", col("before") + offset).filter(
        contains_median
    )
    medians = middle_values.groupBy(*keys).agg(avg(value_col).alias(output_col))
    return join_lookup(df.groupBy(*keys).agg(*aggregates), medians, keys)
