"""Approximate reports. Each uses a fixed-size sketch per group, merged across tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_micros,
)

from hirelake.functions import dates, pay
from hirelake.operators.employers import company_key
from hirelake.operators.quantiles import QUARTILES

PERCENTILES = QUARTILES | {"p90_aed": 0.9}

# The relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000
# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Enough counters to keep a frequent item's count error below 0.05% of all rows.
MAX_TRACKED_NAMES = 6_000
# Number of intermediate merge groups, so no single task merges one sketch per input file.
MERGE_GROUPS = 256


def salary_percentiles(tags: DataFrame) -> DataFrame:
    """Estimate percentiles of plausible pay for each skill, by emirate and across all emirates."""
    estimates = percentile_approx(
        pay.PAY_COLUMN, list(PERCENTILES.values()), RANK_ACCURACY
    )
    return (
        tags.filter((col("skill") != "") & pay.is_plausible())
        .groupingSets([["skill", "emirate"], ["skill"]], "skill", "emirate")
        .agg(
            (grouping("emirate") == 1).alias("all_emirates"),
            count("*").alias("sample_size"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
        .select("skill", "all_emirates", "emirate", "sample_size", *PERCENTILES)
    )


def distinct_employers_by_week(tags: DataFrame) -> DataFrame:
    """Estimate distinct employers for each skill, per week and over a rolling four-week window.

    Tags are scanned once. The four-week estimate comes from the union of the weekly HLL sketches.
    """
    weekly_sketches = (
        tags.filter("skill != '' AND posted_at IS NOT NULL")
        .select(
            "skill", dates.week_start("posted_at").alias("week_start"), company_key()
        )
        .filter(col("company_key") != "")
        .groupBy("skill", "week_start")
        .agg(
            count("*").alias("tag_count"),
            hll_sketch_agg("company_key", HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy("skill")
        .orderBy(unix_micros("week_start"))
        .rangeBetween(-dates.to_micros(3 * dates.WEEK), 0)
    )
    return weekly_sketches.select(
        "skill",
        "week_start",
        "tag_count",
        hll_sketch_estimate("sketch").alias("employers_week"),
        hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
            "employers_4w"
        ),
    )


def heavy_hitter_employers(postings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return estimated counts for employers with at least ``min_share`` of postings.

    Postings without an employer are excluded. There are no false negatives, but employers up to
    0.1 percentage points below the threshold may also be returned.
    """
    sketches = (
        postings.select(
            company_key(), (spark_partition_id() % MERGE_GROUPS).alias("group")
        )
        .filter(col("company_key") != "")
        .groupBy("group")
        .agg(
            expr(
                f"approx_top_k_accumulate(company_key, {MAX_TRACKED_NAMES}) AS sketch"
            ),
            count("*").alias("rows"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_NAMES}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_k = inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_NAMES})"))
    estimates = sketches.select(
        top_k.alias("company_key", "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= col("total_rows") * (min_share - 0.0005)
    )
