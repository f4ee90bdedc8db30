"""Salary reports. All quantiles are exact and computed from pay histograms instead of job rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from hirelake.functions import pay
from hirelake.functions.numbers import round_to_bigint
from hirelake.functions.pay import PAY_COLUMN
from hirelake.functions.text import fold
from hirelake.operators.employers import company_key
from hirelake.operators.imputation import PEER_KEYS, with_narrowest_peers
from hirelake.operators.keyed import join_lookup
from hirelake.operators.quantiles import (
    mean_of_histogram,
    median_pay,
    pay_histogram,
    quartiles,
    summarize_with_median,
)

CUBE_FILTERS = ("emirate", "sector", "seniority_band", "salary_source")


def salary_bands(jobs: DataFrame, min_jobs: int = 2) -> DataFrame:
    """Return the mean and quartiles of plausible pay by title, market and salary source.

    Results are sorted by mean pay, descending.
    """
    keys = ["title_normalized", "emirate", "sector", "seniority_band", "salary_source"]
    return (
        pay_histogram(jobs.filter(pay.is_plausible()), keys)
        .groupBy(*keys)
        .agg(
            round_to_bigint(mean_of_histogram()).alias("avg_salary_aed"),
            quartiles().alias("quartiles"),
            F.sum("jobs").alias("sample_size"),
        )
        .filter(col("sample_size") >= min_jobs)
        .select(*keys, "avg_salary_aed", "quartiles.*", "sample_size")
        .withColumn("pct_reported", when(pay.is_reported(), 100).otherwise(0))
        .orderBy(desc("avg_salary_aed"))
    )


def offer_guide(jobs: DataFrame, min_jobs: int = 2) -> DataFrame:
    """Return reported pay quartiles from the narrowest peer group for each title and market."""
    roles = jobs.select(*PEER_KEYS).dropna().distinct()
    return with_narrowest_peers(
        roles, jobs.filter(pay.is_valid_reported_pay()), min_jobs
    ).select(
        *PEER_KEYS,
        "peers.peer_level",
        zeroifnull("peers.sample_size").alias("sample_size"),
        "peers.quartiles.*",
    )


def employer_pay_position(
    jobs: DataFrame, min_market_jobs: int = 2, min_jobs: int = 3
) -> DataFrame:
    """Compare each employer's reported pay to the median for that title, emirate and seniority."""
    market_keys = ["title_normalized", "emirate", "seniority_band"]
    reported_jobs = jobs.filter(pay.is_valid_reported_pay()).dropna(subset=market_keys)
    medians = (
        pay_histogram(reported_jobs, market_keys)
        .groupBy(*market_keys)
        .agg(median_pay().alias("market_pay"), F.sum("jobs").alias("jobs"))
        .filter(col("jobs") >= min_market_jobs)
    )
    ratios = (
        join_lookup(reported_jobs, medians, market_keys, "inner")
        .select(company_key(), (col(PAY_COLUMN) / col("market_pay")).alias("ratio"))
        .filter(col("company_key") != "")
    )
    employer_stats = summarize_with_median(
        ratios,
        ["company_key"],
        "ratio",
        "median_ratio",
        count("*").alias("job_count"),
        count_if(col("ratio") > 1).alias("jobs_above"),
        count_if(col("ratio") < 1).alias("jobs_below"),
    )
    return employer_stats.filter(col("job_count") >= min_jobs).select(
        "company_key", "job_count", "median_ratio", "jobs_above", "jobs_below"
    )


def benchmark_gap(benchmarks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compare each benchmark to reported pay for the same title and seniority band."""
    role_keys = [fold("title_normalized").alias("title_key"), "seniority_band"]
    ranges = benchmarks.select(
        "row_no", *role_keys, "p25_aed_monthly", "p75_aed_monthly"
    )
    in_range = col(PAY_COLUMN).between(col("p25_aed_monthly"), col("p75_aed_monthly"))
    market_stats = (
        pay_histogram(jobs.filter(pay.is_valid_reported_pay()), role_keys)
        .join(ranges, ["title_key", "seniority_band"])
        .groupBy("row_no")
        .agg(
            F.sum("jobs").alias("job_count"),
            median_pay().alias("market_median"),
            F.sum(when(in_range, col("jobs"))).alias("jobs_in_range"),
        )
    )
    expected = col("median_aed_monthly")
    return benchmarks.join(market_stats, "row_no", "left").select(
        "row_no",
        "title_normalized",
        "seniority_band",
        "median_aed_monthly",
        zeroifnull("job_count").alias("job_count"),
        "market_median",
        when(expected > 0, (col("market_median") - expected) * 100 / expected).alias(
            "gap_pct"
        ),
        zeroifnull("jobs_in_range").alias("jobs_in_range"),
    )


def market_cube(jobs: DataFrame) -> DataFrame:
    """Aggregate jobs, employers and pay for every combination of the four dashboard filters.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with emirate as the most significant
    bit. Jobs are pre-aggregated at the finest grain and repartitioned by employer or pay. The
    counts are then exploded into the 16 grouping sets and re-aggregated within each partition.
    """
    cube_keys = ["rolled_up", *CUBE_FILTERS]
    grouping_ids = explode(sequence(lit(0), lit(2 ** len(CUBE_FILTERS) - 1)))
    masked_dimensions = {
        name: expr(f"if(bit_get(rolled_up, {bit}) = 1, NULL, {name})")
        for bit, name in enumerate(reversed(CUBE_FILTERS))
    }

    def count_jobs_by(column: Column, name: str) -> DataFrame:
        base_counts = (
            jobs.groupBy(*CUBE_FILTERS, column.alias(name)).count().repartition(name)
        )
        exploded = base_counts.withColumn("rolled_up", grouping_ids).withColumns(
            masked_dimensions
        )
        return exploded.groupBy(*cube_keys, name).agg(F.sum("count").alias("jobs"))

    employer_count = count_if(col("company_key") != "").alias("employers")
    employers = (
        count_jobs_by(company_key(), "company_key")
        .groupBy(*cube_keys)
        .agg(employer_count)
    )
    pay_stats = (
        count_jobs_by(pay.positive_pay_or_null(), PAY_COLUMN)
        .groupBy(*cube_keys)
        .agg(
            F.sum("jobs").alias("job_count"),
            mean_of_histogram().alias("avg_salary_aed"),
            median_pay().alias("median_aed"),
        )
    )
    return join_lookup(pay_stats, employers, cube_keys).select(
        *cube_keys, "job_count", "employers", "avg_salary_aed", "median_aed"
    )


def imputation_backtest(jobs: DataFrame, staged: DataFrame) -> DataFrame:
    """Measure imputation error per salary source against pay later reported in a staged run."""
    actuals = staged.filter(pay.is_valid_reported_pay()).groupBy("job_id")
    actuals = actuals.agg(min_by(PAY_COLUMN, "line_no").alias("truth"))
    error = col(PAY_COLUMN) - col("truth")
    errors = (
        jobs.filter(pay.is_imputed() & pay.has_pay())
        .join(actuals, "job_id")
        .select("salary_source", error.alias("error"), "truth")
        .withColumn("abs_pct", F.abs("error") * 100 / col("truth"))
    )
    return summarize_with_median(
        errors,
        ["salary_source"],
        "abs_pct",
        "median_abs_pct",
        count("*").alias("job_count"),
        avg("error").alias("mean_error"),
        avg(F.abs("error")).alias("mean_abs_error"),
    )
