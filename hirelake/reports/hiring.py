"""Reports on hiring activity by employer, location and time period."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    row_number,
    size,
    when,
)

from hirelake.functions import dates
from hirelake.functions.numbers import (
    mean_one_decimal,
    divide_to_one_decimal,
    percentage,
    round_to_bigint,
)
from hirelake.functions.pay import mean_pay
from hirelake.operators.conform import has_id
from hirelake.operators.employers import company_key
from hirelake.schemas import FEEDS

DETAIL_COLUMNS = (
    "job_id",
    "source",
    "title",
    "title_normalized",
    "company",
    "city",
    "emirate",
    "sector",
    "seniority_band",
    "employment_type",
    "remote",
    "salary_aed_monthly",
    "salary_source",
    "company_size_band",
    "is_mnc",
    "company_hq_country",
    "skills_count",
    "completeness_score",
    "posted_at",
    "days_since_posted",
    "apply_link",
    "salary_imputed_flag",
    "confidence_score",
    "run_id",
    "ingestion_timestamp",
    "last_seen_at",
)


def hiring_velocity(jobs: DataFrame) -> DataFrame:
    """Return posting counts and mean pay by week, emirate, sector and seniority, newest first.

    ``rolling_4w_avg`` keeps the existing dashboard definition: the mean over four *rows* per
    emirate and sector, so it mixes seniority bands and skips weeks with no postings.
    """
    week = dates.week_start("posted_at").alias("week_start")
    rolling_window = (
        Window.partitionBy("emirate", "sector")
        .orderBy("week_start", asc_nulls_last("seniority_band"))
        .rowsBetween(-3, 0)
    )
    return (
        jobs.filter(isnotnull("posted_at"))
        .groupBy(week, "emirate", "sector", "seniority_band")
        .agg(count("*").alias("jobs_posted"), mean_pay())
        .withColumn(
            "rolling_4w_avg", round_to_bigint(avg("jobs_posted").over(rolling_window))
        )
        .orderBy(desc("week_start"))
    )


def remote_analysis(jobs: DataFrame) -> DataFrame:
    """Compare remote and on-site postings by count, mean pay and share of sector and emirate."""
    market_total = F.sum("job_count").over(Window.partitionBy("sector", "emirate"))
    return (
        jobs.groupBy("sector", "emirate", "seniority_band", "remote")
        .agg(count("*").alias("job_count"), mean_pay())
        .withColumn("pct_of_sector_emirate", percentage(col("job_count"), market_total))
    )


def company_radar(jobs: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top employer, emirate and sector combinations by number of open roles.

    Includes mean pay, mean rating and roles per active week.
    """
    keys = [
        "company",
        "emirate",
        "sector",
        "company_size_band",
        "is_mnc",
        "company_hq_country",
    ]
    # Weeks have low cardinality, so use collect_set to avoid a distinct count's second shuffle.
    weeks = collect_set(dates.week_start("posted_at"))
    return (
        jobs.filter(col("company") != "")
        .groupBy(*keys)
        .agg(
            count("*").alias("open_roles"),
            mean_pay(),
            size(weeks).cast("bigint").alias("active_weeks"),
            mean_one_decimal("glassdoor_rating").alias("avg_glassdoor_rating"),
        )
        .withColumn(
            "hiring_intensity", divide_to_one_decimal(col("open_roles"), "active_weeks")
        )
        .orderBy(desc("open_roles"), *map(asc_nulls_last, keys))
        .limit(top_n)
    )


def mnc_vs_local(jobs: DataFrame) -> DataFrame:
    """Compare multinational and local employers by posting count, mean pay and mean skill count."""
    category = (
        when(col("is_mnc"), "MNC").otherwise("Local / Regional").alias("company_type")
    )
    avg_skills = mean_one_decimal("skills_count").alias("avg_skills_required")
    return (
        jobs.filter(isnotnull("is_mnc"))
        .groupBy(category, "sector", "emirate")
        .agg(count("*").alias("job_count"), mean_pay(), avg_skills)
    )


def jobs_detail(jobs: DataFrame, clock: datetime) -> DataFrame:
    """Return jobs with their age in calendar days as of ``clock``, newest first and nulls last."""
    with_age = jobs.withColumn(
        "days_since_posted", dates.calendar_days("posted_at", clock)
    )
    # Add job_id to the sort key to avoid partition skew when many jobs share a timestamp.
    return with_age.select(*DETAIL_COLUMNS).orderBy(
        desc_nulls_last("posted_at"), "job_id"
    )


def fastest_growing_employers(
    jobs: DataFrame, clock: datetime, top_n: int = 10
) -> DataFrame:
    """Return each sector's top employers by posting growth, last 30 days versus the prior 30."""
    counts = ["current_count", "prior_count", "absolute_growth"]
    window = Window.partitionBy("sector").orderBy(
        desc("absolute_growth"), desc("current_count"), "company_key"
    )
    return (
        jobs.filter(isnotnull("sector") & dates.in_either_period(clock))
        .groupBy("sector", company_key())
        .agg(
            count_if(dates.in_current_period(clock)).alias("current_count"),
            count_if(dates.in_prior_period(clock)).alias("prior_count"),
        )
        .withColumn("absolute_growth", col("current_count") - col("prior_count"))
        .filter("company_key != '' AND absolute_growth > 0")
        .select(
            "sector",
            "company_key",
            row_number().over(window).alias("growth_rank"),
            *counts,
        )
        .filter(col("growth_rank") <= top_n)
    )


def landing_churn(postings: DataFrame) -> DataFrame:
    """Count new, retained, returning and removed postings for each landing batch and feed."""
    observations = (
        postings.filter(has_id()).select("source", "job_id", "landed_at").distinct()
    )
    last_seen = lag("landed_at").over(
        Window.partitionBy("source", "job_id").orderBy("landed_at")
    )
    transitions = observations.select(
        "source", "landed_at", last_seen.alias("last_seen")
    )
    transition_counts = transitions.groupBy(*transitions.columns).count()

    # There is one row per landing batch and feed, so each partition has only one row per week.
    source_window = Window.partitionBy("source").orderBy("landed_at")
    date_spine = (
        postings.select("landed_at")
        .distinct()
        .withColumn("source", explode(lit(list(FEEDS))))
        .withColumn("week_before", lag("landed_at").over(source_window))
    )
    conditions = {
        "listed": "true",
        "new_postings": "last_seen IS NULL",
        "continued": "last_seen = week_before",
        "returned": "last_seen < week_before",
    }
    metrics = (
        expr(f"zeroifnull(sum(count) FILTER (WHERE {condition})) AS {name}")
        for name, condition in conditions.items()
    )
    return (
        date_spine.join(transition_counts, ["landed_at", "source"], "left")
        .groupBy("landed_at", "source")
        .agg(*metrics)
        .withColumn("gone", lag("listed", 1, 0).over(source_window) - col("continued"))
    )
