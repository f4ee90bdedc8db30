"""Reports on warehouse completeness, freshness and load history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
)

from hirelake import schemas
from hirelake.functions import pay
from hirelake.functions.dates import calendar_days
from hirelake.functions.numbers import (
    mean_one_decimal,
    percentage_where,
    round_to_bigint,
)
from hirelake.operators.classify import DEFAULT_SECTOR, DEFAULT_SENIORITY
from hirelake.operators.employers import UNKNOWN


def warehouse_health(jobs: DataFrame, clock: datetime) -> DataFrame:
    """Summarize feed volume, pay coverage, mean scores, freshness and cardinality in one row."""
    return jobs.agg(
        count("*").alias("total_jobs"),
        *(
            count_if(col("source") == feed).alias(f"{feed}_jobs")
            for feed in schemas.FEEDS
        ),
        percentage_where(pay.has_pay()).alias("pct_salary_filled"),
        percentage_where(pay.is_reported()).alias("pct_salary_reported"),
        percentage_where(pay.is_imputed()).alias("pct_salary_imputed"),
        mean_one_decimal("completeness_score").alias("avg_completeness_score"),
        mean_one_decimal("skills_count").alias("avg_skills_per_job"),
        F.max("posted_at").alias("newest_posting"),
        F.min("posted_at").alias("oldest_posting"),
        round_to_bigint(avg(calendar_days("posted_at", clock))).alias(
            "avg_days_since_posted"
        ),
        count_distinct("company").alias("unique_companies"),
        count_distinct("emirate").alias("unique_emirates"),
    )


def field_coverage(jobs: DataFrame) -> DataFrame:
    """Return the fill percentage of ten key fields, treating default values as missing."""
    checks = {
        "title": col("title") != "",
        "company": col("company") != "",
        "emirate": isnotnull("emirate"),
        "posted_at": isnotnull("posted_at"),
        "sector": col("sector") != DEFAULT_SECTOR,
        "salary_aed_monthly": pay.has_pay(),
        "salary_reported": pay.is_reported(),
        "seniority_band": col("seniority_band") != DEFAULT_SENIORITY,
        "company_size_band": col("company_size_band") != UNKNOWN,
        "skills_count >= 1": col("skills_count") >= 1,
    }
    coverage = jobs.agg(
        *(percentage_where(check).alias(field) for field, check in checks.items())
    )
    return coverage.unpivot([], None, "field", "pct_filled")


def run_history(runs: DataFrame) -> DataFrame:
    """Return all load runs, newest first, preferring current columns over their legacy versions."""
    overrides = {
        "run_at": coalesce("start_time", "run_at"),
        "jobs_inserted": coalesce("rows_inserted", "jobs_inserted"),
        "salary_coverage": F.round("salary_coverage", 1),
        "avg_completeness": F.round("avg_completeness", 1),
    }
    names = {
        "salary_coverage": "salary_coverage_pct",
        "avg_completeness": "avg_completeness_score",
    }
    history = (
        runs.select(*schemas.LOAD_RUNS).withColumns(overrides).withColumnsRenamed(names)
    )
    return history.orderBy(desc("run_at"))


def latest_run(runs: DataFrame) -> DataFrame:
    """Return the latest run's job total, pay coverage and completeness, regardless of status."""
    latest = runs.orderBy(coalesce("start_time", "run_at").desc(), desc("id")).limit(1)
    return latest.select("jobs_total", "salary_coverage", "avg_completeness")
