"""Conform both feeds to a common posting schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    struct,
    substr,
    unix_micros,
    upper,
    when,
)

from hirelake.functions.dates import from_micros
from hirelake.functions.text import is_blank, null_to_empty, strip
from hirelake.schemas import FLAT_SOURCE, NESTED_SOURCE
from hirelake.sources.feeds import Feeds

NESTED_ID_PREFIX = f"{NESTED_SOURCE}_"


def _clean_text(column: str) -> Column:
    return strip(null_to_empty(column))


def conform_flat(records: DataFrame) -> DataFrame:
    """Map the flat feed to the posting schema. The salary currency defaults to USD."""
    currency = upper(coalesce(nullif("job_salary_currency", lit("")), lit("USD")))
    return records.select(
        lit(FLAT_SOURCE).alias("source"),
        "seq",
        "landed_at",
        null_to_empty("job_id").alias("job_id"),
        _clean_text("job_title").alias("title"),
        _clean_text("employer_name").alias("company"),
        _clean_text("job_city").alias("city"),
        col("job_description").alias("description"),
        _clean_text("job_employment_type").alias("employment_type"),
        coalesce("job_is_remote", lit(False)).alias("remote"),
        col("job_min_salary").alias("salary_min"),
        col("job_max_salary").alias("salary_max"),
        currency.alias("salary_currency"),
        col("job_posted_at_datetime_utc").alias("posted_text"),
        col("job_apply_link").alias("apply_link"),
    )


def conform_nested(records: DataFrame) -> DataFrame:
    """Map the nested feed to the posting schema. It reports pay in AED and has no remote flag."""
    return records.select(
        lit(NESTED_SOURCE).alias("source"),
        "seq",
        "landed_at",
        concat(lit(NESTED_ID_PREFIX), null_to_empty("id")).alias("job_id"),
        _clean_text("title").alias("title"),
        _clean_text("company.display_name").alias("company"),
        null_to_empty("location.display_name").alias("city"),
        "description",
        _clean_text("contract_time").alias("employment_type"),
        lit(False).alias("remote"),
        "salary_min",
        "salary_max",
        lit("AED").alias("salary_currency"),
        col("created").alias("posted_text"),
        col("redirect_url").alias("apply_link"),
    )


def conform(feeds: Feeds) -> DataFrame:
    """Conform and union both feeds without deduplicating. Supports streaming."""
    return conform_flat(feeds.flat).unionByName(conform_nested(feeds.nested))


def has_id() -> Column:
    """Return whether the posting's id in the source feed is non-blank."""
    start = when(col("source") == NESTED_SOURCE, len(NESTED_ID_PREFIX) + 1).otherwise(1)
    return ~is_blank(substr("job_id", start))


def feed_order() -> Column:
    """Return the deduplication sort key: the more complete flat feed first, then arrival order."""
    return struct((col("source") != FLAT_SOURCE).alias("second_feed"), "seq")


def get_latest_landed_at(feeds: Feeds) -> datetime:
    """Return the batch's latest ``landed_at``, or the Unix epoch if the batch is empty."""
    timestamps = feeds.flat.select("landed_at").union(feeds.nested.select("landed_at"))
    return from_micros(timestamps.agg(unix_micros(F.max("landed_at"))).first()[0] or 0)
