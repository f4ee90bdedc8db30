"""Derive emirate, title, sector, seniority, skills, pay and date from each posting's text.

Every transform adds columns to conformed postings without a shuffle and supports streaming.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    lower,
    rint,
    size,
    try_divide,
    when,
)

from hirelake.functions import pay
from hirelake.functions.dates import elapsed_days, parse_iso_timestamp
from hirelake.functions.matching import (
    matching_labels,
    first_match,
    matches_regex,
    map_lookup,
)
from hirelake.functions.numbers import parse_number
from hirelake.functions.text import null_to_empty, title_case
from hirelake.rules import RuleBook
from hirelake.sources.lookups import Rates

DEFAULT_EMIRATE = "Dubai"
DEFAULT_SECTOR = "Other"
DEFAULT_SENIORITY = "Mid-Level"
FALLBACK_EMIRATE_SOURCE = "fallback_default"

# Emirate sources in priority order, each mapped to its text column and rule set.
EMIRATE_SOURCES = {
    "city_field": ("_city", "emirate"),
    "freezone": ("_city", "free_zone"),
    "description": ("_description", "emirate"),
    "description_freezone": ("_description", "free_zone"),
}

# Feeds do not state the pay period. AED amounts above this threshold are treated as annual.
ANNUAL_PAY_THRESHOLD = 50_000
# Monthly pay outside this range is considered invalid and treated as missing.
ACCEPTED_PAY_RANGE = (1_000, 250_000)

# Placeholder strings that represent a missing value.
PLACEHOLDERS = ("", "0", "0.0", "nan")


def with_emirate(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``emirate`` and ``emirate_source``, the source it was derived from."""

    def build_matches(text_column: str) -> dict[str, Column]:
        return {
            f"_by_{source}": first_match(text_column, rules[rule_set])
            for source, (source_column, rule_set) in EMIRATE_SOURCES.items()
            if source_column == text_column
        }

    by_city = build_matches("_city")
    by_description = build_matches("_description")
    # Most postings match on city, which avoids lowercasing the long description.
    fallback_text = when(
        isnull(coalesce(*by_city)), lower(null_to_empty("description"))
    )
    matched_sources = (
        when(isnotnull(f"_by_{source}"), source) for source in EMIRATE_SOURCES
    )
    emirate_columns = {
        "emirate": coalesce(*by_city, *by_description, lit(DEFAULT_EMIRATE)),
        "emirate_source": coalesce(*matched_sources, lit(FALLBACK_EMIRATE_SOURCE)),
    }
    return (
        postings.withColumn("_city", lower(null_to_empty("city")))
        .withColumns(by_city)
        .withColumn("_description", fallback_text)
        .withColumns(by_description)
        .withColumns(emirate_columns)
        .drop("_city", "_description", *by_city, *by_description)
    )


def with_normalized_title(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``title_normalized`` and ``title_rule_id``. Unmatched titles are title-cased."""
    labels = {rule.rule_id: rule.label for rule in rules["title"]}
    rule_id = first_match("_title", rules["title"], matches_regex, "rule_id").cast(
        "bigint"
    )
    title_cased = when(col("title") != "", title_case("title"))
    normalized = coalesce(
        map_lookup("title_rule_id", labels), title_cased, lit("Unknown")
    )
    return (
        postings.withColumn("_title", lower("title"))
        .withColumn("title_rule_id", rule_id)
        .withColumn("title_normalized", normalized)
        .drop("_title")
    )


def with_seniority(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``seniority_band``, derived from the title only."""
    band = first_match("_title", rules["seniority"], matches_regex)
    return (
        postings.withColumn("_title", lower("title"))
        .withColumn("seniority_band", coalesce(band, lit(DEFAULT_SENIORITY)))
        .drop("_title")
    )


def sector_text() -> Column:
    """Build the text for sector matching. The separator is kept even without a description."""
    return lower(concat_ws(" ", null_to_empty("title"), null_to_empty("description")))


def with_sector(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add ``sector`` from the first rule that matches the title or full description."""
    sector = coalesce(first_match("_text", rules["sector"]), lit(DEFAULT_SECTOR))
    return (
        postings.withColumn("_text", sector_text())
        .withColumn("sector", sector)
        .drop("_text")
    )


def with_skills(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add the sorted ``skills`` found in the full description, and ``skills_count``."""
    return (
        postings.withColumn("_text", lower(null_to_empty("description")))
        .withColumn("skills", matching_labels("_text", rules["skill"]))
        .withColumn("skills_count", size("skills"))
        .drop("_text")
    )


def extract_description_fields(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add emirate, sector and skills, then drop the description, which dominates row size."""
    located = with_emirate(postings, rules)
    return with_skills(with_sector(located, rules), rules).drop("description")


def with_reported_pay(postings: DataFrame, rates: Rates) -> DataFrame:
    """Parse the advertised salary bounds, and add monthly pay in AED and ``salary_source``."""
    bounds = {name: parse_number(name) for name in ("salary_min", "salary_max")}
    low, high = (coalesce(name, lit(0.0)) for name in bounds)
    amount = when(high > 0, (low + high) / 2).otherwise(low)
    rate = map_lookup(
        "salary_currency", {code: float(rate) for code, rate in rates.items() if rate}
    )
    pay_aed = col(pay.PAY_COLUMN)
    monthly_pay = when(pay_aed > ANNUAL_PAY_THRESHOLD, pay_aed / 12).otherwise(pay_aed)
    valid_pay = when(pay_aed.between(*ACCEPTED_PAY_RANGE), rint(pay_aed)).otherwise(0.0)
    return (
        postings.withColumns(bounds)
        .withColumn(pay.PAY_COLUMN, try_divide(amount, rate))
        .withColumn(pay.PAY_COLUMN, monthly_pay)
        .withColumn(pay.PAY_COLUMN, valid_pay)
        .withColumn(
            "salary_source", when(pay_aed > 0, pay.REPORTED).otherwise(pay.MISSING)
        )
    )


def with_posted_at(postings: DataFrame) -> DataFrame:
    """Add ``posted_at``, which is null if ``posted_text`` is not an ISO timestamp."""
    return postings.withColumn("posted_at", parse_iso_timestamp("posted_text"))


def with_age(postings: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``days_since_posted``, the days elapsed from ``posted_at`` to ``as_of``."""
    return postings.withColumn("days_since_posted", elapsed_days("posted_at", as_of))


def with_completeness(postings: DataFrame) -> DataFrame:
    """Add ``completeness_score``: the percentage of seven key fields that are populated.

    Imputed pay counts in full and a defaulted emirate counts half. Sector always counts, even if
    ``Other``. A missing date has never been penalized, which keeps stored scores comparable.
    """
    field_scores = {
        "pay": pay.has_pay().cast("int"),
        "emirate": when(
            col("emirate_source") == FALLBACK_EMIRATE_SOURCE, 0.5
        ).otherwise(1.0),
        "employment_type": (~col("employment_type").isin(*PLACEHOLDERS)).cast("int"),
        "company": (~col("company").isin(*PLACEHOLDERS)).cast("int"),
        "posted_at": 1,
        "sector": 1,
        "skills": (col("skills_count") > 0).cast("int"),
    }
    score = rint(sum(field_scores.values()) * 100 / len(field_scores))
    return postings.withColumn("completeness_score", score.cast("int"))
