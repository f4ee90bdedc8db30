"""Warehouse audits for match rules, the company cache, salary sources and skill tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    size,
    when,
    zeroifnull,
)

from hirelake.frames import create_local_df
from hirelake.functions import pay
from hirelake.functions.matching import matching_rule_indices, matches_regex
from hirelake.functions.pay import PAY_COLUMN
from hirelake.functions.text import is_blank
from hirelake.operators.baskets import build_skill_baskets
from hirelake.operators.classify import (
    sector_text,
    with_reported_pay,
    with_normalized_title,
)
from hirelake.operators.employers import company_key, with_profiles
from hirelake.operators.imputation import reported_pay
from hirelake.rules import RuleBook
from hirelake.schemas import COMPANY_ATTRIBUTES, MATCH_RULES
from hirelake.sources.lookups import Rates


def rule_hits(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Count total and first matches for each title, seniority and sector rule.

    A rule is ``unused`` if it matches no postings, and ``hidden`` if it is always shadowed by
    an earlier rule.
    """
    matches = {
        "title": matching_rule_indices("_title", rules["title"], matches_regex),
        "seniority": matching_rule_indices("_title", rules["seniority"], matches_regex),
        "sector": matching_rule_indices("_text", rules["sector"]),
    }
    counts = (
        postings.withColumns({"_title": lower("title"), "_text": sector_text()})
        .select(*(indices.alias(name) for name, indices in matches.items()))
        .unpivot([], None, "rule_set", "places")
        .select("rule_set", posexplode("places").alias("beaten_by", "place"))
        .groupBy("rule_set", "place")
        .agg(
            count("*").alias("rows_matched"),
            expr("count_if(beaten_by = 0) AS rows_won"),
        )
    )
    rule_rows = [
        {**rule._asdict(), "place": i}
        for name in matches
        for i, rule in enumerate(rules[name])
    ]
    verdict = (
        when(col("rows_matched") == 0, "unused")
        .when(col("rows_won") == 0, "hidden")
        .otherwise("active")
    )
    return (
        create_local_df(
            postings.sparkSession, rule_rows, MATCH_RULES | {"place": "int"}
        )
        .join(counts, ["rule_set", "place"], "left")
        .select("rule_id", "rule_set", "label", "rows_matched", "rows_won")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def unmatched_titles(postings: DataFrame, rules: RuleBook) -> DataFrame:
    """Count records and distinct employers for each cleaned title that matches no rule.

    Each unmatched title forms its own peer group, so frequent ones benefit most from a new rule.
    """
    return (
        with_normalized_title(postings.filter("title != ''"), rules)
        .groupBy("title_normalized", company_key())
        .agg(count_if(isnull("title_rule_id")).alias("records"))
        .filter("records > 0")
        .groupBy("title_normalized")
        .agg(
            F.sum("records").alias("records"),
            expr("count_if(company_key != '') AS employers"),
        )
    )


def pay_rejections(postings: DataFrame, rates: Rates) -> DataFrame:
    """Count records by feed, currency and pay validation outcome (accepted or rejection reason)."""
    is_stated = ~(is_blank("salary_min") & is_blank("salary_max"))
    has_rate = col("salary_currency").isin(
        [code for code, rate in rates.items() if rate]
    )
    outcome = (
        when(pay.has_pay(), "accepted")
        .when(~col("stated"), "not_stated")
        .when(isnull(coalesce("salary_min", "salary_max")), "unreadable")
        .when(~has_rate, "no_rate")
        .otherwise("out_of_range")
    )
    return (
        with_reported_pay(postings.withColumn("stated", is_stated), rates)
        .groupBy("source", "salary_currency", outcome.alias("outcome"))
        .agg(count("*").alias("records"))
    )


def pay_overwrites(jobs: DataFrame, staged: DataFrame) -> DataFrame:
    """Find staged rows that would overwrite stored reported pay with imputed or missing pay."""
    is_reported = isnotnull(reported_pay())
    stored = jobs.filter(is_reported).select(
        "job_id", col(PAY_COLUMN).alias("reported_pay")
    )
    incoming = staged.filter(~is_reported).select(
        "job_id", "run_id", PAY_COLUMN, "salary_source"
    )
    return stored.join(incoming, "job_id")


def stale_cache_entries(
    cache: DataFrame, profiles: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Find cached employers that shadow a differing curated profile, with stored job counts."""
    mismatched_columns = (
        when(~equal_null(name, f"match.{name}"), name)
        for name in sorted(COMPANY_ATTRIBUTES)
    )
    return (
        with_profiles(cache, profiles)
        .filter(isnotnull("match"))
        .withColumn("differing", array_compact(array(*mismatched_columns)))
        .filter(size("differing") > 0)
        .join(jobs.groupBy(company_key()).count(), "company_key", "left")
        .select(
            "company_key",
            "match.row_no",
            "enrichment_source",
            "differing",
            zeroifnull("count").alias("stored_jobs"),
        )
    )


def salary_source_profile(jobs: DataFrame) -> DataFrame:
    """Return the job count, pay range and zero-pay job count for each salary source."""
    return (
        jobs.groupBy("salary_source")
        .agg(
            count("*").alias("job_count"),
            F.min(pay.positive_pay_or_null()).alias("lowest_pay"),
            F.max(PAY_COLUMN).alias("highest_pay"),
            count_if(col(PAY_COLUMN) == 0).alias("zero_pay_jobs"),
        )
        .withColumn("is_imputed", pay.is_imputed())
    )


def tag_inconsistencies(jobs: DataFrame, tags: DataFrame) -> DataFrame:
    """Find job ids whose tags are orphaned, missing, duplicated, or have a stale emirate or pay.

    Jobs and tags are unioned and aggregated because Spark cannot split a skewed partition in a
    full outer join, which matters if one id has most of the tags.
    """
    shared_cols = ["job_id", "emirate", PAY_COLUMN]
    tags = tags.filter(isnotnull("job_id"))
    combined = jobs.select(
        *shared_cols, "skills_count", lit(True).alias("is_job")
    ).unionByName(
        tags.select(*shared_cols, lit(False).alias("is_job")), allowMissingColumns=True
    )
    variants = combined.groupBy(*shared_cols).agg(
        F.max("is_job").alias("is_current"),
        F.max("skills_count").alias("skills_count"),
        expr("count_if(NOT is_job) AS tags"),
    )
    job_stats = variants.groupBy("job_id").agg(
        F.max("is_current").alias("in_jobs"),
        F.max("skills_count").alias("skills_count"),
        F.sum("tags").alias("tag_rows"),
        expr("if(max(is_current), sum(if(is_current, 0, tags)), 0) AS stale_tags"),
    )
    return (
        job_stats.join(build_skill_baskets(tags), "job_id", "left")
        .withColumn("distinct_skills", zeroifnull(array_size("skills")).cast("bigint"))
        .filter(
            "NOT in_jobs OR distinct_skills != zeroifnull(skills_count)"
            " OR tag_rows > distinct_skills OR stale_tags > 0"
        )
        .select(
            "job_id",
            "in_jobs",
            "skills_count",
            "tag_rows",
            "distinct_skills",
            "stale_tags",
        )
    )
