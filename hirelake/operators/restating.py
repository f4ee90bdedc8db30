"""Recompute stored derived columns after the rules or curated profiles change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct

from hirelake.functions.text import null_to_empty, strip
from hirelake.operators.classify import with_seniority, with_normalized_title
from hirelake.operators.employers import with_profiles
from hirelake.operators.keyed import join_lookup
from hirelake.rules import RuleBook
from hirelake.schemas import COMPANY_ATTRIBUTES, ENRICHMENT

ROLE = ("title_normalized", "seniority_band")


def with_current_roles(jobs: DataFrame, rules: RuleBook) -> DataFrame:
    """Recompute each job's normalized title and seniority band from its stored title."""
    return (
        jobs.withColumns(
            {"_stored": col("title"), "title": strip(null_to_empty("title"))}
        )
        .transform(with_normalized_title, rules)
        .transform(with_seniority, rules)
        .withColumn("title", col("_stored"))
        .select(*jobs.columns)
    )


def with_job_roles(tags: DataFrame, jobs: DataFrame) -> DataFrame:
    """Update each tag's normalized title and seniority band from its matching job, if any."""
    roles = jobs.select("job_id", struct(*ROLE).alias("_new"))
    return _overwrite_columns(join_lookup(tags, roles, ["job_id"]), ROLE)


def curated_employers(employers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``company_key`` and enrichment columns for the distinct employers with a profile."""
    matched_df = with_profiles(employers, profiles).filter(isnotnull("match"))
    attributes = (f"match.{name}" for name in COMPANY_ATTRIBUTES)
    return matched_df.selectExpr(
        "company_key", *attributes, "'profiles_csv' AS enrichment_source"
    )


def with_curated_attributes(df: DataFrame, curated_df: DataFrame) -> DataFrame:
    """Overwrite enrichment columns with curated values, even nulls, on a ``company_key`` match."""
    updates = curated_df.select("company_key", struct(*ENRICHMENT).alias("_new"))
    return _overwrite_columns(
        join_lookup(df, updates, ["company_key"]), tuple(ENRICHMENT)
    )


def _overwrite_columns(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    replacements = {name: expr(f"nvl2(_new, _new.{name}, {name})") for name in columns}
    return df.withColumns(replacements).drop("_new")
