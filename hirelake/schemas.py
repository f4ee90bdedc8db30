"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""An ordered mapping of column names to Spark SQL types."""


def ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


FLAT_SOURCE = "jsearch"
NESTED_SOURCE = "adzuna"

_LANDING_METADATA = {"seq": "bigint", "landed_at": "timestamp"}

FLAT_FEED = _LANDING_METADATA | {
    "job_id": "string",
    "job_title": "string",
    "employer_name": "string",
    "job_city": "string",
    "job_description": "string",
    "job_employment_type": "string",
    "job_is_remote": "boolean",
    "job_min_salary": "string",
    "job_max_salary": "string",
    "job_salary_currency": "string",
    "job_posted_at_datetime_utc": "string",
    "job_apply_link": "string",
}

NESTED_FEED = _LANDING_METADATA | {
    "id": "string",
    "title": "string",
    "company": "struct<display_name: string>",
    "location": "struct<display_name: string>",
    "description": "string",
    "contract_time": "string",
    "salary_min": "string",
    "salary_max": "string",
    "created": "string",
    "redirect_url": "string",
}

FEEDS = {FLAT_SOURCE: FLAT_FEED, NESTED_SOURCE: NESTED_FEED}

EXCHANGE_RATES = {"currency": "string", "rate": "double"}

MATCH_RULES = {
    "rule_id": "bigint",
    "rule_set": "string",
    "pattern": "string",
    "label": "string",
}

SALARY_BENCHMARKS = {
    "row_no": "bigint",
    "title_normalized": "string",
    "seniority_band": "string",
    "median_aed_monthly": "double",
    "p25_aed_monthly": "double",
    "p75_aed_monthly": "double",
    "sample_size": "int",
    "source_notes": "string",
}

COMPANY_ATTRIBUTES = {
    "company_size_band": "string",
    "is_mnc": "boolean",
    "company_hq_country": "string",
    "company_industry": "string",
    "glassdoor_rating": "decimal(2,1)",
}

ENRICHMENT = COMPANY_ATTRIBUTES | {"enrichment_source": "string"}

COMPANY_PROFILES = {"row_no": "bigint", "company_name": "string"} | COMPANY_ATTRIBUTES

COMPANY_CACHE = {"company_key": "string"} | ENRICHMENT

REGISTRY_RESPONSES = {
    "response_id": "bigint",
    "company_key": "string",
    "results": (
        "struct<companies: array<struct<company: struct<"
        "registered_address: struct<country: string>, "
        "industry_codes: array<struct<description: string>>>>>>"
    ),
}

CLEAN_JOBS = {
    "job_id": "string",
    "source": "string",
    "title": "string",
    "title_normalized": "string",
    "company": "string",
    "city": "string",
    "emirate": "string",
    "sector": "string",
    "seniority_band": "string",
    "employment_type": "string",
    "remote": "boolean",
    "salary_min": "double",
    "salary_max": "double",
    "salary_currency": "string",
    "salary_aed_monthly": "double",
    "salary_source": "string",
    "salary_imputed_flag": "boolean",
    "confidence_score": "double",
    **ENRICHMENT,
    "skills_count": "int",
    "completeness_score": "int",
    "days_since_posted": "int",
    "posted_at": "timestamp",
    "apply_link": "string",
    "run_id": "string",
    "ingestion_timestamp": "timestamp",
}

TRANSFORMED_JOBS = {"seq": "bigint"} | CLEAN_JOBS

# Rows pending load. Four columns remain strings until they are parsed during validation.
CLEAN_BATCHES = {
    "line_no": "bigint",
    **CLEAN_JOBS,
    "salary_aed_monthly": "string",
    "skills_count": "string",
    "completeness_score": "string",
    "posted_at": "string",
    "skills": "array<string>",
}

STAGING = {
    "line_no": "bigint",
    **CLEAN_JOBS,
    "dq_status": "string",
    "dq_notes": "string",
    "skills": "array<string>",
    "staging_loaded_at": "timestamp",
}

JOBS = CLEAN_JOBS | {"fetched_at": "timestamp", "last_seen_at": "timestamp"}

SKILL_TAGS = {
    "job_id": "string",
    "title": "string",
    "title_normalized": "string",
    "company": "string",
    "emirate": "string",
    "sector": "string",
    "seniority_band": "string",
    "skill": "string",
    "salary_aed_monthly": "double",
    "salary_source": "string",
    "posted_at": "timestamp",
}

JOB_SKILLS = {"id": "bigint"} | SKILL_TAGS

# Migrated tags keep their id. Tags inserted by a load have a null id.
STORED_TAGS = JOB_SKILLS | {"loaded_at": "timestamp"}

QUALITY_LOG = {
    "run_id": "string",
    "check_name": "string",
    "severity": "string",
    "field_name": "string",
    "affected": "bigint",
    "message": "string",
    "logged_at": "timestamp",
}

LOAD_RUNS = {
    "id": "bigint",
    "run_at": "timestamp",
    "db_target": "string",
    "jobs_total": "bigint",
    "jobs_inserted": "bigint",
    "skill_tags": "bigint",
    "salary_coverage": "double",
    "avg_completeness": "double",
    "status": "string",
    "notes": "string",
    "run_id": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "error_message": "string",
}

# Columns added since the initial schema, with the SQL defaults used to backfill legacy rows.
ADDED_JOB_COLUMNS = {
    "salary_imputed_flag": "false",
    "confidence_score": "null",
    "run_id": "null",
    "ingestion_timestamp": "null",
    "last_seen_at": "null",
}
ADDED_RUN_COLUMNS = {
    "run_id": "null",
    "start_time": "null",
    "end_time": "null",
    "rows_inserted": "0L",
    "rows_updated": "0L",
    "error_message": "null",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""
