"""Validation and data quality checks for incoming batches, evaluated per ``run_id``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from hirelake.functions import pay
from hirelake.functions.dates import parse_iso_timestamp
from hirelake.functions.matching import map_lookup
from hirelake.functions.numbers import finite_or_null, parse_number
from hirelake.functions.text import is_blank, null_to_empty
from hirelake.operators.dedup import CONTENT_KEY_COLUMNS, content_hash
from hirelake.operators.keyed import deduplicate_keep_last
from hirelake.schemas import MissingColumnsError

REQUIRED_COLUMNS = (
    "job_id",
    "source",
    "title",
    "company",
    "emirate",
    pay.PAY_COLUMN,
    "salary_source",
    "posted_at",
    "skills_count",
    "completeness_score",
)
FLAGS = ("remote", "is_mnc", "salary_imputed_flag")

# Check name -> (severity, field name, message suffix).
CHECKS = {
    "null_job_id": ("error", "job_id", "lines were dropped for want of an id"),
    "duplicate_job_id": (
        "warning",
        "job_id",
        "lines gave way to a later one with the same id",
    ),
    "null_title": ("warning", "title", "staged jobs have no title"),
    "null_company": ("warning", "company", "staged jobs have no employer"),
    "null_emirate": ("warning", "emirate", "staged jobs have no emirate"),
    "salary_outlier": ("warning", pay.PAY_COLUMN, "staged jobs have implausible pay"),
    "staging_duplicates": ("warning", "job_id", "ids are staged more than once"),
    "cross_source_duplicates": (
        "warning",
        ",".join(CONTENT_KEY_COLUMNS),
        "vacancies have several ids",
    ),
}


def validate(raw_df: DataFrame, unique_ids: bool = False) -> DataFrame:
    """Deduplicate and cast rows for staging, adding ``dq_status`` and ``dq_notes``.

    Rows with a blank id are dropped. Unparseable numbers become 0, unparseable timestamps null and
    null flags false. The row with the highest ``line_no`` is kept for each run and id. If the
    source guarantees ``unique_ids``, ``line_no`` is not required and the shuffle is skipped.
    """
    required = REQUIRED_COLUMNS if unique_ids else (*REQUIRED_COLUMNS, "line_no")
    if missing := [name for name in required if name not in raw_df.columns]:
        raise MissingColumnsError(
            f"the batch lacks the required columns {', '.join(missing)}"
        )
    valid_df = raw_df.filter(~is_blank("job_id"))
    if not unique_ids:
        valid_df = deduplicate_keep_last(valid_df, ["run_id", "job_id"], "line_no")
    dq_columns = {
        "dq_status": when(pay.is_outlier(), "warning").otherwise("valid"),
        "dq_notes": when(pay.is_outlier(), "salary_outlier"),
    }
    return valid_df.withColumns(_typed_columns(dict(raw_df.dtypes))).withColumns(
        dq_columns
    )


def _typed_columns(dtypes: dict[str, str]) -> dict[str, Column]:
    def to_number(name: str) -> Column:
        return (
            parse_number(name)
            if dtypes[name] == "string"
            else finite_or_null(col(name).cast("double"))
        )

    casts = {pay.PAY_COLUMN: coalesce(to_number(pay.PAY_COLUMN), lit(0.0))}
    for name in ("skills_count", "completeness_score"):
        casts[name] = coalesce(to_number(name).try_cast("int"), lit(0))
    for name in FLAGS:
        flag = col(name).try_cast("boolean") if name in dtypes else lit(None)
        casts[name] = coalesce(flag, lit(False))
    if dtypes["posted_at"] == "string":
        casts["posted_at"] = parse_iso_timestamp("posted_at")
    return casts


def find_issues(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Check the raw and staged rows, returning one row per run and failed check."""
    has_id = ~is_blank("job_id")
    raw_counts = _count_check_failures(
        raw_df, {"null_job_id": ~has_id, "duplicate_job_id": has_id}
    )
    staged_counts = _count_check_failures(
        staged_df,
        {
            # Dropped duplicates = raw rows with an id minus staged rows.
            "duplicate_job_id": lit(-1),
            "null_title": null_to_empty("title") == "",
            "null_company": null_to_empty("company") == "",
            "null_emirate": isnull("emirate"),
            "salary_outlier": col("dq_status") == "warning",
        },
    )
    dedup_keys = {
        "staging_duplicates": col("job_id"),
        "cross_source_duplicates": _content_key(),
    }
    duplicate_counts = (
        staged_df.select(
            "run_id",
            _explode_named_values(dedup_keys.items(), "check_name", "group_key"),
        )
        .groupBy("run_id", "check_name", "group_key")
        .agg((count("*") > 1).cast("bigint").alias("affected"))
        .drop("group_key")
    )
    counts = duplicate_counts.union(raw_counts).union(staged_counts)
    totals = counts.groupBy("run_id", "check_name").agg(
        F.sum("affected").alias("affected")
    )

    severity, field, description = (
        map_lookup("check_name", {name: spec[i] for name, spec in CHECKS.items()})
        for i in range(3)
    )
    return totals.filter(col("affected") > 0).select(
        "run_id",
        "check_name",
        severity.alias("severity"),
        field.alias("field_name"),
        "affected",
        format_string("%d %s.", "affected", description).alias("message"),
    )


def summarize_quality(staged_df: DataFrame, issues_df: DataFrame) -> DataFrame:
    """Count staged rows by status and logged issues by severity for each run."""
    combined_df = staged_df.select("run_id", "dq_status").unionByName(
        issues_df.select("run_id", "severity"), allowMissingColumns=True
    )
    return combined_df.groupBy("run_id").agg(
        count_if(col("dq_status") == "valid").alias("rows_valid"),
        count_if(col("dq_status") == "warning").alias("rows_warning"),
        count_if(col("severity") == "error").alias("error_issues"),
        count_if(col("severity") == "warning").alias("warning_issues"),
    )


def duplicate_groups(raw_df: DataFrame) -> DataFrame:
    """Return groups of raw rows that share an id or content hash within a run."""
    dedup_keys = {"job_id": null_to_empty("job_id"), "content": _content_key()}
    return (
        raw_df.select(
            "run_id",
            "line_no",
            "job_id",
            _explode_named_values(dedup_keys.items(), "kind", "group_key"),
        )
        .groupBy("run_id", "kind", "group_key")
        .agg(
            count("*").alias("line_count"),
            count_distinct(null_to_empty("job_id")).alias("distinct_ids"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .filter(col("line_count") > 1)
    )


def _content_key() -> Column:
    """Return the content hash, trimming only spaces so other whitespace counts as a difference."""
    return content_hash(trim)


def _explode_named_values(
    pairs: Iterable[tuple[str, Column]], name_col: str, value_col: str
) -> Column:
    """Return a generator expression that emits one row per (name, value) pair."""
    entries = (
        struct(lit(key).alias(name_col), column.alias(value_col))
        for key, column in pairs
    )
    return inline(array(*entries))


def _count_check_failures(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    sums = (F.sum(check.cast("int")).alias(name) for name, check in checks.items())
    return (
        df.groupBy("run_id")
        .agg(*sums)
        .unpivot("run_id", None, "check_name", "affected")
    )
