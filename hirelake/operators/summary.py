"""Summary metrics for a transformed batch, as a nested dict or a DataFrame."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, zeroifnull

from hirelake.frames import collect_bounded, create_local_df
from hirelake.functions import pay
from hirelake.functions.numbers import mean_one_decimal, percentage_where
from hirelake.schemas import FEEDS

BREAKDOWNS = ("salary_source", "emirate", "sector", "seniority_band", "source")
MAX_LABELS = 100_000

Summary = dict[str, Any]


def summarize(jobs: DataFrame) -> Summary:
    """Compute ``totals`` and job counts for each breakdown dimension in a single pass.

    The number of removed duplicates is included only if ``jobs`` has a ``dropped`` column.
    """
    counts = {
        "total_jobs": count("*"),
        "total_skill_tags": zeroifnull(F.sum("skills_count")),
    }
    if "dropped" in jobs.columns:
        counts["cross_source_dupes_removed"] = F.sum("dropped")
    quality_metrics = {
        "salary_coverage_pct": percentage_where(pay.has_pay(), half_even=True),
        "imputed_flag_pct": percentage_where(
            col("salary_imputed_flag"), half_even=True
        ),
        "avg_completeness": mean_one_decimal("completeness_score", half_even=True),
        "avg_confidence": mean_one_decimal("confidence_score", half_even=True),
    }
    aggregates = (
        metric.alias(name) for name, metric in (counts | quality_metrics).items()
    )
    groups = jobs.groupingSets(
        [[], *([dimension] for dimension in BREAKDOWNS)], *BREAKDOWNS
    )
    is_total = (grouping_id() == 2 ** len(BREAKDOWNS) - 1).alias("is_total")
    rows = collect_bounded(
        groups.agg(is_total, *aggregates), MAX_LABELS, "labels in a batch"
    )

    total = next(
        (row.asDict() for row in rows if row.is_total), dict.fromkeys(counts, 0)
    )
    summary = {"totals": {name: total.get(name) for name in counts | quality_metrics}}
    for dimension in BREAKDOWNS:
        job_counts = (
            (row[dimension], row.total_jobs)
            for row in rows
            if row[dimension] is not None
        )
        summary[dimension] = dict(sorted(job_counts))
    summary["source"] = dict.fromkeys(FEEDS, 0) | summary["source"]
    return summary


def summary_rows(spark: SparkSession, summary: Summary) -> DataFrame:
    """Flatten a summary into one row of ``section``, ``name`` and ``figure`` per metric."""
    rows = [
        {"section": section, "name": name, "figure": value}
        for section in ("totals", *BREAKDOWNS)
        for name, value in summary[section].items()
    ]
    return create_local_df(
        spark, rows, {"section": "string", "name": "string", "figure": "double"}
    )
