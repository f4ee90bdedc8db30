"""Merge a staged run into stored jobs and skill tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, struct

from hirelake import schemas
from hirelake.frames import project_to_schema
from hirelake.functions.text import is_blank
from hirelake.operators.keyed import join_lookup, bloom_anti_join

# Columns updated when an existing job is ingested again. All others keep their initial value.
UPDATABLE_COLUMNS = (
    "salary_aed_monthly",
    "salary_source",
    "salary_imputed_flag",
    "confidence_score",
    "completeness_score",
    "skills_count",
    "days_since_posted",
    *schemas.ENRICHMENT,
    "run_id",
    "ingestion_timestamp",
    "last_seen_at",
)
INSERT_ONLY_COLUMNS = tuple(
    name for name in schemas.JOBS if name not in ("job_id", *UPDATABLE_COLUMNS)
)


def with_seen_timestamps(staged: DataFrame) -> DataFrame:
    """Initialize ``fetched_at`` and ``last_seen_at`` to the ingestion time, as for a new job."""
    seen_at = col("ingestion_timestamp")
    return staged.withColumns({"fetched_at": seen_at, "last_seen_at": seen_at})


def upsert(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert a staged run with unique job ids into the stored jobs. Rows are never deleted.

    Updatable columns take the incoming value even if it is null or replaces reported pay with an
    estimate. Unlike a full outer join, this lets Spark broadcast a small run. Stored rows are read
    once, then only their ids. New jobs are detected by id alone, so very few are shuffled.
    """
    incoming = project_to_schema(with_seen_timestamps(staged), schemas.JOBS)
    updates = incoming.select("job_id", struct(*UPDATABLE_COLUMNS).alias("new"))
    update_exprs = (
        f"nvl2(new, new.{name}, {name}) AS {name}" for name in UPDATABLE_COLUMNS
    )
    existing = stored.join(updates, "job_id", "left")
    inserts = bloom_anti_join(incoming, stored.select("job_id"))
    return inserts.unionByName(
        existing.selectExpr("job_id", *INSERT_ONLY_COLUMNS, *update_exprs)
    )


def explode_tags(jobs: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``skills`` to one tag per job and distinct non-blank skill, copying job columns."""
    tags = jobs.withColumn("skill", explode(array_distinct("skills")))
    return tags.filter(~is_blank("skill")).select(*extra_columns, *schemas.SKILL_TAGS)


def distinct_tagged_job_ids(tags: DataFrame) -> DataFrame:
    """Return the distinct ``job_id`` values of the tags."""
    return tags.select("job_id").distinct()


def replace_tags(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace all tags of each job in ``incoming``. Other jobs keep their stored tags."""
    return join_lookup(
        stored, distinct_tagged_job_ids(incoming), ["job_id"], "left_anti"
    ).unionByName(incoming)
