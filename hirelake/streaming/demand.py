"""Streaming counts of distinct postings by event time (``posted_at``).

Each job keeps deduplication state. A micro-batch adds only previously unseen records to the
stored counts, so its cost does not grow with history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from hirelake.functions import dates
from hirelake.operators import classify
from hirelake.operators.conform import has_id
from hirelake.operators.keyed import join_lookup
from hirelake.rules import RuleBook
from hirelake.schemas import Schema
from hirelake.sources.scratch import materialize
from hirelake.sources.versioned import VersionedTable
from hirelake.streaming.live import LiveTable, MicroBatch, deduplicate_stream

LATENESS_THRESHOLD = 30 * dates.DAY
WINDOW = 4 * dates.WEEK

_WEEKLY_SKILLS_SCHEMA = {
    "job_id": "string",
    "week": "timestamp",
    "skills": "array<string>",
}


def dated_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that have an ID and a parseable ``posted_at``."""
    return classify.with_posted_at(postings.filter(has_id())).filter(
        isnotnull("posted_at")
    )


def weekly_postings(postings: DataFrame, rules: RuleBook, folder: str) -> LiveTable:
    """Count distinct postings, and those that only arrived late, per week, emirate and sector."""
    key_schema = {"week_start": "timestamp", "emirate": "string", "sector": "string"}
    is_late = dates.micros_between("posted_at", "landed_at") > dates.to_micros(
        LATENESS_THRESHOLD
    )
    # Each new posting adds 1 to the late count; its first on-time record retracts that with -1.
    deltas = when(is_late, lit([1])).otherwise(lit([1, -1]))
    events = (
        dated_postings(postings)
        .transform(classify.with_emirate, rules)
        .transform(classify.with_sector, rules)
        .withColumn("week_start", dates.week_start("posted_at"))
        .select(*key_schema, "job_id", explode(deltas).alias("effect"))
    )

    def count_postings(new_events: DataFrame) -> DataFrame:
        return new_events.groupBy(*key_schema).agg(
            expr("count_if(effect = 1) AS jobs_posted"),
            F.sum("effect").alias("late_jobs"),
        )

    schema = key_schema | {"jobs_posted": "bigint", "late_jobs": "bigint"}
    table = VersionedTable(postings.sparkSession, folder, schema)

    def apply_batch(batch: MicroBatch) -> None:
        _merge_counts(batch, table, batch.rows, key_schema)

    return LiveTable(
        table, deduplicate_stream(events), apply_batch, reduce=count_postings
    )


def skill_demand(postings: DataFrame, rules: RuleBook, folder: str) -> LiveTable:
    """Count distinct postings per skill in four-week sliding windows that start every Monday.

    A state table stores the skills for each posting and week. Each micro-batch reads the state
    for its own postings and windows, and counts only the mentions not already recorded.
    """
    spark = postings.sparkSession
    key_schema = {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "skill": "string",
    }
    table = VersionedTable(spark, folder, key_schema | {"demand_count": "bigint"})
    state_table = VersionedTable(
        spark, f"{folder}/seen", _WEEKLY_SKILLS_SCHEMA, age="week"
    )
    mentions = classify.with_skills(dated_postings(postings), rules)
    events = mentions.select(
        "job_id", dates.week_start("posted_at").alias("week"), "skills"
    )

    def apply_batch(batch: MicroBatch) -> None:
        min_week_micros = batch.rows.agg(unix_micros(F.min("week"))).first()[0] or 0
        in_range = col("week") > timestamp_micros(
            lit(min_week_micros - dates.to_micros(WINDOW))
        )
        job_ids = batch.rows.select("job_id").distinct()
        state_df = join_lookup(
            state_table.read().filter(in_range), job_ids, ["job_id"], "left_semi"
        )
        new_mentions = _aggregate_by_window(batch.rows).subtract(
            _aggregate_by_window(state_df)
        )
        counts = materialize(
            new_mentions.groupBy(*key_schema).agg(count("*").alias("demand_count"))
        )
        # Commit counts before state, or a replay could treat uncounted mentions as already seen.
        _merge_counts(batch, table, counts, key_schema)
        batch.merge(
            state_table,
            job_ids,
            lambda df: _aggregate_by_week(df.unionByName(batch.rows)),
            in_range,
        )

    return LiveTable(table, events, apply_batch, reduce=_aggregate_by_week)


def _aggregate_by_week(events: DataFrame) -> DataFrame:
    skills = array_distinct(flatten(collect_set("skills")))
    return events.groupBy("job_id", "week").agg(skills.alias("skills"))


def _aggregate_by_window(events: DataFrame) -> DataFrame:
    # Windows align to 1970-01-01, a Thursday, so offset by four days to start on Monday.
    windows = window("week", f"{WINDOW.days} days", "7 days", startTime="4 days")
    return events.select("job_id", "skills", windows.alias("span")).selectExpr(
        "span.start AS window_start",
        "span.end AS window_end",
        "explode(skills) AS skill",
        "job_id",
    )


def _merge_counts(
    batch: MicroBatch, table: VersionedTable, counts: DataFrame, key_schema: Schema
) -> None:
    sums = [F.sum(name).alias(name) for name in table.schema if name not in key_schema]
    keys = counts.select(*key_schema)
    batch.merge(
        table, keys, lambda df: df.unionByName(counts).groupBy(*key_schema).agg(*sums)
    )
