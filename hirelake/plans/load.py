"""Load job: validate, stage and check a batch, merge it into the store, and record the run.

Every step is idempotent and overwrites the output of earlier attempts of the same run, so a load
interrupted at any point can be completed by rerunning it.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, now, unix_micros

from hirelake import schemas
from hirelake.frames import collect_bounded, run_concurrently, project_to_schema
from hirelake.functions.text import is_blank
from hirelake.operators import merge, quality
from hirelake.operators.summary import Summary, summarize
from hirelake.plans.views import publishing_views, updating_views
from hirelake.sources.handoff import HandOff
from hirelake.sources.ledger import LOAD, TerminalStatuses
from hirelake.sources.store import Store
from hirelake.sources.versioned import Edit

log = logging.getLogger(__name__)

MAX_RUNS = 10_000

STAGED = "staged"
JOBS_MERGED = "jobs merged"
TAGS_REPLACED = "tags replaced"

ProgressCallback = Callable[[str, str], None]
"""Called with the run id and step name after each step commits. May raise to abort the load."""


@dataclass(frozen=True)
class Batch:
    """The input rows of a single run.

    If ``tags`` is omitted, tags are derived from each staged row's ``skills`` list. If ``summary``
    is omitted, the ledger metrics are computed during the load. Rows from a transform or a store
    are guaranteed to have ``unique_ids``.
    """

    run_id: str
    lines: DataFrame
    tags: DataFrame | None = None
    summary: Summary | None = None
    unique_ids: bool = False

    @classmethod
    def from_handoff(cls, handoff: HandOff) -> "Batch":
        """Create a batch from the output of a completed transform."""
        jobs = handoff.clean_jobs()
        summary = handoff.summary.read()
        if not summary or "run_id" not in summary:
            raise FileNotFoundError(
                f"the transform into {handoff.folder} did not finish"
            )
        lines = jobs.withColumnRenamed("seq", "line_no")
        tags = handoff.tags.read().filter(~is_blank("job_id"))
        return cls(summary["run_id"], lines, tags, summary, unique_ids=True)


class PendingCommit(NamedTuple):
    """Table files that are written but not yet published, with row counts for the ledger."""

    edit: Edit
    counts: dict[str, int]

    def publish(self) -> dict[str, int]:
        """Commit the change atomically and return the row counts."""
        self.edit.publish()
        log.info("Changed %s: %s", self.edit.table.path, self.counts)
        return self.counts


def get_ordered_run_ids(raw_df: DataFrame) -> list[str]:
    """Return the distinct run ids, ordered by their earliest ``ingestion_timestamp``."""
    runs = raw_df.groupBy("run_id").agg(
        unix_micros(F.min("ingestion_timestamp")).alias("start")
    )
    rows = collect_bounded(runs.select("start", "run_id"), MAX_RUNS, "waiting runs")
    return [row.run_id for row in sorted(rows)]


def stage(
    store: Store, raw_df: DataFrame, run_ids: Sequence[str], unique_ids: bool = False
) -> DataFrame:
    """Validate the input, overwrite the runs' staging partitions, and return the staged rows."""
    validated_df = quality.validate(raw_df, unique_ids)
    return store.staging.replace_parts(
        run_ids, validated_df.withColumn("staging_loaded_at", now())
    )


def log_issues(
    store: Store, raw_df: DataFrame, staged_df: DataFrame, run_ids: Sequence[str]
) -> DataFrame:
    """Log and return the data quality issues of staged runs. Issues never fail the load."""
    issues = quality.find_issues(raw_df, staged_df).withColumn("logged_at", now())
    return store.quality_log.replace_parts(run_ids, issues)


def prepare_jobs(store: Store, staged_df: DataFrame) -> PendingCommit:
    """Prepare an upsert of one staged run into the files that contain its jobs.

    An existing job counts as updated even if none of its values change. Counts are derived from
    the row counts in the file footers, so no extra column scan is needed.
    """
    edit = store.jobs.merge(
        staged_df.select("job_id"),
        lambda existing_df: merge.upsert(existing_df, staged_df),
    )
    count_actions = (df.count for df in (edit.rows(), edit.new_rows(), staged_df))
    count_before, count_after, staged_count = run_concurrently(
        store.spark, *count_actions
    )
    inserted = count_after - count_before
    return PendingCommit(
        edit, {"rows_inserted": inserted, "rows_updated": staged_count - inserted}
    )


def prepare_tags(store: Store, tags: DataFrame) -> PendingCommit:
    """Prepare a commit that replaces the stored tags of every job with incoming tags.

    Tags with a null ``job_id`` are dropped: they can't be replaced, so reruns would duplicate them.
    """
    timestamped_df = tags.filter(isnotnull("job_id")).withColumn("loaded_at", now())
    tags = project_to_schema(timestamped_df.drop("id"), schemas.STORED_TAGS)
    merge_fn = partial(merge.replace_tags, incoming=tags)
    edit, count = run_concurrently(
        store.spark,
        lambda: store.tags.merge(merge.distinct_tagged_job_ids(tags), merge_fn),
        tags.count,
    )
    return PendingCommit(edit, {"skill_tags": count})


def log_progress(run_id: str, step: str) -> None:
    """Log a committed step."""
    log.info("Run %s: %s", run_id, step)


def load_batch(
    store: Store,
    batch: Batch,
    started_at: datetime | None = None,
    statuses: TerminalStatuses = LOAD,
    progress: ProgressCallback = log_progress,
) -> dict[str, Any]:
    """Load one run under its own ledger entry and return the finalized entry.

    The new job and tag files are both written before either is published, which minimizes the
    time the two tables are inconsistent.
    """
    store.create()
    with updating_views(store), store.ledger.recording(
        batch.run_id, started_at, statuses
    ) as entry:
        raw_df = batch.lines.withColumn("run_id", lit(batch.run_id))
        staged_df = stage(store, raw_df, [batch.run_id], batch.unique_ids)
        progress(batch.run_id, STAGED)

        tags = merge.explode_tags(staged_df) if batch.tags is None else batch.tags
        jobs_commit, tags_commit, summary, _ = run_concurrently(
            store.spark,
            lambda: prepare_jobs(store, staged_df),
            lambda: prepare_tags(store, tags),
            lambda: batch.summary or _summarize_batch(raw_df, staged_df),
            lambda: log_issues(store, raw_df, staged_df, [batch.run_id]),
        )
        entry.update(_ledger_metrics(summary, store.name))
        entry.update(jobs_commit.publish())
        progress(batch.run_id, JOBS_MERGED)
        entry.update(tags_commit.publish())
        progress(batch.run_id, TAGS_REPLACED)
    return entry


def load_handoff(
    store: Store,
    handoff: HandOff,
    started_at: datetime | None = None,
    as_of: datetime | None = None,
) -> dict[str, Any]:
    """Load a transform's output, publish the views, and return the ledger entry."""
    with publishing_views(store, as_of):
        return load_batch(store, Batch.from_handoff(handoff), started_at)


def load_runs(
    store: Store,
    raw_df: DataFrame,
    as_of: datetime | None = None,
    resume: bool = False,
    progress: ProgressCallback = log_progress,
) -> list[str]:
    """Load each run in the input, oldest first, publish the views, and return the loaded run ids.

    With ``resume``, runs that the ledger marks as loaded are skipped.
    """
    run_ids = get_ordered_run_ids(raw_df)
    loaded_ids = store.ledger.loaded(run_ids) if resume else set()
    pending_ids = [run_id for run_id in run_ids if run_id not in loaded_ids]
    with publishing_views(store, as_of):
        for run_id in pending_ids:
            batch = Batch(run_id, raw_df.filter(col("run_id") == run_id))
            load_batch(store, batch, progress=progress)
    return pending_ids


def _summarize_batch(raw_df: DataFrame, staged_df: DataFrame) -> Summary:
    summary = summarize(staged_df)
    summary["totals"]["total_jobs"] = raw_df.count()
    return summary


def _ledger_metrics(summary: Summary, target: str) -> dict[str, Any]:
    """Extract the summary metrics that are recorded in the ledger."""
    notes = {
        "salary_source_split": summary.get("salary_source", {}),
        "emirate_breakdown": summary.get("emirate", {}),
        "db_target": target,
    }
    return {
        "jobs_total": summary["totals"]["total_jobs"],
        "salary_coverage": summary["totals"]["salary_coverage_pct"],
        "avg_completeness": summary["totals"]["avg_completeness"],
        "notes": json.dumps(notes),
    }
