"""Load pending batches and landings into a copy of the store, and export the store downstream."""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from hirelake import schemas
from hirelake.frames import create_local_df
from hirelake.functions.pay import PAY_COLUMN, REPORTED
from hirelake.operators import classify, quality, restating
from hirelake.operators.conform import conform
from hirelake.operators.dedup import deduplicate_by_id
from hirelake.operators.keyed import split_by_bloom_filter
from hirelake.operators.merge import explode_tags
from hirelake.plans import delivery, load, maintenance, views
from hirelake.plans.refresh import Warehouse
from hirelake.queries.trial import (
    CLASSIFICATION,
    STORE_CLOCK,
    STORED_TABLES,
    job_overview,
    create_trial_store,
    create_trial_warehouse,
    with_tag_count,
)
from hirelake.sources.csv_files import export_csv, import_csv
from hirelake.sources.database import Database, embedded_database
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.store import Store
from hirelake.sources.tables import TableFolder
from hirelake.starter_rules import starter_rules

TARGET_SIZE = {
    "sync_no": "int",
    "run_id": "string",
    "target_jobs": "bigint",
    "target_pay": "double",
    "target_tags": "bigint",
}


class InjectedFailure(Exception):
    """Raised deliberately to test recovery from a failed load."""


def validate_and_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and stage all pending runs, and return the staged rows."""
    tables = TableFolder(spark, folder)
    store = create_trial_store(tables)
    _stage_all(tables, store)
    return store.staging.read().drop("skills", "staging_loaded_at")


def quality_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality checks on all pending runs and return the logged issues."""
    return (
        _build_checked_store(TableFolder(spark, folder))
        .quality_log.read()
        .drop("logged_at")
    )


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count each pending run's staged rows by status and its issues by severity."""
    store = _build_checked_store(TableFolder(spark, folder))
    return quality.summarize_quality(store.staging.read(), store.quality_log.read())


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate ids and vacancies in each pending run, before validation removes any."""
    return quality.duplicate_groups(TableFolder(spark, folder).read("clean_batches"))


def upsert_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all pending runs and return the jobs table with each job's merge outcome."""
    tables = TableFolder(spark, folder)
    store = create_trial_store(tables, "jobs")
    for run_id in _stage_all(tables, store):
        load.prepare_jobs(store, store.staging.read(run_id)).publish()
    return _with_outcome(store, before=tables.read("jobs"))


def replace_skill_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the skill tags of jobs in each pending run and return the resulting tag table."""
    tables = TableFolder(spark, folder)
    store = create_trial_store(tables, "job_skills")
    for run_id in _stage_all(tables, store):
        load.prepare_tags(store, explode_tags(store.staging.read(run_id))).publish()
    return store.tags.read().select(*schemas.SKILL_TAGS)


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pending runs and return each run's ledger entry and quality summary."""
    tables = TableFolder(spark, folder)
    store = create_trial_store(tables, *STORED_TABLES)
    load.load_runs(store, tables.read("clean_batches"), STORE_CLOCK)
    checks = quality.summarize_quality(store.staging.read(), store.quality_log.read())
    entries = _new_ledger_entries(tables, store).join(checks, "run_id", "left")
    merge_count_cols = ("rows_inserted", "rows_updated", "skill_tags")
    return entries.select(
        "run_id", "status", "jobs_total", *checks.columns[1:], *merge_count_cols
    )


def resume_failed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fail the last run between its job merge and tag replacement, then resume the load.

    Returns one row per attempt, with the store's row counts after each successful one.
    """
    tables = TableFolder(spark, folder)
    store = create_trial_store(tables, *STORED_TABLES)
    batches = tables.read("clean_batches")
    failing_run_ids = load.get_ordered_run_ids(batches)[-1:]
    row_counts = []

    def record_counts(run_id: str, step: str) -> None:
        if step == load.TAGS_REPLACED:
            job_count = store.jobs.read().count()
            tag_count = store.tags.read().count()
            row_counts.append(
                {"run_id": run_id, "jobs_after": job_count, "tags_after": tag_count}
            )

    def record_or_fail(run_id: str, step: str) -> None:
        if step == load.JOBS_MERGED and run_id in failing_run_ids:
            raise InjectedFailure(
                f"run {run_id} was stopped before its tags were replaced"
            )
        record_counts(run_id, step)

    try:
        load.load_runs(store, batches, STORE_CLOCK, progress=record_or_fail)
    except InjectedFailure:
        load.load_runs(
            Store(spark, store.root),
            batches,
            STORE_CLOCK,
            resume=True,
            progress=record_counts,
        )

    staged_counts = (
        store.staging.read().groupBy("run_id").agg(count("*").alias("rows_staged"))
    )
    schema = {"run_id": "string", "jobs_after": "bigint", "tags_after": "bigint"}
    results = (
        create_local_df(spark, row_counts, schema)
        .join(staged_counts, "run_id", "left")
        .fillna(0)
    )
    entries = _new_ledger_entries(tables, store)
    rows_merged = when(
        F.col("status") == "success", F.col("rows_inserted") + F.col("rows_updated")
    )
    successes = results.withColumn("status", lit("success"))
    return entries.join(successes, ["run_id", "status"], "left").select(
        "run_id",
        row_number().over(Window.partitionBy("run_id").orderBy("id")).alias("attempt"),
        "status",
        isnotnull("error_message").alias("has_error"),
        "rows_staged",
        rows_merged.alias("rows_merged"),
        "jobs_after",
        "tags_after",
    )


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from both feeds, including the salary model, and return the stored jobs."""
    tables = TableFolder(spark, folder)
    warehouse = create_trial_warehouse(tables, *STORED_TABLES)
    run_id = warehouse.refresh(warehouse.zone.landings())
    jobs = _with_outcome(warehouse.store, before=tables.read("jobs"))
    is_new_prediction = (F.col("run_id") == run_id) & (
        F.col("salary_source") == "imputed_model"
    )
    return with_tag_count(jobs, warehouse.store.tags.read()).select(
        "job_id",
        "outcome",
        *CLASSIFICATION,
        "enrichment_source",
        "salary_source",
        PAY_COLUMN,
        when(is_new_prediction, 0.0)
        .otherwise(F.col(PAY_COLUMN))
        .alias("pay_before_model"),
        "completeness_score",
        "tag_count",
    )


def bootstrap_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial refresh from the feeds alone and return each posting with its stored values."""
    feeds = TableFolder(spark, folder).feeds()
    rules = starter_rules()
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.refresh(warehouse.zone.land(feeds, None), model=False)

    posting_cols = ("job_id", "source", "seq", "company")
    with_emirate = classify.with_emirate(conform(feeds), rules).select(
        *posting_cols, "title", "emirate"
    )
    postings = classify.with_normalized_title(deduplicate_by_id(with_emirate), rules)
    stored = _with_skills(
        warehouse.store.jobs.read(), warehouse.store.tags.read()
    ).select(
        "job_id",
        "sector",
        "seniority_band",
        "skills",
        when(F.col("salary_source") == REPORTED, F.col(PAY_COLUMN))
        .otherwise(0.0)
        .alias("reported_pay"),
    )
    is_stored = isnotnull("skills").alias("is_stored")
    return postings.join(stored, "job_id", "left").select(
        *posting_cols, "title_normalized", "emirate", is_stored, *stored.columns[1:]
    )


def restate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Restate all jobs with the current title rules and company profiles, and report the changes."""
    tables = TableFolder(spark, folder)
    store = create_trial_store(tables, "jobs", "job_skills", "company_cache")
    maintenance.restate(store, tables.rules(), tables.read("company_profiles"))

    restated_cols = (*restating.ROLE, *schemas.ENRICHMENT)
    role = struct(*restating.ROLE)
    old_jobs = tables.read("jobs").select("job_id", struct(*restated_cols).alias("old"))
    old_tags = tables.read("job_skills").select("id", role.alias("old"))
    changed_tags = store.tags.read().join(old_tags, "id").filter(role != F.col("old"))
    changes = (
        expr(f"if({name} <=> old.{name}, NULL, '{name}')")
        for name in sorted(restated_cols)
    )
    return with_tag_count(
        store.jobs.read().join(old_jobs, "job_id"), changed_tags
    ).select(
        "job_id",
        *restated_cols,
        array_compact(array(*changes)).alias("changed"),
        F.col("tag_count").alias("tags_changed"),
    )


def backfill_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Transform and load each landing in order, and return the stored jobs."""
    warehouse = create_trial_warehouse(TableFolder(spark, folder), *STORED_TABLES)
    warehouse.backfill(warehouse.zone.landings())
    return job_overview(warehouse.store)


def sync_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the store twice to an initially empty target, and report its totals after each sync."""
    tables = TableFolder(spark, folder)
    source = create_trial_store(tables, *STORED_TABLES)
    target = create_trial_store(tables, name="mirror")
    target_totals = []
    for sync_no in (1, 2):
        if entry := maintenance.sync(source, target, STORE_CLOCK):
            job_count, total_pay = (
                target.jobs.read().agg(count("*"), F.sum(PAY_COLUMN)).first()
            )
            values = (
                sync_no,
                entry["run_id"],
                job_count,
                total_pay,
                target.tags.read().count(),
            )
            target_totals.append(dict(zip(TARGET_SIZE, values, strict=True)))
    syncs = create_local_df(spark, target_totals, TARGET_SIZE).join(
        target.runs.read(), "run_id"
    )
    outcome_cols = ("sync_no", "run_id", "status", "rows_inserted", "rows_updated")
    summary_cols = ("jobs_total", "salary_coverage", "avg_completeness")
    return syncs.select(
        *outcome_cols, "target_jobs", "target_pay", "target_tags", *summary_cols
    )


def publish_views(
    spark: SparkSession, folder: str, as_of: datetime = STORE_CLOCK
) -> DataFrame:
    """Publish the store's dashboard views and query each by name for its row and column counts."""
    store = create_trial_store(TableFolder(spark, folder), *STORED_TABLES)

    def summarize_view(name: str, published: bool) -> DataFrame:
        view_df = (
            spark.sql(f"SELECT * FROM {name}")
            if published
            else spark.range(0).drop("id")
        )
        return view_df.agg(
            lit(name).alias("view_name"),
            lit(published).alias("published"),
            count("*").alias("row_count"),
            lit(len(view_df.columns)).alias("column_count"),
        )

    outcomes = views.publish_views(store, as_of)
    return reduce(
        DataFrame.union, (summarize_view(*outcome) for outcome in outcomes.items())
    )


def refresh_dashboard(
    spark: SparkSession, folder: str, export_path: str | None = None
) -> DataFrame:
    """Export the views to the same path before and after a load, and read back control totals."""
    tables, export_path = TableFolder(spark, folder), export_path or scratch_folder(
        spark, "dashboard"
    )
    store = create_trial_store(tables, *STORED_TABLES)

    def export_and_summarize(refresh_no: int) -> Iterator[DataFrame]:
        views.export_views(store, export_path, STORE_CLOCK)
        for name, view_df in views.read_export(spark, export_path).items():
            integer_cols = [
                col
                for col, dtype in view_df.dtypes
                if dtype in ("int", "bigint") and col != "id"
            ]
            sum_exprs = [f"nvl(sum(`{col}`), 0)" for col in integer_cols]
            yield view_df.selectExpr(
                f"{refresh_no} AS refresh_no",
                f"'{name}' AS view_name",
                "count(*) AS row_count",
                f"{' + '.join(sum_exprs) or '0L'} AS control_total",
            )

    views.publish_views(store, STORE_CLOCK)
    totals_before = list(export_and_summarize(1))
    load.load_runs(store, tables.read("clean_batches"))
    return reduce(DataFrame.union, [*totals_before, *export_and_summarize(2)])


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export jobs and tags as CSV, and return the jobs read back with their tag counts."""
    tables = TableFolder(spark, folder)
    export_path = scratch_folder(spark, "csv")
    export_csv(
        tables.read("jobs", spread=True),
        tables.read("job_skills", spread=True),
        export_path,
    )
    return with_tag_count(*import_csv(spark, export_path)).drop("line_no")


def database_roundtrip(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Append jobs and tags to a SQL database, and return the jobs read back with tag counts.

    ``database`` defaults to a new embedded database, which only a local session can access.
    """
    database = database or embedded_database(spark)
    store = create_trial_store(TableFolder(spark, folder), "jobs", "job_skills")
    maintenance.export_to_database(store, database)
    jobs = database.read("jobs", schemas.JOBS)
    return with_tag_count(jobs, database.read("job_skills", schemas.SKILL_TAGS))


def upsert_database(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Upsert the store and the pending runs into a SQL database, and read its jobs back.

    The store and the last run are each written twice to check idempotency. ``database``
    defaults to a new embedded database, which only a local session can access.
    """
    database = database or embedded_database(spark)
    tables = TableFolder(spark, folder)
    store = create_trial_store(tables, "jobs", "job_skills")
    for _ in range(2):
        delivery.deliver_store(store, database)
    run_ids = _stage_all(tables, store)
    for run_id in run_ids + run_ids[-1:]:
        delivery.deliver_run(store.staging.read(run_id), database)
    jobs = database.read("jobs", schemas.JOBS)
    return _with_skills(jobs, database.read("job_skills", schemas.SKILL_TAGS))


def _with_skills(jobs: DataFrame, tags: DataFrame) -> DataFrame:
    """Add each job's ``tag_count`` and sorted ``skills`` array."""
    skills_by_job = tags.groupBy("job_id").agg(
        count("*").alias("tag_count"), sort_array(collect_list("skill")).alias("skills")
    )
    joined = jobs.join(skills_by_job, "job_id", "left").fillna(0, "tag_count")
    return joined.withColumn("skills", coalesce("skills", array()))


def _stage_all(tables: TableFolder, store: Store) -> list[str]:
    """Stage all pending runs in one pass and return their ids in load order."""
    batches = tables.read("clean_batches")
    run_ids = load.get_ordered_run_ids(batches)
    load.stage(store, batches, run_ids)
    return run_ids


def _build_checked_store(tables: TableFolder) -> Store:
    store = create_trial_store(tables)
    run_ids = _stage_all(tables, store)
    load.log_issues(store, tables.read("clean_batches"), store.staging.read(), run_ids)
    return store


def _new_ledger_entries(tables: TableFolder, store: Store) -> DataFrame:
    return store.runs.read().join(tables.read("load_runs"), "id", "left_anti")


def _with_outcome(store: Store, before: DataFrame) -> DataFrame:
    """Add each job's merge ``outcome``. Unstaged jobs with a unique, non-null id can skip the joins."""
    existing_ids = before.select("job_id", lit(True).alias("known"))
    staged_ids = store.staging.read().groupBy("job_id").agg(lit(True).alias("staged"))
    outcome = when(isnull("known"), "inserted").when(F.col("staged"), "updated")
    null_or_duplicate_ids = (
        before.groupBy("job_id").agg(count("job_id").alias("n")).filter("n != 1")
    )
    candidate_ids = (
        store.staging.read()
        .select("job_id")
        .union(null_or_duplicate_ids.select("job_id"))
    )
    candidates, unmatched = split_by_bloom_filter(store.jobs.read(), candidate_ids)
    jobs = candidates.join(existing_ids, "job_id", "left").join(
        staged_ids, "job_id", "left"
    )
    with_outcome = jobs.select(
        *schemas.JOBS, outcome.otherwise("untouched").alias("outcome")
    )
    return with_outcome.unionByName(unmatched.withColumn("outcome", lit("untouched")))
