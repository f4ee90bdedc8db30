"""Set up the landing zone, lookup files and store for a trial run from the input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from hirelake.frames import run_concurrently
from hirelake.functions.pay import PAY_COLUMN
from hirelake.plans.refresh import Warehouse
from hirelake.sources.lookups import CURATED_LOOKUP_SCHEMAS
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.store import Store
from hirelake.sources.tables import TableFolder

# Default as-of timestamp for reports on the stored tables.
STORE_CLOCK = datetime(2026, 4, 21, tzinfo=UTC)

STORED_TABLES = ("jobs", "job_skills", "load_runs")
CLASSIFICATION = ("title_normalized", "company", "emirate", "sector", "seniority_band")


def create_trial_store(
    tables: TableFolder, *table_names: str, name: str = "local"
) -> Store:
    """Create a store seeded with writable copies of the named input tables."""
    store = Store(tables.spark, scratch_folder(tables.spark, "store"), name)
    for table in table_names:
        store.tables[table].clone_from(tables.path(table))
    return store


def create_trial_warehouse(
    tables: TableFolder, *table_names: str, cold: bool = False
) -> Warehouse:
    """Create a warehouse with both feeds landed, all lookups, and copies of the named tables.

    If ``cold`` is true, the rules are the only lookup and the landings have no exchange rates.
    """
    warehouse = Warehouse(tables.spark, scratch_folder(tables.spark, "warehouse"))
    lookups = (
        ("match_rules",)
        if cold
        else (*CURATED_LOOKUP_SCHEMAS, "registry_responses", "company_cache")
    )
    run_concurrently(
        tables.spark,
        lambda: warehouse.zone.land(tables.feeds(), None if cold else tables.rates()),
        lambda: warehouse.take_over(tables, lookups + table_names),
    )
    return warehouse


def with_tag_count(jobs: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tag_count``, the number of tag rows for each job."""
    counts = tags.groupBy("job_id").agg(count("*").alias("tag_count"))
    return jobs.join(counts, "job_id", "left").fillna(0, "tag_count")


def job_overview(store: Store) -> DataFrame:
    """Return each stored job's classification, pay, scores, fetch/last-seen times and tag count."""
    return with_tag_count(store.jobs.read(), store.tags.read()).select(
        "job_id",
        "title",
        *CLASSIFICATION,
        PAY_COLUMN,
        "salary_source",
        "enrichment_source",
        "completeness_score",
        "days_since_posted",
        "fetched_at",
        "last_seen_at",
        "tag_count",
    )
