"""Publish the fourteen dashboard views for SQL queries, or export them as tables.

A store's views are global temp views, shared by all sessions of a Spark application and refreshed
by every job that modifies the store. Session-scoped views are aliases for the global ones, so they
stay current too. Exports persist after the application ends.
"""

import hashlib
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.frames import submit_actions
from hirelake.reports import health, hiring, salaries, skills
from hirelake.sources import files
from hirelake.sources.store import Store
from hirelake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MAX_CONCURRENT_EXPORTS = 4

# As-of time for each store with published views. None means the current time at each refresh.
_clocks: dict[str, datetime | None] = {}


def view_definitions(
    store: Store, as_of: datetime
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each view over the store's current data, using ``as_of`` as "now"."""
    read_jobs = cache(store.jobs.read)
    read_tags = cache(store.tags.read)
    return {
        "vw_top_skills": lambda: skills.top_skills(read_tags(), as_of),
        "vw_hiring_velocity": lambda: hiring.hiring_velocity(read_jobs()),
        "vw_remote_analysis": lambda: hiring.remote_analysis(read_jobs()),
        "vw_salary_bands": lambda: salaries.salary_bands(read_jobs()),
        "vw_skill_salary_premium": lambda: skills.skill_salary_premium(
            read_jobs(), read_tags()
        ),
        "vw_skill_heatmap": lambda: skills.skill_heatmap(read_tags()),
        "vw_skill_cooccurrence": lambda: skills.skill_cooccurrence(read_tags()),
        "vw_emerging_skills": lambda: skills.emerging_skills(read_tags(), as_of),
        "vw_company_radar": lambda: hiring.company_radar(read_jobs()),
        "vw_mnc_vs_local": lambda: hiring.mnc_vs_local(read_jobs()),
        "vw_warehouse_health": lambda: health.warehouse_health(read_jobs(), as_of),
        "vw_field_coverage": lambda: health.field_coverage(read_jobs()),
        "vw_run_history": lambda: health.run_history(store.runs.read()),
        "vw_jobs_detail": lambda: hiring.jobs_detail(read_jobs(), as_of),
    }


def publish_views(store: Store, as_of: datetime | None = None) -> dict[str, bool]:
    """Create or replace every view, alias it in the store's session, and return success per view.

    Views are evaluated lazily when queried. A failure in one does not stop the others.
    """
    prefix = _view_prefix(store)
    _clocks[prefix] = as_of
    published = _register_views(store)
    for name in filter(published.get, published):
        global_view = f"global_temp.{prefix}_{name}"
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {global_view}"
        )
    return published


@contextmanager
def updating_views(store: Store) -> Iterator[None]:
    """Refresh any published views on exit so they reflect what the block committed."""
    try:
        yield
    finally:
        if _view_prefix(store) in _clocks:
            _register_views(store)


@contextmanager
def publishing_views(store: Store, as_of: datetime | None = None) -> Iterator[None]:
    """Publish the views on exit. If ``as_of`` is omitted, they keep their existing as-of time."""
    try:
        yield
    finally:
        publish_views(store, as_of or _clocks.get(_view_prefix(store)))


def export_views(
    store: Store, export_dir: str, as_of: datetime | None = None
) -> dict[str, bool]:
    """Write each view to a table of the same name, overwriting it, and return success per view.

    A failed view leaves its previous export readable and does not stop the others.
    """

    def export_view(name: str, df: DataFrame) -> None:
        VersionedTable(store.spark, f"{export_dir}/{name}", dict(df.dtypes)).replace(df)

    return _for_each_view(store, as_of, export_view, MAX_CONCURRENT_EXPORTS)


def read_export(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read the latest export of each view, keyed by view name. Does not require a store."""
    exports = {}
    for table in exported_tables(spark, export_dir):
        if current_files := table.version().files:
            name = table.path.rpartition("/")[2]
            exports[name] = spark.read.parquet(*(file.path for file in current_files))
    return exports


def exported_tables(spark: SparkSession, export_dir: str) -> list[VersionedTable]:
    """Return the exported tables with empty schemas, for looking up their versions and files."""
    return [
        VersionedTable(spark, path, {})
        for path in files.glob_paths(spark, f"{export_dir}/vw_*")
    ]


def _view_prefix(store: Store) -> str:
    return f"store_{hashlib.sha256(store.jobs.path.encode()).hexdigest()[:16]}"


def _register_views(store: Store) -> dict[str, bool]:
    def register_global_view(name: str, df: DataFrame) -> None:
        df.createOrReplaceGlobalTempView(f"{_view_prefix(store)}_{name}")

    return _for_each_view(
        store, _clocks[_view_prefix(store)], register_global_view, at_once=1
    )


def _for_each_view(
    store: Store,
    as_of: datetime | None,
    action: Callable[[str, DataFrame], None],
    at_once: int,
) -> dict[str, bool]:
    def process_view(name: str, build: Callable[[], DataFrame]) -> bool:
        try:
            action(name, build())
        except Exception:
            log.exception("The view %s failed", name)
            return False
        return True

    definitions = view_definitions(store, as_of or datetime.now(UTC))
    tasks = [partial(process_view, *definition) for definition in definitions.items()]
    with submit_actions(store.spark, tasks, at_once) as futures:
        return {
            name: future.result()
            for name, future in zip(definitions, futures, strict=True)
        }
