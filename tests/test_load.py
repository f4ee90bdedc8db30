"""Tests for loading, resuming, syncing and migrating a store."""

import json

import pytest

from hirelake import schemas
from hirelake.functions.pay import PAY_COLUMN
from hirelake.plans import load, views
from hirelake.queries import sql
from hirelake.reports import hiring
from hirelake.sources import versioned
from hirelake.sources.store import Store
from tests.brute_force import fold
from tests.support import create_df, parse_utc

MONDAY = parse_utc("2026-04-20")
TUESDAY = parse_utc("2026-04-21")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def create_batch(spark, run_id, ingested_at, rows):
    columns = f"line_no job_id title {PAY_COLUMN} glassdoor_rating skills"
    batch_df = create_df(
        spark, schemas.CLEAN_BATCHES, columns, rows, ingestion_timestamp=ingested_at
    )
    return load.Batch(run_id, batch_df)


def test_failed_view_export_preserves_previous_export(
    spark, store, tmp_path, monkeypatch
):
    export_dir = str(tmp_path / "dashboard")
    assert all(views.export_views(store, export_dir, TUESDAY).values())
    load.load_batch(
        store,
        create_batch(spark, "one", MONDAY, [(1, "A", "Chef", "5000", None, ["R"])]),
    )
    monkeypatch.setattr(
        hiring, "jobs_detail", lambda jobs, _: jobs.filter("raise_error('x') = 1")
    )
    export_results = views.export_views(store, export_dir, TUESDAY)
    assert [name for name, succeeded in export_results.items() if not succeeded] == [
        "vw_jobs_detail"
    ]
    exported_views = views.read_export(spark.newSession(), export_dir)
    assert len(exported_views) == 14 and exported_views["vw_jobs_detail"].count() == 0
    assert exported_views["vw_warehouse_health"].first().total_jobs == 1


def test_incremental_loads_compact_small_files_without_rewriting_old_files(
    spark, store
):
    old_df = create_df(
        spark, schemas.JOBS, "job_id", [["old"]], fetched_at=parse_utc("2025-01-01")
    )
    old_files = store.jobs.append(old_df).inputFiles()
    for i in range(10):
        new_df = create_df(
            spark, schemas.STAGING, "job_id", [[f"new {i}"]], ingestion_timestamp=MONDAY
        )
        assert load.prepare_jobs(store, new_df).publish() == {
            "rows_inserted": 1,
            "rows_updated": 0,
        }
        assert (
            len(store.jobs.version().files) <= 1 + versioned.SMALL_FILE_COUNT_THRESHOLD
        )
    assert (
        set(old_files) < set(store.jobs.read().inputFiles())
        and store.jobs.read().count() == 11
    )
