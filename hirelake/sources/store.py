"""The persistent tables of a warehouse, stored under one root folder."""

from functools import partial

from pyspark.sql import SparkSession

from hirelake import schemas
from hirelake.sources.ledger import Ledger
from hirelake.sources.versioned import VersionedTable


class Store:
    """Tables for jobs, skill tags, the run ledger, staging, the quality log and company data."""

    def __init__(self, spark: SparkSession, root: str, name: str = "local"):
        def add_table(folder: str, schema: schemas.Schema, **options) -> VersionedTable:
            self.tables[folder] = VersionedTable(
                spark, f"{root}/{folder}", schema, **options
            )
            return self.tables[folder]

        self.spark = spark
        self.root = root
        self.name = name
        self.tables: dict[str, VersionedTable] = {}
        add_sorted_table = partial(add_table, order=["job_id"])
        self.jobs = add_sorted_table(
            "jobs", schemas.JOBS, defaults=schemas.ADDED_JOB_COLUMNS, age="fetched_at"
        )
        self.tags = add_sorted_table(
            "job_skills", schemas.STORED_TAGS, age="nvl(loaded_at, posted_at)"
        )
        self.runs = add_table(
            "load_runs", schemas.LOAD_RUNS, defaults=schemas.ADDED_RUN_COLUMNS
        )
        self.staging = add_table("staging", schemas.STAGING, part_column="run_id")
        self.quality_log = add_table(
            "quality_log", schemas.QUALITY_LOG, part_column="run_id"
        )
        self.company_cache = add_table("company_cache", schemas.COMPANY_CACHE)
        self.registry = add_table("registry_responses", schemas.REGISTRY_RESPONSES)
        self.ledger = Ledger(self.runs, name)

    def create(self) -> None:
        """Create any tables that do not exist yet."""
        for table in self.tables.values():
            table.create()
