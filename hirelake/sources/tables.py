"""Read a folder of Parquet tables, each named ``<table>.parquet``, with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.frames import repartition_if_few_files
from hirelake.rules import RuleBook
from hirelake.sources import files
from hirelake.sources.feeds import Feeds
from hirelake.sources.lookups import Rates, rates_from_frame

SCHEMAS = {
    "flat_feed": schemas.FLAT_FEED,
    "nested_feed": schemas.NESTED_FEED,
    "exchange_rates": schemas.EXCHANGE_RATES,
    "match_rules": schemas.MATCH_RULES,
    "salary_benchmarks": schemas.SALARY_BENCHMARKS,
    "company_profiles": schemas.COMPANY_PROFILES,
    "company_cache": schemas.COMPANY_CACHE,
    "registry_responses": schemas.REGISTRY_RESPONSES,
    "clean_batches": schemas.CLEAN_BATCHES,
    "jobs": schemas.JOBS,
    "job_skills": schemas.JOB_SKILLS,
    "load_runs": schemas.LOAD_RUNS,
}

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_SMALL_TABLE_BYTES = 512 * 1024


class TableFolder:
    """Read-only access to the input tables. A table is one Parquet file or a folder of them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table, inferring the schema from its files if none is declared.

        Set ``spread`` before expensive per-row work to repartition a table that has too few row
        groups to use all cores. Larger tables are never shuffled.
        """
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(schemas.ddl(SCHEMAS[name]))
        df = reader.parquet(self.path(name))
        max_bytes = self.spark.sparkContext.defaultParallelism * _ROW_GROUP_BYTES
        if (
            spread
            and _SMALL_TABLE_BYTES
            < files.total_size(self.spark, self.path(name))
            < max_bytes
        ):
            return repartition_if_few_files(df)
        return df

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        reader = self.spark.readStream.schema(schemas.ddl(SCHEMAS[name]))
        if files.is_folder(self.spark, self.path(name)):
            return reader.parquet(self.path(name))
        # The file stream source accepts a single file only as a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def feeds(self, spread: bool = False) -> Feeds:
        """Read both raw feeds."""
        return Feeds(self.read("flat_feed", spread), self.read("nested_feed", spread))

    def feed_streams(self) -> Feeds:
        """Read both raw feeds as streams."""
        return Feeds(self.stream("flat_feed"), self.stream("nested_feed"))

    def rules(self) -> RuleBook:
        """Load the match rules."""
        return RuleBook.from_frame(self.read("match_rules"))

    def rates(self) -> Rates:
        """Load the exchange rates."""
        return rates_from_frame(self.read("exchange_rates"))
