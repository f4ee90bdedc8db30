"""Manually curated lookup files, all of which are optional inputs to the transform."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.frames import collect_bounded, create_empty_df, project_to_schema
from hirelake.rules import RuleBook
from hirelake.sources import files
from hirelake.sources.csv_files import DIALECT, scan_by_header
from hirelake.sources.numbering import in_file_order
from hirelake.starter_rules import starter_rules

log = logging.getLogger(__name__)

Rates = Mapping[str, float | None]
"""Units of each currency per 1 AED."""

MAX_CURRENCIES = 10_000

# Fallback rates in units per 1 AED, used when a landing has no rates file.
BUILT_IN_RATES = {
    "AED": 1.0,
    "USD": 0.272,
    "GBP": 0.216,
    "EUR": 0.25,
    "INR": 22.6,
    "PKR": 75.8,
    "PHP": 15.9,
    "EGP": 13.2,
    "SAR": 1.02,
    "KWD": 0.084,
    "QAR": 0.991,
    "BHD": 0.103,
    "OMR": 0.105,
    "JOD": 0.193,
    "LBP": 486.0,
}

CURATED_LOOKUP_SCHEMAS = {
    "match_rules": schemas.MATCH_RULES,
    "salary_benchmarks": schemas.SALARY_BENCHMARKS,
    "company_profiles": schemas.COMPANY_PROFILES,
}

_REQUIRED_BENCHMARK_COLUMNS = (
    "title_normalized",
    "seniority_band",
    "median_aed_monthly",
)
# With this nullValue, unquoted empty fields still read as null but quoted ones stay empty strings.
_NULL_SENTINEL = "\0null"


@dataclass(frozen=True)
class Lookups:
    """Reference data that the transform uses alongside the feeds."""

    rules: RuleBook
    benchmarks: DataFrame | None
    profiles: DataFrame
    registry: DataFrame

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, registry: DataFrame
    ) -> "Lookups":
        """Read the curated ``<name>.csv`` files, using the starter rules if none are provided."""
        rules, benchmarks, profiles = (
            _read_lookup(spark, folder, name) for name in CURATED_LOOKUP_SCHEMAS
        )
        if rules is None:
            log.warning(
                "There is no match_rules.csv in %s; using the starter rules", folder
            )
        rule_book = starter_rules() if rules is None else RuleBook.from_frame(rules)
        if profiles is None:
            profiles = create_empty_df(spark, schemas.COMPANY_PROFILES)
        profiles = project_to_schema(profiles, schemas.COMPANY_PROFILES)
        return cls(rule_book, _validate_benchmarks(benchmarks), profiles, registry)


def rates_from_frame(rates: DataFrame) -> Rates:
    """Collect the ``currency`` and ``rate`` columns into a mapping."""
    return dict(
        collect_bounded(rates.select("currency", "rate"), MAX_CURRENCIES, "currencies")
    )


def read_rates(spark: SparkSession, path: str | None) -> Rates:
    """Read exchange rates from a JSON object. Built-in rates apply only if the file is missing."""
    if not files.exists(spark, path):
        log.warning("No exchange rates at %s; using the built-in rates", path)
        return BUILT_IN_RATES
    return files.read_json(spark, path)


def write_lookup(df: DataFrame, folder: str, name: str) -> None:
    """Write a lookup table as CSV for maintainers to edit and the transform to read."""
    df.write.options(**DIALECT).csv(f"{folder}/{name}.csv")


def _validate_benchmarks(benchmarks: DataFrame | None) -> DataFrame | None:
    if benchmarks is None:
        log.warning("There are no pay benchmarks; skipping them")
    elif missing := [
        name for name in _REQUIRED_BENCHMARK_COLUMNS if name not in benchmarks.columns
    ]:
        log.warning("The pay benchmarks lack %s; skipping them", ", ".join(missing))
        return None
    return benchmarks


def _read_lookup(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a lookup CSV, matching columns by header name and applying their declared types.

    The schema's first column is the sort key. If a file lacks it, rows are numbered in file order.
    """
    path = f"{folder}/{name}.csv"
    schema = CURATED_LOOKUP_SCHEMAS[name]
    csv_options = {"nullValue": _NULL_SENTINEL, "mode": "PERMISSIVE"}
    scans = (
        scan_by_header(spark, path, schema, **csv_options)
        if files.exists(spark, path)
        else []
    )
    if not scans:
        return None
    order_column = next(iter(schema))
    if all(order_column in scan.columns for scan in scans):
        return reduce(lambda acc, df: acc.unionByName(df, True), scans)
    return in_file_order(order_column, *scans)
