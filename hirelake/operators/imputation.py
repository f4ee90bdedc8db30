"""Impute unreported pay from progressively broader peer groups, then from benchmarks.

Jobs imputed at one level are donors at the next, so the levels must run sequentially.
Running them on job rows would take four shuffles on a few heavily skewed keys. Instead, jobs
are aggregated once into histogram *cells* by peer keys and pay. All jobs in a cell with missing
pay get the same estimate, so the levels run on the cells and the result is joined back once.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_distinct,
    count_if,
    equal_null,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    percentile,
    rint,
    struct,
    when,
)

from hirelake.functions import ColumnOrName, pay
from hirelake.functions.pay import PAY_COLUMN
from hirelake.operators.benchmarks import ROLE, first_title, with_benchmarks
from hirelake.operators.keyed import join_lookup, all_not_null
from hirelake.operators.quantiles import pay_histogram, quartiles
from hirelake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Grouping keys for each peer level, narrowest first, keyed by the salary_source label it assigns.
PEER_LEVELS = {
    "imputed_peer_L1": ["title_normalized", "emirate", "seniority_band"],
    "imputed_peer_L2": ["sector", "emirate", "seniority_band"],
    "imputed_peer_L3": ["sector", "seniority_band"],
    "imputed_peer_L4": ["sector"],
}
FALLBACK_LEVELS = list(PEER_LEVELS)[1:]
MARKET_KEYS = ["sector", "emirate", "seniority_band"]
PEER_KEYS = ["title_normalized", *MARKET_KEYS]

LOW_REPORTED_COUNT = 10


def reported_pay() -> Column:
    """Return employer-reported pay, or null if pay is missing or was previously imputed."""
    return when(pay.is_reported() & pay.has_pay(), col(PAY_COLUMN))


def impute_pay(
    jobs: DataFrame, benchmarks: DataFrame | None, order: ColumnOrName = "job_id"
) -> DataFrame:
    """Impute all unreported pay and set its source label, flag and confidence.

    ``order`` determines which job's raw title represents a role in the benchmark lookup.
    """
    cells = _build_pay_histogram(jobs, order)
    estimates = _impute_unreported_groups(cells, benchmarks).select(
        *PEER_KEYS, col(PAY_COLUMN).alias("_pay"), col("salary_source").alias("_label")
    )
    reported = reported_pay()
    pay_columns = {
        PAY_COLUMN: coalesce(reported, "_pay", lit(0.0)),
        "salary_source": coalesce(
            when(reported > 0, pay.REPORTED), "_label", lit(pay.MISSING)
        ),
    }
    # Materialize the estimates so Spark knows their size and can broadcast them if small enough.
    imputed = join_lookup(jobs, materialize(estimates), PEER_KEYS).withColumns(
        pay_columns
    )
    return imputed.drop("_pay", "_label").withColumns(pay.confidence_columns())


def summarize_imputation_steps(
    jobs: DataFrame, benchmarks: DataFrame | None
) -> DataFrame:
    """Count jobs filled, jobs remaining and peer groups with pay at each ``impute_pay`` step."""
    cells = _build_pay_histogram(jobs, "job_id")
    reported = cells.filter(pay.is_reported()).drop("first")
    results = reported.unionByName(_impute_unreported_groups(cells, benchmarks))

    labels = [pay.REPORTED, *PEER_LEVELS, pay.BENCHMARK]
    step_index = nullif(array_position(lit(labels), col("salary_source")), lit(0)) - 1
    results = results.withColumn("step", coalesce(step_index, lit(len(labels))))

    def build_step_metrics(step: int, label: str) -> Column:
        group_count = lit(None).cast("bigint")
        if label in PEER_LEVELS:
            group_count = count_distinct(
                when(col("step") <= step, 1), *PEER_LEVELS[label]
            )
        return struct(
            lit(step).alias("step"),
            lit(label).alias("salary_source"),
            expr(f"zeroifnull(sum(jobs) FILTER (WHERE step = {step})) AS jobs_filled"),
            expr(f"zeroifnull(sum(jobs) FILTER (WHERE step > {step})) AS jobs_left"),
            group_count.alias("peer_groups"),
        )

    steps = array(
        *(build_step_metrics(step, label) for step, label in enumerate(labels))
    )
    return results.agg(steps.alias("steps")).select(inline("steps"))


def find_label_repairs(jobs: DataFrame) -> DataFrame:
    """Return jobs whose label contradicts their pay, with the corrected label and ``old_source``.

    If the number of ``missing`` labels equals the number of jobs without pay, the labels are
    assumed valid and no rows are returned.
    """
    is_labelled_missing = col("salary_source") == pay.MISSING
    counts_differ = jobs.agg(
        count_if(is_labelled_missing) != count_if(~pay.has_pay())
    ).scalar()
    label = when(~pay.has_pay(), pay.MISSING).when(
        is_labelled_missing, "imputed_unknown"
    )
    relabelled = jobs.withColumns(
        {"old_source": col("salary_source"), "salary_source": label}
    )
    changed = isnotnull("salary_source") & ~equal_null("salary_source", "old_source")
    return relabelled.filter(changed & counts_differ).withColumns(
        pay.confidence_columns()
    )


def with_narrowest_peers(
    df: DataFrame, peer_jobs: DataFrame, min_jobs: int
) -> DataFrame:
    """Add a ``peers`` struct from the narrowest level with at least ``min_jobs`` matching jobs.

    It holds ``peer_level``, ``sample_size`` and pay ``quartiles``, or null if no level qualifies.
    """
    histogram = materialize(pay_histogram(peer_jobs, PEER_KEYS))
    level_cols = []
    for level, keys in enumerate(PEER_LEVELS.values(), start=1):
        level_cols.append(f"_level_{level}")
        peers = struct(
            lit(level).alias("peer_level"),
            F.sum("jobs").alias("sample_size"),
            quartiles().alias("quartiles"),
        )
        groups = (
            histogram.dropna(subset=keys)
            .groupBy(*keys)
            .agg(peers.alias(level_cols[-1]))
        )
        df = join_lookup(
            df, groups.filter(col(level_cols[-1])["sample_size"] >= min_jobs), keys
        )
    return df.withColumn("peers", coalesce(*level_cols)).drop(*level_cols)


def _build_pay_histogram(jobs: DataFrame, order: ColumnOrName) -> DataFrame:
    """Count ``jobs`` by peer keys and reported pay, then impute at the narrowest peer level."""
    counts = jobs.groupBy(*PEER_KEYS, reported_pay().alias(PAY_COLUMN)).agg(
        F.count("*").alias("jobs"), first_title(order)
    )
    labelled = counts.withColumn(
        "salary_source", when(isnotnull(PAY_COLUMN), pay.REPORTED)
    )
    cells = materialize(_impute_peer_level(labelled, next(iter(PEER_LEVELS))))
    reported = cells.filter(pay.is_reported()).select("jobs").take(LOW_REPORTED_COUNT)
    if (count := sum(cell.jobs for cell in reported)) < LOW_REPORTED_COUNT:
        log.warning(
            "Only %d jobs report pay, so peer medians rest on very little", count
        )
    return cells


def _impute_peer_level(cells: DataFrame, label: str) -> DataFrame:
    """Impute missing pay with the peer group's exact median, weighted by job count.

    The window runs over histogram cells. Pay is in whole dirhams and sectors, emirates and bands
    have low cardinality, so the window size does not grow with the number of jobs.
    """
    keys = PEER_LEVELS[label]
    median = rint(
        percentile(PAY_COLUMN, 0.5, col("jobs")).over(Window.partitionBy(*keys))
    )
    imputed = cells.withColumn(
        PAY_COLUMN, coalesce(PAY_COLUMN, when(all_not_null(keys), median))
    )
    source = coalesce("salary_source", when(isnotnull(PAY_COLUMN), label))
    return imputed.withColumn("salary_source", source)


def _impute_fallback_level(cells: DataFrame, label: str) -> DataFrame:
    """Roll up donor cells to a fallback level's grouping keys, then impute at that level.

    Coarser levels therefore process fewer cells: about one per group and pay value.
    Only cells that need or already have a fallback estimate keep all their market keys.
    """
    uses_fallback = isnull("salary_source") | col("salary_source").isin(FALLBACK_LEVELS)
    keys = (
        key if key in PEER_LEVELS[label] else when(uses_fallback, col(key)).alias(key)
        for key in MARKET_KEYS
    )
    rolled_up = cells.groupBy(*keys, PAY_COLUMN, "salary_source").agg(
        F.sum("jobs").alias("jobs")
    )
    return _impute_peer_level(rolled_up, label)


def _impute_unreported_groups(
    cells: DataFrame, benchmarks: DataFrame | None
) -> DataFrame:
    """Return the cells without reported pay, with their final imputed pay and label, if any."""
    market_cells = reduce(_impute_fallback_level, FALLBACK_LEVELS, cells)
    estimates = market_cells.filter(col("salary_source").isin(FALLBACK_LEVELS)).select(
        *MARKET_KEYS,
        col(PAY_COLUMN).alias("estimate"),
        col("salary_source").alias("label"),
    )
    imputed = _apply_estimate(
        join_lookup(cells.filter(~pay.is_reported()), estimates, MARKET_KEYS)
    )

    if benchmarks is not None:
        # Each role has at most one cell per sector and emirate.
        first = F.min(when(isnull(PAY_COLUMN), col("first"))).over(
            Window.partitionBy(*ROLE)
        )
        benchmarked = with_benchmarks(imputed.withColumn("first", first), benchmarks)
        label = when(isnotnull("estimate"), pay.BENCHMARK)
        imputed = _apply_estimate(benchmarked.withColumn("label", label))
    return imputed.select(*PEER_KEYS, PAY_COLUMN, "jobs", "salary_source")


def _apply_estimate(cells: DataFrame) -> DataFrame:
    """Fill null pay from ``estimate`` and null ``salary_source`` from ``label``."""
    pay_columns = {
        PAY_COLUMN: coalesce(PAY_COLUMN, "estimate"),
        "salary_source": coalesce("salary_source", "label"),
    }
    return cells.withColumns(pay_columns).drop("estimate", "label")
