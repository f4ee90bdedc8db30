"""Shared pay definitions and salary source labels.

Pay is stored in ``salary_aed_monthly`` as whole dirhams per month, with 0 meaning unknown.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    startswith,
    when,
)

from hirelake.functions.matching import map_lookup
from hirelake.functions.numbers import round_to_bigint

PAY_COLUMN = "salary_aed_monthly"

# Pay outside this range is an outlier: it is stored, but excluded from statistics and models.
MIN_PLAUSIBLE_PAY = 2_000.0
MAX_PLAUSIBLE_PAY = 200_000.0

REPORTED = "reported"
MISSING = "missing"
BENCHMARK = "imputed_benchmark"

# Confidence score (0 to 100) for each salary source.
CONFIDENCE_BY_SOURCE = {
    REPORTED: 100.0,
    "imputed_peer_L1": 90.0,
    "imputed_peer_L2": 80.0,
    "imputed_peer_L3": 70.0,
    "imputed_peer_L4": 60.0,
    BENCHMARK: 55.0,
    "imputed_model": 75.0,
    "imputed_model_override": 70.0,
    MISSING: 0.0,
}
DEFAULT_CONFIDENCE = 40.0


def has_pay() -> Column:
    """Check whether pay is positive. Never returns null."""
    return isnotnull(PAY_COLUMN) & (col(PAY_COLUMN) > 0)


def is_plausible() -> Column:
    """Check whether pay is within the plausible range. Never returns null."""
    return isnotnull(PAY_COLUMN) & col(PAY_COLUMN).between(
        MIN_PLAUSIBLE_PAY, MAX_PLAUSIBLE_PAY
    )


def is_outlier() -> Column:
    """Check whether pay is positive but outside the plausible range. Never returns null."""
    return has_pay() & ~is_plausible()


def is_reported() -> Column:
    """Check whether pay is labelled as reported by the employer. Never returns null."""
    return equal_null("salary_source", lit(REPORTED))


def is_imputed() -> Column:
    """Check whether pay is labelled as imputed. Never returns null."""
    return isnotnull("salary_source") & startswith("salary_source", lit("imputed"))


def is_valid_reported_pay() -> Column:
    """Check whether pay is reported and plausible, so usable for training. Never returns null."""
    return is_reported() & is_plausible()


def positive_pay_or_null() -> Column:
    """Return pay if it is positive, otherwise null so that aggregates skip it."""
    return when(has_pay(), col(PAY_COLUMN))


def mean_pay() -> Column:
    """Aggregate: return the mean of known pay in whole dirhams, as ``avg_salary_aed``."""
    return round_to_bigint(avg(positive_pay_or_null())).alias("avg_salary_aed")


def confidence_columns() -> dict[str, Column]:
    """Derive the imputed flag and confidence score columns from ``salary_source``."""
    confidence = map_lookup("salary_source", CONFIDENCE_BY_SOURCE)
    return {
        "salary_imputed_flag": ~is_reported(),
        "confidence_score": coalesce(confidence, lit(DEFAULT_CONFIDENCE)),
    }
