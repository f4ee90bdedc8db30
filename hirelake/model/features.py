"""The salary model's seven features, and selection of training rows and imputation targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, lit, when, zeroifnull

from hirelake.functions import pay

CATEGORICAL_FEATURES = (
    "sector",
    "emirate",
    "seniority_band",
    "employment_type",
    "company_size_band",
)
NUMERIC_FEATURES = ("skills_count", "is_mnc")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES


def feature_columns(jobs: DataFrame) -> list[Column]:
    """Return the feature columns, defaulting null or missing ones to ``Unknown`` (0 if numeric)."""
    existing_cols = set(jobs.columns)
    raw_cols = {
        name: col(name) if name in existing_cols else lit(None) for name in FEATURES
    }
    return [
        *(
            coalesce(raw_cols[name], lit("Unknown")).alias(name)
            for name in CATEGORICAL_FEATURES
        ),
        *(
            zeroifnull(raw_cols[name].cast("int")).alias(name)
            for name in NUMERIC_FEATURES
        ),
    ]


def is_imputation_target(override: bool) -> Column:
    """Check whether the model may impute pay: it is 0 or, in override mode, already imputed."""
    return pay.is_imputed() if override else equal_null(pay.PAY_COLUMN, lit(0.0))


def training_rows(jobs: DataFrame) -> DataFrame:
    """Return ``job_id``, features and ``label`` for jobs with valid reported pay."""
    label = col(pay.PAY_COLUMN).alias("label")
    return jobs.filter(pay.is_valid_reported_pay()).select(
        "job_id", *feature_columns(jobs), label
    )


def build_feature_table(jobs: DataFrame) -> DataFrame:
    """Return every job with its features, nullable label, and training and imputation flags."""
    return jobs.select(
        "job_id",
        *feature_columns(jobs),
        when(pay.is_valid_reported_pay(), col(pay.PAY_COLUMN)).alias("label"),
        pay.is_valid_reported_pay().alias("is_training"),
        is_imputation_target(override=False).alias("is_fill_target"),
        is_imputation_target(override=True).alias("is_override_target"),
    )
