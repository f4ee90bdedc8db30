"""Tests for the salary model's trees, holdout accuracy and pipeline stage."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from hirelake import schemas
from hirelake.frames import run_concurrently
from hirelake.model.features import build_feature_table, training_rows
from hirelake.queries import salaries
from hirelake.sources.tables import TableFolder
from tests.brute_force import PAY, has_plausible_reported_pay
from tests.support import create_df


@pytest.fixture(scope="module")
def jobs(spark, medium_folder):
    return TableFolder(spark, medium_folder).read("jobs")


@pytest.fixture(scope="module")
def features(jobs):
    features_pdf = build_feature_table(jobs).toArrow().to_pandas().set_index("job_id")
    return features_pdf.assign(
        band_mean=features_pdf.groupby("seniority_band").label.transform("mean")
    )


@pytest.fixture(scope="module")
def reports(spark, medium_folder):
    """Run cross-validation and the backtest concurrently. Other queries reuse the fitted models."""
    queries = salaries.model_cv_confidence, salaries.model_vs_peer_backtest
    return run_concurrently(
        spark, *(partial(query, spark, medium_folder) for query in queries)
    )


def create_synthetic_jobs_df(spark, pay_fn):
    """Create jobs with three varying features and pay given by ``pay_fn(band, skills_count)``."""
    rows = [
        (
            str(i),
            f"band {i % 2}",
            i // 2 % 2,
            f"sector {i % 7}",
            pay_fn(i % 2, i // 2 % 2),
        )
        for i in range(280)
    ]
    columns = f"job_id seniority_band skills_count sector {PAY}"
    return create_df(spark, schemas.JOBS, columns, rows, salary_source="reported")


def test_cross_validation_mae_beats_band_mean_baseline(reports, features):
    folds = reports[0].toArrow().to_pandas()
    assert folds.fold.tolist() == [1, 2, 3, 4, 5]
    assert folds.fold_rows.sum() == features.is_training.sum() == folds.training_rows[0]
    assert folds.fold_rows.max() - folds.fold_rows.min() <= 5
    assert folds.cv_mae[0] == pytest.approx(folds.fold_mae.mean())
    assert folds.cv_mae[0] < (features.label - features.band_mean).abs().mean()


def test_missing_feature_columns_use_defaults(jobs):
    features_df = build_feature_table(jobs.drop("sector", "is_mnc")).select(
        "sector", "is_mnc"
    )
    assert features_df.distinct().collect() == [("Unknown", 0)]


def create_low_cardinality_jobs_df(spark, num_rows):
    """Create jobs with six distinct feature combinations and varying pay within each."""
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "string(id) AS job_id",
        "string(id % 2) AS seniority_band",
        "id % 3 AS skills_count",
        "'reported' AS salary_source",
        f"double(9000 + 7000 * (id % 2) + id % 101) AS {PAY}",
    )


def spy_on_transform_row_counts(monkeypatch, transformer_cls):
    """Patch the class's ``transform`` and return a list that records each call's input row count."""
    original_transform = transformer_cls.transform
    row_counts = []

    def transform_spy(self, df):
        row_counts.append(df.count())
        return original_transform(self, df)

    monkeypatch.setattr(transformer_cls, "transform", transform_spy)
    return row_counts
