"""Salary model evaluation: cross-validation, feature importance and backtesting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, isnull, lit

from hirelake.frames import create_empty_df, create_local_df
from hirelake.functions import pay
from hirelake.model.features import FEATURES, training_rows
from hirelake.model.scoring import with_predicted_pay
from hirelake.model.training import train
from hirelake.operators.imputation import with_narrowest_peers

FOLD_REPORT_SCHEMA = {
    "fold": "int",
    "training_rows": "bigint",
    "fold_rows": "bigint",
    "fold_mae": "double",
    "cv_mae": "double",
    "confidence": "double",
}

IMPORTANCE_REPORT_SCHEMA = {
    "feature": "string",
    "distinct_values": "bigint",
    "importance": "double",
    "importance_rank": "int",
}


def cross_validation(jobs: DataFrame) -> DataFrame:
    """Report per-fold MAE, mean MAE and the derived confidence. Empty if no model is trained."""
    result = train(jobs, cross_validate=True)
    if result is None:
        return create_empty_df(jobs.sparkSession, FOLD_REPORT_SCHEMA)
    overall_metrics = {
        "training_rows": result.training_rows,
        "cv_mae": result.cv_mae,
        "confidence": result.confidence,
    }
    rows = [fold._asdict() | overall_metrics for fold in result.folds]
    return create_local_df(jobs.sparkSession, rows, FOLD_REPORT_SCHEMA)


def feature_importance(jobs: DataFrame) -> DataFrame:
    """Rank features by their share of the total error reduction. Empty if no model is trained."""
    result = train(jobs)
    if result is None:
        return create_empty_df(jobs.sparkSession, IMPORTANCE_REPORT_SCHEMA)
    distinct_rows = training_rows(jobs).select(*FEATURES).distinct()
    counts = distinct_rows.agg(
        *(count_distinct(name).alias(name) for name in FEATURES)
    ).first()
    importances = result.model.importances(jobs.sparkSession)
    ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
    rows = [
        dict(
            zip(
                IMPORTANCE_REPORT_SCHEMA,
                (name, counts[name], importance, rank),
                strict=True,
            )
        )
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_df(jobs.sparkSession, rows, IMPORTANCE_REPORT_SCHEMA)


def backtest_against_peers(jobs: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare reported pay with peer and model estimates for jobs posted on or after ``cutoff``.

    Both estimates are based on jobs posted before the cutoff or with a null ``posted_at``.
    """
    labelled_jobs = jobs.filter(pay.is_valid_reported_pay())
    is_recent = col("posted_at") >= cutoff
    test_df = labelled_jobs.filter(is_recent)
    train_df = labelled_jobs.filter(isnull("posted_at") | ~is_recent)
    if result := train(train_df):
        predictions = with_predicted_pay(test_df, result.model)
    else:
        predictions = test_df.withColumn("predicted_pay", lit(None).cast("double"))
    return with_narrowest_peers(predictions, train_df, min_jobs=1).select(
        "job_id",
        col(pay.PAY_COLUMN).alias("actual_pay"),
        "peers.peer_level",
        col("peers.quartiles.median_aed").cast("double").alias("peer_pay"),
        col("predicted_pay").alias("model_pay"),
    )
