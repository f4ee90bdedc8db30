"""Example-based tests for salary imputation fallbacks and salary source label repair."""

from hirelake import schemas
from hirelake.functions.pay import PAY_COLUMN
from hirelake.operators import imputation
from tests.support import create_df


def test_label_repair_is_skipped_when_counts_match(spark):
    rows = [("a", 0, "reported"), ("b", 5_000, "missing")]
    jobs_df = create_df(spark, schemas.JOBS, f"job_id {PAY_COLUMN} salary_source", rows)
    assert imputation.find_label_repairs(jobs_df).isEmpty()
